"""Toxicity scoring with a factorization machine over hashed terms.

In addition to a weight per term, the model learns pairwise interactions, such as an insult combined with the name
of a group. Terms are lowercased words and their stems. Spark counts them over a bounded sample of labelled texts,
and those most associated with the label get dedicated features. All others share a fixed number of hash buckets,
which also have weights and factors, since a term that is uninformative alone can matter in an interaction.
Scoring reads each text in full and requires no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import offsets_to_row_indices, span_hashes
from firmlake.llm.blocks import Texts, map_text_blocks, share, sanitize_utf8
from firmlake.llm.factorization import FactorizationMachine, SparseRows
from firmlake.llm.sampling import bounded_sample
from firmlake.scratch import materialize

THRESHOLD = 0.5

_HASH_BITS = 22
_BUCKETS = 1 << 14
_SLICE_TEXT_BYTES = 16 * 1024 * 1024
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])
_STEM_BYTES = 6
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# Chi-squared thresholds: the minimum for a dedicated feature, and the value at which a feature reaches full scale.
_LEAST_EVIDENCE, _FULL_EVIDENCE = 6.0, 30.0


@dataclass(frozen=True)
class TermFeatures:
    """``feature_of`` maps each term hash to a dedicated feature or a bucket. ``scales`` downweights weak features."""

    feature_of: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, chi_squared: np.ndarray) -> "TermFeatures":
        """Build one feature per term, in order, followed by the hash buckets, which get the minimum scale."""
        term_to_feature = (
            len(terms) + np.arange(1 << _HASH_BITS, dtype=np.int32) % _BUCKETS
        )
        term_to_feature[terms] = np.arange(len(terms))
        chi_squared = np.append(chi_squared, np.full(_BUCKETS, _LEAST_EVIDENCE))
        return cls(term_to_feature, np.minimum(chi_squared / _FULL_EVIDENCE, 1))

    def rows(self, texts: Texts) -> SparseRows:
        """Return a sparse feature vector per text. Values increase with term count and decrease with text length."""
        text_indices, terms, n_words = _terms(texts)
        text_feature_pairs, counts = np.unique(
            text_indices << 32 | self.feature_of[terms], return_counts=True
        )
        text_indices = text_feature_pairs >> 32
        features = text_feature_pairs.astype(np.int32)
        values = self.scales[features] * np.sqrt(
            counts * 1000 / (n_words[text_indices] + 100)
        )
        return SparseRows(
            features,
            values.astype(np.float32),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier combining term features with a factorization machine."""

    features: TermFeatures
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        most_terms: int = 1024,
        rank: int = 8,
    ) -> "ToxicityModel":
        """Train on ``labels`` (``doc_id``, and ``toxic`` as 0 or 1) and the texts of the matching documents.

        At most ``max_examples`` labels are sampled by hash, and at most ``most_terms`` terms get dedicated features.
        Features are collected for about 16 MB of text at a time, regardless of the total size. Other label values,
        null texts and duplicate examples are ignored. With no training examples, every score is 1/3.
        """
        valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
            "doc_id", F.col("toxic").cast("int")
        )
        sampled_labels = bounded_sample(valid_labels, max_examples)
        labelled_docs = (
            docs.select("doc_id", "text")
            .dropna()
            .join(F.broadcast(sampled_labels), "doc_id")
        )
        examples = materialize(
            labelled_docs.select(sanitize_utf8().alias("text"), "toxic").distinct(),
            "toxicity-examples",
        )

        top_terms = (
            _term_chi_squared(examples)
            .orderBy(F.desc("evidence"), "term")
            .limit(most_terms)
            .toArrow()
        )
        features = TermFeatures.of(
            top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()
        )
        return cls(
            features,
            FactorizationMachine.fit(
                *_store_feature_slices(examples, features), len(features.scales), rank
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1 based only on the text. Null or empty text is treated as having no features.

        Empty input gives empty output. Very long texts use about 15 bytes of memory per input byte.
        """
        return docs.withColumn("score", self._score(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``."""
        return docs.filter(self._score(docs) < threshold)

    def _score(self, docs: DataFrame) -> Column:
        shared_model = share(docs.sparkSession, self)

        def score_block(texts: Texts) -> pa.Array:
            return pa.array(
                shared_model.value.machine.probabilities(
                    shared_model.value.features.rows(texts)
                )
            )

        return map_text_blocks(score_block, "double")


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence, and the word count of each text."""
    lowercased = texts.lowered()
    starts, ends, offsets = lowercased.runs(_IS_WORD_BYTE.take(lowercased.data))
    text_indices = offsets_to_row_indices(offsets)
    stem_indices = np.flatnonzero(ends - starts >= _STEM_BYTES)
    stem_hashes = ~span_hashes(
        lowercased.data, starts[stem_indices], starts[stem_indices] + _STEM_BYTES
    )
    terms = np.append(
        span_hashes(lowercased.data, starts, ends), stem_hashes
    ) >> np.uint64(64 - _HASH_BITS)
    return (
        np.append(text_indices, text_indices[stem_indices]),
        terms.view(np.int64),
        np.diff(offsets),
    )


def _term_chi_squared(examples: DataFrame) -> DataFrame:
    """Compute the chi-squared statistic between the presence of each ``term`` and the label."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << _HASH_BITS, 2), np.int32)
        for batch in batches:
            labels, row_offset = batch["toxic"].to_numpy(), 0
            for texts in Texts(batch["text"]).blocks():
                text_indices, terms, _ = _terms(texts)
                term_text_pairs, _ = np.unique(
                    terms << 32 | text_indices, return_counts=True
                )
                np.add.at(
                    counts.ravel(),
                    2 * (term_text_pairs >> 32)
                    + labels[row_offset + term_text_pairs.astype(np.int32)],
                    np.int32(1),
                )
                row_offset += len(texts)
        seen_terms = np.unique(np.flatnonzero(counts) // 2)
        yield pa.record_batch(
            {
                "term": seen_terms,
                "clean": counts[seen_terms, 0],
                "toxic": counts[seen_terms, 1],
            }
        )

    n_toxic, n_clean = map(
        float,
        examples.agg(
            *[F.count_if(F.col("toxic") == label) for label in (1, 0)]
        ).first(),
    )
    toxic_freq = F.sum("toxic")
    clean_freq = F.sum("clean")
    n_total = n_toxic + n_clean
    # Yates's continuity correction keeps terms seen only once or twice from appearing significant.
    difference = F.greatest(
        F.abs(toxic_freq * n_clean - clean_freq * n_toxic) - n_total / 2, F.lit(0.0)
    )
    chi_squared = F.try_divide(
        n_total * difference**2,
        n_toxic
        * n_clean
        * (toxic_freq + clean_freq)
        * (n_total - toxic_freq - clean_freq),
    )
    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "term long, clean int, toxic int"
    )
    return (
        partial_counts.groupBy("term")
        .agg(chi_squared.alias("evidence"))
        .filter(F.col("evidence") >= _LEAST_EVIDENCE)
    )


def _store_feature_slices(
    examples: DataFrame, features: TermFeatures
) -> tuple[Callable, int]:
    """Materialize the examples' features in slices, and return a slice loader and the number of slices."""
    shared_features = share(examples.sparkSession, features)

    def serialize_features(texts: Texts) -> pa.Array:
        rows = shared_features.value.rows(texts)
        entry_bytes = np.rec.fromarrays(
            [rows.features, rows.values], _SPARSE_ENTRY_DTYPE
        ).view(np.uint8, np.ndarray)
        return Texts.cut(
            entry_bytes, rows.offsets * _SPARSE_ENTRY_DTYPE.itemsize
        ).column.cast(pa.binary())

    n_slices = (
        examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _SLICE_TEXT_BYTES + 1
    row_hash = F.xxhash64("text", "toxic")
    columns = {
        "order": row_hash,
        "slice": F.pmod(row_hash, F.lit(n_slices)),
        "cells": map_text_blocks(serialize_features, "binary"),
    }
    feature_rows = materialize(
        examples.withColumns(columns).drop("text").sortWithinPartitions("slice"),
        "toxicity-rows",
    )

    def load_slice(slice_index: int) -> tuple[SparseRows, np.ndarray]:
        table = (
            feature_rows.filter(F.col("slice") == slice_index)
            .toArrow()
            .sort_by("order")
        )
        serialized = Texts(table["cells"])
        entries = np.frombuffer(serialized.data, _SPARSE_ENTRY_DTYPE)
        return (
            SparseRows(
                entries["feature"],
                entries["value"],
                serialized.offsets // _SPARSE_ENTRY_DTYPE.itemsize,
            ),
            table["toxic"].to_numpy(),
        )

    return load_slice, n_slices
