"""Language identification with unigram subword models, marginalised over all segmentations.

Each language has its own distribution over one fixed vocabulary of subword pieces (Kudo, 2018). A text's likelihood
is the sum over all segmentations of its lowercased form, computed with the forward algorithm. Whitespace can only
occur at the start of a piece, so the sum factorises over words and each distinct word is scored once.

Training counts the words of all labelled texts in one scan. Expectation-maximisation then runs on that much
smaller table, and only counts per language and piece are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import offsets_to_row_indices, row_sums, struct_array
from firmlake.llm.blocks import (
    LARGE_BLOCK_BYTES,
    Texts,
    WordCache,
    map_text_blocks,
    share,
    sanitize_utf8,
)
from firmlake.llm.lattice import Lattice, WindowedLattice, find_safe_split_points
from firmlake.llm.vocabulary import Trie
from firmlake.scratch import materialize

UNDETERMINED = "und"

# Size limit for one lattice, measured as word bytes times languages.
_LATTICE_CELLS = 256 * 1024
_LANGUAGE_BATCH_SIZE = 16
_CACHE_BYTES = 32 * 1024 * 1024
_LONG_WORD_BYTES = 4096


@dataclass(frozen=True)
class LanguageModel:
    """Sparse per-language unigram models over a shared vocabulary.

    ``log_probabilities`` holds the pieces observed in each language, sorted by the key ``language_id << 32 | piece_id``.
    All other pieces in ``trie`` default to the log probability ``unused``, so model size grows with the training
    data rather than with languages times pieces.
    """

    languages: list[str]
    trie: Trie
    log_probabilities: pd.Series
    unused: float
    _memos: dict[int, WordCache] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: Sequence[bytes],
        n_iterations: int = 3,
        smoothing: float = 0.01,
    ) -> "LanguageModel":
        """Train on all rows with a non-null ``lang`` and a non-empty ``text``. Rows are not deduplicated.

        ``smoothing`` is the fraction of each language's probability mass spread uniformly over all pieces.
        """
        valid_pieces = {
            piece for piece in pieces if piece and min(piece[1:], default=0xFF) > 0x20
        }
        vocabulary = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        trie = Trie({piece: piece_id for piece_id, piece in enumerate(vocabulary)})
        word_counts = materialize(_count_words(docs, trie), "word-counts")
        languages = sorted(
            row.lang for row in word_counts.select("lang").distinct().collect()
        )

        uniform_prob = 1 / len(vocabulary)
        model = cls(
            languages,
            trie,
            pd.Series([], np.empty(0, np.int64), np.float32),
            np.log(uniform_prob),
        )
        for _ in range(n_iterations if languages else 0):
            counts = model._expected_counts(word_counts)
            probs = counts / counts.groupby(counts.index.to_numpy() >> 32).transform(
                "sum"
            )
            log_probs = np.log(
                (1 - smoothing) * probs + smoothing * uniform_prob
            ).astype(np.float32)
            model = cls(languages, trie, log_probs, np.log(smoothing * uniform_prob))
        return model

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add a ``language`` struct with the most likely ``name`` and its posterior ``score``, based only on ``text``.

        The prior is uniform, and ties are broken alphabetically. The result is ``und`` with score 0 for text that
        is null or has no letters, and for all texts if the model has no languages. Empty input yields empty
        output. A very long text, with or without spaces, uses about 10 bytes of memory per input byte.
        """
        unknown = F.struct(F.lit(UNDETERMINED).alias("name"), F.lit(0.0).alias("score"))
        if not self.languages:
            return docs.withColumn("language", unknown)
        shared_model = share(docs.sparkSession, self)
        prediction = map_text_blocks(
            lambda texts: shared_model.value._guess(texts),
            "name string, score double",
            LARGE_BLOCK_BYTES,
        )
        return docs.withColumn(
            "language",
            F.when(F.col("text").rlike(r"\p{L}"), prediction).otherwise(unknown),
        )

    def log_likelihoods(self, texts: Texts) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        (words, word_indices, text_offsets), columns = _words(texts, self.trie), []
        language_batches = list(
            batched(range(len(self.languages)), _LANGUAGE_BATCH_SIZE)
        )
        for language_ids in language_batches:
            cache = self._memos.setdefault(
                language_ids[0], WordCache(_CACHE_BYTES // len(language_batches))
            )
            word_scores = (
                cache.results(words, partial(self._score_words, np.array(language_ids)))
                .flatten()
                .to_numpy()
            )
            columns += [
                row_sums(column[word_indices], text_offsets)
                for column in word_scores.reshape(-1, len(language_ids)).T
            ]
        return np.stack(columns, axis=1)

    def _weights(self, keys: np.ndarray) -> np.ndarray:
        indices = self.log_probabilities.index.get_indexer(keys.ravel())
        weights = np.full(len(indices), self.unused, np.float32)
        weights[indices >= 0] = self.log_probabilities.to_numpy()[indices[indices >= 0]]
        return weights.reshape(keys.shape)

    def _score_words(self, language_ids: np.ndarray, words: Texts) -> pa.Array:
        def get_log_weights(pieces: np.ndarray) -> np.ndarray:
            codes, unique_pieces = pd.factorize(pieces)
            return self._weights(language_ids << 32 | unique_pieces[:, None])[codes]

        scores = [np.empty(0)]
        block_bytes = _LATTICE_CELLS // len(language_ids)
        for block in words.blocks(block_bytes, rows=len(words)):
            if len(block.data) > block_bytes:
                scores.append(
                    WindowedLattice(block.data, self.trie, block_bytes).log_likelihood(
                        get_log_weights
                    )
                )
            else:
                lattice = Lattice(block, self.trie)
                scores.append(
                    lattice.log_likelihoods(get_log_weights(lattice.pieces)).ravel()
                )
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate(scores), len(language_ids)
        )

    def _guess(self, texts: Texts) -> pa.Array:
        log_likelihoods = self.log_likelihoods(texts)
        score = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
        return struct_array(
            name=pa.array(self.languages).take(log_likelihoods.argmax(axis=1)),
            score=score,
        )

    def _expected_counts(self, word_counts: DataFrame) -> pd.Series:
        """Run the E-step: return the expected count for each (language, piece) key."""
        shared_model = share(word_counts.sparkSession, self)

        def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared_model.value
            for batch in batches:
                language_ids = np.searchsorted(
                    np.array(model.languages, object), batch["lang"].to_pylist()
                )
                counts, row_offset = batch["count"].to_numpy(), 0
                for block in Texts(batch["word"]).blocks(
                    _LATTICE_CELLS, rows=len(batch)
                ):
                    rows = slice(row_offset, row_offset + len(block))
                    row_offset = row_offset + len(block)
                    for keys, expected_counts in model._uses(
                        block, language_ids[rows], counts[rows]
                    ):
                        yield pa.record_batch({"cell": keys, "count": expected_counts})

        partial_counts = word_counts.mapInArrow(count_pieces, "cell long, count double")
        totals = (
            partial_counts.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
            .sort_by("cell")
        )
        return pd.Series(totals["count"].to_numpy(), totals["cell"].to_numpy())

    def _uses(
        self, words: Texts, language_ids: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (language, piece) keys and their expected counts, weighted by the word frequencies in ``counts``."""
        if len(words.data) > _LATTICE_CELLS:
            key_prefix = language_ids[:1] << 32
            lattice = WindowedLattice(words.data, self.trie, _LATTICE_CELLS)
            for pieces, posteriors in lattice.posteriors(
                lambda pieces: self._weights(key_prefix | pieces)
            ):
                codes, keys = pd.factorize(key_prefix | pieces)
                yield keys, np.bincount(codes, posteriors * counts[0])
        else:
            lattice = Lattice(words, self.trie)
            codes, keys = pd.factorize(
                language_ids[lattice.words] << 32 | lattice.pieces
            )
            yield keys, np.bincount(
                codes,
                lattice.posteriors(self._weights(keys)[codes]) * counts[lattice.words],
            )


def _words(texts: Texts, trie: Trie) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Lowercase the texts, split before every space or control character, and return :meth:`Texts.distinct_parts`.

    Long words are also split at positions that no piece spans, which does not affect the likelihood.
    """
    lowercased = texts.lowered()
    is_boundary = np.append(lowercased.data <= 0x20, True)
    is_boundary[lowercased.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    for word_index in np.flatnonzero(np.diff(boundaries) > _LONG_WORD_BYTES):
        start, end = boundaries[word_index : word_index + 2]
        is_boundary[start + 1 : end + 1] = find_safe_split_points(
            lowercased.data[start:end], trie, _LATTICE_CELLS
        )
    return lowercased.distinct_parts(np.flatnonzero(is_boundary))


def _count_words(docs: DataFrame, trie: Trie) -> DataFrame:
    shared_trie = share(docs.sparkSession, trie)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            row_offset = 0
            for texts in Texts(batch["text"]).blocks(LARGE_BLOCK_BYTES):
                words, word_indices, text_offsets = _words(texts, shared_trie.value)
                language_ids = languages.indices.to_numpy()[
                    row_offset + offsets_to_row_indices(text_offsets)
                ].astype(np.int64)
                keys, counts = np.unique(
                    language_ids << 32 | word_indices, return_counts=True
                )
                word_column = words.column.take(keys & 0xFFFFFFFF).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "lang": languages.dictionary.take(keys >> 32),
                        "word": word_column,
                        "count": counts,
                    }
                )
                row_offset += len(texts)

    labelled_docs = docs.where(F.col("lang").isNotNull()).select(
        "lang", sanitize_utf8().alias("text")
    )
    partial_counts = labelled_docs.mapInArrow(
        count_words, "lang string, word binary, count long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
