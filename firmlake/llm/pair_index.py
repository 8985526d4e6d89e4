"""An inverted index from linked token pairs to the documents that contain them.

Each task aligns its documents one block at a time, numbers them within *segments*, and ORs the blocks' bitmaps into one
compressed bitmap per pair and segment. Popcounts then give each pair's corpus-wide document and link counts, and the
same bitmaps map those counts back to the documents. Texts and tokens are never shuffled. Even a frequent pair has only
one row per segment, and segment size is bounded, so there are no hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.errors import MissingInput
from firmlake.llm import bitmaps
from firmlake.llm.alignment import BLOCK_BYTES, Aligner, Alignment
from firmlake.llm.arrays import offsets_to_row_indices, row_ranges
from firmlake.llm.bitmaps import (
    BITMAP_SCHEMA,
    DOCUMENTS_PER_SEGMENT,
    WORD_BITS,
    BitmapWords,
)
from firmlake.llm.blocks import Texts, share, sanitize_utf8
from firmlake.operators.merges import attach, join_small_table, union_all
from firmlake.scratch import materialize, new_scratch_folder
from firmlake.sources import filesystem

# A segment is also flushed once it has buffered more than this many bitmap words, which bounds task memory.
WORDS_PER_SEGMENT = 8_000_000

_DOCUMENTS_PER_BLOCK = 512
_POSTING_BATCH_SIZE = 256

_DOCUMENT_SCHEMA = (
    "number int, doc_id long, n_a long, n_b long, n_groups long, summary string"
)
_POSTING_SCHEMA = f"a_id int, b_id int, {BITMAP_SCHEMA}"
_INDEX_SCHEMA = f"segment long, {_DOCUMENT_SCHEMA}, {_POSTING_SCHEMA}"

# Maps each score to the pair-level column that is summed over a document's links.
_SCORES = {
    "n_links": "one",
    "n_best": "is_best",
    "count_sum": "link_count",
    "n_private": "is_private",
}


@dataclass(frozen=True)
class PairIndex:
    """Holds ``documents`` keyed by (``segment``, ``number``) and ``postings`` by (``segment``, ``a_id``, ``b_id``)."""

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        aligner: Aligner,
        summarize: Callable[[Alignment], pa.Array] | None = None,
        segment_words: int = WORDS_PER_SEGMENT,
        folder: str | None = None,
    ) -> "PairIndex":
        """Build the index in one pass and write it to a new ``folder``, by default in the shared checkpoint directory.

        Every row is indexed as a document, including duplicates and rows with a null id. Empty input gives an empty
        index. For edge cases and very long texts, see :func:`firmlake.llm.alignment.align_tokens`. If given,
        ``summarize`` maps each text's alignment to a string in the same pass, stored as the document's ``summary``.
        """
        broadcast_aligner = share(docs.sparkSession, aligner)
        spark_schema = StructType.fromDDL(_INDEX_SCHEMA)
        arrow_schema = to_arrow_schema(spark_schema)

        def make_batch(segment: int, columns: dict) -> pa.RecordBatch:
            n_rows = len(next(iter(columns.values())))
            null_columns = {
                field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
            }
            return pa.record_batch(
                null_columns | columns | {"segment": np.full(n_rows, segment)},
                arrow_schema,
            )

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            segment, block_bitmaps, n_docs = next(segment_ids), [], 0
            for doc_ids, texts in _iter_blocks(batches):
                n_words = sum(
                    len(bitmap.addresses) * len(bitmap.layers)
                    for bitmap in block_bitmaps
                )
                if (
                    n_docs + len(texts) > DOCUMENTS_PER_SEGMENT
                    or n_words > segment_words
                ):
                    yield make_batch(segment, _postings(block_bitmaps))
                    segment, block_bitmaps, n_docs = next(segment_ids), [], 0
                aligned = broadcast_aligner.value.align(texts)
                ordinals = n_docs + np.arange(len(texts))
                summary = {"summary": summarize(aligned)} if summarize else {}
                yield make_batch(
                    segment,
                    {
                        "number": ordinals,
                        "doc_id": doc_ids,
                        **_alignment_sizes(aligned),
                        **summary,
                    },
                )
                pair_keys = (
                    aligned.a.linked().astype(np.int64) << 24 | aligned.b.linked()
                )
                block_bitmaps.append(
                    BitmapWords.of(
                        pair_keys, ordinals[offsets_to_row_indices(aligned.offsets)]
                    )
                )
                n_docs += len(texts)
            if block_bitmaps:
                yield make_batch(segment, _postings(block_bitmaps))
            pa.default_memory_pool().release_unused()

        texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text"))
        folder = folder or new_scratch_folder(docs.sparkSession, "pair-index")
        texts.mapInArrow(index_partition, spark_schema).write.parquet(folder)
        return cls._of(docs.sparkSession.read.schema(spark_schema).parquet(folder))

    @classmethod
    def open(cls, spark: SparkSession, *folders: str) -> "PairIndex":
        """Load and union the indexes that :meth:`build` wrote to ``folders``. All must use the same two tokenizers.

        This supports incremental loads: each batch is tokenized once, while counts and scores cover the whole corpus.
        Duplicate folders are read once, and an incomplete write raises :class:`MissingInput`.
        """
        folders = tuple(dict.fromkeys(folders))
        if incomplete := [
            folder
            for folder in folders
            if not filesystem.exists(spark, f"{folder}/_SUCCESS")
        ]:
            raise MissingInput(
                f"No complete index is stored at {', '.join(incomplete)}."
            )

        def read_with_segment_prefix(folder_index: int) -> DataFrame:
            index_df = spark.read.schema(_INDEX_SCHEMA).parquet(folders[folder_index])
            return index_df.withColumn(
                "segment", F.concat_ws("/", F.lit(folder_index), "segment")
            )

        return cls._of(union_all(map(read_with_segment_prefix, range(len(folders)))))

    @classmethod
    def _of(cls, index_df: DataFrame) -> "PairIndex":
        column_sets = (
            StructType.fromDDL(ddl).names for ddl in (_DOCUMENT_SCHEMA, _POSTING_SCHEMA)
        )
        return cls(
            *(
                index_df.where(F.col(names[0]).isNotNull()).select("segment", *names)
                for names in column_sets
            )
        )

    def pair_counts(self) -> DataFrame:
        """Return the corpus-wide ``document_count`` and ``link_count`` for each linked pair of token ids.

        ``is_best`` marks the pairs with the highest link count for their ``b_id``, including ties.
        """
        sums = F.sum(bitmaps.document_count()), F.sum(bitmaps.occurrence_count())
        totals = (
            self.postings.groupBy("a_id", "b_id")
            .agg(*sums)
            .toDF("a_id", "b_id", "document_count", "link_count")
        )
        counts = materialize(totals, "pair-counts")
        max_counts = counts.groupBy("b_id").agg(F.max("link_count").alias("highest"))
        is_best = (F.col("link_count") == F.col("highest")).alias("is_best")
        return materialize(
            attach(counts, max_counts, ["b_id"]).select(*counts.columns, is_best),
            "ranked-pairs",
        )

    def scores(self) -> DataFrame:
        """Return each document's token counts ``n_a`` and ``n_b``, ``n_groups``, ``summary`` and these link metrics:

        ``n_links``    total number of links
        ``n_best``     number of links whose pair is the most frequent for its ``b_id``
        ``count_sum``  sum of the corpus-wide link count of each link's pair
        ``n_private``  number of links whose pair occurs in no other document
        """
        metrics = {"one": F.lit(1), "is_private": F.col("document_count") == 1}
        enriched = join_small_table(
            self.postings, self.pair_counts(), ["a_id", "b_id"], "inner"
        ).withColumns(metrics)
        postings = enriched.drop("a_id", "b_id", "document_count").groupBy("segment")
        # Alias the segment column because Spark cannot cogroup both sides by the same column of the same table.
        documents = self.documents.withColumnRenamed("segment", "own_segment").groupBy(
            "own_segment"
        )
        output_schema = ", ".join(
            [_DOCUMENT_SCHEMA, *[f"{name} long" for name in _SCORES]]
        )
        return (
            documents.cogroup(postings)
            .applyInArrow(_score_segment, output_schema)
            .drop("number")
        )

    def documents_with(self, pairs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each document with a link matching any of the ``pairs`` (``a_id``, ``b_id``)."""
        matched = join_small_table(
            self.postings, pairs.select("a_id", "b_id"), ["a_id", "b_id"], "left_semi"
        )
        bitmap_words = matched.select(
            "segment", F.explode(bitmaps.document_bitmap_words()).alias("word", "bits")
        )
        merged = bitmap_words.groupBy("segment", "word").agg(
            F.bit_or("bits").alias("bits")
        )
        ordinals = F.transform(
            bitmaps.set_bit_positions(F.col("bits")),
            lambda bit: F.col("word") * WORD_BITS + bit,
        )
        doc_keys = merged.select("segment", F.explode(ordinals).alias("number"))
        return self.documents.join(doc_keys, ["segment", "number"], "left_semi").select(
            "doc_id"
        )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Texts]]:
    for batch in batches:
        texts = Texts(batch["text"])
        for start, end in row_ranges(texts.offsets, BLOCK_BYTES, _DOCUMENTS_PER_BLOCK):
            yield batch["doc_id"][start:end], Texts(texts.column[start:end])


def _alignment_sizes(aligned: Alignment) -> dict[str, np.ndarray]:
    token_offsets = {
        "n_a": aligned.a.offsets[aligned.offsets],
        "n_b": aligned.b.offsets[aligned.offsets],
    }
    return {
        name: np.diff(offsets)
        for name, offsets in (token_offsets | {"n_groups": aligned.offsets}).items()
    }


def _postings(block_bitmaps: list[BitmapWords]) -> dict:
    pair_keys, columns = BitmapWords.union(block_bitmaps).by_key()
    return {"a_id": pair_keys >> 24, "b_id": pair_keys & 0xFFFFFF, **columns}


def _score_segment(documents: pa.Table, postings: pa.Table) -> pa.Table:
    sums = {name: np.zeros(DOCUMENTS_PER_SEGMENT, np.int64) for name in _SCORES}
    for batch in postings.to_batches(_POSTING_BATCH_SIZE):
        posting_indices, ordinals, link_counts = bitmaps.unpack_bitmaps(batch)
        for name, column in _SCORES.items():
            np.add.at(
                sums[name],
                ordinals,
                link_counts
                * batch[column].cast(pa.int64()).to_numpy()[posting_indices],
            )
    ordinals = documents["number"].to_numpy()
    doc_columns = {
        name: documents[name]
        for name in documents.column_names
        if name != "own_segment"
    }
    return pa.table(
        doc_columns | {name: totals[ordinals] for name, totals in sums.items()}
    )
