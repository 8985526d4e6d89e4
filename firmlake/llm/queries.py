"""Query functions that take ``(spark, data_dir)`` and run a corpus operator on a directory of tables.

Long outputs, such as token ids, are reported as SHA-256 digests so that two runs are cheap to compare.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.alignment import Aligner, Alignment, Tokens
from firmlake.llm.arrays import lengths_to_offsets, offsets_to_row_indices, struct_array
from firmlake.llm.blocks import Texts
from firmlake.llm.bpe import round_trip
from firmlake.llm.decontamination import find_contamination
from firmlake.llm.language import LanguageModel
from firmlake.llm.minhash import MinHash
from firmlake.llm.near_duplicates import near_duplicate_classes
from firmlake.llm.neighbours import VectorIndex
from firmlake.llm.pair_index import PairIndex
from firmlake.llm.periodic_runs import find_runs
from firmlake.llm.quality import THRESHOLD as QUALITY_THRESHOLD
from firmlake.llm.quality import QualityModel, with_text_statistics
from firmlake.llm.sharding import plan_shards, record_size
from firmlake.llm.substrings import remove_repeated_passages
from firmlake.llm.tables import load_documents, load_table
from firmlake.llm.token_counts import count_tokens
from firmlake.llm.toxicity import THRESHOLD, ToxicityModel
from firmlake.llm.vocabulary import (
    MERGES_FILE,
    PIECES_FILE,
    SENTENCEPIECE_FILE,
    MergeRules,
    read_rank_file,
    tokenizer_file,
)
from firmlake.scratch import materialize

_GROUP_BATCH_SIZE = 200_000


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    return near_duplicate_classes(
        load_documents(spark, data_dir), MinHash(shingle_words=3, percent=85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, with a digest of the matching item ids."""
    contamination_df = find_contamination(
        load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    round_trip_col = round_trip(
        spark, MergeRules.read(tokenizer_file(MERGES_FILE, tokenizer_dir))
    )
    digests = F.arrow_udf(
        _round_trip_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )(round_trip_col)
    docs = load_documents(spark, data_dir)
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all vectors for the ``k`` nearest neighbours of each one whose id is divisible by ``query_every``."""
    vectors = load_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document and report what was removed."""
    return remove_repeated_passages(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of five folds held out."""
    docs = load_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = ToxicityModel.fit(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained with one of four folds held out."""
    docs = load_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    model = LanguageModel.fit(
        docs.filter(~held_out),
        read_rank_file(tokenizer_file(PIECES_FILE, tokenizer_dir)),
    )
    predicted = F.col("language.name").alias("lang_pred")
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), predicted, "language.score"
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size.

    ``grown_shard`` is null because adding a shard would require recomputing every boundary.
    """
    docs = load_documents(spark, data_dir)
    records = docs.select(
        "doc_id", "text", record_size().alias("size"), _text_crc().alias("text_crc32")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assigned_df = plan_shards(docs, n_shards).assign(records)
    return assigned_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents with more than ``limit`` tokens."""
    rules = MergeRules.read(tokenizer_file(MERGES_FILE, tokenizer_dir))
    counts_df = count_tokens(load_documents(spark, data_dir), rules)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of repeating words in each document and report them with :func:`summarize_runs`."""
    return summarize_runs(find_runs(load_documents(spark, data_dir)))


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Return the run count, first longest run, and digests of the runs and collapsed text per ``find_runs`` row."""

    def pick_longer_run(acc: Column, run: Column) -> Column:
        return F.when(run.length > acc.length, run).otherwise(acc)

    longest = F.aggregate("runs", F.get("runs", 0), pick_longer_run)
    serialized_runs = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("collapsed", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
        )
    )
    return runs_df.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of five folds held out."""
    docs = load_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    features_df = materialize(
        with_text_statistics(docs).select("doc_id", "statistics"), "document-statistics"
    )
    model = QualityModel.fit(
        features_df, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(features_df).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the output of two tokenizers for each document and report the corpus frequency of its alignment links."""
    aligner = Aligner(
        tokenizer_file(MERGES_FILE, tokenizer_dir),
        tokenizer_file(SENTENCEPIECE_FILE, tokenizer_dir),
    )
    scores = PairIndex.build(
        load_documents(spark, data_dir), aligner, _alignment_digests
    ).scores()
    digest = F.col("summary").alias("groups_sha256")
    return scores.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        digest,
        "n_private",
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _text_crc() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")))


def _sha256(values: Texts) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value.as_buffer()).hexdigest() for value in values.column],
        pa.string(),
    )


def _round_trip_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for token_ids, decoded in (batch.flatten() for batch in batches):
        counts = token_ids.value_lengths().to_numpy().astype(np.int64)
        packed_ids = Texts.cut(
            token_ids.flatten().to_numpy().astype("<u4").view(np.uint8),
            4 * lengths_to_offsets(counts),
        )
        yield struct_array(
            n_tokens=counts,
            ids_sha256=_sha256(packed_ids),
            decoded_sha256=_sha256(Texts(decoded)),
        )


def _alignment_digests(aligned: Alignment) -> pa.Array:
    """Hash each text's groups, serialized as ``a1,a2|b1;a3|b2,b3``. Texts without tokens get an empty string."""
    digests = [hashlib.sha256() for _ in aligned.offsets[1:]]
    for start in range(0, aligned.offsets[-1], _GROUP_BATCH_SIZE):
        end = min(start + _GROUP_BATCH_SIZE, aligned.offsets[-1])
        serialized = _serialize_groups(
            aligned.a.of_groups(start, end), aligned.b.of_groups(start, end)
        )
        bounds = serialized.offsets[aligned.offsets.clip(start, end) - start]
        for text_idx in np.flatnonzero(np.diff(bounds)):
            ends_in_batch = aligned.offsets[text_idx + 1] <= end
            digests[text_idx].update(
                serialized.data[bounds[text_idx] : bounds[text_idx + 1] - ends_in_batch]
            )
    return pc.if_else(
        np.diff(aligned.offsets) > 0,
        pa.array([digest.hexdigest() for digest in digests]),
        "",
    )


def _serialize_groups(a: Tokens, b: Tokens) -> Texts:
    """Serialize each alignment group as ``a1,a2|b1;``."""
    offsets, delimiters = a.offsets + b.offsets, ",|;"
    codes = np.empty(offsets[-1], np.int32)
    codes[np.arange(len(a.ids)) + b.offsets[:-1][offsets_to_row_indices(a.offsets)]] = (
        a.ids * len(delimiters)
    )
    codes[np.arange(len(b.ids)) + a.offsets[1:][offsets_to_row_indices(b.offsets)]] = (
        b.ids * len(delimiters)
    )
    codes[a.offsets[1:] + b.offsets[:-1] - 1] += delimiters.index("|")
    codes[offsets[1:] - 1] += delimiters.index(";")
    encoded = pa.array(codes).dictionary_encode()
    code_strings = [
        f"{code // len(delimiters)}{delimiters[code % len(delimiters)]}"
        for code in encoded.dictionary.to_numpy().tolist()
    ]
    serialized = Texts(pa.array(code_strings, pa.large_binary()).take(encoded.indices))
    return Texts.cut(serialized.data, serialized.offsets[offsets])
