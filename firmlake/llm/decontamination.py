"""Benchmark contamination detection and removal, using only built-in Spark functions.

The hashes of all benchmark windows are broadcast, and each document window is checked against them
map-side. Only windows with a matching hash are shuffled, then verified by comparing their words.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram
of ``window_words`` consecutive words. A shorter item forms a single window, unless it has no words.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.lists import null_to_empty_array
from firmlake.llm.findings import apply_findings, drop_documents
from firmlake.operators.merges import attach, join_small_table, union_all
from firmlake.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Maximum hashes per broadcast, about 130 MB as a join table. Larger benchmarks require multiple scans.
MAX_BROADCAST_HASHES = 4_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return one row per ``doc_id`` describing its overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_words``       word count; 0 for null text
    ``spans``         zero-based, half-open word ranges (``start``, ``end``) covered by any benchmark window
    ``n_hit``         number of words in those spans
    ``item_ids``      matching items, sorted as strings; an item with a null ID can match but is not listed
    ``contaminated``  whether at least one word, and at least ``threshold_percent`` percent of all words, matched

    Duplicate documents and items count once. Documents with a null ID are excluded. Empty ``docs`` yields no rows, and
    an empty benchmark yields no matches. A very long text uses about 50 bytes of JVM memory per word.
    """
    windows = _benchmark_windows(benchmark, window_words)
    matches = materialize(
        _find_benchmark_matches(docs, windows, threshold_percent, broadcast_hashes),
        "benchmark-hits",
    )
    # Build one ID list per combination of item sets, not per document, since a common passage can occur in many items.
    item_set_members = windows.select("circle", "item_id").distinct()
    combinations = (
        matches.select("circles")
        .distinct()
        .select(_item_sets_digest(), F.explode("circles").alias("circle"))
    )
    grouped_items = attach(combinations, item_set_members, ["circle"], "inner").groupBy(
        "combination"
    )
    item_lists = materialize(
        grouped_items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
        "item-lists",
    )
    joined = join_small_table(
        matches.select("*", _item_sets_digest()), item_lists, ["combination"]
    )
    return joined.select(
        "doc_id",
        "n_words",
        "spans",
        "n_hit",
        null_to_empty_array("item_ids").alias("item_ids"),
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop all rows of contaminated documents. Rows with a null ID or text are kept."""
    return drop_documents(
        docs,
        _find_benchmark_matches(
            docs, _benchmark_windows(benchmark, window_words), threshold_percent
        ).filter("contaminated"),
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows. Other texts are unchanged."""

    def remove_spans(text: Column) -> dict[str, Column]:
        # The first part is the text before the first word. Prepend a space so that it is never empty.
        parts = F.split(
            F.concat(F.lit(" "), text), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
        )
        unmatched_parts = F.filter(
            parts,
            lambda _, i: ~F.exists(
                "spans", lambda span: (span["start"] < i) & (i <= span["end"])
            ),
        )
        return {
            "text": F.when(F.col("spans").isNull(), text).otherwise(
                F.substr(F.array_join(unmatched_parts, ""), F.lit(2))
            )
        }

    matches = _find_benchmark_matches(
        docs,
        _benchmark_windows(benchmark, window_words),
        CONTAMINATION_THRESHOLD_PERCENT,
    )
    return apply_findings(
        docs, matches.filter("n_hit > 0").select("doc_id", "spans"), remove_spans
    )


def _find_benchmark_matches(
    docs: DataFrame,
    windows: DataFrame,
    threshold_percent: int,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return the :func:`find_contamination` columns, with item set digests (``circles``) instead of ``item_ids``.

    Benchmark windows are deduplicated so that each match joins to exactly one row.
    """
    windows = materialize(windows.drop("item_id").distinct(), "distinct-windows")
    n_windows, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    n_scans = max(1, math.ceil(n_windows / broadcast_hashes))
    tokenized_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", _words("text").alias("words")
    )

    def find_candidates(scan_index: int) -> DataFrame:
        hashes = (
            windows.filter(F.pmod("hash", F.lit(n_scans)) == scan_index)
            .select("hash")
            .distinct()
        )
        return materialize(
            _candidate_windows(
                tokenized_docs, hashes, sorted(lengths) or [WINDOW_WORDS]
            ),
            "suspect-windows",
        )

    verified = union_all(map(find_candidates, range(n_scans))).join(
        windows.drop("hash"), "window", "left"
    )
    span = F.when(
        F.col("length").isNotNull(),
        F.struct("start", (F.col("start") + F.col("length")).alias("end")),
    )
    matches = verified.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(span).alias("spans"),
        F.sort_array(F.collect_set("circle")).alias("circles"),
    )
    matched_positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    n_hit = F.size("hits").cast("long")
    return matches.withColumn(
        "hits", F.sort_array(F.array_distinct(matched_positions))
    ).select(
        "doc_id",
        "n_words",
        _consecutive_ranges(F.col("hits")).alias("spans"),
        n_hit.alias("n_hit"),
        "circles",
        ((n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _item_sets_digest() -> Column:
    return F.md5(F.array_join("circles", "")).alias("combination")


def _words(text_col: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _explode_window_starts(df: DataFrame) -> DataFrame:
    """Explode to one row per window of size ``length`` in ``words``. A shorter array still yields one row."""
    last_start = F.greatest(F.size("words") - F.col("length"), F.lit(0))
    return df.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))


def _window() -> Column:
    return F.slice("words", F.col("start") + 1, "length")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows. ``circle`` is a 128-bit digest of the set of items containing the window."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _words("text").alias("words")
    )
    non_empty_items = items.withColumn(
        "length", F.least(F.size("words"), F.lit(window_words))
    ).filter("length > 0")
    columns = [
        "item_id",
        "length",
        F.array_join(_window(), " ").alias("window"),
        F.xxhash64(_window()).alias("hash"),
    ]
    windows = materialize(
        _explode_window_starts(non_empty_items).select(columns).distinct(),
        "benchmark-windows",
    )
    digest_halves = [F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in (1, 2)]
    item_set_digests = windows.groupBy("window").agg(
        F.format_string("%016x%016x", *digest_halves).alias("circle")
    )
    return attach(windows, item_set_digests, ["window"])


def _candidate_windows(
    tokenized_docs: DataFrame, hashes: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return windows whose hash is in ``hashes``, plus each document's first window to preserve its word count."""
    windows = _explode_window_starts(
        tokenized_docs.withColumn("length", F.explode(F.lit(lengths)))
    )
    joined = windows.join(
        F.broadcast(hashes), F.xxhash64(_window()) == F.col("hash"), "left"
    )
    return joined.filter(F.col("hash").isNotNull() | (F.col("start") == 0)).select(
        "doc_id",
        F.size("words").alias("n_words"),
        "start",
        F.array_join(_window(), " ").alias("window"),
    )


def _consecutive_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct integers into half-open ranges of consecutive values."""
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
