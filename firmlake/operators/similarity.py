"""Detect likely duplicate registrations: companies with near-identical names in the same postcode.

Names are compared by the Jaccard similarity of their character trigrams. The similarity join is exact
but avoids an all-pairs comparison within a postcode: names with identical trigram sets are deduplicated,
and two names become a candidate pair only if they share their rarest trigrams (prefix filtering;
Xiao et al., 2008, "Efficient Similarity Joins for Near Duplicate Detection").
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.concurrency import estimate_task_count
from firmlake.functions.lists import with_pushdown_barrier, collect_ordered_list
from firmlake.functions.text import normalize_nfc
from firmlake.operators.graph import connected_components, to_undirected_edges
from firmlake.operators.merges import attach, join_small_table
from firmlake.operators.registry import COMPANY
from firmlake.scratch import materialize

SIMILARITY_THRESHOLD = 0.8

# Names with up to this many trigrams use trigram pairs as blocking keys. Longer names would generate
# too many pairs, and are rare enough to block on single trigrams.
MAX_PAIR_KEYED_SIZE = 80

# Names sharing a blocking key, and companies sharing a name, are joined in tiles of about this many rows, one per task.
TILE_SIZE = 1000

# Each name explodes into one row per trigram or key, so Spark cannot estimate a task's cost from its input size.
NAMES_PER_TASK = 25_000

# This sample size estimates the size of a tile to within about 10%.
_SAMPLES_PER_TILE = 100


def _tokenize_company_names(companies: DataFrame) -> DataFrame:
    """Return each company's name trigrams (``pieces``) and a ``name_id`` hashed from the trigrams and postcode."""
    normalized_name = F.trim(
        F.regexp_replace(
            normalize_nfc(F.lower("legal_name")), r"[^\p{L}\p{M}\p{Nd}]+", " "
        )
    )
    trigrams = F.regexp_extract_all(normalized_name, F.lit("(?=(...))."), 1)
    tokenized = (
        companies.dropna(subset=["legal_name", "zipcode"])
        .select(
            COMPANY,
            "zipcode",
            with_pushdown_barrier(F.sort_array(F.array_distinct(trigrams))).alias(
                "pieces"
            ),
        )
        .filter(F.size("pieces") > 0)
    )
    name_id = F.unhex(F.md5(F.concat_ws("|", F.array_join("pieces", ""), "zipcode")))
    return materialize(tokenized.withColumn("name_id", name_id), "company-names")


def _fingerprint() -> Column:
    """Build a 64-bit XOR fingerprint. The Hamming distance of two is a lower bound on the number of differing trigrams."""
    return F.expr(
        "aggregate(pieces, 0L, (bits, piece) -> bits ^ shiftleft(1L, pmod(hash(piece), 64)))"
    )


def _deduplicate_names(tokenized: DataFrame) -> DataFrame:
    """Return one row per ``name_id`` with its ``size``, fingerprint (``bits``) and ``shared`` trigrams, rarest first.

    Trigrams unique to one name cannot match, so they are only counted. Any consistent global ordering keeps the join
    exact. Global frequency needs a lookup table no larger than the vocabulary, which avoids shuffling the trigrams.
    """
    name_columns = ["name_id", "zipcode", "size", "bits"]
    names = tokenized.repartition(
        estimate_task_count(tokenized, NAMES_PER_TASK), "name_id"
    ).dropDuplicates(["name_id"])
    trigram = F.explode("pieces").alias("piece")
    trigrams = names.withColumns(
        {"size": F.size("pieces"), "bits": _fingerprint()}
    ).select(*name_columns, trigram)
    frequencies = (
        tokenized.select(trigram)
        .groupBy("piece")
        .agg(F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    grouped = join_small_table(
        trigrams, materialize(frequencies, "piece-uses"), ["piece"], "inner"
    ).groupBy(*name_columns)
    return materialize(
        grouped.agg(collect_ordered_list(F.col("piece"), "uses").alias("shared")),
        "distinct-names",
    )


def _blocking_keys(threshold: Fraction) -> Column:
    """Generate blocking keys such that any two similar names share at least one.

    Similar names share at least ``min_overlap`` trigrams, so the first common trigram precedes the last
    ``min_overlap - 1`` trigrams of either name, and the second precedes the last ``min_overlap - 2``.
    """
    size = F.col("size")
    min_overlap = F.ceil(size * threshold.numerator / threshold.denominator).cast("int")

    def get_prefix(required_matches: int) -> Column:
        return F.slice(
            "shared",
            1,
            F.greatest(F.size("shared") - min_overlap + required_matches, F.lit(0)),
        )

    def pair_with_preceding(trigram: Column, index: Column) -> Column:
        return F.transform(
            F.slice("shared", 1, index), lambda preceding: F.concat(preceding, trigram)
        )

    pair_keys = F.when(
        size <= MAX_PAIR_KEYED_SIZE,
        F.flatten(F.transform(get_prefix(2), pair_with_preceding)),
    )
    single_keys = F.when(
        (size > int(MAX_PAIR_KEYED_SIZE * threshold)) | (min_overlap < 2), get_prefix(1)
    )
    return F.flatten(F.array_compact(F.array(pair_keys, single_keys)))


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, right_id: str
) -> DataFrame:
    """Run a salted join on ``key``, hashing right rows into tiles and replicating left rows to each tile.

    Both sides must have the same ``tiles`` count for a given key.
    """
    left = left.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).drop("tiles")
    right = right.withColumn("tile", F.pmod(F.xxhash64(right_id), "tiles")).drop(
        "tiles"
    )
    # Each row fans out to a full tile of pairs, so fix the partition count to stop AQE from coalescing small partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, key, "tile").join(right, [key, "tile"])


def _generate_candidate_pairs(
    names: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return a row per name pair and shared blocking key, with ``name``, ``size`` and ``bits`` suffixed ``_a`` and ``_b``.

    Non-skewed keys are self-joined in one shuffle that both sides reuse. Hot keys are detected by sampling and use a
    salted join. Both paths are exact, so misclassifying a borderline key does not affect the result.
    """

    def with_blocking_keys(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("key", F.explode(_blocking_keys(threshold)))
        return keyed.select(
            F.xxhash64("zipcode", "key").alias("key"),
            F.col("name_id").alias("name"),
            "size",
            "bits",
        )

    def build_join_sides(df: DataFrame) -> list[DataFrame]:
        return [
            df.withColumnsRenamed(
                {column: f"{column}_{side}" for column in ("name", "size", "bits")}
            )
            for side in "ab"
        ]

    sample_rate = min(1.0, _SAMPLES_PER_TILE / tile_size)
    sample_counts = (
        with_blocking_keys(names.sample(sample_rate, seed=0)).groupBy("key").count()
    )
    hot_keys = sample_counts.select(
        "key", F.ceil(F.col("count") / (sample_rate * tile_size)).alias("tiles")
    ).filter("tiles > 1")
    hot_keys = materialize(hot_keys, "crowded-keys")
    keyed = with_blocking_keys(names)
    non_skewed = join_small_table(keyed, hot_keys, ["key"], "left_anti").repartition(
        estimate_task_count(names, NAMES_PER_TASK), "key"
    )
    side_a, side_b = build_join_sides(non_skewed)
    hot_key_pairs = _tiled_join(
        *build_join_sides(join_small_table(keyed, hot_keys, ["key"], "inner")),
        "key",
        "name_b",
    )
    return side_a.join(side_b.hint("merge"), "key").unionByName(
        hot_key_pairs.drop("tile")
    )


def _find_similar_name_pairs(
    tokenized: DataFrame, min_similarity: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs of distinct names (``name_a``, ``name_b``) whose ``similarity`` is at least ``min_similarity``."""
    threshold = Fraction(min_similarity).limit_denominator(1000)
    total_size = F.col("size_a") + F.col("size_b")

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    names = _deduplicate_names(tokenized)
    # Size and fingerprint bounds prune nearly all false positives before the join emits a row for them.
    max_overlap = F.least(
        "size_a", "size_b", (total_size - F.bit_count(F.expr("bits_a ^ bits_b"))) / 2
    )
    filtered_pairs = (
        _generate_candidate_pairs(names, threshold, tile_size)
        .filter(meets_threshold(max_overlap))
        .filter("name_a < name_b")
    )
    candidates = filtered_pairs.select(
        "name_a", "size_a", "name_b", "size_b"
    ).distinct()
    for side in "ab":
        shared_trigrams = names.select("name_id", "shared").toDF(
            f"name_{side}", f"shared_{side}"
        )
        candidates = candidates.join(shared_trigrams, f"name_{side}")
    overlap = F.col("common")
    scored = candidates.withColumn(
        "common",
        with_pushdown_barrier(F.size(F.array_intersect("shared_a", "shared_b"))),
    )
    return scored.filter(meets_threshold(overlap)).select(
        "name_a", "name_b", (overlap / (total_size - overlap)).alias("similarity")
    )


def _expand_to_company_pairs(
    tokenized: DataFrame, similar_names: DataFrame, tile_size: int
) -> DataFrame:
    """Expand similar name pairs to company pairs, including companies with identical names."""
    company_counts = tokenized.groupBy("name_id").agg(F.count("*").alias("bearers"))
    name_pairs = similar_names.union(
        company_counts.filter("bearers > 1").select("name_id", "name_id", F.lit(1.0))
    )
    tile_counts = company_counts.select(
        F.col("name_id").alias("name_b"),
        F.ceil(F.col("bearers") / tile_size).alias("tiles"),
    )
    side_a = tokenized.select("name_id", COMPANY, "zipcode").toDF(
        "name_a", "company_a", "zipcode"
    )
    side_a = side_a.join(attach(name_pairs, tile_counts, ["name_b"]), "name_a")
    side_b = attach(
        tokenized.select("name_id", COMPANY).toDF("name_b", "company_b"),
        tile_counts,
        ["name_b"],
    )
    pairs = _tiled_join(side_a, side_b, "name_b", "company_b")
    is_canonical_pair = (F.col("name_a") != F.col("name_b")) | (
        F.col("company_a") < F.col("company_b")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least("company_a", "company_b").alias("number_a"),
        F.greatest("company_a", "company_b").alias("number_b"),
        "zipcode",
        "similarity",
    )


def find_similar_company_names(
    companies: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all pairs of companies with the same ``zipcode`` and a similar ``legal_name``.

    ``n`` companies with the same name produce ``n(n-1)/2`` pairs. If that output is too large, use
    :func:`group_similar_companies`, which represents them in ``n`` rows.
    """
    tokenized = _tokenize_company_names(companies)
    return _expand_to_company_pairs(
        tokenized, _find_similar_name_pairs(tokenized, threshold, tile_size), tile_size
    )


def group_similar_companies(
    companies: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Group companies into connected components by name similarity, each identified by its lowest enterprise number."""
    tokenized = _tokenize_company_names(companies)
    edges = materialize(
        to_undirected_edges(
            _find_similar_name_pairs(tokenized, threshold).select("name_a", "name_b")
        ),
        "similar-names",
    )
    components = connected_components(edges).withColumnRenamed("node", "name_id")
    members = attach(tokenized, components, ["name_id"]).withColumn(
        "component", F.coalesce("component", "name_id")
    )
    groups = members.groupBy("component").agg(
        F.min(COMPANY).alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = attach(members, groups.filter("group_size > 1"), ["component"], "inner")
    return grouped.select(COMPANY, "zipcode", "group_id", "group_size")
