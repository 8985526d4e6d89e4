"""Entity resolution for spelling variants of officer names.

Source pages provide only a name, so people who share one are indistinguishable. The rules favor
precision over recall, since a false match would attribute companies to the wrong person.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.text import normalize_words, strip_accents
from firmlake.operators.graph import find_root_nodes
from firmlake.operators.merges import attach
from firmlake.operators.picks import first_per_key
from firmlake.operators.registry import COMPANY
from firmlake.scratch import materialize


@dataclass(frozen=True)
class TypoRules:
    """Thresholds for treating a single-character deletion as a typo rather than a different person.

    The full name and affected word need at least ``shortest_name`` and ``shortest_word`` characters. The two names
    must also share a company, or the short spelling must be rare: the full name has at least ``name_ratio`` times
    as many mandates and, across all names, the full word has at least ``word_ratio`` times as many.
    """

    shortest_name: int = 10
    shortest_word: int = 4
    name_ratio: float = 2
    word_ratio: float = 5


def name_key(name: Column | str) -> Column:
    """Normalize a name into a match key that ignores case, accents, punctuation and word order."""
    return F.array_join(
        F.sort_array(F.split(normalize_words(strip_accents(name)), " ")), " "
    )


def _words(mandates: DataFrame) -> DataFrame:
    """Explode name keys into words, with a hash of the other words (``rest``) and mandate counts per key and word."""
    names = (
        mandates.groupBy("key")
        .agg(F.count("*").alias("name_uses"))
        .withColumn("words", F.split("key", " "))
    )
    hash_sum = F.aggregate(
        "words", F.lit(0).cast("decimal(38)"), lambda acc, word: acc + F.xxhash64(word)
    )
    name_features = names.withColumns(
        {"name": F.sha2("key", 256), "letters": F.length("key"), "whole": hash_sum}
    )
    words = name_features.select(
        "name", "letters", "name_uses", "whole", F.explode("words").alias("word")
    )
    words = words.withColumn(
        "rest", F.xxhash64(F.col("whole") - F.xxhash64("word"))
    ).drop("whole")
    word_counts = words.groupBy("word").agg(F.sum("name_uses").alias("word_uses"))
    return materialize(attach(words, word_counts, ["word"]), "words")


def _word_hash(word: Column) -> Column:
    """XOR a word's (character, position) hashes, so :func:`_explode_deletion_hashes` can derive deletion variants."""
    char_hashes = F.transform(
        F.split(word, ""), lambda char, index: F.xxhash64(char, index)
    )
    return F.aggregate(
        char_hashes,
        F.lit(0).cast("long"),
        lambda acc, char_hash: acc.bitwiseXOR(char_hash),
    )


def _explode_deletion_hashes(words: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per single-character deletion of each ``word``, hashed as ``form``, in linear time."""
    exploded_chars = F.posexplode(F.split("word", "")).alias("place", "letter")
    chars = (
        words.select(*keep_columns, "word")
        .distinct()
        .withColumn("own", F.xxhash64("word"))
        .select(*keep_columns, "own", exploded_chars)
    )
    char_hash = F.xxhash64("letter", "place")
    shifted_hash = F.xxhash64("letter", F.col("place") - 1)
    word_window = Window.partitionBy(*keep_columns, "own")
    prefix_correction = F.bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(
        word_window.orderBy("place")
    )
    return chars.select(
        *keep_columns,
        F.bit_xor(shifted_hash)
        .over(word_window)
        .bitwiseXOR(prefix_correction)
        .bitwiseXOR(char_hash)
        .alias("form")
    )


def _find_typo_matches(mandates: DataFrame, rules: TypoRules) -> DataFrame:
    """Return (``node``, ``parent``, ``matched_by``) for each name that is a typo of exactly one other name.

    Names are joined on the hashes of their single-character deletion variants, avoiding pairwise comparison.
    """
    words, word = _words(mandates), F.col("word")
    meets_min_length = (F.col("letters") >= rules.shortest_name) & (
        F.length(word) >= rules.shortest_word
    )
    usage = F.struct("name", "name_uses", "word_uses")
    deletion_hashes = _explode_deletion_hashes(
        words.filter(meets_min_length & ~word.rlike("[0-9]")).withColumn("full", usage),
        "rest",
        "full",
    )
    word_hashes = words.select(
        "rest", _word_hash(word).alias("form"), usage.alias("short")
    )
    is_rare = (
        F.col("full.name_uses") >= rules.name_ratio * F.col("short.name_uses")
    ) & (F.col("full.word_uses") >= rules.word_ratio * F.col("short.word_uses"))
    grouped_pairs = deletion_hashes.join(word_hashes, ["rest", "form"]).groupBy(
        F.col("short.name").alias("node")
    )
    candidates = grouped_pairs.agg(
        F.min("full.name"), F.max("full.name"), F.max(is_rare)
    ).toDF("node", "parent", "rival", "rare")
    unambiguous = materialize(candidates.filter("parent = rival"), "possible-slips")

    name_companies = mandates.select(F.sha2("key", 256), COMPANY)
    candidate_companies = name_companies.toDF("node", COMPANY).join(unambiguous, "node")
    shared_companies = candidate_companies.join(
        name_companies.toDF("parent", COMPANY), ["parent", COMPANY], "left_semi"
    )
    company_matches = shared_companies.select(
        "node", F.lit("shared company").alias("shared")
    ).distinct()
    match_reason = F.coalesce("shared", F.when(F.col("rare"), "rare spelling")).alias(
        "matched_by"
    )
    return materialize(
        unambiguous.join(company_matches, "node", "left")
        .select("node", "parent", match_reason)
        .dropna(),
        "slips",
    )


def resolve_officer_identities(
    mentions: DataFrame, rules: TypoRules = TypoRules()
) -> DataFrame:
    """Resolve (company, ``officer_name``) mentions to one row per person and company.

    Names resolve to the same person if they share a :func:`name_key` or match as a typo under ``rules``.
    ``person_name`` is the most frequent spelling of the full name, and ``name_on_page`` the most frequent at that
    company. ``matched_by`` gives the match reason: ``same name``, ``shared company`` or ``rare spelling``.
    ``company_count`` and ``spelling_count`` are totals per person.
    """
    mention_counts = mentions.groupBy(COMPANY, "officer_name").agg(
        F.count("*").alias("mentions")
    )
    spellings = materialize(
        mention_counts.withColumn("key", name_key("officer_name")), "officers"
    ).filter("key != ''")
    typos = _find_typo_matches(spellings.select("key", COMPANY).distinct(), rules)
    canonical_names = (
        find_root_nodes(typos.select("node", "parent"))
        .join(typos, "node")
        .select("node", "top", "matched_by")
    )
    matched = attach(
        spellings.withColumn("node", F.sha2("key", 256)), canonical_names, ["node"]
    )
    resolved = materialize(
        matched.withColumn("person_id", F.substring(F.coalesce("top", "node"), 1, 24)),
        "persons",
    )

    spelling_counts = resolved.groupBy("person_id", "officer_name", "top").agg(
        F.sum("mentions").alias("mentions")
    )
    spelling_priority = F.struct(
        F.col("top").isNotNull(), -F.col("mentions"), "officer_name"
    )
    names = spelling_counts.groupBy("person_id").agg(
        F.min_by("officer_name", spelling_priority).alias("person_name"),
        F.count("*").alias("spelling_count"),
    )
    mandates = first_per_key(
        resolved, ["person_id", COMPANY], -F.col("mentions"), "officer_name"
    )
    persons = names.join(
        mandates.groupBy("person_id").agg(F.count("*").alias("company_count")),
        "person_id",
    )
    return attach(mandates, persons, ["person_id"]).select(
        "person_id",
        "person_name",
        COMPANY,
        F.col("officer_name").alias("name_on_page"),
        F.coalesce("matched_by", F.lit("same name")).alias("matched_by"),
        "company_count",
        "spelling_count",
    )
