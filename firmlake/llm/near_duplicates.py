"""Near-duplicate document clustering using MinHash LSH, candidate verification and connected components.

1. Sketch every text in one scan. Deduplicate documents with identical shingle sets, keeping the lowest id.
2. Bucket the sets whose signatures match on a whole band. The buckets of one duplicate cluster share a
   grouping key, ``site``, so that a text is shuffled about once rather than once per band or pair.
3. Verify the candidates, several sites per task, emitting one edge per document rather than all pairs.
4. Compute connected components from the edges with alternating large-star and small-star steps.

A site too large for one task is split into chunks. Candidates left unresolved within the chunks are then
compared one tile (pair of chunks) at a time, so no candidate is dropped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import list_array
from firmlake.llm.blocks import Texts, map_text_blocks, sanitize_utf8
from firmlake.llm.findings import drop_documents
from firmlake.llm.minhash import MinHash
from firmlake.operators.graph import connected_components, to_undirected_edges
from firmlake.operators.merges import attach, join_small_table
from firmlake.scratch import materialize

# About 12 MB of text and 16 MB of shingles. A task holds one or two chunks at a time.
CHUNK_SHINGLES = 2_000_000


def near_duplicate_classes(
    docs: DataFrame, minhash: MinHash = MinHash(), chunk_shingles: int = CHUNK_SHINGLES
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the lowest id in the connected component, and that document is the one kept. A null or
    blank text has no shingles and no matches. A row with a null id has no matches and no component, and is
    kept. Duplicate rows get the same result. ``chunk_shingles`` bounds memory without affecting the result.
    Empty input gives empty output. A very long text is sketched whole, using memory proportional to its word count.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = map_text_blocks(
        minhash.sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*"),
        "sketches",
    )
    distinct_sets = (
        sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.first("n_shingles") + minhash.n_hashes).alias("weight"),
            F.first("buckets").alias("buckets"),
        )
    )
    components = _CandidateVerifier(texts, minhash, chunk_shingles).components(
        _candidates(distinct_sets)
    )

    doc_nodes = attach(
        sketches,
        distinct_sets.select("digest", F.col("doc_id").alias("node")),
        ["digest"],
    )
    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")
    )
    return attach(doc_nodes, components, ["node"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return only the documents that :func:`near_duplicate_classes` marks as ``kept``."""
    return drop_documents(
        docs, near_duplicate_classes(docs, minhash).filter(~F.col("kept"))
    )


def _candidates(sketches: DataFrame) -> DataFrame:
    """Return (``bucket``, ``doc_id``, ``weight``, ``site``) for all LSH buckets with more than one member.

    A bucket's site is the lowest id in any bucket it shares a member with, which co-locates a cluster's buckets.
    """
    entries = sketches.select("doc_id", "weight", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
    )
    matched = attach(
        entries, buckets.filter("lowest < highest").drop("highest"), ["bucket"], "inner"
    )
    members = materialize(
        matched.withColumn(
            "lowest", F.min("lowest").over(Window.partitionBy("doc_id"))
        ),
        "members",
    )
    return attach(
        members.drop("lowest"),
        members.groupBy("bucket").agg(F.min("lowest").alias("site")),
        ["bucket"],
    )


def _filter_cross_component_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the rows whose key occurs in more than one ``component``."""
    shared_keys = (
        df.groupBy(keys)
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return attach(df, shared_keys, keys, "left_semi")


class _CandidateVerifier:
    """Verifies LSH candidates against their full texts, in tasks of bounded size."""

    def __init__(self, texts: DataFrame, minhash: MinHash, chunk_shingles: int):
        self.texts = texts
        self.scheme = minhash
        self.chunk_shingles = chunk_shingles

    def components(self, candidates: DataFrame) -> DataFrame:
        """Return (``node``, ``component``) for every candidate with a verified match."""
        site_docs = candidates.select("site", "doc_id", "weight").distinct()
        chunk_counts = site_docs.groupBy("site").agg(
            self._chunks_for(F.col("weight")).alias("chunks")
        )
        site_docs = materialize(attach(site_docs, chunk_counts, ["site"]), "visitors")
        # Assign each document to two random chunks of its site so that large clusters connect across chunks.
        chunks = [
            F.pmod(F.xxhash64("doc_id", F.lit(salt)), "chunks") for salt in range(2)
        ]
        tiles = F.array_distinct(
            F.array(*[F.xxhash64("site", chunk) for chunk in chunks])
        )
        components = _find_components(
            self._edges(site_docs.withColumn("component", F.col("doc_id")), tiles)
        )

        oversized_sites = site_docs.filter("chunks > 1").select("site").distinct()
        if oversized_sites.isEmpty():
            return components
        components = materialize(components, "components")
        labelled = attach(candidates, oversized_sites, ["site"], "left_semi").join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        unresolved = self._undecided(
            labelled.withColumn("component", F.coalesce("component", "doc_id"))
        )
        return _find_components(
            self._edges_across_chunks(unresolved).unionByName(components)
        )

    def _undecided(self, candidates: DataFrame) -> DataFrame:
        """Return the documents that could still match another component in their site.

        They must share a bucket with another component, and enough of their shingles must occur in other components.
        The second filter prunes, in linear time, the many documents that have only boilerplate in common.
        """
        minhash = self.scheme
        doc_columns = ["site", "doc_id", "component", "weight"]

        def compute_shingles(texts: Texts) -> pa.Array:
            shingles, offsets = minhash.shingle_sets(texts)
            return list_array(shingles.view(np.int64), offsets)

        site_docs = materialize(
            _filter_cross_component_keys(candidates, ["bucket"])
            .select(doc_columns)
            .distinct(),
            "undecided",
        )
        shingle_sets = join_small_table(
            self.texts, site_docs, ["doc_id"], "inner"
        ).select(
            *doc_columns,
            map_text_blocks(compute_shingles, "array<long>").alias("shingles"),
        )
        shingles = materialize(shingle_sets, "shingles").select(
            *doc_columns, F.explode("shingles").alias("shingle")
        )
        overlap_counts = (
            _filter_cross_component_keys(shingles, ["site", "shingle"])
            .groupBy(doc_columns)
            .count()
        )
        meets_threshold = 100 * F.col("count") >= minhash.percent * (
            F.col("weight") - minhash.n_hashes
        )
        return materialize(
            overlap_counts.filter(meets_threshold).select(doc_columns), "undecided"
        )

    def _edges_across_chunks(self, site_docs: DataFrame) -> DataFrame:
        """Compare all chunk pairs in a site, except those within its largest component, which are already connected."""
        weights = site_docs.groupBy("site", "component").agg(
            F.sum("weight").alias("weight")
        )
        largest = weights.groupBy("site").agg(
            F.max(F.struct("weight", "component"))["component"].alias("core")
        )
        site_docs = attach(site_docs, largest, ["site"])
        in_largest = F.col("component") == F.col("core")
        counts = site_docs.groupBy("site").agg(
            self._chunks_for(F.when(~in_largest, F.col("weight")).otherwise(0)).alias(
                "outer"
            ),
            self._chunks_for(F.when(in_largest, F.col("weight")).otherwise(0)).alias(
                "inner"
            ),
        )
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        doc_hash = F.xxhash64("doc_id")
        chunk = F.when(in_largest, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
            F.pmod(doc_hash, n_outer)
        )
        paired_chunks = F.sequence(
            F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        )
        tiles = F.transform(
            paired_chunks,
            lambda x: F.xxhash64("site", F.least(chunk, x), F.greatest(chunk, x)),
        )
        return self._edges(
            materialize(
                attach(site_docs, counts, ["site"]).filter(n_outer > 0), "visitors"
            ),
            tiles,
        )

    def _edges(self, site_docs: DataFrame, tiles: Column) -> DataFrame:
        """Shuffle the texts of materialized ``site_docs`` to their ``tiles`` and return edges that merge components."""
        minhash = self.scheme

        def verify_batch(batch: pa.Table) -> pa.Table:
            old_labels = batch["component"].to_numpy()
            new_labels = minhash.merge_classes(Texts(batch["text"]), old_labels)
            return pa.table({"node": old_labels, "component": new_labels}).filter(
                old_labels != new_labels
            )

        # Most tiles hold only two or three texts, so group them into batches a fraction of the chunk size.
        total_weight = (
            site_docs.agg(F.sum(F.col("weight") * F.size(tiles))).first()[0] or 0
        )
        n_batches = 16 * total_weight // self.chunk_shingles + 1
        batches = F.array_distinct(
            F.transform(tiles, lambda tile: F.pmod(tile, F.lit(n_batches)))
        )
        batched = join_small_table(
            self.texts, site_docs, ["doc_id"], "inner"
        ).withColumn("batch", F.explode(batches))
        batched = batched.select("batch", "component", sanitize_utf8().alias("text"))
        return batched.groupBy("batch").applyInArrow(
            verify_batch, "node long, component long"
        )

    def _chunks_for(self, weight: Column) -> Column:
        return F.ceil(F.sum(weight) / self.chunk_shingles)


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(materialize(to_undirected_edges(edges), "links"))
