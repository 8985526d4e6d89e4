"""Corporate groups and ownership hierarchies, derived from the links declared on company pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.graph import (
    find_root_nodes,
    connected_components,
    symmetrize_edges,
    to_undirected_edges,
)
from firmlake.operators.kpis import deduplicate_yearly_filings
from firmlake.operators.merges import attach
from firmlake.operators.picks import first_per_key
from firmlake.operators.registry import COMPANY
from firmlake.scratch import materialize

SUBSIDIARY_OF = "Filiale de"
GROUP_AMOUNTS = ("revenue", "net_result", "equity", "financial_debt")


def find_corporate_groups(links: DataFrame) -> DataFrame:
    """Assign each linked company to a group: its connected component across all link types."""
    edges = materialize(
        to_undirected_edges(links.select(COMPANY, "linked_number")), "links"
    )
    members = connected_components(edges)
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("neighbour_count"))
    )
    return attach(members.join(degrees, "node"), sizes, ["component"]).select(
        F.col("node").alias(COMPANY),
        F.col("component").alias("group_id"),
        "group_size",
        "neighbour_count",
    )


def find_ultimate_parents(links: DataFrame) -> DataFrame:
    """Return each subsidiary with its first declared parent and the ultimate parent of that chain."""
    parent_links = links.filter(
        (F.col("link_type") == SUBSIDIARY_OF)
        & (F.col("linked_number") != F.col(COMPANY))
    )
    parents = (
        first_per_key(parent_links, [COMPANY], "position")
        .select(COMPANY, "linked_number")
        .toDF("node", "parent")
    )
    hierarchy = find_root_nodes(parents).toDF(
        COMPANY, "parent_number", "ultimate_parent", "depth"
    )
    return hierarchy.withColumn("is_circular", F.col("ultimate_parent").isNull())


def aggregate_group_financials(parents: DataFrame, kpis: DataFrame) -> DataFrame:
    """Sum financials by ultimate parent (see :func:`find_ultimate_parents`) and year, using one filing per member.

    No ownership weighting or intercompany elimination is applied. Companies with circular ownership are excluded.
    """
    subsidiaries = parents.dropna(subset="ultimate_parent").select(
        COMPANY, "ultimate_parent"
    )
    members = subsidiaries.union(
        subsidiaries.select("ultimate_parent", "ultimate_parent").distinct()
    )
    sizes = members.groupBy("ultimate_parent").agg(F.count("*").alias("member_count"))
    totals = (
        deduplicate_yearly_filings(kpis)
        .join(members, COMPANY)
        .groupBy("ultimate_parent", "fiscal_year")
        .agg(
            F.count("*").alias("filing_members"),
            F.count("revenue").alias("with_revenue"),
            F.count_if(F.col("net_result") < 0).alias("loss_makers"),
            *[
                F.zeroifnull(F.sum(amount)).alias(f"total_{amount}")
                for amount in GROUP_AMOUNTS
            ],
        )
    )
    return totals.join(sizes, "ultimate_parent").select(
        *totals.columns[:2], "member_count", *totals.columns[2:]
    )
