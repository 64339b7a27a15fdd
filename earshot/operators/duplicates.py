"""Detect duplicate reviews that cannot be identified by ``review_id`` alone."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.concurrency import run_concurrently
from earshot.operators.joins import join_lookup
from earshot.sources.scratch import checkpoint, checkpoint_iteration

CONTENT_COLUMNS = ("customer_name", "product_name", "review_text")


def content_hash() -> Column:
    """Hash customer, product and text with SHA-256 to avoid shuffling the full values. Null and '' hash differently."""
    return F.unhex(F.sha2(F.to_json(F.array(*CONTENT_COLUMNS)), 256))


def dedup_by_content(raw: DataFrame) -> DataFrame:
    """Keep the latest row per customer, product and text, with the group's row count as ``copies``.

    Dates are compared as strings, nulls last; ties are broken by the lowest id.
    """
    record = F.struct("id", "review_id", "customer_name", "product_name", "review_date")
    latest_record = F.max_by(record, F.struct("review_date", F.bitwise_not("id")))
    groups = raw.groupBy(content_hash()).agg(
        latest_record.alias("newest"), F.count("*").alias("copies")
    )
    return groups.select("newest.*", "copies")


def find_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Group rows transitively by review ID or content; return each row's ``group_id`` (minimum id) and ``group_size``.

    Each row is linked only to the minimum id for each of its two keys, not to every duplicate. Connected
    components run on those ids alone, so the graph stays small even if a review has a billion duplicates.
    """
    is_complete = F.expr(" AND ".join(f"{name} != ''" for name in CONTENT_COLUMNS))
    rows = checkpoint(
        raw.select(
            "id",
            F.expr("nullif(review_id, '') AS code"),
            F.when(is_complete, content_hash()).alias("content"),
        )
    )
    keys = ("code", "content")
    linked = rows
    for key, min_ids in zip(
        keys,
        run_concurrently(
            raw.sparkSession,
            [partial(_get_min_duplicate_ids, rows, key) for key in keys],
        ),
    ):
        linked = join_lookup(linked, min_ids, [key], spread_by=["id"])
    linked = checkpoint(
        linked.selectExpr(
            "id",
            "coalesce(least(first_by_code, first_by_content), id) AS node",
            "greatest(first_by_code, first_by_content) AS other",
        )
    )
    edges = linked.filter("other > node").selectExpr("other AS node", "node AS parent")
    grouped = join_lookup(
        linked, find_connected_components(edges), ["node"], spread_by=["id"]
    )
    grouped = grouped.selectExpr("id", "coalesce(parent, node) AS group_id")
    group_sizes = checkpoint(grouped.groupBy("group_id").count().filter("count > 1"))
    with_sizes = join_lookup(grouped, group_sizes, ["group_id"], spread_by=["id"])
    return with_sizes.selectExpr("id", "group_id", "coalesce(count, 1) AS group_size")


def _get_min_duplicate_ids(rows: DataFrame, key: str) -> DataFrame:
    """Return the minimum id for each duplicated, non-null value of ``key``."""
    groups = (
        rows.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    return checkpoint(
        groups.filter("copies > 1").selectExpr(key, f"first AS first_by_{key}")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components, given edges from a ``node`` to a ``parent`` with a lower id.

    The result maps each non-root node to its root, the component's minimum id. Each iteration points a node
    at its grandparent and links its other parents to its minimum parent, halving path lengths
    (Liu and Tarjan, SOSA 2019).
    """
    edges = checkpoint(edges.distinct())
    for iteration in count():
        min_parents = checkpoint(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        grandparents = min_parents.selectExpr("node AS parent", "lowest AS grandparent")
        joined = join_lookup(edges, min_parents, ["node"], spread_by=["parent"])
        joined = join_lookup(joined, grandparents, ["parent"], spread_by=["node"])
        updated_edges = joined.selectExpr(
            "if(parent = lowest, node, lowest) AS one",
            "coalesce(grandparent, parent) AS other",
            "parent != lowest OR grandparent IS NOT NULL AS moved",
        )
        next_edges = checkpoint_iteration(
            updated_edges.filter("one != other")
            .groupBy(
                F.expr("greatest(one, other) AS node"),
                F.expr("least(one, other) AS parent"),
            )
            .agg(F.bool_or("moved").alias("moved")),
            iteration,
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges
