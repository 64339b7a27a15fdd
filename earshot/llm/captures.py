"""Assemble web archive (WARC) records into transactions, with one nested row per capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.warc_files import payload_digest
from earshot.operators.duplicates import find_connected_components
from earshot.operators.joins import KeySalter, join_lookup
from earshot.sources.scratch import written

# Record types that contain or reference the captured content.
MAIN_TYPES = ("response", "revisit", "resource")

RECORDS_PER_ROW = 1_000


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group records into captures by following ``concurrent_to`` links in either direction, across files.

    Each row has ``capture_id``, the main record as ``response``, the arrays ``requests``, ``metadata`` and ``others``
    sorted by record id, and for a revisit the ``original`` that it refers to. Nested records keep all their input
    columns, of which ``record_id``, ``record_type``, ``concurrent_to`` and ``refers_to`` are required.

    A record is assigned to a directly linked main record, otherwise to the main record of a neighbour, otherwise to
    one reachable by a path of any length; ties go to the lowest id. Linked records with no main record share a row
    with a null ``response``. Records are deduplicated by id, and a null id is replaced by a content hash. A missing
    original is null, and any number of captures may revisit the same one. Payloads are never truncated, and empty
    input produces no rows.

    A capture is normally one row, with ``part`` 0. If it has more than ``records_per_row`` records, they are hashed
    into parts of about that size. ``response`` and ``original`` are null in the additional parts.
    """
    if records_per_row < 1:
        raise ValueError("records_per_row must be at least 1.")
    record_id = F.coalesce("record_id", F.sha2(F.to_json(F.struct("*")), 256))
    is_main = F.coalesce(F.col("record.record_type").isin(*MAIN_TYPES), F.lit(False))
    nested = records.select(record_id.alias("id"), F.struct("*").alias("record"))
    staged = written(nested.withColumn("is_main", is_main))

    members = staged.join(
        _salt_large_captures(written(_resolve_capture_ids(staged)), records_per_row),
        "id",
        "left",
    )
    capture_id = F.when(F.col("is_main"), F.col("id")).otherwise(
        F.coalesce("owner", "id")
    )
    part = F.when(F.col("is_main"), 0).otherwise(F.zeroifnull("part"))
    grouped = members.groupBy(capture_id.alias("capture_id"), part.alias("part")).agg(
        F.sort_array(F.collect_set(F.struct("id", "is_main", "record"))).alias(
            "members"
        )
    )
    deduplicated_members = F.expr(
        "filter(members, (one, at) -> NOT one.id <=> get(members, at - 1).id)"
    )
    captures = grouped.withColumn("members", deduplicated_members).selectExpr(
        "capture_id",
        "part",
        "get(filter(members, one -> one.is_main), 0).record AS response",
        "filter(members.record, one -> one.record_type = 'request') AS requests",
        "filter(members.record, one -> one.record_type = 'metadata') AS metadata",
        "filter(members, one -> NOT one.is_main AND nvl(one.record.record_type, '') NOT IN ('request', 'metadata'))"
        ".record AS others",
    )
    originals = written(
        _resolve_revisits(staged).withColumn("part", F.lit(0).cast("long"))
    )
    return captures.join(originals, ["capture_id", "part"], "left")


def build_capture_report(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Report the size and recomputed digest of each archived page's full payload, and the page a revisit refers to.

    A page's id is the lowest ``page-id`` field among its metadata records.
    """
    page_id = F.regexp_extract(
        F.col("payload").cast("string"), r"(?m)^page-id: (\S+)", 1
    ).try_cast("long")
    record_summaries = records.select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", payload_digest("payload")).alias(
            "payload_digest"
        ),
        F.when(F.col("record_type") == "metadata", page_id).alias("page_id"),
    )
    agg_exprs = [
        "min(array_min(metadata.page_id)) AS page_id",
        "max(nvl(original, response).payload_bytes) AS payload_bytes",
        "max(nvl(original, response).payload_digest) AS payload_digest",
        "max(response.record_type) AS record_type",
        "max(response.refers_to) AS original_id",
        "sum(size(requests)) AS n_requests",
    ]
    pages = (
        assemble_captures(record_summaries, records_per_row)
        .groupBy("capture_id")
        .agg(*map(F.expr, agg_exprs))
    )
    pages = written(pages.filter("record_type IS NOT NULL"))
    revisited = pages.selectExpr("capture_id AS original_id", "page_id AS refers_to")
    revisited = written(
        revisited.join(pages.select("original_id").distinct(), "original_id", "semi")
    )
    return join_lookup(
        pages, revisited, ["original_id"], spread_by=["capture_id"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_requests",
    )


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each linked record ``id`` to its capture id, returned as ``owner``."""
    references = records.select("id", F.explode("record.concurrent_to").alias("other"))
    edges = references.union(references.select("other", "id"))
    # Most records may reference the same id. Edges are symmetric, so one count finds the hot keys on both sides.
    salter = KeySalter(edges, ["other"])

    def join_edges_to(
        targets: DataFrame, candidate_edges: DataFrame, how: str = "semi"
    ) -> DataFrame:
        replicated = salter.copy(targets.withColumnRenamed("id", "other"))
        return salter.spread(candidate_edges, ["id"]).join(replicated, salter.key, how)

    main_ids = records.filter("is_main").select("id")
    direct_owners = written(
        join_edges_to(main_ids, edges).groupBy("id").agg(F.min("other").alias("owner"))
    )

    unresolved = written(
        records.filter("NOT is_main")
        .select("id")
        .join(direct_owners, "id", "anti")
        .distinct()
    )
    if unresolved.isEmpty():
        return direct_owners
    unresolved_edges = written(
        join_edges_to(unresolved, edges).selectExpr("other AS id", "id AS other")
    )
    neighbour_owners = (
        join_edges_to(direct_owners, unresolved_edges, "inner")
        .groupBy("id")
        .agg(F.min("owner").alias("owner"))
    )

    # Resolve the rest by connected components. Each pass halves the paths, so long chains and cycles are supported.
    components = find_connected_components(
        join_edges_to(unresolved, unresolved_edges)
        .filter("id > other")
        .selectExpr("id node", "other parent")
    )
    members = unresolved.join(components, F.expr("id = node"), "left").selectExpr(
        "id", "coalesce(parent, id) AS chain"
    )
    members = written(members.join(neighbour_owners, "id", "left"))
    component_owners = written(
        members.groupBy("chain").agg(F.min("owner").alias("reached"))
    )
    indirect_owners = join_lookup(
        members, component_owners, ["chain"], spread_by=["id"]
    )
    return direct_owners.union(
        indirect_owners.selectExpr("id", "coalesce(owner, reached, chain)")
    )


def _salt_large_captures(owners: DataFrame, records_per_row: int) -> DataFrame:
    """Add a ``part`` salt for captures with more than ``records_per_row`` records; it is null for all others."""
    large_captures = written(
        owners.groupBy("owner").count().filter(F.col("count") > records_per_row)
    )
    with_counts = join_lookup(owners, large_captures, ["owner"], spread_by=["id"])
    return with_counts.selectExpr(
        "id", "owner", f"pmod(xxhash64(id), ceil(count / {records_per_row})) AS part"
    )


def _resolve_revisits(records: DataFrame) -> DataFrame:
    """Look up the ``original`` record of each revisit, keyed by ``capture_id``.

    The join may be skewed, since most captures can revisit the same page.
    """
    revisits = (
        records.filter("is_main")
        .selectExpr("id AS capture_id", "record.refers_to AS id")
        .dropna()
        .distinct()
    )
    referenced = records.join(revisits.select("id").distinct(), "id", "semi")
    originals = written(referenced.groupBy("id").agg(F.min("record").alias("original")))
    return join_lookup(
        revisits, originals, ["id"], spread_by=["capture_id"], how="inner"
    ).drop("id")
