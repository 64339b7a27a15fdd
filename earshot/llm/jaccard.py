"""Exact Jaccard self-join over word shingles using a token-group matrix (Li, Yu and Koudas, VLDB 2021).

A set's overlap with a group's token union is an upper bound on its overlap with any member, so most groups can be
pruned. The join applies this bound from coarse to fine, and no step introduces false negatives:

1. Identical sets are deduplicated.
2. Each set is compared with the union of all others. Most have too many unique tokens to match any other set.
3. The rest are partitioned into families of similar sets. Members that match their family's hub (its representative)
   are connected without pairwise comparison. Each family is sorted by the hub tokens its members lack and split into
   groups of bounded size, each stored with its token union.
4. The matrix columns of the rarest tokens identify candidate group pairs. Their unions are compared before any member
   is fetched. Each query's overlap with the union is then counted, and only qualifying queries are compared with the
   group's members.
5. Each group is first compared only with its nearest neighbours. This connects most of a large family, which is then
   regrouped by component so that only groups not yet connected are compared.

The cost for near-duplicates and templated text therefore grows with the number of documents rather than pairs. It is
quadratic in the number of groups only when very many sets fall just below the threshold and remain unconnected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.batches import use_small_batches
from earshot.llm.columns import select_id_and_text, unwrap_rows, wrap_rows
from earshot.llm.token_groups import (
    contract_links,
    probe_groups,
    shingle_texts,
    meets_jaccard_threshold,
)
from earshot.operators.duplicates import find_connected_components
from earshot.operators.joins import fits_broadcast, join_lookup
from earshot.operators.ordering import with_row_number
from earshot.sources.scratch import written

# Target group size in tokens. A fixed overhead per member limits how many small sets fit in one group.
GROUP_WEIGHT = 1 << 17
MEMBER_WEIGHT = 128

LINKS_PER_TASK = 1_000_000

# A token is common if MIN_SAMPLED or more sets in a 1-in-SAMPLE_STEP sample contain it. Its frequency is estimated.
SAMPLE_STEP = 64
MIN_SAMPLED = 4
MAX_COMMON = 100_000

# Families are sorted by up to GAPS hub tokens that each member lacks, in slices of at least SLICE_ROWS rows.
GAPS, SLICE_ROWS = 8, 128

# Tiers within a family. CORE sets match the hub. FRINGE sets have so many unique tokens that they can only match
# smaller sets, and therefore never another FRINGE set. All other sets are RIM.
CORE, RIM, FRINGE = range(3)


def find_similarity_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates. Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``n_rows``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A document's set holds its distinct shingles of
    ``shingle_words`` words, or a single shingle if it is shorter; shingles are compared by 64-bit hash. Two
    documents match if their Jaccard similarity is at least ``min_percent``, and ``component_id`` is the minimum id
    in the resulting connected component.

    Texts that are null or have no words never match. For an id with several rows (``n_rows``), one text is chosen
    deterministically. A null id never matches and has a null component. Long texts are never truncated, empty input
    returns no rows, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1, and min_percent from 1 to 100."
        )
    use_small_batches(docs.sparkSession)
    texts = select_id_and_text(docs)
    signatures = written(
        shingle_texts(texts, shingle_words, share=0)
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("n", "high", "low")).alias("set"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "set.*", "n_rows")
    )
    sets = _find_candidate_sets(texts, signatures, shingle_words, min_percent)
    can_broadcast = fits_broadcast(sets)
    candidates = sets.filter("NOT alone").selectExpr(
        "node AS doc_id", "high AS wanted", "n_rows > 1 AS repeated"
    )
    full_sets = shingle_texts(
        join_lookup(texts, candidates, ["doc_id"], ["text"], "inner", can_broadcast),
        shingle_words,
    )
    full_sets = written(
        full_sets.filter("high = wanted").select("doc_id", "n", "tokens", "repeated")
    )
    full_sets = full_sets.filter("NOT repeated").union(
        full_sets.filter("repeated").dropDuplicates(["doc_id"])
    )
    components = _cluster_similar_sets(
        _sort_tokens_by_frequency(full_sets, min_percent), min_percent
    )

    doc_nodes = join_lookup(
        signatures,
        sets.drop("n_rows"),
        ["n", "high", "low"],
        spread_by=["doc_id"],
        small=can_broadcast,
    )
    return join_lookup(
        doc_nodes, components, ["node"], spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "n AS n_shingles",
        "nvl2(doc_id, coalesce(parent, node, doc_id), NULL) AS component_id",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each similarity component. Preserves all columns.

    Rows with a null id or no words are retained, except that a duplicated id keeps only one row. Empty input returns
    no rows.
    """
    components = find_similarity_components(docs, shingle_words, min_percent)
    duplicates = written(
        components.filter(
            "doc_id != component_id OR (doc_id = component_id AND n_rows > 1)"
        )
    )
    rows = wrap_rows(docs, F.col("doc_id").cast("long"))
    deduplicated = join_lookup(
        rows, duplicates.select("doc_id"), ["doc_id"], ["row.text"], "anti"
    )

    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = join_lookup(
            rows, repeated_ids, ["doc_id"], ["row.text"], "semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("doc_id").agg(
                F.max_by("row", F.struct("row.text")).alias("row")
            )
        )
    return unwrap_rows(deduplicated)


def _max_missing_tokens(min_percent: int) -> Column:
    """Return the maximum number of tokens from a set of size ``n`` that a matching set can lack."""
    return F.expr(f"n * {100 - min_percent} div 100")


def _find_candidate_sets(
    texts: DataFrame, signatures: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the distinct sets that have exact duplicates or may match another, with their minimum id as ``node``.

    A set cannot match (``alone``) if it has more than ``_max_missing_tokens`` tokens found in no other set. Any subset
    of tokens can prove this, so only a hash range covering twice the allowed missing fraction is shuffled. Sets that
    this sample cannot rule out continue with all their tokens.
    """
    unique_token_counts = (
        shingle_texts(
            texts.select("text"), shingle_words, share=2 * (100 - min_percent) / 100
        )
        .select("high", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("high").alias("high"), F.max("high").alias("last"))
        .filter("high = last")
        .groupBy("high")
        .count()
    )
    return written(
        signatures.filter("n > 0 AND doc_id IS NOT NULL")
        .groupBy("n", "high", "low")
        .agg(
            F.min("doc_id").alias("node"),
            F.min_by("n_rows", "doc_id").alias("n_rows"),
            F.count("*").alias("copies"),
        )
        .join(unique_token_counts, "high", "left")
        .withColumn("alone", F.zeroifnull("count") > _max_missing_tokens(min_percent))
        .filter("copies > 1 OR NOT alone")
        .drop("count", "copies")
    )


def _sort_tokens_by_frequency(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the sets that can still match, with the ``tokens`` they share with any other set, rarest first.

    ``probes`` is the prefix filter length: two similar sets share a token within their prefixes. A set's ``family``
    is its minimum token of near-median frequency, which excludes both its own edits and widespread boilerplate.
    ``fit`` is the fraction of such tokens in the set, and the member with the highest becomes the family's hub.
    """
    sorted_sets = (
        _find_shared_tokens(sets)
        .groupBy("doc_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared"))
        .withColumn(
            "probes",
            _max_missing_tokens(min_percent) + 1 - (F.col("n") - F.size("shared")),
        )
        .filter("probes > 0")
        .withColumn("median", F.expr("shared[size(shared) div 2].count"))
        .withColumn(
            "typical",
            F.expr(
                "filter(shared, one -> 2 * one.count > median AND one.count < 2 * median).token"
            ),
        )
    )
    family_expr = "array_min(typical) AS family"
    fit_expr = "size(typical) / n AS fit"
    return written(
        sorted_sets.selectExpr(
            "doc_id", "n", "shared.token AS tokens", "probes", family_expr, fit_expr
        )
    )


def _find_shared_tokens(sets: DataFrame) -> DataFrame:
    """Return one row per set and ``token`` shared with another set, with the ``count`` of sets that contain it.

    Postings are shuffled once and counted per token. Common tokens would cause skew, so they are salted by set id
    and use estimated counts. Counts only determine the token order, and any order finds the same matches.
    """
    postings = sets.select("doc_id", "n", F.explode("tokens").alias("token"))
    sample_counts = (
        postings.filter(F.xxhash64("doc_id") % SAMPLE_STEP == 0)
        .groupBy("token")
        .count()
    )
    common_tokens = (
        sample_counts.filter(F.col("count") >= MIN_SAMPLED)
        .orderBy(F.desc("count"), "token")
        .limit(MAX_COMMON)
    )
    common_tokens = F.broadcast(
        written(common_tokens.withColumn("count", F.col("count") * SAMPLE_STEP))
    )
    window_count = F.count("*").over(
        Window.partitionBy("token", F.when(F.isnotnull("count"), F.col("doc_id")))
    )
    return (
        postings.join(common_tokens, "token", "left")
        .withColumn("count", F.coalesce("count", window_count))
        .filter("count > 1")
    )


def _cluster_similar_sets(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the same result as running ``_find_connected_components`` on all similar pairs of ``sets``."""
    hub = F.max_by(
        F.struct("doc_id", "n", "tokens"), F.struct("fit", F.bitwise_not("doc_id"))
    )
    hubs = written(sets.groupBy("family").agg(hub.alias("hub")))
    members = written(
        _assign_subgroups(join_lookup(sets, hubs, ["family"], ["doc_id"]), min_percent)
    )

    # Length filter bounds: ``smallest`` is a tier's minimum set size, and ``reach`` the largest size it can match.
    tiers = members.groupBy("kin").agg(
        F.sum("load").alias("weight"),
        F.min("n").alias("smallest"),
        F.expr(
            f"max(size(tokens) * {100 + min_percent}L div {min_percent} - n) AS reach"
        ),
    )
    prefixes = members.selectExpr("doc_id", "kin", "slice(tokens, 1, probes) AS probes")
    tier_pairs = _find_candidate_tier_pairs(
        join_lookup(prefixes, written(tiers), ["kin"], spread_by=["doc_id"]),
        hubs,
        min_percent,
    )

    core_edges = members.filter(f"kin.tier = {CORE} AND doc_id != kin.hub").selectExpr(
        "doc_id AS node", "kin.hub AS parent"
    )
    hub_edges = tier_pairs.filter("joined").selectExpr(
        "asking.kin.hub AS node", "asked.kin.hub AS parent"
    )
    pairs = tier_pairs.filter("NOT joined")
    unlabelled = _filter_paired_members(members, pairs).withColumn(
        "label", F.lit(None).cast("long")
    )
    nearest_edges = probe_groups(
        _build_comparison_tiles(unlabelled, pairs, min_percent, nearest_only=True),
        min_percent,
    )
    components = _find_connected_components(
        written(core_edges.union(hub_edges).union(nearest_edges))
    )

    large_pairs = pairs.filter(F.col("asked.weight") > GROUP_WEIGHT)
    if large_pairs.isEmpty():
        return components
    remaining_edges = probe_groups(
        _build_comparison_tiles(
            _with_component_labels(
                _filter_paired_members(members, large_pairs), components
            ),
            large_pairs,
            min_percent,
        ),
        min_percent,
    )
    return _find_connected_components(written(components.union(remaining_edges)))


def _assign_subgroups(sets: DataFrame, min_percent: int) -> DataFrame:
    """Replace each set's ``hub`` with a subgroup key, ``kin``: its hub id, tier and log-scale ``load`` bucket.

    ``gaps`` holds the most frequent hub tokens that are missing from the set.
    """
    tier = (
        F.when(
            _is_similar_pair(F.struct("n", "tokens"), F.col("hub"), min_percent), CORE
        )
        .when(
            meets_jaccard_threshold(
                F.size("tokens").cast("long"), F.col("n"), F.col("n"), min_percent
            ),
            RIM,
        )
        .otherwise(FRINGE)
    )
    weight = F.size("tokens") + MEMBER_WEIGHT
    subgroup_key = F.struct(
        F.col("hub.doc_id").alias("hub"),
        tier.alias("tier"),
        F.floor(F.log2(weight)).alias("scale"),
    )
    missing_tokens = F.slice(F.array_except(F.reverse("hub.tokens"), "tokens"), 1, GAPS)
    return sets.select(
        "doc_id",
        "n",
        "tokens",
        "probes",
        subgroup_key.alias("kin"),
        weight.alias("load"),
        missing_tokens.alias("gaps"),
    )


def _is_similar_pair(left: Column, right: Column, min_percent: int) -> Column:
    return meets_jaccard_threshold(
        F.size(F.array_intersect(left.tokens, right.tokens)).cast("long"),
        left.n,
        right.n,
        min_percent,
    )


def _find_candidate_tier_pairs(
    members: DataFrame, hubs: DataFrame, min_percent: int
) -> DataFrame:
    """Return the tier pairs that pass the prefix and length filters, with the lower-weight tier as ``asking``.

    Two core tiers whose hubs match are marked ``joined`` and need no further comparison.
    """
    tier = F.struct("weight", "kin", "smallest", "reach").alias("tier")
    matrix = members.select(tier, F.explode("probes").alias("token")).distinct()
    pairs = (
        matrix.withColumnRenamed("tier", "asking")
        .join(matrix.withColumnRenamed("tier", "asked"), "token")
        .filter(f"asking < asked OR asking = asked AND asked.kin.tier = {RIM}")
        .filter(f"asking.kin.tier != {FRINGE} OR asked.kin.tier != {FRINGE}")
        .filter("asking.smallest <= asked.reach AND asked.smallest <= asking.reach")
        .select("asking", "asked")
        .distinct()
    )
    pairs = written(pairs)
    is_core_pair = F.expr(f"asking.kin.tier = {CORE} AND asked.kin.tier = {CORE}")
    core_pairs = pairs.filter(is_core_pair)
    hub_ids = core_pairs.selectExpr(
        "explode(array(asking.kin.hub, asked.kin.hub)) AS doc_id"
    ).distinct()
    hubs = join_lookup(
        hubs.select("hub.doc_id", "hub"), hub_ids, ["doc_id"], ["doc_id"], "semi"
    )
    for side in ("asking", "asked"):
        core_pairs = core_pairs.join(
            hubs.selectExpr(f"hub AS {side}_hub"),
            F.expr(f"{side}.kin.hub = {side}_hub.doc_id"),
        )
    hubs_match = _is_similar_pair(
        F.col("asking_hub"), F.col("asked_hub"), min_percent
    ).alias("joined")
    return written(
        core_pairs.select("asking", "asked", hubs_match).union(
            pairs.filter(~is_core_pair).select("*", F.lit(False))
        )
    )


def _filter_paired_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the members whose tier appears on either side of ``pairs``, and add the tier's ``weight``."""
    tiers = (
        pairs.selectExpr("inline(array(asking, asked))")
        .select("kin", "weight")
        .distinct()
    )
    return join_lookup(members, tiers, ["kin"], ["doc_id"], "inner")


def _with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's component as ``label`` if it fills at least half a group or half the tier, otherwise null."""
    assigned = join_lookup(
        members,
        components.withColumnRenamed("node", "doc_id"),
        ["doc_id"],
        spread_by=["doc_id"],
    )
    assigned = assigned.withColumn("component", F.coalesce("parent", "doc_id"))
    component_weights = assigned.groupBy("kin", "component", "weight").agg(
        F.sum("load").alias("load")
    )
    large_components = component_weights.filter(
        f"2 * load >= least(weight, {GROUP_WEIGHT})"
    )
    labels = written(
        large_components.selectExpr("kin", "component", "component AS label")
    )
    return join_lookup(assigned, labels, ["kin", "component"], spread_by=["doc_id"])


def _group_members(members: DataFrame) -> DataFrame:
    """Sort each ``band`` (members with the same ``kin`` and ``label``) by ``gaps`` and split it into groups.

    Each group has a bounded weight, an index ``part`` out of ``parts``, its ``members`` and their token ``union``.
    """
    members = members.withColumn("band", F.struct("kin", "label"))
    band_sizes = members.groupBy("band").agg(
        F.count("*").alias("size"), F.ceil(F.sum("load") / GROUP_WEIGHT).alias("parts")
    )
    members = join_lookup(members, written(band_sizes), ["band"], spread_by=["doc_id"])
    groups = (
        with_row_number(
            members, "nth", ["gaps", "doc_id"], within=["band"], slice_rows=SLICE_ROWS
        )
        .groupBy("band", "parts", F.expr("(nth - 1) * parts div size AS part"))
        .agg(
            F.collect_list(F.struct("doc_id", "n", "tokens")).alias("members"),
            F.min("n").alias("smallest"),
        )
    )
    return written(
        groups.withColumn(
            "union", F.sort_array(F.array_distinct(F.flatten("members.tokens")))
        )
    )


def _build_comparison_tiles(
    members: DataFrame, pairs: DataFrame, min_percent: int, nearest_only: bool = False
) -> DataFrame:
    """Pair each group of an ``asking`` tier, as ``queries``, with the groups of the ``asked`` tier it could match.

    Groups with the same label are already connected and are skipped. With ``nearest_only``, each group is paired only
    with the two groups at the same relative position in the sort order.
    """
    groups = _group_members(members)
    group_key = "struct(band, part) AS own"
    summary = "struct(smallest AS n, union AS tokens)"
    query_groups = groups.selectExpr(
        "band.kin AS asking", group_key, "parts AS among", f"{summary} AS sought"
    )
    target_bands = groups.filter("part = 0").selectExpr(
        "band.kin AS asked", "band", "parts"
    )
    aligned_part = "own.part * parts div among"
    first_part, last_part = (
        (aligned_part, f"least({aligned_part} + 1, parts - 1)")
        if nearest_only
        else ("0", "parts - 1")
    )
    candidates = (
        pairs.selectExpr("asking.kin AS asking", "asked.kin AS asked")
        .join(target_bands, "asked")
        .join(query_groups, "asking")
        .filter("(own.band.label = band.label) IS NOT TRUE")
        .repartition("own", "band")
        .selectExpr(
            "own",
            "sought",
            "band",
            f"explode(sequence({first_part}, {last_part})) AS part",
        )
        .filter("own.band.kin != band.kin OR own <= struct(band, part)")
        .join(groups.selectExpr("band", "part", f"{summary} AS held"), ["band", "part"])
        .filter(_is_similar_pair(F.col("sought"), F.col("held"), min_percent))
        .select("own", "band", "part")
    )
    return candidates.join(groups, ["band", "part"]).join(
        groups.selectExpr(group_key, "members AS queries"), "own"
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum id in its component, as ``parent``. Root nodes are omitted.

    Each task first contracts its own bounded partition of the edges, so few global iterations are needed.
    """
    num_partitions = edges.count() // LINKS_PER_TASK + 1
    if num_partitions == 1:
        return written(contract_links(edges.coalesce(1)))
    return find_connected_components(
        contract_links(edges.repartitionByRange(num_partitions, "parent", "node"))
    )
