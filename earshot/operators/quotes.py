"""Aspect and pain point aggregates with sample quotes that support incremental inserts and deletes.

A minimum cannot be updated incrementally after a delete, so each aggregate stores its top few ``candidates`` in quote
order. The list is always an exact prefix of the group's sorted reviews. Deleted reviews are removed from it. Inserted
reviews are added unless they sort after its last entry, where an unlisted review might precede them. A product's
texts are rescanned only when a list becomes empty while its group still has reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators import aspects, pains
from earshot.operators.aspects import AspectKeywords
from earshot.operators.cleaning import quote_candidate
from earshot.operators.joins import join_lookup
from earshot.operators.keyword_joins import match_keyword_groups
from earshot.operators.ordering import top
from earshot.operators.pattern_joins import Patterns
from earshot.operators.tallies import (
    MEASURES,
    sum_measures,
    union_all,
    review_aggregates,
)
from earshot.sources import buckets
from earshot.sources.scratch import checkpoint, written
from earshot.sources.staging import StagingArea, is_hot_key, is_salted

AGGREGATE_KEY = ("kind", "tag", "product_name", "sentiment_label")
CANDIDATES = 4

# Mention threshold for hot keys, and a cap on their number. Products beyond the cap each have a tiny share of mentions.
POPULAR_MENTIONS, MAX_POPULAR = 1_000, 100_000
MENTIONS_PER_TASK = 100_000

_CANDIDATE_SCHEMA = (
    "struct<row_rank long, stored boolean, age int, review_id string, quote string>"
)
_IS_QUOTABLE_SQL = "sentiment_label != 'Neutral'"
_QUOTABLE_CANDIDATE_SQL = f"if({_IS_QUOTABLE_SQL}, candidate, NULL)"
_NEEDS_REFILL_SQL = (
    f"({_IS_QUOTABLE_SQL} AND reviews > 0 AND size(candidates) = 0) IS TRUE"
)


def mentions(
    reviews: DataFrame,
    keywords: AspectKeywords,
    patterns: Patterns,
    *carried: str,
    staging: StagingArea | None = None,
) -> DataFrame:
    """Return one row per ranked, scored review and ``tag`` of ``kind`` 'aspect' or 'pain'. Texts are scanned once.

    With ``staging``, the rows are bucketed by product so that ``quote_tallies`` can avoid a shuffle.
    """
    is_hot_product = is_hot_key(reviews, "product_name") if staging else None
    if "delivery" not in reviews.columns:
        reviews = reviews.withColumn("delivery", F.lit(None).cast("string"))
    reviews, matched_aspects = match_keyword_groups(reviews, keywords)
    reviews, matched_pain_points = pains.match_pain_points(reviews, patterns)
    matches = F.struct(
        matched_aspects.alias("aspect"), matched_pain_points.alias("pain")
    )
    candidate = (
        quote_candidate(reviews, max(aspects.MAX_QUOTE_LENGTH, pains.QUOTE_LENGTH))
        .cast(_CANDIDATE_SCHEMA)
        .alias("candidate")
    )
    review_cols = ["product_name", "sentiment_label", "sentiment_compound", *carried]
    tagged = reviews.select(*review_cols, candidate, F.inline(F.array(matches))).filter(
        "size(aspect) + size(pain) > 0"
    )
    materialized = (
        staging.by(tagged, "product_name", split=is_hot_product)
        if staging
        else written(tagged)
    )
    # Unlike unpivot, a generator lets the planner preserve the bucketing.
    by_kind = materialized.selectExpr(
        "*", "stack(2, 'aspect', aspect, 'pain', pain) AS (kind, tags)"
    )
    return by_kind.withColumn("tag", F.explode("tags")).drop("aspect", "pain", "tags")


def quote_tallies(found: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``mentions`` by ``AGGREGATE_KEY`` and ``by``, keeping the top ``CANDIDATES`` per non-neutral group.

    Mentions are partitioned by product, so copies of a review's quote are adjacent and compress well in the shuffle.
    Only hot products are partitioned by the full key, with each task pruning to its local top candidates first.
    Staged mentions are already bucketed by product and are aggregated within their buckets.
    """
    key = [*AGGREGATE_KEY, *by]
    product_hash = F.xxhash64("product_name")
    if buckets.BUCKET_KEY in found.columns:
        hot_mentions = found.filter(is_salted())
        bucketed_aggregates = _aggregate_by_product(
            found.filter(~is_salted()), key, buckets.BUCKET_KEY
        )
        return (
            bucketed_aggregates
            if hot_mentions.isEmpty()
            else bucketed_aggregates.unionByName(_aggregate_by_key(hot_mentions, key))
        )
    mention_counts = (
        found.groupBy(product_hash.alias("popular"))
        .count()
        .filter(F.col("count") > POPULAR_MENTIONS)
    )
    hot_products = F.broadcast(
        checkpoint(
            mention_counts.orderBy(F.desc("count")).limit(MAX_POPULAR).select("popular")
        )
    )
    hot_mentions, other_mentions = (
        found.join(hot_products, product_hash == F.col("popular"), how)
        for how in ("semi", "anti")
    )
    num_partitions = max(found.count() // MENTIONS_PER_TASK, 1)
    repartitioned = other_mentions.withColumn(
        "candidate", F.expr(_QUOTABLE_CANDIDATE_SQL)
    ).repartition(num_partitions, "product_name")
    return _aggregate_by_product(repartitioned, key, "product_name").unionByName(
        _aggregate_by_key(hot_mentions, key)
    )


def compute_quote_deltas(
    inserted: DataFrame,
    deleted: DataFrame,
    keywords: AspectKeywords,
    patterns: Patterns,
) -> DataFrame:
    """Aggregate inserted reviews with ``sign`` 1 and deleted reviews with ``sign`` -1."""
    signed_reviews = union_all(
        [inserted.withColumn("sign", F.lit(1)), deleted.withColumn("sign", F.lit(-1))]
    )
    return quote_tallies(mentions(signed_reviews, keywords, patterns, "sign"), "sign")


def apply_quote_deltas(aggregates: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply ``deltas`` to existing ``aggregates``. The result may contain empty candidate lists and zero counts.

    Any deleted review in a stored list is also among the top deleted candidates, so their truncated list is enough.
    """
    candidate_filters = {
        "listed": "sign IS NULL",
        "gained": "sign = 1",
        "lost": "sign = -1",
    }
    combined = (
        union_all([aggregates, deltas])
        .groupBy(*AGGREGATE_KEY)
        .agg(
            *[F.expr(f"sum(nvl(sign, 1) * {name}) AS {name}") for name in MEASURES],
            *[
                F.expr(
                    f"flatten(collect_list(if({condition}, candidates, NULL))) AS {name}"
                )
                for name, condition in candidate_filters.items()
            ],
            F.expr("sum(if(sign = 1, 0, nvl(sign, 1) * reviews)) AS staying"),
        )
        .withColumn(
            "still_listed",
            F.expr("filter(listed, one -> NOT array_contains(lost, one))"),
        )
    )
    eligible_inserts_sql = "filter(gained, one -> size(still_listed) = staying OR one <= array_max(listed))"
    top_candidates_sql = (
        f"slice(sort_array(still_listed || {eligible_inserts_sql}), 1, {CANDIDATES})"
    )
    return combined.selectExpr(
        *AGGREGATE_KEY, *MEASURES, f"{top_candidates_sql} AS candidates"
    )


def refill_quote_candidates(
    aggregates: DataFrame,
    reviews: DataFrame,
    keywords: AspectKeywords,
    patterns: Patterns,
) -> DataFrame:
    """Rebuild each exhausted candidate list in the stored ``aggregates`` from its product's ``reviews``."""
    refill_keys = aggregates.filter(_NEEDS_REFILL_SQL).select(*AGGREGATE_KEY)
    join_keys = ["product_name", "sentiment_label"]
    if refill_keys.isEmpty():
        return aggregates
    affected_reviews = join_lookup(
        reviews, refill_keys.select(*join_keys).distinct(), join_keys, ["id"], "semi"
    )
    affected_mentions = join_lookup(
        mentions(affected_reviews, keywords, patterns),
        refill_keys,
        AGGREGATE_KEY,
        ["candidate"],
        "semi",
    )
    return aggregates.filter(f"NOT {_NEEDS_REFILL_SQL}").unionByName(
        quote_tallies(affected_mentions)
    )


def aspect_sentiment(aggregates: DataFrame) -> DataFrame:
    """Build the aspect table from the output of ``quote_tallies``."""
    quote_sql = f"left(get(candidates, 0).quote, {aspects.MAX_QUOTE_LENGTH})"
    samples = [
        F.expr(
            f"max({quote_sql}) FILTER (WHERE sentiment_label = '{label}') AS sample_{label.lower()}"
        )
        for label in ("Positive", "Negative")
    ]
    by_aspect = aggregates.filter("kind = 'aspect'").groupBy(
        "product_name", F.col("tag").alias("aspect")
    )
    return aspects.build_aspects_from_aggregates(
        by_aspect.agg(*sum_measures(), *samples)
    )


def pain_points(aggregates: DataFrame, actions: pains.PainActions) -> DataFrame:
    """Build the pain point table from the output of ``quote_tallies``."""
    pain_aggregates = aggregates.filter("kind = 'pain'").selectExpr(
        "*", "tag AS pain_point", "candidates[0].quote AS quote"
    )
    return pains.build_pain_points_from_aggregates(pain_aggregates, actions)


def _aggregate_by_product(
    found: DataFrame, key: list[str], partition_col: str
) -> DataFrame:
    group_cols = list(dict.fromkeys(["product_name", *key, partition_col]))
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy("candidate"))
    return (
        found.withColumn(
            "candidate", F.when(position <= CANDIDATES, F.expr(_QUOTABLE_CANDIDATE_SQL))
        )
        .groupBy(*group_cols)
        .agg(
            *review_aggregates(),
            F.sort_array(F.collect_list("candidate")).alias("candidates"),
        )
        .select(*key, *MEASURES, "candidates")
    )


def _aggregate_by_key(found: DataFrame, key: list[str]) -> DataFrame:
    top_candidates = top(
        found.filter(_IS_QUOTABLE_SQL), CANDIDATES, ["candidate"], within=key
    )
    candidate_lists = top_candidates.groupBy(*key).agg(
        F.sort_array(F.collect_list("candidate")).alias("candidates")
    )
    aggregates = (
        found.groupBy(*key).agg(*review_aggregates()).join(candidate_lists, key, "left")
    )
    return aggregates.withColumn("candidates", F.coalesce("candidates", F.array()))
