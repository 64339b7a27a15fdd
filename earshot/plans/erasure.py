"""Customer erasure: delete customers' reviews, duplicates, quotes and contributions to all aggregates from a store."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators.cleaning import (
    has_known_customer,
    deduplicate_and_normalize,
    recency_order,
)
from earshot.operators.joins import join_lookup
from earshot.operators.ordering import with_row_number
from earshot.operators.scoring import score
from earshot.operators.tallies import union_all
from earshot.plans import stages
from earshot.plans.listing import build_listing
from earshot.plans.refreshing import current_tallies, refresh_results
from earshot.sources.buckets import BUCKET_KEY, with_bucket_key
from earshot.sources.inputs import Inputs
from earshot.sources.retention import remove_own_obsolete_paths
from earshot.sources.scratch import written
from earshot.sources.store import Store

# Tables that store raw rows as ingested.
RAW_TABLES = ("raw_reviews", "accepted_reviews", "quarantined_reviews")


class ErasureResult(NamedTuple):
    """Erasure outcome: whether any row matched (``found``), and old version paths the caller must delete (``left``)."""

    found: bool
    left: list[str]


def erase_customers(
    store: Store, requests: DataFrame, run_date: date, inputs: Inputs
) -> ErasureResult:
    """Erase rows whose ``customer_name`` is in ``requests``, and all rows sharing a non-empty ``review_id`` with them.

    Names must match exactly; null, '' and 'Anonymous' are ignored. All tables are updated atomically to match a run on
    the remaining rows. A failed erasure changes nothing, and a repeated one is a no-op.

    Previous table versions still contain the erased rows. Versions written by this ``Store`` instance are deleted, and
    the paths of the others are returned. Erasure is complete only once the caller has deleted those and any exports.
    """
    if owner := store.note("fed_by"):
        raise ValueError(
            f"the store is fed by {owner}, whose messages cannot all be traced to a customer"
        )
    customer_names = written(
        requests.select("customer_name").filter(has_known_customer()).distinct()
    )
    with store.transaction():
        tables = store.read_all(
            [name for name in (*RAW_TABLES, "cleaned_reviews") if store.has(name)]
        )
        if not tables:
            raise LookupError(f"the store at {store.root} has no reviews")
        all_reviews = union_all(
            [df.select("id", "review_id", "customer_name") for df in tables.values()]
        )
        review_ids = written(
            join_lookup(all_reviews, customer_names, ["customer_name"], ["id"], "semi")
            .select("review_id")
            .distinct()
        )
        if found := not review_ids.isEmpty():
            for name, df in tables.items():
                flagged = _flag_erased_rows(
                    df, customer_names, review_ids.filter("review_id != ''")
                )
                if name in RAW_TABLES:
                    store.write(name, flagged.filter("NOT erased").select(df.columns))
                else:
                    _rewrite_cleaned_reviews(store, flagged, run_date, inputs)
    return ErasureResult(found, remove_own_obsolete_paths(store))


def _flag_erased_rows(
    df: DataFrame, customer_names: DataFrame, review_ids: DataFrame
) -> DataFrame:
    for column, lookup in (
        ("customer_name", customer_names),
        ("review_id", review_ids),
    ):
        df = join_lookup(
            df,
            lookup.withColumn(f"by_{column}", F.lit(True)),
            [column],
            spread_by=["id"],
        )
    return df.withColumn(
        "erased", F.expr("coalesce(by_customer_name, by_review_id, false)")
    )


def _rewrite_cleaned_reviews(
    store: Store, flagged: DataFrame, run_date: date, inputs: Inputs
) -> None:
    """Drop the reviews flagged as erased and re-rank the rest. Only keys and ranks are shuffled."""
    # Quote candidates are ordered by ranks that are about to change, so they cannot be updated incrementally.
    reusable_aggregates = current_tallies(store, inputs) - {"quote_tallies"}
    key = stages.get_review_merge_key(flagged)
    partition_cols = [
        name for name in ("product_name", "delivery") if name in flagged.columns
    ]
    review_keys = written(
        flagged.select("review_id", "review_date", *partition_cols, "erased")
    )
    erased = written(store.lookup("cleaned_reviews", review_keys.filter("erased"), key))
    remaining = review_keys.filter("NOT erased").drop("erased")
    promoted = erased.limit(0)
    if store.has("raw_reviews"):
        promoted = written(
            union_all(
                [promoted, _get_promoted_duplicates(store, remaining, run_date, inputs)]
            )
        )

    combined = union_all(
        [remaining, promoted.selectExpr(*remaining.columns, "true AS promoted")]
    )
    ranks = written(
        with_row_number(combined, "row_rank", recency_order(), within=partition_cols)
    )
    new_ranks = with_bucket_key(ranks.filter("promoted"), key).select(
        BUCKET_KEY, "row_rank"
    )
    inserts = (
        with_bucket_key(promoted.drop("row_rank"), key)
        .join(new_ranks, BUCKET_KEY)
        .drop(BUCKET_KEY)
    )
    # Exclude promoted rows from the patch: each shares its key with an erased row, which would otherwise be retained.
    reviews = store.patched(
        "cleaned_reviews", ranks.filter("promoted IS NULL"), key, "row_rank"
    ).unionByName(inserts)
    store.write(
        "cleaned_reviews", reviews, key, hashed_into=store.buckets("cleaned_reviews")
    )
    refresh_results(store, inputs, reusable_aggregates, promoted, erased)
    if store.has("listed_reviews"):
        build_listing(store)


def _get_promoted_duplicates(
    store: Store, remaining: DataFrame, run_date: date, inputs: Inputs
) -> DataFrame:
    """Return the raw rows that deduplication previously dropped but would now keep.

    Duplicates are erased together unless their ``review_id`` is null or '', so there is at most one row for each case.
    """
    deduplicated = deduplicate_and_normalize(
        store.read("raw_reviews").filter("nvl(review_id, '') = ''"), run_date
    )
    is_from_run = "delivery IS NULL" if "delivery" in remaining.columns else "true"
    existing_ids = remaining.filter(
        f"review_id = '' OR review_id IS NULL AND {is_from_run}"
    ).selectExpr("review_id AS taken")
    promoted = deduplicated.join(
        existing_ids, F.expr("review_id <=> taken"), "anti"
    ).select(*schemas.UNSCORED_REVIEWS.names)
    is_scored = (
        store.read("cleaned_reviews").filter("sentiment_compound IS NULL").isEmpty()
    )
    return (
        score(promoted, inputs.lexicon, phrases=stages.read_stored_phrases(store))
        if is_scored
        else promoted
    )
