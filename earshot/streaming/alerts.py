"""Micro-batch handlers that raise product alerts from the review feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.concurrency import run_concurrently
from earshot.functions.dates import utc_epoch_day_sql
from earshot.functions.numbers import mean_score, to_score_units
from earshot.functions.valence import Lexicon
from earshot.operators.pains import (
    PainActions,
    extract_pain_reports,
    mean_severity,
    with_recommended_action,
)
from earshot.operators.pattern_joins import Patterns
from earshot.operators.tallies import sum_measures, review_aggregates
from earshot.plans.totals import add_delta_to_totals
from earshot.sources.scratch import checkpoint
from earshot.sources.store import Store
from earshot.streaming.reviews import score_new_messages

# Runs are partitioned by start day. The few that span more than two calendar days share a null partition key.
_FIRST_DAY = utc_epoch_day_sql("first_at")
_LAST_DAY = utc_epoch_day_sql("last_at")
_RUN_PARTITION_DAY = f"if({_LAST_DAY} - {_FIRST_DAY} > 1, NULL, {_FIRST_DAY})"


def fold_pain_alerts(
    store: Store,
    batch: DataFrame,
    lexicon: Lexicon,
    patterns: Patterns,
    actions: PainActions,
    window: str = "24 hours",
    slide: str = "6 hours",
    min_reports: int = 3,
) -> None:
    """Upsert a row into ``pain_alerts`` for each sliding window with repeated reports of a product's pain point.

    ``pain_windows`` stores aggregates for all windows, so that late reports can still raise an alert.
    """
    key = ["window_start", "product_name", "pain_point"]
    delta = checkpoint(
        extract_pain_reports(score_new_messages(store, batch, lexicon), patterns)
        .withColumn("window_start", F.window("received_at", window, slide)["start"])
        .groupBy(*key)
        .agg(*review_aggregates())
        .withColumn("day", F.expr(utc_epoch_day_sql("window_start")))
    )
    totals = checkpoint(
        add_delta_to_totals(store, "pain_windows", delta, ["day", *key])
    )
    alert_windows = totals.filter(F.col("reviews") >= min_reports)
    alerts = with_recommended_action(
        alert_windows.select(
            *key, F.col("reviews").alias("frequency"), mean_severity()
        ),
        actions,
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.merge("pain_windows", totals, key, day="day"),
            lambda: store.merge(
                "pain_alerts", alerts, key, day=utc_epoch_day_sql("window_start")
            ),
        ],
    )


def fold_negative_bursts(
    store: Store,
    batch: DataFrame,
    lexicon: Lexicon,
    gap_minutes: int = 30,
    min_messages: int = 3,
) -> None:
    """Sessionize negative messages by product and upsert runs of at least ``min_messages`` into ``negative_bursts``.

    ``negative_runs`` stores runs (sessions) of any length, since a late message can extend one or merge two.
    Messages in the same tumbling window of ``gap_minutes`` always share a run and are aggregated before the shuffle,
    so the work per product is bounded by its time span rather than its message count.
    """
    key = ["product_name", "first_at"]
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    negative_messages = score_new_messages(store, batch, lexicon).filter(
        "sentiment_label = 'Negative'"
    )
    windows = checkpoint(
        negative_messages.groupBy(
            "product_name", F.window("received_at", f"{gap_minutes} minutes")
        )
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("messages"),
            F.sum(to_score_units()).alias("units"),
        )
        .drop("window")
    )
    existing_runs = windows.limit(0)
    if store.has("negative_runs"):
        candidate_runs = store.read(
            "negative_runs", near=_get_candidate_days(windows, gap)
        ).drop("day")
        existing_runs = checkpoint(_get_extendable_runs(candidate_runs, windows, gap))

    merged_runs = checkpoint(_merge_runs(windows.unionByName(existing_runs), gap))
    merged_runs, existing_runs = (
        df.withColumn("day", F.expr(_RUN_PARTITION_DAY))
        for df in (merged_runs, existing_runs)
    )
    changed_runs = merged_runs.subtract(existing_runs)
    obsolete_runs = existing_runs.subtract(merged_runs)
    bursts = changed_runs.filter(F.col("messages") >= min_messages).select(
        *key, "last_at", "messages", mean_score(count="messages").alias("avg_sentiment")
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.merge(
                "negative_runs", changed_runs, key, obsolete_runs, day="day"
            ),
            lambda: store.merge(
                "negative_bursts", bursts, key, obsolete_runs, day=_RUN_PARTITION_DAY
            ),
        ],
    )


def _get_candidate_days(windows: DataFrame, gap: Column) -> DataFrame:
    """Return the ``day`` partitions, including null, that could contain a run extended by the new windows."""
    bounds = windows.select(
        (F.col("first_at") - gap).alias("since"),
        (F.col("last_at") + gap).alias("until"),
    )
    days_expr = (
        f"sequence({utc_epoch_day_sql('since')} - 1, {utc_epoch_day_sql('until')})"
    )
    return bounds.selectExpr(f"explode(array_append({days_expr}, NULL)) AS day")


def _get_extendable_runs(runs: DataFrame, windows: DataFrame, gap: Column) -> DataFrame:
    """Return the stored runs that the new windows could extend."""
    bounds = windows.groupBy(F.col("product_name").alias("product")).agg(
        (F.min("first_at") - gap).alias("since"),
        (F.max("last_at") + gap).alias("until"),
    )
    overlap_condition = F.expr(
        "product_name = product AND last_at >= since AND first_at <= until"
    )
    return runs.join(bounds, overlap_condition, "semi")


def _merge_runs(runs: DataFrame, gap: Column) -> DataFrame:
    """Merge each product's runs that overlap or are at most ``gap`` apart."""
    window_spec = Window.partitionBy("product_name").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "opens", F.coalesce(F.col("first_at") > max_previous_end + gap, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("product_name", "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_measures(["messages", "units"]),
        )
        .drop("run")
    )
