"""CSV and JSON exports of stored tables. Each call publishes a new snapshot in the given folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from earshot import schemas
from earshot.operators.browsing import Filters, sort_newest_first, with_season
from earshot.operators.campaigns import compute_campaign_performance
from earshot.operators.dashboard import compute_kpis
from earshot.operators.ordering import in_order
from earshot.operators.tallies import union_all
from earshot.operators.voice_views import pain_order, segment_order, theme_order
from earshot.plans.reports import VOICE_TABLES
from earshot.plans.totals import is_current
from earshot.sources.editions import ExportSnapshot, publish
from earshot.sources.formats import CSV, JSON, CsvFormat
from earshot.sources.store import Store

log = logging.getLogger(__name__)

EXPORTED_TABLES = ("cleaned_reviews", "campaigns", *VOICE_TABLES, "campaign_metrics")

# The key column of each section of the dashboard bundle.
BUNDLE_KEY_COLUMNS = {
    "all_reviews": "review_id",
    "kpis": None,
    "campaign_performance": "campaign_id",
    "themes": "theme",
    "aspect_sentiment": "product_name",
    "pain_points": "pain_point",
    "segments": "segment_name",
}


def write_reviews_csv(reviews: DataFrame, folder: str) -> ExportSnapshot:
    """Export all scored reviews, newest first, as the 'reviews' section."""
    return publish(
        reviews.sparkSession, folder, CSV, {"reviews": _prepare_review_export(reviews)}
    )


def write_reviews_json(reviews: DataFrame, folder: str) -> ExportSnapshot:
    """Export the dashboard's review list, including each review's season, as the 'reviews' section."""
    return publish(
        reviews.sparkSession,
        folder,
        JSON,
        {"reviews": with_season(_prepare_review_export(reviews))},
    )


def write_filtered_reviews_csv(
    reviews: DataFrame, filters: Filters, folder: str
) -> ExportSnapshot:
    """Export eight columns of the reviews matching ``filters``, newest first, as the 'reviews' section."""
    filtered = sort_newest_first(reviews.filter(filters.condition())).selectExpr(
        "string(review_date) AS date",
        "product_name AS product",
        "product_category AS category",
        "rating",
        "review_text AS review",
        "sentiment_label AS sentiment",
        "string(cast(sentiment_compound AS decimal(5, 4))) AS compound",
        "source",
    )
    return publish(reviews.sparkSession, folder, CSV, {"reviews": filtered})


def write_campaigns_csv(campaigns: DataFrame, folder: str) -> ExportSnapshot:
    """Export all campaigns, sorted by start date, as the 'campaigns' section."""
    ordered = campaigns.orderBy("start_date", "campaign_id")
    return publish(campaigns.sparkSession, folder, CSV, {"campaigns": ordered})


def write_voice_csv(store: Store, folder: str) -> ExportSnapshot:
    """Export the five voice tables, each as a section labelled with its upper-case table name."""
    tables = store.read_all(VOICE_TABLES)
    return publish(
        store.spark, folder, CSV, {name.upper(): df for name, df in tables.items()}
    )


def write_tables_csv(
    store: Store,
    folder: str,
    tables: Sequence[str] = EXPORTED_TABLES,
    gzip: bool = False,
) -> ExportSnapshot:
    """Export one section per table. Missing tables are skipped with a warning; other errors propagate."""
    existing_tables = store.tables()
    missing = [name for name in tables if name not in existing_tables]
    if missing:
        log.warning("not in the store, so not exported: %s", ", ".join(missing))
    sections = store.read_all([name for name in tables if name in existing_tables])
    return publish(store.spark, folder, CsvFormat("gzip") if gzip else CSV, sections)


def write_dashboard_bundle(
    store: Store, folder: str, theme_count: int = 50
) -> ExportSnapshot:
    """Export the dashboard's seven sorted JSON sections, all based on the same version of the reviews."""
    if not is_current(store, "voice_tables"):
        raise ValueError(
            "the reviews have changed since the voice tables were built; run the voice stage first"
        )
    tables = store.read_all(
        [
            "cleaned_reviews",
            "campaigns",
            "review_themes",
            "aspect_sentiment",
            "pain_points",
            "customer_segments",
        ]
    )
    reviews = tables["cleaned_reviews"]
    campaigns = tables["campaigns"]
    sections = {
        "all_reviews": with_season(_prepare_review_export(reviews)),
        "kpis": compute_kpis(reviews, campaigns),
        "campaign_performance": compute_campaign_performance(campaigns).orderBy(
            "position"
        ),
        "themes": tables["review_themes"].orderBy(*theme_order()).limit(theme_count),
        "aspect_sentiment": in_order(
            tables["aspect_sentiment"], ["product_name", "aspect"]
        ),
        "pain_points": tables["pain_points"].orderBy(*pain_order()),
        "segments": tables["customer_segments"].orderBy(segment_order()),
    }
    return publish(store.spark, folder, JSON, sections)


def summarize_bundle(
    bundle: ExportSnapshot, key_cols: Mapping[str, str | None] = BUNDLE_KEY_COLUMNS
) -> DataFrame:
    """Return each section's record count and its first and last key, read from the published files."""
    position_expr = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id()) AS place"
    return union_all(
        [
            bundle.read(section)
            .selectExpr(f"string({key_col or 'NULL'}) AS entry", position_expr)
            .selectExpr(
                f"'{section}' AS section",
                "count(*) AS record_count",
                "min_by(entry, place) AS first_entry",
                "max_by(entry, place) AS last_entry",
            )
            for section, key_col in key_cols.items()
        ]
    )


def _prepare_review_export(reviews: DataFrame) -> DataFrame:
    return sort_newest_first(reviews.selectExpr(*schemas.CLEANED_REVIEWS.names))
