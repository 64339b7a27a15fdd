"""Dashboard queries for metrics, listings and search. Default arguments are example user selections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import browsing, dashboard, segments, voice_views
from earshot.operators.browsing import Filters
from earshot.operators.tallies import union_all
from earshot.plans.deliveries import take_in_delivery
from earshot.plans.listing import build_listing, find_reviews
from earshot.plans.panels import Panels
from earshot.queries import voice
from earshot.queries.common import (
    RUN_DATE,
    get_cleaned_reviews,
    get_scored_reviews,
    create_scored_store,
)
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import checkpoint
from earshot.sources.store import Store

FOCAL_LINE = "Ski Boots"
FOCAL_PRODUCT = "Velmorra Tarn Ski Boots"
FILTER_PRESETS = {
    "all": Filters(),
    "product": Filters(product_name=FOCAL_PRODUCT),
    "fall_negative": Filters(season="Fall", sentiment_label="Negative"),
    "five_filters": Filters(FOCAL_PRODUCT, "Positive", "Winter", "Web Shop", 5),
    "fax": Filters(source="Fax"),
}


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: review count, mean sentiment, best click-through rate and best conversion rate."""
    inputs = Inputs(spark, data_dir)
    return dashboard.compute_kpis(get_scored_reviews(inputs), inputs.campaigns)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of positive, negative and neutral reviews."""
    return dashboard.compute_label_distribution(
        get_scored_reviews(Inputs(spark, data_dir))
    )


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the product and source filters."""
    return browsing.get_facet_options(get_cleaned_reviews(Inputs(spark, data_dir)))


def filtered_kpis(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Filters] = FILTER_PRESETS,
) -> DataFrame:
    """Return the KPIs for each selection of product, sentiment, season, source and rating filters."""
    return dashboard.compute_filtered_kpis(
        get_scored_reviews(Inputs(spark, data_dir)), selections
    )


def filtered_charts(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = Filters(source="Web Shop"),
    focal: str = FOCAL_LINE,
) -> DataFrame:
    """Return the product, month and season chart series for the given filters."""
    inputs = Inputs(spark, data_dir)
    return dashboard.build_chart_series(
        get_scored_reviews(inputs).filter(filters.condition()), inputs.products, focal
    )


def facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate metrics for every combination of the five filters, so clients need not load all reviews."""
    return dashboard.build_facet_cube(get_scored_reviews(Inputs(spark, data_dir)))


def search_reviews(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("Rip-Off", "CAFÉ", "bootsweb"),
) -> DataFrame:
    """Return all reviews whose text, product or source contains a search term, ignoring case."""
    hits = browsing.search_reviews(get_cleaned_reviews(Inputs(spark, data_dir)), terms)
    return hits.select(
        "term",
        "id",
        "review_id",
        "review_date",
        "product_name",
        "source",
        "review_text",
    )


def review_page(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = Filters(sentiment_label="Negative"),
    term: str = "price",
    pages: Sequence[int] = (0, 7, 1_000_000_000),
) -> DataFrame:
    """Paginate the reviews matching the filters and search term by offset, 20 per page, newest first."""
    hits = get_scored_reviews(Inputs(spark, data_dir)).filter(
        browsing.matches_term(term) & filters.condition()
    )
    return browsing.paginate_by_offset(hits, pages)


def listed_kpis(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Filters] = FILTER_PRESETS,
) -> DataFrame:
    """Return the KPIs for each filter selection, using the sorted listing for data skipping."""
    store = _create_store_with_listing(Inputs(spark, data_dir))
    kpis = {
        name: Panels(store, filters).figures() for name, filters in selections.items()
    }
    return union_all(
        [df.select(F.lit(name).alias("selection"), "*") for name, df in kpis.items()]
    )


def indexed_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("Rip-Off", "CAFÉ", "bootsweb", ":)"),
) -> DataFrame:
    """Build the trigram index, ingest a later delivery, then search the stored reviews using the index."""
    inputs = Inputs(spark, data_dir)
    store = _create_store_with_listing(inputs, bucketed=True)
    take_in_delivery(store, inputs.review_updates, "review_updates", RUN_DATE, inputs)
    columns = [
        "id",
        "review_id",
        "review_date",
        "product_name",
        "source",
        "review_text",
    ]
    return union_all(
        [
            find_reviews(store, term=term).select(F.lit(term).alias("term"), *columns)
            for term in terms
        ]
    )


def review_cursor_pages(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = Filters(sentiment_label="Negative"),
    term: str = "price",
    pages: int = 3,
) -> DataFrame:
    """Paginate the reviews matching the filters and search term, resuming from each page's last cursor."""
    hits = find_reviews(create_scored_store(Inputs(spark, data_dir)), filters, term)
    page_dfs = []
    cursor = ""
    for page_number in range(pages):
        page = browsing.paginate_by_cursor(hits, cursor)
        page_dfs.append(
            page.select(F.lit(page_number).alias("page"), *page.drop("cursor").columns)
        )
        cursor = [cursor, *(row.cursor for row in page.collect())][-1]
    return union_all(page_dfs)


def explorer_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("CLUB", "winter", "2025-02-1", "sentiment_"),
) -> DataFrame:
    """Search all review fields and return the first 100 hits with the total hit count."""
    return browsing.search_all_fields(
        get_scored_reviews(Inputs(spark, data_dir)), terms
    )


def indexed_explorer(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("2025-02-14", '"rating":1,', "Rip-Off"),
) -> DataFrame:
    """Return the explorer preview and hit count from the store, using the trigram index to prune blocks."""
    store = _create_store_with_listing(Inputs(spark, data_dir))
    return union_all([Panels(store, term=term).explorer() for term in terms])


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by their share of positive reviews."""
    inputs = Inputs(spark, data_dir)
    return dashboard.rank_products_by_sentiment(
        get_scored_reviews(inputs), inputs.products
    )


def monthly_volume(
    spark: SparkSession, data_dir: str, focal: str = FOCAL_LINE
) -> DataFrame:
    """Compare the monthly review volume of one product line with all other products."""
    return dashboard.compute_monthly_volume(
        get_cleaned_reviews(Inputs(spark, data_dir)), focal
    )


def seasonal_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment per season, with a good, neutral or bad band."""
    return dashboard.compute_seasonal_sentiment(
        get_scored_reviews(Inputs(spark, data_dir))
    )


def theme_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most mentioned themes with their relative weight and sentiment band."""
    return voice_views.build_theme_cloud(voice.review_themes(spark, data_dir))


def aspect_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentiment heat map of products against seven aspects."""
    cells = voice.aspect_sentiment(spark, data_dir).select(
        "product_name", "aspect", "avg_compound"
    )
    return voice_views.build_aspect_matrix(checkpoint(cells))


def love_hate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best and five worst product aspects, each with a customer quote."""
    return voice_views.get_best_and_worst_aspects(
        voice.aspect_sentiment(spark, data_dir)
    )


def pain_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pain points by frequency, with bar lengths and six action cards."""
    return voice_views.build_pain_insights(voice.pain_points(spark, data_dir))


def voice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voice-of-customer KPIs: top theme, top pain point, and promoter and detractor shares."""
    inputs = Inputs(spark, data_dir)
    return voice_views.compute_voice_kpis_from_reviews(
        get_scored_reviews(inputs), inputs.theme_keywords, inputs.pain_patterns
    )


def segment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the promoter, passive and detractor cards and their stacked bar from the stored segments."""
    inputs = Inputs(spark, data_dir)
    store = create_scored_store(inputs)
    store.write(
        "customer_segments",
        segments.customer_segments(
            store.read("cleaned_reviews"), inputs.theme_keywords
        ),
    )
    return Panels(store).segments()


def _create_store_with_listing(inputs: Inputs, bucketed: bool = False) -> Store:
    store = create_scored_store(inputs, bucketed=bucketed)
    build_listing(store)
    return store
