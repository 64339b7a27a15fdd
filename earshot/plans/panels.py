"""Dashboard panel queries, served from a store without re-running cleaning or scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions.literals import create_small_df
from earshot.operators import browsing, campaigns, dashboard, voice_views
from earshot.operators.browsing import Filters
from earshot.plans.listing import find_reviews
from earshot.sources.store import Store


class Panels:
    """A dashboard view whose panels all read from a snapshot of the store taken at construction time.

    ``filters`` apply to the filtered KPIs, charts and review list; ``term`` applies to the review list and explorer.
    The monthly chart compares products whose name contains ``focal`` with the rest, and the product chart strips the
    brands in the ``products`` catalogue from its labels. The review list is paginated by ``page`` number or by a
    row's ``cursor``. Filters and searches use the store's listing if it is up to date.
    """

    def __init__(
        self,
        store: Store,
        filters: Filters = Filters(),
        term: str = "",
        page: int = 0,
        focal: str = "",
        products: DataFrame | None = None,
        cursor: str = "",
    ):
        store = self._store = store.snapshot()
        self._tables = store.read_all(
            [name for name in store.tables() if name in schemas.STORED_TABLES]
        )
        self._reviews = self._tables["cleaned_reviews"]
        self._filters = filters
        self._term = term
        self._page = page
        self._focal = focal
        self._cursor = cursor
        self._products = (
            create_small_df(store.spark, [], "brand string")
            if products is None
            else products
        )

    def headline(self) -> DataFrame:
        return dashboard.compute_kpis(self._reviews, self._tables["campaigns"])

    def options(self) -> DataFrame:
        return browsing.get_facet_options(self._reviews).orderBy("facet", "position")

    def figures(self) -> DataFrame:
        kpis = dashboard.compute_filtered_kpis(
            find_reviews(self._store, self._filters), {"chosen": Filters()}
        )
        return kpis.withColumn(
            "total_reviews", F.lit(self._reviews.count()).cast("long")
        ).drop("selection")

    def charts(self) -> DataFrame:
        return dashboard.build_chart_series(
            find_reviews(self._store, self._filters), self._products, self._focal
        )

    def reviews(self) -> DataFrame:
        return browsing.paginate_by_offset(self._hits(), [self._page]).orderBy(
            "position"
        )

    def next_reviews(self) -> DataFrame:
        return browsing.paginate_by_cursor(self._hits(), self._cursor)

    def previous_reviews(self) -> DataFrame:
        return browsing.paginate_by_cursor(self._hits(), self._cursor, backwards=True)

    def explorer(self) -> DataFrame:
        matches = find_reviews(self._store, term=self._term, all_fields=True)
        return browsing.search_all_fields(matches, [self._term]).orderBy("position")

    def campaigns(self) -> DataFrame:
        return campaigns.compute_campaign_performance(
            self._tables["campaigns"]
        ).orderBy("position")

    def top_campaigns(self) -> DataFrame:
        return campaigns.get_top_campaigns(self._tables["campaign_metrics"])

    def voice_headline(self) -> DataFrame:
        source_tables = ("review_themes", "pain_points", "customer_segments")
        return voice_views.compute_voice_kpis(
            *(self._tables[name] for name in source_tables)
        )

    def theme_cloud(self) -> DataFrame:
        return voice_views.build_theme_cloud(self._tables["review_themes"])

    def aspect_matrix(self) -> DataFrame:
        return voice_views.build_aspect_matrix(self._tables["aspect_sentiment"])

    def love_hate_lists(self) -> DataFrame:
        return voice_views.get_best_and_worst_aspects(self._tables["aspect_sentiment"])

    def pain_insights(self) -> DataFrame:
        return voice_views.build_pain_insights(self._tables["pain_points"])

    def segments(self) -> DataFrame:
        return voice_views.build_segment_panel(self._tables["customer_segments"])

    def _hits(self) -> DataFrame:
        return find_reviews(self._store, self._filters, self._term)


PANEL_NAMES = tuple(name for name in vars(Panels) if not name.startswith("_"))
