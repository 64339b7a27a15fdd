"""Detect known pain points in negative reviews using a curated list of regular expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.arrays import explode_with_total
from earshot.functions.dates import format_month, month_number
from earshot.functions.literals import create_small_df
from earshot.functions.numbers import to_decimal, mean_score, percent
from earshot.functions.text import bigrams
from earshot.operators.cleaning import quote_candidate
from earshot.operators.joins import join_lookup
from earshot.operators.ordering import top
from earshot.operators.pattern_joins import Patterns, match_patterns
from earshot.operators.tallies import sum_measures, review_aggregates
from earshot.operators.themes import most_reviewed_product
from earshot.operators.word_joins import WordList, tokenize_text
from earshot.sources.scratch import written

# An in-memory mapping of pain point to action, or a two-column DataFrame of unique pain points and their actions.
PainActions = Mapping[str, str] | DataFrame

# Minimum number of reports for a complaint to count as a pain point.
MIN_REPORTS = 2
QUOTE_LENGTH = 250
# Fallback for pain points with no configured action.
DEFAULT_ACTION = "Review and address in next campaign cycle"


def match_pain_points(
    reviews: DataFrame, patterns: Patterns
) -> tuple[DataFrame, Column]:
    """Return the scored reviews and an array column of their pain points, empty for non-negative reviews."""
    is_negative_sql = "sentiment_label = 'Negative'"
    reviews, matched = match_patterns(
        reviews, patterns, f"if({is_negative_sql}, review_text, NULL)"
    )
    return reviews, F.when(F.expr(is_negative_sql), matched).otherwise(F.array())


def extract_pain_reports(reviews: DataFrame, patterns: Patterns) -> DataFrame:
    """Return one row per scored review and matched ``pain_point``."""
    reviews, matched_pain_points = match_pain_points(reviews, patterns)
    return reviews.withColumn("pain_point", F.explode(matched_pain_points))


def with_recommended_action(
    df: DataFrame, actions: PainActions, pain_point_col: str = "pain_point"
) -> DataFrame:
    """Add the ``recommended_action`` for each row's pain point. It is null only when the pain point is null."""
    in_memory = not isinstance(actions, DataFrame)
    if in_memory:
        actions = create_small_df(
            df.sparkSession, actions.items(), "pain_point string, action string"
        )
    else:
        df = written(df)
    joined = join_lookup(
        df,
        actions.toDF(pain_point_col, "_action"),
        [pain_point_col],
        df.columns,
        small=in_memory,
    )
    action = F.when(
        F.isnotnull(pain_point_col), F.coalesce("_action", F.lit(DEFAULT_ACTION))
    )
    return joined.select(*df.columns, action.alias("recommended_action"))


def mean_severity(digits: int | None = None) -> Column:
    """Return the mean absolute score of aggregated reports, assuming all their scores are negative."""
    return mean_score(F.abs("units"), digits=digits).alias("severity_score")


def aggregate_pain_points(
    reviews: DataFrame, patterns: Patterns, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Aggregate reviews by ``pain_point`` and ``group_cols``. A null pain point marks the total over all reviews."""
    reviews, matched_pain_points = match_pain_points(reviews, patterns)
    return (
        reviews.withColumn("pain_point", explode_with_total(matched_pain_points))
        .groupBy("pain_point", *group_cols)
        .agg(*review_aggregates())
    )


def pain_points(
    reviews: DataFrame,
    patterns: Patterns,
    actions: PainActions,
    min_reports: int = MIN_REPORTS,
    quote_length: int = QUOTE_LENGTH,
) -> DataFrame:
    """Return each pain point's frequency, severity, most affected product, sample quote and recommended action."""
    by_product = (
        extract_pain_reports(reviews, patterns)
        .groupBy("pain_point", "product_name")
        .agg(
            *review_aggregates(),
            F.min(quote_candidate(reviews, quote_length))["quote"].alias("quote"),
        )
    )
    return build_pain_points_from_aggregates(by_product, actions, min_reports)


def build_pain_points_from_aggregates(
    by_product: DataFrame, actions: PainActions, min_reports: int = MIN_REPORTS
) -> DataFrame:
    """Build the pain point table from aggregates by ``pain_point`` and product that include a ``quote`` column."""
    frequent_pain_points = (
        by_product.groupBy("pain_point")
        .agg(
            *sum_measures(),
            most_reviewed_product(),
            F.min_by("quote", "product_name").alias("sample_verbatim"),
        )
        .filter(F.col("reviews") >= min_reports)
        .select(
            "pain_point",
            "product_name",
            F.expr("reviews AS frequency"),
            mean_severity(digits=4),
            "sample_verbatim",
        )
    )
    return with_recommended_action(frequent_pain_points, actions)


def product_pain_points(
    reviews: DataFrame,
    patterns: Patterns,
    actions: PainActions,
    per_product: int = 3,
    min_reports: int = MIN_REPORTS,
) -> DataFrame:
    """Return each product's most frequent pain points and the percentage of its reviews that report them."""
    frequent_pain_points = (
        aggregate_pain_points(reviews, patterns, ["product_name"])
        .withColumn(
            "product_reviews", F.max("reviews").over(Window.partitionBy("product_name"))
        )
        .filter(F.isnotnull("pain_point") & (F.col("reviews") >= min_reports))
    )
    top_pain_points = top(
        frequent_pain_points,
        per_product,
        [F.desc("reviews"), "pain_point"],
        within=["product_name"],
    ).select(
        "product_name",
        "pain_point",
        "position",
        F.col("reviews").alias("frequency"),
        mean_severity(),
        percent("reviews", "product_reviews").alias("share_pct"),
    )
    return with_recommended_action(top_pain_points, actions)


def emerging_pain_points(
    reviews: DataFrame,
    patterns: Patterns,
    baseline_months: int = 3,
    growth_factor: int = 2,
    min_reports: int = 3,
) -> DataFrame:
    """Find pain points whose monthly rate for a product is at least ``growth_factor`` times the trailing baseline.

    The windows run over aggregates, so each product has at most one row per month and pain point.
    """
    dated_reviews = reviews.filter("review_date IS NOT NULL")
    monthly_counts = aggregate_pain_points(
        dated_reviews, patterns, ["product_name", month_number().alias("month")]
    ).selectExpr(
        "product_name",
        "pain_point",
        "month",
        "reviews AS reports",
        "if(pain_point IS NULL, reviews, 0) AS total",
    )
    product_window = Window.partitionBy("product_name").orderBy("month")
    baseline_window = product_window.rangeBetween(-baseline_months, -1)
    pain_baseline_window = baseline_window.partitionBy("product_name", "pain_point")
    meets_growth_threshold = to_decimal("reports") * to_decimal(
        "baseline_reviews"
    ) >= growth_factor * to_decimal("baseline_reports") * to_decimal("reviews")
    return (
        monthly_counts.withColumns(
            {
                "reviews": F.sum("total").over(product_window.rangeBetween(0, 0)),
                "baseline_reviews": F.sum("total").over(baseline_window),
                "baseline_reports": F.zeroifnull(
                    F.sum("reports").over(pain_baseline_window)
                ),
            }
        )
        .filter(
            F.isnotnull("pain_point")
            & (F.col("reports") >= min_reports)
            & meets_growth_threshold
        )
        .select(
            "product_name",
            "pain_point",
            format_month().alias("review_month"),
            "reports",
            "reviews",
            "baseline_reports",
            "baseline_reviews",
        )
    )


def uncovered_complaints(
    reviews: DataFrame, patterns: Patterns, stop_words: WordList, limit: int = 40
) -> DataFrame:
    """Find candidates for new patterns: bigrams that occur mostly in negative reviews that match no pattern."""
    reviews, matched_pain_points = match_pain_points(reviews, patterns)
    is_unmatched = (F.col("sentiment_label") == "Negative") & (
        F.size(matched_pain_points) == 0
    )
    candidate_bigrams = (
        tokenize_text(
            reviews.select(is_unmatched.alias("uncovered"), "review_text"), stop_words
        )
        .select("uncovered", F.explode(F.array_distinct(bigrams())).alias("bigram"))
        .groupBy("bigram")
        .agg(
            F.count_if("uncovered").alias("uncovered_reviews"),
            F.count("*").alias("all_reviews"),
        )
        .filter("2 * uncovered_reviews > all_reviews")
    )
    top_bigrams = top(candidate_bigrams, limit, [F.desc("uncovered_reviews"), "bigram"])
    return top_bigrams.select("bigram", "position", "uncovered_reviews", "all_reviews")
