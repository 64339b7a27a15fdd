"""Small test cases with hand-computed expected results. All reviews, names and messages are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from earshot import schemas
from earshot.operators import (
    aspects,
    attribution,
    browsing,
    campaigns,
    catalogue,
    pains,
    scoring,
    segments,
)
from earshot.operators.voice_views import build_segment_panel
from earshot.operators.word_lists import compute_opinion_word_impact, word_list_coverage
from earshot.streaming import alerts
from tests.support import create_df, collect_rows

# A single word with valence 1 scores 1 / sqrt(1 + 15) = 0.25.
LEXICON = {"good": ("word", 1.0), "bad": ("word", -1.0), "not": ("negation", 0.0)}
PATTERNS = {"leaks": r"leak(s|ed)", "zip": r"zip\s+broke"}
ACTIONS = {"leaks": "Tape the seams"}
MIDNIGHT = datetime(2026, 1, 2, tzinfo=timezone.utc)


def make_review(text="", score=0.0, day=1, product="Tent", **overrides):
    label = "Positive" if score >= 0.05 else "Negative" if score <= -0.05 else "Neutral"
    fields = {
        "review_text": text,
        "sentiment_compound": score,
        "sentiment_label": label,
        "product_name": product,
    }
    return {
        **fields,
        "review_date": day and date(2025, 3, day),
        "rating": 3,
        "product_category": "Camp",
        **overrides,
    }


@pytest.fixture
def reviews(spark):
    def create_reviews_df(*rows):
        rows = [{"id": i, "review_id": f"R{i}", **row} for i, row in enumerate(rows)]
        return create_df(spark, rows, schemas.SCORED_REVIEWS)

    return create_reviews_df


def table(spark, schema, columns, *rows):
    return create_df(spark, [dict(zip(columns.split(), row)) for row in rows], schema)


def values(df):
    rows = [
        tuple(round(x, 9) if isinstance(x, float) else x for x in row.values())
        for row in collect_rows(df)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def test_aspect_sentiment_counts_each_review_once_and_quotes_latest(reviews):
    reviews_df = reviews(
        make_review("Size and fit", 0.5, day=1),
        make_review("an OUTFIT", 0.2, day=9),
        make_review("fits too", 0.0501, day=9),
        make_review("fit?", 0.0001, day=None),
        make_review("fit", -0.5, product="Stove"),
    )
    result_df = aspects.aspect_sentiment(reviews_df, {"sizing": ["size", "fit"]})
    assert values(result_df) == [("Tent", "sizing", 3, 0, 1, 0.1876, "an OUTFIT", None)]


def test_pain_points_require_two_negative_reviews_and_break_ties_by_name(reviews):
    reviews_df = reviews(
        make_review("It LEAKS", -0.05, day=9),
        make_review("leaked, zip \n broke", -0.5001, product="Stove"),
        make_review("leaks", -0.0499),
        make_review("zip broke", -0.3, day=2, product="Stove"),
    )
    assert values(
        pains.pain_points(reviews_df, {**PATTERNS, "once": "it"}, ACTIONS)
    ) == [
        ("leaks", "Stove", 2, 0.2751, "leaked, zip \n broke", "Tape the seams"),
        (
            "zip",
            "Stove",
            2,
            0.4001,
            "zip broke",
            "Review and address in next campaign cycle",
        ),
    ]


def test_segment_panel_at_segment_thresholds(reviews):
    reviews_df = reviews(
        make_review("warm fit", 0.05, rating=4),
        make_review("", 0.0499, rating=5),
        make_review("warm", 0.9, rating=2),
        make_review("warm fit", -0.05, rating=5, product="Stove"),
        make_review("", 0.0, rating=1, product="Lamp"),
        make_review("", 0.0, rating=1, product="Axe"),
    )
    sorted_products = ["Axe", "Lamp", "Stove"]
    assert values(
        build_segment_panel(segments.customer_segments(reviews_df, ["warm", "fit"]))
    ) == [
        (
            "Detractor",
            3,
            "Detractors",
            4,
            2.25,
            0.2125,
            ["warm", "fit"],
            sorted_products,
            66.7,
            2.3,
            33.4,
            100.1,
        ),
        ("Passive", 2, "Passives", 1, 5, 0.0499, [], ["Tent"], 16.7, 5, 16.7, 33.4),
        (
            "Promoter",
            1,
            "Promoters",
            1,
            4,
            0.05,
            ["fit", "warm"],
            ["Tent"],
            16.7,
            4,
            0,
            16.7,
        ),
    ]


def test_winback_audience_uses_only_trailing_streak(reviews):
    reviews_df = reviews(
        make_review("zip broke", -0.5, day=1, customer_name="Kim"),
        make_review("", 0.5, day=2, rating=5, customer_name="Kim"),
        make_review("zip broke", -0.5, day=2, customer_name="Kim"),
        make_review("leaks", -0.5, day=3, product="Stove", customer_name="Kim"),
        make_review("", 0.5, day=None, customer_name="Kim"),
        make_review("leaks", 0.5, rating=1, customer_name="Lee"),
        make_review("leaks", -0.5, customer_name="Max"),
        make_review("", 0.0, customer_name="Max"),
        make_review("leaks", -0.5, customer_name="Anonymous"),
    )
    assert values(segments.winback_audience(reviews_df, PATTERNS, ACTIONS)) == [
        ("Kim", 3, "Stove", date(2025, 3, 3), 4, True, 2, "leaks", "Tape the seams"),
        ("Lee", 5, "Tent", date(2025, 3, 1), 1, False, 1, None, None),
    ]


def test_products_resolve_by_exact_match_then_normalized_name_then_longest_prefix(
    spark, reviews
):
    product_rows = [
        ("Ost Tent", "Ost", "Camp"),
        ("OST TENT", "OST", "Snow"),
        ("Ost Tent XL", "Ost", "Camp"),
    ]
    products_df = table(
        spark, schemas.PRODUCTS, "product_name brand product_category", *product_rows
    )
    names = ["Ost Tent", " ost  tent\n", "Ost Tent XL (2 pack)", "Ost Tents", ""]
    assert values(
        catalogue.resolve_products(
            reviews(*[make_review(product=name) for name in names]), products_df
        )
    ) == [
        (0, names[0], "exact", *product_rows[0], False),
        (1, names[1], "spelling", *product_rows[1], True),
        (2, names[2], "extended", *product_rows[2], False),
        (3, names[3], "unmatched", None, None, None, None),
        (4, names[4], "unmatched", None, None, None, None),
    ]


def test_campaign_lift_period_bounds_are_inclusive(spark, reviews):
    campaign_rows = [
        ("A", "Camp", "2025-03-10", "2025-03-12"),
        ("B", None, "2025-03-10", "2025-03-10"),
    ]
    campaign_rows.append(("C", "Camp", "2025-03-12", "2025-03-10"))
    campaigns_df = table(
        spark,
        schemas.CAMPAIGNS,
        "campaign_id product_category start_date end_date",
        *campaign_rows,
    )
    reviews_df = reviews(
        *[make_review(score=day / 100, day=day) for day in (6, 7, 9, 10, 11, 12, 13)],
        make_review(day=None),
    )
    assert values(campaigns.compute_campaign_lift(reviews_df, campaigns_df)) == [
        ("A", 2, 3, 0.08, 0.11, 50),
        ("B", 0, 0, None, None, None),
    ]


def test_out_of_range_page_is_clamped_to_last_page(reviews):
    same_day = (
        make_review(day=5),
        make_review("abc", day=5, product="Axe"),
        make_review(day=5),
    )
    reviews_df = reviews(make_review("abcd", day=None), *same_day, make_review(day=2))
    pages_df = browsing.paginate_by_offset(
        reviews_df, [0, 1, 99], page_size=2, preview_length=3
    )
    assert values(
        pages_df.select(
            "requested_page", "position", "page", "total_hits", "id", "preview"
        )
    ) == [
        (0, 1, 0, 5, 2, "abc"),
        (0, 2, 0, 5, 1, ""),
        (1, 3, 1, 5, 3, ""),
        (1, 4, 1, 5, 4, ""),
        (99, 5, 2, 5, 0, "abc..."),
    ]


def test_seasonal_spend_accounts_for_all_positive_spend_and_all_reviews(spark, reviews):
    campaign_rows = [
        ("A", "Camp", "Spring", 30.0, 200, 10),
        ("B", "Camp", None, 10.0, None, 5),
        ("C", None, "Fall", 7.0),
    ]
    campaign_rows.append(("D", "Camp", "Spring", -9.0, 200, 20))
    campaigns_df = table(
        spark,
        schemas.CAMPAIGNS,
        "campaign_id product_category season spend impressions clicks",
        *campaign_rows,
    )
    assert values(
        campaigns.compute_seasonal_spend_fit(
            reviews(make_review(), make_review(day=None)), campaigns_df
        )
    ) == [
        ("Camp", "Spring", 2, 30, 7.5, None, 1, 75, 50),
        ("Camp", None, 1, 10, None, None, 1, 25, 50),
        (None, "Fall", 1, 7, None, None, 0, 100, None),
    ]


def test_attribution_audit_reports_each_finding_type(spark, reviews):
    campaign_row = ("A", "Camp", "2025-03-01", "2025-03-02")
    campaigns_df = table(
        spark,
        schemas.CAMPAIGNS,
        "campaign_id product_category start_date end_date",
        campaign_row,
    )
    attributed_rows = [
        make_review(day=day, campaign_id="A") for day in (1, 2, 2, 3, None)
    ]
    reviews_df = reviews(
        *attributed_rows,
        make_review(campaign_id="A", product_category="Snow"),
        make_review(campaign_id="a"),
        make_review(),
    )
    assert values(
        attribution.audit_attribution(reviews_df, campaigns_df).drop("source")
    ) == [
        ("consistent", 3, 37.5),
        *[
            (name, 1, 12.5)
            for name in (
                "not_running",
                "other_category",
                "uncredited",
                "undated",
                "unknown_campaign",
            )
        ],
    ]


def test_word_list_coverage_reports_unused_entries_and_negated_matches(reviews):
    reviews_df = reviews(
        make_review("never leaked, good fit", 0.5), make_review("leaks", -0.3)
    )
    assert values(
        word_list_coverage(
            reviews_df,
            ["fit", "warm"],
            {"sizing": ["fit"]},
            {"leaks": PATTERNS["leaks"]},
        )
    ) == [
        ("aspect_keywords", "fit", 1, 0.5, 0),
        ("pain_patterns", "leaks", 2, 0.1, 50),
        ("theme_keywords", "fit", 1, 0.5, 0),
        ("theme_keywords", "warm", 0, None, None),
    ]


def test_opinion_word_impact_counts_negated_uses_and_splits_only_on_whitespace(reviews):
    reviews_df = reviews(
        make_review("good good"),
        make_review("not good"),
        make_review("bad"),
        make_review("good\x1fbad"),
    )
    assert values(compute_opinion_word_impact(reviews_df.coalesce(1), LEXICON)) == [
        ("bad", 1, 0, 1, -1),
        ("good", 3, 2, 1, 1.26),
    ]


def test_label_changes_pair_stored_and_incoming_labels(reviews):
    stored_df = reviews(make_review("good"), make_review("good"))
    incoming_df = reviews(make_review("good"), make_review("bad"), make_review("so so"))
    assert values(scoring.compute_label_changes(stored_df, incoming_df, LEXICON)) == [
        ("Positive", "Negative", 1, 0, -0.5),
        ("Positive", "Positive", 1, 1, 0),
        (None, "Neutral", 1, 0, None),
    ]


def create_complaint_feed(spark, *offsets):
    payload = json.dumps({"product_name": "Tent", "review_text": "bad leaks"})
    messages = [
        (offset // timedelta(microseconds=1), MIDNIGHT + offset, payload)
        for offset in offsets
    ]
    return table(
        spark, schemas.REVIEW_FEED, "message_id received_at payload", *messages
    )


def test_alert_window_includes_start_and_excludes_end(spark, store):
    for hours in ([0, 24], [1, 18]):
        with store.transaction():
            batch_df = create_complaint_feed(
                spark, *[timedelta(hours=hour) for hour in hours]
            )
            alerts.fold_pain_alerts(store, batch_df, LEXICON, PATTERNS, ACTIONS)
    assert values(store.read("pain_alerts")) == [
        (MIDNIGHT, "Tent", "leaks", 3, 0.25, "Tape the seams")
    ]


def test_gap_of_exactly_thirty_minutes_extends_burst(spark, store):
    for minutes in ([0, 1, 2, 62, 92.000001, 93], [32]):
        with store.transaction():
            batch_df = create_complaint_feed(
                spark, *[timedelta(minutes=minute) for minute in minutes]
            )
            alerts.fold_negative_bursts(store, batch_df, LEXICON)
    assert values(store.read("negative_bursts")) == [
        ("Tent", MIDNIGHT, MIDNIGHT + timedelta(minutes=62), 5, -0.25)
    ]
