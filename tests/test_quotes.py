"""Incrementally updated quote candidates give the same quotes as a full rebuild. All reviews are synthetic."""

import random

import pytest

from earshot import schemas
from earshot.operators import aspects, pains, quotes
from earshot.sources.scratch import written
from tests.support import assert_same_rows, create_df

ASPECTS_AND_PATTERNS = {"sizing": ["fit"], "outlay": ["price"]}, {"leaks": "leak(s|ed)"}
STORED_REVIEWS_SCHEMA = schemas.columns(schemas.CLEANED_REVIEWS, delivery=schemas.TEXT)
SCORES = {"Positive": 0.5, "Negative": -0.5, "Neutral": 0.0}


def make_review(
    review_id, rank, text="fit", label="Positive", product="Tent", delivery=None
):
    fields = {
        "review_id": str(review_id),
        "row_rank": rank,
        "review_text": f"{text} #{review_id}",
        "product_name": product,
    }
    return {
        "id": review_id,
        **fields,
        "sentiment_label": label,
        "sentiment_compound": SCORES[label],
        "delivery": delivery,
    }


class ReviewTallyHarness:
    """Hold reviews keyed by ID and incrementally update their quote tallies on each upsert."""

    def __init__(self, spark, reviews):
        self.spark = spark
        self.reviews = {review["id"]: review for review in reviews}
        self.tallies = written(
            quotes.quote_tallies(
                quotes.mentions(self.frame(reviews), *ASPECTS_AND_PATTERNS)
            )
        )

    def frame(self, reviews=None):
        return create_df(
            self.spark,
            list(self.reviews.values()) if reviews is None else reviews,
            STORED_REVIEWS_SCHEMA,
        ).coalesce(2)

    def deliver(self, incoming):
        replaced = [
            self.reviews[review["id"]]
            for review in incoming
            if review["id"] in self.reviews
        ]
        self.reviews |= {review["id"]: review for review in incoming}
        deltas = quotes.compute_quote_deltas(
            self.frame(incoming), self.frame(replaced), *ASPECTS_AND_PATTERNS
        )
        updated_tallies = written(quotes.apply_quote_deltas(self.tallies, deltas))
        self.tallies = written(
            quotes.refill_quote_candidates(
                updated_tallies, self.frame(), *ASPECTS_AND_PATTERNS
            ).filter("reviews > 0")
        )

    def listed(self):
        return [
            int(candidate.review_id)
            for candidate in self.tallies.filter("product_name = 'Tent'")
            .first()
            .candidates
        ]


@pytest.fixture
def searched(monkeypatch):
    """Record the number of texts scanned by each call to `quotes.mentions`."""
    counts, original_mentions = [], quotes.mentions
    monkeypatch.setattr(
        quotes,
        "mentions",
        lambda texts, *args: counts.append(texts.count())
        or original_mentions(texts, *args),
    )
    return counts


def test_candidate_list_ignores_rows_past_its_cutoff_and_refills_only_when_empty(
    spark, searched
):
    tent_reviews = [make_review(i, rank=10 * i) for i in range(1, 8)]
    harness = ReviewTallyHarness(
        spark,
        tent_reviews + [make_review(i, i, product="Stove") for i in range(100, 150)],
    )
    assert harness.listed() == [1, 2, 3, 4]

    harness.deliver(
        [make_review(i, i, "edited") for i in (1, 2, 3)]
        + [make_review(8, 55), make_review(9, 40, delivery="a")]
    )
    assert harness.listed() == [9, 4] and searched == [57, 5 + 3]
    harness.deliver([make_review(i, i, "edited") for i in (4, 9)])
    assert harness.listed() == [5, 8, 6, 7] and searched == [57, 5 + 3, 2 + 2, 9]


def test_random_incremental_updates_match_full_rebuild(spark, monkeypatch):
    monkeypatch.setattr(quotes, "CANDIDATES", 2)
    rng = random.Random(1)

    def generate_reviews(count, delivery):
        texts = [
            "fit",
            "price, it leaks",
            "fit price " + "x" * 300 + " leaked",
            "nothing",
        ]
        products = "ABCDEFFFFFF"
        return [
            make_review(
                review_id,
                rng.randrange(60),
                *map(rng.choice, (texts, list(SCORES), products)),
                delivery,
            )
            for review_id in rng.sample(range(220), count)
        ]

    harness = ReviewTallyHarness(spark, generate_reviews(200, None))
    for delivery, count in {"a": 20, "b": 120, "c": 60}.items():
        harness.deliver(generate_reviews(count, delivery))
        assert_same_rows(
            quotes.aspect_sentiment(harness.tallies),
            aspects.aspect_sentiment(harness.frame(), ASPECTS_AND_PATTERNS[0]),
        )
        assert_same_rows(
            quotes.pain_points(harness.tallies, {}),
            pains.pain_points(harness.frame(), ASPECTS_AND_PATTERNS[1], {}),
        )


def forbid_text_reads(read):
    """Wrap a table reader so that evaluating `cleaned_reviews.review_text` raises an error."""

    def guarded_read(name):
        df = read(name)
        if name != "cleaned_reviews":
            return df
        return df.selectExpr(
            *df.drop("review_text").columns,
            "string(raise_error(review_text)) AS review_text",
        )

    return guarded_read
