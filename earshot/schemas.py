"""Schema definitions for the input tables and the tables stored by a pipeline run."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TEXT_ARRAY = ArrayType(TEXT)


def columns(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``bases`` followed by ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Inputs

REVIEW_MESSAGE = columns(
    review_id=TEXT,
    customer_name=TEXT,
    product_name=TEXT,
    product_category=TEXT,
    review_text=TEXT,
    rating=INT,
    review_date=TEXT,
    source=TEXT,
    campaign_id=TEXT,
    is_verified_purchase=INT,
)
RAW_REVIEWS = columns(columns(id=LONG), REVIEW_MESSAGE)
REVIEW_FEED = columns(message_id=LONG, received_at=TimestampType(), payload=TEXT)
CAMPAIGNS = columns(
    campaign_id=TEXT,
    campaign_name=TEXT,
    product_category=TEXT,
    start_date=TEXT,
    end_date=TEXT,
    impressions=LONG,
    clicks=LONG,
    conversions=LONG,
    spend=DOUBLE,
    season=TEXT,
)
PRODUCTS = columns(
    product_name=TEXT, brand=TEXT, product_category=TEXT, aspects=TEXT_ARRAY
)
EVENTS = columns(
    event_id=LONG,
    ts=TimestampNTZType(),
    user_id=LONG,
    event_type=TEXT,
    value=DOUBLE,
    props=TEXT,
)

# Word lists

LEXICON = columns(token=TEXT, kind=TEXT, weight=DOUBLE)
THEME_KEYWORDS = columns(keyword=TEXT, theme_category=TEXT)
ASPECT_KEYWORDS = columns(aspect=TEXT, keyword=TEXT)
PAIN_PATTERNS = columns(pain_point=TEXT, pattern=TEXT)
PAIN_ACTIONS = columns(pain_point=TEXT, recommended_action=TEXT)
STOP_WORDS = columns(word=TEXT, list_name=TEXT)
SET_PHRASES = columns(phrase=TEXT, kind=TEXT, weight=DOUBLE)
ERASURE_REQUESTS = columns(customer_name=TEXT)

# Each word list's schema, and whether its first column is a unique key.
WORD_LISTS = {
    "lexicon": (LEXICON, True),
    "theme_keywords": (THEME_KEYWORDS, True),
    "aspect_keywords": (ASPECT_KEYWORDS, False),
    "pain_patterns": (PAIN_PATTERNS, True),
    "pain_actions": (PAIN_ACTIONS, True),
    "stop_words": (STOP_WORDS, False),
}

# Results

UNSCORED_REVIEWS = columns(
    id=LONG,
    review_id=TEXT,
    customer_name=TEXT,
    product_name=TEXT,
    product_category=TEXT,
    review_text=TEXT,
    rating=INT,
    review_date=DATE,
    source=TEXT,
    campaign_id=TEXT,
)
SENTIMENT = columns(
    sentiment_compound=DOUBLE,
    sentiment_pos=DOUBLE,
    sentiment_neg=DOUBLE,
    sentiment_neu=DOUBLE,
    sentiment_label=TEXT,
)
SCORED_REVIEWS = columns(UNSCORED_REVIEWS, SENTIMENT)
CLEANED_REVIEWS = columns(SCORED_REVIEWS, row_rank=LONG)
CAMPAIGN_METRICS = columns(
    campaign_id=TEXT,
    product_name=TEXT,
    campaign_name=TEXT,
    product_category=TEXT,
    season=TEXT,
    total_reviews=LONG,
    avg_sentiment=DOUBLE,
    positive_pct=DOUBLE,
    negative_pct=DOUBLE,
    ctr=DOUBLE,
    conversion_rate=DOUBLE,
    review_volume_change_pct=DOUBLE,
)
REVIEW_THEMES = columns(
    theme=TEXT,
    theme_category=TEXT,
    mention_count=LONG,
    avg_sentiment=DOUBLE,
    product_name=TEXT,
)
ASPECT_SENTIMENT = columns(
    product_name=TEXT,
    aspect=TEXT,
    positive_mentions=LONG,
    negative_mentions=LONG,
    neutral_mentions=LONG,
    avg_compound=DOUBLE,
    sample_positive=TEXT,
    sample_negative=TEXT,
)
PAIN_POINTS = columns(
    pain_point=TEXT,
    product_name=TEXT,
    frequency=LONG,
    severity_score=DOUBLE,
    sample_verbatim=TEXT,
    recommended_action=TEXT,
)
KEYWORD_FREQUENCY = columns(
    keyword=TEXT, frequency=LONG, avg_sentiment=DOUBLE, product_name=TEXT, is_bigram=INT
)
CUSTOMER_SEGMENTS = columns(
    segment_name=TEXT,
    customer_count=LONG,
    avg_rating=DOUBLE,
    avg_sentiment=DOUBLE,
    top_themes=TEXT_ARRAY,
    top_products=TEXT_ARRAY,
    pct_of_total=DOUBLE,
)

STORED_TABLES = {
    "raw_reviews": RAW_REVIEWS,
    "campaigns": CAMPAIGNS,
    "cleaned_reviews": CLEANED_REVIEWS,
    "campaign_metrics": CAMPAIGN_METRICS,
    "review_themes": REVIEW_THEMES,
    "aspect_sentiment": ASPECT_SENTIMENT,
    "pain_points": PAIN_POINTS,
    "keyword_frequency": KEYWORD_FREQUENCY,
    "customer_segments": CUSTOMER_SEGMENTS,
}


class SchemaError(ValueError):
    """Raised when a table does not match its declared columns, types or keys."""


def validate_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type.

    Extra columns are allowed. Both timestamp types are accepted because Parquet writers annotate them inconsistently.
    """
    actual_types, expected_types = (
        {
            field.name: field.dataType.simpleString().removesuffix("_ntz")
            for field in schema
        }
        for schema in (actual, expected)
    )
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
