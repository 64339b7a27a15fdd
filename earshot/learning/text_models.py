"""Predict star ratings and sentiment from review text.

Both use one naive Bayes model over hashed terms, which is fitted in a single pass without collecting a
vocabulary. It is trained on the rated reviews dated before a cutoff and evaluated on the rest.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.dates import date_literal
from earshot.functions.valence import Lexicon
from earshot.operators.cleaning import COLUMN_DEFAULTS
from earshot.operators.scoring import score
from earshot.sources.scratch import checkpoint

STARS = range(1, 6)
FEATURE_COUNT = 1 << 16
SMOOTHING = 0.1
# Temperature scaling: words are not independent, so naive Bayes is overconfident, especially on long
# texts. Log-likelihoods are divided by this factor times the square root of the number of terms.
TEMPERING = 0.6

# Matches a word (with the next word, if it is a negation), an emoticon, or a single symbol such as an emoji.
_TERM = r"(\p{L}+(?:(?:['’]t|(?<=not)|(?<=never)) \p{L}+)?|[:;]-?[()/]|\p{So})[ .,]*"


def predict_rating_probabilities(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Return the reviews outside the training set, with rating probabilities ``chance1`` to ``chance5``.

    If the training set is empty, the default rating gets probability 1.
    """
    is_training = (
        F.isnotnull("stars")
        & F.isnotnull("review_date")
        & (F.col("review_date") < date_literal(cutoff))
    )
    texts = checkpoint(
        reviews.select("id", "review_text", "stars", is_training.alias("trains"))
    )
    classes = sorted(texts.filter("trains").agg(F.collect_set("stars")).first()[0])
    passthrough_cols = ["id", "review_text", "stars"]
    if not classes:
        default_probs = [
            f"double({stars == COLUMN_DEFAULTS['rating']}) AS chance{stars}"
            for stars in STARS
        ]
        return texts.selectExpr(*passthrough_cols, *default_probs)

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    terms = F.regexp_extract_all(F.lower("review_text"), F.lit(_TERM), 1)
    features_df = hashing_tf.transform(texts.withColumn("terms", terms))
    train_df = features_df.filter("trains").withColumn(
        "label", F.array_position(F.lit(classes), F.col("stars")) - 1
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(train_df)

    temperature = f"greatest(1D, {TEMPERING}D * sqrt(size(terms)))"
    odds = F.expr(
        f"transform(evidence, own -> exp((own - array_max(evidence)) / {temperature}))"
    )
    total_odds = " + ".join(f"odds[{i}]" for i in range(len(classes)))
    probabilities = {
        stars: f"odds[{i}] / ({total_odds})" for i, stars in enumerate(classes)
    }
    return (
        model.transform(features_df.filter("NOT trains"))
        .withColumn("evidence", vector_to_array("rawPrediction"))
        .withColumn("odds", odds)
        .selectExpr(
            *passthrough_cols,
            *[f"{probabilities.get(stars, '0D')} AS chance{stars}" for stars in STARS],
        )
    )


def predict_ratings(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Predict the expected rating of each non-training review. ``usage`` is 'test' if it is rated, else 'missing'."""
    expected_rating = " + ".join(f"{stars} * chance{stars}" for stars in STARS)
    return predict_rating_probabilities(reviews, cutoff).selectExpr(
        "id",
        "if(stars IS NULL, 'missing', 'test') AS usage",
        "stars AS actual_rating",
        f"round({expected_rating}, 4) AS predicted_rating",
    )


def compute_rating_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of the default-rating baseline on held-out reviews."""
    return predictions.filter("usage = 'test'").selectExpr(
        "count(*) AS held_out",
        "sqrt(avg(pow(predicted_rating - actual_rating, 2))) AS model_error",
        f"sqrt(avg(pow({COLUMN_DEFAULTS['rating']} - actual_rating, 2))) AS default_error",
    )


def predict_labels(reviews: DataFrame, cutoff: date, lexicon: Lexicon) -> DataFrame:
    """Return the rating-based, lexicon-based and predicted sentiment labels for each held-out rated review."""
    held_out = predict_rating_probabilities(reviews.filter("stars IS NOT NULL"), cutoff)
    return score(held_out, lexicon).selectExpr(
        "id",
        "CASE WHEN stars > 3 THEN 'Positive' WHEN stars < 3 THEN 'Negative' ELSE 'Neutral' END AS rating_label",
        "sentiment_label AS lexicon_label",
        """CASE WHEN chance3 >= greatest(chance1 + chance2, chance4 + chance5) THEN 'Neutral'
                WHEN chance1 + chance2 > chance4 + chance5 THEN 'Negative'
                ELSE 'Positive' END AS predicted_label""",
    )


def compute_label_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out accuracy of the model and the lexicon against the rating-based labels."""
    return predictions.selectExpr(
        "count(*) AS held_out",
        "avg(int(predicted_label = rating_label)) AS model_accuracy",
        "avg(int(lexicon_label = rating_label)) AS lexicon_accuracy",
    )
