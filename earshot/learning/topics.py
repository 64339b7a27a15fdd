"""Topic modelling on review text, to find subjects that the manually curated themes miss."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.arrays import evaluate_once
from earshot.functions.numbers import mean_score, percent
from earshot.learning import allocation
from earshot.operators.ordering import top
from earshot.operators.tallies import review_aggregates
from earshot.operators.word_joins import WordList, tokenize_text
from earshot.sources.scratch import written


def discover_topics(
    reviews: DataFrame,
    ignored_words: WordList,
    count: int = 12,
    words_shown: int = 8,
    num_features: int = 1 << 15,
    num_passes: int = 15,
    seed: int = 1,
) -> DataFrame:
    """Fit an LDA model and return each topic's top words, share of reviews and sentiment.

    Words are hashed into ``num_features`` buckets, and each of the ``num_passes`` trains on all reviews. A review is
    assigned to its dominant topic, or to a null topic if it has no tokens. Top words are those that appear in many of
    a topic's reviews and few others. Include opinion words in ``ignored_words`` along with the stop words so that
    topics reflect subjects rather than sentiment.
    """
    texts = tokenize_text(reviews, ignored_words).select(
        "tokens", "sentiment_compound", "sentiment_label"
    )
    hashed = HashingTF(
        numFeatures=num_features, inputCol="tokens", outputCol="features"
    ).transform(texts.withColumn("tokens", evaluate_once(F.col("tokens"))))
    bag_of_words = hashed.withColumn("bag", evaluate_once(F.unwrap_udt("features")))
    documents = written(
        bag_of_words.selectExpr(
            *texts.columns, "bag.indices AS words", "bag.values AS counts"
        )
    )
    model = allocation.fit_lda(documents, count, num_features, num_passes, seed)
    assigned = written(allocation.assign_dominant_topic(documents, model))

    topic_words = assigned.selectExpr(
        "topic_no", "explode(array_distinct(tokens)) AS word"
    )
    exclusivity = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    word_weights = (
        topic_words.groupBy("topic_no", "word")
        .count()
        .withColumn("weight", F.col("count") * exclusivity)
    )
    top_words = (
        top(word_weights, words_shown, [F.desc("weight"), "word"], within=["topic_no"])
        .groupBy("topic_no")
        .agg(
            F.expr("sort_array(collect_list(struct(position, word))).word AS top_words")
        )
    )
    return (
        assigned.groupBy("topic_no")
        .agg(*review_aggregates())
        .join(top_words, "topic_no", "left")
        .select(
            "topic_no",
            F.coalesce("top_words", F.array()).alias("top_words"),
            F.col("reviews").alias("review_count"),
            percent("reviews", F.expr("sum(reviews) OVER ()")).alias("share_pct"),
            mean_score().alias("avg_sentiment"),
            percent("negatives", "reviews").alias("negative_pct"),
        )
    )
