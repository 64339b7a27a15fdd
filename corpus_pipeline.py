"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Each result is written to Parquet before the next stage starts. No stage truncates long
texts, and empty input produces empty output. Extra columns are preserved until the packing stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import decontamination, jaccard, packing, pii, toxicity
from earshot.llm.batches import use_small_batches
from earshot.llm.queries import read_table, read_training_labels
from earshot.sources.scratch import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over the labelled examples.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by at least 80% Jaccard similarity of five-word shingles.

    Rows with null or empty text or a null id never match and are kept. Rows sharing an id are deduplicated to one.
    """
    use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders, and set ``n_chars`` to the length of the redacted text.

    Both are detected in the original text, so redacting one cannot mask the other. No rows are dropped, and null
    texts stay null.
    """
    redacted_df = pii.redact_pii(docs, pii.RECOGNISERS + pii.CREDENTIAL_RECOGNISERS)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into sequences with power-of-two lengths, up to 1,024 tokens.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed.
    """
    use_small_batches(spark)
    return packing.pack_sequences(docs, max_length=1024, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
