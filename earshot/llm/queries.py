"""Corpus operators exposed as ``(spark, data_dir)`` queries, each run over a full input table.

Results contain counts and hashes instead of raw text, so that runs can be compared and audited.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.arrays import evaluate_once
from earshot.llm import (
    captures,
    chat,
    collocations,
    decontamination,
    jaccard,
    packing,
    pieces,
    pii,
    quality,
    secret_scan,
    sharding,
    toxicity,
    warc_files,
    whitening,
)
from earshot.llm.spans import build_span_report
from earshot.sources.scratch import new_scratch_path, written


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_query_sql(query: str) -> str:
    """Read a query's reference SQL in the DuckDB dialect. Only available for queries with a file in ``sql``."""
    return (
        (resources.files("earshot.llm") / "sql" / f"{query}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.find_similarity_components(
        docs, shingle_words=4, min_percent=85
    ).drop("n_rows")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with balanced row counts, clustered by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("long") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", size, checksum
    )
    sharded_df = sharding.assign_hilbert_shards(
        metadata_df,
        8,
        ["lang", "source", "size"],
        tie_breakers=["text_crc32", "doc_id"],
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document's tokens to unpadded sequences of at most 1,024 tokens."""
    chunks_df = packing.decompose_documents(
        read_table(spark, data_dir, "documents"), max_length=1024, end_id=0
    )
    return packing.assign_buckets(
        chunks_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def chat_audit(turns: DataFrame) -> DataFrame:
    """Round-trip each conversation through its training examples, reporting its turns and the text in the loss mask."""
    return chat.audit_examples(chat.expand_replies(turns, keep_unanswered=True))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email and IP addresses, card and phone numbers, and other PII in each document."""
    spans_df = pii.find_pii(read_table(spark, data_dir, "documents"))
    return build_span_report(
        spans_df, [recogniser.kind for recogniser in pii.CORE_RECOGNISERS]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), report=metrics
    )
    base_failed = " OR ".join(
        quality.rejection(rule, metrics) for rule in quality.BASE_RULES
    )
    return evaluated_df.selectExpr(
        "doc_id", *metrics, f"{base_failed} AS base_failed", "kept"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passwords, access keys and tokens in each document."""
    spans_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return build_span_report(spans_df, [rule.kind for rule in secret_scan.CORE_RULES])


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~toxicity.is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with the supporting labelled examples. Held-out labels are not used."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        predicted,
        "evidence",
    )


def archive_audit(pages: DataFrame) -> DataFrame:
    """Round-trip pages through new WARC files, reporting each page's payload size, digest and revisit target."""
    archive_dir = new_scratch_path(pages.sparkSession, "archives")
    warc_files.write_archives(pages, archive_dir, min_revisit_bytes=0)
    return captures.build_capture_report(
        warc_files.read_records(pages.sparkSession, archive_dir)
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count, with hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return pieces.decode(pieces.encode(docs)).selectExpr(
        "doc_id",
        f"octet_length(ids) div {pieces.TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 32 whitened components, with their explained variance and the whitening error.

    Values are first quantised to positive integers so that ``deviation``, which is n squared times a vector's squared
    distance from the mean, is exact. It is null if it would overflow 64 bits.
    """
    quantised = evaluate_once(
        F.expr("transform(embedding, entry -> floor(64 * double(entry)) + 1000000)")
    ).alias("x")
    vectors_df = whitening.filter_finite_vectors(
        read_table(spark, data_dir, "embeddings")
    ).select("vec_id", quantised)
    projected_df, model = whitening.whiten(vectors_df, "x", components=32)
    n, sums, _ = model.moments
    scaled_diffs = F.zip_with(
        "x", F.lit(sums).cast("array<long>"), lambda x, total: n * x - total
    )
    sum_squares = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    whitened_df = written(
        projected_df.select("vec_id", sum_squares.alias("deviation"), "whitened")
    )
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(whitened_df)).alias("identity_error"),
    )


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 strongest two- or three-word collocations that occur at least ten times."""
    collocations_df = collocations.mine_collocations(
        read_table(spark, data_dir, "documents"), max_words=3, min_count=10
    )
    return collocations.get_top_collocations(collocations_df, 2_000)
