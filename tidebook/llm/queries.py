"""Queries that run each operator on a full table, read from ``<table>.parquet`` in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tidebook.llm.boilerplate import drop_boilerplate_lines
from tidebook.llm.decontamination import find_leaks, split_question_answer
from tidebook.llm.jaccard import near_duplicate_groups
from tidebook.llm.mixing import assign_cyclic_weights, plan_mix
from tidebook.llm.neighbours import nearest_neighbours
from tidebook.llm.pii import find_personal_data
from tidebook.llm.pii_labelers import BASE_PATTERNS
from tidebook.llm.token_counts import count_tokens
from tidebook.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, toxicity_score
from tidebook.llm.warc import read_warc, write_warc
from tidebook.session import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``conversations``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 over five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    items = split_question_answer(read_table(spark, data_dir, "benchmark"))
    return find_leaks(read_table(spark, data_dir, "documents"), items)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_PATTERNS),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, using the tokenizer in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    score = toxicity_score("text", toxicity_model(spark, data_dir))
    documents = read_table(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def text_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that repeat across a site's documents, using ``source`` as the site."""
    cleaned = drop_boilerplate_lines(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2 and 3."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to a new directory under ``spark.checkpoint.dir`` and read back the record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
