"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the previous stage's output and the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. It preserves all input columns, including any extra ones. Null and empty texts pass through
every stage, a null source is treated as a regular source, and empty input produces an empty mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tidebook.llm.boilerplate import drop_boilerplate_lines
from tidebook.llm.decontamination import drop_contaminated, split_question_answer
from tidebook.llm.jaccard import drop_near_duplicates
from tidebook.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tidebook.llm.queries import SOURCE_WEIGHTS, read_table, toxicity_model
from tidebook.llm.toxicity import drop_toxic
from tidebook.llm.words import WORD_PATTERN
from tidebook.session import new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across a source's documents, and drop documents that contained only boilerplate.

    Exact duplicates count once towards line frequency. They are retained here and deduplicated by the next stage.
    """
    pages = docs.select("source", "text", struct("*").alias("document"))
    cleaned = drop_boilerplate_lines(pages, host="source", copies_count_once=True)
    filtered = cleaned.filter((col("n_dropped") == 0) | col("text").rlike(WORD_PATTERN))
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", expr("IF(n_dropped > 0, length(text), document.n_chars)")
        )
    return filtered.select(document.alias("document")).select("document.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, adding an ``epoch`` column that numbers each document's copies."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each in a new directory under ``spark.checkpoint.dir``."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
