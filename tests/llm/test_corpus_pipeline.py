from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.texts import mutate_words, random_words

SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_TEXT = " ".join(random_words(900, 30))


def write_tables(spark, data_dir, rows):
    documents = spark.createDataFrame(rows, SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    conflicting_columns = {
        name: lit("mine")
        for name in ("document", "n_dropped", "size", "score", "leaks")
    }
    documents.withColumns(conflicting_columns).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {n: " ".join(random_words(n, 120)) for n in range(40)}
    texts = {
        n: text + "\nAll rights reserved" * (n < 20) for n, text in clean_texts.items()
    }
    # The toxic text is synthetic test data.
    texts |= {
        50: "you stupid idiot",
        51: "All rights reserved",
        52: clean_texts[0],
        53: " ".join(mutate_words(random_words(1, 120), 1, 1)),
    }
    texts |= {
        54: f"{' '.join(random_words(54, 200))} {BENCHMARK_TEXT}",
        60: None,
        61: "",
        62: " ".join(random_words(62, 50_000)),
    }
    rows = [
        (n, text, None, None if n >= 60 else f"s{n % 2}") for n, text in texts.items()
    ]
    docs = write_tables(spark, tmp_path, [*rows, rows[30], (None, "no id", None, "s0")])
    expected_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == expected_dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in input_docs.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [[50], [51], [30, 52, 53], [54]]
    assert all(
        row.text == clean_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in docs.filter("doc_id < 40").collect()
    )

    mix = corpus_pipeline.mixed(spark, docs, str(tmp_path))
    assert dict(mix.groupBy("source").max("epoch").collect()) == {
        "s0": 3,
        "s1": 3,
        None: 1,
    }


def test_keeps_one_copy_of_heavily_duplicated_text(spark, tmp_path):
    clean_texts = {
        n: f"{' '.join(random_words(n, 60))}\n{' '.join(random_words(100 + n, 60))}"
        for n in range(21)
    }
    rows = [
        (n, f"{clean_texts[min(n, 20)]}\nAll rights reserved", None, "s0")
        for n in range(30)
    ]
    write_tables(spark, tmp_path, rows)
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(mix.select("doc_id", "text").collect()) == sorted(clean_texts.items())


def test_empty_input_produces_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
