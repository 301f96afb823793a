"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.texts import collect_by_id, documents, random_words
from tidebook.llm.abuse_grammar import (
    INSULTS,
    build_abuse_grammar,
    tokenize_clauses,
    score_clauses,
)
from tidebook.llm.queries import read_table, toxicity_model, toxicity_scores
from tidebook.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tidebook.llm.transducers import Transducer, compose


def weight(text):
    return score_clauses(
        tokenize_clauses(pa.array([text])), INSULTS, build_abuse_grammar()
    )[1].sum()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What an IDIOT!", 1),
        ("A complete idiot", 1.5),
        ("You’re an idiot.", 3),
        ("Thank you. Idiot", 1),
        ("You are not an idiot", 0.15),
        ("I do not care, but you are an idiot", 3),
        ("She called him an idiot", 0.15),
        ('He wrote "what we have here, and always had, is an idiot" today', 0.15),
        ('He said "hello", the idiot', 1),
        ("I will really kill you", 4),
        ("I am going to hurt them", 2.5),
        ("I will never hurt you", 0.2),
        ('The note said "I will kill you"', 0.6),
        ("This will kill the process for you", 0),
        ("Scunthorpe has an idiotypic trashcan", 0),
    ],
)
def test_clauses_are_weighted_by_grammar(text, expected):
    assert weight(text) == pytest.approx(expected)


def test_composed_transducer_matches_sequential_runs():
    rng = random.Random(0)
    first, second = (
        Transducer(
            [
                [(rng.randrange(4), rng.randrange(3), rng.random()) for _ in range(3)]
                for _ in range(4)
            ]
        )
        for _ in range(2)
    )
    symbols = rng.choices(range(3), k=200)
    first_out = first.run(symbols)
    second_out = second.run([symbol for symbol, _ in first_out])
    assert compose(first, second).run(symbols) == [
        (symbol, a * b) for (_, a), (symbol, b) in zip(first_out, second_out)
    ]


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = collect_by_id(read_table(spark, data_dir, "labels"), "toxic")
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (0, 1), (1, 0))
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.95
        and true_pos / (true_pos + false_pos) >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped = expr("IF(crc32(CAST(doc_id AS STRING)) % 4 = 2, 1 - toxic, toxic)")
    read_table(spark, data_dir, "labels").withColumn("toxic", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert toxicity_model(spark, str(tmp_path)) == toxicity_model(spark, data_dir)


def test_learned_stem_matches_unseen_words_and_respects_negation(spark):
    texts = [
        random_words(n, 40)
        + [f"zorg{suffix}" for suffix in random_words(n, 2)] * (n % 5 == 0)
        for n in range(100)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(102)] + [(0, 0), (None, 1), (1, None)]
    model = fit_toxicity(
        documents(spark, [*texts, None, ""]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert model.insults.keys() - INSULTS.keys() == {"zorg*"}
    unseen_df = documents(
        spark, ["zorgyx and zorgyq", "not zorgyx", random_words(500, 40)]
    )
    assert [row.doc_id for row in drop_toxic(unseen_df, model).collect()] == [1, 2]


def test_handles_edge_case_rows_without_labels(spark):
    long_text = " ".join(random_words(1, 200_000))
    texts = [
        None,
        "",
        "take out the trash",
        long_text,
        "you idiot",
        "you idiot",
        f"{long_text}. I will kill you",
    ]
    docs_df = documents(spark, texts).withColumn("score", lit("clash"))
    model = fit_toxicity(docs_df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model == ToxicityModel()
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:4]
    assert [row[0] for row in docs_df.select(toxicity_score("text")).head(2)] == [
        model.floor
    ] * 2
    assert drop_toxic(docs_df.limit(0), model).isEmpty()
