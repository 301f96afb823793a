import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import (
    collect_by_id,
    documents,
    mutate_words,
    get_physical_plan,
    random_words,
)
from tidebook.llm.arrays import lengths_to_offsets
from tidebook.llm.bm25 import K1, B, build_index, search
from tidebook.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from tidebook.llm.queries import benchmark_leaks, read_table

ITEM_SCHEMA = "item_id long, question string, answer string"


def brute_force_scores(items, queries):
    doc_freqs = Counter(term for item in items for term in set(item))
    avg_length = np.mean(list(map(len, items)))
    for item_id, item in enumerate(items):
        weights = {
            term: math.log1p(
                (len(items) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * term_freq
            / (term_freq + K1 * (1 - B + B * len(item) / avg_length))
            for term, term_freq in Counter(item).items()
        }
        for query_id, terms in enumerate(queries):
            yield query_id, item_id, sum(
                weights.get(term, 0) for term in set(terms)
            ) / (sum(weights.values()) or 1)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 2, 8, 64]),
    st.sampled_from([0.0123, 0.3141, 0.6789, 0.9876]),
)
def test_block_max_wand_matches_brute_force(seed, block_size, threshold):
    rng = np.random.default_rng(seed)
    items, queries = (
        [rng.zipf(1.3, rng.integers(0, max_len)) % 300 for _ in range(60)]
        for max_len in (25, 60)
    )
    flattened = [
        (np.concatenate(lists), lengths_to_offsets(list(map(len, lists))))
        for lists in (items, queries)
    ]
    actual = sorted(
        search(build_index(*flattened[0], block_size), *flattened[1], threshold)
    )
    expected = sorted(
        hit for hit in brute_force_scores(items, queries) if hit[2] >= threshold
    )
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert [hit[2] for hit in actual] == pytest.approx([hit[2] for hit in expected])


def test_detects_leaks_in_recorded_documents_without_false_positives(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    texts = collect_by_id(read_table(spark, sf_dir, "documents"), "text")
    items = read_table(spark, sf_dir, "benchmark").collect()
    result = benchmark_leaks(spark, sf_dir)
    leaks = {
        doc_id: [leak.item_id for leak in matches]
        for doc_id, matches in collect_by_id(result, "leaks").items()
    }
    assert leaks == {
        doc_id: [item.item_id for item in items if item.text in text]
        for doc_id, text in texts.items()
    }
    assert any(leaks.values()) and "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("shard_bytes", [700, 1 << 20])
def test_detects_leaks_regardless_of_position_and_format(spark, shard_bytes):
    question = random_words(1, 24)
    answer = random_words(2, 8)
    long_question = random_words(3, 300)
    rows = [(1, " ".join(question), " ".join(answer))] * 2 + [
        (2, " ".join(long_question), None),
        (3, None, ""),
        (None, "?", "!"),
    ]
    texts = [
        random_words(10 + n, n) + question + answer + random_words(9, n % 7)
        for n in (0, 33, 63, 97, 127, 50_000)
    ]
    texts += [
        ",\n".join(question + answer).upper(),
        mutate_words(question + answer, 4, 2),
        random_words(5, 50) + question,
    ]
    texts += [
        random_words(6, 333) + long_question,
        sorted(question + answer),
        random_words(7, 50) + answer,
        question[:9],
        None,
        "",
        random_words(8, 900),
    ]
    docs = documents(spark, texts).withColumn("leaks", lit("clash"))
    leaks = collect_by_id(
        find_leaks(
            docs,
            spark.createDataFrame(rows, ITEM_SCHEMA),
            LeakSettings(shard_bytes=shard_bytes),
        ),
        "leaks",
    )
    assert [[leak.item_id for leak in leaks[n]] for n in range(len(texts))] == [
        [1]
    ] * 9 + [[2]] + [[]] * 6
    assert [leaks[n][0][2:] for n in (5, 8, 9)] == [(1.0, 1.0), (1.0, 0.0), (1.0, None)]


def test_drop_contaminated_preserves_clean_rows(spark):
    leaked_text = " ".join(random_words(1, 20))
    items = spark.createDataFrame([(1, leaked_text, "")], ITEM_SCHEMA)
    docs = spark.createDataFrame(
        [(1, leaked_text, 0), (1, "clean", 1), (None, None, 2), (None, None, 2)],
        "doc_id long, text string, leaks int",
    )
    assert drop_contaminated(docs, items).collect() == docs.collect()[1:]
    assert drop_contaminated(docs, items.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), items).isEmpty()


def test_splits_items_into_question_and_answer(spark):
    # Synthetic benchmark items.
    texts = [
        "What? Why?\nAnswer: so",
        "Who won? Nobody",
        "one two three four",
        "Really?",
        None,
    ]
    items = split_question_answer(
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )
    assert [(row.question.strip(), row.answer.strip()) for row in items.collect()] == [
        ("What? Why?", "so"),
        ("Who won?", "Nobody"),
        ("one two", "three four"),
        ("Really?", ""),
        ("", ""),
    ]
