import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.texts import collect_by_id, documents, mutate_words, random_words
from tidebook.llm import jaccard
from tidebook.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_texts,
)
from tidebook.llm.prefixes import signatures
from tidebook.llm.queries import near_duplicates, read_table
from tidebook.llm.shingle_index import JaccardSettings

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Use low limits so a small corpus exercises oversized buckets and every shingle class, including hot shingles.
SKEW_SETTINGS = JaccardSettings(
    class_limits=(2, 6), hot_holders=8, shingles_per_task=2_000, crowd_sets=3
)


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_links(sets, threshold=Fraction(3, 4)):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    scores = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): similarity for a, b, similarity in scores if similarity >= threshold
    }


def brute_force_groups(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in brute_force_links(shingle_sets):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(ids), len(ids))
        for doc_id, ids in components.items()
    )


def make_overlapping_corpus():
    """Generate near duplicates around the threshold, overlap chains, truncated texts and texts with shared passages."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([9, 12, 20, 36, 70, 133, 260]):
        base = random_words(seed, length)
        texts += [
            mutate_words(base, 1000 * seed + n, rng.randint(0, 1 + length // 30))
            for n in range(20)
        ]
        texts += [base[: length * percent // 100] for percent in (60, 74, 77, 80, 90)]
    chain = random_words(50, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    passages = [random_words(100 + n, 8 + 9 * n) for n in range(7)]
    texts += [
        sum(rng.sample(passages, rng.randint(1, 4)), [])
        + random_words(200 + n, rng.randint(0, 9))
        for n in range(150)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_groups_match_brute_force(spark):
    texts = make_overlapping_corpus()
    groups = near_duplicate_groups(
        documents(spark, texts).repartition(3), SKEW_SETTINGS
    )
    assert sorted(map(tuple, groups.collect())) == brute_force_groups(
        dict(enumerate(texts))
    )


def test_large_similar_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    templates = [random_words(0, 240) + random_words(1 + n, 60) for n in range(3)]
    texts = [mutate_words(templates[n % 3], n, 1) for n in range(900)]
    candidates, verify = [], jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, *args: candidates.append(pairs) or verify(pairs, *args),
    )
    assert collect_by_id(
        near_duplicate_groups(documents(spark, texts)), "component_id"
    ) == {n: n % 3 for n in range(900)}
    assert sum(pairs.count() for pairs in candidates) < 20 * len(texts)


def test_recorded_documents_match_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    texts = collect_by_id(read_table(spark, sf_dir, "documents"), "text")
    assert sorted(
        map(tuple, near_duplicates(spark, sf_dir).collect())
    ) == brute_force_groups(texts)


@pytest.mark.parametrize("crowd_sets", [1, 32])
def test_finds_all_similar_pairs_of_distinct_texts(spark, crowd_sets):
    texts = make_overlapping_corpus()
    min_ids = {
        frozenset(shingles(text, 3)): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    expected = brute_force_links(
        {doc_id: shingle_set for shingle_set, doc_id in min_ids.items()}, Fraction(3, 5)
    )
    relaxed_settings = JaccardSettings(
        3, 0.6, class_limits=(2, 6), hot_holders=8, crowd_sets=crowd_sets
    )
    result = find_similar_texts(documents(spark, texts), relaxed_settings)
    assert {
        (a, b): similarity for a, b, similarity in result.links.collect()
    } == pytest.approx(expected)
    assert collect_by_id(result.members, "representative_id") == {
        n: min_ids[frozenset(shingles(t, 3))] for n, t in enumerate(texts)
    }


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    words = random_words(1, 104)
    long_doc = random_words(2, 60_000)
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "Two Words",
        "two\x0b\x0cwords ",
        "two words more",
        "É",
        "é",
        "a b",
        "a b",
    ]
    texts += [
        "x " * 900,
        "x " * 7,
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[26:]),
    ]
    texts += [" ".join(long_doc), " ".join(mutate_words(long_doc, 3, 500))]
    docs = documents(spark, texts).withColumns(
        {name: lit("clash") for name in ("size", "node", "text_hash", "group")}
    )
    groups = sorted(map(tuple, near_duplicate_groups(docs).collect()))
    assert groups == brute_force_groups(dict(enumerate(texts)))
    assert [row[2] for row in groups] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
        13,
        13,
        15,
        16,
        16,
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    words = random_words(1, 200)
    text = " ".join(words)
    near_duplicate = " ".join(mutate_words(words, 2, 1))
    rows = [
        (5, text, "a"),
        (5, text, "a"),
        (None, text, "b"),
        (9, near_duplicate, "c"),
        (5, "other text", "d"),
        (None, "alone", "e"),
    ]
    rows += [(20, None, "f"), (21, "", "g"), (22, "", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.key for row in deduplicated.collect()) == list("adefgh")


def test_empty_table(spark):
    groups = near_duplicate_groups(documents(spark, []))
    assert groups.isEmpty() and groups.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        "component_size",
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_similar_sets_share_signature_with_valid_overlap_bound(
    seed, overlap, threshold
):
    rng = np.random.default_rng(seed)
    n_union = int(overlap / threshold)
    tokens = rng.integers(-(2**63), 2**63 - 1, n_union)
    arities = np.sort(rng.integers(rng.integers(1, 4), 4, n_union))
    membership = np.concatenate(
        [
            rng.choice([1, 2], n_union - overlap, p=rng.dirichlet([0.3, 0.3])),
            np.full(overlap, 3),
        ]
    )
    if seed % 2:
        rng.shuffle(membership)
    masks = [(membership & bit) > 0 for bit in (1, 2)]
    left, right = (
        dict(
            zip(*signatures(tokens[mask], arities[mask], int(mask.sum()), threshold, 3))
        )
        for mask in masks
    )
    assert any(
        min(left[key], right[key]) >= overlap for key in left.keys() & right.keys()
    )
