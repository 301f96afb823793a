import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.texts import collect_by_id, documents, get_physical_plan, random_words
from tidebook.llm.pretokens import LengthTable, split_pretokens
from tidebook.llm.queries import TOKENIZER, read_table, token_counts
from tidebook.llm.token_counts import count_tokens

SPECIAL_TOKEN = "<|endoftext|>"
FRAGMENTS = [
    *"ab1.'<|>é漢😀 \n\t\r\x00\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000",
    " ",
    "\n",
    "'s",
    "'ll",
    " the",
    SPECIAL_TOKEN,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1_500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_pretokens_encode_to_same_tokens_as_full_text(encode, texts):
    pretokens, offsets = split_pretokens(
        pa.array(["skipped", *texts], pa.string())[1:], [SPECIAL_TOKEN]
    )
    tokens = [encode(pretoken.decode()) for pretoken in pretokens.to_pylist()]
    assert [sum(tokens[start:end], []) for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )


def test_length_table_handles_collisions_and_skips_long_pretokens():
    table = LengthTable.of(np.array([15, 31, -1, 47, 0]), np.array([1, 2, 3, 300, 4]))
    assert table.get(np.array([0, 47, -1, 31, 15, 63])).tolist() == [4, 0, 3, 2, 1, 0]


def test_recorded_documents_match_reference_tokenizer(spark, data_root, encode):
    sf_dir = str(data_root / "sf0.01")
    counts = token_counts(spark, sf_dir)
    texts = collect_by_id(read_table(spark, sf_dir, "documents"), "text")
    expected = [
        (doc_id, len(text.encode()), n := len(encode(text)), n > 512)
        for doc_id, text in texts.items()
    ]
    assert sorted(map(tuple, counts.collect())) == sorted(expected)
    assert "Exchange" not in get_physical_plan(counts)


@pytest.mark.parametrize("tier_size", [0, 50])
def test_handles_edge_case_rows_with_undersized_cache_tiers(
    spark, tokenizer_file, encode, tier_size
):
    texts = [
        None,
        "",
        " ",
        f"a{SPECIAL_TOKEN} b",
        "twice",
        "twice",
        "x" * 20_000,
        " ".join(random_words(1, 100_000)),
        "漢字" * 500,
    ]
    docs = (
        documents(spark, texts)
        .withColumn("n_tokens", lit("clash"))
        .withColumn("doc_id", lit(None))
    )
    counts = count_tokens(
        docs, tokenizer_file, table_size=tier_size, cache_size=tier_size
    )
    assert [row.n_tokens for row in counts.collect()] == [
        len(encode(text)) for text in texts
    ]


def test_empty_table(spark, tokenizer_file):
    assert count_tokens(documents(spark, []), tokenizer_file).isEmpty()
    assert count_tokens(documents(spark, ["a"]).limit(0), tokenizer_file).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
