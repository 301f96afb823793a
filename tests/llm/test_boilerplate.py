import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import collect_by_id, get_physical_plan, sql_rows
from tidebook.llm.boilerplate import drop_boilerplate_lines, extract_host
from tidebook.llm.queries import text_without_boilerplate
from tidebook.llm.queries_sql import TEXT_WITHOUT_BOILERPLATE

SCHEMA = "doc_id long, url string, text string"


def test_recorded_documents_match_reference_sql(spark, data_root):
    cleaned = text_without_boilerplate(spark, str(data_root / "sf0.01"))
    rows = sorted(map(tuple, cleaned.collect()))
    assert rows == sorted(
        sql_rows(TEXT_WITHOUT_BOILERPLATE, data_root / "sf0.01", "documents")
    )
    assert any(row[-1] for row in rows)
    assert not any(
        node in get_physical_plan(cleaned)
        for node in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_detects_boilerplate_per_host(spark, broadcast_limit):
    large_site = [
        (
            n,
            f"https://LARGE.example/{n}",
            f"own {n}" + "\nhalf" * (n < 5) + "\n menu\r" * (n < 6),
        )
        for n in range(10)
    ]
    small_site = [
        (10 + n, f"http://small.example:80/{n}", f"half\n\nown {n}\nhalf")
        for n in range(3)
    ]
    tiny_site = [
        (20, "http://tiny.example/", "menu\nmenu\nmenu"),
        (21, "http://tiny.example/a", "menu"),
    ]
    pages = spark.createDataFrame(large_site + small_site + tiny_site, SCHEMA)
    texts = collect_by_id(
        drop_boilerplate_lines(pages, extract_host("url"), 0.5, 3, broadcast_limit),
        "text",
    )
    assert [texts[n] for n in (0, 5, 10, 20)] == [
        "own 0\nhalf",
        "own 5",
        "\nown 0",
        "menu\nmenu\nmenu",
    ]


@pytest.mark.parametrize(
    "copies_count_once, left_of_a_copy", [(False, ""), (True, "one\ntwo")]
)
def test_removes_only_footer_from_duplicates_when_copies_count_once(
    spark, copies_count_once, left_of_a_copy
):
    duplicate_rows = [(n, "site", "one\ntwo\nfooter") for n in range(20)]
    unique_rows = [(20 + n, "site", f"own {n}\nfooter") for n in range(4)]
    edge_case_rows = [(30, "site", None), (31, "site", ""), (32, None, "footer")]
    pages = spark.createDataFrame(duplicate_rows + unique_rows + edge_case_rows, SCHEMA)
    cleaned = drop_boilerplate_lines(
        pages, "url", 0.5, 3, copies_count_once=copies_count_once
    )
    expected = dict.fromkeys(range(20), left_of_a_copy) | {
        20 + n: f"own {n}" for n in range(4)
    }
    assert collect_by_id(cleaned, "text") == expected | {30: None, 31: "", 32: "footer"}


def test_handles_edge_case_pages(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (1, None, "footer"),
        (1, None, "footer"),
        (None, "not a url", f"footer\n{long_text}"),
        (3, None, None),
        (4, None, ""),
    ]
    pages = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("mine") for name in ("site", "rows", "n_lines")}
    )
    cleaned = drop_boilerplate_lines(
        pages, extract_host("url"), max_share=0.5, min_pages=3
    )
    assert [tuple(row) for row in cleaned.orderBy("doc_id").drop("url").collect()] == [
        (None, long_text, "mine", "mine", 30_001, 1),
        (1, "", "mine", "mine", 1, 1),
        (1, "", "mine", "mine", 1, 1),
        (3, None, "mine", "mine", 0, 0),
        (4, "", "mine", "mine", 1, 0),
    ]


def test_empty_table(spark):
    assert drop_boilerplate_lines(spark.createDataFrame([], SCHEMA), "url").isEmpty()
