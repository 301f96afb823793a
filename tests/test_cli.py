import json

import pyarrow.parquet as pq
import pytest

from tests.builders import book, book_body, book_level, responses, ticker_body
from tidebook import cli
from tidebook.queries import get_query_catalog


@pytest.fixture
def run(spark, monkeypatch, tmp_path_factory):
    """Return a CLI runner that uses the test SparkSession and reads back any requested output ``columns``."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args, columns=()):
        output = tmp_path_factory.mktemp("command") / "result"
        cli.main([*map(str, args), *(["--output", str(output)] if columns else [])])
        return columns and sorted(
            tuple(row.values())
            for row in pq.read_table(output, columns=columns).to_pylist()
        )

    return run_command


def test_book_responses_to_dashboard_end_to_end(spark, run, tmp_path):
    input_dir = tmp_path / "responses"
    lake_dir = tmp_path / "lake"
    rules_path = tmp_path / "rules.json"
    responses(spark, [book_body(), "<html>"]).write.parquet(str(input_dir))
    rules_path.write_text(
        json.dumps(
            [
                {
                    "name": "single_order",
                    "condition": "total_orders = 1",
                    "action": "drop",
                }
            ]
        )
    )
    for _ in range(2):
        run("books", input_dir, lake_dir, "--rules", rules_path)
    run("refresh", lake_dir)

    as_of = ("--as-of", "2025-03-07T00:00:00Z")
    assert run(
        "dashboard", lake_dir, "--series", "market", *as_of, columns=["notional_delta"]
    ) == [(74_995,)]
    assert (
        run("dashboard", lake_dir, "--symbol", "ETH-USD", *as_of, columns=["symbol"])
        == []
    )
    assert run(
        "sql",
        lake_dir,
        "SELECT * FROM gold_orderbook_daily_metrics",
        columns=["vwap_buy"],
    ) == [(50_000,)]
    assert run(
        "sql", lake_dir, "SELECT * FROM rule_counts", columns=["rule", "failed"]
    ) == [("single_order", 1)]


def test_ticker_responses_load_into_silver_exactly_once_after_compaction(
    spark, run, tmp_path
):
    input_dir = tmp_path / "responses"
    lake_dir = tmp_path / "lake"
    for _ in range(2):
        responses(spark, [ticker_body()]).write.mode("append").parquet(str(input_dir))
        run("tickers", input_dir, lake_dir)
    run("compact", lake_dir)
    run("update", lake_dir)
    run("backfill", lake_dir)
    assert run("volumes", lake_dir, columns=["table_name", "row_count"]) == [
        ("bronze_ticker", 2),
        ("silver_ticker", 2),
    ]


def test_streaming_job_resumes_with_newly_arrived_files(spark, run, tmp_path):
    for second, whale_rows in ((0, 1), (60, 2)):
        book(spark, [book_level(second, "buy", 100, 2_000)]).write.mode(
            "append"
        ).parquet(f"{tmp_path}/book_levels.parquet")
        assert run(
            "watch", "alerts", tmp_path, tmp_path / "alerts", columns=["whale_rows"]
        ) == [(whale_rows,)]


def test_named_queries_are_listed_and_shown(run, datasets, capsys):
    run("list")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_query_catalog())
    run("query", "quality_report", datasets["recorded"])
    assert "doge_price_reasonable" in capsys.readouterr().out
