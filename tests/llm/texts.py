"""Test helpers for generating synthetic text and for building and inspecting DataFrames."""

import io
import random
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random pseudo-words. Different seeds are very unlikely to produce the same sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def mutate_words(words: list[str], seed: int, num_changes: int) -> list[str]:
    """Return a copy of ``words`` with ``num_changes`` randomly chosen words replaced."""
    mutated = list(words)
    for index in random.Random(seed).sample(range(len(words)), num_changes):
        mutated[index] = f"changed{seed}x{index}"
    return mutated


def documents(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    return dict(df.select(key, column).collect())


def sql_rows(sql: str, data_dir: Path, table: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
