import pytest
from pyspark.sql.functions import col

from tests.llm.texts import collect_by_id
from tidebook.llm.joins import hash_key, lookup_join


@pytest.mark.parametrize("limit", [0, 10_000])
def test_lookup_join_with_and_without_broadcast(spark, limit):
    df = spark.range(6_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key", "map(1, 2) AS `odd.name`"
    )
    lookup_df = (
        df.filter("key < 4000")
        .groupBy("key")
        .count()
        .selectExpr("key", "2 * key AS value", "count AS rows")
    )
    result = lookup_join(df, col("key"), lookup_df, "value", limit=limit)
    assert (
        result.columns == ["id", "key", "odd.name", "value"] and result.count() == 6_000
    )
    assert collect_by_id(result, "value", "id") == {
        n: -2 if n % 3 == 0 else 2 * n if n < 4_000 else None for n in range(6_000)
    }


def test_hash_key_distinguishes_nulls_from_empty_strings(spark):
    pairs = spark.createDataFrame(
        [(None, "a"), ("a", None), ("a", ""), ("", "a"), (None, None)],
        "one string, two string",
    )
    assert (
        pairs.select(hash_key("one", "two").alias("key")).dropna().distinct().count()
        == 5
    )
