"""Refresh a dashboard while newly landed order books are processed into gold, and measure end-to-end latency."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_seconds

from tidebook.plans import layers
from tidebook.plans.lake import Lake
from tidebook.sources.table import Table

REFRESH_SECONDS = 30


def latency_table(lake: Lake) -> Table:
    """Return the latency table: one row per update, with its start time and the delay until its rows were served."""
    schema = {
        "started_at": "timestamp",
        "delay_seconds": "double",
        "within_refresh": "boolean",
    }
    return Table(lake.spark, f"{lake.root}/refresh_delays", schema)


def update_while_serving(
    lake: Lake,
    view: Callable[[DataFrame], DataFrame],
    on_refresh: Callable[[DataFrame], object] = lambda series: None,
    pause_seconds: float = 1,
) -> DataFrame:
    """Update 30-second gold from newly landed files, record the latency, and return the updated ``view``.

    While the update runs, the view is refreshed periodically and each result is passed to ``on_refresh``.
    """
    start_time = time.time()
    lake.gold().windows.recover()
    stages = [
        [layers.bronze_book_step],
        [layers.silver_book_step],
        [layers.window_gold_step],
    ]
    with ThreadPoolExecutor(1) as pool:
        update_future = pool.submit(layers.run_steps, lake, stages)
        while wait([update_future], pause_seconds).not_done:
            on_refresh(lake.serve(view))
        update_future.result()
    series = lake.serve(view)
    latency = time.time() - start_time
    metrics = (
        timestamp_seconds(lit(start_time)),
        lit(latency),
        lit(latency <= REFRESH_SECONDS),
    )
    latency_table(lake).append(
        lake.spark.range(1, numPartitions=1)
        .select(*metrics)
        .toDF(*latency_table(lake).schema)
    )
    return series
