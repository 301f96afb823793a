"""Test model quality on held-out historical data, training behaviour and data leakage."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    amount,
    timestamp_at,
    row_counts,
    frame,
    collect_rows,
    book_level,
    silver,
    tick,
    ticks,
)
from tests.comparison import run_sql
from tidebook.models import (
    anomalies,
    bands,
    breakout,
    direction,
    linear,
    regimes,
    volatility,
)
from tidebook.models.fake_walls import (
    score_fake_walls,
    train_fake_wall_model,
    build_fake_wall_features,
)
from tidebook.models.shapes import SHAPE_FEATURES
from tidebook.operators.markets import replace_bands, with_settings
from tidebook.operators.returns import compute_window_closes
from tidebook.queries import statistics, statistics_sql
from tidebook.queries.inputs import TRAINING_END, Inputs
from tidebook.schemas import MARKET

SHAPE_SCHEMA = {"symbol": "string", **dict.fromkeys(SHAPE_FEATURES, "double")}


@pytest.fixture
def history(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.1"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "model")


def held_out(
    scored_df: DataFrame, examples_sql: str, data_dir: str, key_columns: list[str]
) -> pd.DataFrame:
    """Return the test split of ``scored_df`` with the ``baseline`` column from the reference SQL."""
    scored_pdf = (
        scored_df.toArrow().to_pandas().sort_values(key_columns, ignore_index=True)
    )
    reference_pdf = (
        run_sql(examples_sql, data_dir)
        .to_pandas()
        .sort_values(key_columns, ignore_index=True)
    )
    assert (
        scored_pdf["split"].equals(reference_pdf["split"])
        and scored_pdf["split"].value_counts().min() >= 500
    )
    return scored_pdf.assign(baseline=reference_pdf["baseline"]).query(
        "split == 'test'"
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def reported_quality(spark, model_dir: str) -> tuple[float, float]:
    [metrics] = collect_rows(
        linear.evaluation_table(spark, model_dir).read(), "model", "baseline"
    )
    return metrics


def test_direction_model_outperforms_buy_intent_baseline(spark, history, folder):
    scored_df = direction.train_direction_model(
        history.silver(), history.closes(), TRAINING_END, folder
    )
    test_pdf = held_out(
        scored_df,
        statistics_sql.DIRECTION_EXAMPLES,
        history.data_dir,
        ["symbol", "window_start"],
    )
    model_auc, baseline_auc = (
        area_under_roc(test_pdf["label"], test_pdf[column])
        for column in ("p_up", "baseline")
    )

    assert test_pdf["p_up"].between(0, 1).all()
    assert model_auc > baseline_auc > 0.5
    assert reported_quality(spark, folder) == pytest.approx(
        (model_auc, baseline_auc), abs=1e-4
    )


def test_breakout_model_outperforms_proximity_baseline(spark, history, folder):
    scored_df = breakout.train_breakout_model(
        history.silver(), history.ticks(), TRAINING_END, folder
    )
    key_columns = ["symbol", "book_time", "side", "price"]
    test_pdf = held_out(
        scored_df, statistics_sql.BREAKOUT_EXAMPLES, history.data_dir, key_columns
    )
    model_auc, baseline_auc = (
        area_under_roc(test_pdf["label"], test_pdf[column])
        for column in ("p_break", "baseline")
    )

    assert test_pdf["p_break"].between(0, 1).all()
    assert model_auc > baseline_auc > 0.5
    assert reported_quality(spark, folder) == pytest.approx(
        (model_auc, baseline_auc), abs=1e-4
    )


def test_volatility_model_outperforms_persistence_baseline(spark, history, folder):
    scored_df = volatility.train_volatility_model(history.ticks(), TRAINING_END, folder)
    test_pdf = held_out(
        scored_df,
        statistics_sql.VOLATILITY_EXAMPLES,
        history.data_dir,
        ["symbol", "window_start"],
    )
    model_spearman, baseline_spearman = (
        test_pdf["next_move"].rank().corr(test_pdf[column].rank())
        for column in ("forecast_move", "baseline")
    )

    assert (test_pdf["forecast_move"] >= 0).all()
    assert model_spearman > baseline_spearman
    assert reported_quality(spark, folder) == pytest.approx(
        (model_spearman, baseline_spearman), abs=1e-4
    )


def test_regimes_are_compact_clusters(spark, history):
    snapshots_pdf = (
        statistics.liquidity_regime_clusters(spark, history.data_dir)
        .drop("book_time")
        .toArrow()
        .to_pandas()
    )
    by_symbol = snapshots_pdf.groupby("symbol")[list(SHAPE_FEATURES)]
    z_scores = (
        (snapshots_pdf[list(SHAPE_FEATURES)] - by_symbol.transform("mean"))
        / by_symbol.transform("std", ddof=0)
    ).fillna(0)
    centroids = z_scores.groupby(snapshots_pdf["regime"]).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == snapshots_pdf["regime"]).mean() >= 0.95
    inertia = squared_distances[np.arange(len(z_scores)), snapshots_pdf["regime"]].sum()
    assert inertia <= 0.6 * ((z_scores - z_scores.mean()) ** 2).to_numpy().sum()


def test_future_data_does_not_leak_into_earlier_predictions(spark, tmp_path):
    price_by_side = {"buy": 99, "sell": 101}

    def train_and_predict(future_seed: int) -> list[tuple]:
        rng, levels, tick_rows = random.Random(11), [], []
        for second in range(0, 9_000, 30):
            if second == 6_000:
                rng.seed(future_seed)
            levels += [
                book_level(second, side, price, rng.randint(1, 2_000))
                for side, price in price_by_side.items()
            ]
            tick_rows.append(
                tick(second + 1, rng.randrange(9_800, 10_200) / 100, bid=97)
            )
        silver_df = silver(spark, levels)
        ticks_df = ticks(spark, tick_rows)
        closes_df = compute_window_closes(ticks_df)
        model_root = f"{tmp_path}/{future_seed}"
        scored_dfs = (
            direction.train_direction_model(
                silver_df, closes_df, timestamp_at(4_500), f"{model_root}/direction"
            ).drop("label"),
            volatility.train_volatility_model(
                ticks_df, timestamp_at(4_500), f"{model_root}/volatility"
            ).drop("next_move"),
            breakout.train_breakout_model(
                silver_df, ticks_df, timestamp_at(4_500), f"{model_root}/breakout"
            ).drop("label"),
        )
        return [
            row
            for df in scored_dfs
            for row in sorted(collect_rows(df))
            if row[1] < timestamp_at(6_000)
        ]

    first_run = train_and_predict(1)
    second_run = train_and_predict(2)
    assert [row[:-1] for row in first_run] == [row[:-1] for row in second_run]
    assert [row[-1] for row in first_run] == pytest.approx(
        [row[-1] for row in second_run]
    )


def test_model_trained_on_single_class_predicts_smoothed_prior(spark, folder):
    examples_df = frame(
        spark,
        {"split": "string", "label": "int", "x": "double"},
        [("train", 1, 0.0), ("test", 0, 5.0)],
    )
    linear.fit_logistic(examples_df, ["x"], folder)
    assert (
        collect_rows(examples_df.select(linear.predict_probability(spark, folder)))
        == [(pytest.approx(2 / 3),)] * 2
    )


def test_saved_regime_model_handles_new_snapshots_and_unknown_symbols(spark, folder):
    centroids = [(0.0, 0.0, 0.5), (0.0, 9.0, 0.5), (9.0, 0.0, 0.5), (9.0, 9.0, 0.5)]
    regimes.fit_regimes(
        frame(spark, SHAPE_SCHEMA, [("A", *centroid) for centroid in centroids * 5]),
        folder,
    )
    new_df = frame(
        spark,
        SHAPE_SCHEMA,
        [("A", 1.0, 8.0, 0.9), ("A", 8.0, 8.0, 0.1), ("unknown", 0.0, 0.0, 0.0)],
    )
    first, second, unknown = collect_rows(
        regimes.assign_regimes(new_df, folder).orderBy("symbol", "log_spread"), "regime"
    )
    assert (first, second) == ((1,), (3,)) and unknown != (None,)


def test_anomaly_scores_are_squared_mahalanobis_distances_from_saved_baseline(
    spark, folder
):
    train_features = np.random.default_rng(12).normal(size=(50, 3)) @ [
        [1, 0.8, 0.1],
        [0, 0.5, 0.3],
        [0, 0, 0.2],
    ]
    rows = [("A", *point) for point in train_features] + [("rare", 0.0, 0.0, 0.0)] * 2
    anomalies.fit_baselines(frame(spark, SHAPE_SCHEMA, rows), folder)

    deviation = np.array([2.0, -2.0, 0.0]) - train_features.mean(axis=0)
    squared_distance = deviation @ np.linalg.solve(
        np.cov(train_features.T, ddof=0) + 1e-4 * np.eye(3), deviation
    )
    scored_df = anomalies.score_anomalies(
        frame(spark, SHAPE_SCHEMA, [("A", 2.0, -2.0, 0.0), rows[-1]]), folder
    )
    assert collect_rows(scored_df.orderBy("symbol"), "score", "is_anomaly") == [
        (pytest.approx(squared_distance), True),
        (None, None),
    ]


def test_fitted_price_band_ignores_outlier_and_updates_market_settings(spark, folder):
    train_rows = [book_level(0, "buy", 100, 1)] * 199 + [
        book_level(0, "sell", 100_000, 1)
    ]
    test_df = silver(
        spark, [book_level(60, "buy", price, 1) for price in (79, 80, 125, 126)]
    )
    table = bands.band_table(spark, folder)
    report_df = bands.fit_price_bands(
        silver(spark, train_rows).union(test_df), timestamp_at(60), table
    )
    assert collect_rows(report_df) == [("BTC-USD", 200, 4, 80, 125, 1, 1)]

    markets_df = replace_bands(
        frame(spark, MARKET, [("BTC-USD", True, amount(1), amount(2), None)]),
        table.read(),
    )
    assert row_counts(
        with_settings(test_df, markets_df).where("out_of_band"), "price"
    ) == {(79,): 1, (126,): 1}


def test_wall_pulled_as_price_approaches_scores_higher_than_resting_or_traded_walls(
    spark,
):
    def build_market_rows(
        symbol: str, best_bids: list[int], num_wall_snapshots: int, num_orders: int
    ) -> list[dict]:
        bid_rows = [
            book_level(30 * i, "buy", price, 1, symbol)
            for i, bid in enumerate(best_bids)
            for price in (bid, 80)
        ]
        wall_rows = [
            book_level(30 * i, "buy", 90, 5_000, symbol, total_orders=num_orders)
            for i in range(num_wall_snapshots)
        ]
        return bid_rows + wall_rows

    rows = [
        *build_market_rows("spoofed", [100, 95, 91], 2, num_orders=1),
        *build_market_rows("given up", [100] * 20, 19, num_orders=40),
        *build_market_rows("standing", [100] * 20, 20, num_orders=40),
        *build_market_rows("traded", [100, 95, 91], 2, num_orders=1),
    ]
    scored_df = score_fake_walls(
        build_fake_wall_features(
            silver(spark, rows), ticks(spark, [tick(45, 90, "traded")])
        )
    )
    ranked_rows = collect_rows(
        scored_df.orderBy("fake_score"),
        "symbol",
        "ending",
        "fake_score",
        "credible_notional",
    )

    assert [row[:2] for row in ranked_rows] == [
        ("traded", "traded"),
        ("standing", "unseen"),
        ("given up", "pulled"),
        ("spoofed", "pulled"),
    ]
    assert ranked_rows[0][2:] == (0, 450_000) and ranked_rows[1][3] == 450_000
    assert 0.9 < ranked_rows[-1][2] <= 1


def test_duplicate_writes_and_repriced_orders_are_not_counted_as_cancellations(spark):
    def build_snapshot(second: int, wall_price: int) -> list[dict]:
        return [
            book_level(second, "buy", 100, 700),
            book_level(second, "buy", wall_price, 5_000),
            book_level(second, "buy", 80, 1),
        ]

    rows = build_snapshot(0, 90) * 2 + build_snapshot(30, 90) + build_snapshot(60, 91)
    features_df = build_fake_wall_features(silver(spark, rows), ticks(spark, []))
    assert sorted(
        collect_rows(features_df, "price", "snapshots", "peak_notional", "ending")
    ) == [
        (90, 2, 450_000, "moved"),
        (91, 1, 455_000, "unseen"),
    ]


def test_injected_spoofs_are_detected_among_short_lived_cancelled_walls(spark):
    rows = []
    for i in range(200):
        # After every 20th snapshot, the best bid approaches that snapshot's wall. Each wall lasts one snapshot.
        best_bid = 905 if i % 20 == 1 else 1_000
        rows += [book_level(30 * i, "buy", price, 1) for price in (best_bid, 800)]
        rows += [book_level(30 * i, "buy", 900, 500 + i)] * (i % 2 == 0)
    scored_df = score_fake_walls(
        build_fake_wall_features(silver(spark, rows), ticks(spark, []))
    )
    assert row_counts(scored_df, "ending") == {("pulled",): 100}
    assert sorted(collect_rows(scored_df.where("fake_score > 0.8"), "first_seen")) == [
        (timestamp_at(600 * n),) for n in range(10)
    ]
    assert scored_df.where("fake_score < 0.1").count() == 90


def test_fake_wall_model_agrees_with_held_out_reviews(spark, data_root, folder):
    inputs = Inputs(spark, str(data_root / "sf0.01"))
    train_fake_wall_model(
        build_fake_wall_features(inputs.silver(), inputs.ticks()),
        inputs.table("wall_reviews"),
        TRAINING_END,
        folder,
    )
    [(model_auc, baseline_auc)] = collect_rows(
        linear.evaluation_table(spark, folder).read(), "model", "baseline"
    )
    assert model_auc > 0.75 and baseline_auc > 0.75
