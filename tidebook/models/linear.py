"""Linear and logistic models: fitted with MLlib, saved as a table of weights and applied as column expressions."""

import logging
import math
from collections.abc import Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, when

from tidebook.sources.table import Table

TRAIN = "train"
TEST = "test"

_INTERCEPT = "(intercept)"
_L2_REG_PARAM = 0.01

_log = logging.getLogger(__name__)


def split_by_time(time_col: str, training_end: datetime) -> Column:
    """Return ``train`` before ``training_end`` and ``test`` otherwise, so that no test row precedes training data."""
    return when(col(time_col) < training_end, TRAIN).otherwise(TEST)


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], model_dir: str
) -> None:
    """Fit a logistic regression to the training split's 0/1 ``label`` and save the weights to a new ``model_dir``."""
    train_df = examples.filter(col("split") == TRAIN)
    row_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < positive_count < row_count:
        weights = _fit(train_df, feature_cols, "binomial")
    else:
        weights = {
            _INTERCEPT: math.log(
                (positive_count + 1) / (row_count - positive_count + 1)
            )
        }
    _save_weights(examples.sparkSession, model_dir, weights)


def fit_least_squares(
    examples: DataFrame, feature_cols: Sequence[str], model_dir: str
) -> None:
    """Fit a linear regression to the training split's ``label`` and save the weights to a new ``model_dir``."""
    train_df = examples.filter(col("split") == TRAIN)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    weights = (
        {_INTERCEPT: min_label or 0.0}
        if min_label == max_label
        else _fit(train_df, feature_cols, "gaussian")
    )
    _save_weights(examples.sparkSession, model_dir, weights)


def linear_score(spark: SparkSession, model_dir: str) -> Column:
    """Return the saved model's intercept plus its weighted sum of the feature columns."""
    weights = dict(_weight_table(spark, model_dir).read().collect())
    intercept = lit(weights.pop(_INTERCEPT))
    return sum(
        (col(feature) * weight for feature, weight in sorted(weights.items())),
        intercept,
    )


def predict_probability(spark: SparkSession, model_dir: str) -> Column:
    """Return the positive-class probability predicted by the saved logistic model."""
    return 1 / (1 + exp(-linear_score(spark, model_dir)))


def report_area_under_roc(
    predictions: DataFrame, score_col: str, baseline_col: str, model_dir: str
) -> None:
    """Save the ROC AUC of ``score_col`` and ``baseline_col`` against the test split's 0/1 ``label``."""
    test_df = predictions.filter(col("split") == TEST)

    def compute_auc(column: str) -> float:
        return BinaryClassificationEvaluator(
            rawPredictionCol=column, numBins=0
        ).evaluate(test_df)

    auc_scores = (
        (compute_auc(score_col), compute_auc(baseline_col))
        if _has_variance(test_df, "label")
        else (None, None)
    )
    _save_evaluation(predictions.sparkSession, model_dir, "area_under_roc", *auc_scores)


def report_rank_correlation(
    predictions: DataFrame,
    target_col: str,
    score_col: str,
    baseline_col: str,
    model_dir: str,
) -> None:
    """Save the Spearman correlations of ``score_col`` and ``baseline_col`` with ``target_col`` on the test split."""
    test_df = predictions.filter(col("split") == TEST)
    correlations = (None, None)
    if _has_variance(test_df, target_col):
        matrix = Correlation.corr(
            assemble_features(test_df, [target_col, score_col, baseline_col]),
            "features",
            "spearman",
        ).first()[0]
        correlations = (float(matrix[0, 1]), float(matrix[0, 2]))
    _save_evaluation(predictions.sparkSession, model_dir, "spearman", *correlations)


def evaluation_table(spark: SparkSession, model_dir: str) -> Table:
    """Return the table of test metrics for the model in ``model_dir`` and its baseline."""
    return Table(
        spark,
        f"{model_dir}/quality",
        {"metric": "string", "model": "double", "baseline": "double"},
    )


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``features``, the vector column that MLlib expects."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def _fit(
    train_df: DataFrame, feature_cols: Sequence[str], family: str
) -> dict[str, float]:
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_L2_REG_PARAM, tol=1e-4
    )
    model = estimator.fit(assemble_features(train_df, feature_cols))
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(feature_cols, map(float, model.coefficients))),
    }


def _has_variance(df: DataFrame, column: str) -> bool:
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return min_value != max_value


def _weight_table(spark: SparkSession, model_dir: str) -> Table:
    return Table(
        spark, f"{model_dir}/weights", {"feature": "string", "weight": "double"}
    )


def _save_weights(
    spark: SparkSession, model_dir: str, weights: Mapping[str, float]
) -> None:
    arrow_table = pa.table({"feature": list(weights), "weight": list(weights.values())})
    _weight_table(spark, model_dir).create(
        spark.createDataFrame(arrow_table).coalesce(1)
    )


def _save_evaluation(
    spark: SparkSession,
    model_dir: str,
    metric: str,
    model_score: float | None,
    baseline_score: float | None,
) -> None:
    _log.info(
        "Test %s of the model in %s: %s, against %s for its baseline.",
        metric,
        model_dir,
        model_score,
        baseline_score,
    )
    values = {
        "metric": lit(metric),
        "model": lit(model_score),
        "baseline": lit(baseline_score),
    }
    evaluation_table(spark, model_dir).create(
        spark.range(1, numPartitions=1).withColumns(values)
    )
