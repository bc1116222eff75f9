"""Predict each customer's next-period churn and spend, with out-of-time validation.

The last period of the data is held out. Models are trained on the preceding period, using features
as of its start, and are then evaluated using features as of the start of the holdout period.
"""

import logging

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import total
from lapsewatch.functions.periods import full_periods_between
from lapsewatch.functions.segment_rules import LAPSE_DAYS
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.running import with_running_totals
from lapsewatch.plans.cleaning.lines import (
    get_latest_purchase_time,
    get_dated_purchases,
)
from lapsewatch.sources.datasets import OutputFolder

log = logging.getLogger(__name__)

FEATURES = {
    "log_silence": "log1p(silent_days)",
    "log_tenure": "log1p(tenure_days)",
    "log_purchase_days": "log1p(purchase_days)",
    "log_recent_days": "log1p(recent_days)",
    "log_recent_spend": "log1p(recent_spend)",
    "log_basket": "log1p(double(past_spend) / purchase_days)",
    "silent_share": "silent_days / (tenure_days + 1)",
    # Expected number of purchases since the last one, at the customer's historical purchase rate.
    "log_missed_purchases": "log1p(silent_days * (purchase_days - 1) / (tenure_days - silent_days + 30))",
    "bought_once": "double(purchase_days = 1)",
}

# Keep the coefficients finite when features are constant or perfectly separate the classes.
_MAX_ITERATIONS = 25
_REGULARIZATION = 0.005


def build_train_test_sets(
    lines: DataFrame, period_days: int = LAPSE_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Build features as of two periods (train) and one period (test) before the latest purchase, with next-period spend."""
    days_ago = full_periods_between(
        "invoice_date", get_latest_purchase_time(lines)
    ).alias("days_ago")
    daily_spend = (
        get_dated_purchases(lines)
        .groupBy("customer_id", days_ago)
        .agg(F.sum("total_price").alias("spend"))
    )

    days_before_cutoff = F.col("days_ago") - F.col("periods_back") * period_days
    in_observation_period = days_before_cutoff >= 0
    is_recent = days_before_cutoff.between(0, period_days - 1)
    customers = materialize(
        daily_spend.withColumn("periods_back", F.explode(F.lit([1, 2])))
        .groupBy("periods_back", "customer_id")
        .agg(
            F.min(F.when(in_observation_period, days_before_cutoff)).alias(
                "silent_days"
            ),
            F.max(days_before_cutoff).alias("tenure_days"),
            F.count_if(in_observation_period).alias("purchase_days"),
            F.count_if(is_recent).alias("recent_days"),
            total("spend", in_observation_period).alias("past_spend"),
            total("spend", is_recent).alias("recent_spend"),
            total("spend", days_before_cutoff.between(-period_days, -1)).alias(
                "actual_spend"
            ),
        )
        .where(F.col("purchase_days") > 0)
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    customers = assembler.transform(
        customers.withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})
    )
    return customers.where("periods_back = 2"), customers.where("periods_back = 1")


def predict_churn(
    lines: DataFrame, output: OutputFolder, period_days: int = LAPSE_DAYS
) -> DataFrame:
    """Return each customer's predicted probability of no purchase in the holdout period, with the actual outcome.

    Writes ``churn_model``, and ``churn_quality`` with the ROC AUC of the model and of a recency-only baseline.
    """
    train_set, test_set = build_train_test_sets(lines, period_days)
    churned = F.col("actual_spend") == 0
    # Fit logistic regression with IRLS, which converges in a few passes where L-BFGS takes dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=_REGULARIZATION,
        tol=1e-3,
        maxIter=_MAX_ITERATIONS,
        predictionCol="churn_probability",
    )
    model = _fit(estimator, train_set.withColumn("label", churned.cast("double")))
    if model is None:
        scored = test_set.withColumn("churn_probability", F.lit(0.5))
    else:
        if model.summary.numIterations >= _MAX_ITERATIONS:
            log.warning(
                "The churn model has not converged after %d passes", _MAX_ITERATIONS
            )
        model.write().overwrite().save(output.path("churn_model"))
        scored = GeneralizedLinearRegressionModel.load(
            output.path("churn_model")
        ).transform(test_set)
    predictions = scored.select(
        "customer_id", "silent_days", churned.alias("churned"), "churn_probability"
    )
    _write_quality_report(
        output,
        "churn_quality",
        area_under_roc(predictions, ["churn_probability", "silent_days"], "churned"),
    )
    return predictions


def predict_spend(
    lines: DataFrame, output: OutputFolder, period_days: int = LAPSE_DAYS
) -> DataFrame:
    """Return each customer's predicted typical spend and actual spend in the holdout period.

    The target is log-transformed so that a few very large accounts do not dominate the fit. Writes
    ``spend_quality`` with the log-scale RMSE of the model and of the best constant baseline.
    """
    train_set, test_set = build_train_test_sets(lines, period_days)
    log_spend = F.log1p("actual_spend")
    model = _fit(
        LinearRegression(regParam=_REGULARIZATION, solver="normal"),
        train_set.withColumn("label", log_spend),
    )
    scored = (
        test_set.withColumn("prediction", F.lit(0.0))
        if model is None
        else model.transform(test_set)
    )
    predicted_spend = F.expm1(F.greatest("prediction", F.lit(0.0))).alias(
        "predicted_spend"
    )
    predictions = scored.select(
        "customer_id", "past_spend", "actual_spend", predicted_spend
    )
    error_metrics = predictions.agg(
        F.sqrt(F.avg(F.pow(F.log1p("predicted_spend") - log_spend, 2))).alias(
            "model_error"
        ),
        F.stddev_pop(log_spend).alias("constant_error"),
    )
    _write_quality_report(output, "spend_quality", error_metrics)
    return predictions


def area_under_roc(
    df: DataFrame, predictor_columns: list[str], label_column: str
) -> DataFrame:
    """Compute each predictor's exact ROC AUC: the probability of ranking a positive above a negative; ties count half."""
    unpivoted = df.unpivot(label_column, predictor_columns, "predictor", "value")
    label_counts = unpivoted.groupBy("predictor", "value").agg(
        F.count_if(label_column).alias("hits"),
        F.count_if(~F.col(label_column)).alias("misses"),
    )
    cumulative_counts = with_running_totals(
        label_counts, {"misses_up_to": "misses"}, ["value"], ["predictor"]
    )
    concordant_pairs = F.sum(
        F.col("hits") * (F.col("misses_up_to") - F.col("misses") / 2)
    )
    total_pairs = F.sum("hits").cast("double") * F.sum("misses")
    return cumulative_counts.groupBy("predictor").agg(
        F.try_divide(concordant_pairs, total_pairs).alias("area")
    )


def _fit(estimator: Estimator, train_set: DataFrame) -> Model | None:
    if train_set.isEmpty():
        log.warning(
            "The purchases span less than two periods, which leaves nothing to learn; predicting a constant."
        )
        return None
    return estimator.fit(train_set)


def _write_quality_report(output: OutputFolder, name: str, metrics: DataFrame) -> None:
    report = output.replace(name, metrics)
    if log.isEnabledFor(logging.INFO):
        log.info("%s:\n%s", name, report.toPandas().to_string(index=False))
