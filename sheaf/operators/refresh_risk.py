"""A learned score of how likely each dataset's next refresh is to fail.

Runs are first reduced to one row per dataset and UTC day (decided runs and failures),
a map-side combined aggregate, so a dataset holding a large share of all runs shrinks to
one row per active day before any window sees it.  History features are range windows
over those day rows (failure rates over the last week, four weeks and all time, days
since the last failure, the share of the last active day that failed), always over days
strictly before the row, so a day never sees its own outcome.

A logistic regression learns the per-run failure probability from those features: each
day contributes a failed example weighted by its failures and a completed example weighted
by its completions.  Every dataset also gets one extra row on the day after its last
active day, with no runs; the model scores that row, which gives the chance that a refresh
on the next day fails given everything seen so far.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.numbers import utc_date
from sheaf.session import cut_lineage

KEY = ["workspace_id", "dataset_id"]
FEATURES = [
    "rate_7d",
    "rate_28d",
    "rate_all",
    "log_runs_7d",
    "log_runs_all",
    "log_days_since_failure",
    "never_failed",
    "last_day_rate",
    "log_gap_days",
]


def _epoch():
    return F.lit("1970-01-01").cast("date")


def daily_outcomes(runs: DataFrame) -> DataFrame:
    """Per dataset and UTC day of ``end_time``: distinct decided runs and failed runs.

    Repeated rows of a run are dropped on the columns the count uses, so the scan never
    reads the long error texts.
    """
    decided = (
        runs.select("request_id", *KEY, "end_time", "status")
        .distinct()
        .filter(
            F.col("dataset_id").isNotNull()
            & F.col("end_time").isNotNull()
            & F.col("status").isin("Completed", "Failed")
        )
    )
    return (
        decided.withColumn("day_num", F.datediff(utc_date(F.col("end_time")), _epoch()))
        .groupBy(*KEY, "day_num")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_decided"),
            F.count_if(F.col("status") == F.lit("Failed")).cast("long").alias("n_failed"),
        )
    )


def _smoothed_rate(failed, decided):
    # a prior of one failure in two runs keeps datasets with little history near the middle
    return (failed + F.lit(1.0)) / (decided + F.lit(2.0))


def history_features(daily: DataFrame) -> DataFrame:
    """``daily`` plus one empty next-day row per dataset, each row with its history features.

    ``is_next`` marks the added rows.  The windows are partitioned by dataset and ordered by
    day number; a partition holds one row per active day, so its size is bounded by the
    calendar, not by the number of runs.
    """
    next_days = daily.groupBy(*KEY).agg((F.max("day_num") + 1).alias("day_num")).select(
        *KEY, "day_num", F.lit(0).cast("long").alias("n_decided"), F.lit(0).cast("long").alias("n_failed")
    )
    rows = daily.withColumn("is_next", F.lit(False)).unionByName(next_days.withColumn("is_next", F.lit(True)))

    by_day = Window.partitionBy(*KEY).orderBy("day_num")

    def before(days):
        return by_day.rangeBetween(-days, -1)

    all_before = by_day.rangeBetween(Window.unboundedPreceding, -1)
    failed_day = F.when(F.col("n_failed") > 0, F.col("day_num"))
    last_failure = F.max(failed_day).over(all_before)
    prev_day = F.lag("day_num").over(by_day)
    prev_rate = F.lag(F.try_divide(F.col("n_failed"), F.col("n_decided"))).over(by_day)

    d7, f7 = F.sum("n_decided").over(before(7)), F.sum("n_failed").over(before(7))
    d28, f28 = F.sum("n_decided").over(before(28)), F.sum("n_failed").over(before(28))
    dall, fall = F.sum("n_decided").over(all_before), F.sum("n_failed").over(all_before)
    since_failure = F.col("day_num") - last_failure
    gap = F.col("day_num") - prev_day
    return rows.select(
        *KEY,
        "day_num",
        "is_next",
        "n_decided",
        "n_failed",
        F.coalesce(dall, F.lit(0)).cast("long").alias("runs_before"),
        F.coalesce(fall, F.lit(0)).cast("long").alias("failures_before"),
        _smoothed_rate(F.coalesce(f7, F.lit(0)), F.coalesce(d7, F.lit(0))).alias("rate_7d"),
        _smoothed_rate(F.coalesce(f28, F.lit(0)), F.coalesce(d28, F.lit(0))).alias("rate_28d"),
        _smoothed_rate(F.coalesce(fall, F.lit(0)), F.coalesce(dall, F.lit(0))).alias("rate_all"),
        F.log1p(F.coalesce(d7, F.lit(0))).alias("log_runs_7d"),
        F.log1p(F.coalesce(dall, F.lit(0))).alias("log_runs_all"),
        F.log1p(F.coalesce(since_failure, F.lit(0))).alias("log_days_since_failure"),
        F.when(last_failure.isNull(), 1.0).otherwise(0.0).alias("never_failed"),
        F.coalesce(prev_rate, F.lit(0.5)).cast("double").alias("last_day_rate"),
        F.log1p(F.coalesce(gap, F.lit(0))).alias("log_gap_days"),
    )


def training_examples(features: DataFrame) -> DataFrame:
    """Two weighted examples per observed day: label 1 weighted by failures, 0 by completions."""
    seen = features.filter(~F.col("is_next"))
    outcome = F.explode(
        F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("n_failed").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("n_decided") - F.col("n_failed")).cast("double").alias("weight")),
        )
    ).alias("_o")
    return (
        seen.select(*KEY, "day_num", *FEATURES, outcome)
        .select(*KEY, "day_num", *FEATURES, "_o.label", "_o.weight")
        .filter(F.col("weight") > 0)
    )


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    """Assemble, standardise and fit a weighted logistic regression on :data:`FEATURES`."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                weightCol="weight",
                regParam=reg_param,
                maxIter=max_iter,
            ),
        ]
    )


def fit_risk_model(examples: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Fit :func:`risk_pipeline` on weighted examples (cached while the optimiser iterates)."""
    examples = examples.persist()
    try:
        return risk_pipeline(reg_param, max_iter).fit(examples)
    finally:
        examples.unpersist()


def failure_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``failure_score``, the model's probability that a refresh fails."""
    scored = model.transform(rows)
    return scored.withColumn("failure_score", vector_to_array("probability")[1])


def holdout_auc(runs: DataFrame, cutoff_day: int, reg_param: float = 0.01) -> dict[str, float]:
    """Area under ROC on the days from ``cutoff_day`` on, for a model fit on the days before.

    The features of a held-out day only look at earlier days, so the split leaks nothing.
    Also returns the area of the all-time failure rate alone, a simple yardstick.
    """
    examples = training_examples(history_features(daily_outcomes(runs)))
    model = fit_risk_model(examples.filter(F.col("day_num") < cutoff_day), reg_param)
    held = failure_probability(model, examples.filter(F.col("day_num") >= cutoff_day))
    evaluator = BinaryClassificationEvaluator(labelCol="label", weightCol="weight", metricName="areaUnderROC")
    return {
        "model_auc": evaluator.setRawPredictionCol("failure_score").evaluate(held),
        "rate_auc": evaluator.setRawPredictionCol("rate_all").evaluate(held),
    }


def refresh_failure_risk(runs: DataFrame, datasets: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Per dataset with finished history: the chance its next refresh fails, and that history.

    The day table is written once to the checkpoint folder and read by both the fit and
    the scoring, so runs are scanned once and a lost executor does not replay the scan.

    Columns: workspace_id, dataset_id, name (NULL for datasets missing from ``datasets``),
    n_decided, n_failed, last_day, failure_score.
    """
    features = history_features(cut_lineage(daily_outcomes(runs)))
    model = fit_risk_model(training_examples(features), reg_param)
    upcoming = failure_probability(model, features.filter(F.col("is_next")))
    names = datasets.groupBy("dataset_id").agg(F.min("name").alias("name"))
    return upcoming.join(names, "dataset_id", "left").select(
        "workspace_id",
        "dataset_id",
        "name",
        F.col("runs_before").alias("n_decided"),
        F.col("failures_before").alias("n_failed"),
        F.date_add(_epoch(), (F.col("day_num") - 1).cast("int")).alias("last_day"),
        "failure_score",
    )
