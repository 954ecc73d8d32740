"""Decline-risk model: the chance that a payment attempt is declined.

Features use only what is known when the attempt is made: the amount, the
time of day, and the decline history of the same card, user and company on
earlier days.  Histories are computed per (key, day) first and accumulated
over days with a window per key, so a key with a huge number of attempts
costs one row per active day in that window.  The model is a logistic
regression trained with Spark ML on attempts before the cut-off date and
scores every later attempt.  Training reads its rows several times, so the
attempts and their features are each stored once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import materialize

CUTOFF = dt.datetime(2023, 1, 1)
HISTORY_KEYS = ("card_id", "user_id", "business_id")
# Prior-strength of the smoothed decline rates (attempts worth of the global rate).
SMOOTHING = 5.0


def _before_cutoff() -> Column:
    return F.col("timestamp") < F.lit(CUTOFF).cast("timestamp_ntz")


def _history(facts: DataFrame, key: str) -> DataFrame:
    """Attempts and declines of ``key`` on days before each active day."""
    per_day = (facts.where(F.col(key).isNotNull() & F.col("declined").isNotNull())
               .groupBy(key, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("declined").alias("d")))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(key, "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{key}_n"),
                          F.coalesce(F.sum("d").over(before), F.lit(0)).alias(f"{key}_d"))


def features(facts: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per fact with a timestamp: label, split flag and feature columns."""
    rows = (facts.where(F.col("timestamp").isNotNull())
            .withColumn("day", F.to_date("timestamp")))
    base_rate = F.lit(0.1)
    cols = []
    for key in HISTORY_KEYS:
        rows = rows.join(_history(rows, key), [key, "day"], "left")
        n = F.coalesce(F.col(f"{key}_n"), F.lit(0)).cast("double")
        d = F.coalesce(F.col(f"{key}_d"), F.lit(0)).cast("double")
        rows = rows.withColumn(f"{key}_rate", (d + base_rate * SMOOTHING) / (n + SMOOTHING)) \
                   .withColumn(f"{key}_log_n", F.log1p(n))
        cols += [f"{key}_rate", f"{key}_log_n"]
    rows = (rows.withColumn("log_amount", F.log1p(F.greatest(F.col("amount"), F.lit(0.0))))
            .withColumn("hour", F.hour("timestamp").cast("double"))
            .withColumn("label", F.col("declined").cast("double"))
            .withColumn("is_train", _before_cutoff()))
    return rows, cols + ["log_amount", "hour"]


def train(facts: DataFrame) -> tuple[PipelineModel, DataFrame, list[str]]:
    """The model, the rows with their features, and the feature columns; only rows to score keep their id."""
    to_score = F.when(~_before_cutoff(), F.col("transaction_id")).alias("transaction_id")
    attempts = facts.where("timestamp IS NOT NULL").select(to_score, *HISTORY_KEYS, "timestamp", "amount", "declined")
    rows, cols = features(materialize(attempts, "payment-attempts"))
    rows = materialize(rows.select("transaction_id", "declined", "label", "is_train", *cols), "decline-features")
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    training = rows.where(F.col("is_train") & F.col("declined").isNotNull())
    model = Pipeline(stages=[assembler, lr]).fit(training)
    return model, rows, cols


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(transaction_id, score) for every attempt from the cut-off on."""
    later = rows.where(~F.col("is_train"))
    scored = model.transform(later)
    return scored.select("transaction_id", vector_to_array("probability")[1].alias("score"),
                         "label", "rawPrediction")


def decline_risk_model(facts: DataFrame) -> DataFrame:
    model, rows, _ = train(facts)
    return score(model, rows).select("transaction_id", "score")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores over labelled later attempts."""
    labelled = scored.where(F.col("label").isNotNull())
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(labelled)
