"""Lead win scoring with Spark ML.

A logistic regression learns, from leads already won or lost, the chance that
an open lead is won. Features use only what is known when a lead arrives: its
source (normalised, as people spell it many ways), campaign, service, manager,
estimated value, whether an estimate was booked, and the lead's month and year.
Text features are hashed into a fixed number of columns, so free text never
grows the model, and fitting and scoring are distributed Spark ML stages.

``check_win_model`` holds out the labelled leads from a date on and compares the
model with scoring each lead by the win rate of its source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("f_source", "f_campaign", "f_service", "f_manager", "f_month", "f_log_value",
            "f_has_value", "f_booked", "f_year")
HASHED_COLUMNS = 4096


def _text(c) -> "F.Column":
    return F.when(F.length(c) > 0, c).otherwise(F.lit("(none)"))


def _features(leads: DataFrame) -> DataFrame:
    value = F.col("est_value").cast("double")
    return leads.select(
        "lead_id",
        F.when(F.col("status") == "Won", 1.0).when(F.col("status") == "Lost", 0.0).alias("label"),
        _text(F.regexp_replace(F.lower("source"), r"[^\p{L}\p{N}]", "")).alias("f_source"),
        _text(F.col("campaign")).alias("f_campaign"),
        _text(F.col("service")).alias("f_service"),
        _text(F.col("manager")).alias("f_manager"),
        F.month("lead_date").cast("string").alias("f_month"),
        F.log1p(F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0))).alias("f_log_value"),
        F.when(value.isNull(), 0.0).otherwise(1.0).alias("f_has_value"),
        F.when(F.col("estimate_booked"), 1.0).otherwise(0.0).alias("f_booked"),
        (F.year("lead_date") - F.lit(2020)).cast("double").alias("f_year"))


def _labelled(leads: DataFrame) -> DataFrame:
    return leads.filter(F.col("status").isin("Won", "Lost"))


def fit_win_model(labelled: DataFrame) -> PipelineModel:
    """Fit on leads whose outcome is known (status Won or Lost)."""
    hashed = FeatureHasher(inputCols=list(FEATURES), outputCol="features",
                           numFeatures=HASHED_COLUMNS)
    regression = LogisticRegression(maxIter=100, regParam=0.01)
    return Pipeline(stages=[hashed, regression]).fit(_features(labelled))


def _score(model: PipelineModel, leads: DataFrame) -> DataFrame:
    return model.transform(_features(leads)).select(
        "lead_id", "label", vector_to_array("probability")[1].alias("win_probability"))


def score_open_leads(leads: DataFrame) -> DataFrame:
    """``(lead_id, win_probability)`` for every lead that is neither won nor lost.

    Where no lead has an outcome yet there is nothing to learn from, and every
    chance is one half.
    """
    labelled = _labelled(leads)
    undecided = leads.filter(~F.coalesce(F.col("status").isin("Won", "Lost"), F.lit(False)))
    if labelled.isEmpty():
        return undecided.select("lead_id", F.lit(0.5).alias("win_probability"))
    return _score(fit_win_model(labelled), undecided).select("lead_id", "win_probability")


@dataclass
class WinModelCheck:
    """Areas under the ROC curve on the held-out leads; None where they hold one outcome only."""
    model_auc: float | None
    source_rate_auc: float | None
    won: int
    lost: int


def _auc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="win_probability").evaluate(scored)


def _by_source_rate(train: DataFrame, test: DataFrame) -> DataFrame:
    won = F.avg(F.when(F.col("status") == "Won", 1.0).otherwise(0.0))
    source = F.coalesce(F.col("source"), F.lit("Unknown")).alias("_source")
    rates = train.groupBy(source).agg(won.alias("_rate"))
    return (test.withColumn("_source", source).join(rates, "_source", "left").select(
        F.when(F.col("status") == "Won", 1.0).otherwise(0.0).alias("label"),
        F.coalesce("_rate", train.agg(won.alias("_rate")).scalar()).alias("win_probability")))


def check_win_model(leads: DataFrame, held_out_from: str = "2025-01-01") -> WinModelCheck:
    """Fit on the labelled leads before a date and score the later ones."""
    labelled, before = _labelled(leads), F.col("lead_date") < F.lit(held_out_from).cast("date")
    train, test = labelled.filter(before), labelled.filter(~before)
    won, lost = test.agg(F.count_if(F.col("status") == "Won"),
                         F.count_if(F.col("status") == "Lost")).first()
    if not won or not lost or train.isEmpty():
        return WinModelCheck(None, None, won, lost)
    return WinModelCheck(_auc(_score(fit_win_model(train), test)),
                         _auc(_by_source_rate(train, test)), won, lost)
