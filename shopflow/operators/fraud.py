"""Probability of fraud for every transaction of the labelled export."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.storage import stored

#: Each transaction is scored by a model that never saw its id.
FOLDS = 3
_CATEGORIES = ["payment_method", "location", "extra_1", "extra_5", "extra_6", "extra_9"]


def fraud_label() -> Column:
    """1 for ``fraudulent``, 0 for ``normal``, whatever the case; null for any other status."""
    status = F.lower("status")
    return F.when(status == "fraudulent", 1).when(status == "normal", 0)


def with_features(export: DataFrame) -> DataFrame:
    """The export with its label and the inputs of the model; nulls become values of their own."""
    amount = F.coalesce("amount", F.lit(0.0))
    return export.select(
        "*",
        fraud_label().alias("label"),
        (F.signum(amount) * F.log1p(F.abs(amount))).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("no_amount"),
        F.coalesce(F.hour(F.col("transaction_time").cast("timestamp")) / 24.0, F.lit(0.5)).alias("part_of_day"),
        *[F.coalesce(F.col(name).cast("string"), F.lit("none")).alias(f"{name}_text") for name in _CATEGORIES],
    )


def fit(rows: DataFrame) -> PipelineModel | float:
    """A model of the labelled ``rows``; with one label only that label, without any a half."""
    labels = [row["label"] for row in rows.select("label").distinct().collect()]
    if len(labels) < 2:
        return float(labels[0]) if labels else 0.5
    hashed = FeatureHasher(inputCols=[f"{name}_text" for name in _CATEGORIES], outputCol="categories", numFeatures=256)
    together = VectorAssembler(inputCols=["log_amount", "no_amount", "part_of_day", "categories"], outputCol="inputs")
    # A share of absolute penalty takes inputs without a say out of the model.
    regression = LogisticRegression(featuresCol="inputs", labelCol="label", regParam=0.002, elasticNetParam=0.9, maxIter=25)
    return Pipeline(stages=[hashed, together, regression]).fit(rows)


def score(rows: DataFrame, model: PipelineModel | float) -> DataFrame:
    """``rows`` with ``score``, the estimated probability of fraud."""
    if isinstance(model, float):
        return rows.withColumn("score", F.lit(model))
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*rows.columns, "score")


def cross_scores(export: DataFrame) -> tuple[DataFrame, PipelineModel | float, float | None]:
    """Scores of all rows (transaction_id, label, score), a model of all labelled rows, and the area under the ROC curve.

    Rows of one transaction_id share a fold, and a fold is scored by a model of
    the others, so the area is that on unseen rows (null without both labels).
    """
    # A null id is an id like any other.
    rows = stored(with_features(export).withColumn("fold", F.pmod(F.xxhash64("transaction_id"), F.lit(FOLDS))), "fraud-features")
    labelled = rows.where("label IS NOT NULL")
    model = fit(labelled)
    found = None
    for fold in range(FOLDS):
        # With one label in all, every fold has that label for its score.
        other = model if isinstance(model, float) else fit(labelled.where(F.col("fold") != fold))
        part = score(rows.where(F.col("fold") == fold), other).select("transaction_id", "label", "score")
        found = part if found is None else found.union(part)
    found = stored(found, "fraud-scores")
    area = None
    if not isinstance(model, float):
        area = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(found.where("label IS NOT NULL"))
    return found, model, area
