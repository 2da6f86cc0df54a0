"""Learning the VIIRS confidence label from a detection's radiometry (Spark ML)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.plans.fire_feeds import DETECTION_KEY, detections
from spillway.session import materialize

log = logging.getLogger(__name__)

LABELS = ("low", "nominal", "high")
FEATURES = ("bright_ti4", "bright_ti5", "frp", "scan", "track", "is_day", "is_night")


def labelled_viirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated VIIRS detections whose confidence is exactly one of the labels."""
    carry = ("confidence", "bright_ti4", "bright_ti5", "frp", "scan", "track", "daynight")
    det = detections(spark, tables_dir, carry=carry).filter(F.col("feed") == "viirs")
    label_index = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("confidence")) - 1
    return (det.filter(F.col("confidence").isin(*LABELS))
            .withColumns({"label": F.col("confidence"), "label_index": label_index.cast("double"),
                          "frp": F.coalesce("frp", F.lit(-1.0)),
                          "is_day": (F.col("daynight") == "D").cast("double"),
                          "is_night": (F.col("daynight") == "N").cast("double")})
            .fillna(-1.0, subset=list(FEATURES)))


def fit_and_predict(train: DataFrame, test: DataFrame, seed: int = 11):
    """Fit a random forest on ``train``; return ``test`` with ``predicted`` and the model."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(labelCol="label_index", featuresCol="features", numTrees=30,
                               maxDepth=6, seed=seed),
    ])
    model = pipeline.fit(train)
    labels = F.array(*[F.lit(x) for x in LABELS])
    predicted = model.transform(test).withColumn(
        "predicted", F.element_at(labels, F.col("prediction").cast("int") + 1))
    return predicted, model


def test_accuracy(predicted: DataFrame) -> float:
    """Share of test rows whose predicted label equals the true label."""
    row = predicted.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def fire_confidence_classifier(spark: SparkSession, tables_dir: str,
                               split_date: str = "2026-08-25") -> DataFrame:
    """Predict the VIIRS confidence label of held-out days from a model fit on earlier days.

    Training rows are detections acquired before ``split_date``; the rest are predicted.
    The test accuracy is logged.
    """
    data, _ = materialize(labelled_viirs(spark, tables_dir), "classifier_rows")  # every training pass reads it
    train = data.filter(F.col("acq_date") < split_date)
    test = data.filter(~F.coalesce(F.col("acq_date") < split_date, F.lit(False)))
    predicted, _ = fit_and_predict(train, test)
    key = [c for c in DETECTION_KEY if c != "feed"]
    result = predicted.select(*key, "label", "predicted")
    log.info("confidence classifier test accuracy: %.4f", test_accuracy(predicted))
    return result
