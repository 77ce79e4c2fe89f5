"""Logistic regression, stored as a table of weights and applied as a native column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp

from coplay.functions.arrays import for_each
from coplay.limits import MAX_ITERATIONS, ConvergenceError
from coplay.sources.schemas import DOUBLE, STRING, build_schema
from coplay.staging import stage

WEIGHTS = build_schema(feature=STRING, weight=DOUBLE)

_INTERCEPT = "(intercept)"


def fit_logistic(examples: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Fit a logistic regression and return one ``weight`` per feature, plus the intercept.

    If either class is missing, fall back to an intercept-only model of the smoothed base rate.
    """
    vector = array(*(col(name).cast("double") for name in features))
    examples = stage(
        examples.select(
            vector.alias("features"), col(label).cast("double").alias("label")
        ),
        positives=F.sum("label"),
    )
    positives = examples.metrics["positives"] or 0
    if 0 < positives < examples.rows:
        estimator = LogisticRegression(
            regParam=1e-4, maxIter=MAX_ITERATIONS.of(examples.frame), tol=1e-4
        )
        model = estimator.fit(
            examples.frame.withColumn("features", array_to_vector("features"))
        )
        if model.summary.totalIterations >= estimator.getMaxIter():
            raise ConvergenceError("the logistic regression")
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
    else:
        weights = [
            math.log((positives + 1) / (examples.rows - positives + 1)),
            *[0.0] * len(features),
        ]
    rows = [
        {"feature": name, "weight": weight}
        for name, weight in zip((_INTERCEPT, *features), weights)
    ]
    return examples.frame.sparkSession.range(1, numPartitions=1).select(for_each(rows))


def predict_probability(model: DataFrame) -> Column:
    """Return an expression that computes the predicted probability from the model's feature columns."""
    weights = dict(model.collect())
    margin = sum(
        (col(name) * weights[name] for name in sorted(weights) if name != _INTERCEPT),
        weights[_INTERCEPT],
    )
    return 1 / (1 + exp(-margin))


def area_under_roc(df: DataFrame, score: str, label: str) -> float:
    """Compute the exact ROC AUC, without binning. Tied positive-negative pairs count as half."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, numBins=0
    )
    return evaluator.evaluate(df.select(score, col(label).cast("double")))
