"""Generalized linear models over named features, saved after training and loaded for scoring."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class Glm:
    """A GLM defined by a `family` (`binomial` for probabilities, `poisson` for counts) and `features` as SQL expressions.

    With so few features, iteratively reweighted least squares converges in a few passes over the training data.
    """

    family: str
    features: Mapping[str, str]

    def train(self, examples: DataFrame, label_expr: str, model_path: str) -> None:
        """Fit the model to the examples and save it to `model_path`, which must not already exist."""
        observed = examples.select(
            self._values().alias("values"), F.expr(f"double({label_expr}) AS label")
        )
        # A weak prior of one pseudo-observation per outcome keeps the fit defined on small, single-class or empty data.
        prior = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
            f"array_repeat(0D, {len(self.features)}) AS values",
            "double(id) AS label",
            "0.1D AS weight",
        )
        training = union_all(
            [materialize(observed).withColumn("weight", F.lit(1.0)), prior]
        )
        estimator = GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=1e-4, tol=1e-4
        )
        estimator.fit(training.withColumn("features", array_to_vector("values"))).save(
            model_path
        )

    def score(self, df: DataFrame, model_path: str, prediction_col: str) -> DataFrame:
        """Load the saved model and add its predictions as `prediction_col`."""
        model = GeneralizedLinearRegressionModel.load(model_path).setPredictionCol(
            prediction_col
        )
        return model.transform(
            df.withColumn("features", array_to_vector(self._values()))
        ).drop("features")

    def _values(self) -> Column:
        return F.array(
            *(F.expr(f"double({feature})") for feature in self.features.values())
        )
