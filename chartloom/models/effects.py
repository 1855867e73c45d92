"""A generalised linear model on visit features, plus a regularised effect per patient or doctor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.concurrency import run_concurrently
from chartloom.functions.numbers import null_to_zero
from chartloom.operators.joins import lookup
from chartloom.sources.sinks import current_version, publish
from chartloom.sources.storage import stage

_HASH_BUCKETS = 512


@dataclass(frozen=True)
class EffectsModel:
    """Model that predicts ``target`` from a few categorical ``features`` and the id column ``group``.

    Features are hashed, so missing and unseen values need no vocabulary. Group cardinality is too high for a
    coefficient vector, so each group's effect is one Newton step on its residuals, regularised by ``shrinkage``.
    The effects are stored and joined as a table. Each ``neutral`` target is added to the training data as one
    pseudo-observation, so the model can be fitted even if the input is empty or has a constant target.
    """

    family: str
    features: Sequence[str]
    group: str
    shrinkage: float
    neutral: Sequence[float]

    def fit(self, train_df: DataFrame, folder: str) -> None:
        """Fit the model on ``train_df`` and save it under ``folder``."""
        spark = train_df.sparkSession
        pseudo_rows = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(self.neutral))).alias("target")
        )
        # Aggregate rows with identical features into one weighted row to make solver iterations cheap.
        weighted_df = stage(
            train_df.unionByName(pseudo_rows, allowMissingColumns=True)
            .groupBy(*self.features)
            .agg(F.avg("target").alias("target"), F.count("*").alias("cases"))
        )
        regression = GeneralizedLinearRegression(
            family=self.family,
            labelCol="target",
            weightCol="cases",
            linkPredictionCol="baseline",
            regParam=1e-3,
            tol=1e-4,
        ).fit(self._hashed(weighted_df))
        fitted = F.col("prediction")
        fisher_info = fitted * (1 - fitted) if self.family == "binomial" else F.lit(1.0)
        effects = (
            regression.transform(self._hashed(train_df))
            .groupBy(self.group)
            .agg(
                (
                    F.sum(F.col("target") - fitted)
                    / (F.sum(fisher_info) + self.shrinkage)
                ).alias("effect")
            )
        )

        def save_model(version_dir: str) -> None:
            run_concurrently(
                spark,
                [
                    partial(regression.save, f"{version_dir}/regression"),
                    partial(effects.write.parquet, f"{version_dir}/effects"),
                ],
            )

        publish(spark, folder, save_model)

    def predict(self, df: DataFrame, folder: str) -> DataFrame:
        """Add ``linear``, the prediction on the link scale, using the latest model saved under ``folder``."""
        version_dir = current_version(df.sparkSession, folder)
        if version_dir is None:
            raise FileNotFoundError(f"No complete model under {folder}.")
        regression = GeneralizedLinearRegressionModel.load(f"{version_dir}/regression")
        effects = df.sparkSession.read.schema(
            f"{self.group} bigint, effect double"
        ).parquet(f"{version_dir}/effects")
        scored = regression.transform(
            self._hashed(lookup(df, effects, self.group, self.group, "effect"))
        )
        return scored.select(
            *df.columns, (F.col("baseline") + null_to_zero("effect")).alias("linear")
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        cols = list(self.features)
        hasher = FeatureHasher(
            numFeatures=_HASH_BUCKETS,
            inputCols=cols,
            categoricalCols=cols,
            outputCol="features",
        )
        return hasher.transform(df)
