"""Train, save and apply the predictive models.

Features are deliberately coarse, so trips fall into a bounded number of *bins* with identical
feature values. A single aggregation counts the trips per bin, and the estimator trains on the bins
with the counts as sample weights. This is equivalent to training on every trip, with no sampling.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from curbside.functions.wall_clock import timestamp_ntz_literal
from curbside.schemas import PICKUP_TIME
from curbside.scratch import reliable_checkpoint

log = logging.getLogger(__name__)

# Trips picked up before this time are used for training, and later ones are scored.
DEFAULT_CUTOFF = datetime(2021, 3, 18)

# SQL expression combining a weekend flag with the pickup hour.
HOUR_OF_WEEK = f"concat(weekday(to_date({PICKUP_TIME})) >= 5, hour({PICKUP_TIME}))"

_NUM_HASHED_FEATURES = 2**14


def split_train_test(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split trips by pickup time into train (before the cutoff) and test (at or after it) sets."""
    is_train = col(PICKUP_TIME) < timestamp_ntz_literal(cutoff)
    return examples.filter(is_train), examples.filter(~is_train)


def binned_log(expr: str, bins_per_unit: int) -> str:
    """Return SQL for ``ln(expr)``, rounded to the midpoint of a ``1 / bins_per_unit`` wide bin."""
    return f"((floor(ln({expr}) * {bins_per_unit}) + 0.5D) / {bins_per_unit})"


@dataclass(frozen=True)
class BinnedModel:
    """Definition of a model trained on binned features.

    Attributes:
        features: SQL expression for each feature. Strings are categorical, numbers are
            continuous, and nulls are ignored.
        learner: Factory for the untrained classifier or least-squares regressor.
        uninformed_estimate: Fallback prediction used when the training set is empty.
    """

    features: Mapping[str, str]
    learner: Callable[[], Estimator]
    uninformed_estimate: float

    def fit_and_save(self, examples: DataFrame, label: Column, path: str) -> None:
        """Fit the estimator and save it with its feature encoder. ``path`` must not exist."""
        estimator = self.learner().setWeightCol("weight")
        # Least squares needs only the mean label per bin; a classifier needs a row for each class.
        group_cols = (
            [*self.features, "observed"]
            if isinstance(estimator, Classifier)
            else [*self.features]
        )
        bins = reliable_checkpoint(
            self._with_features(examples.withColumn("observed", label))
            .groupBy(*group_cols)
            .agg(avg("observed").alias("label"), count("*").alias("weight"))
        )
        if bins.isEmpty():
            log.warning(
                "%s: no examples to learn from, so every estimate is the same", path
            )
            fallback_sql = (
                f"SELECT *, {self.uninformed_estimate}D AS prediction FROM __THIS__"
            )
            stages = [SQLTransformer(statement=fallback_sql)]
        else:
            encoder = FeatureHasher(inputCols=[*self.features], outputCol="features")
            stages = [encoder.setNumFeatures(_NUM_HASHED_FEATURES), estimator]
        Pipeline(stages=stages).fit(bins).save(path)

    def apply_saved(self, df: DataFrame, path: str) -> DataFrame:
        """Add ``estimate``: the saved model's prediction or positive-class probability."""
        scored = PipelineModel.load(path).transform(self._with_features(df))
        if "probability" in scored.columns:
            return scored.withColumn("estimate", vector_to_array("probability")[1])
        return scored.withColumnRenamed("prediction", "estimate")

    def _with_features(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in self.features.items()]
        )
