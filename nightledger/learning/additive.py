"""An additive model of categorical and numeric features, fitted with Spark ML's ridge regression.

Feature hashing gives every category a coefficient while bounding the model size regardless of cardinality. Each value
is hashed into two buckets, so two values remain distinguishable even if they collide in one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    zeroifnull,
)

from nightledger.operators.joins import salted_lookup_join
from nightledger.storage.scratch import materialize, materialize_with_metrics

# Hash space sizing: a multiplier on the number of distinct categories, and the minimum and maximum size in bits.
_ROOM, _FEWEST_BITS, _MOST_BITS = 16, 12, 22
_HASH_BUCKETS_PER_VALUE = 2
_VARIANCE_EPSILON = 1e-12


@dataclass(frozen=True)
class AdditiveModel:
    """An additive regression model. Predicts ``mean`` for every row if ``fitted`` is None."""

    mean: float
    traits: Sequence[str] = ()
    numbers: Sequence[str] = ()
    fitted: LinearRegressionModel | None = None

    def with_estimate(self, df: DataFrame) -> DataFrame:
        """Add the ``estimate`` predicted from the feature columns. Unseen categories and null numerics have no effect.

        Hashing is slow, so it runs once per combination of categorical values. Numeric terms are added per row.
        """
        if self.fitted is None:
            return df.withColumn("estimate", lit(self.mean))
        if not self.traits:
            return self._predicted(df, (), self.numbers)
        group_estimates = materialize(
            self._predicted(df.groupBy(*self.traits).count(), self.traits, ())
        )
        joined = salted_lookup_join(
            df,
            group_estimates.drop("count"),
            self.traits,
            df.columns,
            nulls_match=True,
            counts=group_estimates,
        )
        numeric_terms = (
            slope * zeroifnull(name)
            for name, slope in self._slopes(df.sparkSession).items()
        )
        return joined.select(
            *df.columns, sum(numeric_terms, col("estimate")).alias("estimate")
        )

    def _predicted(
        self,
        df: DataFrame,
        categorical_columns: Sequence[str],
        numeric_columns: Sequence[str],
    ) -> DataFrame:
        encoded = _hash_features(
            df, categorical_columns, numeric_columns, self.fitted.numFeatures
        )
        return self.fitted.transform(encoded).select(*df.columns, "estimate")

    def _slopes(self, spark: SparkSession) -> dict[str, float]:
        """Return the effective coefficient of each numeric feature."""
        unit_row = spark.range(1, numPartitions=1).select(
            *(lit(1.0).alias(name) for name in self.numbers)
        )
        estimates = {
            name: self._predicted(unit_row, (), [name]).first().estimate
            for name in self.numbers
        }
        return {
            name: estimate - self.fitted.intercept
            for name, estimate in estimates.items()
        }


def fit_additive(
    df: DataFrame,
    label: Column | str,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str],
    caution: float,
) -> AdditiveModel | None:
    """Fit a ridge regression of ``label`` on categorical and numeric features. Returns None for empty input.

    ``caution`` is the regularization strength: each effect is shrunk as if that many extra rows had shown no effect.
    Rows with identical features are first aggregated into one weighted row.
    """
    y, weight = col("label"), col("weight")
    training_df, metrics = materialize_with_metrics(
        df.groupBy(*categorical_columns, *numeric_columns).agg(
            avg(label).alias("label"), count("*").alias("weight")
        ),
        weight=F.sum(weight),
        labels=F.sum(weight * y),
        squares=F.sum(weight * y * y),
        weight_squares=F.sum(weight**2),
        values=sum(map(approx_count_distinct, categorical_columns), lit(0)),
    )
    if not metrics["rows"]:
        return None
    mean = metrics["labels"] / metrics["weight"]
    variance = metrics["squares"] / metrics["weight"] - mean**2
    if variance < _VARIANCE_EPSILON:
        return AdditiveModel(mean)

    # Spark divides the penalty by the label's sample standard deviation, and averages the loss over the weights.
    stddev = (
        variance / (1 - metrics["weight_squares"] / metrics["weight"] ** 2)
    ) ** 0.5
    reg_param = _HASH_BUCKETS_PER_VALUE * caution * stddev / metrics["weight"]
    num_features = 1 << min(
        max((_ROOM * metrics["values"]).bit_length(), _FEWEST_BITS), _MOST_BITS
    )
    regression = LinearRegression(
        solver="l-bfgs", regParam=reg_param, standardization=False, tol=1e-8
    )
    fitted = (
        regression.setWeightCol("weight")
        .setPredictionCol("estimate")
        .fit(
            _hash_features(
                training_df, categorical_columns, numeric_columns, num_features
            )
        )
    )
    return AdditiveModel(mean, categorical_columns, numeric_columns, fitted)


def _hash_features(
    df: DataFrame,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str],
    num_features: int,
) -> DataFrame:
    # Encode null as its own category, distinct from any string value.
    values = {
        name: coalesce(concat(lit("="), col(name).cast("string")), lit("?"))
        for name in categorical_columns
    }
    values |= {name: col(name).cast("double") for name in numeric_columns}
    input_columns = {
        f"_{name}_{i}": value
        for name, value in values.items()
        for i in range(_HASH_BUCKETS_PER_VALUE)
    }
    hasher = FeatureHasher(
        numFeatures=num_features, inputCols=list(input_columns), outputCol="features"
    )
    return hasher.transform(df.withColumns(input_columns))
