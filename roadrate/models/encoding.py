"""Encode columns as model features, with category levels and scaling fitted on training data only."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrate.functions.numbers import (
    double_array_literal,
    flag,
    or_zero,
    is_non_constant,
)

MAX_ONE_HOT_LEVELS = 16
MAX_CODED_LEVELS = 10
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Feature:
    """A numeric column or a one-hot indicator for a categorical `level`, with its fitted scaling parameters."""

    column: str
    level: str | None = None
    mean: float | None = None
    deviation: float = 1.0

    @property
    def name(self) -> str:
        return self.column if self.level is None else f"{self.column}_{self.level}"

    def raw(self) -> Column:
        return (
            F.col(self.column)
            if self.level is None
            else flag(F.col(self.column) == self.level)
        )


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder. Features are identified by position because levels may contain any character."""

    features: tuple[Feature, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str] = (),
    ) -> "Encoder":
        """Fit standardization for numeric columns and one-hot encoded low-cardinality categorical columns."""
        levels_by_column = collect_low_cardinality_levels(
            train_df, categorical_columns, MAX_ONE_HOT_LEVELS
        )
        features = [
            *map(Feature, numeric_columns),
            *[
                Feature(name, level)
                for name, levels in levels_by_column.items()
                for level in levels
                if level is not None
            ],
        ]
        has_variance = is_non_constant("value") & (F.stddev_pop("value") > 0)
        scaling_stats = (
            train_df.select(
                F.posexplode(_raw_values(features)).alias("position", "value")
            )
            .groupBy("position")
            .agg(
                F.when(has_variance, F.avg("value")).otherwise(F.min("value")),
                F.when(has_variance, F.stddev_pop("value")).otherwise(1.0),
            )
        )
        for position, mean, stddev in scaling_stats.collect():
            features[position] = replace(
                features[position], mean=mean, deviation=stddev
            )
        return cls(tuple(features))

    @classmethod
    def from_json(cls, content: list[dict]) -> "Encoder":
        return cls(tuple(Feature(**feature) for feature in content))

    def to_json(self) -> list[dict]:
        return [asdict(feature) for feature in self.features]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def unused(self, columns: Sequence[str]) -> list[str]:
        """Return the given columns that are not used by any feature."""
        used_columns = {feature.column for feature in self.features}
        return [name for name in columns if name not in used_columns]

    def scaled(self) -> Column:
        """Return the standardized features as an array, preserving nulls."""
        means = double_array_literal(feature.mean for feature in self.features)
        stddevs = double_array_literal(feature.deviation for feature in self.features)
        return F.transform(
            _raw_values(self.features),
            lambda value, index: (value - means[index]) / stddevs[index],
        )

    def filled(self) -> Column:
        """Return the standardized features as an array, imputing missing values with 0 (the training mean)."""
        return F.transform(self.scaled(), or_zero)

    def vector(self) -> Column:
        """Build the Spark ML `features` column, with size metadata so Spark need not infer it from the data.

        Values are rounded to nine decimals so that distributed summation order does not affect predictions.
        """
        metadata = {"ml_attr": {"num_attrs": len(self.features)}}
        rounded = F.transform(
            self.scaled(), lambda value: F.rint(or_zero(value) * 1e9) / 1e9
        )
        return array_to_vector(rounded).alias("features", metadata=metadata)


def vector_length(examples: DataFrame) -> int:
    """Return the number of features in a column created by `Encoder.vector`."""
    return examples.schema["features"].metadata["ml_attr"]["num_attrs"]


def collect_low_cardinality_levels(
    df: DataFrame, categorical_columns: Sequence[str], max_levels: int
) -> dict[str, list[str | None]]:
    """Collect the sorted levels, including null, of each column with at most `max_levels` non-null levels.

    At most `max_levels` + 1 values are collected per column, which is enough to detect high cardinality.
    """
    if not categorical_columns:
        return {}
    row_number = F.row_number().over(
        Window.partitionBy("name").orderBy(F.asc_nulls_last("level"))
    )
    ranked_levels = (
        df.unpivot([], list(categorical_columns), "name", "level")
        .distinct()
        .select(row_number.alias("place"), "name", "level")
    )
    levels = defaultdict(list)
    for _, name, level in sorted(
        ranked_levels.filter(F.col("place") <= max_levels + 1).collect()
    ):
        levels[name].append(level)
    return {
        name: levels[name]
        for name in categorical_columns
        if sum(level is not None for level in levels[name]) <= max_levels
    }


def category_codes(
    df: DataFrame,
    key: str,
    categorical_columns: Sequence[str],
    max_levels: int = MAX_CODED_LEVELS,
) -> DataFrame:
    """Return one row per key and low-cardinality column, with the category and its index in sorted order."""
    feature = F.col("feature")
    category = F.coalesce("category", F.lit(UNKNOWN))
    code_exprs = [
        F.when(
            feature == name,
            F.array_position(
                F.lit(sorted({UNKNOWN if v is None else v for v in levels})), category
            ),
        )
        for name, levels in collect_low_cardinality_levels(
            df, categorical_columns, max_levels
        ).items()
        if levels
    ]
    code = (F.coalesce(*code_exprs, F.lit(0)) - 1).cast("int")
    encoded_df = df.unpivot(
        key, list(categorical_columns), "feature", "category"
    ).select(key, feature, category.alias("category"), code.alias("code"))
    return encoded_df.filter(F.col("code") >= 0)


def rank_features(
    train_df: DataFrame, encoder: Encoder
) -> list[tuple[Feature, float | None]]:
    """Return the features with their ANOVA F-scores against the binary label, highest first."""
    class_stats = (
        train_df.select(
            "label", F.posexplode(encoder.filled()).alias("position", "value")
        )
        .groupBy("position", "label")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.when(is_non_constant("value"), F.var_pop("value")).alias("variance"),
        )
    )
    n = F.sum("n")
    ss_between = F.product("n") / n * (F.max("mean") - F.min("mean")) ** 2
    ss_within = F.sum(F.col("n") * F.col("variance"))
    f_score = F.when(F.count("*") == 2, F.try_divide(ss_between * (n - 2), ss_within))
    scores = dict(class_stats.groupBy("position").agg(f_score).collect())
    scored_features = [
        (feature, scores.get(position))
        for position, feature in enumerate(encoder.features)
    ]
    return sorted(
        scored_features,
        key=lambda pair: (pair[1] is None, -round(pair[1] or 0, 6), pair[0].name),
    )


def select_features(
    train_df: DataFrame, encoder: Encoder, limit: int | None
) -> Encoder:
    """Return an encoder with the top `limit` features by F-score, or all features if `limit` is None."""
    if limit is None:
        return encoder
    return Encoder(
        tuple(feature for feature, _ in rank_features(train_df, encoder)[:limit])
    )


def _raw_values(features: Sequence[Feature]) -> Column:
    return F.array([feature.raw() for feature in features]).cast("array<double>")
