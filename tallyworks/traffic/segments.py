"""K-means segmentation of phones by upload, download and night-time usage."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tallyworks.functions.numbers import wide_sum
from tallyworks.functions.times import HOUR, period_of_day
from tallyworks.session import run_concurrently
from tallyworks.sources.json_files import read_json, write_json

FEATURES = ("log_up", "log_down", "night_share")
NIGHT_END_HOUR = 6


def build_usage_profiles(records: DataFrame) -> DataFrame:
    """Return each phone's log-scaled byte totals and its share of lines before 06:00 UTC."""

    def log_total(col_name: str) -> Column:
        return log1p(greatest(wide_sum(col_name).cast("double"), lit(0.0)))

    is_night = period_of_day(col("millis"), HOUR) < NIGHT_END_HOUR
    return records.groupBy("phone").agg(
        log_total("up").alias("log_up"),
        log_total("down").alias("log_down"),
        avg(is_night.cast("int")).alias("night_share"),
    )


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and each segment's centroid in the scaled feature space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, n_segments: int = 5, n_init: int = 4
    ) -> "SegmentModel":
        """Fit k-means with ``n_init`` seeds and keep the best, as one may hit a local optimum."""
        means, scales = profiles.agg(
            array(*[zeroifnull(avg(name)) for name in FEATURES]),
            array(*[_scale_factor(name) for name in FEATURES]),
        ).first()
        scaled = profiles.select(
            array(*cls(means, scales, [])._scaled()).alias("point")
        )
        distinct_points = [row.point for row in scaled.distinct().take(n_segments + 1)]
        if len(distinct_points) <= n_segments:
            return cls(
                means, scales, sorted(distinct_points) or [[0.0] * len(FEATURES)]
            )

        points = scaled.select(array_to_vector("point").alias("features"))
        fit_tasks = [
            partial(KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01).fit, points)
            for seed in range(n_init)
        ]
        models = run_concurrently(profiles.sparkSession, *fit_tasks)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return cls(
            means,
            scales,
            sorted(centre.tolist() for centre in best_model.clusterCenters()),
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid. Also works for unseen phones."""
        scaled = self._scaled()
        distances = [
            struct(
                sum(
                    (value - coord) ** 2
                    for value, coord in zip(scaled, centre, strict=True)
                ),
                lit(segment_id).alias("segment"),
            )
            for segment_id, centre in enumerate(self.centres)
        ]
        return profiles.withColumn("segment", array_min(array(*distances))["segment"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_json(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by :meth:`save`."""
        return cls(**read_json(spark, path))

    def _scaled(self) -> list[Column]:
        return [
            (col(name) - mean) * scale
            for name, mean, scale in zip(FEATURES, self.means, self.scales, strict=True)
        ]


def _scale_factor(feature: str) -> Column:
    """Return the factor that scales a feature to unit variance, or 0 if it is constant."""
    return when(F.min(feature) < F.max(feature), 1 / stddev_pop(feature)).otherwise(0.0)
