"""Cluster vehicles into segments by driving and servicing patterns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.feeds import SERVICE
from feedforge.operators.grouping import summarize
from feedforge.plans.orders import get_odometer_readings
from feedforge.session import resolve_job_folder, materialize
from feedforge.sources.archive import Archive
from feedforge.sources.filesystem import Folder

N_SEGMENTS = 4
# Restart k-means with the next seed if a cluster is empty or the unexplained variance ratio exceeds this.
MAX_UNEXPLAINED_VARIANCE = 0.45
SEEDS = (1, 2, 3, 4, 5)

_FEATURE_EXPRS = ("ln(km_per_day)", "ln(n_readings)")


def compute_vehicle_usage(readings: DataFrame) -> DataFrame:
    """Compute ``km_per_day`` and ``n_readings`` per plate whose last reading is later and higher than its first."""
    reading = "struct(date_ds, odometer)"
    ranges = summarize(
        readings,
        ["imm_norm"],
        oldest=f"min({reading})",
        newest=f"max({reading})",
        n_readings="count(*)",
    )
    valid_ranges = ranges.where(
        "newest.date_ds > oldest.date_ds AND newest.odometer > oldest.odometer"
    )
    rate_expr = (
        "(newest.odometer - oldest.odometer) / datediff(newest.date_ds, oldest.date_ds)"
    )
    return valid_ranges.selectExpr(
        "imm_norm", f"{rate_expr} AS km_per_day", "n_readings"
    )


@dataclass(frozen=True)
class UsageSegmentModel:
    """K-means on standardised log features from ``compute_vehicle_usage``.

    Segments are numbered in ascending order of daily mileage.
    """

    means: Sequence[float]
    spreads: Sequence[float]
    centres: Sequence[Sequence[float]] = ((0.0, 0.0),)

    @classmethod
    def fit(cls, usage: DataFrame) -> UsageSegmentModel:
        valid_usage = usage.where("km_per_day > 0 AND km_per_day < double('Infinity')")
        stats = summarize(
            valid_usage,
            [],
            n="count(*)",
            means=f"array({', '.join(f'coalesce(avg({expr}), 0)' for expr in _FEATURE_EXPRS)})",
            spreads=f"array({', '.join(f'IF(min({expr}) < max({expr}), stddev_pop({expr}), 0)' for expr in _FEATURE_EXPRS)})",
        ).first()
        base_model = cls(stats.means, stats.spreads)
        total_sum_squares = stats.n * sum(stddev > 0 for stddev in base_model.spreads)
        if not total_sum_squares:
            return base_model

        features = valid_usage.select(
            array_to_vector(F.expr(f"array({', '.join(base_model._point())})")).alias(
                "features"
            )
        )
        runs = []
        for seed in SEEDS:
            model = KMeans(k=N_SEGMENTS, seed=seed, maxIter=100, tol=0.01).fit(features)
            n_empty = N_SEGMENTS - sum(size > 0 for size in model.summary.clusterSizes)
            unexplained_ratio = model.summary.trainingCost / total_sum_squares
            runs.append(
                (
                    n_empty,
                    unexplained_ratio,
                    sorted(centre.tolist() for centre in model.clusterCenters()),
                )
            )
            if not n_empty and unexplained_ratio <= MAX_UNEXPLAINED_VARIANCE:
                break
        *_, centres = min(runs)
        return replace(base_model, centres=centres)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UsageSegmentModel:
        return cls(**Folder(spark, path).read_json("segments.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).publish_json("segments.json", asdict(self))

    def predict(self, usage: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest cluster centre."""
        distances = (
            " + ".join(
                f"pow({expr} - double({coordinate}), 2)"
                for expr, coordinate in zip(self._point(), centre)
            )
            for centre in self.centres
        )
        candidates = ", ".join(
            f"struct({distance} AS distance, {i} AS segment)"
            for i, distance in enumerate(distances)
        )
        return usage.selectExpr(
            "*", f"array_min(array({candidates})).segment AS segment"
        )

    def _point(self) -> list[str]:
        return [
            f"({expr} - double({mean})) / double({stddev})" if stddev else "0D"
            for expr, mean, stddev in zip(_FEATURE_EXPRS, self.means, self.spreads)
        ]


def vehicle_usage_segments(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Cluster vehicles into four segments by daily mileage and workshop visit count, for maintenance planning."""
    usage = materialize(
        compute_vehicle_usage(get_odometer_readings(Archive(spark, archive), SERVICE))
    )
    model = UsageSegmentModel.fit(usage)
    model.save(spark, f"{resolve_job_folder(spark, 'usage-segments', output)}/model")
    return model.predict(usage)
