"""Customer segments, learned by k-means from recency, frequency and money."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from tillhouse.session import run_in_parallel

MEASURES = ("recency_days", "frequency", "monetary")
# K-means can settle in a poor optimum, so it is started from each of these seeds and the tightest result is kept.
SEEDS = (1, 2, 3)
POINTS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 8
# Sums of floats depend in their last bits on the order of adding. Learned values are cut to fewer places.
DECIMAL_PLACES = 9


@dataclass(frozen=True)
class SegmentModel:
    """The mean and deviation that standardise ln(1 + x) of each measure, and the segments' centres."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def coordinates(self) -> list[str]:
        """A customer's point, as SQL. A measure that does not vary is 0."""
        return [
            f"(log1p({measure}) - {mean}D) / {deviation}D" if deviation else "0D"
            for measure, mean, deviation in zip(MEASURES, self.means, self.deviations)
        ]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the ``segment`` with the nearest centre. Segments are numbered by rising spend."""
        distances = [
            " + ".join(
                f"pow({coordinate} - {value}D, 2)"
                for coordinate, value in zip(self.coordinates(), centre)
            )
            for centre in self.centres
        ]
        candidates = [
            f"struct({each} AS distance, {index} AS segment)"
            for index, each in enumerate(distances)
        ]
        return profiles.selectExpr(
            "*", f"array_min(array({', '.join(candidates)})).segment AS segment"
        )


def fit_segments(profiles: DataFrame, segments: int = 5) -> SegmentModel:
    """Fit the scaling and the centres on all customers. ``profiles`` is read twice, so it should be stored.

    K-means samples its start per partition. The points are therefore partitioned and sorted by rules that depend
    on the data alone, which makes the result the same on any cluster and for any order of the input.
    """
    customers, *moments = profiles.selectExpr(
        "count(*)",
        *(
            f"{statistic}(log1p({measure}))"
            for statistic in ("avg", "stddev_pop")
            for measure in MEASURES
        ),
    ).first()
    moments = [round(value or 0.0, DECIMAL_PLACES) for value in moments]
    scaling = SegmentModel(
        moments[: len(MEASURES)],
        moments[len(MEASURES) :],
        centres=[[0.0] * len(MEASURES)],
    )
    if not any(scaling.deviations):
        return scaling

    points = (
        profiles.repartition(
            max(MIN_PARTITIONS, customers // POINTS_PER_PARTITION), "customer_id"
        )
        .sortWithinPartitions("customer_id")
        .select(
            array_to_vector(array(*map(expr, scaling.coordinates()))).alias("features")
        )
    )
    starts = [KMeans(k=segments, seed=seed, maxIter=50, tol=0.01) for seed in SEEDS]
    fits = run_in_parallel(
        profiles.sparkSession, lambda start: start.fit(points), starts
    )
    best = min(
        fits,
        key=lambda fit: round(fit.summary.trainingCost / customers, DECIMAL_PLACES),
    )
    centres = [
        [round(float(value), DECIMAL_PLACES) for value in centre]
        for centre in best.clusterCenters()
    ]
    return SegmentModel(
        scaling.means,
        scaling.deviations,
        sorted(centres, key=lambda centre: centre[::-1]),
    )
