"""K-means customer segmentation by age and income."""

import logging
import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.functions.dates import age_years
from lakeline.functions.values import usable_income
from lakeline.schema import BIRTH_DATE, INCOME, KEY
from lakeline.session import materialize

log = logging.getLogger(__name__)

Point = tuple[float, float]

MAX_AGE = 110
FEATURE_COLUMNS = ("age_z", "income_z")

# Grid cell width and maximum distance from a centre to its cluster mean, in standard deviations.
CELL_SIZE = 0.02
CENTRE_TOLERANCE = 0.02

# On two standardised features, a good clustering has a mean squared distance of about this value
# divided by k. A higher cost suggests a poor local optimum, so k-means restarts with a new seed.
EXPECTED_DISTORTION = 3.3
MAX_STARTS = 5

# Squared distances up to this value are treated as floating-point error.
_SQUARED_DISTANCE_EPSILON = 1e-24


def segment_customers(
    customers: DataFrame, as_of: date, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return the k-means segment and its centre for each customer with a valid age and income.

    Age and log income are standardised. K-means iterates over a weighted grid whose size does not
    grow with the number of customers. The centres are then checked against the full dataset and
    refined if needed. If no run meets the ``EXPECTED_DISTORTION`` target, the best one is used and
    its distortion is logged as a warning.
    """
    points = _standardise_features(customers, as_of)
    centres = _refine_centres(
        points, _fit_grid_centres(points, num_segments, seed), num_segments
    )
    return points.withColumn("nearest", _nearest_centre(centres)).select(
        KEY,
        *FEATURE_COLUMNS,
        "nearest.segment",
        "nearest.centre_age_z",
        "nearest.centre_income_z"
    )


def _standardise_features(customers: DataFrame, as_of: date) -> DataFrame:
    age = age_years(F.col(BIRTH_DATE), as_of)
    log_income = F.log(usable_income(F.col(INCOME)))
    valid_customers = customers.filter(age.between(0, MAX_AGE) & log_income.isNotNull())
    unscaled = valid_customers.select(
        KEY, age.alias("age_z"), log_income.alias("income_z")
    )
    stats = unscaled.agg(
        *[
            F.struct(F.avg(feature), F.stddev_pop(feature))
            for feature in FEATURE_COLUMNS
        ]
    ).first()
    return unscaled.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        }
    )


def _fit_grid_centres(points: DataFrame, num_segments: int, seed: int) -> list[Point]:
    """Fit k-means on the grid cell means, weighted by each cell's customer count."""
    cells = materialize(
        points.groupBy(
            *[F.floor(F.col(feature) / CELL_SIZE) for feature in FEATURE_COLUMNS]
        )
        .agg(
            F.array(*map(F.avg, FEATURE_COLUMNS)).alias("mean"),
            F.count("*").alias("customers"),
        )
        .select("mean", "customers")
    )
    first_cells = cells.take(num_segments + 1)
    if len(first_cells) <= num_segments:
        return [tuple(cell.mean) for cell in first_cells] or [(0.0, 0.0)]
    cells = cells.withColumn("features", array_to_vector(F.col("mean")))
    # The default k-means|| init favours distant cells of any weight, wasting centres on outliers.
    kmeans = KMeans(
        k=num_segments, initMode="random", weightCol="customers", maxIter=100
    )
    customer_count = cells.agg(F.sum("customers")).first()[0]
    expected_cost = customer_count * EXPECTED_DISTORTION / num_segments
    models = []
    for attempt in range(MAX_STARTS):
        models.append(
            kmeans.setSeed(seed + attempt).setTol(CENTRE_TOLERANCE / 2).fit(cells)
        )
        if models[-1].summary.trainingCost <= expected_cost:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.trainingCost > expected_cost:
        log.warning(
            "the best of %d starts leaves a mean squared distance of %.3f, above %.3f",
            MAX_STARTS,
            best_model.summary.trainingCost / customer_count,
            EXPECTED_DISTORTION / num_segments,
        )
    return sorted(tuple(map(float, centre)) for centre in best_model.clusterCenters())


def _refine_centres(
    points: DataFrame, centres: list[Point], num_segments: int
) -> list[Point]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters with the farthest point."""
    while True:
        distance = F.col("nearest.distance")
        clusters = (
            points.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.segment")
            .agg(
                F.struct(*map(F.avg, FEATURE_COLUMNS)).alias("mean"),
                F.max(
                    F.struct(distance, F.struct(*FEATURE_COLUMNS).alias("point"))
                ).alias("farthest"),
            )
            .collect()
        )
        if not clusters:
            return centres
        clusters.sort()
        means = [tuple(cluster.mean) for cluster in clusters]
        farthest = max(cluster.farthest for cluster in clusters)
        if (
            len(clusters) < num_segments
            and farthest.distance > _SQUARED_DISTANCE_EPSILON
        ):
            centres = [*means, tuple(farthest.point)]
            continue
        assigned_centres = [centres[cluster.segment - 1] for cluster in clusters]
        if max(map(math.dist, assigned_centres, means)) <= CENTRE_TOLERANCE:
            return assigned_centres
        centres = means


def _nearest_centre(centres: list[Point]) -> Column:
    """Return the nearest centre with its 1-based segment id and squared distance."""
    candidates = [
        F.struct(
            ((F.col("age_z") - age) ** 2 + (F.col("income_z") - income) ** 2).alias(
                "distance"
            ),
            F.lit(segment_id).alias("segment"),
            F.lit(age).alias("centre_age_z"),
            F.lit(income).alias("centre_income_z"),
        )
        for segment_id, (age, income) in enumerate(centres, start=1)
    ]
    return F.array_min(F.array(*candidates))
