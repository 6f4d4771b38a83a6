"""Cluster units into performance profiles so that similar units can be managed the same way."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit, stddev_pop

from tallybridge.functions.arithmetic import ratio
from tallybridge.models.linear import COEFFICIENT_PRECISION
from tallybridge.operators.feed import UNIT_KEY, latest_reports
from tallybridge.operators.groups import aggregate
from tallybridge.session import run_concurrently
from tallybridge.sources.store import Store
from tallybridge.sources.tables import read_validated_tables

FEATURES = ("attainment", "volatility", "rate_ratio")

_SEEDS = (1, 2, 3)
_MIN_TASKS = 4
_UNITS_PER_TASK = 500_000


def unit_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profiles: int = 4,
    min_weeks: int = 8,
) -> DataFrame:
    """Cluster units by volume attainment, attainment volatility and actual-to-plan rate ratio.

    Profiles are k-means clusters of the standardised features, numbered from 0 in ascending order
    of attainment. Publishes ``features``, ``units`` and ``profiles`` (cluster sizes and means).
    """
    (weekly,) = read_validated_tables(spark, data_dir, "unit_weekly")
    with Store.for_job(spark, output_dir, "unit_profiles").revise() as revision:
        features = revision.write(
            "features", build_unit_features(latest_reports(weekly), min_weeks)
        )
        units = features.withColumn("profile", _fit_profiles(features, profiles))
        means = {name: avg(name) for name in FEATURES}
        summary = aggregate(units, ["profile"], units="count(*)", **means)
        return revision.write_all({"units": units, "profiles": summary})["units"]


def build_unit_features(latest: DataFrame, min_weeks: int) -> DataFrame:
    """Compute features for each unit with at least ``min_weeks`` active, fully reported weeks."""
    eligible_weeks = latest.filter("active_flag AND plan_volume > 0 AND plan_rate > 0")
    attainment = ratio("actual_volume", "plan_volume")
    units = aggregate(
        eligible_weeks.dropna(subset=["actual_volume", "actual_rate"]),
        UNIT_KEY,
        weeks="count(*)",
        attainment=avg(attainment),
        volatility=stddev_pop(attainment),
        rate_ratio=avg(ratio("actual_rate", "plan_rate")),
    )
    return units.filter(f"weeks >= {min_weeks:d}").drop("weeks")


def _fit_profiles(features: DataFrame, profiles: int) -> Column:
    """Fit k-means and return an expression for the index of each row's nearest centroid."""
    stats_exprs = (f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES)
    unit_count, *feature_stats = features.selectExpr("count(*)", *stats_exprs).first()
    if not unit_count:
        return lit(0)
    z_scores = [
        (
            f"round(({name} - {mean!r}D) / {stddev!r}D, {COEFFICIENT_PRECISION})"
            if stddev > 1e-12
            else "0D"
        )
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    ]
    squared_distances = (
        " + ".join(
            f"pow({z_score} - {coord!r}D, 2)"
            for z_score, coord in zip(z_scores, centroid, strict=True)
        )
        for centroid in _fit_centroids(features, z_scores, unit_count, profiles)
    )
    candidates = ", ".join(
        f"({distance} AS far, {i} AS profile)"
        for i, distance in enumerate(squared_distances)
    )
    return expr(f"array_min(array({candidates})).profile")


def _fit_centroids(
    features: DataFrame, z_scores: list[str], unit_count: int, k: int
) -> list[list[float]]:
    """Run k-means once per seed and return the sorted centroids of the lowest-cost run."""
    # Seeded sampling is only reproducible with the same partitioning and row order, so derive
    # both from the data.
    points = (
        features.repartition(_MIN_TASKS + unit_count // _UNITS_PER_TASK, *UNIT_KEY)
        .sortWithinPartitions(*UNIT_KEY)
        .select(
            array_to_vector(expr(f"array({', '.join(z_scores)})")).alias("features")
        )
        .persist()
    )

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=2e-3).fit(points)
        centroids = sorted(
            centroid.round(COEFFICIENT_PRECISION).tolist()
            for centroid in model.clusterCenters()
        )
        return (
            round(model.summary.trainingCost / unit_count, COEFFICIENT_PRECISION),
            centroids,
        )

    try:
        _, centroids = min(
            run_concurrently(features.sparkSession, fit_kmeans, _SEEDS).values()
        )
    finally:
        points.unpersist()
    return centroids
