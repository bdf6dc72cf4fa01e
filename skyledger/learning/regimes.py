"""Climate clustering and classification based on each location's observed weather."""

import math
import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    expr,
    isnull,
    lit,
    stddev_pop,
    stddev_samp,
    when,
)

from skyledger.functions.numbers import TOLERANCE
from skyledger.quality.rules import null_if_out_of_range
from skyledger.session import materialize

NUM_REGIMES = 6
REGIME_FEATURES = ["temp_mean", "temp_std", "humidity_mean", "wind_mean", "wet_share"]
ZONE_FEATURES = [*REGIME_FEATURES, "pressure_mean", "cloud_mean"]

# Every fifth labelled city is held out to test the classifier.
TEST_SPLIT_MODULUS = 5

# Training stops at convergence. This limit only guards against a fit that never converges.
MAX_ITERATIONS = 10_000

_SEED = 7
_POINTS_PER_TASK = 100_000


def compute_climate_features(hourly_df: DataFrame) -> DataFrame:
    """Compute one row of ``ZONE_FEATURES`` per location, ignoring out-of-range values."""
    return hourly_df.groupBy("location_id").agg(
        avg(null_if_out_of_range("temperature_c")).alias("temp_mean"),
        stddev_samp(null_if_out_of_range("temperature_c")).alias("temp_std"),
        avg(null_if_out_of_range("relative_humidity_pct")).alias("humidity_mean"),
        avg(null_if_out_of_range("wind_speed_kmh")).alias("wind_mean"),
        avg((null_if_out_of_range("precipitation_mm") > 0).cast("double")).alias(
            "wet_share"
        ),
        avg(null_if_out_of_range("surface_pressure_hpa")).alias("pressure_mean"),
        avg(null_if_out_of_range("cloud_cover_pct")).alias("cloud_mean"),
    )


def _with_standardized_features(
    features_df: DataFrame, feature_cols: list[str]
) -> DataFrame:
    """Add ``point``: the features scaled to zero mean and unit variance, or 0 if constant or null.

    Values are rounded so that floating-point summation order can't affect the results.
    """
    means, stddevs = features_df.select(
        array(*map(avg, feature_cols)), array(*map(stddev_pop, feature_cols))
    ).first()
    scaled_cols = [
        (
            F.round((F.col(name) - mean) / stddev, 9)
            if (stddev or 0) > TOLERANCE
            else lit(0.0)
        )
        for name, mean, stddev in zip(feature_cols, means, stddevs, strict=True)
    ]
    return features_df.withColumn(
        "point", array(*(coalesce(col, lit(0.0)) for col in scaled_cols))
    )


def _warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        warnings.warn(
            f"{model_name} did not converge in {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=3,
        )


def cluster_locations(
    hourly_df: DataFrame,
    num_clusters: int = NUM_REGIMES,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign a k-means ``cluster_id`` to each location that has all ``REGIME_FEATURES``."""
    features_df = (
        compute_climate_features(hourly_df)
        .select("location_id", *REGIME_FEATURES)
        .dropna()
    )
    points_df = _with_standardized_features(
        materialize(features_df, "features"), REGIME_FEATURES
    )

    distinct_points = sorted(
        point
        for (point,) in points_df.select("point").distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        centroids = array(*map(lit, distinct_points)).cast("array<array<double>>")
        cluster_id = (array_position(centroids, F.col("point")) - 1).cast("int")
        return points_df.select(*features_df.columns, cluster_id.alias("cluster_id"))

    # Initial centroids are sampled per partition, so the partitioning and row order must depend
    # only on the data.
    vectors_df = (
        points_df.repartition(
            math.ceil(points_df.count() / _POINTS_PER_TASK), "location_id"
        )
        .sortWithinPartitions("location_id")
        .withColumn("features", array_to_vector("point"))
    )
    kmeans = KMeans(
        k=num_clusters, seed=_SEED, maxIter=max_iterations, predictionCol="cluster_id"
    )
    model = kmeans.fit(vectors_df)
    _warn_if_not_converged("k-means", model.summary.numIter, max_iterations)
    return model.transform(vectors_df).select(*features_df.columns, "cluster_id")


def classify_zones(
    hourly_df: DataFrame, cities_df: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Predict every observed city's climate zone by logistic regression over its features.

    The model is trained on the ``train`` split only. ``test`` cities are held out for evaluation,
    and ``unlabelled`` cities get a suggested zone.
    """
    split = (
        when(isnull("climate_zone"), "unlabelled")
        .when(F.col("list_position") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    labels_df = cities_df.select(
        expr("city_id AS location_id"), split.alias("split"), "climate_zone"
    )
    features_df = materialize(
        compute_climate_features(hourly_df).join(labels_df, "location_id"), "features"
    )
    vectors_df = _with_standardized_features(features_df, ZONE_FEATURES).withColumn(
        "features", array_to_vector("point")
    )
    train_df = vectors_df.filter(F.col("split") == "train")

    indexer = StringIndexer(inputCol="climate_zone", outputCol="label").fit(train_df)
    if len(indexer.labels) < 2:
        constant_prediction = lit(next(iter(indexer.labels), None)).cast("string")
        return features_df.select(
            *labels_df.columns, constant_prediction.alias("predicted_zone")
        )
    regression = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=max_iterations
    )
    model = regression.fit(indexer.transform(train_df))
    _warn_if_not_converged(
        "the zone classifier", model.summary.totalIterations, max_iterations
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_zone", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(vectors_df)).select(
        *labels_df.columns, "predicted_zone"
    )
