"""K-means clustering of customers on recency, frequency and spend."""

from __future__ import annotations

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
)

from tillhouse.functions.amounts import zero_if_null
from tillhouse.operators.frames import materialize, create_small_df
from tillhouse.reports.segmentation import customer_measures
from tillhouse.sources.store import Snapshot
from tillhouse.warehouse.star import open_derived_load

SCALING_TABLE = "cluster_scaling"
CENTROIDS_TABLE = "cluster_centres"
# k-means stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def cluster_customers(
    spark: SparkSession,
    warehouse_dir: str,
    model_dir: str | None = None,
    clusters: int = 5,
) -> DataFrame:
    """Fit and save the scaling and centroids, then assign each purchasing customer a cluster."""
    load, warehouse = open_derived_load(
        spark, warehouse_dir, model_dir, f"{clusters}-clusters"
    )
    customers = materialize(customer_measures(warehouse))
    scaling = load.write(SCALING_TABLE, lambda: _fit_scaling(customers))
    load.write(
        CENTROIDS_TABLE,
        lambda: _fit_centroids(customers, _standardise_features(scaling), clusters),
    )
    load.commit()
    return customers.withColumn("cluster_id", nearest_cluster(load))


def nearest_cluster(model: Snapshot) -> Column:
    """Return the nearest saved centroid's ID, for rows with recency, order count and total sales."""
    features = _standardise_features(model.read(SCALING_TABLE))

    def squared_distance(centroid: list[float]) -> Column:
        return sum((x - c) * (x - c) for x, c in zip(features, centroid, strict=True))

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in model.read(CENTROIDS_TABLE).collect()
    ]
    return array_min(array(*candidates))["cluster_id"]


def _feature_columns() -> dict[str, Column]:
    """Return the features, log-transforming frequency and spend so outliers do not dominate."""
    return {
        "recency": col("recency_days").cast("double"),
        "frequency": log1p("order_count"),
        "spend": log1p(greatest("total_sales", lit(0))),
    }


def _fit_scaling(customers: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation (null for a constant feature)."""
    moments = {
        name: struct(
            avg(feature).alias("mean"),
            when(F.min(feature) < F.max(feature), stddev_pop(feature)).alias(
                "deviation"
            ),
        ).alias(name)
        for name, feature in _feature_columns().items()
    }
    scaling = customers.agg(*moments.values()).unpivot(
        [], list(moments), "coordinate", "moments"
    )
    return scaling.select("coordinate", "moments.*")


def _standardise_features(scaling: DataFrame) -> list[Column]:
    moments = {row.coordinate: row for row in scaling.collect()}
    return [
        zero_if_null((feature - moments[name].mean) / moments[name].deviation)
        for name, feature in _feature_columns().items()
    ]


def _fit_centroids(
    customers: DataFrame, features: list[Column], clusters: int
) -> DataFrame:
    centroids = [[0.0] * len(features)]
    if not customers.isEmpty():
        train_df = customers.select(array_to_vector(array(*features)).alias("features"))
        model = KMeans(k=clusters, seed=1, maxIter=100, tol=CONVERGENCE_TOLERANCE).fit(
            train_df
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return create_small_df(
        customers.sparkSession,
        list(enumerate(centroids)),
        "cluster_id int, centre array<double>",
    )
