"""Customer segmentation: k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.schemas import TOTAL_TYPE, Table
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse

CUSTOMER_SEGMENTS = Table(
    "customer_segments",
    {
        "customer_id": "bigint",
        "recency_days": "int",
        "purchase_days": "bigint",
        "revenue": TOTAL_TYPE,
        "segment": "int",
    },
)
SEGMENT_CENTRES = Table(
    "segment_centres",
    {
        "segment": "int",
        "customers": "bigint",
        "recency_days": "double",
        "purchase_days": "double",
        "revenue": "double",
    },
)

# Log-transform each metric so that a few very large accounts do not form their own cluster.
_LOG_MEASURES = {
    name: f"log1p(greatest({name}, 0))"
    for name in ("recency_days", "purchase_days", "revenue")
}


def segment_customers(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a `segment` to `rfm_profiles` using k-means on standardised log metrics, numbered by ascending spend."""
    profiles = materialize(profiles)
    has_variance = profiles.selectExpr(
        *(f"min({expr}) < max({expr})" for expr in _LOG_MEASURES.values())
    ).first()
    if not any(has_variance):
        return profiles.withColumn("segment", F.lit(0))
    features = profiles.withColumn(
        "measures", array_to_vector(F.array(*map(F.expr, _LOG_MEASURES.values())))
    )
    model = Pipeline(
        stages=[
            StandardScaler(withMean=True, inputCol="measures", outputCol="features"),
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01),
        ]
    ).fit(features)
    cluster_spend = [
        (centroid[-1], cluster_id)
        for cluster_id, centroid in enumerate(model.stages[-1].clusterCenters())
    ]
    segment_ids = [sorted(cluster_spend).index(cluster) for cluster in cluster_spend]
    return model.transform(features).select(
        *profiles.columns, F.get(F.lit(segment_ids), "prediction").alias("segment")
    )


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid. The centroid is converted from the log scale to the original units."""
    return segmented.groupBy("segment").agg(
        F.expr("count(*) AS customers"),
        *(
            F.expr(f"expm1(avg({expr})) AS {name}")
            for name, expr in _LOG_MEASURES.items()
        ),
    )


def write_segments(
    warehouse: Warehouse, profiles: DataFrame, num_segments: int = 5
) -> None:
    """Overwrite the `customer_segments` and `segment_centres` tables."""
    warehouse.replace(CUSTOMER_SEGMENTS, segment_customers(profiles, num_segments))
    warehouse.replace(
        SEGMENT_CENTRES, segment_centres(warehouse.read(CUSTOMER_SEGMENTS))
    )
