"""Customer segments learned from behaviour, as an alternative to hand-set tiers."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.functions.dates import days_before
from promolift.operators.scaling import standardize_features
from promolift.sources.storage import cached

# The points are partitioned by their number, not by the cluster's size, so a seed means the same anywhere.
POINTS_PER_PARTITION = 25_000
MAX_PARTITIONS = 20_000
# The search ends once no centre moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def cluster_customers(
    orders: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the customers by k-means on their log order count, log ticket and recency before the campaign.

    Only orders with a positive amount count. The clusters are numbered from 0 by rising order count.
    """
    buyers = profiles.aggregate_order_totals(
        orders.filter(F.col(AMOUNT_COL) > 0), earlier=campaign.before
    ).select(
        "customer_id",
        F.col("earlier_orders").alias("order_count"),
        F.col("earlier_ticket").alias("avg_ticket"),
        days_before(campaign.start, "earlier_last_at").alias("recency_days"),
    )
    traits = {
        "frequency": F.log("order_count"),
        "ticket": F.log("avg_ticket"),
        "recency": F.col("recency_days"),
    }
    points, size = standardize_features(buyers, traits)
    centres = (
        _fit_centroids(points, list(traits), size, clusters, seed)
        if size
        else [[0.0] * len(traits)]
    )
    return points.select(
        *buyers.columns,
        _nearest_centroid_index(list(traits), centres).alias("cluster_id"),
    )


def _fit_centroids(
    points: DataFrame, traits: list[str], size: int, clusters: int, seed: int
) -> list[list[float]]:
    partitions = min(math.ceil(size / POINTS_PER_PARTITION), MAX_PARTITIONS)
    ordered = points.repartition(partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    with cached(
        ordered.select(array_to_vector(F.array(*traits)).alias("features"))
    ) as vectors:
        # The default solver fails when there are fewer distinct points than clusters.
        model = KMeans(
            k=clusters, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE, solver="row"
        ).fit(vectors)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def _nearest_centroid_index(traits: list[str], centres: list[list[float]]) -> Column:
    """The index of the centre nearest to a row."""
    distances = F.array(
        *(
            sum(F.pow(F.col(trait) - value, 2) for trait, value in zip(traits, centre))
            for centre in centres
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
