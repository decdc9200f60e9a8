"""Feature scaling, so that distances between rows are meaningful."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.operators.inference import sample_variance
from promolift.sources.storage import materialize_with_metrics


def standardize_features(
    df: DataFrame, features: Mapping[str, Column]
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and add each feature scaled to zero mean and unit variance. Constant features become 0.

    Returns the DataFrame and its row count.
    """
    metric_exprs = {"size": F.count("*")}
    for name in features:
        metric_exprs |= {
            f"{name}_mean": F.avg(name),
            f"{name}_var": sample_variance(F.col(name)),
        }
    numeric_df = df.withColumns(
        {name: feature.cast("double") for name, feature in features.items()}
    )
    materialized_df, metrics = materialize_with_metrics(numeric_df, **metric_exprs)

    def standardize(name: str) -> Column:
        mean = metrics[f"{name}_mean"]
        variance = metrics[f"{name}_var"]
        return (F.col(name) - mean) / math.sqrt(variance) if variance else F.lit(0.0)

    return (
        materialized_df.withColumns({name: standardize(name) for name in features}),
        metrics["size"],
    )
