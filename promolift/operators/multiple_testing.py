"""Multiple testing correction for more tests than can be sorted in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.operators.running import least, with_running_aggregates, total


def with_q_values(tests_df: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` across rows where it is not null.

    Selecting the rows with a q-value below x controls the false discovery rate at x.
    """
    flagged_df = tests_df.withColumn(
        "_tested", F.col("p_value").isNotNull().cast("int")
    )
    ranked_df = with_running_aggregates(
        flagged_df, ["p_value"], {"_rank": total("_tested")}, overall=True
    )
    scaled_df = ranked_df.withColumn(
        "_scaled", F.expr("p_value * try_divide(_rank_overall, _rank)")
    )
    return with_running_aggregates(
        scaled_df, [F.desc("_rank")], {"q_value": least("_scaled")}, ["_tested"]
    ).select(*tests_df.columns, "q_value")
