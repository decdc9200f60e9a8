"""Jobs that read user-supplied files instead of a directory of input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from promolift.analysis import baskets, quality
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.plans.report import campaign_report
from promolift.sources.ingest import ACCEPTED
from promolift.sources.outputs import Outputs
from promolift.sources.own_files import (
    ItemLayout,
    OwnInput,
    load_orders_with_items,
    publish_inputs,
)


def onboard(
    spark: SparkSession,
    inputs: Mapping[str, OwnInput],
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the four core inputs into caller-named tables, write the report from them and profile their columns."""
    outputs = Outputs(spark, output_dir)
    campaign_report(
        spark, publish_inputs(spark, inputs, outputs), campaign, outputs.folder
    )
    return quality.profile_columns(
        {source.table: spark.table(source.table) for source in inputs.values()}
    )


def rebuild_menus(
    spark: SparkSession, path: str, layout: ItemLayout, output_dir: str | None = None
) -> DataFrame:
    """Build and write each merchant's menu from JSON order files with a custom item layout."""
    outputs = Outputs(spark, output_dir)
    load_result = load_orders_with_items(
        spark, path, layout, outputs.table("menu_order_loads")
    )
    return outputs.write("menus", baskets.menus(load_result.rows(ACCEPTED)))
