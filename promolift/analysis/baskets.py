"""Basket analysis: line items, order total reconciliation and frequent itemsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import ARMS, DEFAULT_CAMPAIGN, Campaign
from promolift.functions.labels import when_arm
from promolift.functions.money import cents
from promolift.operators.inference import arm_counts, proportion_test
from promolift.operators.itemsets import frequent_itemsets
from promolift.operators.shaping import named, sum_or_zero
from promolift.sources.schemas import ORDERS_SCHEMA


def dish_name(name: Column) -> Column:
    """Trim and lowercase an item name, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def order_items(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per item, with its ``line_total``.

    An order without items yields one row with null item columns. ``items`` may also be a JSON string, as in some
    exports; a string that does not parse as an array of items is treated as having no items.
    """
    if dict(orders.dtypes)["items"] == "string":
        orders = orders.withColumn(
            "items", F.from_json("items", ORDERS_SCHEMA["items"].dataType)
        )
    key_cols = ["order_id", "customer_id", "merchant_id"]
    # Select individual fields so that nested schema pruning skips reading the long item notes.
    fields = ["name", "quantity", "unit_price"]
    item_arrays = orders.select(*key_cols, *(f"items.{field}" for field in fields))
    return item_arrays.select(
        *key_cols, F.posexplode_outer(F.arrays_zip(*fields)).alias("item_index", "item")
    ).selectExpr(
        *key_cols,
        "item_index",
        "item.name AS item_name",
        "item.quantity",
        "item.unit_price",
        "item.quantity * item.unit_price AS line_total",
    )


def menus(orders: DataFrame) -> DataFrame:
    """Aggregate item count, units, sales and latest non-null price per merchant and dish.

    Ties on order time resolve to the highest price.
    """
    fields = ["name", "quantity", "unit_price"]
    item_arrays = orders.select(
        "merchant_id", "order_created_at", *(f"items.{field}" for field in fields)
    )
    dated_price = F.when(
        F.isnotnull("unit_price"), F.struct("order_created_at", "unit_price")
    )
    return (
        item_arrays.select(
            "merchant_id", "order_created_at", F.inline(F.arrays_zip(*fields))
        )
        .withColumn("dish", dish_name(F.col("name")))
        .dropna(subset="dish")
        .groupBy("merchant_id", "dish")
        .agg(
            *named(item_count=F.count("*"), units=sum_or_zero("quantity")),
            *named(
                sales=sum_or_zero(F.expr("quantity * unit_price")),
                last_price=F.max(dated_price)["unit_price"],
            ),
        )
    )


def reconcile_order_totals(orders: DataFrame) -> DataFrame:
    """Reconcile order totals against the sum of their line items, per merchant.

    Counts the totals that match, exceed or fall below that sum, and reports the net and maximum absolute gap.
    An order is ``unverifiable`` if it has no total, no items, or an item with a null quantity or price.
    """
    line_totals = F.zip_with(
        "items.quantity",
        "items.unit_price",
        lambda quantity, price: quantity * cents(price),
    )
    items_total = F.aggregate(
        line_totals, F.lit(0).cast("long"), lambda acc, line_total: acc + line_total
    )
    difference = F.when(
        F.size("items.quantity") > 0, cents(F.col(AMOUNT_COL)) - items_total
    )
    gap = F.col("gap")
    return (
        orders.select("merchant_id", difference.alias("gap"))
        .groupBy("merchant_id")
        .agg(
            *named(order_count=F.count("*"), unverifiable=F.count_if(gap.isNull())),
            *named(
                matching=F.count_if(gap == 0),
                over_items=F.count_if(gap > 0),
                under_items=F.count_if(gap < 0),
            ),
            *named(
                net_gap_cents=sum_or_zero(gap),
                max_gap_cents=F.coalesce(F.max(F.abs(gap)), F.lit(0)),
            ),
        )
    )


def compare_dish_mix(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compare each arm's campaign units and buyers per dish, with a z-test on the proportion who bought it."""
    item_arrays = orders.filter(campaign.during.holds()).selectExpr(
        "customer_id", "items.name", "items.quantity"
    )
    units_per_buyer = (
        profiles.get_member_orders(item_arrays, assignments)
        .select("customer_id", "is_target", F.inline(F.arrays_zip("name", "quantity")))
        .withColumn("dish", dish_name(F.col("name")))
        .groupBy("dish", "customer_id", "is_target")
        .agg(F.sum("quantity").alias("units"))
    )
    unit_aggs = [
        sum_or_zero(when_arm(arm, "units")).alias(f"{arm}_units") for arm in ARMS
    ]
    dish_counts = (
        units_per_buyer.dropna(subset="dish")
        .groupBy("dish")
        .agg(*unit_aggs, *arm_counts("buyers"))
    )
    test_results = proportion_test(
        dish_counts.withColumns(profiles.get_arm_size_columns(assignments)), "buyers"
    )
    return test_results.select(*dish_counts.columns, "z_stat", "p_value")


def find_frequent_itemsets(
    orders: DataFrame,
    max_dishes: int = 4,
    min_baskets: int = 5,
    min_support: float = 0.0002,
) -> DataFrame:
    """Find sets of two to ``max_dishes`` dishes that are frequently ordered together, ignoring quantities.

    ``lift`` is the ratio of observed support to the support expected if the dishes were independent.
    """
    baskets = orders.select(F.transform("items.name", dish_name).alias("dishes"))
    return frequent_itemsets(
        baskets, "dishes", max_dishes, min_baskets, min_support
    ).select(
        *named(bundle=F.array_join("itemset", " + "), dish_count=F.size("itemset")),
        "baskets",
        "support",
        "lift",
    )
