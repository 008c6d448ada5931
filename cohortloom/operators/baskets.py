"""Market basket analysis: co-purchase counts, confidence and lift for product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    posexplode,
    row_number,
    sort_array,
)

from cohortloom.operators import sales, skew
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import Tables


def build_baskets(tables: Tables) -> DataFrame:
    """Return a sorted array of distinct catalog ``products`` for each paid order that has any.

    The array size is bounded by the size of the catalog.
    """
    return (
        sales.with_unit_cost(tables.order_items, tables.products)
        .join(sales.filter_paid_orders(tables.orders), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_set("product_id")).alias("products"))
        .select("products")
    )


def get_top_co_purchases(baskets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each product's ``top_n`` co-purchases, with exact counts, confidence and lift.

    Pairs are generated in one direction only and partially aggregated before the shuffle, so each
    task shuffles a pair at most once. Self-pairs give the number of baskets containing a product.
    """
    baskets = materialize(baskets)
    pair_counts = materialize(
        baskets.select("products", posexplode("products").alias("place", "low"))
        .selectExpr(
            "low", "explode(slice(products, place + 1, size(products))) AS high"
        )
        .groupBy("low", "high")
        .agg(count("*").alias("together"))
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("together"), "partner_id"
    )
    top_pairs = materialize(
        pair_counts.filter("low < high")
        .selectExpr(
            "stack(2, low, high, high, low) AS (product_id, partner_id)", "together"
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    item_counts = pair_counts.filter("low = high").drop("high")
    # partner_id is a skewed join key: best sellers are co-purchased with nearly every product.
    enriched = skew.join_lookup(
        top_pairs,
        item_counts.toDF("partner_id", "theirs"),
        ["partner_id"],
        "product_id",
    )
    return enriched.join(
        item_counts.toDF("product_id", "own"), "product_id"
    ).selectExpr(
        "product_id",
        "position",
        "partner_id",
        "together",
        "together / own AS confidence",
        f"CAST(together AS double) * {baskets.count()} / (CAST(own AS double) * theirs) AS lift",
    )
