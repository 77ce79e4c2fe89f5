"""User-item interactions derived from orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def get_purchased_parts(orders_df: DataFrame, order_lines_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of customer (userid) and purchased part (itemid)."""
    customer_key = col("o_custkey")
    part_key = col("l_partkey")
    return (
        order_lines_df.join(orders_df, col("l_orderkey") == col("o_orderkey"))
        .filter(customer_key.isNotNull() & part_key.isNotNull())
        .select(customer_key, part_key)
        .distinct()
        .select(
            customer_key.cast("string").alias("userid"),
            part_key.cast("string").alias("itemid"),
        )
    )
