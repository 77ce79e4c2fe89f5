"""Cleaning of externally supplied similarity matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coplay.functions.numbers import is_finite


def clean_links(matrix: DataFrame) -> DataFrame:
    """Drop self-links and keep the maximum finite similarity per (itemid1, itemid2). Reverse links aren't added."""
    return (
        matrix.filter((col("itemid1") != col("itemid2")) & is_finite("similarity"))
        .groupBy("itemid1", "itemid2")
        .agg(F.max("similarity").alias("similarity"))
    )
