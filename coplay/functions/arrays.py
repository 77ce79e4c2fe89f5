"""Array expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
)


def take_head_or_tail(values: Column, count: int) -> Column:
    """Return the first ``count`` elements, or the last ``-count`` if negative. Shorter arrays are returned unchanged."""
    if count >= 0:
        return F.slice(values, 1, count)
    return F.slice(values, greatest(size(values) + count + 1, lit(1)), -count)


def collect_in_order(value: Column | str, *order_by: Column | str) -> Column:
    """Aggregate a group's values into an array, sorted ascending by ``order_by``."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(*order_by, value.alias("_value"))))["_value"]


def for_each(variants: Sequence[Mapping[str, Any]]) -> Column:
    """Explode each row into one row per variant, with the variant's values as columns."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))
