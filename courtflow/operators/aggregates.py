"""Aggregations used by the reports.

``count_distinct_rows`` is the workhorse: an exact ``COUNT(DISTINCT rowkey)``
per group.  Spark plans it as partial aggregation on (keys, rowkey), a
shuffle on (keys, rowkey), then a partial count and a small shuffle on the
keys alone.  Because the first shuffle is keyed by the row id too, a
community that holds a large share of all rows is spread over many tasks;
only one pre-counted row per (group, task) reaches the final stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.functions.text import decimal_amount
from courtflow.operators.cleaning import day_tag

ID = "rowkey"
COUNT = "countNum"


def count_distinct_rows(df: DataFrame, keys: Sequence[str], id_col: str = ID, alias: str = COUNT) -> DataFrame:
    """One row per group of ``keys`` with the number of distinct non-null ``id_col`` values.

    Rows tagged with the day they are loaded for are counted day by day.
    """
    return df.groupBy(*day_tag(df), *keys).agg(F.count_distinct(id_col).alias(alias))


def approx_count_distinct_rows(
    df: DataFrame, keys: Sequence[str], id_col: str = ID, alias: str = COUNT, lg_k: int = 14
) -> DataFrame:
    """As ``count_distinct_rows`` but with a HyperLogLog sketch of ``2 ** lg_k`` slots.

    A group and task send one sketch, which stays small while it holds few ids,
    instead of one row per distinct id: the choice for histories too large to count exactly.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(id_col, lg_k)).cast("double").alias(alias))


def sum_amounts(df: DataFrame, keys: Sequence[str], amounts: dict[str, str]) -> DataFrame:
    """Sum money text per group as exact decimals, published as double.

    Text that is not a number ('n/a', '免费', '') and NULL are skipped; a group
    with nothing to sum gives NULL.  Exact decimal addition makes the totals
    independent of row order.  Rows tagged with the day they are loaded for
    are summed day by day.
    """
    return df.groupBy(*day_tag(df), *keys).agg(*[
        F.sum(decimal_amount(src)).cast("double").alias(out) for out, src in amounts.items()
    ])
