"""Aggregation operators: first-per-key, ids, grouped firsts and monthly sums.

"First" is always defined by an explicit ordering column (the feeds carry their
file position as ``src_order``); nothing relies on a row order Spark does not have.
All of these are hash aggregates with a map-side partial step, so a key that holds
a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.scalars import id_number, month_start


def dedup_first(df: DataFrame, keys: str | Sequence[str], order_by: str) -> DataFrame:
    """Keep the whole first row (lowest ``order_by``) per key; NULL keys form one group.

    Implemented as ``min_by(struct(row), order)``: a partial aggregate, so a hot key
    is reduced on the map side instead of being sorted in one window task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_by)).alias("__first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"__first.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def max_numeric_id(df: DataFrame, col: str) -> DataFrame:
    """One row, ``max_id``: the largest number formed by the first digits of ``col``."""
    return df.agg(F.max(id_number(col)).alias("max_id"))


def group_first(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order_by: str | Column,
    where: Column | None = None,
    alias: str | None = None,
) -> DataFrame:
    """First non-NULL ``value`` per group among rows satisfying ``where``."""
    cond = F.col(value).isNotNull()
    if where is not None:
        cond = cond & where
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    return df.filter(cond).groupBy(*keys).agg(F.min_by(F.col(value), order).alias(alias or value))


def monthly_sum(df: DataFrame, keys: Sequence[str], ts: str, value: str, month_col: str = "month") -> DataFrame:
    """Sum of ``value`` per key and calendar month of ``ts``.

    Rows with a NULL month are dropped; a group whose values are all NULL sums to 0.
    """
    return (
        df.filter(F.col(ts).isNotNull())
        .groupBy(*keys, month_start(ts).alias(month_col))
        .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(value))
    )


def filter_domain(df: DataFrame, col: str) -> DataFrame:
    """The distinct members of a column, NULL included when present."""
    return df.select(col).distinct()


def mint_ids(existing: DataFrame, new: DataFrame, id_col: str, prefix: str, order_by: str) -> DataFrame:
    """Give ``new`` rows ids ``prefix + (max + 1)``, ``prefix + (max + 2)``, ...

    ``max`` is the largest first-digit-run number among ``existing[id_col]``. It is
    a scalar subquery, so the plan stays lazy and no join is needed. ``new`` is a
    short list of hand-supplied members; ordering it by ``order_by`` in one window
    is bounded by that list.
    """
    top = existing.select(F.max(id_number(id_col)).alias("m")).scalar()
    rank = F.row_number().over(_ordered_window(order_by))
    return new.withColumn(id_col, F.concat(F.lit(prefix), (F.coalesce(top, F.lit(0)) + rank).cast("string")))


def _ordered_window(order_by: str):
    from pyspark.sql import Window

    return Window.orderBy(F.col(order_by))


def union_rows(*frames: DataFrame) -> DataFrame:
    """Append by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def count_distinct_approx(df: DataFrame, keys: Iterable[str], col: str, rsd: float = 0.01, alias: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``col`` values per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias))
