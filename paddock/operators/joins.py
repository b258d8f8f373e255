"""Join operators.

Left joins here spread rows with a NULL key over all shuffle partitions: a NULL
key can never match, yet a plain hash join sends every such row to the same
reducer. In the event feed most session entries are practice or qualifying rows
with a NULL race key, so without the spread one task would get most of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__null_spread"


def left_join_spread(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str] | None = None,
) -> DataFrame:
    """Left equi-join with SQL NULL semantics whose NULL-key rows are spread.

    Rows of ``left`` with any NULL key get a salt hashed from the whole row (right
    rows get 0), so the shuffle distributes them evenly and the same row always
    goes to the same partition, also when a task is retried; they still match
    nothing. Every left row is kept and right duplicates fan out. Key columns of
    both sides are kept, so the two sides need distinct column names.
    """
    right_on = list(right_on if right_on is not None else left_on)
    left_on = list(left_on)
    any_null = F.lit(False)
    for k in left_on:
        any_null = any_null | F.col(k).isNull()
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.withColumn(_SALT, F.when(any_null, F.pmod(row_hash, F.lit(1_000_003)) + 1).otherwise(0))
    # pmod(h, 1) is 0 for every right row; it is written as an expression of the row
    # (not a literal, nor x * 0, which the optimizer simplifies) so it stays a
    # shuffle key instead of being folded into a join filter.
    salted_right = right.withColumn(_SALT + "_r", F.pmod(F.xxhash64(*[F.col(k) for k in right_on]), F.lit(1)))
    cond: Column = salted_left[_SALT] == salted_right[_SALT + "_r"]
    for lk, rk in zip(left_on, right_on):
        cond = cond & (salted_left[lk] == salted_right[rk])
    return salted_left.join(salted_right, cond, "left").drop(_SALT, _SALT + "_r")


def lookup_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left equi-join on shared key names; duplicates on the right fan out.

    SQL semantics by default (NULL matches nothing); ``null_safe=True`` makes
    NULL keys match each other, as a pandas merge does.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not null_safe:
        renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
        out = left_join_spread(left, renamed, keys, [f"__r_{k}" for k in keys])
        return out.drop(*[f"__r_{k}" for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    out = left.join(right, cond, "left")
    for k in keys:
        out = out.drop(right[k])
    return out


def name_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left equi-join on differently named keys, keeping both; exact and case-sensitive."""
    return left_join_spread(left, right, [left_on], [right_on])


def composite_join(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join on several keys; columns present on both sides get ``_x`` / ``_y``."""
    clash = (set(left.columns) & set(right.columns))
    lx = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    ry = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    lk = [k + suffixes[0] if k in clash else k for k in left_on]
    rk = [k + suffixes[1] if k in clash else k for k in right_on]
    return left_join_spread(lx, ry, lk, rk)


def first_range_match(
    intervals: DataFrame,
    points: DataFrame,
    start: str,
    end: str,
    point: str,
    value: str,
    order_by: str,
    row_key: str,
    pad_days: int = 1,
    out_prefix: str = "match",
) -> DataFrame:
    """Give every interval row the first point (lowest ``order_by``) inside it.

    ``start``/``end`` are timestamps of ``intervals``; they are padded by
    ``pad_days`` whole days and both ends are inclusive. ``point`` is a date column
    of ``points`` taken as midnight. Adds ``{out_prefix}_start``, ``_end``,
    ``_candidates`` (qualifying points, 0 when an end is NULL) and ``_value``
    (``value`` of the first qualifying point, NULL when none).

    The theta join is rewritten as equi-joins: points are pre-aggregated to one row
    per calendar day (first point and count), which bounds that side by the number
    of distinct days however many points share a date; each interval is expanded to
    the days it covers and joined on the day, then folded back per interval row.
    No nested-loop join, and an interval row is never lost or multiplied.
    """
    rid = row_key
    ws, we = f"{out_prefix}_start", f"{out_prefix}_end"
    iv = intervals.withColumns(
        {
            ws: F.col(start) - F.make_dt_interval(F.lit(pad_days)),
            we: F.col(end) + F.make_dt_interval(F.lit(pad_days)),
        }
    )
    first_day = F.when(F.col(ws) == F.col(ws).cast("date").cast("timestamp_ntz"), F.col(ws).cast("date")).otherwise(
        F.date_add(F.col(ws).cast("date"), 1)
    )
    last_day = F.col(we).cast("date")
    days = iv.select(
        rid,
        F.explode_outer(
            F.when(first_day <= last_day, F.sequence(first_day, last_day, F.expr("interval 1 day")))
        ).alias("__day"),
    )
    per_day = (
        points.filter(F.col(point).isNotNull())
        .groupBy(F.col(point).alias("__day"))
        .agg(
            F.min_by(F.struct(F.col(order_by).alias("o"), F.col(value).alias("v")), F.col(order_by)).alias("__first"),
            F.count(F.lit(1)).alias("__n"),
        )
    )
    # One row per calendar day with a point: bounded by the calendar, not the data.
    per_row = (
        days.join(F.broadcast(per_day), "__day", "left")
        .groupBy(rid)
        .agg(
            F.min_by(F.col("__first.v"), F.col("__first.o")).alias(f"{out_prefix}_value"),
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias(f"{out_prefix}_candidates"),
        )
    )
    return iv.join(per_row, rid, "left")
