"""Distributed ranking without a single-partition window.

``rank() OVER (ORDER BY v DESC)`` with no PARTITION BY moves every row to one
task. Here rows are first cut into value buckets by approximate quantiles (a
short list of bounds, computed from a checkpointed copy of the input), ranks are
taken within each bucket, and each bucket adds the number of rows in the buckets
above it. The result equals SQL ``RANK`` exactly; the buckets only spread work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import checkpoint_root


def rank_desc(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    alias: str = "rank",
    buckets: int = 64,
    materialize: bool = True,
) -> DataFrame:
    """Add ``alias`` = 1 + number of rows of the same ``by`` group with a greater ``value``.

    Equal values share a rank; rows with a NULL value rank after all others and
    share one rank (1 + the group's non-NULL rows). ``materialize`` checkpoints the
    input first so that the quantile pass and the ranking read the same data once.
    """
    by = list(by)
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    bounds = sorted(set(b for b in df.approxQuantile(value, [i / buckets for i in range(1, buckets)], 0.001)
                        if b is not None))
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(F.col(value) > F.lit(b), 1).otherwise(0)
    tagged = df.withColumn("__bucket", F.when(F.col(value).isNotNull(), bucket))
    sizes = tagged.filter(F.col(value).isNotNull()).groupBy(*by, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # One row per group and bucket: at most ``buckets`` rows per window partition.
    above = Window.partitionBy(*by).orderBy(F.col("__bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = sizes.select(
        *by, "__bucket",
        F.coalesce(F.sum("__n").over(above), F.lit(0)).alias("__offset"),
        F.sum("__n").over(whole).alias("__group_n"),
    )
    group_n = offsets.groupBy(*by).agg(F.max("__group_n").alias("__null_rank_base"))
    # Rows without a value share one rank and take no part in the window: they would meet
    # in one partition, however many they are.
    inner = Window.partitionBy(*by, "__bucket").orderBy(F.col(value).desc())
    valued = _join_null_safe(tagged.filter(F.col(value).isNotNull()), offsets.drop("__group_n"), [*by, "__bucket"])
    valued = valued.withColumn(alias, (F.col("__offset") + F.rank().over(inner)).cast("int")).drop("__offset")
    rest = tagged.filter(F.col(value).isNull())
    if by:
        rest = _join_null_safe(rest, group_n, by)
    else:
        rest = rest.withColumn("__null_rank_base", group_n.select("__null_rank_base").scalar())
    rest = rest.withColumn(alias, (F.coalesce("__null_rank_base", F.lit(0)) + 1).cast("int")).drop("__null_rank_base")
    return valued.unionByName(rest).drop("__bucket")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where NULL group values match each other (they are groups)."""
    renamed = right.withColumnsRenamed({k: f"__j_{k}" for k in keys})
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__j_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"__j_{k}" for k in keys])


def number_rows(df: DataFrame, order_by: Sequence[str], alias: str = "number") -> DataFrame:
    """Add ``alias``: 1, 2, 3, ... in ascending order of ``order_by``, whose values are unique.

    Rows are sorted over range partitions and checkpointed with their place in their partition;
    each partition then adds the number of rows before it.
    """
    checkpoint_root(df.sparkSession)
    placed = df.orderBy(*order_by).withColumn("__place", F.monotonically_increasing_id()).checkpoint(eager=True)
    part, row = F.shiftright("__place", 33), F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per partition of the sort.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = placed.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    return numbered.withColumn(alias, F.col("__offset") + row + 1).drop("__part", "__place", "__offset")


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort on ``cols``, NULL last; a range-partitioned (distributed) sort."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def sort_by_measure(df: DataFrame, dims: Sequence[str], measure: Column, alias: str = "position") -> DataFrame:
    """Members of ``dims`` ordered by an aggregate, descending, with their position.

    The aggregate orders the members without being shown as a report column; it is
    kept as ``__measure`` only to rank by, then dropped. Positions are SQL ``RANK``
    (ties share a position, NULL measures come last).
    """
    agg = df.groupBy(*dims).agg(measure.alias("__measure"))
    ranked = rank_desc(agg, "__measure", alias=alias)
    return ranked.drop("__measure").orderBy(F.col(alias).asc(), *[F.col(d).asc_nulls_last() for d in dims])

