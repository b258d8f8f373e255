"""Window operators: per-group values spread back to every row of the group.

Groups here are small (one race holds a few dozen rows), so a window partitioned
by the group is one shuffle of the rows with no join back. Rows whose group key
is NULL belong to no group; each is given a partition of its own so that a large
share of NULL keys is spread instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_to_absolute(
    df: DataFrame,
    group: str,
    rank: str,
    duration: str,
    order_by: Sequence[str],
    out: str = "absolute",
) -> DataFrame:
    """Absolute time of each row: the winner keeps its own, the others add their gap.

    ``duration`` holds the winner's total time on the winner's row (``rank`` = 1)
    and the gap to the winner on every other row. The group's winner time is the
    duration of its first rank-1 row with a time, first by ``order_by``. ``out`` is
    NULL when the row has no duration, when its group has no winner time, and when
    the group key is NULL; a NULL rank counts as not winning.
    """
    is_winner = (F.col(rank) == 1) & F.col(duration).isNotNull() & F.col(group).isNotNull()
    first = F.min(F.when(is_winner, F.struct(*[F.col(c) for c in order_by], F.col(duration).alias("__d"))))
    spread: Column = F.when(F.col(group).isNull(), F.xxhash64(*[F.col(c) for c in df.columns]))
    w = Window.partitionBy(F.col(group), spread)
    winner = first.over(w).getField("__d")
    total = (
        F.when(F.col(duration).isNull() | winner.isNull(), F.lit(None).cast(df.schema[duration].dataType))
        .when(F.col(rank) == 1, F.col(duration))
        .otherwise(winner + F.col(duration))
    )
    return df.withColumn(out, total)
