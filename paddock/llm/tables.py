"""Intermediate tables, checked broadcasts and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import fresh_work_dir

#: A side of a join is broadcast up to this many rows of a few numbers each.
BROADCAST_ROWS = 1_000_000


#: Folders of the intermediate tables written so far, one list for each open ``intermediates``.
_folders: list[list[str]] = []


@contextmanager
def intermediates() -> Iterator[None]:
    """Delete the tables that ``written`` makes inside, except those it is told to keep.

    Kept tables are left to an enclosing ``intermediates``, if there is one.
    """
    _folders.append([])
    try:
        yield
    finally:
        for folder in _folders.pop():
            store, path = fs.FileSystem.from_uri(folder)
            store.delete_dir(path)


def written(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The rows then survive lost executors and are not computed again.
    """
    folder = fresh_work_dir(df.sparkSession, name)
    open_lists = _folders[:-1] if keep else _folders
    if open_lists:
        open_lists[-1].append(folder)
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast if it is small; otherwise Spark joins it by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (a, b) the smallest node it is connected with: (node, component).

    Alternates two steps until nothing changes: every node hands its larger, then its
    smaller neighbours to the smallest node next to it. Each step is one aggregate with
    map-side combining and one join, so a node with very many neighbours is no bottleneck.
    """
    state = written(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    seen = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(
                F.when(F.col("b") == F.col("m"), F.array(F.struct("a", F.col("m").alias("b")))).otherwise(
                    F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
                )
            ).alias("e")
        )
        state = written(small.select("e.a", "e.b").distinct(), "components")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == seen:
            break
        seen = now
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
