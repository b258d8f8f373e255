"""Projection, filtering and cleaning operators (DataFrame -> DataFrame)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.scalars import MISSING_TOKEN, decimal_text, integer_text, naive_timestamp


def project_rename(
    df: DataFrame,
    keep: Iterable[str] | None = None,
    renames: Mapping[str, str] | None = None,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Select ``keep`` (all when None), drop ``drop``, then rename by ``renames``."""
    out = df.select(*keep) if keep is not None else df
    drop = [c for c in drop if c in out.columns]
    if drop:
        out = out.drop(*drop)
    if renames:
        out = out.withColumnsRenamed({k: v for k, v in renames.items() if k in out.columns})
    return out


def filter_equals(df: DataFrame, **members: object) -> DataFrame:
    """Keep rows whose columns equal the given literals; a None value means no filter."""
    for name, value in members.items():
        if value is not None:
            df = df.filter(F.col(name) == F.lit(value))
    return df


def exclude_years(df: DataFrame, col: str, years: Iterable[int]) -> DataFrame:
    """Remove every row whose date or timestamp falls in one of ``years``."""
    years = list(years)
    if not years:
        return df
    return df.filter(~F.year(F.col(col)).isin(years) | F.col(col).isNull())


def exclude_null_member(df: DataFrame, col: str) -> DataFrame:
    """Keep every member except NULL."""
    return df.filter(F.col(col).isNotNull())


def sentinel_to_null(df: DataFrame, token: str = MISSING_TOKEN) -> DataFrame:
    """Whole string cells equal to ``token`` become NULL; NaN doubles become NULL."""
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.nullif(c, F.lit(token))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        exprs.append(c.alias(field.name))
    return df.select(*exprs)


def _typed(c: Column, source: T.DataType, target: str) -> Column:
    """Cast one column; cells that do not convert become NULL."""
    if isinstance(source, T.StringType):
        if target in ("long", "bigint", "int", "integer"):
            return integer_text(c).cast(target)
        if target in ("double", "float"):
            return decimal_text(c).cast(target)
        if target in ("timestamp", "timestamp_ntz"):
            return naive_timestamp(c)
        return c.try_cast(target)
    if target in ("long", "bigint", "int", "integer") and isinstance(source, (T.DoubleType, T.FloatType)):
        # A fractional double does not convert to an integer.
        return F.when(c == F.floor(c), c.try_cast(target))
    return c.try_cast(target)


def cast_columns(df: DataFrame, types: Mapping[str, str], on_error: str = "null") -> DataFrame:
    """Cast columns by a type map; names not in ``df`` are skipped.

    ``on_error='null'`` turns cells that do not convert into NULL, so the output
    schema is fixed. ``on_error='keep'`` leaves a whole column uncast as soon as one
    of its non-null cells fails; this needs one aggregate pass to count failures.
    """
    present = {k: v for k, v in types.items() if k in df.columns}
    if on_error not in ("null", "keep"):
        raise ValueError("on_error must be 'null' or 'keep'")
    fields = {f.name: f.dataType for f in df.schema.fields}
    casts = {k: _typed(F.col(k), fields[k], v) for k, v in present.items()}
    if on_error == "keep" and casts:
        failures = df.agg(
            *[
                F.sum(F.when(F.col(k).isNotNull() & c.isNull(), 1).otherwise(0)).alias(k)
                for k, c in casts.items()
            ]
        ).first()
        casts = {k: c for k, c in casts.items() if (failures[k] or 0) == 0}
    return df.withColumns({k: c for k, c in casts.items()})


def cast_failure_counts(df: DataFrame, types: Mapping[str, str], token: str = MISSING_TOKEN) -> DataFrame:
    """Per column: cells, missing (NULL or ``token``) and failures of the typed cast.

    One aggregate over the table, then an unpivot to one row per checked column.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("cells")]
    for k, v in types.items():
        c = F.col(k)
        missing = c.isNull() | (c == F.lit(token)) if isinstance(fields[k], T.StringType) else c.isNull()
        failed = ~missing & _typed(c, fields[k], v).isNull()
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).alias(f"{k}__missing"))
        aggs.append(F.sum(F.when(failed, 1).otherwise(0)).alias(f"{k}__failures"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{k}', `{k}__missing`, `{k}__failures`" for k in types)
    return wide.selectExpr(
        "cells", f"stack({len(types)}, {stack}) as (column_name, missing, failures)"
    ).select(
        "column_name",
        F.col("cells").cast("long").alias("cells"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    )


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL."""
    return df.na.drop(how="all")


def complete_cases(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows in which any (of the given) columns is NULL."""
    return df.na.drop(how="any", subset=list(cols) if cols is not None else None)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in values.items()})
