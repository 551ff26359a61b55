"""Completeness of typed rows: dropping incomplete ones and profiling nulls.

A value is missing when it is null or, in a floating-point column, NaN.
Infinite values, zero coordinates, negative amounts and odd text are values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Rows with no null and no NaN in any column, unchanged; repeats stay."""
    return rows.na.drop(how="any")


def null_profile(rows: DataFrame) -> DataFrame:
    """Per column: row count, nulls, NaNs (0 for non-float columns) and the
    number of complete rows of the table.

    One scan and one global aggregate (partial sums per task), then the
    single result row is unpivoted to one row per column.
    """
    fields = rows.schema.fields
    missing = []
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if _is_float(f.dataType):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_x{i}"))
            missing.append(c.isNull() | F.isnan(c))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_x{i}"))
            missing.append(c.isNull())
    incomplete = F.lit(False)
    for m in missing:
        incomplete = incomplete | m
    aggs.append(F.count_if(~incomplete).alias("_complete"))
    totals = rows.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_n{i}").alias("nulls"),
                F.col(f"_x{i}").alias("nans"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return totals.select(
        F.col("_rows").alias("rows"), F.col("_complete").alias("complete_rows"), F.inline(per_column)
    ).select("column_name", "rows", "nulls", "nans", "complete_rows")
