"""Row-count audits returned as DataFrames (no driver-side logging actions)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.transforms import Predicate, _as_column


def row_count(df: DataFrame, column: str = "rows") -> DataFrame:
    """One row with the number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(column))


def filter_funnel(df: DataFrame, predicates: Sequence[Predicate]) -> DataFrame:
    """Rows reaching and passing each step of an ordered filter chain.

    One pass over the data: a single global aggregate of ``count_if`` over
    cumulative predicates, then unpivoted with ``inline``.  Step n's rows_in is
    step n-1's rows_out (the input count for step 1).
    """
    cumulative = F.lit(True)
    passed = []
    for predicate in predicates:
        cumulative = cumulative & F.coalesce(_as_column(predicate), F.lit(False))
        passed.append(F.count_if(cumulative).cast("bigint"))
    totals = df.agg(F.count(F.lit(1)).cast("bigint").alias("n0"),
                    *[c.alias(f"n{i + 1}") for i, c in enumerate(passed)])
    steps = [
        F.struct(F.lit(i + 1).alias("step"), F.col(f"n{i}").alias("rows_in"), F.col(f"n{i + 1}").alias("rows_out"))
        for i in range(len(predicates))
    ]
    return totals.select(F.inline(F.array(*steps))).select(
        F.col("step").cast("int"), "rows_in", "rows_out")


def table_census(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per named table; empty tables report zero."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows") for name, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
