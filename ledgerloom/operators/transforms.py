"""Row filters and column layouts: the per-row building blocks of a close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.feeds import ColumnMapping, DateLike, as_date, conform

Predicate = str | Column


def _as_column(predicate: Predicate) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def all_of(predicates: Sequence[Predicate]) -> Column:
    """AND of predicates as one column; NULL counts as false.  Empty means true."""
    cond = F.lit(True)
    for predicate in predicates:
        cond = cond & F.coalesce(_as_column(predicate), F.lit(False))
    return cond


def filter_chain(df: DataFrame, predicates: Sequence[Predicate]) -> DataFrame:
    """Keep rows passing every predicate (SQL text or Column), in list order.

    Predicates are native expressions, so Catalyst merges them into one filter
    and pushes what it can into the scan.  An empty list keeps all rows.
    """
    out = df
    for predicate in predicates:
        out = out.filter(_as_column(predicate))
    return out


def filter_run_date(df: DataFrame, run_date: DateLike, column: str = "txn_date") -> DataFrame:
    """Rows whose date column equals the run date; NULL dates are dropped."""
    return df.filter(F.col(column) == F.lit(as_date(run_date)))


def is_blank(column: str | Column) -> Column:
    """True when a value is NULL or exactly '' (no trimming: ' ' is not blank)."""
    col = F.col(column) if isinstance(column, str) else column
    return col.isNull() | (col == F.lit(""))


def split_blank_key(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(blank, usable) parts of a frame by one key column."""
    blank = is_blank(column)
    return df.filter(blank), df.filter(~blank)


def tag_blank_key(df: DataFrame, column: str, part_column: str = "part") -> DataFrame:
    """Every row with ``part`` = 'blank' or 'usable' for one key column, first."""
    part = F.when(is_blank(column), F.lit("blank")).otherwise(F.lit("usable"))
    return df.select(part.alias(part_column), *df.columns)


def conform_columns(df: DataFrame, mapping: ColumnMapping | list[tuple[str, str]]) -> DataFrame:
    """Rename and order columns from a mapping; see :func:`ledgerloom.sources.feeds.conform`."""
    return conform(df, mapping)


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to ``<prefix><column>``.

    Raises ``ValueError`` when two resulting names would collide (letter case
    ignored, as Spark resolves names).
    """
    names = [f"{prefix}{c}" for c in df.columns]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"prefix {prefix!r} produces duplicate column names")
    return df.toDF(*names)


def unprefix_side(joined: DataFrame, prefix: str, columns: Sequence[str],
                  present_column: str = "card") -> DataFrame:
    """Take one side of a prefixed join back to its own layout.

    Keeps joined rows where that side is present (``<prefix><present_column>``
    not NULL); a row with n partners therefore appears n times.
    """
    return joined.filter(F.col(f"{prefix}{present_column}").isNotNull()).select(
        *[F.col(f"{prefix}{c}").alias(c) for c in columns]
    )


def union_mapped(sources: Sequence[tuple[DataFrame, dict[str, str | None]]],
                 columns: Sequence[str]) -> DataFrame:
    """UNION ALL of several inputs, each through its own column mapping.

    Each mapping sends a destination column to a source column name, or to
    None for a NULL column.  All destination columns must be mapped.  Rows are
    never deduplicated.
    """
    parts = []
    for df, mapping in sources:
        missing = [c for c in columns if c not in mapping]
        if missing:
            raise ValueError(f"mapping lacks destination column(s): {', '.join(missing)}")
        parts.append(df.select(*[
            (F.col(f"`{mapping[c]}`") if mapping[c] is not None else F.lit(None)).alias(c)
            for c in columns
        ]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def tag_stage(df: DataFrame, stage: str, column: str = "stage") -> DataFrame:
    """Add the stage name as a literal column (no UDF; stays in codegen)."""
    return df.withColumn(column, F.lit(stage))


def match_pairs(joined: DataFrame, left_prefix: str = "a_", right_prefix: str = "b_",
                left_id: str = "a_id", right_id: str = "b_id",
                date_column: str = "txn_date") -> DataFrame:
    """Reduce matched joined rows to (date, left id, right id); the date is the right side's.

    Only rows where both sides are present are pairs.  Duplicates are kept.
    """
    both = joined.filter(F.col(f"{left_prefix}id").isNotNull() & F.col(f"{right_prefix}id").isNotNull())
    return both.select(
        F.col(f"{right_prefix}{date_column}").alias(date_column),
        F.col(f"{left_prefix}id").alias(left_id),
        F.col(f"{right_prefix}id").alias(right_id),
    )
