"""Multi-key equi-joins that keep both sides' columns under side prefixes.

Keys compare with plain ``=``: a NULL key never matches.  Outer joins keep both
sides' key columns, so a missing side shows as NULLs.  The reconciliation
split (matched / left only / right only) is written as one inner join plus two
anti joins rather than a full outer join followed by NULL tests: the anti joins
probe a *distinct* key set of the other side, which collapses hot keys in the
map-side partial aggregation, and neither anti join ever materializes pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.transforms import prefix_columns

KeyPairs = Sequence[tuple[str, str]]
JOIN_TYPES = {"inner": "inner", "full": "full", "full_outer": "full", "left": "left",
              "left_outer": "left", "right": "right", "right_outer": "right"}


def _condition(left: DataFrame, right: DataFrame, keys: KeyPairs,
               left_prefix: str, right_prefix: str) -> Column:
    cond = None
    for lk, rk in keys:
        term = left[f"{left_prefix}{lk}"] == right[f"{right_prefix}{rk}"]
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("a join needs at least one key pair")
    return cond


def prefixed_join(left: DataFrame, right: DataFrame, keys: KeyPairs, how: str = "inner",
                  prefixes: tuple[str, str] = ("a_", "b_")) -> DataFrame:
    """Equi-join on AND of key pairs; output is left columns then right columns, prefixed.

    ``how`` is one of inner, full (full_outer), left (left_outer), right (right_outer).
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unsupported join type {how!r}")
    lp, rp = prefixes
    lpre, rpre = prefix_columns(left, lp), prefix_columns(right, rp)
    clash = {c.lower() for c in lpre.columns} & {c.lower() for c in rpre.columns}
    if clash:
        raise ValueError(f"prefixes produce duplicate column names: {sorted(clash)}")
    joined = lpre.join(rpre, _condition(lpre, rpre, keys, lp, rp), JOIN_TYPES[how])
    return joined.select(*lpre.columns, *rpre.columns)


def distinct_keys(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-NULL key tuples (aggregated map-side first, so hot keys collapse early)."""
    names = list(names) if names is not None else list(columns)
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond).select(*[F.col(c).alias(n) for c, n in zip(columns, names)]).distinct()


def anti_join_keys(df: DataFrame, other: DataFrame, keys: KeyPairs) -> DataFrame:
    """Rows of ``df`` with no row of ``other`` agreeing on all key pairs.

    Rows with a NULL key are kept (they cannot match).
    """
    probe = [f"__k{i}" for i in range(len(keys))]
    other_keys = distinct_keys(other, [rk for _, rk in keys], probe)
    cond = None
    for (lk, _), p in zip(keys, probe):
        term = df[lk] == other_keys[p]
        cond = term if cond is None else cond & term
    return df.join(other_keys, cond, "left_anti")


@dataclass
class ReconSplit:
    matched: DataFrame
    left_only: DataFrame
    right_only: DataFrame


def recon_split(left: DataFrame, right: DataFrame, keys: KeyPairs,
                prefixes: tuple[str, str] = ("a_", "b_")) -> ReconSplit:
    """Matched pairs (prefixed columns), unmatched left rows, unmatched right rows.

    Equals a full outer join split by NULL tests on the key columns, except
    that rows with a NULL key are reported as unmatched instead of vanishing.
    """
    matched = prefixed_join(left, right, keys, "inner", prefixes)
    left_only = anti_join_keys(left, right, keys)
    right_only = anti_join_keys(right, left, [(rk, lk) for lk, rk in keys])
    return ReconSplit(matched, left_only, right_only)
