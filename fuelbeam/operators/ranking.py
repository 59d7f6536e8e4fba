"""The N most extreme distinct values of a column, and every row that holds one.

"Top N" here counts distinct values and keeps all ties, so it is never a row
limit. The plan is: distinct values (partial + final hash aggregate, only
distinct values cross the shuffle), a per-group dense rank on that small
table, then an equi-join of the rows against the chosen values. Tied rows
never leave their partitions until that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ordered(col: str, largest: bool):
    return F.col(col).desc() if largest else F.col(col).asc()


def ranked_values(
    df: DataFrame,
    col: str,
    n: int = 3,
    largest: bool = True,
    by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Distinct non-null values of ``col`` ranked 1..n within each ``by`` group.

    Returns ``by..., col, rank_col``. Without groups the top-n is a
    ``TakeOrderedAndProject`` over the distinct values (at most n rows reach
    one task); with groups Spark applies a partial per-group limit before the
    window's shuffle.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    by = list(by)
    distinct = df.where(F.col(col).isNotNull()).select(*by, col).distinct()
    if not by:
        top = distinct.orderBy(_ordered(col, largest)).limit(n)
        w = Window.orderBy(_ordered(col, largest))
        return top.withColumn(rank_col, F.row_number().over(w))
    w = Window.partitionBy(*by).orderBy(_ordered(col, largest))
    return distinct.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)


def extreme_values(df: DataFrame, col: str, n: int = 3, largest: bool = True) -> list[float]:
    """The n most extreme distinct values as a Python list (at most n numbers)."""
    rows = ranked_values(df, col, n, largest).orderBy("rank").collect()
    return [r[col] for r in rows]


def extreme_rows(
    df: DataFrame,
    col: str,
    n: int = 3,
    largest: bool = True,
    by: Sequence[str] = (),
    rank_col: str | None = None,
    bounded_groups: bool = True,
) -> DataFrame:
    """Every row of ``df`` whose ``col`` is among the n most extreme distinct values.

    Rows keep their multiplicity. With ``rank_col`` the dense rank is added.
    The value table holds at most n rows per group; when the groups are
    bounded (no groups, fuels, calendar days or months) it is broadcast, else
    the join is left to adaptive execution, which broadcasts it when small.
    """
    by = list(by)
    values = ranked_values(df, col, n, largest, by, rank_col or "_rank")
    if rank_col is None:
        values = values.drop("_rank")
    keys = by + [col]
    renamed = values.select(*[F.col(c).alias(f"_v_{c}") for c in values.columns])
    if bounded_groups:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_v_{k}")) if k in by else F.col(k) == F.col(f"_v_{k}")
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, "inner")
    out = [F.col(c) for c in df.columns]
    if rank_col is not None:
        out.append(F.col(f"_v_{rank_col}").alias(rank_col))
    return joined.select(*out)
