"""One row per key, chosen by an explicit order, as an aggregate.

``min`` over a struct whose leading fields encode the order is an ordinary
aggregate: it is combined map-side before the shuffle, so a key holding a
large share of the rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

# An order term: (column name or expression, ascending, nulls_last).
OrderTerm = tuple


def order_key(df: DataFrame, terms: Sequence[OrderTerm]) -> list[Column]:
    """Struct fields whose ascending order is the requested order.

    Descending terms are negated through their numeric form (dates as day
    numbers, timestamps as microseconds); nulls-last terms get a leading
    null flag.
    """
    fields = []
    for i, term in enumerate(terms):
        term = tuple(term) if isinstance(term, (tuple, list)) else (term,)
        expr = term[0]
        ascending = term[1] if len(term) > 1 else True
        nulls_last = term[2] if len(term) > 2 else True
        c = F.col(expr) if isinstance(expr, str) else expr
        if nulls_last:
            fields.append(c.isNull().alias(f"_n{i}"))
        fields.append((c if ascending else _negate(df, c)).alias(f"_o{i}"))
    return fields


def _negate(df: DataFrame, c: Column) -> Column:
    """Order-reversing transform for dates, timestamps and numbers."""
    dtype = df.select(c).schema.fields[0].dataType
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, NumericType):
        return -c
    raise TypeError(f"cannot order {dtype} descending")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderTerm],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order`` (ties broken by the row itself).

    ``order`` terms are ``(column, ascending=True, nulls_last=True)``.
    Returns ``keys`` followed by ``columns`` (default: every other column).
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    best = F.min(F.struct(*order_key(df, order), F.struct(*columns).alias("_row")))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in columns])
