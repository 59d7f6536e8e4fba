"""Previous or next row per key, safe for keys that hold a large share of rows.

A window partitioned by the key alone sends every row of a key to one task;
one station sending a tenth of all reports would then dominate the job.
Here the window runs per ``(key, bucket)``, where the bucket (for example
the hour of the report time) grows with the order. The same window pass
flags each bucket's edge row; those few rows, one per bucket, give the first
row of the next non-empty bucket its neighbour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_series(df: DataFrame, extra: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``extra``, which has one row per ``keys``, with the values of all series (such as the fuels) in it.

    Rows of ``df`` that are partitioned on ``keys`` stay where they are, and in their order.
    """
    return df.join(extra.hint("shuffle_hash"), list(keys), "left")


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    bucket: Column | str,
    direction: str = "previous",
    prefix: str | None = None,
    skip_nulls: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for every payload column, taken from the neighbouring row.

    Rows are ordered by ``order`` ascending, nulls first, within each key.
    ``bucket`` must be non-null and never decrease along that order; pass
    the name of an existing column to reuse a partitioning on
    ``(keys, bucket)`` that the input already has. Rows with equal order
    values must agree on the payload. The first (or last) row of a key gets
    nulls.

    With ``skip_nulls``, each payload column comes from the nearest row that
    has a value in it. So the prices of several fuels find their neighbours in
    one sort of the reports, instead of one sorted row per fuel.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    previous = direction == "previous"
    prefix = prefix if prefix is not None else ("prev_" if previous else "next_")
    keys, order, payload = list(keys), list(order), list(payload)
    shift = F.lag if previous else F.lead

    if isinstance(bucket, str):
        base, b = df, bucket
    else:
        base, b = df.withColumn("_bucket", bucket), "_bucket"
    if skip_nulls:
        return _with_nearest_values(base, df.columns, keys, order, payload, b, previous, prefix)
    row = F.struct(*[F.col(c).alias(c) for c in payload])

    within = Window.partitionBy(*keys, b).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    # The edge row of a bucket (its last row, or first for "next") is flagged in the same window pass.
    beyond = F.lead if previous else F.lag
    shifted = base.withColumn("_nb", shift(row).over(within)).withColumn(
        "_edge", beyond(F.lit(1)).over(within).isNull()
    )

    edges = shifted.where(F.col("_edge")).select(*keys, b, row.alias("_row"))
    across = Window.partitionBy(*keys).orderBy(b)
    carry = edges.select(*keys, b, shift(F.col("_row")).over(across).alias("_carry"))

    joined = join_series(shifted, carry, [*keys, b])
    nb = F.coalesce(F.col("_nb"), F.col("_carry"))
    return joined.select(*df.columns, *[nb[c].alias(prefix + c) for c in payload])


def _with_nearest_values(
    df: DataFrame, columns: list[str], keys: list[str], order: list[str], payload: list[str], bucket: str, previous: bool, prefix: str
) -> DataFrame:
    """``with_neighbour`` for payload columns that each skip their own nulls."""
    within = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    across = Window.partitionBy(*keys).orderBy(bucket)
    nearest = "lag(%s) IGNORE NULLS" if previous else "lead(%s) IGNORE NULLS"
    beyond = F.lead if previous else F.lag
    shifted = df.withColumns(
        {f"_nb_{c}": F.expr(nearest % c).over(within) for c in payload} | {"_edge": beyond(F.lit(1)).over(within).isNull()}
    )
    edges = shifted.where("_edge").select(*keys, bucket, *[F.coalesce(c, f"_nb_{c}").alias(c) for c in payload])
    carry = edges.select(*keys, bucket, *[F.expr(nearest % c).over(across).alias(f"_carry_{c}") for c in payload])
    joined = join_series(shifted, carry, [*keys, bucket])
    return joined.select(*columns, *[F.coalesce(f"_nb_{c}", f"_carry_{c}").alias(prefix + c) for c in payload])


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    columns: Sequence[str],
    name: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Number the values of each of ``columns`` from 0 along ``order`` within each key, without the column's nulls.

    The numbers stand in columns named ``name``, ``_`` and the numbered column.
    With ``total``, columns named likewise hold how many values the key has.
    Values are counted bucket by bucket, with ``bucket`` as in
    ``with_neighbour``, so no task holds a whole key.
    """
    within = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*keys, bucket).agg(*[F.count(c).alias(f"_n_{c}") for c in columns])
    starts = counts.select(
        *keys,
        bucket,
        *[F.coalesce(F.sum(f"_n_{c}").over(earlier), F.lit(0)).alias(f"_start_{c}") for c in columns],
        *[F.sum(f"_n_{c}").over(whole).alias(f"{total}_{c}") for c in columns if total],
    )
    joined = join_series(df.withColumns({f"_at_{c}": F.count(c).over(so_far) for c in columns}), starts, [*keys, bucket])
    places = [F.when(F.col(c).isNotNull(), F.col(f"_start_{c}") + F.col(f"_at_{c}") - 1).alias(f"{name}_{c}") for c in columns]
    return joined.select(*df.columns, *places, *[f"{total}_{c}" for c in columns if total])


def in_blocks(df: DataFrame, columns: Sequence[str], position: str, size: int, margin: int) -> DataFrame:
    """Cut each key into blocks of ``size`` values of each column that also hold the ``margin`` values before and after.

    ``position`` is the ``name`` that ``with_position`` got. A row comes once for
    each ``block`` that takes any of its values; the others are null there.
    ``own_`` and the column's name is false for values that only surround a
    block. A window over a block then sees ``margin`` neighbours of each own value.
    """
    places = {c: F.col(f"{position}_{c}") for c in columns}
    # With its margin, a value reaches from the first to the last of these blocks.
    reached = [F.floor(F.greatest(at + by, F.lit(0)) / size) for at in places.values() for by in (-margin, 0, margin)]
    placed = df.withColumn("block", F.explode(F.array_distinct(F.array_compact(F.array(*reached)))))
    begin = F.col("block") * size
    taken = {c: F.when(at.between(begin - margin, begin + size + margin - 1), F.col(c)) for c, at in places.items()}
    own = {f"own_{c}": at.between(begin, begin + size - 1) for c, at in places.items()}
    return placed.withColumns(taken | own).drop(*[f"{position}_{c}" for c in columns])
