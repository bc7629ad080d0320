"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_literal(as_of) -> Column:
    """A timestamp literal for ``as_of``; ``None`` means the current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if isinstance(as_of, datetime) and as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return F.lit(as_of).cast("timestamp")


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1,
                   rank_col: str | None = None) -> DataFrame:
    """Top ``n`` rows per key by ``order`` (first column most significant).

    Planned as a window with a ``rank <= n`` filter, which Spark turns into a
    partial top-n before the shuffle, so a hot key ships at most ``n`` rows per
    map partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def side_by_side(*rows: DataFrame) -> DataFrame:
    """Put several one-row aggregates next to each other as one row.

    Each input is a global aggregate of exactly one row with its own columns;
    the rows are stacked with the missing columns NULL and folded back into one
    row, so no join is planned and the result stays a lazy one-row frame.
    """
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r, allowMissingColumns=True)
    cols = [c for r in rows for c in r.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
