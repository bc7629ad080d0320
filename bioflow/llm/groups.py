"""Work on groups of rows in bounded parts, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bioflow.llm.scratch import written


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, from batches sorted by the long column ``key``, with the bounds of the groups."""
    held: list[pa.RecordBatch] = []

    def cut(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table[key].to_numpy()
        return table, np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))

    for batch in batches:
        if not batch.num_rows:
            continue
        same = held and batch[key][-1] == held[-1][key][-1]
        held.append(batch)
        if not same:
            table, bounds = cut(held)
            if len(bounds) > 2:
                yield table.slice(0, int(bounds[-2])), bounds[:-1]
                held = table.slice(int(bounds[-2])).to_batches()
    if held:
        yield cut(held)


def tiled(rows: DataFrame, member: Column, parts: Column) -> DataFrame:
    """``rows`` (with a long ``key``) so that any two of a group still meet, but in groups of bounded size.

    A group is split by hash of ``member`` into ``parts`` parts and every two
    parts make a new group, with a ``key`` of its own.
    """
    part = F.pmod(F.xxhash64(member), parts)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1),
                        lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)))
    return rows.withColumn("key", F.explode(F.when(parts > 1, pairs).otherwise(F.array("key"))))


def forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges (root, member) that connect what the symmetric boolean matrix connects."""
    rest = np.arange(len(linked))
    while len(rest):
        root, todo, rest = int(rest[0]), [int(rest[0])], rest[1:]
        while todo and len(rest):
            hit = linked[todo.pop(), rest]
            found = rest[hit].tolist()
            yield from ((root, i) for i in found)
            todo += found
            rest = rest[~hit]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row (id, component) per end, named after the smallest id.

    Alternates between hanging each node's larger neighbours and its smaller
    ones under the smallest, until nothing changes and every component is a
    star.  Only a count and a hash sum reach the driver in each round.
    """
    def smallest(near: DataFrame) -> DataFrame:
        return near.groupBy("a").agg(F.min("b").alias("low"))

    stars = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct())
    before = None
    while True:
        # The sum may wrap: it is only compared.
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                stars.select("b", "b")).distinct()
        before = state
        both = stars.union(stars.select("b", "a"))
        low = smallest(both).withColumn("low", F.least("a", "low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        under = large.join(smallest(large), "a")
        stars = written(under.select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").union(
            under.select("a", "low")).distinct())
