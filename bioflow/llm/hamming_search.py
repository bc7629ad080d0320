"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A vector's code has one bit per component, its sign.  Codes are cut into
segments of 16 bits with one index each.  A search looks up, in every index, the
segments that differ from the query's in 0 bits, then 1, then 2 and so on.  After
radius r all codes within m * (r + 1) - 1 bits have been met, where m is the
number of segments, so the search ends as soon as the kth distance found is
within that bound.  All rows are compared in blocks of rows and queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bioflow.llm.scratch import written

SEGMENT_BITS = 16
#: Rows that one task indexes, and queries that it answers.
BLOCK_ROWS, BLOCK_QUERIES = 200_000, 50_000

_flips: dict[int, np.ndarray] = {}


def _flipped(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    if radius not in _flips:
        _flips[radius] = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)],
                                  dtype=np.uint16)
    return _flips[radius]


def sign_codes(vectors: pa.ListArray) -> list[bytes]:
    """The code of each vector in whole segments; a missing component counts as 0."""
    sizes = vectors.value_lengths().to_numpy()
    bits = np.zeros((len(vectors), -(-int(sizes.max(initial=0)) // SEGMENT_BITS) * SEGMENT_BITS), dtype=bool)
    column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = vectors.flatten().cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)
    bits[np.repeat(np.arange(len(vectors)), sizes), column] = values > 0
    return [code.tobytes() for code in np.packbits(bits, axis=1)]


def _coded(vectors: DataFrame) -> DataFrame:
    """vec_id and code of all ``vectors`` that have both an id and an embedding."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sign_codes(batch.column(1)), pa.binary())],
                                             ["vec_id", "code"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").dropna().mapInArrow(
        run, "vec_id long, code binary")


def _segments(codes: pa.ChunkedArray, size: int) -> np.ndarray:
    """One row of segments per code; codes of fewer than ``size`` bytes end in zeros."""
    return np.frombuffer(b"".join(c.ljust(size, b"\0") for c in codes.to_pylist()), dtype=np.uint16).reshape(
        len(codes), -1)


class MultiIndex:
    """Codes sorted by each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.order = [np.argsort(column, kind="stable").astype(np.int32) for column in codes.T]
        self.start = [np.searchsorted(column[order], np.arange((1 << SEGMENT_BITS) + 1))
                      for column, order in zip(codes.T, self.order)]
        self.met = np.full(len(codes), -1)  # the last search that met each row
        self.searches = 0

    def _new(self, segment: int, wanted: np.ndarray) -> np.ndarray:
        """Rows with one of the ``wanted`` values in a segment that the present search has not met before."""
        low = self.start[segment][wanted]
        count = self.start[segment][wanted.astype(np.int64) + 1] - low
        rows = self.order[segment][np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        rows = rows[self.met[rows] != self.searches]
        self.met[rows] = self.searches
        return rows

    def nearest(self, query: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest codes, ties by id; rows with id ``skip`` do not count."""
        self.searches += 1
        ids, distances = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for radius in range(SEGMENT_BITS + 1):
            rows = np.concatenate([self._new(i, value ^ _flipped(radius)) for i, value in enumerate(query)])
            rows = rows[self.ids[rows] != skip]
            ids = np.concatenate((ids, self.ids[rows]))
            distances = np.concatenate((distances, np.bitwise_count(self.codes[rows] ^ query).sum(axis=1, dtype=np.int64)))
            if len(ids) >= k and np.partition(distances, k - 1)[k - 1] <= len(query) * (radius + 1) - 1:
                break
        best = np.lexsort((ids, distances))[:k]
        return ids[best], distances[best]


def search(queries: DataFrame, rows: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS,
           block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows of ``rows`` nearest to each of ``queries`` (both vec_id bigint, embedding array of numbers).

    Returns vec_id, rank (from 1), neighbour_id and distance (bits).  Equal
    distances rank by id.  A query does not find rows with its own id.  Rows
    whose id or embedding is null take no part; missing components count as 0.
    Repeated rows are found once each, repeated queries are answered once.
    Fewer than ``k`` rows give fewer neighbours, empty tables none.
    """
    rows, queries = written(_coded(rows)), written(_coded(queries.dropDuplicates(["vec_id"])))
    (count, size), (asked_count, asked_size) = (
        df.agg(F.count("*"), F.max(F.octet_length("code"))).first() for df in (rows, queries))
    size = max(size or 0, asked_size or 0, SEGMENT_BITS // 8)
    row_blocks, query_blocks = max(1, -(-count // block_rows)), max(1, -(-asked_count // block_queries))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """``df`` in even blocks, also where many rows share an id, once for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, dtype=np.int64),) * 3]
        if asked.num_rows and held.num_rows:
            index = MultiIndex(_segments(held["code"], size), held["vec_id"].to_numpy())
            for query, code in zip(asked["vec_id"].to_pylist(), _segments(asked["code"], size)):
                near, distance = index.nearest(code, k, query)
                found.append((np.full(len(near), query), near, distance))
        return pa.table(dict(zip(("vec_id", "neighbour_id", "distance"), map(np.concatenate, zip(*found)))))

    by = ["row_block", "query_block"]
    near = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*by).cogroup(
        dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*by)).applyInArrow(
        answer, "vec_id long, neighbour_id long, distance long")
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy("distance", "neighbour_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("vec_id", "rank", "neighbour_id", "distance")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest embeddings, by signs, of every embedding whose id is divisible by 20."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search(rows.filter(F.col("vec_id") % 20 == 0), rows)
