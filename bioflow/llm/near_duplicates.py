"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Documents with equal shingle sets are one class; its smallest id stands for it.
2. Bands of compressed registers bring similar classes together.  Where the
   collision-corrected estimate allows a link, two classes join one family.
3. Every two members of a family are compared on their full sets.  The links
   make the components.

No step writes more rows than documents and bands: groups give back trees that
connect their members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioflow.llm import sketch
from bioflow.llm.groups import components, forest, tiled, whole_groups
from bioflow.llm.scratch import with_row_ids, written
from bioflow.llm.words import blocks

#: A pair at the threshold of 80 % misses all 42 bands of 6 registers about three times in a million.
BAND_ROWS, BANDS = 6, 42
PERCENT = 80
#: An estimate this many standard errors below the threshold, and at least so far, rules a link out.
ERRORS, MARGIN = 5, 0.13
#: Members and shingles of a group that one task compares at a time.
TILE_MEMBERS, TILE_SHINGLES = 2_000, 4_000_000


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, registers = [], [], []
            for _, raw in blocks(batch.column(1).to_pylist()):
                for shingles in sketch.shingle_sets(raw, n):
                    sizes.append(len(shingles))
                    digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                    registers.append(sketch.registers(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "digest", "registers"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_shingles long, digest binary, registers binary")


def may_link(a: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the ``others`` registers may belong to sets as similar to that of ``a`` as ``percent``."""
    least = percent / 100 - np.maximum(MARGIN, ERRORS * sketch.standard_error(size, sizes, percent / 100))
    return ((sketch.similarity(a, others, size, sizes) >= least)
            & (100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes)))


def _families(classes: DataFrame, percent: int) -> DataFrame:
    """Edges between classes that share a band and may be as similar as ``percent``."""
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 1 + BAND_ROWS * i, BAND_ROWS))
                     for i in range(BANDS)])
    banded = classes.select("doc_id", F.explode(keys).alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    meeting = banded.join(shared, "key").join(classes.select("doc_id", "n_shingles", "registers"), "doc_id")
    parts = F.ceil(F.col("members") / TILE_MEMBERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "key"):
            ids, sizes = table["doc_id"].to_pylist(), table["n_shingles"].to_numpy()
            registers = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype=np.uint8).reshape(-1, sketch.BUCKETS)
            edges = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                rest = np.arange(start, end)
                while len(rest) > 1:
                    root, todo, rest = int(rest[0]), [int(rest[0])], rest[1:]
                    while todo and len(rest):
                        i = todo.pop()
                        alike = may_link(registers[i], registers[rest], sizes[i], sizes[rest], percent)
                        found = rest[alike].tolist()
                        edges += [(ids[root], ids[j]) for j in found]
                        todo += found
                        rest = rest[~alike]
            if edges:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side, table.schema.field("doc_id").type) for side in zip(*edges)], ["a", "b"])

    id_type = classes.schema["doc_id"].dataType.simpleString()
    return tiled(meeting, F.col("doc_id"), parts).select("key", "doc_id", "n_shingles", "registers").repartition(
        "key").sortWithinPartitions("key").mapInArrow(run, f"a {id_type}, b {id_type}").distinct()


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    rank = np.cumsum(common) - 1
    inside = common[column]
    of, column = of[inside], rank[column[inside]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = min(max(1, 4_000_000 // len(sets)), int(common.sum()) or 1)
    for low in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[of[a:b], column[a:b] - low] = 1
        total += has @ has.T
    return total


def _links(docs: DataFrame, families: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges between family members whose full sets are as similar as ``percent``."""
    members = families.withColumnRenamed("id", "doc_id").join(classes.select("doc_id", "n_shingles"), "doc_id")
    size = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / TILE_MEMBERS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).alias("parts"))
    placed = tiled(members.join(size, "component").withColumn("key", F.xxhash64("component")),
                   F.col("doc_id"), F.col("parts")).select("doc_id", "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "key"):
            ids, texts, edges = table["doc_id"].to_pylist(), table["text"], []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                sets = [s for _, raw in blocks(texts.slice(start, end - start).to_pylist())
                        for s in sketch.shingle_sets(raw, n)]
                common, sizes = _shared(sets), np.array([len(s) for s in sets])
                linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
                edges += [(ids[start + i], ids[start + j]) for i, j in forest(linked)]
            if edges:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side, table.schema.field("doc_id").type) for side in zip(*edges)], ["a", "b"])

    id_type = classes.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(placed, "doc_id").repartition("key").sortWithinPartitions(
        "key").mapInArrow(run, f"a {id_type}, b {id_type}").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = PERCENT) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    ``docs`` has doc_id and text.  A document's set holds the distinct runs of
    ``shingle_words`` words, split at white space and with A-Z lower-cased; one
    with fewer words has a single run, and one without words or text has an
    empty set and no links.

    Returns doc_id, n_shingles, component_id (smallest id reachable over links,
    its own included) and kept (its id names the component), one row per row of
    ``docs``.  Repeated rows are linked; all rows of the kept id are kept.  A
    row without id is kept, has no component and links nothing.  An empty table
    gives an empty result; other columns are ignored.
    """
    found = written(_sketches(docs, shingle_words))
    classes = written(found.filter("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")))
    families = components(_families(classes, percent))
    linked = components(_links(docs, families, classes, shingle_words, percent))
    named = classes.select("digest", "doc_id").join(linked, F.col("doc_id") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, **options: object) -> DataFrame:
    """One row of ``docs`` for each component that ``near_duplicates`` finds: that with the smallest doc_id.

    Every row counts as a document of its own, also if its id is missing
    (these come last) or repeated.
    """
    rows, row_id = with_row_ids(docs)
    kept = near_duplicates(rows.select(F.col(row_id).alias("doc_id"), "text"), **options).filter("kept").select(
        F.col("doc_id").alias("kept_id"))
    return rows.join(kept, rows[row_id] == kept["kept_id"], "left_semi").select(*docs.columns)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole documents table, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)
