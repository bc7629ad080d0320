"""Mix sources to target weights by pivotal dependent rounding.

A source that shall give ``target`` of its ``size`` words copies each of its
documents ``target / size`` times on average.  The whole part is certain.  Of
the fractional parts, two documents at a time meet: words move from one to the
other, in a random direction with the right odds, until one of the two is
copied for certain or not at all.  The words expected from the pair do not
change, so a source misses its target by half a document at most.  Long
documents meet first, so that a short one is left.  Pairs meet inside small
groups; what each group leaves undecided meets again in the next, smaller level
of a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bioflow.llm.scratch import unused_name, with_row_ids, written

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents that meet in one group.
GROUP_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Runs of characters other than blank, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Target words per source for ``sizes`` (source, source_size), which has one row per source.

    The sources in order of their names, null last, get ``weights`` in turn and
    share the words of all.  None gets more than ``most`` times its own size;
    the rest is shared by weight among the others until that holds for all.
    That is one common level of words per weight, cut off at each source's
    bound: the level follows from running sums over the sources in the order in
    which they reach their bounds.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    bound = F.col("source_size") * F.lit(float(most))
    before = Window.orderBy("reach", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (sizes.withColumn("weight", turn.cast("double")).withColumn("reach", bound / F.col("weight"))
              .withColumn("full", F.coalesce(F.sum(bound).over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", (F.sum("source_size").over(everything) - F.col("full")) / F.col("open")))
    # The first source that the level does not fill up sets it.
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(everything)["level"]
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least(bound, F.col("level") * F.col("weight")).alias("target"))


def settle(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Let documents meet in turn; all chances but at most one become 0 or 1, and sum(size * chance) stays."""
    out = chance.copy()
    draws = rng.random(len(size))
    held = -1
    for i in range(len(size)):
        if not 0 < out[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = held, i
        up = min((1 - out[a]) * size[a], out[b] * size[b])  # words that can move from b to a
        down = min(out[a] * size[a], (1 - out[b]) * size[b])
        moved = up if draws[i] * (up + down) < down else -down
        full_a = moved > 0 and moved == (1 - out[a]) * size[a] or moved < 0 and -moved == out[a] * size[a]
        out[a], out[b] = out[a] + moved / size[a], out[b] - moved / size[b]
        done, held = (a, b) if full_a else (b, a)
        out[done] = round(out[done])
        if not 1e-12 < out[held] < 1 - 1e-12:
            out[held], held = round(out[held]), -1
    return out


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES, seed: int = 7,
        group_rows: int = GROUP_ROWS) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (of the source), copies
    and taken (words, repeats counted), one row per row of ``docs``.  A null
    text has no words and a null source is a source of its own.  Documents
    without words are taken as often as their source's whole part says.
    Repeated rows are separate documents.  Reruns over the same rows agree.  An
    empty table gives an empty result.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    goal = written(targets(sources.select("source", "source_size"), weights, most).join(
        sources.select(F.col("source").alias("s"), "n"), F.col("s").eqNullSafe(F.col("source"))).drop("s"))
    largest = goal.agg(F.max("n")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    groups = F.ceil(F.col("n") / group_rows)
    rated = (sized.join(goal.withColumnRenamed("source", "s"), F.col("s").eqNullSafe(F.col("source"))).drop("s")
             .withColumn("whole", F.floor(rate + 1e-12).cast("int"))
             .withColumn("chance", F.when(F.col("size") > 0, F.greatest(rate - F.col("whole"), F.lit(0.0)))
                         .otherwise(F.lit(0.0)))
             .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), groups)).drop("n"))

    def meet(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("doc_id", "ascending")])
        rng = np.random.default_rng([seed, *repr([k.as_py() for k in key]).encode()])
        settled = settle(group["size"].to_numpy().astype(float), group["chance"].to_numpy(), rng)
        return group.set_column(group.column_names.index("chance"), "chance", pa.array(settled))

    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    level = written(rated.groupBy("source", "bucket").applyInArrow(meet, rated.schema))
    result = [level.filter(~undecided)]
    width = -(-largest // group_rows)
    while width > 1:  # one undecided document per group goes on to the next level
        rest = level.filter(undecided).withColumn("bucket", F.floor(F.col("bucket") / group_rows))
        level = written(rest.groupBy("source", "bucket").applyInArrow(meet, rated.schema))
        result.append(level.filter(~undecided))
        width = -(-width // group_rows)
    # The last document of a source has none left to meet: it is rounded to the nearer side.
    result.append(level.filter(undecided).withColumn("chance", F.round("chance")))
    settled = result[0]
    for part in result[1:]:
        settled = settled.unionByName(part)
    copies = F.col("whole") + F.col("chance").cast("int")
    return settled.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                          (copies * F.col("size")).alias("taken"))


def take(docs: DataFrame, **options: object) -> DataFrame:
    """The rows of ``docs`` as ``mix`` takes them: each as often as it is copied, the others not at all.

    Every row has its own number of copies, also if its id is missing or repeated.
    """
    rows, row_id = with_row_ids(docs)
    times, id_name = unused_name(rows, "copies"), unused_name(rows, "mixed_id")
    copies = mix(rows.select(F.col(row_id).alias("doc_id"), "text", "source"), **options).filter("copies > 0").select(
        F.col("doc_id").alias(id_name), F.col("copies").alias(times))
    return rows.join(copies, rows[row_id] == copies[id_name]).withColumn(
        times, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with sources weighing 5, 2 and 1 in turn."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
