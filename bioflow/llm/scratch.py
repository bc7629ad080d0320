"""Intermediate tables in the shared folder, which outlive lost executors and cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bioflow.session import shared_root


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells its rows apart and orders them by doc_id, null last.

    That is doc_id itself, unless ids are missing or repeated.  Then the rows
    are numbered in a further column and written, so that the numbers stay.
    """
    unclear = docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("doc_id is null or n > 1")
    if unclear.isEmpty():
        return docs, "doc_id"
    name = unused_name(docs, "row_id")
    order = [F.col("doc_id").asc_nulls_last(), F.col(name)]
    return written(docs.withColumn(name, F.monotonically_increasing_id()).repartitionByRange(*order)
                   .sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())), name
