"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed three-byte grams, normalised to length one.
The labelled texts of each language are clustered, so that one language may
have several kinds of text, and a text gets the language of the centroid with
the greatest cosine.  One that is farther from it than nearly all of the texts
that made the centroid is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bioflow.llm.words import PUNCTUATION, blocks

#: The model is fitted on at most this many labelled texts of each language.
SAMPLE_PER_LANGUAGE = 400
CENTROIDS_PER_LANGUAGE = 4
GRAM_BITS = 12
UNKNOWN = "und"

_GRAMS = 1 << GRAM_BITS
_DIGITS = np.zeros(256, dtype=bool)
_DIGITS[48:58] = True


def gram_counts(raw: Sequence[bytes]) -> np.ndarray:
    """Counts of hashed byte trigrams, one row per text; digits and punctuation count as one blank."""
    data = np.frombuffer(b"  " + b"  ".join(raw) + b"  ", dtype=np.uint8)
    code = np.where(PUNCTUATION[data] | _DIGITS[data], 32, data).astype(np.uint32)
    gram = code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:]
    column = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    starts = np.cumsum([0, *(len(t) + 2 for t in raw)])
    row = np.repeat(np.arange(len(raw)), np.diff(starts))
    inside = code[1:-1] != 32
    cell = row[inside] * _GRAMS + column[:len(row)][inside]
    return np.bincount(cell, minlength=len(raw) * _GRAMS).reshape(len(raw), _GRAMS)


def lowered(texts: Sequence[str | None], size: int = 1 << 20, rows: int = 512) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased texts in blocks, few enough that their counts stay small."""
    for first, raw in blocks([(t or "").lower() for t in texts], size):
        for i in range(0, len(raw), rows):
            yield first + i, raw[i:i + rows]


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has unit rows, ``languages`` the language and ``least`` the least usual cosine of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts, dtype=np.float32) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine and whether the text is unusually far from every centroid."""
        languages, scores, far = [], [], []
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        for first, raw in lowered(texts):
            cosine = self.vectors(gram_counts(raw)) @ self.centroids.T
            best = cosine.argmax(axis=1)
            for i, (at, row) in enumerate(zip(best.tolist(), cosine)):
                known = any(map(str.isalpha, texts[first + i] or ""))
                languages.append(self.languages[at] if known else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(row[at]))) if known else 0.0)
                far.append(not known or bool(row[at] < self.least[at]))
        return languages, scores, far


def _clusters(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from well-spread first rows: unit centroids and the cluster of each row."""
    chosen = [0]
    while len(chosen) < min(k, len(x)):
        chosen.append(int((x @ x[chosen].T).max(axis=1).argmin()))
    centroids = x[chosen]
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(axis=1)
        sums = np.array([x[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c]
                         for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids, (x @ centroids.T).argmax(axis=1)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
        k: int = CENTROIDS_PER_LANGUAGE) -> LanguageModel:
    """A model from ``labelled`` (doc_id, text, lang); rows without a text or language are left out.

    With none left, the model knows no language.  Of each language the ``per_language`` texts with the smallest hashes of
    their ids are used, and only their gram counts reach the driver.
    """
    usable = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    hashed = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # One row per language.  Hashes are even, so of a language with n texts those below this share of the range hold enough, and few more.
    share = F.least(F.lit(1.0), (2 * per_language + 100) / F.col("n"))
    limits = hashed.groupBy("lang").agg(F.count("*").alias("n")).select("lang", (share * 2.0 ** 64 - 2.0 ** 63).alias("limit"))
    chosen = hashed.join(F.broadcast(limits), "lang").filter("hash <= limit").withColumn("at", F.row_number().over(order)).filter(
        F.col("at") <= per_language).select("doc_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw in lowered(batch.column(2).to_pylist()):
                counts = gram_counts(raw)
                grams = [np.flatnonzero(c) for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(raw)), batch.column(1).slice(first, len(raw)),
                     pa.array(grams, pa.list_(pa.int64())),
                     pa.array([c[g] for c, g in zip(counts, grams)], pa.list_(pa.int64()))],
                    ["doc_id", "lang", "grams", "counts"])

    id_type = labelled.schema["doc_id"].dataType.simpleString()
    # At most per_language ids of each language: small whatever the table's size.
    rows = usable.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", "text").mapInArrow(
        count, f"doc_id {id_type}, lang string, grams array<long>, counts array<long>").collect()
    if not rows:
        return LanguageModel(np.ones(_GRAMS, dtype=np.float32), np.zeros((0, _GRAMS), dtype=np.float32), [], np.empty(0))
    rows.sort(key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"]))
    counts = np.zeros((len(rows), _GRAMS), dtype=np.float32)
    for i, row in enumerate(rows):
        counts[i, row["grams"]] = row["counts"]
    idf = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    x = LanguageModel(idf, counts, [], counts).vectors(counts)
    centroids, languages, least = [], [], []
    of = np.array([r["lang"] for r in rows])
    for lang in sorted(set(of)):
        own = x[of == lang]
        found, nearest = _clusters(own, k)
        for c, centroid in enumerate(found):
            cosine = own[nearest == c] @ centroid
            centroids.append(centroid)
            languages.append(str(lang))
            least.append(float(np.quantile(cosine, 0.01)) if len(cosine) else 1.0)
    return LanguageModel(idf, np.array(centroids, dtype=np.float32), languages, np.array(least))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every row of ``docs`` (doc_id, text): doc_id, lang_pred, score (cosine, 0 to 1) and rejected.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.  Of equally near centroids the
    first language by name wins.  Rows are judged one by one and whole, so very
    long texts, null ids, repeated rows, other columns and empty tables need no
    care.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, far = model.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(far, pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths of them that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs, fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
