"""Remove passages that already occur in a document with a smaller id.

A byte goes if some run of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id.  All runs of a corpus are too many to compare, so
they meet at anchors:

1. Every run holds an anchor: of its short grams, the one with the smallest
   hash.  Equal runs have equal anchors.  Anchors that only one document has
   are dropped.
2. Where a shared anchor occurs, the text around it holds every run that the
   anchor stands for.  Equal surroundings are kept once, with the smallest id.
3. The runs of all surroundings of a bucket of anchors are sorted.  Each stretch
   of equal runs keeps one sample, its smallest document, and all other
   documents lose the run.

Anchors and surroundings travel as compressed arrays.  The text of a passage
that many documents share travels once per batch; of every other occurrence only
the document and the place do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioflow.llm.groups import whole_groups
from bioflow.llm.scratch import unused_name, with_row_ids
from bioflow.llm.words import blocks, mix

LENGTH = 50
GRAM = 16
#: Text bytes whose anchors make one bucket.
BUCKET_BYTES = 8_000_000
#: Anchors of texts that travel together, without and with the text around them.
BARE_ANCHORS, FULL_ANCHORS = 1 << 19, 1 << 17

_BEFORE = LENGTH - GRAM  # bytes of a run that may precede its anchor
_AROUND = _BEFORE + LENGTH
_ROW = _AROUND + 4  # with the bytes of text before and after, and padding to whole 64-bit values
_PART = 1 << 13  # occurrences whose runs are listed at once
_A, _B, _S32 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed values, bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _expand(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).ravel()


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with compressed texts, which halves what a join moves."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = [None if t is None else pack(t.encode("utf-8", "surrogatepass"))
                     for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.binary()))

    fields = [T.StructField("text", T.BinaryType()) if f.name == "text" else f for f in docs.schema]
    return docs.mapInArrow(run, T.StructType(fields))


def _unpacked(texts: pa.Array) -> Iterator[str | None]:
    """The texts one by one: all of a batch may be too large to hold."""
    unpack = zstandard.ZstdDecompressor().decompress
    return (None if t is None else unpack(t).decode("utf-8", "surrogatepass") for t in (scalar.as_py() for scalar in texts))


def _in_lots(found: Iterator[tuple[np.ndarray, ...]], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of equal length, joined until they have ``size`` entries or more."""
    held, count = [], 0
    for arrays in found:
        held.append(arrays)
        count += len(arrays[0])
        if count >= size:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held)))


def _by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """``rows`` with each bucket whole and in order; a task gets two buckets, however many there are."""
    parts = -(-buckets // 2)
    return rows.repartitionById(parts, F.pmod("bucket", F.lit(parts)).cast("int")).sortWithinPartitions("bucket")


def _slide(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        values, have = best(values[:-have], values[have:]), 2 * have
    return best(values[:len(values) - width + have], values[width - have:]) if have < width else values


class Anchors:
    """Anchors of texts: the joined bytes, text starts, and each anchor's text, place and code.

    A code is the anchor's bucket, then 32 bits of its hash.
    """

    def __init__(self, raw: list[bytes], buckets: int):
        data = b"\0".join(raw) + bytes(LENGTH + 16)
        self.data = np.frombuffer(data, dtype=np.uint8)
        self.starts = np.cumsum([0, *(len(t) + 1 for t in raw)])
        at = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
        n = len(data) - 16
        h = at[:n] * _A ^ (at[8:8 + n] + _B) * _B
        h = (h ^ h >> _S32) * _B
        self._order = (h >> _S32).astype(np.uint32)
        edge = np.zeros(_BEFORE, dtype=np.uint32)
        self._least = _slide(np.minimum, self._order, _BEFORE + 1)  # of the run that starts at each byte
        place = np.flatnonzero(self._order == _slide(
            np.maximum, np.concatenate((edge, self._least, edge)), _BEFORE + 1))
        text = np.searchsorted(self.starts, place, "right") - 1
        inside = (text < len(raw)) & (place + GRAM < self.starts[np.minimum(text + 1, len(raw))])
        self.place, self.text = place[inside], text[inside]
        h = mix(h[self.place])
        self.code = ((h >> _S32) % np.uint64(buckets) << _S32 | h & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def reach(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many bytes before and after its place an anchor's own runs cover; 0 and 0 if it has none."""
        place, text = self.place[chosen], self.text[chosen]
        first = place[:, None] + np.arange(-_BEFORE, 1)
        own = self._least[np.clip(first, 0, len(self._least) - 1)] == self._order[place][:, None]
        own &= (first >= self.starts[text][:, None]) & (first + LENGTH < self.starts[text + 1][:, None])
        count = own.sum(axis=1)
        before = np.where(count, _BEFORE - own.argmax(axis=1), 0)
        return before, np.where(count, count - 1 + LENGTH - before, 0)


def _split(key: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Value, start and end of each stretch of a sorted array."""
    bounds = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True]))) if len(key) else np.zeros(1, int)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield int(key[a]), a, b


def _shared_anchors(texts: DataFrame, buckets: int) -> DataFrame:
    """The anchors (doc_id, anchor) that two documents or more have."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, raw in blocks(text.as_py() for text in batch.column(1)):
                found = Anchors(raw, buckets)
                yield found.code, ids[first + found.text]

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, doc in _in_lots(anchors(batches), BARE_ANCHORS):
            spread = int(doc[0]) % buckets
            order = np.lexsort((doc, code))
            code, doc = code[order], doc[order]
            new = np.concatenate(([True], (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])))
            code, doc = code[new], doc[new]
            first = np.concatenate(([True], code[1:] != code[:-1]))
            several = np.concatenate((~first[1:], [False])) | ~first
            # Pairs known to be shared need no meeting; one document of each anchor meets other lots.
            rows = [(-1 - spread, _squeeze(code[several]), _squeeze(doc[several]))]
            code, doc = code[first], doc[first]
            rows += [(b, _squeeze(code[i:j].astype(np.uint32)), _squeeze(doc[i:j]))
                     for b, i, j in _split(code >> 32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "codes", "docs"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "bucket"):
            buckets_here = table["bucket"].to_numpy()
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                codes, docs = (table[c].slice(a, b - a).to_pylist() for c in ("codes", "docs"))
                if buckets_here[a] < 0:
                    for x, y in zip(codes, docs):
                        yield pa.RecordBatch.from_arrays([pa.array(_expand(y, "<i8")), pa.array(_expand(x, "<i8"))],
                                                         ["doc_id", "anchor"])
                    continue
                doc = np.concatenate([_expand(x, "<i8") for x in docs])
                code = np.concatenate([_expand(x, "<u4") for x in codes]).astype(np.int64)
                order = np.argsort(code, kind="stable")
                code, doc = code[order] | int(buckets_here[a]) << 32, doc[order]
                same = code[1:] == code[:-1]
                several = np.concatenate((same, [False])) | np.concatenate(([False], same))
                code, doc = code[several], doc[several]
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(code)], ["doc_id", "anchor"])

    return _by_bucket(texts.mapInArrow(announce, "bucket long, codes binary, docs binary"), buckets).mapInArrow(
        meet, "doc_id long, anchor long")


def _surroundings(marked: DataFrame, buckets: int) -> DataFrame:
    """The text around shared anchors, for ``marked`` (doc_id, text, anchors), in one row per lot and bucket."""
    def surrounded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            ids, shared = batch.column(0).to_numpy(), batch.column(2)
            for first, raw in blocks(_unpacked(batch.column(1)), 1 << 19):
                found = Anchors(raw, buckets)
                own = shared.slice(first, len(raw))
                # An anchor is looked up among those of its own text.
                of = np.repeat(np.arange(len(raw), dtype=np.uint64), own.value_lengths().to_numpy())
                known = mix(own.flatten().to_numpy().astype(np.uint64)) + mix(of)
                hit = np.flatnonzero(np.isin(mix(found.code.astype(np.uint64)) + mix(found.text.astype(np.uint64)), known))
                before, after = found.reach(hit)
                hit, before, after = hit[after > 0], before[after > 0], after[after > 0]
                place, text = found.place[hit], found.text[hit]
                around = np.zeros((len(place), _ROW), dtype=np.uint8)
                column = np.arange(-_BEFORE, LENGTH, dtype=np.int8)
                inside = column >= -before.astype(np.int8)[:, None]
                inside &= column < after.astype(np.int8)[:, None]
                data = np.concatenate((np.zeros(_BEFORE, dtype=np.uint8), found.data))
                around[:, :_AROUND] = np.lib.stride_tricks.sliding_window_view(data, _AROUND)[place]
                around[:, :_AROUND] *= inside
                around[:, _AROUND], around[:, _AROUND + 1] = before, after
                yield found.code[hit], ids[first + text], place - found.starts[text], around

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, doc, place, around in _in_lots(surrounded(batches), FULL_ANCHORS):
            h = np.zeros(len(place), dtype=np.uint64)
            for words in around.view("<u8").T:
                h = mix(h * _A + words)
            order = np.lexsort((h, code))  # like next to like compresses best
            rows = []
            for bucket, a, b in _split((code >> 32)[order]):
                part = order[a:b]
                new = np.concatenate(([True], h[part[1:]] != h[part[:-1]]))
                rows.append((bucket, zstandard.ZstdCompressor(level=3).compress(around[part[new]].tobytes()),
                             _squeeze((np.cumsum(new) - 1).astype(np.uint32)), _squeeze(doc[part]),
                             _squeeze(place[part])))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             ["bucket", "around", "which", "docs", "places"])

    return marked.select("doc_id", "text", "anchors").mapInArrow(
        run, "bucket long, around binary, which binary, docs binary, places binary")


def _merged(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and cuts of the stretches that runs starting at ``start`` cover; a cut is start * 2**32 + length."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + LENGTH)))[:len(doc)]
    last = np.concatenate((new[1:], [True]))[:len(doc)]
    return doc[new], start[new] << 32 | start[last] + LENGTH - start[new]


def repeats(around: np.ndarray, which: np.ndarray, doc: np.ndarray,
            place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stretches (document, cut) whose runs also start in a smaller document, in bounded parts.

    ``around`` has the surroundings, ``which`` the row of each occurrence in it,
    ``doc`` and ``place`` where the anchor occurs.
    """
    order = np.lexsort((place, doc))
    which, doc, place = which[order], doc[order], place[order]
    smallest = np.full(len(around), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, doc)
    before, after = around[:, _AROUND].astype(np.int64), around[:, _AROUND + 1].astype(np.int64)
    at = np.ndarray((around.size - 7,), dtype="<u8", buffer=around, strides=(1,))
    gone = np.zeros(len(which), dtype=np.uint64)  # one bit for each place where a run may start
    for i in range(_BEFORE + 1):
        rows = np.flatnonzero((i >= _BEFORE - before) & (i + GRAM <= after))
        h = np.zeros(len(rows), dtype=np.uint64)
        for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            h = mix(h * _A + at[rows * _ROW + i + offset])
        order = np.argsort(h)
        sorted_h = h[order]
        bounds = np.flatnonzero(np.concatenate(([True], sorted_h[1:] != sorted_h[:-1])))[:len(h)]
        first = np.full(len(around), np.iinfo(np.int64).max)
        if len(rows):
            sample = np.minimum.reduceat(smallest[rows[order]], bounds)
            first[rows[order]] = np.repeat(sample, np.diff(np.append(bounds, len(rows))))
        gone |= (first[which] < doc).astype(np.uint64) << np.uint64(i)
    some = np.flatnonzero(gone)
    for part in np.split(some, range(_PART, len(some), _PART)):
        row, i = np.nonzero(gone[part, None] >> np.arange(_BEFORE + 1, dtype=np.uint64) & np.uint64(1))
        yield _merged(doc[part[row]], place[part[row]] - _BEFORE + i)


def _covered(docs: DataFrame) -> DataFrame:
    """The stretches to remove: doc_id and an array of cuts per document that has any."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    shared = _shared_anchors(texts, buckets).groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "bucket"):
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                columns = [table[c].slice(a, b - a).to_pylist() for c in ("around", "which", "docs", "places")]
                around, which, seen = [], [], 0
                for packed, rows in zip(*columns[:2]):
                    plain = zstandard.ZstdDecompressor().decompress(packed)
                    around.append(np.frombuffer(plain, dtype=np.uint8).reshape(-1, _ROW))
                    which.append(_expand(rows, "<u4").astype(np.int64) + seen)
                    seen += len(around[-1])
                around, which = np.concatenate(around), np.concatenate(which)
                doc, place = (np.concatenate([_expand(x, "<i8") for x in c]) for c in columns[2:])
                for found in repeats(around, which, doc, place):
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["doc_id", "cut"])

    return _by_bucket(_surroundings(_packed(texts).join(shared, "doc_id"), buckets), buckets).mapInArrow(
        run, "doc_id long, cut long").groupBy("doc_id").agg(F.collect_list("cut").alias("cuts"))


def kept_parts(raw: bytes, cuts: list[int] | None) -> tuple[bytes, int]:
    """What is left of a text, and how many separate stretches were removed."""
    left, at, spans = [], -1, 0
    for cut in sorted(cuts or ()):
        start, length = cut >> 32, cut & 0xFFFFFFFF
        if start > at:
            spans += 1
            left.append(raw[max(at, 0):start])
        at = max(at, start + length)
    return b"".join([*left, raw[max(at, 0):]]), spans


def _with_cuts(docs: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """``docs`` with what is to be cut as the last column; ``row_id`` names the column that tells documents apart."""
    id_name, name = unused_name(docs, "cut_id"), unused_name(docs, "cuts")
    cuts = _covered(docs.select(F.col(row_id).alias("doc_id"), "text")).select(F.col("doc_id").alias(id_name), F.col("cuts").alias(name))
    docs = _packed(docs)
    return docs.join(cuts, docs[row_id].cast("long") == cuts[id_name], "left").drop(id_name)


def removal_report(docs: DataFrame) -> DataFrame:
    """What removing repeated passages does to each row of ``docs`` (doc_id integer, text).

    Returns doc_id, n_bytes, n_removed, n_spans (separate stretches removed) and
    kept_sha256 (of the bytes that stay).  A null text is an empty one; texts
    under 50 bytes never change.  A row without id neither loses nor takes
    anything.  Rows that share an id are one document: they take nothing from
    each other, and what one loses at some place goes from all.  An empty table
    gives an empty result; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(_unpacked(batch.column(1)), batch.column(2).to_pylist()):
                raw = (text or "").encode("utf-8", "surrogatepass")
                left, spans = kept_parts(raw, cuts)
                rows.append((len(raw), len(raw) - len(left), spans, hashlib.sha256(left).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = docs.select("doc_id", "text")
    return _with_cuts(docs).select("doc_id", "text", "cuts").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, "
             "kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, by the rules of ``removal_report``.

    Unlike there, every row is a document of its own: rows without id come
    last, and of rows that share an id the later ones lose what they repeat.
    Where a cut splits a character, the rest of it goes too.  Documents of
    which nothing but white space stays are left out, unless they began so.
    """
    names, at = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept_parts(t.encode("utf-8", "surrogatepass"), cuts)[0].decode("utf-8", "ignore") if cuts else t
                     for t, cuts in zip(_unpacked(batch.column(at)), batch.column(batch.num_columns - 1).to_pylist())]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            keep = [cuts is None or bool(t.strip()) for t, cuts in
                    zip(texts, batch.column(batch.num_columns - 1).to_pylist())]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep, pa.bool_()))

    rows, row_id = with_row_ids(docs)
    cut = _with_cuts(rows, row_id)
    return cut.select(*names, cut.columns[-1]).mapInArrow(run, docs.schema)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats documents with smaller ids, and a digest of the rest."""
    return removal_report(spark.read.parquet(f"{folder}/documents.parquet"))
