"""Text quality rules in a short-circuit cascade.

Every rule says whether a text is bad.  How long each takes and how many texts
it rejects is measured on a sample; the rules then run in the order of
rejections per second, and a text's first rejection ends its way.  The order
changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioflow.llm.words import WordBlock, blocks, mix, windows

#: Rows whose cost and verdicts set the order of the rules, and how much of each is looked at for that.
SAMPLE_ROWS, SAMPLE_CHARS = 500, 20_000
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_NOT_WORD_CHARS = _SPACES + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))


def _count(text: bytes, of: bytes) -> int:
    return len(text) - len(text.translate(None, of))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def repeated_words(block: WordBlock, n: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words inside runs of ``n`` words that the text has twice or more, the first included."""
    runs, at = windows(block.hashes(), block.doc, n)
    key = runs ^ mix(block.doc[at].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    hit = at[np.isin(key, twice)]
    edge = np.zeros(len(block.start) + 1, dtype=np.int64)
    edge[hit] += 1
    edge[hit + n] -= 1
    return np.bincount(block.doc[np.cumsum(edge[:-1]) > 0], minlength=len(block.raw))


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a text's UTF-8 bytes and its number of words."""

    name: str
    rejects: Callable[[bytes, int], bool]


def _few_letters(text: bytes, n: int) -> bool:
    return 2 * (_count(text, _LETTERS) + _count(text, bytes(range(0x80, 0x100)))) < len(text) - _count(text, _SPACES)


@lru_cache
def _letter_kinds() -> np.ndarray:
    """Per code point: 2 for a capital, 1 for another letter, else 0."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    return np.char.isalpha(characters).astype(np.uint8) + np.char.isupper(characters)


def _shouting(text: bytes, n: int) -> bool:
    """Over half of the letters are capitals; letters of scripts without capitals count as small ones."""
    if text.isascii():
        return 2 * _count(text, _UPPER) > _count(text, _LETTERS)
    points = np.frombuffer(text.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    _, small, capital = np.bincount(_letter_kinds()[points], minlength=3)[:3]
    return bool(capital > small)


def _word_runs(text: bytes, n: int) -> bool:
    words = text.split()
    return 5 * sum(map(bytes.__eq__, words, words[1:])) > n


#: Limits are wide: ordinary prose of any length and in any script stays far inside them.
RULES = (
    Rule("symbols", lambda text, n: 10 * _count(text, SYMBOLS) > n),
    Rule("shouting", _shouting),
    Rule("exclamations", lambda text, n: 5 * _count(text, b"!") > n),
    Rule("few letters", _few_letters),
    Rule("repeated lines", lambda text, n: 10 * duplicate_lines(text) > 6 * (text.count(b"\n") + 1)),
    Rule("runs of one word", _word_runs),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second on the first ``sample_rows`` rows of ``docs``, which a few tasks read."""
    sample = docs.select(F.substring("text", 1, SAMPLE_CHARS)).head(sample_rows)
    texts = [(row[0] or "").encode("utf-8", "surrogatepass") for row in sample]
    counts = [len(text.split()) for text in texts]
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, texts, counts))
        gain[rule.name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def judge(texts: Sequence[str | None], rules: Sequence[Rule]) -> dict[str, np.ndarray]:
    """Word statistics and verdicts of whole texts."""
    found: dict[str, list] = {k: [] for k in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")}
    for _, raw in blocks(texts):
        block = WordBlock(raw)
        n_words, repeats = np.diff(block.first), repeated_words(block)
        failed = (n_words < 20) | (100 * repeats > 30 * n_words)
        found["n_words"].extend(n_words)
        found["n_repeat_words"].extend(repeats)
        found["base_failed"].extend(failed)
        found["word_chars"].extend(len(t.translate(None, _NOT_WORD_CHARS)) for t in raw)
        found["n_symbols"].extend(_count(t, SYMBOLS) for t in raw)
        found["n_dup_lines"].extend(map(duplicate_lines, raw))
        found["kept"].extend(not bad and not any(rule.rejects(t, int(n)) for rule in rules)
                             for t, n, bad in zip(raw, n_words, failed))
    return {k: np.array(v, dtype=bool if k in ("base_failed", "kept") else np.int64) for k, v in found.items()}


def assess(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 20 words, or over 30 % of them in
    repeated runs of eight) and kept (neither that nor rejected by a rule).  A
    null text has no words and is not kept.  Rows are judged one by one, so
    null ids, repeated rows, other columns and empty tables need no care.
    """
    ordered = order_rules(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = judge(batch.column(1).to_pylist(), ordered)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
             "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text is kept, all columns as they are."""
    ordered, at = order_rules(docs, rules), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(at).to_pylist(), ordered)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def assessed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return assess(spark.read.parquet(f"{folder}/documents.parquet"))
