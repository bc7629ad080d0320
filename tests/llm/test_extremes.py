"""Very large shingle sets, and tables whose columns have the names that operators use themselves."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from bioflow.llm import hamming_search, mixing, near_duplicates, repeated_text, sharding, sketch


@pytest.mark.parametrize("size", [2_000, 5_000_000])
def test_links_of_any_size_pass_the_sketches(size):
    rng = np.random.default_rng(size)
    for _ in range(3):
        union = rng.integers(0, 2 ** 64, size * 10 // 9, dtype=np.uint64)  # two sets that share four fifths of their union
        a, b = np.unique(union[:size]), np.unique(union[len(union) - size:])
        found = [np.frombuffer(sketch.registers(s), dtype=np.uint8) for s in (a, b)]
        assert near_duplicates.may_link(found[0], found[1][None], len(a), np.array([len(b)]), 80).all()


def test_unlike_sets_do_not_pass():
    rng = np.random.default_rng(1)
    a, b = (np.unique(rng.integers(0, 2 ** 64, 2_000, dtype=np.uint64)) for _ in range(2))
    found = [np.frombuffer(sketch.registers(s), dtype=np.uint8) for s in (a, b)]
    assert not near_duplicates.may_link(found[0], found[1][None], len(a), np.array([len(b)]), 80).any()


def test_clashing_column_names(spark):
    names = ["source", "copies", "mixed_id", "cuts", "cut_id", "Slot", "SHARD", "kept_id", "component"]
    passage = "a passage of well over fifty bytes that two of the documents share "
    docs = spark.createDataFrame([("s", i, f"{passage} number {i} " * 2) for i in range(8)], "source string, doc_id long, text string")
    for name in names[1:]:
        docs = docs.selectExpr("*", f"'{name} stays' AS {name}")
    for operator in (mixing.take, repeated_text.remove_repeats, near_duplicates.keep_one):
        rows = operator(docs).collect()
        assert rows and rows[0].__fields__ == docs.columns
        assert all(r[name] == f"{name} stays" for r in rows for name in names[1:])
    placed = sharding.place(docs, ["x", "y"])
    assert placed.columns == [c for c in docs.columns if c not in ("Slot", "SHARD")] + ["slot", "shard"]
    assert placed.count() == 8


def test_rows_with_repeated_and_missing_ids_are_documents_of_their_own(spark):
    passage = "a passage of well over fifty bytes that several of the documents share"
    texts = {name: " ".join(f"{i}{name}" for i in range(40)) for name in "abcd"}  # invented words
    rows = [(1, texts["a"]), (1, texts["a"]), (1, texts["b"]), (None, texts["b"]), (None, texts["c"]), (None, texts["c"]),
            (2, texts["d"]), (None, None), (None, None)]
    docs = spark.createDataFrame([("s", *row) for row in rows], "source string, doc_id long, text string")
    left = sorted(((r["doc_id"], r["text"]) for r in near_duplicates.keep_one(docs).collect()), key=repr)
    assert left == sorted([(1, texts["a"]), (1, texts["b"]), (None, texts["c"]), (2, texts["d"]), (None, None), (None, None)], key=repr)

    docs = spark.createDataFrame([(5, f"{texts['a']} {passage}"), (5, f"{passage} {texts['b']}"), (None, f"{texts['c']} {passage}"),
                                  (None, None)], "doc_id long, text string")
    left = [r["text"] for r in repeated_text.remove_repeats(docs).collect()]
    assert len(left) == 4 and sum(passage in (t or "") for t in left) == 1
    assert all(any(texts[name] in (t or "") for t in left) for name in "abc")


def test_a_passage_of_very_many_documents_needs_little_memory():
    n, before, after = 300_000, 34, 50
    around = np.zeros((1, repeated_text._ROW), dtype=np.uint8)
    around[0, :before + after] = np.arange(before + after)
    around[0, before + after:before + after + 2] = before, after
    doc = np.arange(n)[::-1].copy()
    tracemalloc.start()
    gone = sum(len(np.atleast_1d(found[0])) for found in repeated_text.repeats(around, np.zeros(n, dtype=np.int64), doc, doc + before))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert gone == n - 1 and peak < 100e6


def test_rows_without_ids_are_mixed_one_by_one(spark):
    rows = [(source, None, "word " * 10) for source, n in (("a", 300), ("b", 500)) for _ in range(n)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    taken = {r["source"]: r["count"] for r in mixing.take(docs).groupBy("source").count().collect()}
    assert abs(taken["a"] - 800 * 5 / 7) <= 1 and abs(taken["b"] - 800 * 2 / 7) <= 1


def test_search_with_repeated_ids_and_vectors_of_all_lengths(spark):
    rng = np.random.default_rng(8)
    rows = [(int(i), [None if v > 2 else float(v) for v in rng.normal(size=rng.integers(0, 50))])
            for i in [7] * 80 + [8] * 3 + list(range(20, 120))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    bits = np.array([[i < len(v) and v[i] is not None and v[i] > 0 for i in range(50)] for _, v in rows])
    ids = np.array([i for i, _ in rows])
    asked = vectors.filter("vec_id >= 100")
    found = hamming_search.search(asked, vectors, k=6, block_rows=60, block_queries=7).collect()
    assert len(found) == 20 * 6
    for query in range(100, 120):
        distance = (bits != bits[ids == query]).sum(axis=1)
        expected = sorted((int(d), int(i)) for d, i in zip(distance, ids) if i != query)[:6]
        assert sorted((r["distance"], r["neighbour_id"]) for r in found if r["vec_id"] == query) == expected
    assert hamming_search.search(asked.limit(0), vectors).count() == hamming_search.search(asked, vectors.limit(0)).count() == 0
