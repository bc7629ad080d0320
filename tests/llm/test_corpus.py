"""Corpus operators against brute force on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bioflow.llm import (hamming_search, html_text, language, licenses, mixing, near_duplicates, packing, quality,
                         repeated_text, sharding)

SCHEMA = "source string, doc_id long, text string, component string, size string, bucket string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented words: copies, near copies, shared passages, runs, and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeféü", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(120), prose(20)
    texts = [prose(rng.randint(1, 150)) for _ in range(40)]
    texts += [base, base, base.upper(), base + " " + prose(3), prose(4) + " " + base, base[:-40]]
    texts += [prose(30) + "\n" + passage + "\n" + prose(30) for _ in range(6)] + [passage, passage[1:], passage * 3]
    texts += [None, "", " \n\t", "x", "é", "a" * 5000, "ab " * 2000, "\n".join(["same line here"] * 40), "🙂" * 60]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(f"s{i % 4}" if i % 7 else None, i, t, "x", "y", "z") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def awkward(spark):
    """Repeated rows and rows without ids."""
    text = "one two three four five six seven eight nine ten " * 3
    return spark.createDataFrame([("a", 1, text, "", "", "")] * 3 + [(None, None, text, "", "", "")] * 2
                                 + [(None, None, None, None, None, None)], SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def shingles(text: str | None, n: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(docs, rows):
    for n in (4, 5):
        sets = {i: shingles(t, n) for i, t in rows}
        root = {i: i for i in sets}
        for _ in sets:
            for a, b in itertools.combinations(sorted(sets), 2):
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        found = by_id(near_duplicates.near_duplicates(docs, shingle_words=n))
        assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
            i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_duplicates_split_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 7)
    text = " ".join(f"w{i}" for i in range(200))
    frame = spark.createDataFrame([(i, f"{text} end{i}") for i in range(60)] + [(99, "other words")], "doc_id long, text string")
    assert [r["doc_id"] for r in near_duplicates.near_duplicates(frame).filter("kept").collect()] in ([0, 99], [99, 0])


def removed(rows) -> dict:
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        runs = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for k, run in enumerate(runs):
            if run in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(runs)
        left = bytes(b for b, g in zip(raw, gone) if not g)
        out[i] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest())
    return out


def test_repeated_text_matches_all_runs(docs, rows, monkeypatch):
    expected = removed(rows)
    for bucket_bytes in (8_000_000, 3_000):
        monkeypatch.setattr(repeated_text, "BUCKET_BYTES", bucket_bytes)
        assert {i: tuple(r)[1:] for i, r in by_id(repeated_text.removal_report(docs)).items()} == expected


def test_repeated_text_keeps_untouched_rows(docs, rows):
    expected, left = removed(rows), by_id(repeated_text.remove_repeats(docs))
    for i, text in rows:
        if not expected[i][1]:
            assert left[i]["text"] == text
    assert left[next(i for i, t in rows if t == "x")]["component"] == "x"


def test_packing(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(file)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for i, t in rows}
    pieces = packing.pack(docs, file, capacity=256).collect()
    seen = Counter()
    for p in pieces:
        assert p["ids_crc32"] == zlib.crc32(ids[p["doc_id"]][p["start"]:p["start"] + p["length"]].tobytes())
        assert len(ids[p["doc_id"]]) > 256 or p["piece"] == 0
        assert p["piece"] == 0 or p["length"] == 256
        seen[p["doc_id"]] += p["length"]
    assert seen == {i: len(x) for i, x in ids.items()}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1]
        assert sum(n for _, n in parts) <= 256
    assert len(sequences) <= 1.03 * sum(seen.values()) / 256 + 1


def test_packing_special_text_like_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    tokenizer, encode = tokenizers.Tokenizer.from_str(spec), packing.token_encoder(spec)
    for text in ("", " a  b\n\n c\t", "it's <|endoftext|> 12,5 %", " x y 日本 🙂é", "a" * 3000):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_quality_statistics(docs, rows):
    found = by_id(quality.assess(docs))
    for i, text in rows:
        text = text or ""
        words = WORD.findall(text)
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        count = Counter(runs)
        repeated = {j for k, run in enumerate(runs) if count[run] > 1 for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert tuple(found[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                        len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and found[i]["kept"])


def test_quality_verdicts(spark):
    # Invented sentences, one good and three spoiled.
    good = "The quick reader turned every page of this long book and found that none of its chapters was dull at all."
    bad = [good.upper() + " NOW", good.replace(" ", " ### "), good.replace(" ", "!! ")]
    frame = spark.createDataFrame(list(enumerate([good, *bad])), "doc_id long, text string")
    assert [r["doc_id"] for r in quality.keep_good(frame).collect()] == [0]


def test_capitals_are_compared_with_letters_of_every_script():
    # Invented sentences: clean ones whose only Latin letters are an acronym, then the first two in capitals.
    clean = ["Вчера представители NATO встретились в городе и долго говорили о погоде, книгах и новых дорогах между сёлами.",
             "Οι εκπρόσωποι του NATO μίλησαν χθες για τον καιρό και τα βιβλία.",
             "تحدث ممثلو NATO أمس عن الطقس والكتب والطرق الجديدة بين القرى.", "어제 NATO 대표들은 날씨와 책에 대해 이야기했다."]
    shouting = next(rule for rule in quality.RULES if rule.name == "shouting")
    verdicts = [shouting.rejects(text.encode(), len(text.split())) for text in [*clean, clean[0].upper(), clean[1].upper()]]
    assert verdicts == [False] * 4 + [True] * 2
    assert quality.judge([clean[0] + " Потом все разошлись по домам."], quality.RULES)["kept"].tolist() == [True]


def test_licenses(spark):
    texts = ["Released UNDER the MIT-License. Under the mit license!", "apache license, version 2.0", "under the mit",
             "This is licensed under the terms of the GNU General Public License, either version 3 or later",
             "licensed under the GNU Lesser General Public License, version 3", None, "CC BY-NC 4.0",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the Tool), to deal in the software without restriction"]
    found = by_id(licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert tuple(found[0])[1:] == (9, 2, 1, 5, "mit", "mit", 1.0, "")
    assert [found[i]["labels"] for i in range(1, 8)] == ["apache-2", "", "gpl-3", "", "", "cc-by-nc", ""]
    assert found[2]["first_word"] is None and (found[7]["n_base"], found[7]["begun_labels"]) == (0, "mit")


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def license_found(text: str) -> tuple[str, float]:
    return licenses.find([text], licenses.PHRASES, licenses.TEMPLATES)[0][5:7]


def test_standard_license_notices():
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or any later version.")
    assert license_found(gpl) == ("gpl-3", 1.0) and license_found(gpl.replace("3", "2")) == ("gpl-2", 1.0)
    assert license_found(gpl.replace("General", "Lesser General")) == ("", 0.0)
    for name, label in (("", "cc-by"), ("-ShareAlike", "cc-by-sa"), ("-NonCommercial", "cc-by-nc")):
        for version in ("4.0 International ", "3.0 Unported ", "3.0 United States ", ""):
            work = f"This work is licensed under a Creative Commons Attribution{name} {version}License."
            assert license_found(work) == (label, 1.0)
    assert license_found("Text under a Creative Commons Attribution-NoDerivatives 4.0 International License.") == ("", 0.0)


def test_whole_license_wording():
    assert license_found(MIT) == license_found(MIT.replace("“", '"').replace("”", '"')) == ("mit", 1.0)
    # Conditions made up for the test: a changed licence only begins like the known one.
    for old, new in (("copies of the Software, and", "copies of the Software at home, and"),
                     ("portions of the Software.", "portions of the Software. It must not be used on Sundays.")):
        assert licenses.find([MIT.replace(old, new)], licenses.PHRASES, licenses.TEMPLATES)[0][5:] == ("", 0.0, "mit")


@pytest.mark.parametrize("file, label", [("GPL-3", "gpl-3"), ("GPL-2", "gpl-2"), ("Apache-2.0", "apache-2"), ("BSD", "bsd"),
                                         ("MPL-2.0", "mpl-2"), ("LGPL-3", None), ("GPL-1", None), ("MPL-1.1", None)])
def test_published_license_texts(file, label):
    path = f"/usr/share/common-licenses/{file}"
    if not os.path.exists(path):
        pytest.skip("no published licence texts on this machine")
    with open(path, encoding="utf-8") as text:
        labels, score = license_found(text.read())
    assert set(labels.split(",")) - {"all-rights-reserved", ""} == ({label} if label else set()) and (score == 1 or not label)


def test_license_templates_are_checked():
    for template in ("<<beginOptional>>all<<endOptional>>", "<<beginOptional>>open", "<<var;max=2>> rights"):
        with pytest.raises(ValueError):
            licenses.Automaton(template).first_words()


def test_language_on_held_out_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = language.identified_documents(spark, sf_dir).filter("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    model = language.fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), per_language=20)
    assert model.predict([None, "12 !?", ""])[:2] == (["und"] * 3, [0.0] * 3)


def test_mixing_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), [None, "a", "b", "c"][min(3, i % 9)]) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for group_rows in (10_000, 20):
        found = by_id(mixing.mix(frame, group_rows=group_rows))
        assert found == by_id(mixing.mix(frame.repartition(5), group_rows=group_rows))
        source = {i: s for i, _, s in rows}
        total = sum(r["size"] for r in found.values())
        targets = {source[i]: r["target"] for i, r in found.items()}
        assert abs(sum(targets.values()) - total) < 1e-6 * total
        for name, target in targets.items():
            own = [r for i, r in found.items() if source[i] == name]
            assert abs(sum(r["taken"] for r in own) - target) <= 30
            assert target <= 3 * own[0]["source_size"] * (1 + 1e-9)
            assert all(r["taken"] <= 3 * r["size"] for r in own)


def test_source_levels(spark):
    # By hand: a, b, c and null weigh 5, 2, 1 and 5; a is full at 300, and 700 is shared 2 : 1 : 5.
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 100), (None, 700)], "source string, source_size long")
    assert {r["source"]: r["target"] for r in mixing.targets(sizes).collect()} == pytest.approx(
        {"a": 300.0, "b": 175.0, "c": 87.5, None: 437.5})


def test_sharding(spark):
    owner = sharding.lookup_table([f"s{i}" for i in range(7)], 701)
    assert set(Counter(owner).values()) <= {100, 101}
    fewer = sharding.lookup_table([f"s{i}" for i in range(6)], 701)
    assert sum(a != b for a, b in zip(owner, fewer) if a != 6) < 0.15 * 701
    with pytest.raises(ValueError):
        sharding.lookup_table(["a"], 100)
    frame = spark.range(5000).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("x"))
    placed = sharding.place(frame, ["a", "b"], size=701).collect()
    two = sharding.lookup_table(["a", "b"], 701)
    assert len(placed) == 5000 and all(r["shard"] == "ab"[two[r["slot"]]] for r in placed)


def test_hamming_search(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 40))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (None, [1.0]), (999, None)], "vec_id long, embedding array<double>")
    found = hamming_search.search(frame.filter("vec_id % 20 = 0"), frame, k=5, block_rows=90, block_queries=6).collect()
    bits = vectors > 0
    for query in range(0, 300, 20):
        distance = (bits != bits[query]).sum(axis=1)
        expected = [(int(distance[i]), i) for i in np.lexsort((np.arange(300), distance)) if i != query][:5]
        own = sorted((r for r in found if r["vec_id"] == query), key=lambda r: r["rank"])
        assert [(r["distance"], r["neighbour_id"]) for r in own] == expected


def test_page_text():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>menu</a></nav><div class='cookie-banner'>We use "
            "<div>cookies</div></div><article><h1>Head &amp; line</h1><p>First  <b>part</b>\n here.<p>Er.<br>So."
            "<script>var t='</p>';</script></p><form>mail</form><div id=comments><p>Nice!</p></div></article>"
            "<aside>more</aside><footer>&copy; us</footer></body></html>")
    assert html_text.main_text(page) == "Head & line\n\nFirst part here.\n\nEr. So."
    long = "A sentence of the article that is long enough to count as text. "
    plain = f"<div><a>Home</a> <a>News</a></div><p>{long * 2}</p><p>Short.</p><p>{long * 3}</p><div>x</div>"
    assert html_text.main_text(plain).split("\n\n")[:3] == [(long * 2).strip(), "Short.", (long * 3).strip()]
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


def test_page_furniture_is_told_by_whole_names():
    text = "A sentence of the article that is long enough to count as text."
    parts = (f"<h1>Head</h1><section id='related-work'><p>Earlier. {text}</p></section><h2 id='market-share'>Shares</h2>"
             f"<div id='search-methods'><p>{text}</p></div><h2 id='search'>Search</h2><p class='overflow hidden'>{text}</p>")
    expected = f"Head\n\nEarlier. {text}\n\nShares\n\n{text}\n\nSearch\n\n{text}"
    other = "<div class='share-buttons'>Tell your friends</div><div id='comments'><p>Nice!</p></div>"
    for around in ("page has-sidebar", "sidebar", "menu"):
        assert html_text.main_text(f"<div class='{around}'><article>{parts}{other}</article></div>") == expected
    for start, end in (("<form>", "</form>"), ("<div class='widget'><div class=menu>", "</div></div>")):
        assert html_text.main_text(f"{start}<p>{text}</p><p>{text}</p>{other}{end}") == f"{text}\n\n{text}"
    assert html_text.main_text(f"<article><p>Short.</p></article><div class=ad>{text}</div><footer>{text}</footer>") == "Short."


def test_page_text_is_whole_between_its_ends():
    long = "A sentence of the article that is long enough to count as text. " * 20
    items = [f"List item {i}" for i in range(10)]
    blocks = ["Title", "By A. Writer", "12 May", "4 minutes", long.strip(), *items, "A short paragraph.", *items,
              "See the whole report of last year", "All of this is a link", long.strip(), *items]
    linked = {"See the whole report of last year": "See <a href=x>the whole report of last year</a>",
              "All of this is a link": "<a href=y>All of this is a link</a>"}
    menu = "".join(f"<div><a href=x>Menu {i}</a> | <a href=y>More {i}</a></div>" for i in range(5))
    body = "".join(f"<p>{linked.get(block, block)}</p>" for block in blocks)
    assert html_text.main_text(f"{menu}<div>{body}</div>{menu}<p>Imprint</p>").split("\n\n") == blocks


def test_page_text_outside_the_article_element():
    long = "A sentence of the article that is long enough to count as text. " * 3
    body = [f"{i}. {long}".strip() for i in range(6)]
    page = "<div>" + "".join(f"<p>{text}</p>" for text in body) + "</div><article><a href=x>Read this next</a></article>"
    assert html_text.main_text(page).split("\n\n")[:6] == body
    menu = "<div><a href=x>Home</a></div>" * 2
    page = f"<div>Tuesday</div>{menu}<article><h1>Head</h1><p>{body[0]}</p><p>End.</p></article>{menu}<div>Imprint</div>"
    assert html_text.main_text(page) == f"Head\n\n{body[0]}\n\nEnd."
    assert html_text.main_text(page + f"<div><p>{body[1]}</p></div>").split("\n\n")[-1] == body[1]


OPERATORS = {
    "near duplicates": near_duplicates.near_duplicates,
    "one of each group": near_duplicates.keep_one,
    "repeated text": repeated_text.removal_report,
    "without repeats": repeated_text.remove_repeats,
    "quality": quality.assess,
    "good texts": quality.keep_good,
    "licences": licenses.scan,
    "mix": mixing.mix,
    "mixed rows": mixing.take,
    "shards": lambda docs: sharding.place(docs, ["a", "b"]),
    "packing": lambda docs: packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(name, awkward):
    assert OPERATORS[name](awkward.limit(0)).collect() == []
    found = OPERATORS[name](awkward).collect()
    if name not in ("one of each group", "without repeats", "good texts", "mixed rows"):
        assert len(found) == 6
