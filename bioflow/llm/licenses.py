"""Find licence notices and licence texts with marked-up templates.

A template is the wording of a notice with two kinds of mark-up:

* ``<<beginOptional>> ... <<endOptional>>`` holds words that may be missing;
* ``<<var;max=N>>`` stands for up to N words of any kind, such as a name.

Each template is compiled to an automaton over words.  A text is accepted where
its words follow the automaton to the end, so mandatory wording must match word
for word; case, punctuation and white space do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pkgutil import get_data

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bioflow.llm.words import PUNCTUATION, WordBlock, blocks

#: Short wordings that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

def _any_of(*choices: str) -> str:
    return " ".join(f"<<beginOptional>>{words}<<endOptional>>" for words in choices)


def _full_text(label: str) -> Iterator[tuple[str, str]]:
    """The terms with plain and with curly quotation marks, which are parts of words."""
    text = get_data(__package__, f"license_texts/{label}.txt").decode()
    yield label, text
    yield label, re.sub(r'"([^"]*)"', r"“\1”", text).replace("'", "’")


def _creative_commons(label: str, name: str, short: str) -> Iterator[tuple[str, str]]:
    """Notices that name the licence in full or by its letters, with or without a version."""
    under = f"under {_any_of('the terms of', 'a', 'the')} Creative Commons {name}"
    yield label, f"{under} {_any_of('International', 'Unported', 'Generic', 'Public')} License"
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        yield label, f"{under} {version}"
        yield label, f"licensed under {_any_of('a', 'the')} {_any_of('Creative Commons')} {short} {version}"


_GPL = (f"under {_any_of('the terms of', 'the terms and conditions of')} the GNU General Public License {_any_of('GPL')} "
        f"{_any_of('as published by the Free Software Foundation')} {_any_of('either')}")

#: Standard notices and the whole terms of common licences, by label.
TEMPLATES = (
    ("mit", f"under {_any_of('the terms of')} the MIT License"),
    ("apache-2", f"Licensed under {_any_of('the terms of')} the Apache License, Version 2"),
    ("gpl-3", f"{_GPL} version 3"),
    ("gpl-2", f"{_GPL} version 2"),
    ("gpl-3", "under the terms of version 3 of the GNU General Public License"),
    ("gpl-2", "under the terms of version 2 of the GNU General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, version 2.0"),
    ("cc-by-nc", f"licensed under {_any_of('a', 'the')} {_any_of('Creative Commons')} CC BY-NC"),
    ("cc-by-sa", f"licensed under {_any_of('a', 'the')} {_any_of('Creative Commons')} CC BY-SA"),
    *_creative_commons("cc-by-nc", "Attribution-NonCommercial", "BY-NC"),
    *_creative_commons("cc-by-sa", "Attribution-ShareAlike", "BY-SA"),
    *_creative_commons("cc-by", "Attribution", f"{_any_of('CC')} BY"),
    ("all-rights-reserved", "All rights reserved"),
    *(template for label in ("mit", "bsd", "apache-2", "gpl-2", "gpl-3", "mpl-2") for template in _full_text(label)),
)

#: Opening terms.  Without the rest of the wording, they may begin a changed licence or an excerpt.
OPENINGS = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the <<var;max=3>>), to deal in the <<var;max=3>> without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
)

_MARK = re.compile(r"<<(beginOptional|endOptional|var;max=\d+)>>")


def _hashes(text: str) -> list[int]:
    return WordBlock([text.encode()], lower=True, gaps=PUNCTUATION).hashes().tolist()


class Automaton:
    """States are places between words; ``steps`` has the words that lead on, ``jumps`` moves without a word."""

    def __init__(self, template: str):
        self.steps: list[tuple[int | None, int] | None] = []
        self.jumps: dict[int, list[int]] = {}
        begun = []
        for i, part in enumerate(_MARK.split(template)):
            if i % 2 == 0:
                self.steps += [(word, 1) for word in _hashes(part)]
            elif part == "beginOptional":
                begun.append(len(self.steps))
            elif part == "endOptional":
                self.jumps.setdefault(begun.pop(), []).append(len(self.steps))
            else:
                most = int(part.rpartition("=")[2])
                end = len(self.steps) + most
                for at in range(len(self.steps), end):
                    self.jumps.setdefault(at, []).append(end)
                self.steps += [(None, 1)] * most
        self.end = len(self.steps)
        if begun or self.end in self._reached({0}):
            raise ValueError(f"optional regions must be closed and some wording mandatory: {template}")

    def _reached(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.jumps.get(todo.pop(), ()):
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return seen

    def first_words(self) -> set[int]:
        """The words a match can begin with; a template must not begin with free words."""
        words = {self.steps[s][0] for s in self._reached({0})}
        if None in words:
            raise ValueError("a template must begin with wording")
        return words

    def accepts(self, words: np.ndarray) -> bool:
        """Whether a match begins at the first of ``words``."""
        states = self._reached({0})
        for word in map(int, words):
            states = self._reached({s + 1 for s in states if self.steps[s][0] in (None, word)})
            if self.end in states:
                return True
            if not states:
                return False
        return False


@lru_cache
def _compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, Automaton, np.ndarray]]:
    machines = [(label, Automaton(text)) for label, text in templates]
    return [(label, m, np.array(sorted(m.first_words()), dtype=np.uint64)) for label, m in machines]


def find(texts: Sequence[str | None], phrases: dict[str, str], templates: tuple[tuple[str, str], ...],
         openings: tuple[tuple[str, str], ...] = OPENINGS) -> list[tuple]:
    """Per text: words, phrase places, first and last place, phrase labels, all labels, score, labels of mere beginnings."""
    out = []
    for _, raw in blocks(texts):
        block = WordBlock(raw, lower=True, gaps=PUNCTUATION)
        h = block.hashes()
        base: list[set[str]] = [set() for _ in raw]
        more: list[set[str]] = [set() for _ in raw]
        begun: list[set[str]] = [set() for _ in raw]
        places: list[list[int]] = [[] for _ in raw]
        for phrase, label in phrases.items():
            words = np.array(_hashes(phrase), dtype=np.uint64)
            at = np.flatnonzero(h[:max(0, len(h) - len(words) + 1)] == words[0])
            for k in range(1, len(words)):
                at = at[h[at + k] == words[k]]
            at = at[block.doc[at] == block.doc[at + len(words) - 1]]
            for i in at.tolist():
                doc = int(block.doc[i])
                base[doc].add(label)
                places[doc].append(i - int(block.first[doc]))
        for group, found in ((templates, more), (openings, begun)):
            machines = _compiled(group)
            if not machines:
                continue
            starts = np.flatnonzero(np.isin(h, np.concatenate([first for _, _, first in machines])))
            for label, machine, first in machines:
                for i in starts[np.isin(h[starts], first)].tolist():
                    doc = int(block.doc[i])
                    if label not in found[doc] and machine.accepts(h[i:min(int(block.first[doc + 1]), i + machine.end)]):
                        found[doc].add(label)
        for n, b, m, o, p in zip(np.diff(block.first).tolist(), base, more, begun, places):
            score = 1.0 if m else 0.5 if b else 0.0
            out.append((n, len(p), min(p, default=None), max(p, default=None), ",".join(sorted(b)), ",".join(sorted(b | m)),
                        score, ",".join(sorted(o - m))))
    return out


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES,
         templates: tuple[tuple[str, str], ...] = TEMPLATES,
         openings: tuple[tuple[str, str], ...] = OPENINGS) -> DataFrame:
    """Licences named in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of a phrase), first_word and
    last_word (where the first and last phrase begin, null without any),
    base_labels (of phrases), labels (of phrases and templates, sorted and joined
    by commas), score (1 if a template accepts, 0.5 if only phrases occur, else
    0) and begun_labels (of terms that begin like a known licence but do not go
    on like it: a changed licence, or an excerpt).  A null text is an empty one.  Rows are scanned one by one,
    so null ids, repeated rows, other columns and empty tables need no care.
    """
    _compiled(templates), _compiled(openings)  # reports faulty templates before the job starts
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "begun_labels"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*find(batch.column(1).to_pylist(), phrases, templates, openings))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
             "last_word long, base_labels string, labels string, score double, "
             "begun_labels string")


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"))
