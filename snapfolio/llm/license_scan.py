"""Licence notices in documents, by winnowed fingerprints and banded alignment.

Hashes of neighbouring words are winnowed: of every two, the smaller is a fingerprint, so any
three words that a document shares with a template have one in common.
An inverted index from the templates' fingerprints gives the places of a document worth a
look; there the template is aligned with the text within a narrow band, which allows for
words that were added, dropped or replaced. Numbers and words that tell versions and variants
apart must agree. Whole licence texts are aligned in pieces, each where its own fingerprints
point, so that paragraphs may have been added or dropped between them.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Common notices by SPDX identifier; "Copyright-Notice" is none, but often the only sign.
#: What follows a blank in a name only tells the wordings of one licence apart.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
    "Copyright-Notice": "All rights reserved",
}
_GNU = [
    ("GPL", "General", ("1", "2", "3")),
    ("LGPL", "Library General", ("2",)),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("AGPL", "Affero General", ("3",)),
]
for _short, _kind, _versions in _GNU:
    for _v in _versions:
        _name = f"{_short}-{_v if '.' in _v else _v + '.0'}"
        TEMPLATES[_name] = f"This work is licensed under the GNU {_kind} Public License, version {_v}"
        TEMPLATES[f"{_name} header"] = (
            f"under the terms of the GNU {_kind} Public License as published by the Free Software Foundation, either version {_v}"
        )
        TEMPLATES[f"{_name} only"] = f"under the terms of the GNU {_kind} Public License version {_v} as published by the Free Software Foundation"
for _kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_kind}-{_v}"] = f"Licensed under CC {_kind} {_v}"
#: Whole licences by SPDX identifier.
TEXTS = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
_TELLING = {"lesser", "library", "affero", "nc", "nd", "sa"}
GRAM, WINNOW, BAND = 2, 2, 3
#: Whole texts are indexed by longer grams and aligned in pieces of so many words.
TEXT_GRAM, PIECE = 3, 32
#: A copy with every fifth word replaced still has a larger share of a text's fingerprints.
_LEAST = 0.1
#: Templates of so many words share several fingerprints with any text that holds them.
_LONG = 16
_WORD = regex.compile(r"[^\W_]+(?:[.][0-9]+)*")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; a dotted number is one, and 2.0 the same as 2."""
    return [w.removesuffix(".0") for w in _WORD.findall((text or "").lower())]


def telling(words: list[str]) -> list[str]:
    """The words that tell versions and variants of a licence apart."""
    return [w for w in words if w in _TELLING or w[0].isdigit()]


def fingerprints(words: np.ndarray, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the winnowed grams of a sequence of word numbers."""
    n = len(words) - gram + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = np.zeros(n, np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k : n + k].astype(np.uint64) + np.uint64(1)
    grams ^= grams >> np.uint64(29)
    width = min(WINNOW, n)
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return at, grams[at]


def align(template: list[int], words: list[int], start: int, band: int = BAND) -> tuple[int, int, int]:
    """Longest common subsequence of a template and the text near ``start``, no further than
    ``band`` words off; returns its length and the text's first and last matched word."""
    none = (0, -1, -1)
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, start + i - band), min(len(words), start + i + band + 1)):
            best = max(above.get(j, none), row.get(j - 1, none), key=lambda c: (c[0], c[1] - c[2]))
            if words[j] == word:
                n, first, _ = above.get(j - 1, none)
                best = max(best, (n + 1, j if n == 0 else first, j), key=lambda c: (c[0], c[1] - c[2]))
            row[j] = best
        above = row
    return max(above.values(), key=lambda c: (c[0], c[1] - c[2]), default=none)


def align_pieces(template: list[int], words: list[int], there: np.ndarray, shifts: np.ndarray) -> tuple[int, int, int]:
    """Like :func:`align` for a long template, of which the text holds the fingerprints at ``there``, each
    ``shifts`` words further on. What counts are the pieces that follow each other in the text too."""
    shift = int(np.median(shifts))
    chains: list[tuple[int, int, int]] = []  # the best that ends with each piece: words found, first and last
    for start in range(0, len(template), PIECE):
        own = shifts[(there >= start) & (there < start + PIECE)]
        support = {int(s): int((np.abs(own - s) <= BAND).sum()) for s in np.unique(own)}
        # A single fingerprint may be a stray; two that agree tell where the piece is.
        if max(support.values(), default=0) > 1:
            shift = max(support, key=lambda s: (support[s], -abs(s - shift)))
        n, first, last = align(template[start : start + PIECE], words, start + shift)
        if not n:
            continue
        best = (n, first, last)
        for found, begin, end in chains:
            twice = max(0, end - first + 1)  # neighbours may both claim a word at their border
            if end < last and twice <= BAND:
                best = max(best, (found + n - twice, begin, last))
        chains.append(best)
    return max(chains, default=(0, -1, -1))


class TextIndex:
    """An inverted index from the fingerprints of whole texts, as word numbers, to their places."""

    def __init__(self, texts: Mapping[str, list[int]]):
        self.names, self.texts = list(texts), list(texts.values())
        prints = [fingerprints(np.array(t, np.int64), TEXT_GRAM) for t in self.texts]
        self.sizes = np.array([len(at) for at, _ in prints])
        grams = np.concatenate([g for _, g in prints])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.places = np.concatenate([at for at, _ in prints])[order]
        self.owners = np.repeat(np.arange(len(prints)), self.sizes)[order]

    def copies(self, words: list[int]) -> Iterator[tuple[str, float, int, int, int]]:
        """Name, coverage, words found, first and last word of each stretch that may be a copy of a text."""
        at, held = fingerprints(np.array(words, np.int64), TEXT_GRAM)
        low = np.searchsorted(self.grams, held)
        times = np.searchsorted(self.grams, held, "right") - low
        entry = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        owners, places, here = self.owners[entry], self.places[entry], np.repeat(at, times)
        for number in np.flatnonzero(np.bincount(owners, minlength=len(self.sizes)) > _LEAST * self.sizes):
            text, there = self.texts[number], places[owners == number]
            shifts = here[owners == number] - there
            # The fingerprints of one copy are shifted alike, those of the next by a text's length more.
            group = shifts // (len(text) // 4 + 1)
            sizes = dict(zip(*(x.tolist() for x in np.unique(group, return_counts=True))))
            for g, size in sizes.items():
                before, after = sizes.get(g - 1, 0), sizes.get(g + 1, 0)
                if before < size >= after and before + size + after > _LEAST * self.sizes[number]:
                    near = np.abs(group - g) <= 1
                    n, first, last = align_pieces(text, words, there[near], shifts[near])
                    yield self.names[number], n / len(text), n, first, last


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, min_coverage: float = 0.8) -> DataFrame:
    """The templates that documents hold: ``doc_id``, ``license``, ``coverage``, ``first_word``, ``last_word``.

    ``coverage`` is the share of a template's words found in order, ``min_coverage`` at least.
    Where templates overlap in the text, the one with the most words found stays, then the one
    with the larger coverage. One row for each place; missing and empty texts hold none. Texts are read to their end, however
    long, and rows that repeat an id are scanned one by one.
    """
    vocabulary: dict[str, int] = {}
    numbered = {
        name: [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)] for name, text in sorted(templates.items())
    }
    tells = {name: telling(words_of(text)) for name, text in templates.items()}
    texts = TextIndex({name: [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)] for name, text in TEXTS.items()})
    index: dict[int, list[tuple[str, int]]] = {}
    for name, template in numbered.items():
        for at, gram in zip(*(x.tolist() for x in fingerprints(np.array(template, np.int64)))):
            index.setdefault(gram, []).append((name, at))

    def places(text: str | None) -> list[tuple[str, float, int, int]]:
        plain = words_of(text)
        words = [vocabulary.get(w, 0) for w in plain]
        grams = zip(*(x.tolist() for x in fingerprints(np.array(words, np.int64))))
        starts = Counter((name, at - k) for at, gram in grams if gram in index for name, k in index[gram])
        found = [(-n, -share, first, last, name) for name, share, n, first, last in texts.copies(words) if share >= min_coverage]
        for name, start in starts:
            if len(numbered[name]) >= _LONG and sum(starts.get((name, start + k), 0) for k in range(-2 * BAND, 2 * BAND + 1)) < 2:
                continue
            n, first, last = align(numbered[name], words, start)
            if n and n / len(numbered[name]) >= min_coverage and telling(plain[first : last + 1]) == tells[name]:
                found.append((-n, -n / len(numbered[name]), first, last, name))
        taken: list[tuple[str, float, int, int]] = []
        for _, coverage, first, last, name in sorted(found):
            if all(last < a or first > b for _, _, a, b in taken):
                taken.append((name.split(" ")[0], -coverage, first, last))
        return taken

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *place) for i, text in enumerate(batch["text"]) for place in places(text)]
            at = [r[0] for r in rows]
            found = pd.DataFrame([r[1:] for r in rows], columns=["license", "coverage", "first_word", "last_word"])
            yield pd.concat([batch["doc_id"].iloc[at].reset_index(drop=True), found], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        scan, f"doc_id {kind}, license string, coverage double, first_word int, last_word int"
    )
