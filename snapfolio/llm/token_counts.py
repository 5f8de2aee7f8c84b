"""Token counts of a byte-pair vocabulary, by merging alone.

The symbols of a word form a linked list; a heap holds the ranks of adjacent pairs. The
lowest rank is merged again and again. A word has as many tokens as symbols at first, less
its merges, so no token is ever looked up. Words repeat, so each worker remembers counts.
"""

from __future__ import annotations

import heapq
import json
import sys
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Entries that a worker's memory of counts may hold before it starts afresh.
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable and
    not blank in Latin-1, else the next free code point from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Tokens left after merging the lowest-ranked adjacent pair while there is one."""
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get((a, b))) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != a or j >= n or symbols[j] != b:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = a + b, ""
        merges += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, symbols[i], symbols[k]))
        h = before[i]
        if h >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h, symbols[h], symbols[i]))
    return n - merges


class _Remembered(dict):
    """Counts by word; a word that is missing is counted."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self.count = count

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[word] = self.count(word)
        return n


def _wanted(part: dict, kind: str) -> list[dict]:
    return part.get(kind) or [part]


def word_counter(file: dict) -> Callable[[str], int]:
    """A function from a text to its number of tokens under a parsed tokenizer file.

    The file describes byte-pair encoding of words with an end-of-word mark: composed and
    lower-cased text, split by one pattern that no blank matches, written in byte letters.
    Strings of special tokens inside a text count as one token each.
    """
    steps = [s["type"] for s in _wanted(file["normalizer"], "normalizers")]
    split, *others = _wanted(file["pre_tokenizer"], "pretokenizers")
    if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or [o["type"] for o in others] != ["ByteLevel"]:
        raise ValueError("this tokenizer file prepares texts in a way that isn't supported")
    model = file["model"]
    ranks = {tuple(m if isinstance(m, list) else m.split(" ")): r for r, m in enumerate(model["merges"])}
    end, letters = model["end_of_word_suffix"] or "", byte_letters()
    pieces = regex.compile(split["pattern"]["Regex"]).findall
    special = sorted((t["content"] for t in file["added_tokens"]), key=len, reverse=True)
    specials = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
    # Python also takes four separator characters as blanks, which the pattern does not.
    separators, blanks = regex.compile(r"[\x1c-\x1f]"), regex.compile(r"[^\S\x1c-\x1f]+")

    def piece(word: str) -> int:
        symbols = [letters[b] for b in word.encode()]
        symbols[-1] += end
        return count_merged(symbols, ranks)

    known_pieces = _Remembered(piece)

    def stretch(word: str) -> int:
        # Letters are lowered one by one, so a capital sigma never becomes a final one.
        lowered = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return sum(map(known_pieces.__getitem__, pieces(lowered)))

    known = _Remembered(stretch)

    def count(text: str) -> int:
        found = 0
        if specials.search(text):
            parts = specials.split(text)
            found, text = len(parts) - 1, " ".join(parts)
        words = blanks.split(text) if separators.search(text) else text.split()
        return found + sum(map(known.__getitem__, words))

    return count


def token_count(tokenizer_file: str, text: Column) -> Column:
    """Number of tokens of a text column under a tokenizer's JSON file, 0 for missing texts.

    The driver reads the file and sends it to the executors, which need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        file = json.load(f)
    file["model"].pop("vocab", None)

    @F.pandas_udf("long")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = word_counter(file)
        for batch in texts:
            yield pd.Series([count(t) if t else 0 for t in batch], dtype="int64")

    return counted(text)
