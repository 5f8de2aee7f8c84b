"""Ranked lexical search of all documents for a table of items.

Documents are scored by BM25 in whole numbers. Each task puts its documents into prefix trees:
a document's terms, most frequent first, are its path, so documents with the same frequent terms
share one. A node knows the highest count of each term and the smallest length below it. No
document there can score more than these give, so a depth-first search leaves out whatever can't
reach an item's best results so far.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lowers ASCII capitals and blanks out ASCII signs; bytes above are parts of letters.
_LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
#: Documents in one tree. More would share more, but keep more in memory.
TREE = 1000
#: Items searched in one pass are at most so many, and begin with no more terms than this together.
ITEMS_A_PASS, TERMS_A_PASS = 2_000, 50_000


def terms(text: str | None) -> list[bytes]:
    """Letters and digits in a row, everything outside ASCII among them, with ASCII lower-cased."""
    return (text or "").encode().translate(_LETTERS).split()


@dataclass
class Node:
    """Documents whose paths agree in the first ``depth`` terms. ``most`` holds the highest count of
    each term among them and ``length`` their smallest length; ``ids`` is set for a single text."""

    depth: int
    most: dict[int, int] = field(default_factory=dict)
    length: int = sys.maxsize
    below: list[Node] = field(default_factory=list)
    ids: list[int | None] | None = None

    def add(self, node: Node) -> None:
        self.below.append(node)
        self.length = min(self.length, node.length)
        most = self.most
        for term, n in node.most.items():
            if most.get(term, 0) < n:
                most[term] = n


def prefix_tree(leaves: list[tuple[list[int], Node]]) -> Node:
    """The tree over paths and their leaves. Sorted paths meet at what neighbours have in common."""
    leaves.sort(key=lambda leaf: leaf[0])
    root = Node(0)
    open_nodes, before = [root], []
    for path, leaf in leaves:
        shared = sum(1 for _ in takewhile(lambda ab: ab[0] == ab[1], zip(before, path)))
        while open_nodes[-1].depth > shared:
            done = open_nodes.pop()
            if open_nodes[-1].depth < shared:
                open_nodes.append(Node(shared))
            open_nodes[-1].add(done)
        open_nodes.append(leaf)
        leaf.depth = len(path) + 1  # deeper than any path through it
        before = path
    while len(open_nodes) > 1:
        done = open_nodes.pop()
        open_nodes[-1].add(done)
    return root


def highest_score(query: list[tuple[int, int]], node: Node) -> int:
    """The most that a document below ``node`` can score; for a single text, its score."""
    total, most, length = 0, node.most, 8 * node.length
    for term, weight in query:
        n = most.get(term)
        if n:
            total += weight * (1_000_000_000 * n // (1000 * n + length))
    return total


def search_tree(root: Node, query: list[tuple[int, int]], best: list[tuple], top: int) -> None:
    """Put what ``root`` holds for a query of terms and weights into the heap ``best`` of at most
    ``top`` entries, the worst one first."""
    stack = [(highest_score(query, root), root)]
    while stack:
        bound, node = stack.pop()
        if not bound or (len(best) == top and bound < best[0][0]):
            continue
        if node.ids is None:
            reach = [(highest_score(query, child), i, child) for i, child in enumerate(node.below)]
            stack.extend((b, child) for b, _, child in sorted(reach) if b)
            continue
        for doc_id in node.ids:
            entry = (bound, doc_id is not None, -(doc_id or 0))
            if len(best) < top:
                heapq.heappush(best, entry)
            else:
                heapq.heappushpop(best, entry)


def _passes(items: DataFrame) -> Iterator[list[tuple[int, object, Counter]]]:
    """The items in blocks of bounded size, each with its number, id and terms."""
    block, held = [], 0
    for number, row in enumerate(items.select("item_id", "text").toLocalIterator()):
        found = Counter(terms(row["text"]))
        if block and (len(block) >= ITEMS_A_PASS or held + len(found) > TERMS_A_PASS):
            yield block
            block, held = [], 0
        block.append((number, row["item_id"], found))
        held += len(found)
    if block:
        yield block


def _restricted(docs: DataFrame, number_of: dict[bytes, int]) -> DataFrame:
    """For each document with terms, how many it has in ``n``, and those with a number, with counts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch["text"]:
                found = terms(text)
                known = [(number_of[t], n) for t, n in Counter(found).items() if t in number_of]
                sizes.append(len(found))
                held.append([t for t, _ in known])
                times.append([n for _, n in known])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "terms": held, "times": times})

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInPandas(counted, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0")


def _search_block(docs: DataFrame, block: list[tuple[int, object, Counter]], top: int) -> DataFrame:
    """``number``, ``doc_id`` and ``score`` of at most ``top`` documents for each item and task."""
    number_of: dict[bytes, int] = {}
    for *_, found in block:
        for term in found:
            number_of.setdefault(term, len(number_of))
    held = materialize(_restricted(docs, number_of))
    total = held.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = np.zeros(len(number_of), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row["term"]] = row["count"]
    weight = [math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * int(n) + 1))) for n in df]
    place = np.argsort(np.argsort(-df, kind="stable"))  # the most frequent term comes first on a path
    queries = [
        (number, [(int(place[number_of[t]]), weight[number_of[t]] * n) for t, n in found.items()]) for number, _, found in block
    ]

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[Node]:
        for batch in batches:
            for start in range(0, len(batch), TREE):
                same: dict[tuple, list] = {}
                part = batch.iloc[start : start + TREE]
                ids = [None if pd.isna(i) else int(i) for i in part["doc_id"]]
                for doc_id, n, numbers, times in zip(ids, part["n"], part["terms"], part["times"]):
                    places = place[numbers] if len(numbers) else np.zeros(0, np.int64)
                    order = np.argsort(places)
                    length = 25 + 75 * int(n) * total["docs"] // total["terms"]
                    key = (length, tuple(places[order].tolist()), tuple(np.asarray(times)[order].tolist()))
                    same.setdefault(key, []).append(doc_id)
                # Equal counts and length always score alike, so the smallest ids stand for all.
                leaves = [
                    (list(path), Node(0, dict(zip(path, times)), length, ids=sorted(i, key=lambda x: (x is None, x))[:top]))
                    for (length, path, times), i in same.items()
                    if path
                ]
                yield prefix_tree(leaves)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[tuple]] = {number: [] for number, _ in queries}
        for tree in trees(batches):
            for number, query in queries:
                search_tree(tree, query, best[number], top)
        rows = [(number, -i if known else None, score) for number, heap in best.items() for score, known, i in heap]
        yield pd.DataFrame(rows, columns=["number", "doc_id", "score"]).astype({"doc_id": "Int64"})

    return held.select("doc_id", "n", "terms", "times").mapInPandas(searched, "number long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each row of ``items`` (``item_id``, ``text``), best first.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by ``doc_id``,
    which must be a whole number, missing ones last. Documents that share no term with an item are
    not listed for it, so missing and empty texts on either side give no rows. Rows that repeat an
    id are ranked one by one, as documents and as items. Items are searched in blocks of bounded
    size, each against all documents, and every task sends at most ``top`` documents for an item.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    for block in _passes(items):
        hits = _search_block(docs, block, top).withColumn("part", F.spark_partition_id() % 64)
        # Two rounds, so that no task gets the hits of all tasks for an item.
        for keys in (["number", "part"], ["number"]):
            hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
        names = spark.createDataFrame([(number, item_id) for number, item_id, _ in block], f"number long, item_id {kind}")
        found = found.union(hits.join(F.broadcast(names), "number").select("item_id", "rank", "doc_id", "score"))
    return found
