"""Find benchmark passages in documents, also when their parts are reordered.

Greedy string tiling: word sequences that a document shares with a benchmark
item are found by rolling hashes (Karp-Rabin) and extended; the longest match
of words not yet used is marked as a tile, again and again. An item counts as
leaked when tiles cover enough of its words, in whatever order they stand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.tables import read
from sensorframe.llm.words import SIGNS, windows, word_hashes

SEED_WORDS = 5
COVERAGE = 0.5
BLOCK_WORDS = 1_000_000


def tiles(doc: np.ndarray, item: np.ndarray, at: np.ndarray, of: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiling of ``item`` with passages of ``doc``: ``(doc start, item
    start, words)``, longest first, no word of either used twice.

    ``at`` and ``of`` are the places in both where ``SEED_WORDS`` words agree.
    """
    order = np.lexsort((at, at - of))
    at, of = at[order], of[order]
    new = np.r_[True, (np.diff(at) != 1) | (np.diff(at - of) != 0)]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.r_[starts, len(at)]) + SEED_WORDS - 1
    waiting = [(-int(n), int(i), int(j)) for n, i, j in zip(lengths, at[starts], of[starts])]
    heapq.heapify(waiting)
    in_doc, in_item, found = np.zeros(len(doc), bool), np.zeros(len(item), bool), []
    while waiting and not in_item.all():
        n, i, j = heapq.heappop(waiting)
        free = ~(in_doc[i : i - n] | in_item[j : j - n])
        if free.all():
            found.append((i, j, -n))
            in_doc[i : i - n] = in_item[j : j - n] = True
            continue
        # What earlier tiles left of this match may still be long enough.
        edges = np.flatnonzero(np.diff(free, prepend=False, append=False))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= SEED_WORDS:
                heapq.heappush(waiting, (a - b, i + a, j + a))
    return found


class Items:
    """A block of benchmark items, indexed by the hashes of their word sequences."""

    def __init__(self, ids: list[int], words: list[np.ndarray]):
        self.ids, self.words = ids, words
        seeds = [windows(w, SEED_WORDS) for w in words]
        seed = np.concatenate(seeds)
        order = np.argsort(seed, kind="stable")
        self.seed = seed[order]
        self.item = np.repeat(np.arange(len(ids)), [len(s) for s in seeds])[order]
        self.place = np.concatenate([np.arange(len(s)) for s in seeds])[order]

    def leaks(self, text: str | None, coverage: float) -> list[tuple[int, float, int, int]]:
        """``(item id, share covered, words covered, tiles)`` of leaked items."""
        doc = word_hashes(text or "", SIGNS)
        seeds = windows(doc, SEED_WORDS)
        first = np.searchsorted(self.seed, seeds)
        hit = np.flatnonzero(self.seed[np.minimum(first, len(self.seed) - 1)] == seeds)
        if not len(hit):
            return []
        last = np.searchsorted(self.seed, seeds[hit], side="right")
        times = last - first[hit]
        at = np.repeat(hit, times)
        entry = np.repeat(first[hit] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
        found = []
        for item in np.unique(self.item[entry]):
            own = self.item[entry] == item
            words = self.words[item]
            parts = tiles(doc, words, at[own], self.place[entry[own]])
            covered = sum(n for _, _, n in parts)
            if covered >= coverage * len(words):
                found.append((self.ids[item], covered / len(words), covered, len(parts)))
        return found


def item_blocks(benchmark: DataFrame, most_words: int) -> Iterator[Items]:
    """The items in blocks of bounded size, each sent to all tasks in turn."""
    ids, words, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        hashes = word_hashes(row["text"], SIGNS)
        if len(hashes) < SEED_WORDS:
            continue
        ids.append(row["item_id"])
        words.append(hashes)
        size += len(hashes)
        if size >= most_words:
            yield Items(ids, words)
            ids, words, size = [], [], 0
    if ids:
        yield Items(ids, words)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``doc_id, item_id, coverage, words, tiles``: items of which ``docs`` hold
    at least the share ``coverage``.

    Case and signs don't matter. Null texts and items of fewer than five words
    match nothing. Repeated rows are reported each. Every block of the
    benchmark is one pass over the documents, which are never shuffled.
    """
    schema = "doc_id long, item_id long, coverage double, words long, tiles long"
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def matcher(items: Items):
        def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc, *leak)
                    for doc, text in zip(batch["doc_id"].array, batch["text"].array)
                    for leak in items.leaks(text if isinstance(text, str) else None, coverage)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "words", "tiles"])

        return match

    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark, block_words):
        found = found.union(slim.mapInPandas(matcher(items), schema))
    return found


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
