"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters to the packing, so the
corpus is reduced to one count per length (at most ``capacity`` rows). Bin
completion searches over those counts: around the largest piece left it
enumerates the undominated fillings, uses each as often as the counts allow,
and drops branches whose waste can no longer beat the best packing found.
The plan is then dealt to the pieces by their rank within their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sensorframe.llm.tables import read, written
from sensorframe.llm.token_counts import SPLIT, WHITE_SPACE, byte_symbols

CAPACITY = 1024
SEARCH_STEPS = 20_000
FILLINGS = 8
LONG_SPACE = re.compile(f"[{WHITE_SPACE}]{{100000,}}")


@dataclass(frozen=True)
class Pattern:
    """``times`` sequences with the same ``(length, copies)`` parts, largest first."""

    parts: tuple[tuple[int, int], ...]
    times: int


def lower_bound(counts: np.ndarray) -> int:
    """Sequences that no packing can undercut: for each small length k, pieces
    over capacity - k and over half stand alone, and what the latter leave
    open is set against the pieces of k up to half."""
    cap = len(counts) - 1
    total = int(counts @ np.arange(cap + 1))
    best, size = -(-total // cap), np.arange(cap + 1)
    for k in range(0, cap // 2 + 1):
        alone = int(counts[size > cap - k].sum())
        half = (2 * size > cap) & (size <= cap - k)
        small = (2 * size <= cap) & (size >= k)
        room = int(counts[half].sum()) * cap - int(counts[half] @ size[half])
        need = int(counts[small] @ size[small]) - room
        best = max(best, alone + int(counts[half].sum()) + max(0, -(-need // cap)))
    return best


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Fill around the largest piece with the largest that fits, again and again."""
    left, plan = counts.copy(), []
    while left.any():
        room, parts = len(left) - 1, []
        fits = np.flatnonzero(left)
        while len(fits := fits[fits <= room]):
            size = int(fits[-1])
            copies = min(int(left[size]), room // size)
            parts.append((size, copies))
            room -= size * copies
            fits = fits[:-1]
        times = min(int(left[s]) // c for s, c in parts)
        for s, c in parts:
            left[s] -= c * times
        plan.append(Pattern(tuple(parts), times))
    return plan


def fillings(counts: np.ndarray, room: int, most: int = FILLINGS) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with pieces in stock, least waste first.

    A piece that fits exactly dominates everything. A single piece dominates
    any set whose sum is not larger, so sets must exceed the largest single.
    """
    stock = np.flatnonzero(counts[: room + 1])
    stock = stock[stock > 0]
    if not len(stock):
        return [()]
    single = int(stock[-1])
    if single == room:
        return [(single,)]
    found = {(single,)}
    # Pairs: for each larger piece the largest partner that still fits.
    partner = np.searchsorted(stock, room - stock, side="right") - 1
    ok = (partner >= 0) & (stock[partner] <= stock) & (stock + stock[partner] > single)
    ok &= (stock[partner] != stock) | (counts[stock] > 1)
    pairs = stock[ok]
    sums = pairs + stock[partner[ok]]
    for i in np.argsort(-sums, kind="stable")[:most]:
        found.add((int(pairs[i]), int(sums[i] - pairs[i])))
    # Larger sets: lead with a piece, then always the largest that fits.
    if max(map(sum, found)) < room:
        for lead in stock[::-1][:most]:
            have, rest, chosen = counts.copy(), room, []
            size = int(lead)
            while size:
                chosen.append(size)
                have[size] -= 1
                rest -= size
                fit = np.flatnonzero(have[1 : min(size, rest) + 1]) if rest else ()
                size = int(fit[-1]) + 1 if len(fit) else 0
            if sum(chosen) > single:
                found.add(tuple(chosen))
    return sorted(found, key=lambda x: (-sum(x), len(x), [-s for s in x]))[:most]


def pack_counts(counts: np.ndarray, steps: int = SEARCH_STEPS) -> list[Pattern]:
    """A packing of ``counts[length]`` pieces of each length; every piece is placed.

    The search ends when the lower bound is met or after ``steps`` branches;
    the best packing so far is returned either way.
    """
    counts = np.asarray(counts, np.int64)
    cap = len(counts) - 1
    total = int(counts @ np.arange(cap + 1))
    best = best_fit(counts)
    least, used = lower_bound(counts), sum(p.times for p in best)
    left, plan, waste = counts.copy(), [], 0

    def options() -> Iterator[Pattern]:
        large = int(np.flatnonzero(left)[-1])
        left[large] -= 1
        sets = fillings(left, cap - large)
        left[large] += 1
        for chosen in sets:
            sizes, copies = np.unique([large, *chosen], return_counts=True)
            parts = tuple(zip(sizes[::-1].tolist(), copies[::-1].tolist()))
            yield Pattern(parts, min(int(left[s]) // c for s, c in parts))

    stack = [options()] if total and used > least else []
    while stack and used > least and steps:
        steps -= 1
        step = next(stack[-1], None)
        if step is None:
            stack.pop()
            if plan:
                undone = plan.pop()
                for s, c in undone.parts:
                    left[s] += c * undone.times
                waste -= undone.times * (cap - sum(s * c for s, c in undone.parts))
            continue
        lost = step.times * (cap - sum(s * c for s, c in step.parts))
        if waste + lost > (used - 1) * cap - total:
            continue
        for s, c in step.parts:
            left[s] -= c * step.times
        plan.append(step)
        waste += lost
        if left.any():
            stack.append(options())
        else:
            best, used = list(plan), sum(p.times for p in plan)
            stack.append(iter(()))
    return best


def places(plan: list[Pattern], capacity: int) -> dict[str, np.ndarray]:
    """For each length, consecutive ranges of ranks and where they go: piece
    ``first + i`` stands in sequence ``sequence + i // copies`` at
    ``offset + i % copies * length``."""
    seen, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for p in plan:
        offset = 0
        for size, copies in p.parts:
            rows.append((size, seen[size], sequence, offset, copies))
            seen[size] += copies * p.times
            offset += size * copies
        sequence += p.times
    names = ("length", "first", "sequence", "offset", "copies")
    table = pd.DataFrame(rows, columns=names, dtype="int64").sort_values(["length", "first"])
    return {n: table[n].to_numpy() for n in names}


def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """Ids of a text by the byte-level BPE of a tokenizer file, special strings recognised."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    byte_of = {c: b for b, c in byte_symbols().items()}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
    ranks = {
        bytes(byte_of[c] for c in token): i
        for token, i in spec["model"]["vocab"].items()
        if token not in special
    }
    made, unsplit = (
        tiktoken.Encoding("vocabulary", pat_str=split, mergeable_ranks=ranks, special_tokens=special)
        for split in (SPLIT, r"(?s).+")
    )

    def encode(text: str) -> np.ndarray:
        # The library cannot split about a million white-space characters in a row.
        # The split pattern always cuts before the last of them if a word follows.
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids.append(made.encode_to_numpy(text[at : run.start()], allowed_special="all"))
            ids.append(unsplit.encode_to_numpy(text[run.start() : end]))
            at = end
        ids.append(made.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(ids)

    return encode


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and the
    end mark, whole or cut so that only its first piece is short."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary)
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].array, batch["text"].array):
                ids = np.append(encode(text), end_id)
                ids = ids.astype("<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                piece = 0
                while start < len(ids):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
                    piece, start, end = piece + 1, end, end + capacity
            yield pd.DataFrame(rows, columns=names)

    slim = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    return slim.mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = CAPACITY
) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    A null or empty text is the end mark alone. Repeated rows are packed each.
    Pieces of one length are ranked within salted groups, so a length that
    many documents share spreads over tasks; no documents give no rows.
    """
    pieces = written(cut_pieces(docs, vocabulary, end_id, capacity), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # one row per length
        counts[r["length"]] = r["count"]
    salts = max(256, int(counts.sum()) // 100_000)
    place = places(pack_counts(counts), capacity)

    salted = pieces.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts))
    )
    before = W.partitionBy("length").orderBy("salt").rowsBetween(W.unboundedPreceding, -1)
    firsts = written(
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count"),
        "ranks",
    )
    within = W.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        salted.withColumn("nth", F.row_number().over(within) - 1)
        .join(firsts, ["length", "salt"])
        .withColumn("rank", F.col("before") + F.col("nth"))
    )

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = place["length"] << 48 | place["first"]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            i, copies = rank - place["first"][at], place["copies"][at]
            batch["sequence_id"] = place["sequence"][at] + i // copies
            batch["offset"] = place["offset"][at] + i % copies * length
            yield batch.drop(columns="rank")

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, "rank").mapInPandas(
        deal,
        "doc_id long, piece int, start long, length long, ids_crc32 long, "
        "sequence_id long, offset long",
    )


def packed_documents(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read(spark, base_dir, "documents"), f"{folder}/byte_bpe_50k.json")
