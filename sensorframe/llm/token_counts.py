"""Count byte-level BPE tokens without producing them.

A text is cut into pre-tokens by the tokenizer's split pattern. Distinct
pre-tokens are held as one ragged array of symbols; each step finds every
sequence's lowest-rank adjacent pair and merges it in all sequences at once,
until no sequence has a mergeable pair. The symbols that survive are the
tokens. Pre-tokens of thousands of bytes would need as many steps and merge
pair by pair instead.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.tables import read

# The split pattern of byte-level BPE tokenizers.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int64).max
# Every character of the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
CHARS_AT_ONCE = 1_000_000
CHUNKS_AT_ONCE = 50_000
CACHED = 1_000_000
LONG_PIECE = 1000


class SeenCounts(dict):
    """Known counts; a lookup of anything else notes it and gives 0."""

    def __init__(self) -> None:
        self.unseen: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self.unseen.append(chunk)
        return 0


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TokenCounter:
    """Token counts of texts under one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = len(vocab)
        self.of_byte = np.array([vocab[c] for _, c in sorted(byte_symbols().items())], np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made
        special = [t["content"] for t in spec.get("added_tokens") or []]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(SPLIT)
        self.merges: dict[int, tuple[int, int]] = {}
        self.of_piece: dict[str, int] = {}
        self.after_space = SeenCounts()

    def _left_of_long(self, piece: bytes) -> int:
        """As :meth:`symbols_left` for one string, from a queue of its pairs."""
        if not self.merges:
            self.merges = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.made[self.ranks].tolist())))
        ids = [*self.of_byte[np.frombuffer(piece, np.uint8)].tolist(), -1]
        after, before, left = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1)), len(piece)
        waiting: list[tuple[int, int, int]] = []

        def wait(i: int) -> None:
            key = ids[i] * self.size + ids[after[i]]
            if i >= 0 and ids[after[i]] >= 0 and key in self.merges:
                heapq.heappush(waiting, (self.merges[key][0], i, key))

        for i in range(len(piece)):
            wait(i)
        while waiting:
            _, i, key = heapq.heappop(waiting)
            j = after[i]
            if ids[i] < 0 or ids[j] < 0 or ids[i] * self.size + ids[j] != key:
                continue  # one of the two has merged with another
            ids[i], ids[j], left = self.merges[key][1], -1, left - 1
            after[i], before[after[j]] = after[j], i
            wait(i)
            if before[i] >= 0:
                wait(before[i])
        return left

    def symbols_left(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols each non-empty byte string keeps after all merges."""
        long = {i: self._left_of_long(p) for i, p in enumerate(pieces) if len(p) > LONG_PIECE}
        if long:
            left = self.symbols_left([b"a" if i in long else p for i, p in enumerate(pieces)])
            left[list(long)] = list(long.values())
            return left
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        left = sizes.copy()
        while len(ids):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            key = ids[:-1] * self.size + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            joined = (owner[1:] == owner[:-1]) & (self.keys[at] == key)
            rank = np.full(len(ids), NO_RANK)
            rank[:-1][joined] = self.ranks[at[joined]]
            lengths = np.diff(np.r_[starts, len(ids)])
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            live = best < NO_RANK
            hit = np.flatnonzero(live & (rank == best))
            # Of overlapping matches (a pair of equal symbols in a run) every second one merges.
            index = np.arange(len(hit))
            new_run = np.r_[True, np.diff(hit) != 1][: len(hit)]
            hit = hit[(index - np.maximum.accumulate(np.where(new_run, index, 0))) % 2 == 0]
            ids[hit] = self.made[rank[hit]]
            left -= np.bincount(owner[hit], minlength=len(left))
            live[hit + 1] = False
            ids, owner = ids[live], owner[live]
        return left

    def _learn(self, chunks: set[str]) -> dict[str, int]:
        """Token counts of chunks that each start and end at a pre-token's edge."""
        # A space and letters are one pre-token; the pattern cuts all else.
        words = [c for c in chunks if c[1:].isalpha() and c[0] == " "]
        cut = {c: self.split.findall(c) for c in chunks.difference(words)}
        pieces = list({p for parts in cut.values() for p in parts if p not in self.of_piece})
        new = [p.encode("utf-8", "replace") for p in words + pieces]
        counts = self.symbols_left(new).tolist() if new else []
        self.of_piece.update(zip(pieces, counts[len(words) :]))
        known = dict(zip(words, counts))
        for c, parts in cut.items():
            known[c] = sum([self.of_piece[p] for p in parts])
        return known

    def _chunks(self, text: str) -> Iterator[tuple[list[str], list[str]]]:
        """Parts of a text, and parts that follow a single space.

        A pre-token starts before every space unless white space precedes it,
        so most texts can be cut there and looked up without the pattern.
        """
        if any(w + " " in text for w in WHITE_SPACE):
            found = self.split.finditer(text)
            while part := [m.group() for m in islice(found, CHUNKS_AT_ONCE)]:
                yield part, []
            return
        start, first = 0, True
        while start >= 0:
            end = text.find(" ", start + CHARS_AT_ONCE)
            head, *rest = text[start : end if end >= 0 else None].split(" ")
            yield ([head], rest) if first else ([], [head, *rest])
            start, first = end + 1 if end >= 0 else -1, False

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; special strings inside a text count as one."""
        totals, waiting = [0] * len(texts), []

        def settle() -> None:
            counts = self._learn({c for _, c in waiting})
            for i, c in waiting:
                totals[i] += counts[c]
            self.after_space.update((c[1:], n) for c, n in counts.items() if c[:1] == " ")
            waiting.clear()
            for cache in (self.after_space, self.of_piece):
                if len(cache) > CACHED:
                    cache.clear()

        for i, text in enumerate(texts):
            segments = [text or ""]
            if self.special and self.special.search(segments[0]):
                segments = self.special.split(text)
                totals[i] += len(segments) - 1
            for segment in segments:
                for alone, after_space in self._chunks(segment):
                    waiting += [(i, c) for c in alone]
                    totals[i] += sum(map(self.after_space.__getitem__, after_space))
                    waiting += [(i, " " + c) for c in self.after_space.unseen]
                    self.after_space.unseen.clear()
                    if len(waiting) >= CHUNKS_AT_ONCE:
                        settle()
        settle()
        return totals


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null text counts as empty: 0 bytes and 0 tokens. Repeated rows are
    counted each; other columns are left out.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            yield pd.Series(counter.count(batch.tolist()), dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.octet_length(whole).cast("long").alias("n_bytes"),
        tokens(whole).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token counts of all documents, marking those over 512 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read(spark, base_dir, "documents"), f"{folder}/byte_bpe_50k.json", 512)
