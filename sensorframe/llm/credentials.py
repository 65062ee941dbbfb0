"""Find credentials in texts by pattern and by inferred format.

Three patterns name certain credentials outright. What they match in the
corpus also serves as labelled examples, beside examples of publicly
documented formats. For each format a prefix tree of the examples' characters
is folded into a probabilistic automaton by merging states whose continuations
are statistically compatible. Every other long token is then scored by how much
likelier the best automaton writes it than ordinary text does.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.tables import read

# Assigned secrets, access key ids and long hexadecimal strings.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ASSIGN_LEAST = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/_=-]")
KINDS = ("assign", "access", "hex", "format")
EXAMPLES = 400
CONFIDENCE = 0.05
LEAST_EXAMPLES = 10
# Ordinary tokens of any length reach this log-likelihood ratio once in a million.
LEAST_RATIO = math.log(1e6)
# Within a token, words and numbers follow each other without a sign this often.
CHANGE = math.log(0.2)
KNOWN_TOKENS = 300_000

DIGITS, SMALL, CAPITALS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS_DIGITS = DIGITS + SMALL + CAPITALS
# Publicly documented formats: parts of fixed text, or of an alphabet and a length.
SECRET_FORMATS = {
    "random password": [(LETTERS_DIGITS, 16)],
    "base64 key": [(LETTERS_DIGITS + "+/", 40)],
    "base32 key": [(CAPITALS + "234567", 32)],
    "code hosting token": ["ghp_", (LETTERS_DIGITS, 36)],
    "code hosting token with signs": ["glpat-", (LETTERS_DIGITS + "-_", 20)],
    "map service key": ["AIza", (LETTERS_DIGITS + "-_", 35)],
    "payment key": ["sk_live_", (LETTERS_DIGITS, 24)],
    "chat bot token": ["xoxb-", (DIGITS, 12), "-", (DIGITS, 12), "-", (LETTERS_DIGITS, 24)],
    "mail service key": ["SG.", (LETTERS_DIGITS + "-_", 22), ".", (LETTERS_DIGITS + "-_", 43)],
}
HEXADECIMAL = DIGITS + "abcdef"
ORDINARY_FORMATS = {
    "uuid": [(HEXADECIMAL, 8), *["-", (HEXADECIMAL, 4)] * 3, "-", (HEXADECIMAL, 12)],
    "number": [(DIGITS, 14)],
    "time": [(DIGITS, 4), "-", (DIGITS, 2), "-", (DIGITS, 2), "T", (DIGITS, 6)],
}

# Symbols of the automata: classes of characters, with their sizes.
CLASSES = {"9": 10, "a": 6, "z": 20, "A": 6, "Z": 20, "+": 5}


def classes(token: str) -> str:
    """Digits, letters that hexadecimal numbers use, other letters, and signs."""
    return "".join(
        "9" if c.isdigit() else "a" if c in "abcdef" else "A" if c in "ABCDEF"
        else "z" if c.islower() else "Z" if c.isupper() else "+"
        for c in token
    )


class FormatAutomaton:
    """A probabilistic automaton inferred from example strings by state merging."""

    def __init__(self, examples: list[str], confidence: float = CONFIDENCE):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        self.seen = [0]
        for text in map(classes, examples):
            at = 0
            for c in text:
                self.seen[at] += 1
                self.count[at][c] = self.count[at].get(c, 0) + 1
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                    self.seen.append(0)
                at = self.next[at][c]
            self.seen[at] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and what follows them differ by chance only."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            n, m = self.seen[a], self.seen[b]
            if not n or not m:
                continue
            room = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for c in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > room:
                    return False
                if c in self.next[a] and c in self.next[b]:
                    pending.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Adds the tree below ``b`` to state ``a``."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            self.seen[a] += self.seen[b]
            for c, n in self.count[b].items():
                self.count[a][c] = self.count[a].get(c, 0) + n
                if c in self.next[a]:
                    pending.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _merge_states(self) -> None:
        kept, edge = [0], [(0, c) for c in sorted(self.next[0])]
        while edge:
            parent, c = edge.pop(0)
            state = self.next[parent][c]
            if state in kept:
                continue
            for known in kept:
                if self._alike(known, state):
                    self.next[parent][c] = known
                    self._fold(known, state)
                    break
            else:
                kept.append(state)
            edge = [(s, c) for s in kept for c in sorted(self.next[s]) if self.next[s][c] not in kept]

    def likelihood(self, token: str) -> float:
        """Log-likelihood of ``token``; minus infinity if no example leads there."""
        at, total = 0, 0.0
        for c in classes(token):
            if c not in self.next[at]:
                return -math.inf
            total += math.log(self.count[at][c] / self.seen[at] / CLASSES[c])
            at = self.next[at][c]
        return total


def documented_examples(parts: list, number: int = 200) -> list[str]:
    """Invented tokens of one format, the same on every call."""
    rng = random.Random(number)
    return [
        "".join(p if isinstance(p, str) else "".join(rng.choices(*p[:1], k=p[1])) for p in parts)
        for _ in range(number)
    ]


# Ordinary text as numbers: 1 to 10 for digits, then letters, 0 for all between words.
NUMBER = np.zeros(256, np.int64)
NUMBER[list(DIGITS.encode())] = range(1, 11)
NUMBER[list(SMALL.encode())] = NUMBER[list(CAPITALS.encode())] = range(11, 37)
SYMBOLS = 37
KIND = np.zeros(256, np.int64)  # 1 digits, 2 small letters, 3 capitals
for kind, of_kind in enumerate((DIGITS, SMALL, CAPITALS), 1):
    KIND[list(of_kind.encode())] = kind
UNSEEN = math.log(0.05 / SYMBOLS)
AGAIN = math.log(0.3)


class OrdinaryText:
    """Log-likelihood of a token by which character follows which in ordinary
    text, given as ``counts`` of pairs. Names in code and paths are ordinary
    too: words may begin within them."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(SYMBOLS, SYMBOLS) + 0.01
        log = np.log(counts / counts.sum(axis=1, keepdims=True))
        self.within = np.maximum(log, UNSEEN)
        np.fill_diagonal(self.within, np.maximum(self.within.diagonal(), AGAIN))
        self.anew = np.maximum(self.within[:, :1] + self.within[:1, :], UNSEEN) + CHANGE

    def likelihood(self, token: str) -> float:
        raw = np.frombuffer(token.encode(), np.uint8)
        at, kind = NUMBER[raw], KIND[raw]
        before, kind_before = np.r_[0, at[:-1]], np.r_[0, kind[:-1]]
        # A capital may start a word and small letters follow it.
        changed = (kind != kind_before) & (kind > 0) & (kind_before > 0)
        changed &= ~((kind_before == 3) & (kind == 2))
        return float(np.where(changed, self.anew[before, at], self.within[before, at]).sum())


def ordinary_text(docs: DataFrame) -> OrdinaryText:
    """What follows what in all texts of ``docs``. Only one small table of
    counts per task leaves the executors."""
    pairs_of = SYMBOLS * SYMBOLS

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(pairs_of, np.int64)
        for batch in batches:
            for text in batch["text"]:
                at = NUMBER[np.frombuffer(text, np.uint8)]
                counts += np.bincount(at[:-1] * SYMBOLS + at[1:], minlength=pairs_of)
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": at, "times": counts[at]})

    texts = docs.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    found = texts.mapInPandas(pairs, "pair long, times long").groupBy("pair").agg(F.sum("times"))
    counts = np.zeros(pairs_of)
    for pair, times in found.collect():  # one row per pair of symbols
        counts[pair] = times
    return OrdinaryText(counts)


class SecretFinder:
    """The patterns, and automata for the formats of ``examples`` and the
    documented ones. Without ``ordinary`` text to compare with, only the
    patterns count."""

    def __init__(self, examples: list[str], ordinary: OrdinaryText | None = None):
        self.ordinary, self.known = ordinary, {}
        by_kind: dict[frozenset, list[str]] = {}
        for example in examples:
            by_kind.setdefault(frozenset(classes(example)), []).append(example)
        labelled = [part for part in by_kind.values() if len(part) >= LEAST_EXAMPLES]
        self.secret = [FormatAutomaton(e) for e in [*labelled, *map(documented_examples, SECRET_FORMATS.values())]]
        self.harmless = [FormatAutomaton(documented_examples(f)) for f in ORDINARY_FORMATS.values()]

    def _is_secret(self, token: str) -> bool:
        usual = self.ordinary.likelihood(token)
        # No format is likelier than digits alone.
        if -len(token) * math.log(10) - usual < LEAST_RATIO:
            return False
        usual = max(usual, *(a.likelihood(token) for a in self.harmless))
        return max(a.likelihood(token) for a in self.secret) - usual >= LEAST_RATIO

    def is_secret(self, token: str) -> bool:
        """Whether some format explains ``token`` far better than ordinary text."""
        if token not in self.known:
            if len(self.known) >= KNOWN_TOKENS:
                self.known.clear()
            self.known[token] = self._is_secret(token)
        return self.known[token]

    def spans(self, text: str | None) -> list[tuple[int, str, int]]:
        """``(start, kind, end)`` of all findings, by start and then kind."""
        if not text:
            return []
        found = base_spans(text)
        if self.ordinary:
            taken = [(s, e) for s, _, e in found]
            for m in CANDIDATE.finditer(text):
                if self.is_secret(m.group()) and not any(s < m.end() and m.start() < e for s, e in taken):
                    found.append((m.start(), "format", m.end()))
        return sorted(found, key=lambda x: (x[0], KINDS.index(x[1]), x[2]))


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """What the three patterns match, in code points with an exclusive end."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [
            (m.start(), "assign", m.end())
            for m in ASSIGN.finditer(text)
            if len(m.group(2)) >= ASSIGN_LEAST
        ]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def labelled_credentials(docs: DataFrame, most: int = EXAMPLES) -> list[str]:
    """At most ``most`` distinct matches of the patterns, an even choice by hash."""

    @F.pandas_udf("array<string>")
    def values(batch: pd.Series) -> pd.Series:
        def of(text: str | None) -> list[str]:
            spans = base_spans(text) if text else []
            whole = [text[s:e] for s, _, e in spans]
            return [ASSIGN.fullmatch(w)[2] if k == "assign" else w for w, (_, k, _) in zip(whole, spans)]

        return batch.map(of)

    found = docs.select(F.explode(values("text")).alias("value")).distinct()
    return [r["value"] for r in found.orderBy(F.xxhash64("value"), "value").limit(most).collect()]


def find_secrets(docs: DataFrame, finder: SecretFinder) -> DataFrame:
    """``docs`` with an array ``secrets`` of ``start, kind, end`` structs.

    A null or empty text has none. Texts are searched whole; repeated rows get
    equal results. A column ``secrets`` that ``docs`` has already is replaced.
    """

    @F.pandas_udf("array<struct<start:long,kind:string,end:long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(
                [[{"start": s, "kind": k, "end": e} for s, k, e in finder.spans(t)] for t in batch],
                dtype="object",
            )

    return docs.withColumn("secrets", spans("text"))


def redact(docs: DataFrame, finder: SecretFinder, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``."""

    @F.pandas_udf("string")
    def cleaned(batch: pd.Series) -> pd.Series:
        def of(text: str | None) -> str | None:
            parts, at = [], 0
            for start, _, end in finder.spans(text):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if parts else text

        return batch.map(of)

    return docs.withColumn("text", cleaned("text"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the credentials in all documents."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, SecretFinder(labelled_credentials(docs), ordinary_text(docs)))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def number(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
