"""Score texts for toxicity with a lexicon learned from labelled documents.

Terms are words, or word beginnings shared by many inflected forms, whose
documents are labelled toxic far more often than chance allows. They form a
trie; Levenshtein automata of one edit are run along it in step with each
word, so misspelled terms are found without comparing words to terms. Every
hit is weighed by what its term meant in the labelled documents and by the
words around it: quoted or attributed hits count less, hits close to other
hits count in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.tables import read, written

WORD = re.compile(r"\w+")
PREFIXES = range(4, 9)
SHORTEST_FUZZY = 5
WINDOW = 6
QUOTES = "\"'“”„«»‘’"
QUOTED = 0.4
MOST_FORMS = 3
HARMLESS_KEPT = 500_000
# Labelled documents to learn from, at most; their texts are the only ones that move.
MOST_EXAMPLES = 20_000
# Words that attribute what stands near them to somebody else.
ATTRIBUTION = frozenset(
    "said says wrote writes quote quoted quotes called calls word words term slur insult".split()
)


@dataclass
class Lexicon:
    """Toxic terms with their weights, as one automaton over a trie.

    ``exact`` gives each term's probability that a document is toxic when it
    holds one, two, or three and more different words that match the term;
    ``fuzzy`` gives it for a misspelled one. A term ending in ``*`` matches
    any word it begins.
    """

    exact: dict[str, tuple[float, ...]]
    fuzzy: dict[str, float]
    base: float
    steps: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self.nodes: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.deep = [0]  # length of the longest term below a node
        for term in self.exact:
            at, letters = 0, term.rstrip("*")
            for c in letters:
                self.deep[at] = max(self.deep[at], len(letters))
                if c not in self.nodes[at]:
                    self.nodes[at][c] = len(self.nodes)
                    self.nodes.append({})
                    self.deep.append(len(letters))
                at = self.nodes[at][c]
            self.deep[at] = max(self.deep[at], len(letters))
            self.ends[at] = term
        self.start = frozenset({(0, 0)})
        self.found: dict[frozenset, tuple[str, bool] | None] = {}
        self.harmless: set[str] = set()

    def _closure(self, state: set[tuple[int, int]]) -> frozenset:
        """Adds a skipped letter of the term; keeps the fewest edits per node."""
        fewest: dict[int, int] = {}
        for node, edits in state:
            fewest[node] = min(edits, fewest.get(node, 9))
        for node, edits in list(fewest.items()):
            if edits == 0 and node:
                for child in self.nodes[node].values():
                    if self.deep[child] >= SHORTEST_FUZZY:
                        fewest[child] = min(1, fewest.get(child, 9))
        return frozenset(fewest.items())

    def _step(self, state: frozenset, c: str) -> frozenset:
        after = set()
        for node, edits in state:
            if node < 0 or self.ends.get(node, "").endswith("*"):
                after.add((node, edits))  # the rest of the word is free
            if node < 0:
                continue
            if (child := self.nodes[node].get(c)) is not None:
                after.add((child, edits))
            if edits == 0 and node and self.deep[node] >= SHORTEST_FUZZY:
                after.add((node, 1))  # an extra letter in the word
                after.update((child, 1) for child in self.nodes[node].values())
        return self._closure(after)

    def match(self, word: str) -> tuple[str, bool] | None:
        """The term that ``word`` is or, within one edit, misspells; and
        whether it is exact. The first letter must be right."""
        state = self.start
        for c in word:
            following = self.steps.get((state, c))
            if following is None:
                if len(self.steps) > 500_000:
                    self.steps.clear()
                following = self.steps[state, c] = self._step(state, c)
            if not following:
                return None
            state = following
        if state not in self.found:
            hits = [
                (edits, -len(t), t)
                for node, edits in state
                if (t := self.ends.get(node)) and (not edits or len(t.rstrip("*")) >= SHORTEST_FUZZY)
            ]
            self.found[state] = (min(hits)[2], not min(hits)[0]) if hits else None
        return self.found[state]

    def _suspects(self, text: str) -> dict[str, tuple[str, bool]]:
        """The distinct words of ``text`` that match, with their terms."""
        found = {}
        for word in set(WORD.findall(text)).difference(self.harmless):
            if hit := self.match(word):
                found[word] = hit
            else:
                self.harmless.add(word)
        if len(self.harmless) > HARMLESS_KEPT:
            self.harmless.clear()
        return found

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that ``text`` is toxic; ``base`` without hits."""
        text = (text or "").lower()
        if not (suspects := self._suspects(text)):
            return self.base
        hits = [
            (i, m.start(), m.end(), *suspects[m.group()])
            for i, m in enumerate(WORD.finditer(text))
            if m.group() in suspects
        ]
        context: dict[tuple[str, bool], float] = {}
        forms: dict[tuple[str, bool], set[str]] = {}
        for k, (i, start, end, *hit) in enumerate(hits):
            near = any(abs(hits[j][0] - i) <= WINDOW for j in (k - 1, k + 1) if 0 <= j < len(hits))
            share = QUOTED if not near and quoted(text, start, end) else 1.0
            context[*hit,] = max(share, context.get((*hit,), 0.0))
            forms.setdefault((*hit,), set()).add(text[start:end])
        clean = 1 - self.base
        for (term, exact), share in context.items():
            weights = self.exact[term] if exact else (self.fuzzy.get(term, 0.0),)
            weight = weights[min(len(forms[term, exact]), len(weights)) - 1]
            clean *= 1 - min(weight * share, 0.999)
        return 1 - clean


def quoted(text: str, start: int, end: int) -> bool:
    """Whether a hit stands in quotation marks or beside words of attribution."""
    before, after = text[max(0, start - 60) : start], text[end : end + 60]
    if re.search(rf"(?:^|\s)[{QUOTES}][^{QUOTES}\n]*$", before) and re.search(
        rf"^[^{QUOTES}\n]*[{QUOTES}]", after
    ):
        return True
    around = WORD.findall(before)[-WINDOW:] + WORD.findall(after)[:WINDOW]
    return not ATTRIBUTION.isdisjoint(around)


def weight_of(toxic: int, clean: int, base: float) -> float:
    """Share of toxic documents among those of a term, drawn towards ``base``."""
    return (toxic + base) / (toxic + clean + 1)


def gain(toxic: int, clean: int, base: float) -> float:
    """Log-likelihood gained by giving a term's documents a rate of their own."""
    p = toxic / max(1, toxic + clean)
    more = clean * math.log((1 - p) / (1 - base)) if clean else 0.0
    return toxic * math.log(p / base) + more if p > base else 0.0


def gain_of(base: float) -> F.Column:
    """:func:`gain` of the columns ``toxic`` and ``clean``."""
    p = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    more = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - p) / (1 - base))).otherwise(0.0)
    return F.when(p > base, F.col("toxic") * F.log(p / base) + more).otherwise(0.0)


def least_gain(words: int) -> float:
    """What a term must gain to be no matter of chance among so many ``words``."""
    return math.log(max(words, 2)) + 2


def choose_terms(counts: pd.DataFrame, base: float, words: int) -> list[str]:
    """Terms too toxic for chance, given that ``words`` were looked at, most telling first.

    ``counts`` has ``term, toxic, clean``; beginnings of words end in ``*``.
    Of terms that cover each other only the most telling stays.
    """
    least = least_gain(words)
    told = {
        term: told
        for term, toxic, clean in counts.itertuples(index=False)
        if toxic > clean and (told := gain(toxic, clean, base)) > least
    }
    chosen: dict[str, None] = {}
    covered: set[str] = set()
    for term in sorted(told, key=lambda t: (-told[t], t[-1] == "*", -len(t), t)):
        letters = term.rstrip("*")
        inside = any(letters[:k] + "*" in chosen for k in PREFIXES)
        if not inside and not (term[-1] == "*" and letters in covered):
            chosen[term] = None
            covered.update(letters[:k] for k in PREFIXES)
    return list(chosen)


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """A lexicon from rows of ``text`` and ``toxic`` (0 or 1, null left out).

    Equal texts with equal labels count once: copies tell nothing new. Word
    counts stay in Spark; only terms too toxic for chance reach the driver,
    all of them. Without both kinds of label the lexicon is empty and every
    text scores the base rate.
    """
    examples = labelled.where("toxic in (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("long").alias("toxic")
    )
    rows = written(
        examples.select(
            F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+")).alias("words"),
            "toxic",
            F.xxhash64("text").alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "examples",
    )
    first = rows.groupBy("digest", "toxic").agg(F.min("row").alias("row")).select("row")
    rows = written(rows.join(first, "row", "left_semi").select("words", "toxic"), "distinct-examples")
    words = written(
        rows.select(F.explode("words").alias("word"), "toxic")
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")),
        "words",
    )
    toxic, total = rows.agg(F.sum("toxic"), F.count("toxic")).first()
    if not toxic or toxic == total:
        return Lexicon({}, {}, (toxic or 0) / total if total else 0.0)
    base, n_words = toxic / total, words.count()
    forms = F.array(
        F.col("word"),
        *[F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in PREFIXES],
    )
    terms = (
        words.select(F.explode(forms).alias("term"), "toxic", "clean")
        .where("term is not null")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 3 and toxic > clean")
        # The exact test follows; rounding must not anticipate it.
        .where(gain_of(base) > least_gain(n_words) - 1e-6)
        .toPandas()
    )
    ranks = {t: i for i, t in enumerate(choose_terms(terms, base, n_words))}

    @F.pandas_udf("term string, forms int")
    def most_telling(batch: pd.Series) -> pd.DataFrame:
        def first(words) -> tuple[str | None, int]:
            begun = Counter(w[:n] + "*" for w in words for n in PREFIXES if len(w) >= n)
            term = min(ranks.keys() & (begun.keys() | set(words)), key=ranks.get, default=None)
            return term, min(begun.get(term, 1), MOST_FORMS)

        return pd.DataFrame([first(w) for w in batch], columns=["term", "forms"])

    # Words that merely stand in copies of a toxic text beside a more telling
    # term explain no document of their own, and go.
    own = (
        # Otherwise the filter below would have every hit looked up twice.
        rows.select(most_telling.asNondeterministic()("words").alias("hit"), "toxic")
        .select("hit.*", "toxic")
        .where("term is not null")
        .groupBy("term", "forms")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .toPandas()  # at most MOST_FORMS rows per candidate term
    )
    exact = {}
    for term, part in sorted(own.groupby("term"), key=lambda x: ranks[x[0]]):
        toxic_docs, clean_docs = int(part["toxic"].sum()), int(part["clean"].sum())
        if gain(toxic_docs, clean_docs, base) > 2:
            weights, whole = [], weight_of(toxic_docs, clean_docs, base)
            for forms in range(1, MOST_FORMS + 1):
                at = part[part["forms"] == forms]
                known = weight_of(int(at["toxic"].sum()), int(at["clean"].sum()), whole)
                weights.append(max(known, *weights[-1:]) if weights else known)
            exact[term] = tuple(weights)
    found = Lexicon(exact, {}, base)

    def misspelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [found.match(w) for w in batch["word"]]
            batch["term"] = [h[0] if h and not h[1] else None for h in hits]
            yield batch.dropna(subset="term")[["term", "toxic", "clean"]]

    near = (
        words.mapInPandas(misspelled, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .collect()  # one row per term
    )
    seen = {r["term"]: (r["toxic"], r["clean"]) for r in near}
    fuzzy = {
        t: (seen.get(t, (0, 0))[0] + 2 * w[0]) / (sum(seen.get(t, (0, 0))) + 2)
        for t, w in exact.items()
    }
    # Toxic documents without any hit set the score of texts without hits.
    return Lexicon(exact, fuzzy, min(base, 0.25) / 4)


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on).

    Whole texts are scored; a null or empty text gets the base score.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([lexicon.score(t) for t in batch], dtype="float64")

    return docs.withColumn("score", scores.asNondeterministic()("text")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by checksum of their id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> DataFrame:
    """``text, toxic`` of labelled documents that are not held out.

    Of more than ``most`` labels about that many are used, chosen by a hash of
    ``doc_id``, so their ids fit a broadcast and no other text is moved.
    """
    usable = labels.where(~held_out()).where("toxic in (0, 1)").select("doc_id", "toxic")
    share = min(1.0, most / max(1, usable.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    wanted = F.broadcast(usable.where(chosen))
    return docs.select("doc_id", "text").join(wanted, "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, with the held-out fifth marked."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(training_rows(docs, read(spark, base_dir, "labels")))
    return score_documents(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
