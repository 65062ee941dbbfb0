"""Find stretches of a text in which a few words repeat over and over.

A run is a stretch of words with a smallest period that covers the period at
least four times and that no neighbouring word extends. For each period the
words on a grid of twice its width are compared with those one and two periods
on; a run of that period cannot miss the grid. What agrees there is extended
to both sides by a grammar of the texts, made by recompression, which finds
the exact ends of long stretches in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.grammar import Grammar

REPEATS = 4
LEAST_WORDS = 6
WORDS_AT_ONCE = 1_000_000
PLACES_AT_ONCE = 4_000_000
RESULT = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def grid_places(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``i`` and periods ``p`` whose words agree at ``i`` and one and
    two periods on, in blocks. ``ends`` are the ends of the texts in
    ``words``, longest text first, so long periods only look at long texts."""
    lengths = np.diff(ends, prepend=0)
    places, periods, held = [], [], 0
    for period in range(1, int(lengths.max(initial=0)) // REPEATS + 1):
        texts = np.searchsorted(-lengths, -period * REPEATS, side="right")
        upto = int(ends[texts - 1])
        grid = words[: upto - 2 * period : 2 * period]
        at = np.flatnonzero(grid == words[period : upto - period : 2 * period]) * (2 * period)
        for more in (period, period // 2, period - 1, period // 4):
            at = at[words[at + more] == words[at + more + period]]
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), period))
            held += len(at)
        if held > PLACES_AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def extended(words: np.ndarray, ends: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """``start, end, period`` of the stretches around the places. Of places in
    one stretch only the first is extended."""
    touched = np.zeros(len(ends), bool)
    touched[np.searchsorted(ends, places, side="right")] = True
    kept = np.r_[True, np.repeat(touched, np.diff(ends, prepend=1))]
    grammar, index = Grammar(words[kept]), np.cumsum(kept) - 1
    found = []
    while len(places):
        first = np.r_[True, (np.diff(periods) != 0) | (np.diff(places) != 2 * periods[1:])]
        at, period = places[first], periods[first]
        here, there = index[at], index[at + period]
        start = at - grammar.agree(here, there, back=True)
        end = at + period + grammar.agree(here, there)
        found.append(np.stack([start, end, period], axis=1))
        beyond = places + periods > end[np.cumsum(first) - 1]
        places, periods = places[beyond & ~first], periods[beyond & ~first]
    return np.concatenate(found)


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """``start, length, period`` of every run in each text, by start and period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    # Words count by their 64-bit hashes. Around texts stand numbers that occur once.
    parts = [np.array([-1])]
    for border, i in enumerate(order, 2):
        parts += [np.fromiter(map(hash, texts[i]), np.int64, len(texts[i])), np.array([-border])]
    words = np.concatenate(parts)
    ends = 1 + np.cumsum([len(texts[i]) + 1 for i in order], dtype=np.int64)
    found = [np.empty((0, 3), np.int64)]
    found += [extended(words, ends, *block) for block in grid_places(words, ends)]
    start, end, period = np.concatenate(found).T
    enough = end - start >= np.maximum(LEAST_WORDS, REPEATS * period)
    start, end, period = start[enough], end[enough], period[enough]
    # A stretch is found under each multiple of its period that it covers often enough.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    new = np.r_[True, (np.diff(start) != 0) | (np.diff(end) != 0)][: len(start)]
    start, end, period = start[new], end[new], period[new]
    out: list[np.ndarray] = [np.empty((0, 3), np.int64)] * len(texts)
    own = np.searchsorted(ends, start, side="right")
    edges = np.searchsorted(own, np.arange(len(order) + 1))
    begins = np.r_[1, ends]
    for k in np.unique(own):
        rows = slice(edges[k], edges[k + 1])
        runs = np.stack([start[rows] - begins[k], (end - start)[rows], period[rows]], axis=1)
        out[order[k]] = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return out


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside runs and each run's first period, joined by a space."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of bounded size."""
    group, held = [], 0
    for text in texts:
        words = (text.as_py() or b"").split()  # ASCII white space
        if held and held + len(words) > WORDS_AT_ONCE:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words) + 1
    if group:
        yield group


def _runs(texts: pa.Array) -> pa.Array:
    sizes, counts, runs, collapsed = [], [0], [np.empty((0, 3), np.int64)], []
    for group in _groups(texts):
        found = find_runs(group)
        sizes += map(len, group)
        counts += map(len, found)
        runs += found
        collapsed += map(collapse, group, found)
    columns = [pa.array(column) for column in np.concatenate(runs).T]
    each = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), each),
            pa.array(collapsed, pa.binary()).cast(pa.string()),
        ],
        ["n_words", "runs", "collapsed"],
    )


def periodic_runs(text: Column) -> Column:
    """``n_words``, the ``runs`` (array of ``start, length, period`` in words)
    and the ``collapsed`` text, in which each run stands once.

    Words are what ASCII white space separates, compared byte by byte. A null,
    empty or blank text has no words, no runs and an empty collapsed text. The
    result depends on the text alone, so repeated rows get equal results.
    """
    return F.arrow_udf(_runs, RESULT)(F.coalesce(text, F.lit("")).cast("binary"))


def clearest_run(runs: Column) -> Column:
    """The run with most periods; of equals the first, then that of the
    shorter period. Null without runs."""
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.reduce(
        runs,
        none,
        lambda best, run: F.when(
            best.isNull() | (run.length * best.period > best.length * run.period), run
        ).otherwise(best),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the clearest one and digests of all
    runs and of the collapsed text. Expects ``doc_id`` and ``text``; other
    columns are left out."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select(
        "doc_id", "found.runs", "found.collapsed", clearest_run(F.col("found.runs")).alias("best")
    )

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))

    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", line)), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
