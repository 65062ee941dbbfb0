"""Reorder texts so that a model learns to fill in their middle.

Two cuts between lines divide a text into prefix, middle and suffix, and the
middle moves to the end behind a mark. To find a cut by its line number, the
ends of all lines of a batch are held as a learned index: straight segments
that predict each line's end from its number, and the small differences from
the prediction, which make every answer exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LARGEST_ERROR = 32_000  # differences then fit into 16 bits


class LineIndex:
    """Increasing ``offsets`` by their rank, in two bytes each and a few segments."""

    def __init__(self, offsets: np.ndarray, error: int = LARGEST_ERROR):
        firsts, slopes, at, width = [], [], 0, 1024
        while at < len(offsets):
            rise = offsets[at + 1 : at + 1 + width] - offsets[at]
            run = np.arange(1, len(rise) + 1)
            # The slopes that keep all points so far within the error.
            least = np.maximum.accumulate((rise - error) / run)
            most = np.minimum.accumulate((rise + error) / run)
            fitting = int(np.searchsorted(least > most, True))
            if fitting == width:
                width *= 2
                continue
            firsts.append(at)
            slopes.append((least[fitting - 1] + most[fitting - 1]) / 2 if fitting else 0.0)
            at, width = at + fitting + 1, 1024
        self.firsts, self.slopes = np.array(firsts, np.int64), np.array(slopes)
        self.starts = offsets[self.firsts]
        self.differences = (offsets - self.predicted(np.arange(len(offsets)))).astype(np.int16)

    def predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, side="right") - 1
        rise = self.slopes[segment] * (ranks - self.firsts[segment])
        return self.starts[segment] + np.rint(rise).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self.predicted(ranks) + self.differences[ranks]


def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of lines, and the bytes before the two lines that the draws choose."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    edges = np.frombuffer(bounds, np.int64)[texts.offset :][: len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    ends = np.union1d(np.flatnonzero(raw == 0x0A) + 1, edges)
    first = np.searchsorted(ends, edges)
    lines = np.diff(first)
    index = LineIndex(ends)
    chosen = [np.asarray(d) % (lines + 1) for d in (one, other)]
    columns = [index[first[:-1] + pick(*chosen)] - edges[:-1] for pick in (np.minimum, np.maximum)]
    return pa.StructArray.from_arrays(map(pa.array, [lines, *columns]), ["lines", "first", "second"])


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def infill(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of each row.

    ``n`` counts the lines, which keep their line feeds; either cut may lie
    before the first or after the last line. ``percent`` of the texts are
    reordered, ``suffix_first`` percent of those as ``spm`` (suffix, prefix,
    middle) and the rest as ``psm``. A null text counts as empty. Empty texts
    and those that hold one of the marks stay as they are, as ``plain`` with
    null lengths. The draws depend on ``doc_id`` alone: repeated rows get equal
    results, and all rows with a null id share one draw.
    """
    h = draws(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    cuts = F.arrow_udf(_cuts, "lines long, first long, second long")(text.cast("binary"), h[0], h[1])
    plain = (text == "") | (h[2] % 100 >= percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= text.contains(mark)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    parts = docs.select("doc_id", text.alias("text"), form.alias("form"), cuts.alias("cut")).select(
        "doc_id",
        "text",
        "form",
        F.col("cut.lines").alias("n"),
        *(
            F.substring(F.col("text").cast("binary"), F.expr(start).cast("int"), F.expr(size).cast("int"))
            .cast("string")
            .alias(name)
            for name, start, size in (
                ("prefix", "1", "cut.first"),
                ("middle", "cut.first + 1", "cut.second - cut.first"),
                ("suffix", "cut.second + 1", "octet_length(text) - cut.second"),
            )
        ),
    )
    marked = {"P": [F.lit(PREFIX), F.col("prefix")], "S": [F.lit(SUFFIX), F.col("suffix")]}
    last = [F.lit(MIDDLE), F.col("middle")]
    moved = F.col("form") != "plain"
    return parts.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.char_length("prefix").cast("long")).alias("prefix_chars"),
        F.when(moved, F.char_length("middle").cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(*marked["P"], *marked["S"], *last))
        .when(F.col("form") == "spm", F.concat(*marked["S"], *marked["P"], *last))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`infill` reordered."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    prefix = F.when(form == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def document_infill(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents reordered, as digests of the output and of the text restored from it."""
    made = infill(read(spark, base_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
