import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece

from sensorframe.llm import infill, pieces, repeats
from sensorframe.llm.grammar import Grammar

SCHEMA = "doc_id long, text string, form string, runs string"


def frame(spark, texts):
    """Rows with columns that clash with results, one row twice and one without an id."""
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "a b", None, None)], SCHEMA)


def odd_texts():
    """Made-up texts of signs, white space of all kinds and scripts."""
    rng = random.Random(4)
    parts = ["a", "b", " ", "  ", "\n", "\r\n", "\t", "\x1c", " ", "　", "é", "日本", "▁", "<P", ">", "<S>"]
    parts += ["\U0001f600", "\x00", "word", "12", "ﬁ", "</s>", "é", "\x0b"]
    return [None, "", " ", "\n", *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)), "x y\n" * 30_000]


def agreement(s, a, b, step):
    n = 0
    while s[a + n * step] == s[b + n * step]:
        n += 1
    return n


def test_grammar_finds_how_far_places_agree():
    rng = np.random.default_rng(3)
    for trial in range(150):
        period = rng.integers(0, 3, rng.integers(1, 9))
        inner = np.resize(period, 40) if trial % 2 else rng.integers(0, rng.integers(1, 5), 40)
        s = np.r_[-1, inner, -2]
        a, b = np.triu_indices(40, 1)
        a, b = a + 1, b + 1
        grammar = Grammar(s, trial)
        assert grammar.agree(a, b).tolist() == [agreement(s, i, j, 1) for i, j in zip(a, b)]
        assert grammar.agree(a, b, back=True).tolist() == [agreement(s, i - 1, j - 1, -1) for i, j in zip(a, b)]


def all_runs(words):
    """Brute force: every stretch of every period, smallest period first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - i
            if end > i and length >= max(6, 4 * period):
                found.setdefault((i, length), period)
            i = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(9)
    texts = [None, "", " \n", "one", *["x " * n for n in (4, 5, 6, 7)]]
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(8)):
            words += rng.choices("abc", k=rng.randrange(1, 6)) * rng.randrange(1, 9)
        texts.append(rng.choice([" ", "\n\t", "  "]).join(words))
    docs = frame(spark, [*texts, "so it goes " * 20_000])
    got = docs.select("text", repeats.periodic_runs(docs["text"]).alias("found")).collect()
    assert len(got) == len(texts) + 3
    for text, found in got:
        words = (text or "").split()
        runs = [tuple(r) for r in found["runs"]]
        assert runs == (all_runs(words) if len(words) < 10_000 else [(0, 60_000, 3)])
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found["n_words"] == len(words)
        assert found["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)


def test_clearest_run_and_digests(spark):
    text = "a b a b a b a b a b z c c c c c c c c d e d e d e d e d e"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, two = repeats.run_report(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 3, 11, 8, 1, 8000)
    assert one["runs_sha256"] == hashlib.sha256(b"0,10,2\n11,8,1\n19,10,2\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"a b z c d e").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(two) == (2, 0, None, None, None, None, nothing, nothing)
    assert repeats.run_report(docs.limit(0)).collect() == []


def test_infill_cuts_between_lines_and_is_undone(spark):
    docs = frame(spark, odd_texts())
    made = infill.infill(docs)
    rows = made.withColumn("back", infill.restored(made["output"], made["form"])).collect()
    texts = {i: t or "" for i, t in enumerate(odd_texts())} | {None: "a b"}
    assert len(rows) == len(texts) + 1
    forms = set()
    for row in rows:
        text = texts[row["doc_id"]]
        digits = hashlib.sha256(f"7:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        one, two = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (lines[:one], lines[one:two], lines[two:]))
        form = "spm" if h[3] % 100 < 50 else "psm"
        want = (f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}") + f"<M>{middle}"
        sizes = (len(prefix), len(middle))
        if not text or re.search("<[PSM]>", text):
            form, want, sizes = "plain", text, (None, None)
        forms.add(form)
        assert tuple(row)[1:] == (len(lines), form, *sizes, want, text)
    assert forms == {"plain", "spm", "psm"}
    assert infill.infill(docs.limit(0)).collect() == []
    assert {r["form"] for r in infill.infill(docs, percent=0).collect()} == {"plain"}


@pytest.mark.parametrize("error", [0, 3, 1000])
def test_line_index_is_exact(error):
    rng = np.random.default_rng(2)
    for size in (1, 2, 1500, 5000):
        offsets = np.cumsum(rng.zipf(1.5, size).clip(max=10**6))
        index = infill.LineIndex(offsets, error)
        ranks = rng.integers(0, size, 300)
        assert (index[ranks] == offsets[ranks]).all()
        assert abs(index.differences).max() <= error + 1


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_WORDS", 20)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = frame(spark, [*odd_texts(), "日本語" * 5000, " " * 5000, "long" * 5000])
    ids = docs.select("text", pieces.encoded(docs["text"], model).alias("ids"))
    for text, ids, back in ids.select("*", pieces.decoded(ids["ids"], model)).collect():
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert back == library.decode(want)


def test_any_ids_decode_as_in_the_library(model):
    library, texts = sentencepiece.SentencePieceProcessor(model_file=model), pieces.PieceTexts(model)
    rng = random.Random(7)
    for _ in range(3000):
        kinds = [(0, 1), (3, 259), (259, 32_000), (28_700, 28_710)]
        ids = [rng.randrange(*rng.choice(kinds)) for _ in range(rng.randrange(12))]
        ids = [1] * rng.randrange(2) + ids + [2] * rng.randrange(2)
        assert texts.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids
