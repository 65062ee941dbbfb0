import os
import random
import uuid
import zlib

import numpy as np
import pytest
import tokenizers

from sensorframe.llm import credentials, decontamination, licenses, packing, token_counts, toxicity

SCHEMA = "doc_id long, text string, score string, size string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    """Made-up texts of signs, white space of all kinds, scripts and special strings."""
    rng = random.Random(5)
    parts = ["a", "aaaa", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "é", "日本", "²", "'s", "!!"]
    parts += ["<|endoftext|>", "<|endo", "\U0001f600", "\x00", "word", "12"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    return [None, "", *texts, "ab" * 4000, "many words " * 3000]


def test_token_counts_equal_the_library(spark, vocabulary):
    texts = odd_texts()
    library = tokenizers.Tokenizer.from_file(vocabulary)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    got = token_counts.count_tokens(frame(spark, texts), vocabulary, 512).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == want
    assert [r["n_bytes"] for r in got] == [len((t or "").encode()) for t in texts]
    assert [r["over_limit"] for r in got] == [n > 512 for n in want]


def test_long_words_are_counted_like_any_text(vocabulary):
    """Made-up words of up to 200,000 letters."""
    rng = random.Random(10)
    texts = ["".join(rng.choices(letters, k=n)) for letters in ("ab", "etaoinshr", "a") for n in (999, 1002, 5000)]
    texts += ["so " + "".join(rng.choices("etaoinshrdlu", k=200_000)) + " on", "日本語" * 20_000, "-" * 100_001]
    library = tokenizers.Tokenizer.from_file(vocabulary)
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.TokenCounter(vocabulary).count(texts) == want


def test_packing_is_a_round_trip(spark, vocabulary):
    texts = odd_texts()
    library = tokenizers.Tokenizer.from_file(vocabulary)
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    rows = packing.pack_documents(frame(spark, texts), vocabulary, capacity=256).collect()
    sequences, seen = {}, {}
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(part) == r["length"] and (r["length"] == 256 or r["piece"] == 0)
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        seen[r["doc_id"]] = seen.get(r["doc_id"], 0) + r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert seen == {i: len(x) for i, x in enumerate(ids)}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) == -(-sum(map(len, ids)) // 256)


def test_long_white_space_is_encoded_like_any_text(vocabulary):
    encode, library = packing.encoder(vocabulary), tokenizers.Tokenizer.from_file(vocabulary)
    for text in ("a" + " " * 1_100_000 + "b", "x\n" * 9 + "\n " * 600_000 + "<|endoftext|>", " \n" + "\t" * 150_000):
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def fewest_bins(sizes, capacity):
    """Brute force over all ways to place each size in an open or a new bin."""
    best = [len(sizes)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(sizes):
            best[0] = len(bins)
            return
        for b in {x for x in bins if x + sizes[i] <= capacity}:
            rest = list(bins)
            rest.remove(b)
            place(i + 1, [*rest, b + sizes[i]])
        place(i + 1, [*bins, sizes[i]])

    place(0, [])
    return best[0]


def test_packing_is_minimal_for_small_sets():
    rng = random.Random(11)
    for _ in range(60):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        plan = packing.pack_counts(np.bincount(sizes, minlength=21))
        assert sum(p.times for p in plan) == fewest_bins(sizes, 20)
        placed = [s for p in plan for s, c in p.parts for _ in range(c * p.times)]
        assert sorted(placed) == sorted(sizes)


def test_toxicity_learns_terms_and_their_misspellings(spark):
    rng = random.Random(1)
    words = [f"plain{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(400):  # made-up texts; "grobian" stands for an insult
        text = [rng.choice(words) for _ in range(30)]
        if i % 5 == 0:
            text[rng.randrange(30)] = "grobian"
        rows.append((" ".join(text), int(i % 5 == 0), "clash"))
    rows += [(None, 0, ""), ("", None, ""), ("text", None, "")]
    found = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int, score string"))
    assert list(found.exact) == ["grobian"]
    texts = ["you grobian", "you grobain no", "grobiaan!", "plainaa", None, "", "GROBIAN " * 5000]
    texts.append('they said the word "grobian" is rude')
    got = toxicity.score_documents(frame(spark, texts), found).orderBy("doc_id").collect()
    assert [r["predicted"] for r in got] == [1, 0, 1, 0, 0, 0, 1, 0]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_toxicity_terms_outlast_long_and_copied_texts(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Made-up texts; "grobian" stands for an insult.
    long_text = " ".join("".join(rng.choices(letters, k=9)) for _ in range(12_000))
    rows = [(f"plain words number{i} {'grobian' if i < 7 else 'here'}", int(i < 7)) for i in range(400)]
    similar = [(f"{long_text} {i}", 1) for i in range(10)]
    found = toxicity.learn_lexicon(spark.createDataFrame(rows + similar, "text string, toxic int"))
    assert "grobian" in found.exact
    copies = [("one text of its own kind", 1)] * 50
    found = toxicity.learn_lexicon(spark.createDataFrame(rows + copies, "text string, toxic int"))
    assert list(found.exact) == ["grobian"]


def test_toxicity_without_labels(spark):
    found = toxicity.learn_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert found.score("anything") == 0.0


def test_reordered_passages_are_leaks(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    halves = "zeta ETA theta, iota kappa lambda mu! and then alpha beta gamma delta epsilon"
    texts = [item, "so " * 50 + halves, "alpha beta gamma delta epsilon only", None, "", item + " " + item]
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = decontamination.find_leaks(frame(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["tiles"]) for r in got] == [(0, 7, 1), (1, 7, 2), (5, 7, 1)]
    none = spark.createDataFrame([], benchmark.schema)
    assert decontamination.find_leaks(frame(spark, texts), none).collect() == []
    blocks = decontamination.find_leaks(frame(spark, texts), benchmark.union(benchmark), block_words=1)
    assert blocks.count() == 6


def test_license_notices(spark):
    texts = ["x y z\nReleased under the MIT license\nmore", "License to drive a car", None, "", "licensed"]
    texts.append("word " * 20000 + "Licensed under the Apache License, Version 2.0. " + "word " * 50)
    got = licenses.find_licenses(frame(spark, texts), licenses.Templates()).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["license"]) for r in got] == [(0, "MIT"), (5, "Apache-2.0")]
    assert (got[0]["first_word"], got[0]["end_word"]) == (3, 8)


def test_credentials_by_pattern_and_format(spark):
    rng = random.Random(2)
    made_up = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    upper = made_up[0].upper()
    texts = [f'see token = "{m}" there' for m in made_up]
    finder = credentials.SecretFinder(
        [r for r in credentials.labelled_credentials(frame(spark, texts))]
    )
    # All of these are invented for the test.
    texts = ["password: short", f"é api_key={made_up[1]}", "AKIA" + "Q" * 14, "plain words", None, ""]
    texts.append("token: secret: abcdefghijklmnop")
    got = credentials.find_secrets(frame(spark, texts), finder).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in got]
    assert spans == [[], [("assign", 2, 50), ("hex", 10, 50)], [("access", 0, 18)], [], [], [], []]
    assert finder.spans(upper) == [] or finder.spans(upper)[0][1] == "format"
    clean = credentials.redact(frame(spark, texts), finder).orderBy("doc_id").collect()
    assert [r["text"] for r in clean][:4] == [texts[0], "é [secret]", "[secret]", "plain words"]
    assert credentials.SecretFinder([]).spans("token=abcdefghijkl") == [(0, "assign", 18)]


def test_credentials_of_no_known_pattern_are_found(spark):
    rng = random.Random(12)
    words = "where there is some text the words of it follow each other in usual ways and so do numbers 12 2024".split()
    prose = [" ".join(rng.choices(words, k=200)) for _ in range(50)]
    ordinary = credentials.ordinary_text(frame(spark, [*prose, None, ""]))
    finder = credentials.SecretFinder([], ordinary)
    # All keys are invented for the test.
    mixed, upper = credentials.LETTERS_DIGITS, credentials.CAPITALS + "234567"
    for alphabet, length in ((mixed, 16), (mixed, 24), (mixed + "+/", 40), (upper, 32)):
        keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(200)]
        found = [finder.spans(f"so {k}.") == [(3, "format", 3 + length)] for k in keys]
        assert sum(found) > 180, (alphabet, length)
    uuids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(200)]
    harmless = ["whereTheWordsFollow", "/some/text/of/2024/follow_12", "2024-12-31T235959", "other.words.in.text", "-" * 80]
    assert [finder.spans(f"so {token} there") for token in uuids + harmless] == [[]] * 205


def test_license_names_need_their_telling_words():
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = licenses.BSD_2.replace("[", "").replace("]", "")
    named = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License": ["CC-BY-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        free.format("General", "2"): ["GPL-2.0"],
        free.format("General", "3"): ["GPL-3.0"],
        free.format("Lesser General", "2.1"): ["LGPL-2.1"],
        free.format("Affero General", "3"): ["AGPL-3.0"],
        "Licensed under the Mozilla Public License, version 2.0.": ["MPL-2.0"],
        "Released under the ISC License.": ["ISC"],
        "Licensed under CC0.": ["CC0-1.0"],
        bsd + 'distribution. THIS SOFTWARE IS PROVIDED "AS IS"': ["BSD-2-Clause"],
        bsd + "distribution. 3. " + licenses.NO_NAMES: ["BSD-3-Clause"],
        bsd.split(":")[0]: ["BSD"],
        'Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.': [],
    }
    templates = licenses.Templates()
    for around in ("", " some other words stand here "):
        for text, names in named.items():
            assert [found[0] for found in templates.find(around + text + around)] == names, text
    for name, text in licenses.TEMPLATES:
        assert [found[0] for found in templates.find(text)] == [name], text
