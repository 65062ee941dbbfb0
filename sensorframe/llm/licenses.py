"""Find licence notices in texts.

A text and each licence template are reduced to word pairs, without case and
signs. Wherever the text shares a pair with a template, the passage of the
template's length is compared with it by the Dice coefficient. Two sizes that
are too far apart cannot reach the threshold, so such templates are skipped.
Notices of different licences and versions can differ in a word or two, so a
passage must also hold the words that tell its licence from the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.tables import read
from sensorframe.llm.words import SIGNS, windows, word_hashes

LEAST_DICE = 0.8

# Square brackets mark the telling words: without them a passage, however
# similar, names another licence or version.
NOTICES = (
    ("Apache-2.0", "Licensed under the [Apache License], [Version 2.0]."),
    ("Apache-2.0", "Licensed under the [Apache License 2.0]."),
    ("Apache-2.0", 'Licensed under the [Apache License], [Version 2.0] (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the [MIT License]."),
    ("MIT", "Licensed under the [MIT License]."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and [associated documentation] files, to deal in the Software without restriction."),
    ("MIT-0", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and [associated documentation] files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished [to do so. The software is provided] "as is"'),
    ("ISC", "Released under the [ISC License]."),
    ("ISC", "Licensed under the [ISC License]."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is hereby [granted, provided that the above] copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is hereby [granted. The software is provided] \"as is\""),
    ("MPL-1.1", 'The contents of this file are subject to the [Mozilla Public License] [Version 1.1] (the "License"); you may not use this file except in compliance with the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License], [v. 2.0]."),
    ("MPL-2.0", "Licensed under the [Mozilla Public License], [version 2.0]."),
    ("MPL-2.0", "Licensed under the [Mozilla Public License 2.0]."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the [Eclipse Public License v1.0]"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the [Eclipse Public License 2.0]"),
    ("BSL-1.0", "Distributed under the [Boost Software License], [Version 1.0]."),
    ("Unlicense", "This is free and [unencumbered software] released into the public domain."),
    ("CC0-1.0", "Released [under CC0]."),
    ("CC0-1.0", "Licensed [under CC0]."),
    ("CC0-1.0", "This work is licensed under [CC0 1.0] Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and [related or neighboring rights] to this work."),
)

BSD = "Redistribution and use in [source and binary forms], with or without modification, are permitted provided that the following conditions are met"
BSD_2 = BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
NO_NAMES = "[Neither the name of] the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
BSD_NOTICES = (
    ("BSD", BSD),
    ("BSD-2-Clause", BSD_2 + "[distribution. This software is provided]"),
    ("BSD-3-Clause", BSD_2 + "distribution. 3. " + NO_NAMES),
    ("BSD-4-Clause", BSD_2 + "distribution. 3. All [advertising materials mentioning] features or use of this software must display the following acknowledgement: This product includes software developed by the organization. 4. " + NO_NAMES),
    *((f"BSD-{n}-Clause", f"{verb} under the [BSD {n}-Clause] License.") for n in (2, 3) for verb in ("Released", "Licensed")),
)

GNU = (
    ("GPL", "General", ("1", "2", "3")),
    ("LGPL", "Library General", ("2",)),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("AGPL", "Affero General", ("3",)),
)
GNU_FORMS = (
    "This work is licensed under the [GNU {kind} Public License], [version {version}].",
    "Licensed under the [GNU {kind} Public License], [version {version}].",
    "Licensed under the [GNU {kind} Public License v{version}].",
    "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {kind} Public License] as published by the Free Software Foundation, either [version {version} of] the License, or any later version.",
    "you can redistribute it and/or modify it under the terms of the [GNU {kind} Public License], [version {version}], as published by the Free Software Foundation.",
)

CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-ND", "Attribution-NoDerivs"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
)
CC_VERSIONS = (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
CC_FORMS = (
    "Licensed under [CC {short} {version}].",
    "Licensed under [Creative Commons {kind} {version}].",
    "This work is licensed under a [Creative Commons {kind} {version}] {scope} License.",
)

# Licences known by their family only; a notice that tells more is preferred.
FAMILIES = frozenset(("BSD", *(name for name, _, _ in GNU)))


def spdx(name: str, version: str) -> str:
    return f"{name}-{version}" if "." in version else f"{name}-{version}.0"


# Usual notices of common licences.
TEMPLATES = tuple(
    dict.fromkeys(
        (
            *NOTICES,
            *BSD_NOTICES,
            *((name, f"Licensed under the [GNU {kind} Public License].") for name, kind, _ in GNU),
            *(
                (spdx(name, version), form.format(kind=kind, version=version))
                for name, kind, versions in GNU
                for version in versions
                for form in GNU_FORMS
            ),
            *(
                (f"CC-{short}-{version}", form.format(short=short, kind=kind, version=version, scope=scope))
                for short, kind in CREATIVE_COMMONS
                for version, scope in CC_VERSIONS
                for form in CC_FORMS
            ),
        )
    )
)


def word_pairs(text: str) -> np.ndarray:
    return windows(word_hashes(text, SIGNS), 2)


class Templates:
    """Licence templates as counts of word pairs, numbered by one sorted list of all pairs."""

    def __init__(self, templates=TEMPLATES, least: float = LEAST_DICE):
        self.least = least
        self.names = [name for name, _ in templates]
        pairs = [word_pairs(text) for _, text in templates]
        self.sizes = [len(p) for p in pairs]
        self.any = np.unique(np.concatenate(pairs))
        # The last column stands for all pairs that no template has.
        self.counts = np.zeros((len(pairs), len(self.any) + 1), np.int64)
        self.telling = np.zeros(self.counts.shape, bool)
        for row, (own, (_, text)) in enumerate(zip(pairs, templates)):
            np.add.at(self.counts[row], np.searchsorted(self.any, own), 1)
            for phrase in re.findall(r"\[(.*?)\]", text):
                self.telling[row, np.searchsorted(self.any, word_pairs(phrase))] = True

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """``(licence, dice, first word, end word)``; of overlapping passages the best."""
        pairs = word_pairs(text or "")
        if not len(pairs):
            return []
        near = np.minimum(np.searchsorted(self.any, pairs), len(self.any) - 1)
        known = np.where(self.any[near] == pairs, near, len(self.any))
        shared = np.flatnonzero(known < len(self.any))
        if not len(shared):
            return []
        absent = np.ones(len(self.any) + 1, bool)
        absent[known] = False
        found = []
        for row in np.flatnonzero(~(self.telling & absent).any(axis=1)).tolist():
            name, length, counts = self.names[row], self.sizes[row], self.counts[row]
            size = min(length, len(pairs))
            if size < self.least / (2 - self.least) * length:
                continue
            own = shared[counts[known[shared]] > 0]
            # A passage needs this many shared pairs to reach the threshold.
            need = int(np.ceil(self.least * (size + length) / 2 - 1e-9))
            if len(own) < need:
                continue
            dense = own[: len(own) - need + 1][own[need - 1 :] - own[: len(own) - need + 1] < size]
            for start in np.unique(np.minimum(dense, len(pairs) - size)).tolist():
                held = np.bincount(known[start : start + size], minlength=len(counts))
                score = 2 * int(np.minimum(held, counts).sum()) / (size + length)
                if score >= self.least and held[self.telling[row]].all():
                    found.append((score, length, name, start, start + size + 1))
        chosen: list[tuple[str, float, int, int]] = []
        for score, _, name, start, end in sorted(found, key=lambda x: (x[2] in FAMILIES, -x[0], -x[1], x[3], x[2])):
            if all(end <= s or e <= start for _, _, s, e in chosen):
                chosen.append((name, score, start, end))
        return sorted(chosen, key=lambda x: x[2])


def find_licenses(docs: DataFrame, templates: Templates) -> DataFrame:
    """``doc_id, license, dice, first_word, end_word``: one row per notice found.

    Whole texts are searched; null and empty texts, and texts without a
    notice, give no row. Repeated rows are reported each.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, *notice)
                for doc, text in zip(batch["doc_id"].array, batch["text"].array)
                for notice in templates.find(text if isinstance(text, str) else None)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "dice", "first_word", "end_word"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan, "doc_id long, license string, dice double, first_word long, end_word long"
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read(spark, base_dir, "documents"), Templates())
