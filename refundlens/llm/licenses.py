"""Licence notices in texts: found by a trained classifier, confirmed by templates.

Paragraphs end at blank lines, and punctuation is ignored, so wrapped notices
and notices in code comments read like those on one line. A logistic regression
per licence family over hashed word n-grams scores every run of a few words of
a paragraph. Where a family's probability reaches the threshold, the passage is
compared with the family's known notices: it must hold a word pair that only
this family's notices have, and a share of one notice's pairs. So a notice in
new words is found, while one that only sounds like a licence is unknown.

The regression learns from the known notices, whole, shortened and amid other
text, and from passages of the corpus. The threshold is calibrated on all
paragraphs of the corpus that no template confirms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.llm.words import ngram_hashes, text_bytes, word_hashes, word_spans

#: Notices by which each family is usually declared, and its warranty paragraph.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT License.",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties "
        "of merchantability, fitness for a particular purpose and noninfringement.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License 2.0.",
        "Released under the Apache 2.0 License.",
        "This project is distributed under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.0",
        "Released under the GNU General Public License",
        "Licensed under the GNU GPL v3",
        "Licensed under the GPLv3",
        "Licensed under the GPL v2",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library. If not, see",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD License.",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        "This software is provided by the copyright holders and contributors as is and any express or implied warranties are disclaimed",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "CC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
}
#: Names of each family in short notices.
NAMES = {
    "MIT": ("MIT", "MIT License", "MIT terms"),
    "Apache": ("Apache 2.0", "Apache-2.0", "Apache License", "Apache License, Version 2.0", "Apache Software License"),
    "GPL": ("GPL", "GPLv2", "GPLv3", "GPL v3", "GPL-3.0", "GNU GPL", "GNU General Public License"),
    "LGPL": ("LGPL", "LGPLv2.1", "LGPLv3", "LGPL v3", "LGPL-3.0", "GNU LGPL", "GNU Lesser General Public License"),
    "BSD": ("BSD", "BSD License", "BSD-3-Clause", "3-clause BSD license", "2-clause BSD license", "New BSD License"),
    "MPL": ("MPL", "MPL 2.0", "MPL-2.0", "Mozilla Public License"),
    "CC": ("CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC0", "Creative Commons license", "Creative Commons Attribution License"),
}
#: Wordings of short notices around a name.
WORDINGS = ("licensed under {}", "licensed under the {}", "released under the {}", "distributed under the terms of the {}", "available under the {}", "License: {}")
FAMILIES = tuple(TEMPLATES)
#: Words of a passage that is scored at once, and words from one passage to the next.
WINDOW, STEP = 16, 4
#: Documents (those with the smallest hashes) that passages without a licence are taken from, and passages of each, at most.
FIT_DOCUMENTS, FIT_PASSAGES = 1000, 4
#: Share of a known notice's word pairs that a proposed passage must hold.
TEMPLATE_SHARE = 0.3
#: Bytes of texts scanned at once.
BLOCK = 1 << 20

_BYTES = np.arange(256)
_LETTER = (((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
_PLAIN = np.where(_LETTER, _BYTES, 32).astype(np.uint8)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))


def blocks(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The bytes of the texts, in lists of about BLOCK bytes; a longer text is a list by itself."""
    waiting, size = [], 0
    for data in text_bytes(texts):
        if waiting and size + len(data) > BLOCK:
            yield waiting
            waiting, size = [], 0
        waiting.append(data)
        size += len(data)
    if waiting:
        yield waiting


def paragraph_words(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed words of all texts without punctuation, the paragraph of each, and each text's first paragraph.

    Blank lines part paragraphs, which are numbered on from text to text.
    """
    gap = np.full(2, 10, np.uint8)
    data = np.concatenate([part for text in texts for part in (text, gap)])
    plain, visible = _PLAIN[data], np.flatnonzero(~_SPACE[data])
    lines = np.searchsorted(np.flatnonzero(data == 10), visible)
    firsts = visible[np.diff(lines, prepend=-2) > 1]
    begins = np.cumsum([0, *(len(text) + 2 for text in texts[:-1])])
    return word_hashes(plain), np.searchsorted(firsts, word_spans(plain)[0], side="right") - 1, np.searchsorted(firsts, begins)


def passages(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the overlapping runs of WINDOW words that cover each paragraph; a shorter one is a run by itself."""
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    stops = np.append(begins[1:], len(part))[: len(begins)]
    counts = 1 + np.maximum(0, -(-(stops - begins - WINDOW) // STEP))
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(begins, counts) + turn * STEP
    return starts, np.minimum(starts + WINDOW, np.repeat(stops, counts))


def _notice_words(text: str) -> np.ndarray:
    return paragraph_words([np.frombuffer(text.encode(), np.uint8)])[0]


_NOTICES = [(f, _notice_words(text)) for f, family in enumerate(FAMILIES) for text in TEMPLATES[family]]
_NOTICES += [(f, _notice_words(w.format(name))) for f, family in enumerate(FAMILIES) for name in NAMES[family] for w in WORDINGS]
_PAIRS = [np.unique(ngram_hashes(words, 2)) for _, words in _NOTICES]
_OF_FAMILY = [np.unique(np.concatenate([p for (f, _), p in zip(_NOTICES, _PAIRS, strict=True) if f == family])) for family in range(len(FAMILIES))]
_ALL_PAIRS, _HOLDERS = np.unique(np.concatenate(_OF_FAMILY), return_counts=True)
_TELLING = [text for texts in TEMPLATES.values() for text in texts]
for _name in (name for names in NAMES.values() for name in names):
    _TELLING += [_name] if len(_notice_words(_name)) > 1 else [w.format(_name) for w in WORDINGS]
#: Pairs that only one family's notices hold. "Licensed under" names no family, nor does "the new" before "BSD license".
_NAMING = np.intersect1d(_ALL_PAIRS[_HOLDERS == 1], np.concatenate([ngram_hashes(_notice_words(text), 2) for text in _TELLING]))
_NAMING = [np.intersect1d(_NAMING, pairs) for pairs in _OF_FAMILY]


#: The runs of one to three words in known notices: the features. Other words say nothing about a licence.
_GRAMS = np.unique(np.concatenate([ngram_hashes(words, n) for _, words in _NOTICES for n in (1, 2, 3)]))
_FIRST_BITS = np.zeros(1 << 16, bool)
_FIRST_BITS[_GRAMS >> np.uint64(48)] = True


def known_grams(words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of n words that known notices hold start, and their places in _GRAMS; a word repeated at once counts once."""
    grams = ngram_hashes(words, n) if len(words) >= n else words[:0]
    at = np.flatnonzero(_FIRST_BITS[grams >> np.uint64(48)])
    place = np.minimum(np.searchsorted(_GRAMS, grams[at]), len(_GRAMS) - 1)
    good = (_GRAMS[place] == grams[at]) & ((at == 0) | (words[at] != words[at - 1]))
    return at[good], place[good]


def template_share(words: np.ndarray, family: int) -> float:
    """The largest share of a known notice's word pairs that a passage holds, with one among them that names the family; else 0."""
    pairs = np.unique(ngram_hashes(words, 2)) if len(words) > 1 else words[:0]
    naming = pairs[np.isin(pairs, _NAMING[family])]
    if not len(naming):
        return 0.0
    mine = [p for (f, _), p in zip(_NOTICES, _PAIRS, strict=True) if f == family]
    return max(float(np.isin(p, pairs).mean()) for p in mine if np.isin(naming, p).any())


@dataclass(frozen=True)
class LicenceModel:
    """A column of weights per family, its bias in the last row, and the least probability that counts."""

    weights: np.ndarray
    threshold: float

    def probabilities(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A row for each passage with the probability of each family."""
        scores = np.tile(self.weights[-1], (len(starts), 1))
        for n in (1, 2, 3):
            at, place = known_grams(words, n)
            upto = np.concatenate([np.zeros((1, len(FAMILIES))), np.cumsum(self.weights[place], axis=0)])
            first = np.searchsorted(at, starts)
            scores += upto[np.maximum(first, np.searchsorted(at, ends - n + 1))] - upto[first]
        return 1 / (1 + np.exp(-scores))

    def notices(self, words: np.ndarray, part: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
        """The likeliest confirmed notice by (paragraph, family), the paragraphs with words and their highest probabilities."""
        if not len(words):
            return {}, part, np.zeros(0)
        starts, ends = passages(part)
        chances, of, best = self.probabilities(words, starts, ends), part[starts], {}
        for family, name in enumerate(FAMILIES):
            likely = np.flatnonzero(chances[:, family] >= self.threshold)
            for run in np.split(likely, 1 + np.flatnonzero((np.diff(likely) > 1) | (np.diff(of[likely]) > 0))) if len(likely) else []:
                share, chance = template_share(words[starts[run[0]] : ends[run[-1]]], family), float(chances[run, family].max())
                place = int(of[run[0]]), family
                if share >= TEMPLATE_SHARE and (place not in best or chance > best[place]["probability"]):
                    best[place] = {"family": name, "probability": chance, "template_share": share}
        firsts = np.flatnonzero(np.diff(of, prepend=-1))
        return best, of[firsts], np.maximum.reduceat(chances.max(axis=1), firsts)

    def find(self, texts: list[np.ndarray]) -> list[list[dict]]:
        """The licence notices of each text: the likeliest of every family in every paragraph."""
        words, part, begins = paragraph_words(texts)
        found = [[] for _ in texts]
        for (paragraph, _), notice in sorted(self.notices(words, part)[0].items(), key=lambda item: item[0]):
            text = int(np.searchsorted(begins, paragraph, side="right")) - 1
            found[text].append({"paragraph": paragraph - int(begins[text])} | notice)
        return found

    def false_scores(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """The highest family probability of each text's paragraphs without a confirmed notice."""
        words, part, begins = paragraph_words(texts)
        found, paragraphs, highest = self.notices(words, part)
        plain = ~np.isin(paragraphs, [paragraph for paragraph, _ in found])
        return np.split(highest[plain], np.searchsorted(paragraphs[plain], begins[1:]))


def _some_passages(data: np.ndarray) -> np.ndarray:
    """Up to FIT_PASSAGES passages of a text, drawn by its length, as rows of WINDOW words."""
    words, part, _ = paragraph_words([data])
    starts, ends = passages(part)
    starts = starts[ends - starts == WINDOW]
    starts = np.random.default_rng(len(data)).permutation(starts)[:FIT_PASSAGES]
    return words[starts[:, None] + np.arange(WINDOW)].ravel()


def _examples(other: np.ndarray, random: np.random.Generator) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Passages to learn from, each with its families."""
    context = other.ravel() if len(other) else np.zeros(1, np.uint64)

    def amid(words: np.ndarray) -> np.ndarray:
        """A run of at most WINDOW words with the notice, or a part of it, amid words of the corpus."""
        if len(words) > WINDOW:
            start = random.integers(len(words) - WINDOW + 1)
            return words[start : start + WINDOW]
        before, after = random.multinomial(random.integers(WINDOW - len(words) + 1), [0.5, 0.5])
        at = random.integers(max(1, len(context) - WINDOW))
        return np.concatenate([context[at : at + before], words, context[at + before : at + before + after]])

    named = np.isin(ngram_hashes(context, 2), np.concatenate(_NAMING))
    named = np.append(named, np.zeros(len(context) - len(named), bool)).reshape(max(1, len(other)), -1).any(axis=1)
    for passage, suspect in zip(other, named):
        if not suspect or not any(template_share(passage, family) >= TEMPLATE_SHARE for family in range(len(FAMILIES))):
            yield passage, []
    for family, words in _NOTICES:
        yield words[:WINDOW], [family]
        for _ in range(12):
            yield amid(words[random.random(len(words)) > 0.1] if len(words) > 6 else words), [family]
    names = [(f, _notice_words(name)) for f, family in enumerate(FAMILIES) for name in NAMES[family]]
    either, under = _notice_words("or"), _notice_words("dual licensed under")
    for _ in range(600):
        (f, one), (g, two) = (names[i] for i in random.integers(len(names), size=2))
        yield amid(np.concatenate([under, one, either, two])[:WINDOW]), [f, g]
    for wording in WORDINGS:  # the same wordings around words that name no licence
        words = _notice_words(wording.format(""))
        for at in random.integers(max(1, len(context) - 2), size=100):
            yield amid(np.concatenate([words, context[at : at + 2]])), []


def fit_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", fit_documents: int = FIT_DOCUMENTS, steps: int = 150) -> LicenceModel:
    """Trains the classifier and calibrates its threshold on all paragraphs; an empty table gives the least threshold."""
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(F.col(key), F.col(text)).alias("h"))

    @F.arrow_udf("array<bigint>")
    def some_passages(texts: pa.Array) -> pa.Array:
        return pa.array([_some_passages(data).view(np.int64) for data in text_bytes(texts)], pa.list_(pa.int64()))

    last = rows.select("h").orderBy("h").limit(fit_documents).agg(F.max("h")).first()[0]
    chosen = rows.where(F.col("h") <= F.lit(last).cast("long")).limit(fit_documents)
    taken = chosen.select("h", some_passages("text").alias("words")).orderBy("h").toArrow()["words"].combine_chunks()
    other = taken.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64).reshape(-1, WINDOW)

    examples = [(p, f) for p, f in _examples(other, np.random.default_rng(0)) if len(p)]
    wanted = np.zeros((len(examples), len(FAMILIES)))
    for row, (_, families) in zip(wanted, examples, strict=True):
        row[families] = 1
    words, stops = np.concatenate([p for p, _ in examples]), np.cumsum([len(p) for p, _ in examples])
    ids, row_of = [], []
    for n in (1, 2, 3):
        at, place = known_grams(words, n)
        row = np.searchsorted(stops, at, side="right")
        inside = at + n <= stops[row]
        ids, row_of = np.append(ids, place[inside]).astype(np.int64), np.append(row_of, row[inside]).astype(np.int64)
    balance = np.where(wanted > 0, 0.5 / wanted.sum(axis=0), 0.5 / (1 - wanted).sum(axis=0))
    weights, slopes = np.zeros((len(_GRAMS) + 1, len(FAMILIES))), np.full((len(_GRAMS) + 1, len(FAMILIES)), 1e-12)
    gather = lambda values, at, m: np.column_stack([np.bincount(at, column, minlength=m) for column in values.T])
    for _ in range(steps):
        chances = 1 / (1 + np.exp(-(gather(weights[ids], row_of, len(examples)) + weights[-1])))
        error = (chances - wanted) * balance
        slope = gather(error[row_of], ids, len(_GRAMS) + 1) + 1e-5 * weights
        slope[-1] = error.sum(axis=0)
        slopes += slope**2
        weights -= 0.1 * slope / np.sqrt(slopes)
    model = LicenceModel(weights, 0.5)

    @F.arrow_udf("array<double>")
    def unconfirmed(texts: pa.Array) -> pa.Array:
        return pa.array([found for block in blocks(texts) for found in model.false_scores(block)], pa.list_(pa.float64()))

    scores = rows.select(F.explode(unconfirmed("text")).alias("score"))
    highest = scores.agg(F.percentile_approx("score", 0.999, 100_000)).first()[0]
    return LicenceModel(model.weights, max(0.5, highest or 0.5))


def licence_notices(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and `notices`: (paragraph, family, probability, template_share) for every row.

    Paragraphs are parted by blank lines and counted from 0. A null or empty text has none. Repeated
    rows give repeated results, an empty table an empty one. Other columns of docs are not read.
    """
    fields = pa.struct([("paragraph", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("template_share", pa.float64())])

    @F.arrow_udf("array<struct<paragraph: bigint, family: string, probability: double, template_share: double>>")
    def notices(texts: pa.Array) -> pa.Array:
        return pa.array([found for block in blocks(texts) for found in model.find(block)], pa.list_(fields))

    return docs.select(F.col(key), notices(F.col(text)).alias("notices"))
