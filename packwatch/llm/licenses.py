"""Licence notices in documents, by a trained paragraph classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packwatch.llm.batches import text_slices

#: Common licence notices by family, in the words of the licences themselves.
TEMPLATES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", "Released under CC0 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
UNKNOWN = "unknown"
WORD = re.compile(r"[^\W_]+")
#: Words of a template that a paragraph must hold to confirm it.
CONFIRMED = 0.75
#: A paragraph that is ordinary text with more than this probability is no notice.
MOST_UNKNOWN = 0.2
#: Words of more families than this do not tell which licence is meant.
TELLING_FAMILIES = 3
#: Words after the first line of a wrapped notice within which a template must be found.
RUN_WORDS = 80
VARIANTS = 60
SAMPLE_TEXTS = 1000
ROUNDS = 300


class LicenseModel(NamedTuple):
    """Weights of word n-grams for each family; the last is the unknown class."""

    families: list[str]
    features: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    templates: list[list[frozenset[str]]]
    anchors: frozenset[str]

    def classify(self, words: list[str]) -> tuple[str, float, float]:
        """Family, probability and the share of the best template's words.  What may
        well be ordinary text is unknown, though a family is likelier."""
        found = [self.features[f] for f in set(ngrams(words)) if f in self.features]
        scores = np.exp(_centered((self.weights[found].sum(axis=0) + self.bias) / self.temperature))
        best = int(np.argmax(scores))
        if scores[-1] > MOST_UNKNOWN * scores.sum():
            best = len(scores) - 1
        known = set(words)
        similar = max((len(t & known) / len(t) for t in self.templates[best]), default=0.0)
        return self.families[best], float(scores[best] / scores.sum()), similar

    def confirmed(self, words: list[str]) -> list[tuple[str, float, float]]:
        """All families named in ``words`` that a template confirms.  The words
        that tell one family are left out in the search for the next."""
        found: list[tuple[str, float, float]] = []
        while self.may_hold(set(words)):
            family, likely, similar = self.classify(words)
            if family == UNKNOWN or similar < CONFIRMED or any(family == name for name, _, _ in found):
                break
            found.append((family, likely, similar))
            words = [word for word in words if word not in TELLING[family]]
        return found

    def may_hold(self, words: set[str]) -> bool:
        return not self.anchors.isdisjoint(words) and any(
            len(t & words) >= CONFIRMED * len(t) for ts in self.templates for t in ts
        )

    def notices(self, lines: list[list[str]]) -> Iterator[tuple[int, str, float, float]]:
        """First line, family, probability and similarity of every notice in the
        words of a text's lines.  A notice is a line of its own, or a run of
        neighbouring lines without a blank one."""
        start = 0
        while start < len(lines):
            end = next((i for i in range(start, len(lines)) if not lines[i]), len(lines))
            if self.may_hold({word for words in lines[start:end] for word in words}):
                yield from self._block(lines, start, end)
            start = end + 1

    def _block(self, lines: list[list[str]], start: int, end: int) -> Iterator[tuple[int, str, float, float]]:
        single = {i: found for i in range(start, end) if (found := self.confirmed(lines[i]))}
        yield from ((i, *notice) for i, found in single.items() for notice in found)
        known = {family for found in single.values() for family, _, _ in found}
        while start < end:
            stop, best = self._run(lines, start, end, single)
            if best:
                while start + 1 < stop and self._similar(lines[start + 1 : stop]) >= self._similar(lines[start:stop]):
                    start += 1
                yield from ((start, *notice) for notice in best if notice[0] not in known)
                known.update(family for family, _, _ in best)
            start = stop if best else start + 1

    def _run(self, lines: list[list[str]], start: int, end: int, single: dict) -> tuple[int, list[tuple[str, float, float]]]:
        """End and families of the run from ``start`` that is most like a template."""
        words, stop, best = list(lines[start]), start + 1, []
        for last in range(start + 1, end):
            if last in single or last - 1 in single or len(words) - len(lines[start]) > RUN_WORDS:
                break
            words += lines[last]
            found = self.confirmed(words)
            if found and (not best or (len(found), found[0][2]) > (len(best), best[0][2])):
                stop, best = last + 1, found
        return stop, best

    def _similar(self, lines: list[list[str]]) -> float:
        return max((similar for _, _, similar in self.confirmed([word for words in lines for word in words])), default=0.0)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _telling_words() -> dict[str, set[str]]:
    words = {family: {word for notice in notices for word in words_of(notice)} for family, notices in TEMPLATES.items()}
    families = Counter(word for own in words.values() for word in own)
    return {family: {word for word in own if families[word] <= TELLING_FAMILIES} for family, own in words.items()}


TELLING = _telling_words()


def ngrams(words: list[str]) -> list[str]:
    """Single words and pairs of neighbours."""
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def _centered(scores: np.ndarray) -> np.ndarray:
    return scores - scores.max(axis=-1, keepdims=True)


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, seed: int = 7) -> LicenseModel:
    """Fit the classifier to the templates and to ordinary paragraphs.

    Notices are the templates with words left out or put in.  The unknown class
    is learnt from the paragraphs of about ``sample_texts`` documents, without
    those that hold a template, and from such paragraphs with the words of a
    template strewn in, singly or in pairs: they are a notice only in its order.  A fifth of the examples is set aside to
    calibrate the probabilities.
    """
    random = np.random.default_rng(seed)
    families = [*TEMPLATES, UNKNOWN]
    templates = [[frozenset(words_of(t)) for t in TEMPLATES.get(family, [])] for family in families]
    features = {f: i for i, f in enumerate(dict.fromkeys(f for ts in TEMPLATES.values() for t in ts for f in ngrams(words_of(t))))}
    chance = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 20)) / (1 << 20)
    texts = docs.where("text IS NOT NULL").select("text", chance.alias("chance"))
    rows = texts.where(F.col("chance") < sample_texts / max(1, docs.count())).toLocalIterator()
    others = [words_of(line) for row in rows for line in row.text.split("\n")]
    others = [words for words in others if not any(len(t & set(words)) >= CONFIRMED * len(t) for ts in templates for t in ts)]
    examples = [(len(families) - 1, words) for words in [[], *others]]
    for family, notices in enumerate(TEMPLATES.values()):
        for notice in notices:
            for _ in range(VARIANTS):
                words = [word for word in words_of(notice) if random.random() > 0.08]
                extra = others[random.integers(len(others))][:8] if others else []
                examples.append((family, words + extra if random.random() < 0.5 else extra + words))
                if others:
                    own, size = words_of(notice), random.integers(1, 3)
                    pieces = [own[i : i + size] for i in range(0, len(own), size)]
                    pieces += [[word] for word in others[random.integers(len(others))][: 3 * len(own)]]
                    examples.append((len(families) - 1, [word for i in random.permutation(len(pieces)) for word in pieces[i]]))
    rows_of = np.zeros((len(examples), len(features)), np.float32)
    for row, (_, words) in enumerate(examples):
        rows_of[row, [features[f] for f in ngrams(words) if f in features]] = 1
    truth = np.eye(len(families), dtype=np.float32)[[family for family, _ in examples]]
    held_out = random.random(len(examples)) < 0.2
    weights, bias = _fit(rows_of[~held_out], truth[~held_out])
    scores = rows_of[held_out] @ weights + bias
    temperature = min(np.geomspace(0.2, 5, 30), key=lambda t: _loss(scores / t, truth[held_out]))
    usual = {word: n for word, n in zip(*np.unique([w for words in others for w in words] or [""], return_counts=True), strict=True)}
    anchors = set()
    for template in (t for ts in templates for t in ts):
        spare = len(template) - int(np.ceil(CONFIRMED * len(template))) + 1
        anchors.update(sorted(template, key=lambda word: (usual.get(word, 0), word))[:spare])
    return LicenseModel(families, features, weights, bias, float(temperature), templates, frozenset(anchors))


def _fit(x: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression with equal weight for every class."""
    share = truth / np.maximum(1, truth.sum(axis=0)) / truth.shape[1]
    balance = share.sum(axis=1, keepdims=True)
    weights, bias = np.zeros((x.shape[1], truth.shape[1]), np.float32), np.zeros(truth.shape[1], np.float32)
    for _ in range(ROUNDS):
        likely = np.exp(_centered(x @ weights + bias))
        error = (likely / likely.sum(axis=1, keepdims=True) - truth) * balance
        weights -= 4 * (x.T @ error + 1e-5 * weights)
        bias -= 4 * error.sum(axis=0)
    return weights, bias


def _loss(scores: np.ndarray, truth: np.ndarray) -> float:
    scores = _centered(scores)
    return float((np.log(np.exp(scores).sum(axis=1)) - (scores * truth).sum(axis=1)).mean()) if len(scores) else 0.0


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """A row per licence notice and family: ``doc_id``, ``paragraph`` (the number
    of its first line, from 0), ``family``, its ``probability`` and
    ``similarity``, the share of the words of the family's nearest template that
    the notice holds.

    Both the classifier and the template have to agree.  A notice may be wrapped
    over several lines and may name several licences.  One that holds enough of
    a template must hold one of its rarer words, so other texts are skipped
    without any loss.  Texts that are NULL or without notices give no rows;
    equal rows are answered each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            model, row, found = shared.value, [], []
            for at, text in enumerate(texts):
                if model.anchors.isdisjoint(words_of(text.decode())):
                    continue
                for notice in model.notices([words_of(line) for line in text.decode().split("\n")]):
                    row.append(at)
                    found.append(notice)
            columns = list(zip(*found, strict=True)) or [()] * 4
            kinds = [pa.int32(), pa.string(), pa.float64(), pa.float64()]
            yield pa.record_batch(
                [rows.column("doc_id").take(pa.array(row, pa.int64())), *map(pa.array, columns, kinds)], schema.names
            )

    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("paragraph", T.IntegerType()), T.StructField("family", T.StringType()),
        T.StructField("probability", T.DoubleType()), T.StructField("similarity", T.DoubleType()),
    ])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
