"""Licence notices in documents: a trained classifier, confirmed by comparison with templates.

Paragraphs are scored by a logistic regression over pairs of neighbouring words, with one class
per licence family and one for everything else. A family counts only if the paragraph also
contains most of one of its templates, and most of what tells that from other families. Short
names such as ``MIT or Apache-2.0`` count where a licence is declared. A paragraph can name
several families.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from patrolgrid.llm.tokens import text_groups

#: Usual notices of each family.
TEMPLATES = {
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "This project is released under the Apache License 2.0.",
               "you may not use this file except in compliance with the License"),
    "mit": ("Released under the MIT License.", "This work is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Licensed under the GNU GPL version 2 or later.",
            "Licensed under the GNU Lesser General Public License.", "Licensed under the GNU Affero General Public License."),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD 3-Clause License.", "Licensed under the BSD License."),
    "creative-commons": ("Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "mozilla": ("Licensed under the Mozilla Public License, Version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "isc": ("Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    "eclipse": ("Licensed under the Eclipse Public License 2.0.",
                "made available under the terms of the Eclipse Public License"),
    "unlicense": ("This is free and unencumbered software released into the public domain.", "Released under the Unlicense."),
    "cc0": ("Released under CC0 1.0 Universal.", "Released under the Creative Commons Zero License.",
            "has waived all copyright and related or neighboring rights to this work"),
    "boost": ("Distributed under the Boost Software License, Version 1.0.",),
    "zlib": ("Released under the zlib License.",
             "Permission is granted to anyone to use this software for any purpose, including commercial applications"),
}
#: What declares a licence, and the short names that can follow in the same sentence.
DECLARATION = r"(?i)spdx-license-identifier\s*:|\blicen[cs]es?\s*[:=]|\b(?:licen[cs]ed|released|distributed|available)\s+under\b"
SENTENCE_END = r"[.;!?](?:\s|$)"
SHORT_NAMES = {
    "apache": r"\bApache[- ]v?[12]\b", "mit": r"\bMIT\b(?! Press)", "gpl": r"\b[AL]?GPL", "bsd": r"\b0?BSD\b",
    "creative-commons": r"\bCC[- ]BY\b", "mozilla": r"\bMPL\b", "isc": r"\bISC\b", "eclipse": r"\bEPL\b",
    "unlicense": r"\bUnlicense\b", "cc0": r"\bCC0\b", "boost": r"\bBSL-1\b", "zlib": r"\b[Zz]lib\b",
}
#: Sentences of similar wording that grant nothing.
OTHERS = ("The driver lost his license last year.", "You need a license to fish in this lake.",
          "This work is about the general public.", "The film was released under a new title.",
          "The version of the story is free.", "Permission to enter is granted by the guard.",
          "All rights reserved.", "He studied at MIT and works under a professor.",
          "The terms of the contract were published by the company.", "The project is under way.")
OTHER = "other"
LEAST_PROBABILITY, LEAST_SHARED = 0.5, 0.6


def _words(text: str) -> list[str]:
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).split()


def declared(paragraph: str) -> set[str]:
    """Families whose short names follow a declaration in the same sentence."""
    said = [re.split(SENTENCE_END, paragraph[m.end():], maxsplit=1)[0] for m in re.finditer(DECLARATION, paragraph)]
    return {family for family, name in SHORT_NAMES.items() if any(re.search(name, s) for s in said)}


class NoticeModel:
    """Weights per word pair and class, trained on the templates, parts of them, and ``OTHERS``."""

    def __init__(self, templates: dict[str, tuple[str, ...]] = TEMPLATES, others: tuple[str, ...] = OTHERS):
        self.families = [*templates, OTHER]
        texts = [(_words(t), i) for i, ts in enumerate([*templates.values(), others]) for t in ts]
        self.vocabulary = sorted({w for words, _ in texts for w in words})
        number = {w: i for i, w in enumerate(self.vocabulary)}
        pairs = [np.array([number[a] * len(number) + number[b] for a, b in zip(w, w[1:])]) for w, _ in texts]
        self.pairs = np.unique(np.concatenate(pairs))
        self.templates = [(i, np.unique(np.searchsorted(self.pairs, p))) for p, (_, i) in zip(pairs, texts)
                          if i < len(templates)]
        # A column per template: the pairs it has, and those of them that no other family has.
        self.family_of = np.array([i for i, _ in self.templates])
        self.has = np.zeros((len(self.pairs), len(self.templates)))
        for k, (_, own) in enumerate(self.templates):
            self.has[own, k] = 1
        families = sum((self.has[:, self.family_of == i].any(1)).astype(int) for i in range(len(templates)))
        self.has_alone = self.has * (families == 1)[:, None]
        rows, labels = [], []
        for p, (_, label) in zip(pairs, texts):
            for a, b in {(0, len(p)), (0, -(-2 * len(p) // 3)), (len(p) // 3, len(p))}:
                row = np.zeros(len(self.pairs))
                row[np.searchsorted(self.pairs, p[a:b])] = 1
                rows.append(row)
                labels.append(label)
        rows += [np.zeros(len(self.pairs))] * len(texts)  # text without any known pair
        labels += [len(templates)] * len(texts)
        x, y = np.array(rows), np.eye(len(self.families))[labels]
        self.weights, self.bias = np.zeros((len(self.pairs), len(self.families))), np.zeros(len(self.families))
        for _ in range(600):
            error = self.probabilities(x @ self.weights + self.bias) - y
            self.weights -= 2.0 * (x.T @ error / len(x) + 1e-4 * self.weights)
            self.bias -= 2.0 * error.mean(0)
        # The scale at which every second template, held against the rest, is most likely.
        held = slice(0, len(x), 2)
        loss = lambda s: -np.log((self.probabilities(s * (x[held] @ self.weights + self.bias)) * y[held]).sum(1)).mean()
        self.scale = min((0.25, 0.5, 1.0), key=loss)

    @staticmethod
    def probabilities(scores: np.ndarray) -> np.ndarray:
        odds = np.exp(scores - scores.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def find(self, texts: pa.Array) -> list[tuple[int, int, str, float, float]]:
        """(text, paragraph, family, probability, share of the template) of each notice."""
        paragraphs = pc.split_pattern(texts, "\n")
        plain = pc.replace_substring_regex(pc.ascii_lower(paragraphs.flatten()), pattern="[^a-z0-9]+", replacement=" ")
        words = pc.ascii_split_whitespace(plain)
        ids = pc.fill_null(pc.index_in(words.flatten(), pa.array(self.vocabulary)), -1).to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
        near = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0) & (owner[:-1] == owner[1:]))
        code = ids[near] * len(self.vocabulary) + ids[near + 1]
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        known = self.pairs[at] == code
        found = np.unique(np.stack([owner[near[known]], at[known]]), axis=1)
        some, row = np.unique(found[0], return_inverse=True)
        total = lambda values: np.stack([np.bincount(row, v, len(some)) for v in values[found[1]].T], 1)
        odds = self.probabilities(self.scale * (total(self.weights) + self.bias))
        chance = odds[:, :-1] / (odds[:, :-1] + odds[:, -1:])  # of each family against none
        shared = total(self.has) / self.has.sum(0)
        alone = total(self.has_alone) / np.maximum(1, self.has_alone.sum(0))
        shared = np.where((shared >= LEAST_SHARED) & (alone >= LEAST_SHARED), shared, 0)
        notices = {}
        for i, family in enumerate(self.families[:-1]):
            most = shared[:, self.family_of == i].max(1)
            for k in np.flatnonzero((most > 0) & (chance[:, i] >= LEAST_PROBABILITY)):
                notices[int(some[k]), family] = float(chance[k, i]), float(most[k])
        for k in np.flatnonzero(pc.match_substring_regex(paragraphs.flatten(), DECLARATION).to_numpy(zero_copy_only=False)):
            for family in declared(paragraphs.flatten()[k].as_py()):
                notices.setdefault((int(k), family), (1.0, 1.0))
        begins = paragraphs.offsets.to_numpy() - paragraphs.offsets[0].as_py()
        text = lambda k: int(np.searchsorted(begins, k, side="right")) - 1
        return [(text(k), int(k - begins[text(k)]), family, *figures) for (k, family), figures in sorted(notices.items())]


def find_licenses(docs: DataFrame) -> DataFrame:
    """A row per notice: ``doc_id``, ``paragraph`` (from 0), ``family``, ``probability``, ``shared``.

    Documents without a notice, NULL and empty texts have no row. Repeated rows repeat theirs.
    """
    model = NoticeModel()
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column(1)):
                if notices := model.find(texts):
                    text, *columns = zip(*notices)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([done + t for t in text])),
                         pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                        names=["doc_id", "paragraph", "family", "probability", "shared"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, paragraph int, family string, probability double, shared double")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
