"""Licence scans with a trained paragraph classifier.

A logistic regression over word pairs, learned from licence templates and from paragraphs of the corpus
itself, names a paragraph's licence family or calls it unknown. A named family counts only if enough of
the paragraph's telling word pairs also stand in one of the family's templates. Pairs that several families
share ("released under", "public license") tell nothing, so a licence without a template stays unknown.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Names of each family's licences, put into the usual short declarations.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU Affero General Public License, version 3", "AGPL", "AGPLv3", "AGPL-3.0"],
    "Apache": ["Apache License", "Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-3-Clause"],
    "CC-BY": ["CC BY 2.0", "CC BY 3.0", "CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 3.0 License"],
    "CC-BY-NC": ["CC BY-NC 2.0", "CC BY-NC 3.0", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 3.0 License"],
    "CC-BY-SA": ["CC BY-SA 2.0", "CC BY-SA 3.0", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 3.0 License"],
    "EPL": ["Eclipse Public License", "Eclipse Public License 2.0", "Eclipse Public License v1.0", "EPL-2.0", "EPL 2.0"],
    "GPL": ["GNU General Public License", "GNU General Public License, version 2", "GPL", "GPLv2", "GPLv3", "GPL-3.0"],
    "ISC": ["ISC License", "ISC"],
    "LGPL": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "LGPL", "LGPLv3", "LGPL-2.1"],
    "MIT": ["MIT License", "MIT"],
    "MPL": ["Mozilla Public License", "Mozilla Public License 2.0", "MPL-2.0", "MPL 2.0"],
    "Public domain": ["CC0", "CC0 1.0", "CC0-1.0", "Unlicense"],
}
DECLARATIONS = ["License: {}", "Released under the {}.", "Licensed under {}.", "This project is licensed under the terms of the {}.",
                "This file is licensed under the {}.", "This software is licensed under the {}."]

# Longer notices and grants by which each family of licences is usually declared.
TEMPLATES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY": [
        "This work is licensed under the Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC": [
        "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-SA": [
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.',
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "Public domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
}

def declarations(family: str) -> list[str]:
    """The notices of a family, and its licences' names in every short declaration."""
    return [*TEMPLATES[family], *(form.format(name) for name in NAMES[family] for form in DECLARATIONS)]


_WORD = re.compile(r"[^\W_]+")


def word_pairs(paragraph: str) -> list[tuple[str, str]]:
    words = _WORD.findall(paragraph.lower())
    return [*zip(["^", *words], [*words, "$"])] if words else []


@dataclass(frozen=True)
class LicenceClassifier:
    """``features``: word pair to row of ``weights`` (one column per class); the last class is unknown."""

    families: list[str]
    features: dict[tuple[str, str], int]
    weights: np.ndarray
    bias: np.ndarray
    template_pairs: list[list[set]]
    shared_pairs: set
    least_overlap: float = 0.6

    def paragraph(self, text: str) -> tuple[str, float, float]:
        """Family, its probability and the share of telling word pairs that its closest template has too."""
        pairs = word_pairs(text)
        rows = [self.features[p] for p in pairs if p in self.features]
        if not rows:
            return UNKNOWN, 0.0, 0.0
        logits = self.weights[rows].sum(axis=0) / np.sqrt(len(pairs)) + self.bias
        chances = np.exp(logits - logits.max())
        best = int(chances.argmax())
        if best == len(self.families):
            return UNKNOWN, 0.0, 0.0
        telling = [p for p in pairs if p not in self.shared_pairs]
        overlap = max(sum(p in known for p in telling) for known in self.template_pairs[best]) / max(1, len(telling))
        family = self.families[best] if overlap >= self.least_overlap else UNKNOWN
        return family, float(chances[best] / chances.sum()), overlap

    def document(self, text: str | None) -> tuple[list[str], float | None, list[str]]:
        """All families named in a text, the surest paragraph's probability, and the paragraphs."""
        found = [(*self.paragraph(line), line) for line in (text or "").split("\n")]
        found = [x for x in found if x[0] != UNKNOWN]
        return sorted({x[0] for x in found}), max((x[1] for x in found), default=None), [x[3] for x in found]

    def scan(self, text: Column) -> Column:
        """A struct column (``families``, ``probability``, ``paragraphs``)."""

        @F.pandas_udf("families array<string>, probability double, paragraphs array<string>")
        def scanned(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.document(t) for t in texts], columns=["families", "probability", "paragraphs"])

        return scanned.asNondeterministic()(text)


def train(background: list[str], templates: dict[str, list[str]] | None = None, variants: int = 6, seed: int = 3) -> LicenceClassifier:
    """Learn from altered copies of the templates and from ``background`` paragraphs as the unknown class.

    The probabilities are calibrated on texts that the model has not seen: a first model learns without every
    fourth template and background paragraph, one temperature is fitted to its probabilities of those, and the
    final model learns from all. Background paragraphs that look like a template are left out.
    """
    rng = random.Random(seed)
    templates = templates or {family: declarations(family) for family in TEMPLATES}
    families = sorted(templates)
    sets = [[set(word_pairs(t)) for t in templates[f]] for f in families]
    families_of = Counter(p for family in sets for p in set().union(*family))
    features = {p: i for i, p in enumerate(sorted(families_of))}
    strange = []
    for text in sorted(set(background)):
        pairs = word_pairs(text)
        if pairs and not any(2 * sum(p in known for p in pairs) >= len(pairs) for family in sets for known in family):
            strange.append(text)
    filler = [w for text in strange for w in text.split()] or ["and"]

    def altered(text: str) -> str:
        words = [w for w in text.split() if rng.random() > 0.05]
        for _ in range(rng.randrange(3)):
            words.insert(rng.choice([0, len(words)]), rng.choice(filler))
        return " ".join(words)

    # Text, class, and whether it is kept from the first model.
    examples = [(text, len(families), at % 4 == 3) for at, text in enumerate(strange)]
    for f, name in enumerate(families):
        for at, text in enumerate(templates[name]):
            examples += [(altered(text) if i else text, f, at % 4 == 3) for i in range(variants)]
            if len(text.split()) > 3:  # single words of templates are no licence yet
                examples.append((" ".join(rng.sample(text.split(), 2)), len(families), at % 4 == 3))
    counts = np.zeros((len(examples), len(features)), np.float32)
    for i, (text, _, _) in enumerate(examples):
        pairs = word_pairs(text)
        for pair, n in Counter(p for p in pairs if p in features).items():
            counts[i, features[pair]] = n / np.sqrt(len(pairs))
    wanted = np.eye(len(families) + 1, dtype=np.float32)[[label for _, label, _ in examples]]
    held = np.array([kept for _, _, kept in examples])
    weights, bias = _logistic(counts[~held], wanted[~held])
    logits = counts[held] @ weights + bias
    loss = lambda t: -(wanted[held] * _log_softmax(logits * t)).sum()
    sharpness = min(np.geomspace(0.2, 5, 33), key=loss)
    weights, bias = _logistic(counts, wanted)
    shared = {pair for pair, n in families_of.items() if n > 1}
    return LicenceClassifier(families, features, weights * sharpness, bias * sharpness, sets, shared)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 4.0, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression by gradient descent with momentum; classes weigh alike."""
    importance = (y / np.maximum(y.sum(axis=0), 1)).sum(axis=1, keepdims=True) / y.shape[1]
    weights, bias = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        error = (np.exp(_log_softmax(x @ weights + bias)) - y) * importance
        speed = 0.9 * speed + x.T @ error + decay * weights
        bias_speed = 0.9 * bias_speed + error.sum(axis=0)
        weights -= rate * speed
        bias -= rate * bias_speed
    return weights, bias


def fit_licence_classifier(docs: DataFrame, text_col: str = "text", background: int = 4000, longest: int = 2000) -> LicenceClassifier:
    """Train against at most ``background`` different paragraphs of up to ``longest`` characters, picked by their hash."""
    paragraphs = docs.select(F.explode(F.split(text_col, "\n")).alias("line")).filter(F.length("line").between(1, longest)).distinct()
    return train([row.line for row in paragraphs.orderBy(F.xxhash64("line"), "line").limit(background).collect()])


def scan_licences(docs: DataFrame, classifier: LicenceClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What every row's whole text declares: a row per row of ``docs``, null and empty texts included.

    Returns ``id_col``, ``licence`` (the families found, joined by commas, or ``unknown``),
    ``probability`` (of the surest paragraph, null if there is none) and ``paragraphs``.
    """
    found = docs.select(F.col(id_col), classifier.scan(F.col(text_col)).alias("found"))
    names = F.array_join("found.families", ",")
    return found.select(
        id_col, F.when(names == "", UNKNOWN).otherwise(names).alias("licence"), "found.probability", "found.paragraphs"
    )
