"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams, most frequent first. A
document gets the same kind of list from its whole text, and goes to the language whose profile puts
those n-grams at the most similar ranks: the smallest sum of out-of-place distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diceforge.llm.sampling import sample_per_label

UNDETERMINED = "und"
LONGEST_NGRAM = 4  # of 16-bit characters, so that an n-gram is one 64-bit number


@cache
def _letters() -> np.ndarray:
    """Each character below 65536, or a space if it is no letter."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(1 << 16)], np.uint16)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of 1 to 4 characters of a text in ascending order, and their counts.

    Everything between letters counts as one space. Letters above U+FFFF count as no letters.
    """
    units = np.frombuffer(f" {text.lower()} ".encode("utf-16-le", "surrogatepass"), np.uint16)
    units = _letters()[units]
    units = units[(units != 32) | np.concatenate(([True], units[:-1] != 32))].astype(np.uint64)
    if len(units) < 2:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams, parts = units, [units[units != 32]]
    for n in range(1, LONGEST_NGRAM):
        grams = grams[:-1] << np.uint64(16) | units[n:]
        parts.append(grams)
    return np.unique(np.concatenate(parts), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams by rank; equal counts in ascending order of the n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class LanguageProfiles:
    """The ranks of the n-grams of all profiles; ``size`` where a language's profile lacks one."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str | None) -> tuple[str, float, float]:
        """Language, share of closeness and closeness (1: the profile itself, 0: nothing in common).

        A text without letters is ``und`` with score 0. Equal distances go to the first language in
        alphabetical order.
        """
        grams, counts = ngram_counts(text or "")
        if not self.languages or not len(grams) and not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, 0.0
        top = most_frequent(grams, counts, self.size)
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        known = (self.grams[at] == top)[:, None]
        apart = np.where(known, np.abs(self.ranks[at] - np.arange(len(top))[:, None]), self.size)
        apart = np.where(self.ranks[at] == self.size, self.size, apart)
        near = 1 - apart.sum(axis=0) / (self.size * max(1, len(top))) if len(top) else np.zeros(len(self.languages))
        best = int(near.argmax())
        share = near[best] / near.sum() if near.sum() else 1 / len(near)
        return self.languages[best], float(share), float(near[best])

    def predict(self, text: Column) -> Column:
        """A struct column (``lang``, ``score``, ``closeness``) for the whole text."""

        @F.pandas_udf("lang string, score double, closeness double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.closest(t) for t in texts], columns=["lang", "score", "closeness"])

        return predicted.asNondeterministic()(text)


def fit_profiles(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    size: int = 400,
    docs_per_language: int = 2000,
) -> LanguageProfiles:
    """Learn each language's ``size`` most frequent n-grams from about ``docs_per_language`` documents.

    Rows with a null text or language teach nothing. With no usable row every text is ``und``.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = sample_per_label(rows, F.col("lang"), F.coalesce(F.col("id").cast("string"), "text"), docs_per_language)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = ngram_counts(" ".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": counts})

    totals = (
        sample.filter("text is not null")
        .select("lang", "text")
        .mapInPandas(counted, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    ranked = totals.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    )
    top = ranked.filter(F.col("rank") < size).select("lang", "gram", "rank").toPandas()
    languages = sorted(top["lang"].unique())
    grams, row = np.unique(top["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    ranks[row, np.searchsorted(languages, top["lang"])] = top["rank"]
    return LanguageProfiles(languages, grams, ranks, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` (0 to 1) and ``closeness`` for every row; nulls and repeats included."""
    marked = docs.select(F.col(id_col), profiles.predict(F.col(text_col)).alias("found"))
    return marked.select(id_col, F.col("found.lang").alias("lang_pred"), "found.score", "found.closeness")
