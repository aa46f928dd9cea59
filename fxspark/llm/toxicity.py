"""Toxicity by a classifier chain over hashed word n-grams.

The categories are predicted one after the other.  Each later model also sees the probabilities of the categories
before it.  For training these come from models that did not see the row (out-of-fold), so that a later model learns
how far it may trust them.

A category's threshold is the lowest one at which, out of fold, at most ``MAX_FALSE_SHARE`` of the rows without the
category would be flagged.  Without such rows no text is flagged.  Texts that are null, empty or only white space get the
scores of the intercepts and are never flagged.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.frames import hashed_sample, packed
from fxspark.llm.linear import Model, features, featurise, fit

#: Most labelled documents to learn from.
MAX_TRAINING_ROWS = 12_000
FOLDS = 4
MAX_FALSE_SHARE = 0.001
_SETTINGS = {"l1": 10.0, "alpha": 1.0, "epochs": 8}


@dataclass
class Chain:
    """Models in the order of their categories, and the probability from which a text counts as each."""

    categories: list[str]
    models: list[Model]
    thresholds: list[float]

    def probabilities(self, text: str | None) -> list[float]:
        row = features(text)
        found: list[float] = []
        for model in self.models:
            found.append(model.score(row, found))
        return found


def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """Lowest threshold between 0.2 and 0.9 that keeps false alarms within their share; infinite if no row can tell."""
    clean = np.sort(scores[labels == 0])[::-1]
    if not len(clean):
        return math.inf
    allowed = int(MAX_FALSE_SHARE * len(clean))
    return float(np.clip(clean[min(allowed, len(clean) - 1)] * 1.05 + 0.01, 0.2, 0.9))


def fit_chain(texts: Sequence[str | None], labels: np.ndarray, categories: Sequence[str]) -> Chain:
    """Train one model per column of ``labels`` in order."""
    rows = featurise(texts)
    fold = np.arange(len(rows)) % FOLDS
    before = np.zeros((len(rows), 0))
    models, thresholds = [], []
    for column in range(len(categories)):
        target = labels[:, column]
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            model = fit([rows[i] for i in rest], target[rest], before[rest], **_SETTINGS)
            unseen[own] = [model.score(rows[i], before[i]) for i in own]
        models.append(fit(rows, target, before, **_SETTINGS) if len(rows) else Model(*_blank(column)))
        thresholds.append(_threshold(unseen, target))
        before = np.column_stack([before, unseen])
    chain = Chain(list(categories), models, thresholds)
    # Texts in which the models know no word all score like the empty text; that must not be enough to count as a category.
    chain.thresholds = [max(t, p + 0.01) for t, p in zip(thresholds, chain.probabilities(""), strict=True)]
    return chain


def _blank(width: int) -> tuple[np.ndarray, np.ndarray, float]:
    return fit([], []).weights, np.zeros(width), 0.0


def train_toxicity(labelled: DataFrame, text: str, categories: Sequence[str], max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id") -> Chain:
    """Learn the 0/1 columns ``categories``, in that order, from about ``max_rows`` rows.  Rows with a null label are left out."""
    names = list(categories)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if held:
            rows = pd.concat(held)
            yield pd.DataFrame({"chain": [pickle.dumps(fit_chain(rows["text"].tolist(), rows[list(marks)].to_numpy(), names))]})

    marks = [f"label_{i}" for i in range(len(names))]
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text).alias("text"), *[F.col(c).cast("int").alias(m) for c, m in zip(names, marks, strict=True)])
    sample = hashed_sample(rows.dropna(subset=marks), ["id", "text"], max_rows).drop("id")
    found = sample.repartition(1).sortWithinPartitions(F.xxhash64("text", *marks)).mapInPandas(learn, "chain binary").collect()
    return pickle.loads(found[0]["chain"]) if found else fit_chain([], np.zeros((0, len(names))), names)


def toxicity_scores(chain: Chain, text: Column) -> Column:
    """Array of the categories' probabilities, in the chain's order."""

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([chain.probabilities(t) for t in texts], dtype="object")

    return score(text)


def is_toxic(chain: Chain, scores: Column, text: Column, category: str) -> Column:
    """Whether a text has words and reaches the category's threshold."""
    at = chain.categories.index(category)
    return F.coalesce(text.rlike(r"\S"), F.lit(False)) & (F.element_at(scores, at + 1) >= F.lit(chain.thresholds[at]))


def without_category(docs: DataFrame, chain: Chain, category: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that do not count as ``category``."""
    rows = packed(docs, scores=toxicity_scores(chain, F.col(text)))
    return rows.filter(~is_toxic(chain, F.col("scores"), F.col("row")[text], category)).select("row.*")
