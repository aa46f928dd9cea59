"""Languages of a text, as a mixture of n-gram models.

Every learned language is a distribution over hashed character trigrams, counted over all labelled texts.  A text is taken
as drawn from several of them at once:

* Expectation-maximisation estimates the share of each language in the text.
* Languages are then taken in the order of their shares for as long as the likelihood gains more than a penalty that grows
  with the text, so a few foreign words don't make a text bilingual.

The language with the largest share is the prediction.  Its score is that share, drawn towards one half for short texts.
Texts that are null or have no letter are ``und`` with a score of 0, and so is every text if nothing was learned.  Rows with
a null text or language are not learned from; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 15
#: Most languages to learn; the ones with the most trigrams are taken.
MAX_LANGUAGES = 256
#: What another language must add to the log likelihood, for each doubling of the text.
PENALTY = 6.0
ROUNDS = 12
UNKNOWN = "und"
_NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
_LETTERS = bytes.maketrans(_NO_LETTERS, b" " * len(_NO_LETTERS))


def trigrams(text: str) -> np.ndarray:
    """Slots of all trigrams of the lower-case text, whose words are parted by one blank."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    if not words:
        return np.empty(0, dtype=np.uint32)
    letters = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    mixed = (letters[:-2] * np.uint32(66049) + letters[1:-1] * np.uint32(257) + letters[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - SLOT_BITS)


@dataclass
class LanguageModel:
    """Names of the languages and the probability of each trigram slot in them, one column per language."""

    names: list[str]
    table: np.ndarray

    def mixture(self, text: str) -> tuple[list[int], np.ndarray]:
        """The text's languages, largest share first, and their shares."""
        slots, counts = np.unique(trigrams(text), return_counts=True)
        rows, counts = self.table[slots], counts.astype(float)
        overall = _shares(rows, counts, np.full(len(self.names), 1 / len(self.names)))
        order = np.argsort(-overall, kind="stable")
        penalty = PENALTY * np.log2(2 + counts.sum())
        best, chosen, shares = -np.inf, order[:1], np.ones(1)
        for size in range(1, len(order) + 1):
            some = order[:size]
            start = np.maximum(overall[some], 1e-9)
            mixed = _shares(rows[:, some], counts, start / start.sum()) if size > 1 else np.ones(1)
            value = counts @ np.log(rows[:, some] @ mixed) - size * penalty
            if value <= best:
                break
            best, chosen, shares = value, some, mixed
        ranked = np.argsort(-shares, kind="stable")
        return chosen[ranked].tolist(), shares[ranked]

    def predict(self, text: str | None) -> tuple[str, float, list[str]]:
        """Main language, its score, and all languages of the text."""
        if text is None or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, []
        found, shares = self.mixture(text)
        n = max(1, len(text))
        return self.names[found[0]], float((shares[0] * n + 1) / (n + 2)), [self.names[i] for i in found]


def _shares(rows: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Expectation-maximisation of the mixture's shares for counted trigrams, given their probabilities."""
    total = counts.sum()
    for _ in range(ROUNDS):
        shares = shares * ((counts / (rows @ shares)) @ rows) / total
    return shares


def count_trigrams(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each trigram slot occurs in each language: ``lang, slot, n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}

        def found() -> Iterator[pd.DataFrame]:
            for name, counts in held.items():
                slots = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": name, "slot": slots, "n": counts[slots]})
            held.clear()

        for batch in batches:
            for name, value in zip(batch["lang"], batch["text"], strict=True):
                if name not in held and len(held) == MAX_LANGUAGES:
                    yield from found()
                counts = held.setdefault(name, np.zeros(1 << SLOT_BITS, dtype=np.int64))
                counts += np.bincount(trigrams(value), minlength=1 << SLOT_BITS)
        yield from found()

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    return rows.mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the languages named in the column ``lang`` from all rows of ``labelled``."""
    counts = count_trigrams(labelled, text, lang).persist()
    largest = counts.groupBy("lang").agg(F.sum("n").alias("size")).orderBy(F.desc("size"), "lang").limit(MAX_LANGUAGES)
    names = sorted(row["lang"] for row in largest.collect())
    table = np.full((1 << SLOT_BITS, len(names)), 0.5)
    found = counts.filter(F.col("lang").isin(names)).toPandas()
    counts.unpersist()
    table[found["slot"], np.searchsorted(np.array(names, dtype=object), found["lang"])] += found["n"]
    return LanguageModel(names, table / table.sum(axis=0))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Struct of the main language ``lang``, its ``score`` and all ``languages`` of each text."""

    @F.pandas_udf("lang string, score double, languages array<string>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "languages"])

    return predict(text)
