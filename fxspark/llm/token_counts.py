"""Number of unigram tokens of each text, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a batch of text parts.  Dynamic programming then
carries, for each position, the best score and the number of tokens on the way to it.  Ties and unknown characters are
treated as in the encoder, so a count equals the length of the encoded text.  Null and empty texts have 0 tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from fxspark.llm.unigram import Vocabulary, best_first_steps, join_parts, load_vocabulary, marked_parts, text_groups

#: Parts of texts whose counts a Python worker remembers.
REMEMBERED_PARTS = 500_000
#: Code points from which UTF-8 takes one more byte.
_UTF8_ENDS = np.array([0x80, 0x800, 0x10000], dtype=np.uint32)


class TokenCounter:
    """Counts the tokens of texts by one vocabulary; remembers the counts of parts that it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        from ahocorasick import Automaton

        self.vocabulary = vocabulary
        self.lengths = np.fromiter(map(len, vocabulary.pieces), dtype=np.int64, count=len(vocabulary.pieces))
        self.automaton = Automaton()
        for number, piece in enumerate(vocabulary.pieces):
            self.automaton.add_word(piece, number)
        self.automaton.make_automaton()
        self.known: dict[str, int] = {}

    def _learn(self, parts: list[str]) -> None:
        text, starts = join_parts(parts)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        found = [x for match in self.automaton.iter("\0".join([*parts, ""])) for x in match]
        ends, number = np.array(found, dtype=np.int64).reshape(-1, 2).T
        width = self.lengths[number]
        best = np.full(len(text), -np.inf)
        best[starts] = 0.0
        tokens = np.zeros(len(text), dtype=np.int64)
        for here, to, gain, piece, _ in best_first_steps(starts, lengths, ends - width + 1, number, width, self.vocabulary):
            score = best[here] + gain
            better = score > best[to]
            here, to = here[better], to[better]
            best[to] = score[better]
            own = np.where(piece[better] < 0, np.searchsorted(_UTF8_ENDS, text[here], side="right") + 1, 1)
            tokens[to] = tokens[here] + own
        self.known.update(zip(parts, tokens[starts + lengths].tolist(), strict=True))

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        cut = [marked_parts(t) for t in texts]
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        new = {p for parts in cut for p in parts if p not in self.known}
        if new:
            self._learn(list(new))
        for parts in cut:
            yield sum(map(self.known.__getitem__, parts))


_counters: dict[str, TokenCounter] = {}


def counter(model_file: str) -> TokenCounter:
    """The worker's counter for a model file, built on first use."""
    if model_file not in _counters:
        _counters[model_file] = TokenCounter(load_vocabulary(model_file))
    return _counters[model_file]


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of each whole text."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = counter(model_file)
        return pd.Series([n for group in text_groups(texts) for n in counts.count(group)], dtype="int64")

    return count(text)
