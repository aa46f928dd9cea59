"""Unigram segmentation: the pieces of a vocabulary with the highest total score for a text.

Spaces become the marker U+2581 and one marker opens every non-empty text.  A text is cut where a marker follows another
character; no piece spans such a cut, so the best segmentation of a text is that of its parts, and equal parts are
segmented once per task.  A character that no piece covers costs ``UNKNOWN_PENALTY`` below the lowest score and is
written as the pieces of its UTF-8 bytes.  Of equally good ways to reach a position, the one whose last piece is longest
wins, as in the public SentencePiece encoder.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Stands for a marker that the text itself holds; it is written as bytes, so decoding gives it back.  No valid text has
#: this unpaired surrogate.
_LITERAL_MARK = "\ud800"
_PARTS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


@dataclass
class Vocabulary:
    """Pieces that text can match, their ids and scores, and the ids of the 256 byte pieces."""

    pieces: list[str]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray

    @property
    def unknown_score(self) -> float:
        return float(self.scores.min()) - UNKNOWN_PENALTY


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model file with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    numbers = range(model.get_piece_size())
    plain = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    by_byte = {int(model.id_to_piece(i)[3:5], 16): i for i in numbers if model.is_byte(i)}
    if len(by_byte) != 256:
        raise ValueError("the vocabulary needs a piece for each of the 256 bytes")
    return Vocabulary(
        [model.id_to_piece(i) for i in plain],
        np.array(plain, dtype=np.int32),
        np.array([model.get_score(i) for i in plain], dtype=np.float64),
        np.array([by_byte[b] for b in range(256)], dtype=np.int32),
    )


def marked_parts(text: str | None) -> list[str]:
    """The text with markers for spaces, cut into parts that no piece spans."""
    if not text:
        return []
    return _PARTS.findall(MARK + text.replace(MARK, _LITERAL_MARK).replace(" ", MARK))


def part_bytes(character: str) -> bytes:
    return (MARK if character == _LITERAL_MARK else character).encode("utf-8", "surrogatepass")


class DoubleArrayTrie:
    """All pieces in two arrays: state ``s`` goes by code ``c`` to ``base[s] + c`` if ``check`` there is ``s``."""

    def __init__(self, pieces: Sequence[str]) -> None:
        # Frequent characters get small codes, so that the children of most states lie close together.
        characters = [c for c, _ in Counter(c for p in pieces for c in p).most_common()]
        self.codes = np.zeros(0x110000, dtype=np.int32)
        self.codes[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for number, piece in enumerate(pieces):
            node = 0
            for code in self.codes[[ord(c) for c in piece]].tolist():
                if code not in children[node]:
                    children[node][code] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][code]
            values[node] = number
        self._place(children, values, len(characters) + 1)

    def _place(self, children: list[dict[int, int]], values: list[int], width: int) -> None:
        size = 4 * len(children) + 2 * width
        base, check, value = (np.full(size, fill, dtype=np.int32) for fill in (0, -1, -1))
        taken = np.zeros(size + width, dtype=bool)
        taken[0] = True
        first_free = 1
        waiting = [(0, 0)]
        for node, state in waiting:
            value[state] = values[node]
            codes = np.fromiter(children[node], dtype=np.int64, count=len(children[node]))
            if not len(codes):
                base[state] = size  # no child: every step from here leaves the arrays
                continue
            at, first_free = self._free_place(taken, codes, first_free)
            taken[at + codes] = True
            check[at + codes] = state
            base[state] = at
            waiting += [(child, at + code) for code, child in children[node].items()]
        self.base, self.check, self.value = base, check, value

    @staticmethod
    def _free_place(taken: np.ndarray, codes: np.ndarray, first_free: int) -> tuple[int, int]:
        """Lowest base from ``first_free`` on at which all ``codes`` fall on free places; where to look next time."""
        low, window = int(codes.min()), 512
        start = first_free
        while True:
            free = np.flatnonzero(~taken[start : start + window]) + start
            free = free[free < len(taken) - int(codes.max()) + low]
            places = free[free > low] - low
            fits = places[~taken[places[:, None] + codes].any(axis=1)]
            if len(fits):
                return int(fits[0]), first_free
            if start == first_free and len(free) < window // 16:
                first_free += window  # nearly full: give up its last gaps
            start += window

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First positions, piece numbers and lengths of all pieces in ``text``, an array of code points.

        All start positions walk the trie at once, one character further in each round.
        """
        codes = self.codes[text]
        starts = np.flatnonzero(codes)
        states = np.zeros(len(starts), dtype=np.int64)
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int32), 0)]
        length = 0
        while len(starts):
            to = self.base[states] + codes[starts + length]
            inside = to < len(self.check)
            inside[inside] = self.check[to[inside]] == states[inside]
            inside &= codes[starts + length] > 0
            starts, states = starts[inside], to[inside].astype(np.int64)
            numbers = self.value[states]
            ends = numbers >= 0
            length += 1
            found.append((starts[ends], numbers[ends], length))
            more = starts + length < len(codes)
            starts, states = starts[more], states[more]
        at, number = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        return at, number, np.repeat([f[2] for f in found], [len(f[0]) for f in found])


def join_parts(parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all parts, a 0 after each one, and the position where each part starts."""
    text = np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    return text, np.cumsum(lengths + 1) - lengths - 1


def best_first_steps(
    starts: np.ndarray, lengths: np.ndarray, at: np.ndarray, number: np.ndarray, width: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """The matches of many parts in the order in which dynamic programming must visit them.

    ``at``, ``number`` and ``width`` have each match's first position, piece and length.  Characters that no piece of
    length 1 covers are added as unknown, with number -1.  Yields positions, positions behind the piece, score gains,
    numbers and the common length.  No two matches of one step end at the same position, so a step can be taken at once;
    replacing a way only by a strictly better one keeps the longest last piece among equals.
    """
    size = int((lengths + 1).sum())
    offset = np.arange(size) - np.repeat(starts, lengths + 1)
    uncovered = np.ones(size, dtype=bool)
    uncovered[starts + lengths] = False
    uncovered[at[width == 1]] = False
    lone = np.flatnonzero(uncovered)
    gain = np.concatenate([vocabulary.scores[number], np.full(len(lone), vocabulary.unknown_score)])
    at = np.concatenate([at, lone])
    number = np.concatenate([number, np.full(len(lone), -1)])
    width = np.concatenate([width, np.ones(len(lone), dtype=np.int64)])
    group = offset[at] * (int(width.max(initial=1)) + 1) + width
    order = np.argsort(group, kind="stable")
    at, number, gain, width = at[order], number[order], gain[order], width[order]
    cuts = [0, *(np.flatnonzero(np.diff(group[order])) + 1).tolist(), len(group)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a < b:
            yield at[a:b], at[a:b] + width[a], gain[a:b], number[a:b], int(width[a])


#: Characters of text that are segmented together, which bounds the memory of a batch.
CHARACTERS_AT_ONCE = 100_000


def text_groups(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in groups of about ``CHARACTERS_AT_ONCE``."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= CHARACTERS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group
