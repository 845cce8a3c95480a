"""What lower-case subword ids leave out of a text: which signs have white space between them, and letter case."""

from __future__ import annotations

from functools import lru_cache
from unicodedata import category

import numpy as np

LETTER, NUMBER, OTHER = 1, 2, 3
UPPER, LOWER, ODD_SPACE = 4, 8, 16
# Two counts (no, yes) for each question: is there a gap between these two sorts of signs, is this
# letter in upper case, is this gap made of white space other than ASCII's.
QUESTIONS = 11
CLOSED = [0, 1, 16, 17]  # between letters and between other signs


@lru_cache
def _sorts() -> np.ndarray:
    """Sort of every sign, with flags. White space has none of the sorts; the planes behind these are rare."""
    sorts = np.full(0x20000, OTHER, np.uint8)
    for code in range(len(sorts)):
        sign = chr(code)
        kind = category(sign)[0]
        if sign.isspace():
            sorts[code] = 0 if code < 128 and code not in range(28, 32) else ODD_SPACE
        elif kind in "LN":
            sorts[code] = LETTER if kind == "L" else NUMBER
            if code > 127:
                sorts[code] += UPPER * (sign.lower() != sign) or LOWER * (sign.upper() != sign)
    return sorts


def answers(text: str) -> np.ndarray:
    """How often each question is answered no and yes in a text with A-Z lower-cased.

    Letters that follow each other, and other signs that do, need no question: their ids end with the word.
    """
    try:
        sorts = np.frombuffer(text.encode("latin-1").translate(_sorts()[:256].tobytes()), np.uint8)
    except UnicodeEncodeError:
        sorts = _sorts()[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 0x1FFFF)]
    kind = sorts & 3
    place = np.flatnonzero(kind)
    kind, gap = kind[place], np.diff(place) > 1
    asked = np.bincount(kind[:-1] * np.uint8(6) + kind[1:] * np.uint8(2) + gap - np.uint8(8), minlength=18)
    asked[CLOSED] = 0
    odd = np.count_nonzero(sorts & ODD_SPACE)
    return np.r_[asked, np.count_nonzero(sorts & LOWER), np.count_nonzero(sorts & UPPER),
                 max(0, np.count_nonzero(gap) - odd), odd]


def log10_chances(seen: np.ndarray) -> np.ndarray:
    """log10 chance of each answer, from all training texts' answers."""
    pairs = seen.reshape(QUESTIONS, 2) + 1.0
    return np.log10(pairs / pairs.sum(axis=1, keepdims=True)).ravel()
