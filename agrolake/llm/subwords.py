"""Fast subword ids for a tokenizer that drops white space and never joins words across it."""

from __future__ import annotations

import os
import re
import struct

# The tokenizer's own units, for lower-case text of Latin-1 signs: contractions, runs of
# letters, single digits, and runs of other signs that are no white space.
LETTERS, DIGITS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
UNITS = re.compile(f"[{LETTERS}]+|[{DIGITS}]|'s|'t|'re|'ve|'m|'ll|'d"
                   f"|[^{LETTERS}{DIGITS}\\t-\\r \u00a0]+").findall
OTHER_SIGNS = re.compile(r"[^\t-\r -~\xa0-\xff]|<\|").search
GENERATION = 350_000


def _byte_signs() -> dict[int, int]:
    """Byte-level vocabularies write each byte as a printable sign; the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


def tokenizer_json(path: str | None = None) -> str:
    """Return the tokenizer file's text, small enough to travel with each task."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class SubwordIds(dict):
    """Turn texts into ids, as bytes of little-endian unsigned 32-bit numbers.

    Units repeat a lot, so the tokenizer's merges run once for each. The units not met
    for a while are forgotten, which bounds the memory.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._model = self._tokenizer.model
        self._signs = _byte_signs()
        self._older: dict[str, bytes] = {}

    def __missing__(self, unit: str) -> bytes:
        ids = self._older.get(unit)
        if ids is None:
            signs = unit if unit.isascii() else unit.encode().decode("latin-1").translate(self._signs)
            ids = _packed([t.id for t in self._model.tokenize(signs)])
        if len(self) >= GENERATION:
            self._older = dict(self)
            self.clear()
        if len(unit) <= 64:
            self[unit] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        """Ids of a whole text. NULL counts as empty."""
        if not text:
            return b""
        if not OTHER_SIGNS(text):
            return b"".join(map(self.__getitem__, UNITS(text.lower())))
        # White space never joins into a unit, so words can be taken one by one.
        return b"".join([self._word(w) for w in text.encode("utf-8", "replace").decode().split(" ")])

    def _word(self, word: str) -> bytes:
        if OTHER_SIGNS(word):
            return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, UNITS(word.lower())))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
