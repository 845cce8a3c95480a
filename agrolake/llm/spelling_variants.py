"""Group the words of a corpus that are misspellings of more frequent ones.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such a
word keeps either its first or its second half, so every half is a key that brings near words
together. The words of many halves share an FM-index of the delimited vocabulary, which can be
searched in both directions: a half is matched exactly from the middle outwards, then the search
turns round and extends across the other half with one error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.llm.common import ascii_lower, broadcast_if_small, settled

LETTERS = r"([a-zÀ-ÿ]+)"  # after lower-casing A-Z
INDEX_WORDS = 6_000  # in one index, about; a half shared by more words is cut into blocks
TABLE_CELLS = 1 << 25
LEFT, RIGHT = 0, 1
DELIMITER = 1  # 0 ends the text, letters follow from 2


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order, by prefix doubling from the first eight signs on (7 bits each)."""
    padded, key, span = np.r_[text, np.zeros(8, np.int64)], np.zeros(len(text), np.int64), 8
    for at in range(span):
        key = key << 7 | padded[at:at + len(text)]
    while True:
        order = np.argsort(key)
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.r_[True, np.diff(key[order]) != 0])
        if rank[order[-1]] == len(text):
            return order
        key = rank << 32
        key[:-span] |= rank[span:]
        span *= 2


class VocabularyIndex:
    """FM-index of ``$word$word...$`` and of its reverse, over sorted distinct words.

    A state is (first suffix rank in the text, the same in the reverse, number of places) of a
    string. Both ranks are kept in step, so a string can grow to the left and to the right.
    """

    def __init__(self, words: list[str]):
        codes = np.frombuffer(f"\n{chr(10).join(words)}\n".encode("utf-32-le"), np.uint32)
        self.letters = np.unique(np.r_[codes, 10])
        text = np.searchsorted(self.letters, codes) + 1
        self.size = len(self.letters) + 1
        self.first = np.r_[0, np.cumsum(np.bincount(np.r_[text, 0], minlength=self.size))]
        self.gap = 1 + len(text) * self.size // TABLE_CELLS  # places between stored rows of counts
        self.before, self.below = [], []
        for way in (text, text[::-1]):
            way = np.r_[way, 0]
            before = way[_suffix_order(way) - 1]
            rows = np.zeros((len(way) // self.gap + 2, self.size + 1), np.int32)
            np.add.at(rows, (np.arange(len(way)) // self.gap + 1, before + 1), 1)
            self.before.append(np.r_[before, np.full(self.gap, self.size)])
            self.below.append(rows.cumsum(axis=0, dtype=np.int32).cumsum(axis=1, dtype=np.int32))

    def codes(self, words: list[str]) -> np.ndarray:
        """Words of one length as a matrix of codes; letters that the index lacks are -1."""
        found = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        at = np.minimum(np.searchsorted(self.letters, found), len(self.letters) - 1)
        return np.where(self.letters[at] == found, at + 1, -1)

    def _under(self, side: int, place: np.ndarray, code: np.ndarray) -> np.ndarray:
        """How many of the first ``place`` preceding signs are smaller than ``code``."""
        row = place // self.gap
        count = self.below[side][row, code]
        for step in range(self.gap - 1):
            at = row * self.gap + step
            count = count + ((at < place) & (self.before[side][at] < code))
        return count

    def start(self, rows: int) -> np.ndarray:
        return np.tile([0, 0, self.first[-1]], (rows, 1))

    def extend(self, side: int, states: np.ndarray, code: np.ndarray | int) -> np.ndarray:
        """States after one more sign on a side (broadcast); their number of places may be 0."""
        known = np.maximum(code, 0)
        low, other, places = states[..., side], states[..., 1 - side], states[..., 2]
        low_under, high_under = self._under(side, low, known), self._under(side, low + places, known)
        low_upto, high_upto = self._under(side, low, known + 1), self._under(side, low + places, known + 1)
        grown = [None, None, np.where(code == -1, 0, high_upto - high_under - low_upto + low_under)]
        grown[side] = self.first[known] + low_upto - low_under
        grown[1 - side] = other + high_under - low_under
        return np.stack(np.broadcast_arrays(*grown), axis=-1)


def _search(index: VocabularyIndex, words: np.ndarray, own: np.ndarray, half: int, side: int):
    """(word, near word of the index) numbers of all pairs that share the half on ``side``.

    ``words`` has codes of words of one length. ``own`` is 1 for those that the index holds.
    """
    end = np.full((len(words), 1), DELIMITER)
    left, right = np.c_[words[:, :half][:, ::-1], end], np.c_[words[:, half:], end]
    exact, rest = (left, right) if side == LEFT else (right, left)
    clean, asking = index.start(len(words)), np.arange(len(words))
    for code in exact.T:
        clean = index.extend(side, clean, code)

    side, letters = 1 - side, np.arange(DELIMITER + 1, index.size)
    wrong, who = np.zeros((0, 3), np.int64), np.zeros(0, np.int64)  # states with an error, and their words
    for step in range(rest.shape[1]):
        # Where the index holds no other word that starts like this, no error can help.
        alive = clean[:, 2] > own[asking]
        clean, asking = clean[alive], asking[alive]
        code = rest[:, step]
        any_letter = index.extend(side, clean[:, None], letters)
        row, letter = np.nonzero(any_letter[..., 2])
        branches = any_letter[row, letter]
        # One letter more in the index's word.
        wrong, who = np.r_[wrong, branches], np.r_[who, asking[row]]
        wrong = index.extend(side, wrong, code[who])
        if step < rest.shape[1] - 1:
            # Another letter, or one letter less.
            other = letters[letter] != code[asking[row]]
            wrong, who = np.r_[wrong, branches[other], clean], np.r_[who, asking[row][other], asking]
            clean = index.extend(side, clean, code[asking])
        found = wrong[:, 2] > 0
        wrong, who = wrong[found], who[found]
    # Suffixes that start with a delimiter are in the order of the words; the last delimiter comes first.
    pairs = np.unique(np.c_[who, wrong[:, 0] - index.first[DELIMITER] - 1], axis=0)
    return pairs[:, 0], pairs[:, 1]


def near_words(group: pd.DataFrame) -> pd.DataFrame:
    """For each asking word of a group: how many near words the group holds, and the most frequent.

    ``group`` has ``side``, ``half`` (letters), ``word``, ``n``, ``listed`` (the index holds it) and ``asks``.
    """
    side, length = int(group.side.iloc[0]), int(group.letters.iloc[0])
    listed = group[group.listed].sort_values("word")
    found = []
    if len(listed):
        index, names, n = VocabularyIndex(list(listed.word)), listed.word.to_numpy(), listed.n.to_numpy()
        asking = group[group.asks]
        for size, rows in asking.groupby(asking.word.str.len()):
            words, half = rows.word.to_numpy(), size // 2
            assert length == (half if side == LEFT else size - half)
            who, near = _search(index, index.codes(list(words)), rows.listed.to_numpy().astype(int), half, side)
            if side == RIGHT:  # those that share the first half too were found there
                new = np.array([names[b][:half] != words[a][:half] for a, b in zip(who, near)], bool)
                who, near = who[new], near[new]
            order = np.lexsort((near, -n[near], who))
            word, first, count = np.unique(who[order], return_index=True, return_counts=True)
            best = near[order][first]
            found.append(pd.DataFrame({"word": words[word], "n_near": count, "near": names[best], "near_n": n[best]}))
    columns = ["word", "n_near", "near", "near_n"]
    return pd.concat(found) if found else pd.DataFrame(columns=columns)


def vocabulary(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``: runs of letters, A-Z lower-cased, that are long and frequent enough."""
    text = ascii_lower(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    return (docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(1))).alias("word"))
            .filter(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))


def _keyed(words: DataFrame) -> DataFrame:
    """Every word under the halves by which words of its length, or one letter more or less, look for it."""
    size, sides = F.length("word"), []
    for side, letters in ((LEFT, lambda n: F.floor(n / 2)), (RIGHT, lambda n: F.ceil(n / 2))):
        lengths = F.array_distinct(F.array(*[letters(size + change).cast("int") for change in (-1, 0, 1)]))
        half = F.substring("word", F.lit(1), F.col("letters")) if side == LEFT else F.right("word", F.col("letters"))
        sides.append(words.select("word", "n", F.lit(side).alias("side"), F.explode(lengths).alias("letters"))
                     .withColumns({"half": half, "asks": F.col("letters") == letters(size)}))
    return sides[0].unionByName(sides[1])


def group_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5,
                   ratio: int = 5, index_words: int = INDEX_WORDS) -> DataFrame:
    """Return ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root`` for every frequent word.

    A word's form is its most frequent near word (ties: the first by code point), if that is at
    least ``ratio`` times as frequent; else NULL. The root is where the forms lead in the end, or
    the word itself. NULL and empty texts have no words, repeated rows count again, and an empty
    table gives no rows.
    """
    words = settled(vocabulary(docs, text_col, min_letters, min_count))
    keyed = _keyed(words)
    # A half of very many words is cut into blocks. Each holds some of them, and all ask in every block.
    halves = keyed.groupBy("side", "letters", "half").count()
    large = settled(halves.filter(F.col("count") > index_words)
                    .withColumn("blocks", F.ceil(F.col("count") / index_words).cast("int")).drop("count"))
    # One row for each side and length of halves.
    indexes = (halves.groupBy("side", "letters")
               .agg(F.ceil(F.sum("count") / index_words).alias("indexes")))
    home = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int")
    every = F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)
    placed = (keyed.join(broadcast_if_small(large), ["side", "letters", "half"], "left")
              .withColumn("home", home)
              .withColumn("block", F.explode(F.when(F.col("asks"), every).otherwise(F.array("home"))))
              .withColumn("listed", F.col("block") == F.col("home"))
              .join(indexes, ["side", "letters"])
              .withColumn("index", F.pmod(F.xxhash64("half", "block"), "indexes")))
    found = (placed.select("side", "letters", "index", "word", "n", "listed", "asks")
             .groupBy("side", "letters", "index")
             .applyInPandas(near_words, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = settled(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")))
    return (formed.join(_roots(formed.filter("form IS NOT NULL").select("word", "form")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last, twice as far each turn. Each is more frequent, so there are no circles."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = settled(roots.join(further, "root", "left"))
        if longer.filter("further IS NOT NULL").isEmpty():
            return longer.select("word", "root")
        roots = longer.select("word", F.coalesce("further", "root").alias("root"))
