"""Quality classifier learnt from overlapping heuristic labellers, without hand labels.

Each labeller looks at one trait of a text and calls it low, good, or nothing. How the
votes coincide over all documents tells how far each labeller can be trusted
(expectation-maximisation). The resulting posteriors train a linear scorer on hashed word
shapes, and the scorer judges every document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LOW, GOOD, NO_VOTE = 0, 1, 2
WIDTH = 1024

# Share above which a trait speaks for low quality, and below which it speaks for good.
LABELLERS = {
    "signs_in_text": (0.15, 0.08),      # characters other than letters, digits and white space
    "sign_tails": (0.30, 0.05),         # words that end in two signs or more
    "capitals": (0.50, 0.20),           # capital letters among letters
    "bare_signs": (0.20, 0.05),         # words without letters and digits
    "stutter": (0.20, 0.05),            # words equal to the one before
    "few_different_words": (0.75, 0.50),  # repeats among words, for texts of normal length
}
SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57
              else b if b in b" \t\n\x0b\x0c\r" else 33 for b in range(256))


def shapes(text: str) -> tuple[Counter, int]:
    """Count word shapes (A, a, 0 and ! for the kinds of signs) and words equal to the last."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    return Counter(raw.translate(SHAPE).split()), sum(map(eq, words, words[1:]))


def traits(text: str) -> list[float]:
    """The traits that LABELLERS vote on, in their order."""
    counts, stutter = shapes(text)
    words = counts.total()
    letters = capitals = signs = total = tails = bare = 0
    for shape, n in counts.items():
        upper, marks = shape.count(b"A"), shape.count(b"!")
        capitals, signs, total = capitals + upper * n, signs + marks * n, total + len(shape) * n
        letters += (upper + shape.count(b"a")) * n
        tails += n * shape.endswith(b"!!")
        bare += n * (marks == len(shape))
    repeats = 1 - len(set(text.split())) / words ** 0.9 if words else 0.0
    return [signs / max(1, total), tails / max(1, words), capitals / max(1, letters),
            bare / max(1, words), stutter / max(1, words), repeats]


def votes(text: str | None) -> int:
    """All labellers' votes as the digits of one base-3 number; no words, no votes."""
    if not text or not text.strip():
        return 3 ** len(LABELLERS) - 1
    code = 0
    for value, (low, good) in zip(traits(text), LABELLERS.values()):
        code = code * 3 + (LOW if value > low else GOOD if value < good else NO_VOTE)
    return code


def features(text: str | None) -> np.ndarray:
    """Hashed shares of word shapes and stutter, square-rooted, with a constant first."""
    counts, stutter = shapes(text or "")
    x = np.zeros(WIDTH, np.float32)
    for shape, n in counts.items():
        x[1 + zlib.crc32(shape[:3] + shape[-3:]) % (WIDTH - 2)] += n
    x[-1] = stutter
    x = np.sqrt(x / max(1, counts.total()))
    x[0] = 1
    return x


def label_model(patterns: dict[int, int], rounds: int = 100) -> tuple[dict[int, float], np.ndarray]:
    """Return each vote pattern's posterior of low quality, and vote shares [labeller, class, vote].

    Texts that no labeller calls low are good; the others' class is estimated.
    """
    codes = np.array(list(patterns), np.int64)
    weight = np.array([patterns[c] for c in codes.tolist()], float)
    digits = codes[:, None] // 3 ** np.arange(len(LABELLERS))[::-1] % 3
    open_ = (digits == LOW).any(axis=1)
    low = np.where(open_, 0.9, 0.0)
    for _ in range(rounds):
        sides = np.stack([low, 1 - low]) * weight
        prior = (sides.sum(axis=1) + 1) / (weight.sum() + 2)
        share = np.stack([[(np.bincount(d, s, 3) + 0.5) / (s.sum() + 1.5) for s in sides] for d in digits.T])
        odds = np.log(prior[0] / prior[1]) + sum(
            np.log(share[j, 0, digits[:, j]] / share[j, 1, digits[:, j]]) for j in range(len(LABELLERS)))
        low = np.where(open_, 1 / (1 + np.exp(-np.clip(odds, -50, 50))), 0.0)
    return dict(zip(codes.tolist(), low.tolist())), share


def fit(x: np.ndarray, low: np.ndarray, rounds: int = 25, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; returns the weights."""
    w = np.zeros(x.shape[1])
    x = x.astype(float)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (low - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w


def train(docs: DataFrame, text_col: str = "text", sample_rows: int = 8_000) -> np.ndarray:
    """Learn the scorer's weights. Votes are counted over all documents.

    The scorer itself fits on at most ``sample_rows`` documents, spread evenly by hash.
    """
    @F.pandas_udf("int")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t) for t in texts], dtype="int32")

    def sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([votes(t) for t in texts], pa.int32()),
                 pa.array([features(t).tobytes() for t in texts], pa.binary())], ["votes", "x"])

    text = F.col(f"`{text_col}`")
    counted = {r["votes"]: r["count"] for r in docs.groupBy(vote(text).alias("votes")).count().collect()}
    total = sum(counted.values())
    if not total:
        return np.zeros(WIDTH)
    posterior, _ = label_model(counted)
    chosen = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), F.lit(1 << 30)) \
        < int(min(1.0, sample_rows / total) * (1 << 30))
    rows = docs.filter(chosen).select(text).mapInArrow(sample_features, "votes int, x binary") \
        .limit(sample_rows).collect()
    if not rows:
        return np.zeros(WIDTH)
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in rows])
    return fit(x, np.array([posterior.get(r["votes"], 0.0) for r in rows]))


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text"):
    """Column with each text's probability of low quality. Texts without words get 0."""
    @F.pandas_udf("double")
    def low(texts: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + np.exp(-np.clip(float(features(t) @ weights), -30, 30)))
                          if t and t.strip() else 0.0 for t in texts], dtype="float64")
    return low(docs[f"`{text_col}`"])


def drop_low_quality(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Return the rows of ``docs`` whose probability of low quality is under ``threshold``.

    Columns stay unchanged. NULL and blank texts give no evidence and stay, as do repeated
    rows. An empty table gives no rows.
    """
    return docs.filter(score(docs, train(docs, text_col), text_col) < threshold)
