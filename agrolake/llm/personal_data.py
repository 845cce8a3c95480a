"""Personal data in texts: e-mail and IP addresses, card numbers and phone numbers.

Rules find values in their full form. People also write the same value in other ways: a phone
number without its plus sign, an address with " at ". Such loose values look like any other
number, and only the rest of the document tells what they are. A skip-chain conditional random
field decides on them: it links neighbouring values, and distant ones that repeat or resemble
each other, and loopy message passing carries labels along the links.
"""

from __future__ import annotations

import re
from collections import namedtuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")  # labels 1 to 4; 0 is none of them

AT_SIGN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOOSE_AT = re.compile(r"(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}(?![A-Za-z0-9-])")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOTTED = re.compile(r"[0-9][0-9.]+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE_NUMBER = re.compile(r"(?<![A-Za-z0-9])[0-9]+(?:[ .()/-]{1,2}[0-9]+)*(?![A-Za-z0-9])")
NOT_DIGITS = re.compile(r"[^0-9]+")

# What a value looks like: one of the four full forms, a loose address, or a number of so many digits.
FORMS = (*KINDS, "loose address", "7-8", "9-11", "12", "13-19")
LINKS = ("neighbours", "repeated", "similar")
NEAR = 40  # characters between neighbours
ROUNDS = 100

Item = namedtuple("Item", "start end form key tail label")
Weights = namedtuple("Weights", "form link")


def _addresses(text: str, sign: re.Pattern) -> list[tuple[int, int]]:
    found, last = [], 0
    for m in sign.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append((start, last))
    return found


def _luhn(digits: str) -> bool:
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[-1::-2]))) % 10 == 0


def rule_spans(text: str) -> list[list[tuple[int, int]]]:
    """(start, end) of all values in full form, for each kind."""
    def spans(pattern, valid):
        return [m.span() for m in pattern.finditer(text) if valid(m.group())]

    def card(value):
        digits = NOT_DIGITS.sub("", value)
        return 13 <= len(digits) <= 19 and _luhn(digits)

    def is_ip(value):
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in value.split("."))

    dotted = [m.span() for m in DOTTED.finditer(text) if m.group().count(".") > 2]
    return [_addresses(text, AT_SIGN) if "@" in text else [],
            [m.span() for span in dotted for m in IP.finditer(text, *span) if is_ip(m.group())],
            spans(CARD, card),
            spans(PHONE, lambda v: 9 <= len(NOT_DIGITS.sub("", v)) <= 15) if "+" in text else []]


def _number_form(digits: str) -> int:
    return 5 + int(np.searchsorted([8, 11, 12], len(digits)))


def _item(text: str, start: int, end: int, kind: int, address: bool) -> Item:
    value = text[start:end]
    if address:
        key = re.sub(r" ?[\[(]at[\])] ?| at ", "@", value).lower()
        return Item(start, end, kind - 1 if kind else 4, key, key.split("@")[0], kind)
    digits = NOT_DIGITS.sub("", value)
    return Item(start, end, kind - 1 if kind else _number_form(digits), digits, digits[-8:], kind)


def items_of(text: str, ruled: list[list[tuple[int, int]]]) -> list[Item]:
    """All values of a text in order: those in full form, and loose ones between them.

    Loose addresses count only beside full ones, since " at " is common.
    """
    items = [_item(text, *span, kind, kind == 1) for kind, spans in enumerate(ruled, 1) for span in spans]
    taken = sorted((i.start, i.end) for i in items)
    at = 0
    for start, end in [*taken, (len(text), len(text))]:
        if start > at:
            loose = [m.span() for m in LOOSE_NUMBER.finditer(text, at, start)]
            items += [_item(text, *s, 0, False) for s in loose
                      if s[1] - s[0] >= 7 and 7 <= len(NOT_DIGITS.sub("", text[s[0]:s[1]])) <= 19]
        at = max(at, end)
    edges = np.array(taken).reshape(-1, 2)
    for start, end in _addresses(text, LOOSE_AT) if ruled[0] else []:
        before = np.searchsorted(edges[:, 0], end) - 1  # the last full form that starts before the end
        if before < 0 or edges[before, 1] <= start:
            items.append(_item(text, start, end, 0, True))
    return sorted(items)


def links_of(items: list[Item]) -> list[tuple[int, int, int]]:
    """(item, later item, type). Each item is linked to the last one before it of each sort only."""
    links, keys, tails = [], {}, {}
    for n, item in enumerate(items):
        if n and item.start - items[n - 1].end <= NEAR:
            links.append((n - 1, n, 0))
        if item.key in keys:
            links.append((keys[item.key], n, 1))
        elif item.tail in tails:
            links.append((tails[item.tail], n, 2))
        keys[item.key] = tails[item.tail] = n
    return links


def _normal(logs: np.ndarray, axes) -> np.ndarray:
    logs = logs - logs.max(axis=axes, keepdims=True)
    return logs - np.log(np.exp(logs).sum(axis=axes, keepdims=True))


def beliefs(own: np.ndarray, links: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label chances of each item and of each link's two ends, by loopy sum-product messages.

    ``own`` and ``pair`` hold the log potentials of items and of links.
    """
    a, b = links[:, 0], links[:, 1]
    ahead, back = np.zeros((2, len(links), own.shape[1]))  # messages to the later and to the earlier end
    for _ in range(ROUNDS):
        total = own.copy()
        np.add.at(total, b, ahead)
        np.add.at(total, a, back)
        from_a, from_b = total[a] - back, total[b] - ahead
        joint = pair + from_a[:, :, None] + from_b[:, None, :]
        new_ahead = _normal(np.logaddexp.reduce(pair + from_a[:, :, None], axis=1), 1)
        new_back = _normal(np.logaddexp.reduce(pair + from_b[:, None, :], axis=2), 1)
        change = max(np.abs(new_ahead - ahead).max(initial=0), np.abs(new_back - back).max(initial=0))
        ahead, back = (ahead + new_ahead) / 2, (back + new_back) / 2
        if change < 1e-3:
            break
    return np.exp(_normal(total, 1)), np.exp(_normal(joint, (1, 2)))


def prior() -> Weights:
    """Weights before training: full forms are what they look like, loose values are mostly nothing."""
    form = np.zeros((len(FORMS), 5))
    form[range(4), range(1, 5)] = 5
    form[4:, 0] = 2
    form[4, 2:] = form[5:, 1] = -5
    link = np.zeros((len(LINKS), 5, 5))
    link[1:, range(1, 5), range(1, 5)] = 2
    return Weights(form, link)


def train(texts: list[str], steps: int = 60, seed: int = 5) -> Weights:
    """Fit the field to texts, by gradient steps on its likelihood under loopy message passing.

    Each value in full form gets two loose twins of the same kind, one only similar to it, and three made-up
    loose values of the same form that are no personal data. Only their links differ, so the links learn to
    tell them apart.
    """
    rng, items, links = np.random.default_rng(seed), [], []
    for text in texts:
        own = []
        for n, item in enumerate(i for i in items_of(text, rule_spans(text)) if i.label):
            form = 4 if item.label == 1 else _number_form(item.key)
            far = len(text) + 6000 * n
            own += [item, item._replace(start=far + 1000, end=far + 1010, form=form),
                    item._replace(start=far + 2000, end=far + 2010, form=form, key=f"like {item.key}")]
            own += [Item(far + place, far + place + 10, form, str(rng.random()), str(rng.random()), 0)
                    for place in (3000, 4000, 5000)]
        own.sort()
        links += [(a + len(items), b + len(items), sort) for a, b, sort in links_of(own)]
        items += own
    start = prior()
    if not items:
        return start
    links = np.array(links, int).reshape(-1, 3)
    forms, labels = np.array([i.form for i in items]), np.array([i.label for i in items])
    weights = Weights(start.form.copy(), start.link.copy())
    for _ in range(steps):
        single, double = beliefs(weights.form[forms], links, weights.link[links[:, 2]])
        double = -double
        double[np.arange(len(links)), labels[links[:, 0]], labels[links[:, 1]]] += 1
        for weight, first, where, gap in ((weights.form, start.form, forms, np.eye(5)[labels] - single),
                                          (weights.link, start.link, links[:, 2], double)):
            step = np.zeros_like(weight)
            np.add.at(step, where, gap)
            count = np.bincount(where, minlength=len(weight)).reshape(-1, *[1] * (weight.ndim - 1))
            weight += 2 * (step - 0.5 * (weight - first)) / (count + 10)
    return weights


def find(text: str, weights: Weights) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, full form) of all personal data, by kind and then by start."""
    ruled = rule_spans(text)
    found = [(kind, *span, True) for kind, spans in enumerate(ruled, 1) for span in spans]
    items = items_of(text, ruled) if found else []  # loose values alone tell nothing
    if any(not i.label for i in items):
        own = weights.form[[i.form for i in items]]
        labels = np.array([i.label for i in items])
        own[labels > 0] = np.eye(5)[labels[labels > 0]] * 50  # these are certain
        links = np.array(links_of(items), int).reshape(-1, 3)
        best = beliefs(own, links, weights.link[links[:, 2]])[0].argmax(axis=1)
        found += [(int(k), i.start, i.end, False) for k, i in zip(best, items) if k and not i.label]
    return [(KINDS[kind - 1], *rest) for kind, *rest in sorted(found)]


def fit(docs: DataFrame, text_col: str = "text", train_rows: int = 500, train_chars: int = 20_000) -> Weights:
    """Train on at most ``train_rows`` texts of up to ``train_chars`` characters that seem to hold such data."""
    text = F.col(f"`{text_col}`")
    likely = (docs.select(text.alias("text"), F.xxhash64(text).alias("h"))
              .filter((F.length("text") <= train_chars) & F.col("text").rlike(r"@|\+[0-9]")))
    # Hashes choose the sample first, so that no other text leaves the executors.
    last = likely.select("h").distinct().orderBy("h").limit(train_rows).agg(F.max("h")).first()[0]
    sample = likely.filter(F.col("h") <= F.lit(last)).groupBy("h").agg(F.min("text").alias("text"))
    return train([r.text for r in sample.orderBy("h").collect()])


def spans(text: Column, weights: Weights) -> Column:
    """Personal data of each text: an array of ``kind``, ``start``, ``end``, ``full_form``.

    Places count code points, and ``end`` is exclusive. NULL and empty text have none. Texts
    are read whole, whatever their length. Values in full form are always reported; loose ones
    only if the field finds them likelier to be personal data than not.
    """
    @F.pandas_udf("array<struct<kind: string, start: long, end: long, full_form: boolean>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "full_form"), s)) for s in find(t or "", weights)]
                          for t in texts])

    return search(F.coalesce(text, F.lit("")))
