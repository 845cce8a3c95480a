"""Score texts with subword counts by kind of text, mixed by a small causal self-attention layer.

Texts come in a few kinds, such as languages, which show in the words they hold together.
Counts over all training documents tell, for each kind, how often a subword follows another.
Self-attention over the subwords so far tells which kind of text this is, and the kinds'
chances of the next subword are mixed accordingly. A text's probability is the product over
its subwords and one end sign, and over what the ids leave out: gaps between signs and case.

Texts are cut into overlapping windows. Each subword is scored once, in the window that
holds the most subwords before it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.llm import layout
from agrolake.llm.common import settled, stored
from agrolake.llm.subwords import SubwordIds, tokenizer_json

VOCABULARY = 49_409  # the tokenizer's ids, and one end sign
END = VOCABULARY - 1
# States after a closed run of letters and after other signs; END is that of a text's start.
AFTER_LETTERS, AFTER_SIGNS = END - 1, END - 2
KINDS, BUCKETS = 8, 256
KIND_COUNTS = [f"n{k}" for k in range(KINDS)]
WINDOW, STRIDE = 64, 40
FREQUENT, FREQUENT_PAIRS = 200_000, 1_000_000
TEXTS_AT_ONCE = 2000
TEXT_END = b""  # stands among the words for the end of a text


class Attention:
    """One layer of causal self-attention that weighs the kinds of text at every place.

    ``table`` says how much each subword speaks for each kind. Every window starts with a
    sign that says nothing, so few subwords give a cautious answer.
    """

    SHAPES = {"query": (KINDS, KINDS), "value": (KINDS, KINDS), "back": (WINDOW,), "first": (1,), "kinds": (KINDS,)}

    def __init__(self, flat: np.ndarray, table: np.ndarray):
        at = 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, flat[at:at + size].reshape(shape))
            at += size
        self.flat, self.table, self.most = flat, table, np.abs(table).max()
        self.rooms = [np.empty(0, np.float32)] * 2
        steps = np.arange(WINDOW)
        self.distance = np.maximum(steps - steps[:, None], 0)  # from a place before, by row
        self.hidden = np.where(steps[:, None] <= steps, 0, -1e9).astype(np.float32)

    def _room(self, number: int, windows: int, places: int) -> np.ndarray:
        """Memory for the large arrays, used again each time: asking for it anew takes longer than to fill it."""
        size = windows * WINDOW * places
        if len(self.rooms[number]) < size:
            self.rooms[number] = np.empty(size, np.float32)
        return self.rooms[number][:size].reshape(windows, WINDOW, places)

    @classmethod
    def fresh(cls) -> np.ndarray:
        """Weights that add up the evidence of all subwords in the window alike."""
        parts = {name: np.zeros(shape) for name, shape in cls.SHAPES.items()}
        parts["value"] += np.eye(KINDS)
        parts["first"] += np.log(WINDOW)
        return np.concatenate([p.ravel() for p in parts.values()]).astype(np.float32)

    def forward(self, inputs: np.ndarray, chances: np.ndarray, rows: slice = slice(None)):
        """Run the layer for the places ``rows`` of every window; all places before them are seen.

        Those places come last in every array, which keeps long runs of numbers together.
        Products stay small, one for each window, so that no task starts threads for them.
        """
        x = self.table.take(inputs, axis=0)
        bias = self.back[self.distance[:, rows]] + self.hidden[:, rows]
        bias[0] += self.first
        asks = _turned(x[:, rows] @ self.query)
        a = np.matmul(x, asks, out=self._room(0, len(x), asks.shape[2]))
        a += bias
        if self.most * np.abs(asks).max(initial=0) * KINDS + bias.max() > 60:
            np.minimum(a, 60, out=a)
        np.exp(a, out=a)
        # The ones beside the values add up the weights, so only the small results are divided.
        v = np.ones((len(x), KINDS + 1, WINDOW), np.float32)
        v[:, :KINDS] = (x @ (self.value * np.float32(WINDOW))).transpose(0, 2, 1)
        mean = v @ a
        total = mean[:, KINDS:]
        mean = mean[:, :KINDS] / total
        z = mean + self.kinds[:, None]
        z -= z.max(axis=1, keepdims=True)
        # Smaller shares change nothing, but numbers near the smallest that exist are very slow to work with.
        np.exp(np.maximum(z, -40, out=z), out=z)
        z /= z.sum(axis=1, keepdims=True)
        mixed = z * chances[:, rows].transpose(0, 2, 1)
        return x, a, v, total, mean, z, mixed, mixed.sum(axis=1)

    def log_chance(self, inputs: np.ndarray, chances: np.ndarray, once: np.ndarray | None = None) -> np.ndarray:
        """Log chance of every place, or 0 where ``once`` is."""
        if once is None:
            return np.log(self.forward(inputs, chances)[-1])
        out = np.zeros(inputs.shape, np.float32)
        for chosen, rows in _asked(once):
            out[chosen, rows] = np.log(self.forward(inputs[chosen], chances[chosen], rows)[-1])
        out *= once
        return out

    def gradient(self, inputs: np.ndarray, chances: np.ndarray, once: np.ndarray) -> np.ndarray:
        """Gradient of the mean loss over the places where ``once`` is 1."""
        share = once / max(1, once.sum())
        return sum(self._gradient(inputs[chosen], chances[chosen], share[chosen], rows) for chosen, rows in _asked(once))

    def _gradient(self, inputs: np.ndarray, chances: np.ndarray, share: np.ndarray, rows: slice) -> np.ndarray:
        x, a, v, total, mean, z, mixed, p = self.forward(inputs, chances, rows)
        dz = (z - mixed / p[:, None]) * share[:, None, rows]
        dv = np.concatenate([dz, -(dz * mean).sum(axis=1, keepdims=True)], axis=1) / total
        ds = np.matmul(_turned(v), dv, out=self._room(1, *dv.shape[::2]))
        ds *= a
        asked = (_turned(x) @ ds) @ x[:, rows]
        values = _turned(x) @ (a @ _turned(dv[:, :KINDS])) * np.float32(WINDOW)
        by_place = ds.sum(axis=0)
        parts = [asked.sum(axis=0).T, values.sum(axis=0), np.bincount(self.distance[:, rows].ravel(), by_place.ravel(), WINDOW),
                 by_place[0].sum(), dz.sum(axis=(0, 2))]
        return np.concatenate([np.ravel(m) for m in parts]).astype(np.float32)


def _turned(m: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(m.transpose(0, 2, 1))


def _asked(once: np.ndarray):
    """Yield (windows, places) that hold every place where ``once`` is 1.

    Only a text's first window is asked about its early places; in the others they are context.
    """
    early = WINDOW - STRIDE
    yield slice(None), slice(early, None)
    first = np.flatnonzero(once[:, :early].any(axis=1))
    if first.size:
        yield first, slice(0, early)


def _smoothed(seen: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """Chances by kind from counts [id, kind], drawn towards all kinds' and then ``wide``.

    The more different ids were seen, the more weight goes to those not seen.
    """
    together = seen.sum(axis=1)
    new = max(1, np.count_nonzero(together))
    shared = (together + new * wide) / (together.sum() + new)
    new = np.maximum(1, np.count_nonzero(seen, axis=0))
    return (seen + new * shared[:, None]) / (seen.sum(axis=0) + new)


def _sums(ids: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """Per id: its number of pairs, its amounts by kind, and its pairs by kind."""
    columns = [np.ones(len(ids)), *amounts.T, *(amounts.T > 0)]
    return np.stack([np.bincount(ids, c, VOCABULARY) for c in columns], axis=1)


def _found(pairs: np.ndarray, amounts: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Amounts [key, kind] of the sorted ``pairs``; 0 for keys that are not among them."""
    if not len(pairs):
        return np.zeros((len(key), KINDS), np.float32)
    at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
    return amounts[at] * (pairs[at] == key)[:, None]


class Counts:
    """Which subword follows which state in the training words, for each kind of text.

    The state is the last subword if it leaves its run of letters open. In ``pairs``, END
    after a state stands for a word's end, where the first subword of any word may follow.
    ``pairs`` may lack rare ones inside words. Then ``sums`` has the ``_sums`` of all pairs
    by next subword and by state, and texts bring the counts of their own rare pairs.
    """

    def __init__(self, pairs: np.ndarray, amounts: np.ndarray, state: np.ndarray,
                 sums: tuple[np.ndarray, np.ndarray] | None = None):
        self.state = state
        before, after = pairs // VOCABULARY, pairs % VOCABULARY

        by_next, by_state = sums or (_sums(after, amounts), _sums(before, amounts))

        def following(s: int) -> np.ndarray:
            chosen = before == s
            return _sums(after[chosen], amounts[chosen])[:, 1:KINDS + 1]

        seen = by_next[:, 1:KINDS + 1]
        new = max(1, np.count_nonzero(seen.sum(axis=1)))
        wide = (seen.sum(axis=1) + new / VOCABULARY) / (seen.sum() + new)
        starts = _smoothed(following(END), wide)
        first = []
        for s in (AFTER_SIGNS, AFTER_LETTERS):
            follow = _smoothed(following(s), wide)
            ends = follow[END].copy()
            follow[END] = 0
            first.append(follow + ends * starts)
        self.first = np.concatenate([*first, starts]).astype(np.float32, order="C")
        self.wide = wide.astype(np.float32)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        # Per state and kind: all that follows, and how many different ids do.
        self.totals = by_state[:, 1:KINDS + 1].astype(np.float32)
        self.different = np.maximum(1, by_state[:, KINDS + 1:]).astype(np.float32)
        self.followers = np.maximum(1, by_state[:, 0]).astype(np.float32)
        inner = self.pairs < AFTER_SIGNS * VOCABULARY
        self.pairs = self.pairs[inner]
        # Row by row in memory: ``take`` would first copy a table that is not.
        self.known = np.ascontiguousarray(self._inner(self.pairs, amounts[order][inner].astype(np.float32)))
        share = (seen.sum(axis=0) + 1) / (seen.sum() + KINDS)
        speaks = np.log((seen + share) / (seen.sum(axis=1, keepdims=True) + 1) / share)
        speaks[END] = 0  # as an input, END is the sign before a window
        self.speaks = np.clip(speaks, -4, 4).astype(np.float32, order="C")

    def _places(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``pairs`` has the keys, and which of them it has."""
        if not len(self.pairs):
            return np.zeros(len(key), np.int64), np.zeros(len(key), bool)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return at, self.pairs[at] == key

    def rare_pairs(self, ids: np.ndarray) -> np.ndarray:
        """The different pairs inside a text's words that ``pairs`` lacks."""
        before = self.state[np.r_[END, ids[:-1]]]
        key = np.unique((before * VOCABULARY + ids)[before < AFTER_SIGNS])
        return key[~self._places(key)[1]]

    def _inner(self, key: np.ndarray, here: np.ndarray) -> np.ndarray:
        """Chances [pair, kind] of pairs inside words that occur ``here`` times."""
        states, ids = key // VOCABULARY, key % VOCABULARY
        totals, new, different = self.totals[states], self.followers[states], self.different[states]
        shared = (here.sum(axis=1) + new * self.wide[ids]) / (totals.sum(axis=1) + new)
        return (here + different * shared[:, None]) / (totals + different)

    def chances(self, before: np.ndarray, ids: np.ndarray,
                rare: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """Chances [place, kind] of ``ids`` after the states ``before``.

        ``rare`` has the sorted pairs and amounts that ``pairs`` lacks.
        """
        out = self.first.take(np.maximum(before - AFTER_SIGNS, 0) * VOCABULARY + ids, axis=0)
        inner = np.flatnonzero(before < AFTER_SIGNS)
        if inner.size:
            key = before[inner] * VOCABULARY + ids[inner]
            at, found = self._places(key)
            if found.all():
                out[inner] = self.known.take(at, axis=0)
            else:
                out[inner[found]] = self.known.take(at[found], axis=0)
                key = key[~found]
                out[inner[~found]] = self._inner(key, _found(*(rare or (key[:0], None)), key))
        return out

    def windows(self, texts: list[np.ndarray], at_once: int = 32,
                rare: tuple[np.ndarray, np.ndarray] | None = None):
        """Cut texts into windows; yields (text number, inputs, chances, once) for some at a time.

        ``once`` is 1 in one window for every subword. Every text ends with END.
        """
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        ids = np.concatenate(texts)
        inputs = np.r_[END, ids[:-1]]  # after a text's END, the next text starts
        chances = self.chances(self.state[inputs], ids, rare)
        n = np.maximum(0, -((WINDOW - sizes) // STRIDE)) + 1
        text = np.repeat(np.arange(len(texts)), n)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        starts = (ends - sizes)[text] + turn * STRIDE
        steps = np.arange(WINDOW)
        for i in range(0, len(text), at_once):
            part = slice(i, i + at_once)
            at = starts[part, None] + steps
            once = (at < ends[text[part], None]) & ((steps >= WINDOW - STRIDE) | (turn[part, None] == 0))
            at = np.minimum(at, len(ids) - 1)
            seen = inputs.take(at)
            seen[:, 0] = END
            yield text[part], seen, chances.take(at, axis=0), once.astype(np.float32)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Split texts into lower-case words, with TEXT_END after each text.

    Returns the text number and the word number of every place, and the different words.
    """
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    parts = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(ended)))
    words = parts.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy())
    return text, words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.binary()).to_pylist()


def _buckets(text: np.ndarray, word: np.ndarray, words: list[bytes], n: int) -> np.ndarray:
    """Hashed word counts of ``n`` texts; their root keeps lines that repeat from looking like a kind of text."""
    bucket = np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS
    return np.sqrt(np.bincount(text * BUCKETS + bucket[word], minlength=n * BUCKETS).reshape(n, BUCKETS))


def kinds_of_text(docs: DataFrame, text: Column, rounds: int = 200) -> np.ndarray:
    """Find kinds of text from how often hashed words meet in a text, over all ``docs``.

    Returns log chances [kind, bucket]. Each kind draws both words of a pair on its own;
    expectation-maximisation fits the kinds to the pairs.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BUCKETS, BUCKETS))
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.column(0).slice(i, TEXTS_AT_ONCE)
                seen = _buckets(*_words(texts), len(texts))
                part = seen / seen.sum(axis=1, keepdims=True)
                together += part.T @ seen - np.diag((part * seen).sum(axis=0))
        at = np.flatnonzero(together)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(together.ravel()[at])], ["i", "n"])

    together = np.full(BUCKETS ** 2, 1e-3)
    for r in docs.select(text).mapInArrow(meet, "i long, n double").groupBy("i").agg(F.sum("n").alias("n")).collect():
        together[r["i"]] += max(0.0, r["n"])
    together = together.reshape(BUCKETS, BUCKETS) / together.sum()
    words = together.sum(axis=0) * np.random.default_rng(3).uniform(0.5, 1.5, (KINDS, BUCKETS))
    words, share = words / words.sum(axis=1, keepdims=True), np.full((KINDS, 1), 1 / KINDS)
    for _ in range(rounds):
        words = words * share * (words @ (together / ((words * share).T @ words))) + 1e-9
        share = words.sum(axis=1, keepdims=True)
        words, share = words / share, share / share.sum()
    return np.log(words)


def word_counts(docs: DataFrame, text: Column, kinds: np.ndarray) -> DataFrame:
    """Count the words of all ``docs`` by kind of text; each task adds up its own before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.column(0).slice(i, TEXTS_AT_ONCE)
                text, word, words = _words(texts)
                kind = np.argmax(_buckets(text, word, words, len(texts)) @ kinds.T, axis=1)
                seen = np.bincount(kind[text] * len(words) + word, minlength=KINDS * len(words)).reshape(KINDS, -1)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *map(pa.array, seen)], ["word", *KIND_COUNTS])
    fields = ", ".join(f"{n} long" for n in KIND_COUNTS)
    return (docs.select(text).mapInArrow(count, f"word binary, {fields}").groupBy("word")
            .agg(*[F.sum(n).alias(n) for n in KIND_COUNTS]).withColumn("c", sum(map(F.col, KIND_COUNTS), F.lit(0))))


def _least_frequent(rows: DataFrame, n: str, total: int, most: int) -> int:
    """Smallest count ``n`` that at most ``most`` of the rows reach, whose counts add up to ``total``."""
    enough = total // most + 1  # fewer than ``most`` rows can have as much
    found = rows.groupBy(F.least(n, F.lit(enough)).alias("n")).agg(F.count(F.lit(1)).alias("rows")).collect()
    least, reached = enough, 0
    for r in sorted(found, reverse=True):
        reached += r["rows"]
        if reached > most:
            break
        least = r["n"]
    return least


def subword_counts(words: DataFrame, tokenizer: str) -> tuple[Counts, DataFrame]:
    """Count which subwords follow which, over all training words.

    Returns the counts with all sums and the frequent pairs, and a table of the rare pairs.
    """
    state = np.arange(VOCABULARY)
    for sign, i in json.loads(tokenizer)["model"]["vocab"].items():
        if sign.endswith("</w>"):
            state[i] = AFTER_LETTERS if sign[0].isalpha() else AFTER_SIGNS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            parts = [encoder.text(w.decode("utf-8", "replace")) for w in batch.column(0).to_pylist()]
            ids = np.frombuffer(b"".join(p + END.to_bytes(4, "little") for p in parts), "<u4").astype(np.int64)
            key, place = np.unique(state[np.r_[END, ids[:-1]]] * VOCABULARY + ids, return_inverse=True)
            times = [len(p) // 4 + 1 for p in parts]
            amounts = [np.bincount(place, np.repeat(c.to_numpy(), times), len(key)).astype(np.int64)
                       for c in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, *amounts)], ["pair", *KIND_COUNTS])

    fields = ", ".join(f"{n} long" for n in ("pair", *KIND_COUNTS))
    pairs = settled(words.select("word", *KIND_COUNTS).mapInArrow(count, fields)
                    .groupBy("pair").agg(*[F.sum(n).alias(n) for n in KIND_COUNTS])
                    .withColumn("n", sum(map(F.col, KIND_COUNTS), F.lit(0))))

    def sums(place: str) -> np.ndarray:
        rows = pairs.groupBy(F.expr(place).alias("i")).agg(
            F.count(F.lit(1)).alias("pairs"), *[F.sum(n).alias(n) for n in KIND_COUNTS],
            *[F.count_if(F.col(n) > 0).alias(f"{n}_pairs") for n in KIND_COUNTS]).toPandas()
        out = np.zeros((VOCABULARY, 1 + 2 * KINDS))
        out[rows["i"].to_numpy(np.int64)] = rows.drop(columns="i").to_numpy(float)
        return out

    by_next, by_state = sums(f"pair % {VOCABULARY}"), sums(f"pair div {VOCABULARY}")
    # The pairs that start or end a word are at most three for each subword.
    often = _least_frequent(pairs, "n", int(by_next[:, 1:KINDS + 1].sum()), FREQUENT_PAIRS)
    frequent = (F.col("n") >= often) | (F.col("pair") >= AFTER_SIGNS * VOCABULARY)
    kept = pairs.filter(frequent).toPandas()
    counts = Counts(kept["pair"].to_numpy(np.int64), kept[KIND_COUNTS].to_numpy(np.float64), state, (by_next, by_state))
    return counts, pairs.filter(~frequent).drop("n")


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> SubwordIds:
    """One encoder for all tasks of a worker, which knows the words of earlier ones."""
    return SubwordIds(tokenizer)


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut an array into binary values of so many items each."""
    ends = np.r_[0, np.cumsum(sizes) * data.itemsize].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _subwords(encoder: SubwordIds, text: np.ndarray, word: np.ndarray, words: list[bytes], n: int) -> pa.Array:
    """Subwords of ``n`` texts as little-endian 16-bit numbers; each different word is encoded once."""
    parts = [encoder.text(w.decode("utf-8", "replace")) if w else END.to_bytes(4, "little") for w in words]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    every = _binary(np.frombuffer(b"".join(parts), "<u4").astype("<u2"), sizes).take(pa.array(word))
    return _binary(np.frombuffer(every.buffers()[2], "<u2", sizes[word].sum()),
                   np.bincount(text, sizes[word], n).astype(np.int64))


def _encoded(batch: pa.RecordBatch, at_once: int = 64):
    """Yield some rows at a time with their subwords and the counts of their rare pairs."""
    for begin in range(0, len(batch), at_once):
        rows = batch.slice(begin, at_once)
        found = rows["known"].flatten()
        pairs, first = np.unique(found.field("pair").to_numpy(), return_index=True)
        amounts = np.stack([found.field(n).to_numpy()[first] for n in KIND_COUNTS], axis=1).astype(np.float32)
        yield rows, [np.frombuffer(x, "<u2").astype(np.int64) for x in rows["ids"].to_pylist()], (pairs, amounts)


def train(texts: DataFrame, counted: Broadcast, rounds: int = 3, rate: float = 0.01) -> np.ndarray:
    """Fit the attention weights on all windows of every encoded training text.

    Each round gives every task the same weights and another part of the texts. Spark
    averages what the tasks learn, so the driver gets one set of weights per round.
    """
    weights = Attention.fresh()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counted.value
        model = Attention(weights.copy(), known.speaks)
        first = second = np.zeros_like(weights)
        step = 0
        for _, ids, rare in (part for batch in batches for part in _encoded(batch)):
            for _, inputs, chances, once in known.windows(ids, 32, rare):
                g = model.gradient(inputs, chances, once)
                step += 1
                first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
                model.flat -= np.float32(rate) * (first / (1 - 0.9 ** step)) / (
                    np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(model.flat.astype(float) * step),
                                          pa.array(np.full(len(weights), step))], ["i", "w", "steps"])

    for turn in range(rounds):
        rows = (texts.filter(F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(rounds)) == turn)
                .select("ids", "known").mapInArrow(learn, "i long, w double, steps long")
                .groupBy("i").agg(F.sum("w").alias("w"), F.sum("steps").alias("steps")).filter("steps > 0").collect())
        if rows:
            weights = np.empty_like(weights)
            for r in rows:
                weights[r["i"]] = r["w"] / r["steps"]
    return weights


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text",
                tokenizer_file: str | None = None) -> DataFrame:
    """Return ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per row.

    ``score`` is the model's log10 probability of the text with A-Z lower-cased, whatever white
    space separates its words.
    ``base_score`` is that of add-one word counts. Tokens are the words and one end. The
    model learns from the rows where ``is_training`` holds. NULL text counts as empty,
    repeated rows are scored alike, and an empty table gives no rows.
    """
    tokenizer, text = tokenizer_json(tokenizer_file), F.col(f"`{text_col}`")
    training = docs.filter(is_training)
    words = settled(word_counts(training, text, kinds_of_text(training, text)))
    total, different = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    often = _least_frequent(words, "c", total, FREQUENT)
    frequent = {bytes(r["word"]): r["c"] for r in words.filter(F.col("c") >= often).select("word", "c").collect()}

    counts, rare_pairs = subword_counts(words, tokenizer)
    counted, some_rare = docs.sparkSession.sparkContext.broadcast(counts), not rare_pairs.isEmpty()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = _encoder(tokenizer), counted.value
        for batch in batches:
            for begin in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                text, word, words = _words(part.column(2))
                times = np.fromiter((frequent.get(w, -1) for w in words), np.int64, len(words))[word]
                ids = _subwords(encoder, text, word, words, len(part))
                unsure, n = np.unique((text * len(words) + word)[times < 0], return_counts=True)
                rare = pa.StructArray.from_arrays(
                    [pa.array(words, pa.binary()).take(pa.array(unsure % len(words))), pa.array(n)], ["word", "n"])
                ends = np.searchsorted(unsure, np.arange(len(part) + 1) * len(words)).astype(np.int32)
                pairs = [counts.rare_pairs(np.frombuffer(x, "<u2").astype(np.int64)) for x in ids.to_pylist()
                         ] if some_rare else [[]] * len(part)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(np.bincount(text, minlength=len(part))),
                    pa.array(np.bincount(text, np.log10(np.maximum(times, 0) + 1), len(part))), ids,
                    pa.array([layout.answers(t or "") for t in part.column(2).to_pylist()], pa.list_(pa.int64())),
                    pa.array(pairs, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(ends), rare)],
                    ["id", "training", "n_tokens", "base", "ids", "layout", "pairs", "rare"])

    rows = stored(docs.select(F.col(f"`{id_col}`").cast("long"), is_training, text)
                  .mapInArrow(encode, "id long, training boolean, n_tokens long, base double, ids binary, "
                                      "layout array<long>, pairs array<long>, rare array<struct<word: binary, n: long>>")
                  .withColumn("row", F.monotonically_increasing_id()))
    known = "array<struct<pair: long, " + ", ".join(f"{n}: long" for n in KIND_COUNTS) + ">>"
    texts = rows.drop("pairs", "rare").withColumn("known", F.lit(None).cast(known))
    if some_rare:
        # Only texts with rare pairs are shuffled and stored again.
        pairs = (rows.select("row", F.explode("pairs").alias("pair")).join(rare_pairs, "pair").groupBy("row")
                 .agg(F.collect_list(F.struct("pair", *KIND_COUNTS)).alias("known")))
        brought = stored(rows.filter(F.size("pairs") > 0).drop("pairs", "rare").join(pairs, "row", "left"))
        texts = (rows.filter(F.size("pairs") == 0).drop("pairs", "rare").withColumn("known", F.lit(None).cast(known))
                 .unionByName(brought))
    weights = train(texts.filter("training"), counted)
    seen = np.zeros(2 * layout.QUESTIONS)
    for r in texts.filter("training").select(F.posexplode("layout")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        seen[r["pos"]] = r["n"]
    layout_chances = layout.log10_chances(seen)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counted.value
        model = Attention(weights.copy(), counts.speaks)
        for part, ids, rare in (part for batch in batches for part in _encoded(batch)):
            chance = np.zeros(len(ids))
            for text_at, inputs, chances, once in counts.windows(ids, rare=rare):
                sums = model.log_chance(inputs, chances, once).sum(axis=1, dtype=float)
                chance += np.bincount(text_at, sums, len(ids))
            answers = part["layout"].flatten().to_numpy().reshape(len(ids), -1)
            yield pa.RecordBatch.from_arrays([*(part[n] for n in ("row", "id", "n_tokens", "base")),
                                              pa.array(chance / np.log(10) + answers @ layout_chances)], ["row", "id", "n_tokens", "base", "score"])

    scored = (texts.select("row", "id", "n_tokens", "base", "ids", "layout", "known")
              .mapInArrow(score, "row long, id long, n_tokens long, base double, score double"))
    rare_words = (rows.select("row", F.inline("rare")).join(words.select("word", "c"), "word", "left").groupBy("row")
             .agg(F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 1.0)).alias("more"),
                  F.sum(F.when(F.col("c").isNull(), F.col("n")).otherwise(0)).alias("unknown")))
    return scored.join(rare_words, "row", "left").select(
        "id", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))
         - F.col("n_tokens") * log10(total + different + 1)).alias("base_score"), "score")
