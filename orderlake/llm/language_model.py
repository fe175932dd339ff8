"""A hidden Markov language model: Baum-Welch training and exact scores of whole texts.

Every word has a class: frequent words have their own, the others share one by their last
letters. A state emits a class, and the class its word by smoothed counts, so each word that
may ever come has a probability. Texts are cut into short segments, worked on side by side:
the product of a segment's steps is one small matrix, and those of a text multiply to the
same forward recursion that a single long loop would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.tables import written

STATES = 8
#: Words with a class of their own; words whose counts go to every task. Counts of all
#: other words are joined, so none is left out.
OWN_CLASSES, SENT_COUNTS = 8_192, 1 << 18
#: Texts that the first guess of the model is fitted on, and passes over all texts after it.
FIRST_TEXTS, FIRST_PASSES, PASSES = 1_500, 20, 2

_ENDINGS = 1024
_SEGMENT = 32
_END = np.int64(_ENDINGS)  # the word that ends each text
_BUFFER = 4_000_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, word number) of each word and of the end after each text's last word.

    The lowest bits of a word number say how the word ends.
    """
    found = tx.words(texts)
    last = np.zeros(len(found.row), np.uint64)
    for back in (1, 2, 3):
        letter = found.data[np.maximum(found.end - back, found.start)] if len(found.row) else found.data[:0]
        letter = letter + 32 * ((letter >= 65) & (letter <= 90)).astype(np.uint8)
        last = last * np.uint64(257) + letter
    ending = (tx.mix(last) % np.uint64(_ENDINGS)).astype(np.int64)
    word = (found.hash.view(np.int64) & ~np.int64(_ENDINGS - 1)) | ending
    n = np.bincount(found.row, minlength=found.rows)
    out = np.full(len(word) + found.rows, _END, np.int64)
    out[np.arange(len(word)) + found.row] = word
    return np.repeat(np.arange(found.rows), n + 1), out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def out() -> Iterator[pa.RecordBatch]:
        word, n = np.unique(np.concatenate(held), return_counts=True)
        for at in range(0, len(word), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(word[at : at + 100_000]), pa.array(n[at : at + 100_000])], names=["word", "n"])

    for batch in batches:
        for part in tx.pieces(batch, "text"):
            held.append(tokens(part.column("text"))[1])
            size += len(held[-1])
            if size > _BUFFER:
                yield from out()
                held, size = [], 0
    if held:
        yield from out()


class Counts(NamedTuple):
    """Counts of the most frequent words, in order of the word, and the size of all classes."""

    word: np.ndarray
    count: np.ndarray
    own: np.ndarray  # class of its own, or -1
    total: int
    distinct: int
    in_class: np.ndarray  # counts plus one of the words that share an ending

    def encode(self, row: np.ndarray, word: np.ndarray, rows: int) -> tuple:
        """Class of each token, sums per row over the words known here, and which words are not."""
        at = np.minimum(np.searchsorted(self.word, word), max(len(self.word) - 1, 0))
        here = self.word[at] == word if len(self.word) else np.zeros(len(word), bool)
        own = np.where(here, self.own[at] if len(self.word) else -1, -1)
        log = np.where(here, np.log10((self.count[at] if len(self.word) else 0) + 1.0), 0.0)
        classes = np.where(own >= 0, own + _ENDINGS, word % _ENDINGS)
        shared = np.where(own < 0, log - np.log10(self.in_class[classes % _ENDINGS] + 1.0), 0.0)
        return classes, np.bincount(row, log, rows), np.bincount(row, shared, rows), np.bincount(row, here, rows), ~here


class Segments:
    """Class numbers of many texts, cut into segments that all steps treat at once."""

    def __init__(self, classes: np.ndarray, n: np.ndarray):
        parts = -(-n // _SEGMENT)
        self.texts, self.begin = len(n), np.cumsum(parts) - parts
        text = np.repeat(np.arange(len(n)), parts)
        place = np.arange(len(text)) - self.begin[text]
        length = np.minimum(n[text] - place * _SEGMENT, _SEGMENT)
        start = (np.cumsum(n) - n)[text] + place * _SEGMENT
        order = np.argsort(-length, kind="stable")  # whoever still has a step stands in front
        self.start, self.length = start[order], length[order]
        self.where = np.empty(len(order), np.int64)
        self.where[order] = np.arange(len(order))
        self.active = [int((self.length > t).sum()) for t in range(_SEGMENT)]
        self.parts, self.classes = parts, classes
        self.by_parts = np.argsort(-parts, kind="stable")

    def step(self, t: int) -> np.ndarray:
        return self.classes[self.start[: self.active[t]] + t]

    def turns(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(texts, their segments) for the first segment of every text, then the second, ..."""
        sizes = self.parts[self.by_parts]
        for j in range(int(sizes[0]) if len(sizes) else 0):
            texts = self.by_parts[: np.searchsorted(-sizes, -j, "left")]
            yield texts, self.where[self.begin[texts] + j]


class Model(NamedTuple):
    """State before the first word, moves between states, and classes that states emit."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # a row per class

    def _matrices(self, cut: Segments, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k = len(self.first)
        product = np.broadcast_to(np.eye(k), (len(cut.start), k, k)).copy()
        for t in range(_SEGMENT):
            if m := cut.active[t]:
                product[:m] = (product[:m].reshape(-1, k) @ self.move).reshape(m, k, k) * emit[cut.step(t)][:, None]
        scale = product.sum((1, 2))
        product /= scale[:, None, None]
        return product, np.log(scale)

    def _forward(self, cut: Segments, product: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State before each segment, and the logarithm of each text's likelihood."""
        now, before = np.tile(self.first, (cut.texts, 1)), np.empty((len(cut.start), len(self.first)))
        log = np.zeros(cut.texts)
        for texts, at in cut.turns():
            before[at] = now[texts]
            after = np.einsum("ti,tij->tj", now[texts], product[at])
            size = after.sum(1)
            log[texts] += np.log(size) + scale[at]
            now[texts] = after / size[:, None]
        return before, log

    def score(self, classes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """log10 probability of each text's classes."""
        top = self.emit.max(1)
        cut = Segments(classes, n)
        _, log = self._forward(cut, *self._matrices(cut, self.emit / top[:, None]))
        row = np.repeat(np.arange(len(n)), n)
        return log / np.log(10) + np.bincount(row, np.log10(top)[classes], len(n))

    def expected(self, classes: np.ndarray, n: np.ndarray) -> Model:
        """Expected numbers of first states, moves and emissions in the texts."""
        k, emit = len(self.first), self.emit / self.emit.max(1)[:, None]
        cut = Segments(classes, n)
        product, scale = self._matrices(cut, emit)
        before, _ = self._forward(cut, product, scale)
        later, then = np.ones((len(cut.start), k)), np.ones((cut.texts, k))
        for texts, at in reversed(list(cut.turns())):
            later[at] = then[texts]
            now = np.einsum("tij,tj->ti", product[at], then[texts])
            then[texts] = now / now.sum(1)[:, None]
        states, ahead = [before], before.copy()
        for t in range(_SEGMENT):
            m = cut.active[t]
            ahead[:m] = (ahead[:m] @ self.move) * emit[cut.step(t)]
            ahead[:m] /= ahead[:m].sum(1)[:, None]
            states.append(ahead[:m].copy())
        moves, where, share = np.zeros((k, k)), [], []
        for t in reversed(range(_SEGMENT)):
            if m := cut.active[t]:
                c = cut.step(t)
                come = emit[c] * later[:m]
                size = ((states[t][:m] @ self.move) * come).sum(1)[:, None]
                moves += states[t][:m].T @ (come / size)
                held = states[t + 1] * later[:m]
                share.append(held / held.sum(1)[:, None])
                where.append(c)
                later[:m] = come @ self.move.T
                later[:m] /= later[:m].sum(1)[:, None]
        where, share = np.concatenate(where), np.concatenate(share)
        emitted = np.stack([np.bincount(where, share[:, i], len(self.emit)) for i in range(k)], 1)
        start = self.first * then
        return Model((start / start.sum(1)[:, None]).sum(0), moves * self.move, emitted)


def estimated(first: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
    """The model that expected numbers suggest, smoothed so that nothing is impossible."""
    shape = emit.sum(1, keepdims=True) + 0.1
    emit = emit + 2 * shape / shape.sum() * len(first) + 1e-6
    first, move = first + 0.1, move + 0.1
    return Model(first / first.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def first_guess(classes: np.ndarray, n: np.ndarray, size: int, states: int, passes: int, seed: int) -> Model:
    """A model fitted on some texts, begun with each text in one random state."""
    draw = np.random.default_rng(seed)
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.02) + np.eye(states), np.ones((size, states)))
    own = draw.dirichlet(np.full(states, 0.3), len(n)) if len(n) else np.zeros((0, states))
    row = np.repeat(np.arange(len(n)), n)
    emit = np.stack([np.bincount(classes, own[row, i], size) for i in range(states)], 1)
    model = estimated(model.first, model.move * 1000, emit)
    for _ in range(passes if len(n) else 0):
        model = estimated(*model.expected(classes, n))
    return model


def _classes(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch of encoded texts with their classes and lengths."""
    for part in tx.pieces(batch, "classes", 1 << 19):
        column = part.column("classes")
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        flat = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].copy().view(np.uint16).astype(np.int64)
        yield part, flat, np.diff(ends).astype(np.int64) // 2


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for part in tx.pieces(batch, "text"):
                row, word = tokens(part.column("text"))
                classes, log, in_class, known, rest = counts.encode(row, word, part.num_rows)
                n = np.bincount(row, minlength=part.num_rows)
                ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends * 2), pa.py_buffer(classes.astype(np.uint16))])
                left = np.concatenate([[0], np.cumsum(np.bincount(row[rest], minlength=part.num_rows))])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("row", "id", "held_out")), pa.array(n), packed, pa.array(log), pa.array(in_class),
                     pa.array(known.astype(np.int64)), pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(word[rest]))],
                    names=["row", "id", "held_out", "n_tokens", "classes", "log", "in_class", "known", "rest"],
                )

    return run


def _gather(shared):
    """Expected numbers over all texts of a task: a row per class, and rows below 0 for the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = shared.value, None
        for batch in batches:
            for _, classes, n in _classes(batch):
                one = model.expected(classes, n)
                total = one if total is None else Model(*(a + b for a, b in zip(total, one)))
        if total is not None:
            rows = np.concatenate([total.emit, total.move, total.first[None]])
            key = np.concatenate([np.arange(len(total.emit)), -2 - np.arange(len(total.move)), [-1]])
            used = np.flatnonzero(rows.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(key[used]), *(pa.array(c) for c in rows[used].T)], names=["key", *(f"s{i}" for i in range(rows.shape[1]))])

    return run


def _passed(encoded: DataFrame, model: Model) -> Model:
    """One Baum-Welch pass: expected numbers are added up across partitions by class."""
    k = len(model.first)
    names = [f"s{i}" for i in range(k)]
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kinds = "key long, " + ", ".join(f"{c} double" for c in names)
    got = encoded.select("classes").mapInArrow(_gather(shared), kinds).groupBy("key").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    key, rows = got.column("key").to_numpy(), np.column_stack([got.column(c).to_numpy() for c in names])
    first, move, emit = np.zeros(k), np.zeros((k, k)), np.zeros_like(model.emit)
    emit[key[key >= 0]] = rows[key >= 0]
    move[-2 - key[key < -1]] = rows[key < -1]
    first += rows[key == -1].sum(0)
    return estimated(first, move, emit)


def _counted(counts: DataFrame) -> Counts:
    """The bounded part of the word counts that every task gets, and the totals of the whole."""
    top = counts.orderBy(F.desc("n"), "word").limit(SENT_COUNTS).toArrow()
    word, n = top.column("word").to_numpy(), top.column("n").to_numpy()
    order = np.argsort(-n, kind="stable")[:OWN_CLASSES]
    own = np.full(len(word), -1)
    own[order] = np.arange(len(order))
    by_ending = np.zeros(_ENDINGS)
    total = distinct = 0
    ending = F.when(F.col("word") == int(_END), -1).otherwise(F.pmod("word", F.lit(_ENDINGS)))
    for r in counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        total, distinct = total + r.n, distinct + r.words
        if r.ending >= 0:
            by_ending[r.ending] = r.n + r.words
    alone = order[word[order] != _END]
    by_ending -= np.bincount(word[alone] % _ENDINGS, n[alone] + 1.0, _ENDINGS)
    place = np.argsort(word)
    return Counts(word[place], n[place], own[place], total, distinct, by_ending)


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
    states: int = STATES, passes: int = PASSES, seed: int = 1,
) -> DataFrame:
    """Probability of every text under a model learnt from those not held out.

    (id, held_out, n_tokens, n_known, train_tokens, base_score, score) per row. Tokens are
    the words, with A-Z as a-z, and one end per text. ``n_known`` of them occur in the
    ``train_tokens`` learnt from. ``score`` is the log10 probability of the text by the
    model, ``base_score`` that by single words with counts plus one. Null texts count as
    empty, so only their end is scored. Repeated rows are learnt from and scored each. With
    nothing to learn from, every word is as unlikely as an unknown one.

    Word counts are complete and stay distributed; only a bounded number of frequent ones
    goes to all tasks. Expected numbers of a training pass are summed by class.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = written(rows.filter("NOT held_out").select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    known = _counted(counts)

    kinds = "row long, id long, held_out boolean, n_tokens long, classes binary, log double, in_class double, known long, rest array<long>"
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "id", "held_out", "text")
    encoded = written(numbered.mapInArrow(_encode(spark.sparkContext.broadcast(known)), kinds), "encoded")

    learnt = encoded.filter("NOT held_out")
    some = learnt.select("row", "classes").orderBy(F.xxhash64(F.lit(seed), "row")).limit(FIRST_TEXTS).select("classes").toArrow()
    parts = [(c, n) for batch in some.to_batches() for _, c, n in _classes(batch)]
    none = np.zeros(0, np.int64)
    sample = (np.concatenate([none, *(c for c, _ in parts)]), np.concatenate([none, *(n for _, n in parts)]))
    model = first_guess(*sample, _ENDINGS + OWN_CLASSES, states, FIRST_PASSES, seed)
    for _ in range(passes if parts else 0):
        model = _passed(learnt, model)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, classes, n in _classes(batch):
                yield part.drop_columns(["classes"]).append_column("by_class", pa.array(shared.value.score(classes, n)))

    columns = ["row", "id", "held_out", "n_tokens", "log", "in_class", "known"]
    scored = encoded.select(*columns, "classes").mapInArrow(score, "row long, id long, held_out boolean, n_tokens long, log double, in_class double, known long, by_class double")
    rare = encoded.select("row", F.explode("rest").alias("word"))
    of_rare = (
        rare.join(counts, "word", "left").withColumn("log", F.log10(F.coalesce("n", F.lit(0)) + 1))
        .groupBy("row").agg(F.sum("log").alias("rare_log"), F.count("n").alias("rare_known"))
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    whole = F.lit(float(np.log10(known.total + known.distinct + 1)))
    return scored.join(of_rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + zero("rare_known")).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("log") + zero("rare_log") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("by_class") + F.col("in_class") + zero("rare_log")).alias("score"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a seventh of them, by checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out)
