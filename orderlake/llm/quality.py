"""Score documents by co-training: one classifier reads the text, one the metadata.

Both begin with the labelled documents. In each round both score every unlabelled document,
and each view passes those that it is surest of, per class, on to the other, which learns from
them. Both calibrated scores are then combined into one probability for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.tables import written

#: Documents that the classifiers are fitted on, at most: those with a label, and those that
#: a view passes on in a round as good, and as poor.
LABELLED, PASSED = 10_000, 500
#: Rounds of exchange. A view passes on the surest ``SHARE`` of the unlabelled documents at
#: either end of its ranking, as far as its calibrated probability reaches ``SURE``.
ROUNDS, SHARE, SURE = 2, 0.05, 0.95
KEEP = 0.5
#: Words and metadata values count as evidence from this many standard errors on.
EVIDENCE = 4.0

#: Numbers that describe a text, and values that describe a page's form.
_SHAPE, _FORM = 8, 3
_ONE_WORD = dict.fromkeys([32, *range(9, 14)], "_")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 15) -> np.ndarray:
    """Weights of a ridge logistic regression, the last one free, by Newton steps over blocks of rows."""
    w = np.zeros(x.shape[1] + 1)
    hold = np.full(len(w), ridge)
    hold[-1] = 1e-3
    for _ in range(steps):
        slope, bend = hold * w, np.diag(hold)
        for at in range(0, len(x), 1024):
            part = np.column_stack([x[at : at + 1024], np.ones(len(x[at : at + 1024]))])
            p = _sigmoid(part @ w)
            slope += part.T @ (p - y[at : at + 1024])
            bend += part.T @ (part * (p * (1 - p))[:, None])
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return w


def features(batch: pa.RecordBatch, meta: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shape of each text, and (row, hash) of its words, once each; hashes of its metadata and form."""
    texts = batch.column("text")
    found, bare = tx.words(texts), tx.words(texts, bare=True)
    n = np.bincount(found.row, minlength=found.rows)
    letters = np.bincount(bare.row, bare.end - bare.start, found.rows)
    size = np.bincount(found.row, found.end - found.start, found.rows)
    begins = np.bincount(bare.row, (bare.data[bare.start] >= 65) & (bare.data[bare.start] <= 90), found.rows) if len(bare.row) else np.zeros(found.rows)
    ends = np.bincount(bare.row, (bare.data[bare.end - 1] >= 65) & (bare.data[bare.end - 1] <= 90), found.rows) if len(bare.row) else np.zeros(found.rows)
    key = np.unique((bare.row.astype(np.uint64) << np.uint64(48)) | (bare.hash >> np.uint64(16)))
    row, word = (key >> np.uint64(48)).astype(np.int64), (key & np.uint64((1 << 48) - 1)).astype(np.int64)
    shingle_row, shingle = tx.shingles(found)
    distinct = np.bincount((tx.bags(shingle_row, shingle)[0] >> np.uint64(48)).astype(np.int64), minlength=found.rows)
    total, words = np.maximum(np.bincount(shingle_row, minlength=found.rows), 1), np.maximum(n, 1)
    shape = np.column_stack([
        1 - letters / np.maximum(size, 1), begins / words, ends / words, distinct / total,
        size / words / 10, np.bincount(row, minlength=found.rows) / words, np.bincount(bare.row, minlength=found.rows) / words, n == 0,
    ])
    lines = np.asarray(pc.fill_null(pc.count_substring(texts, "\n"), 0)) + 1
    form = {"words": np.log2(words), "line": np.log2(words / lines + 1), "word": 2 * size / words}
    columns = [[f"{c}={v}" for v in batch.column(c).to_pylist()] for c in meta]
    columns += [[f"{name}={v}" for v in np.minimum(values, 99).astype(np.int64)] for name, values in form.items()]
    hashed = [tx.words(pa.array([v.translate(_ONE_WORD) for v in c])).hash.astype(np.int64) for c in columns]
    return shape, row, word, np.column_stack(hashed)


def _parted(used: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows to learn from, and every n-th of each class held back; all serve as both if a class has under n."""
    classes = [used[y[used] == c] for c in (0, 1)]
    if min(map(len, classes)) < n:
        return used, used
    held = np.concatenate([c[::n] for c in classes])
    return np.setdiff1d(used, held), held


class View:
    """A logistic classifier over dense numbers and the values that tell the classes apart."""

    def fit(self, dense: np.ndarray, row: np.ndarray, value: np.ndarray, y: np.ndarray, used: np.ndarray) -> View:
        """``used`` are the rows to learn from, with labels ``y``; a quarter of them only calibrates."""
        learnt, held = _parted(used, y, 4)
        known, at = np.unique(value, return_inverse=True)
        good, bad = np.zeros(len(y), bool), np.zeros(len(y), bool)
        good[learnt], bad[learnt] = y[learnt] == 1, y[learnt] == 0
        a, b = np.bincount(at, good[row], len(known)), np.bincount(at, bad[row], len(known))
        na, nb = max(good.sum(), 1), max(bad.sum(), 1)
        p = (a + b + 1) / (na + nb + 2)
        score = (a / na - b / nb) / np.sqrt(p * (1 - p) * (1 / na + 1 / nb))
        self.values = known[(np.abs(score) >= EVIDENCE) & (a + b >= 5)]
        self.centre, self.spread = dense[learnt].mean(0), dense[learnt].std(0) + 1e-3
        place = np.full(len(y), -1)
        place[learnt] = np.arange(len(learnt))
        numbers = dense.shape[1]
        x = np.zeros((len(learnt), numbers + len(self.values)), np.float32)
        x[:, :numbers] = self._numbers(dense[learnt])
        has, which = self._known(row, value)
        taken = place[has] >= 0
        x[place[has[taken]], numbers + which[taken]] = 1
        self.weights = fit_logistic(x, y[learnt])
        self.calibration = fit_logistic(self._logits(dense, row, value)[held][:, None], y[held], 0.1)
        return self

    def _numbers(self, dense: np.ndarray) -> np.ndarray:
        return np.clip((dense - self.centre) / self.spread, -8, 8)

    def _known(self, row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which rows have which of the telling values."""
        if not len(self.values):
            return row[:0], row[:0]
        at = np.minimum(np.searchsorted(self.values, value), len(self.values) - 1)
        same = self.values[at] == value
        return row[same], at[same]

    def _logits(self, dense: np.ndarray, row: np.ndarray, value: np.ndarray) -> np.ndarray:
        numbers = dense.shape[1]
        has, which = self._known(row, value)
        by_value = np.bincount(has, self.weights[numbers + which], len(dense))
        return self._numbers(dense) @ self.weights[:numbers] + by_value + self.weights[-1]

    def score(self, dense: np.ndarray, row: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Calibrated log odds of a good document."""
        return self._logits(dense, row, value) * self.calibration[0] + self.calibration[1]


class Examples(NamedTuple):
    """Features of documents to learn from, and their labels (1 good, 0 poor)."""

    shape: np.ndarray
    row: np.ndarray
    word: np.ndarray
    meta: np.ndarray
    y: np.ndarray

    def __add__(self, other: Examples) -> Examples:
        moved = other._replace(row=other.row + len(self.y))
        return Examples(*(np.concatenate(both) for both in zip(self, moved)))

    def inputs(self) -> tuple[tuple, tuple]:
        return _inputs(self.shape, self.row, self.word, self.meta)


def _inputs(shape, row, word, meta) -> tuple[tuple, tuple]:
    """What the text view reads, and what the metadata view reads."""
    return (shape, row, word), (np.zeros((len(meta), 0)), np.repeat(np.arange(len(meta)), meta.shape[1]), meta.ravel())


class CoTrained:
    """Both views, and the weights that combine their calibrated log odds.

    ``told`` have true labels. ``passed`` holds, for the text view and for the metadata view,
    what the other one passed on to it, or None.
    """

    def __init__(self, told: Examples, passed: tuple[Examples | None, Examples | None] = (None, None)):
        learnt, held = _parted(np.arange(len(told.y)), told.y, 5)  # the latter set the final combination
        self.passed = tuple(0 if more is None else len(more.y) for more in passed)
        self.views = []
        for i, more in enumerate(passed):
            known = told if more is None else told + more
            used = np.concatenate([learnt, np.arange(len(told.y), len(known.y))])
            self.views.append(View().fit(*known.inputs()[i], known.y, used))
        self.weights = fit_logistic(np.column_stack(self.odds(*told[:4]))[held], told.y[held], 0.1)

    def odds(self, shape, row, word, meta) -> list[np.ndarray]:
        """Calibrated log odds of a good document by each view."""
        return [view.score(*given) for view, given in zip(self.views, _inputs(shape, row, word, meta))]

    def score(self, shape, row, word, meta) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of a good document: by text, by metadata, and combined."""
        a, b = self.odds(shape, row, word, meta)
        return _sigmoid(a), _sigmoid(b), _sigmoid(a * self.weights[0] + b * self.weights[1] + self.weights[2])


def _drawn(ids: DataFrame, n: int, seed: int) -> DataFrame:
    """A seeded sample of ``n`` rows by ``id``, or all if there are fewer.

    All but about twice as many rows are dropped where they lie, before any are compared.
    """
    draw, size = F.xxhash64(F.lit(seed), "id"), ids.count()
    if size > 2 * n + 1000:
        ids = ids.filter(F.pmod(draw, F.lit(1 << 40)) < int((2 * n + 1000) / size * (1 << 40)))
    return ids.orderBy(draw, "id").limit(n)


def _examples(rows: DataFrame, some: DataFrame, meta: list[str]) -> Examples:
    """Features of the documents in ``some`` (id, y), a bounded number; repeated ids count once."""
    picked = rows.join(F.broadcast(some), "id").groupBy("id", "y").agg(F.min("row").alias("row")).select("id", "y", "row.*")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.pieces(batch, "text"):
                shape, row, word, values = features(part, meta)
                n = np.bincount(row, minlength=part.num_rows)
                lists = lambda flat, ends: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat))
                each = np.arange(1, part.num_rows + 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").cast(pa.int64()), part.column("y").cast(pa.int32()), lists(shape.ravel(), each * shape.shape[1]), lists(word, np.cumsum(n)), lists(values.ravel(), each * values.shape[1])],
                    names=["id", "y", "shape", "words", "meta"],
                )

    got = picked.mapInArrow(read, "id long, y int, shape array<double>, words array<long>, meta array<long>").toArrow().sort_by([("id", "ascending"), ("y", "ascending")])
    y = got.column("y").to_numpy().astype(float)
    flat = lambda c: got.column(c).combine_chunks().flatten().to_numpy()
    sizes = np.diff(got.column("words").combine_chunks().offsets.to_numpy())
    return Examples(flat("shape").reshape(len(y), _SHAPE), np.repeat(np.arange(len(y)), sizes), flat("words"), flat("meta").reshape(len(y), len(meta) + _FORM), y)


def _surest(rows: DataFrame, labelled: DataFrame, model: CoTrained, meta: list[str], seed: int) -> list[DataFrame]:
    """(id, y) of the unlabelled documents that each view passes on, the text view first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, model.odds(*features(part, meta)))], names=["id", "view0", "view1"])

    scored = rows.select(F.col("id").cast("long").alias("id"), "row.*").mapInArrow(run, "id long, view0 double, view1 double")
    scored = written(scored.join(labelled.select("id"), "id", "left_anti").groupBy("id").agg(F.min("view0").alias("view0"), F.min("view1").alias("view1")), "odds")
    ends = scored.agg(*(F.percentile_approx(v, [SHARE, 1 - SHARE], 1000).alias(v) for v in ("view0", "view1"))).first()
    sure, out = float(np.log(SURE / (1 - SURE))), []
    for view in ("view0", "view1"):
        low, high = ends[view] or (0.0, 0.0)
        poor = scored.filter(F.col(view) <= min(low, -sure)).select("id", F.lit(0).alias("y"))
        good = scored.filter(F.col(view) >= max(high, sure)).select("id", F.lit(1).alias("y"))
        out.append(_drawn(poor, PASSED, seed).unionByName(_drawn(good, PASSED, seed)))
    return out


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", meta_cols: tuple[str, ...] = ("source", "lang"), rounds: int = ROUNDS, seed: int = 5) -> CoTrained | None:
    """Fit both views; None if not both classes have labels, however few.

    A document is good if ``quality`` is 1 and ``toxic`` is not 1. Labels that are null, or
    contradict each other, are left out. The views are fitted on a bounded, seeded sample of
    the labelled documents and on what they pass on to each other, for which each round scores
    all unlabelled documents. Documents without an id are scored later but not learnt from.
    """
    good = F.when(F.col("quality").isNotNull(), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).cast("int"))
    labelled = labels.select(F.col(id_col).alias("id"), good.alias("y")).filter("y IS NOT NULL").groupBy("id").agg(F.min("y").alias("y"), F.max("y").alias("top")).filter("y = top").drop("top")
    meta = list(meta_cols)
    rows = docs.select(F.col(id_col).alias("id"), F.struct(F.col(text_col).alias("text"), *meta).alias("row")).filter("id IS NOT NULL")
    told = _examples(rows, _drawn(rows.select("id").distinct().join(labelled, "id"), LABELLED, seed), meta)
    if not (told.y == 0).any() or not (told.y == 1).any():
        return None
    model = CoTrained(told)
    for turn in range(rounds):
        by_text, by_meta = (_examples(rows, some, meta) for some in _surest(rows, labelled, model, meta, seed + turn + 1))
        model = CoTrained(told, (by_meta, by_text))
    return model


def score_documents(docs: DataFrame, model: CoTrained | None, id_col: str = "doc_id", text_col: str = "text", meta_cols: tuple[str, ...] = ("source", "lang"), keep: float = KEEP) -> DataFrame:
    """(id, text_score, meta_score, score, keep) per row; ``keep`` if the combined score is high enough.

    Null texts count as empty and null metadata as a value of its own. Repeated rows score
    alike. Without a model every document is kept and the scores are null.
    """
    meta = list(meta_cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.pieces(batch, "text"):
                scores = [pa.array(s) for s in model.score(*features(part, meta))] if model else [pa.nulls(part.num_rows, pa.float64())] * 3
                kept = pa.array(np.asarray(scores[2]) >= keep if model else np.ones(part.num_rows, bool))
                yield pa.RecordBatch.from_arrays([part.column("id"), *scores, kept], names=["id", "text_score", "meta_score", "score", "keep"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *meta_cols)
    return rows.mapInArrow(run, "id long, text_score double, meta_score double, score double, keep boolean").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", meta_cols: tuple[str, ...] = ("source", "lang"), keep: float = KEEP) -> DataFrame:
    """The rows of ``docs``, unchanged, that the trained classifiers keep."""
    model = train(docs, labels, id_col, text_col, meta_cols)
    if model is None:
        return docs
    columns = [text_col, *meta_cols]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.pieces(batch, text_col):
                read = pa.RecordBatch.from_arrays([part.column(c) for c in columns], names=["text", *meta_cols])
                yield part.filter(pa.array(model.score(*features(read, list(meta_cols)))[2] >= keep))

    return docs.mapInArrow(run, docs.schema)
