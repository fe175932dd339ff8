"""Find benchmark passages in documents by SimHash fingerprints of item-sized windows.

A window of a document is as long as a benchmark item. Windows are laid at every start from
which enough shingles of the item are in reach for the wanted similarity, in whatever order
they stand. The 64-bit fingerprints are cut into blocks; two fingerprints within the Hamming
radius must agree in one block to within ``radius // blocks`` bits, so looking up every block
with that many bits flipped finds all of them. Weighted shingle similarity then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx

SIMILARITY = 0.8
#: Similar windows differ in about ten bits; short items scatter most.
RADIUS = 23
BLOCKS = 8
#: Benchmark items sent to the executors at a time; a larger benchmark takes more passes.
ITEMS_PER_PASS = 20_000

_WINDOWS_AT_ONCE = 1 << 18  # fingerprinted together
_SHARED_AT_ONCE = 1 << 20  # shingles of windows compared together
_FOUND = "id long, item_id long, similarity double, first_word long, words long"


def fingerprints(value: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """SimHash of each window of a row of shingles, every occurrence counting once."""
    out = np.zeros(len(start), np.uint64)
    n = len(value) + 1
    inside = np.cumsum(np.bincount(start, minlength=n) - np.bincount(start + size, minlength=n))[:-1] > 0
    hashed = tx.mix(value[inside])
    first = np.append(0, np.cumsum(inside))[start]
    end = first + size
    ones = np.zeros(len(hashed) + 1, np.int64)
    for bit in range(64):
        np.cumsum((hashed >> np.uint64(bit)) & np.uint64(1), out=ones[1:])
        out |= (2 * (ones[end] - ones[first]) > size).astype(np.uint64) << np.uint64(bit)
    return out


class BlockIndex:
    """Finds all stored fingerprints within a Hamming radius."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS, blocks: int = BLOCKS):
        self.prints, self.radius, self.bits = prints, radius, 64 // blocks
        near = radius // blocks
        self.flips = np.array(
            [sum(1 << b for b in c) for k in range(near + 1) for c in combinations(range(self.bits), k)], np.int64
        )
        self.tables = []
        for block in range(blocks):
            values = self._block(prints, block)
            order = np.argsort(values, kind="stable")
            self.tables.append((order, np.searchsorted(values[order], np.arange((1 << self.bits) + 1))))

    def _block(self, prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(block * self.bits)) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, stored) positions of all pairs within the radius, each pair once."""
        found = [np.zeros(0, np.int64)]
        for block, (order, starts) in enumerate(self.tables):
            for at in range(0, len(prints), 4096):
                probe = self._block(prints[at : at + 4096], block)[:, None] ^ self.flips
                n = (starts[probe + 1] - starts[probe]).ravel()
                query = np.repeat(np.repeat(np.arange(len(probe)) + at, len(self.flips)), n)
                ends = np.cumsum(n)
                stored = order[np.repeat(starts[probe].ravel(), n) + np.arange(len(query)) - np.repeat(ends - n, n)]
                close = np.bitwise_count(prints[query] ^ self.prints[stored]) <= self.radius
                found.append(query[close] * len(self.prints) + stored[close])
        pairs = np.unique(np.concatenate(found))
        return pairs // max(len(self.prints), 1), pairs % max(len(self.prints), 1)


class Benchmark:
    """Shingles, fingerprints and block index of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]], radius: int, blocks: int):
        self.ids = pa.array([i for i, _ in items], pa.int64())
        found = tx.words(pa.array([t for _, t in items], pa.string()))
        self.words = np.bincount(found.row, minlength=found.rows)
        item, value = tx.shingles(found)
        self.length = np.bincount(item, minlength=found.rows)
        begin = np.cumsum(self.length) - self.length
        place = np.arange(len(item)) - begin[item]
        order = np.lexsort((place, item, value))
        self.value, self.item, self.place = value[order], item[order], place[order]
        new = np.ones(len(item), bool)
        new[1:] = (self.value[1:] != self.value[:-1]) | (self.item[1:] != self.item[:-1])
        n = np.diff(np.append(np.flatnonzero(new), len(item)))
        self.count = np.repeat(n, n)
        self.known = np.zeros(1 << 20, bool)
        self.known[(value & np.uint64(0xFFFFF)).astype(np.int64)] = True
        self.index = BlockIndex(fingerprints(value, begin, self.length), radius, blocks)


def _ranges(low: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers low, low + 1, ... of each range of n, one range after the other."""
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(int(n.sum()))


def _least(size: np.ndarray, length: np.ndarray, similarity: float) -> np.ndarray:
    """Shingles that a window and an item must share to be similar."""
    return np.maximum(np.ceil(similarity / (1 + similarity) * (size + length) - 1e-6).astype(np.int64), 1)


class Texts:
    """Shingles of some texts, and where they hold shingles of benchmark items."""

    def __init__(self, texts: pa.Array, items: Benchmark, similarity: float):
        self.items, self.similarity = items, similarity
        found = tx.words(texts)
        self.row, self.value = tx.shingles(found)
        self.total = np.bincount(self.row, minlength=found.rows)
        self.begin = np.cumsum(self.total) - self.total
        at = np.flatnonzero(items.known[(self.value & np.uint64(0xFFFFF)).astype(np.int64)])
        low = np.searchsorted(items.value, self.value[at])
        n = np.searchsorted(items.value, self.value[at], "right") - low
        self.entry, self.at = _ranges(low, n), np.repeat(at, n)

    def _room(self, at: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Size, first and last start of an item's windows in the texts of some shingles."""
        row = self.row[at]
        size = np.minimum(self.items.length[item], self.total[row])
        return size, self.begin[row], self.begin[row] + self.total[row] - size

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(start, size) of all windows to look at, some at a time."""
        # where a shared shingle has its place in the item; this may also fit an item of another length
        item = self.items.item[self.entry]
        size, first, last = self._room(self.at, item)
        yield np.clip(self.at - self.items.place[self.entry], first, last), size
        # wherever enough shared shingles are in reach: from each one to the last of those needed
        at, item = self.at[self.once], item[self.once]
        size, first, last = self._room(at, item)
        ahead = np.arange(len(at)) + _least(size, self.items.length[item], self.similarity) - 1
        end = np.minimum(ahead, len(at) - 1)
        near = (ahead == end) & (item[end] == item) & (self.row[at[end]] == self.row[at]) & (at[end] - at < size)
        low, high = np.maximum(at[end] - size + 1, first)[near], np.minimum(at, last)[near]
        group, size = (item * len(self.total) + self.row[at])[near], size[near]
        low[1:] = np.where(group[1:] == group[:-1], np.maximum(low[1:], high[:-1] + 1), low[1:])
        n = np.maximum(high - low + 1, 0)
        for some in np.split(np.arange(len(n)), np.flatnonzero(np.diff(np.cumsum(n) // _WINDOWS_AT_ONCE)) + 1):
            yield _ranges(low[some], n[some]), np.repeat(size[some], n[some])

    def passages(self) -> dict[tuple[int, int], tuple[float, int]]:
        """(similarity, minus the first word) of the best window, by text and item."""
        self.key, self.once = np.unique(self.items.item[self.entry] * len(self.value) + self.at, return_index=True)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for windows in self.windows():
            start, size = np.unique(np.stack(windows), axis=1)
            prints = fingerprints(self.value, start, size)
            for k in range(0, len(start), 4096):
                window, item = self.items.index.near(prints[k : k + 4096])
                for doc, *hit in self._similar(start[k + window], size[k + window], item):
                    best[doc, hit[0]] = max(best.get((doc, hit[0]), (0.0, 0)), (hit[1], -hit[2]))
        return best

    def _similar(self, start: np.ndarray, size: np.ndarray, item: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, similarity, first word) of those windows that are similar to their item."""
        first = np.searchsorted(self.key, item * len(self.value) + start)
        n = np.searchsorted(self.key, item * len(self.value) + start + size) - first
        full = n >= _least(size, self.items.length[item], self.similarity)
        start, size, item, first, n = (x[full] for x in (start, size, item, first, n))
        for some in np.split(np.arange(len(n)), np.flatnonzero(np.diff(np.cumsum(n) // _SHARED_AT_ONCE)) + 1):
            pair = np.repeat(np.arange(len(some)), n[some])
            shared = self.entry[self.once[_ranges(first[some], n[some])]]
            shared, times = np.unique(pair * len(self.items.value) + shared, return_counts=True)
            pair, shared = np.divmod(shared, max(len(self.items.value), 1))
            both = np.bincount(pair, np.minimum(times, self.items.count[shared]), len(some))
            likeness = both / (size[some] + self.items.length[item[some]] - both)
            good = likeness >= self.similarity
            doc = self.row[start[some[good]]]
            yield from zip(doc.tolist(), item[some[good]].tolist(), likeness[good].tolist(), (start[some[good]] - self.begin[doc]).tolist())


def _scan(shared, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for part in tx.pieces(batch, "text"):
                best = Texts(part.column("text"), items, similarity).passages()
                doc, item = (pa.array([pair[k] for pair in best], pa.int64()) for k in range(2))
                likeness, first = (pa.array([abs(hit[k]) for hit in best.values()], kind) for k, kind in enumerate((pa.float64(), pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(doc), items.ids.take(item), likeness, first, pa.array(items.words).take(item)],
                    names=["id", "item_id", "similarity", "first_word", "words"],
                )

    return run


def _passes(benchmark: DataFrame, id_col: str, text_col: str, radius: int, blocks: int) -> Iterator[Broadcast]:
    """The benchmark on the executors, at most about ``ITEMS_PER_PASS`` items at a time; one pass at least."""
    items = benchmark.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    for k in range(passes):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct().collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark([(r.item_id, r.text) for r in some], radius, blocks))


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = SIMILARITY,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
) -> DataFrame:
    """(id, item_id, similarity, first_word, words): benchmark items that documents contain.

    One row per document and item, at the most similar window; ties go to the first.
    ``first_word`` is the window's first word, from 0. Similarity compares five-word
    shingles with their counts; items of fewer words match only a text made of those words.
    Null and empty texts and items match nothing. Rows without an id, or with a repeated
    one, count as one document, and items likewise.

    Documents are not shuffled. The benchmark goes to the executors in passes of at most
    ``ITEMS_PER_PASS`` items, so its size is bounded at any time.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for shared in _passes(benchmark, item_id_col, item_text_col, radius, blocks):
        one = rows.mapInArrow(_scan(shared, similarity), _FOUND)
        found = one if found is None else found.union(one)
    best = F.max_by(F.struct("similarity", "first_word", "words"), F.struct("similarity", -F.col("first_word")))
    return found.groupBy("id", "item_id").agg(best.alias("best")).select(F.col("id").alias(id_col), "item_id", "best.*")


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def _clean(shared: Broadcast, text_col: str, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.pieces(batch, text_col):
                keep = np.ones(part.num_rows, bool)
                keep[[doc for doc, _ in Texts(part.column(text_col), shared.value, similarity).passages()]] = False
                yield part.filter(pa.array(keep))

    return run


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, in which no benchmark item was found.

    Each row is judged by its own text, whatever its id.
    """
    for shared in _passes(benchmark, "item_id", "text", RADIUS, BLOCKS):
        docs = docs.mapInArrow(_clean(shared, text_col, SIMILARITY), docs.schema)
    return docs
