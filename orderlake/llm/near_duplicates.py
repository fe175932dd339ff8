"""Near duplicates by weighted MinHash signatures (BagMinHash), bands and exact checks.

A text is a bag of five-word shingles, each weighing as often as it occurs. Every shingle
owns Poisson processes over the weight ranges [0,1), [1,2), [2,4), [4,8) and so on; a text
takes the points below its own weights. The earliest point in each register is then equal
in two texts with a probability of exactly their weighted Jaccard similarity. Points are
made by slabs of time, until every register of a text holds one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.tables import linked_sets, written

SIMILARITY = 0.8
#: Two texts of similarity 0.8 share no band with a probability of 0.00015.
BANDS, ROWS = 48, 8
#: Texts of one bucket that meet others in a task at a time.
BLOCK = 1000

_FIRST_SLAB = 0.125
_SIGNS = "id long, body long, words long, same_a long, same_b long, bands array<long>"


def _counts(rate: float, u: np.ndarray) -> np.ndarray:
    """Poisson numbers of points from uniform numbers."""
    top = int(rate + 12 * rate**0.5 + 20)
    log = np.cumsum(np.log(np.maximum(np.arange(top + 1), 1)))
    table = np.cumsum(np.exp(np.arange(top + 1) * np.log(rate) - rate - log))
    return np.searchsorted(table, u, "right")


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def signatures(key: np.ndarray, weight: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """Earliest point per register for every row of shingle keys (see ``text.bags``)."""
    first = np.full(rows * registers, np.inf)
    row = (key >> np.uint64(48)).astype(np.int64)
    value = key & np.uint64((1 << 48) - 1)
    begin, length, slab = 0.0, _FIRST_SLAB, 0
    while len(row):
        low, level = 0, 0
        inside = np.arange(len(row))
        while len(inside):
            width = max(low, 1)
            seed = tx.mix(value[inside] + np.uint64((slab << 56) + (level << 50) + (1 << 49)))
            n = _counts(width * length, _uniform(seed))
            point = np.repeat(tx.mix(seed), n)
            ends = np.cumsum(n)
            point += (np.arange(len(point)) - np.repeat(ends - n, n)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            point = tx.mix(point)
            owner = np.repeat(inside, n)
            if low:  # a point counts if its place in the range is below the weight
                place = low + _uniform(tx.mix(point ^ np.uint64(level))) * width
                kept = place < weight[owner]
                point, owner = point[kept], owner[kept]
            register = ((point & np.uint64(0xFFFFF)) * np.uint64(registers)) >> np.uint64(20)
            at = row[owner] * registers + register.astype(np.int64)
            np.minimum.at(first, at, begin + (point >> np.uint64(20)) * (length * 2.0**-44))
            low, level = max(2 * low, 1), level + 1
            inside = inside[weight[inside] > low]
        begin += length
        length, slab = begin, slab + 1
        open_rows = np.isinf(first.reshape(rows, registers)).any(1)
        left = open_rows[row]
        row, value, weight = row[left], value[left], weight[left]
    return first.reshape(rows, registers)


def _sign(bands: int, per_band: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = tx.mix(np.arange(1, per_band + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for part in tx.pieces(batch, "text"):
                found = tx.words(part.column("text"))
                n = np.bincount(found.row, minlength=found.rows)
                key, weight = tx.bags(*tx.shingles(found))
                first = signatures(key, weight, found.rows, bands * per_band)
                bits = first.view(np.uint64).reshape(found.rows, bands, per_band)
                hashed = tx.mix((tx.mix(bits) * order).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                place = np.arange(len(found.row)) - np.repeat(np.cumsum(n) - n, n)
                whole = []
                for salt in (1, 2):  # equal word sequences, case aside, have equal numbers
                    spread = tx.mix(found.hash ^ tx.mix(place.astype(np.uint64) + np.uint64(salt << 40)))
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
                    ends = np.cumsum(n)
                    whole.append((total[ends] - total[ends - n]).view(np.int64))
                offsets = np.arange(0, found.rows * bands + 1, bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("body"), pa.array(n), *map(pa.array, whole),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashed.view(np.int64).ravel()))],
                    names=["id", "body", "words", "same_a", "same_b", "bands"],
                )

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tx.pieces(batch, "text_a"):
            likeness = tx.similarity(part.column("text_a"), part.column("text_b"))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(likeness)], names=["a", "b", "likeness"])


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    named = lambda x: texts.select(F.col("rep").alias(x), F.col("text").alias(f"text_{x}"))
    both = pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_compare, "a long, b long, likeness double").filter(F.col("likeness") >= similarity)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    band_rows: int = ROWS,
) -> DataFrame:
    """(id, class_id, copies) per row: documents linked by near or exact copies share a class.

    ``class_id`` is the smallest id of the class, ``copies`` how many rows have the very same
    words. Classes are the connected sets of pairs with the given similarity or more. Texts
    that are null or have no words stand alone; those of fewer than five words match as a
    whole. Repeated ids and null ids keep their rows, and rows without an id stand alone.
    Different texts of one id are classed apart, each by its own copies.

    Equal texts are folded into one first, which gets a number of its own. In each bucket of a band one member, the first
    in a random order, is compared with the others, and the sets found are joined. Whatever
    still shares a bucket across two sets is then compared in full, so no link is lost to
    the shortcut, and a large group of copies never turns into all of its pairs.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("body"))
    signs = written(rows.mapInArrow(_sign(bands, band_rows), _SIGNS), "signatures")
    known = signs.filter("words > 0 AND id IS NOT NULL")
    same = ["words", "same_a", "same_b"]
    folded = known.groupBy(*same).agg(F.min(F.struct("id", "body")).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    texts = written(folded.select(*same, "first.*", "copies", "bands", F.monotonically_increasing_id().alias("rep")), "texts")
    exact = known.select("id", *same).join(texts.select(*same, "rep", F.col("id").alias("first"), "copies"), same).select("id", "rep", "first", "copies")

    entries = texts.select("rep", F.explode("bands").alias("band"))
    leader = F.min(F.struct(F.xxhash64("rep").alias("draw"), F.col("rep").alias("rep")))
    shared = entries.groupBy("band").agg(leader.alias("first"), F.count("*").alias("n")).filter("n > 1")
    buckets = written(entries.join(shared.select("band", F.col("first.rep").alias("leader")), "band"), "buckets")

    # of texts in no bucket with others, nothing more is read
    wanted = texts.select("id", "body", "rep").join(buckets.select("rep").distinct(), "rep", "left_semi")
    bodies = written(rows.join(wanted, ["id", "body"]).select("rep", "text").dropDuplicates(["rep"]), "bodies")
    pairs = buckets.filter("rep <> leader").select(F.least("rep", "leader").alias("a"), F.greatest("rep", "leader").alias("b")).distinct()
    links = written(_links(pairs, bodies, similarity), "links")
    sets = linked_sets(links)

    across = written(_across(buckets, sets, bodies, similarity), "across")
    if not across.isEmpty():
        sets = linked_sets(links.select("a", "b").union(across))
    placed = sets.select(F.col("node").alias("rep"), "root").join(texts.select("rep", "id"), "rep")
    named = placed.select("rep", "root").join(placed.groupBy("root").agg(F.min("id").alias("class_id")), "root").select("rep", "class_id")
    classes = exact.join(named, "rep", "left").select("id", F.coalesce("class_id", "first").alias("class_id"), "copies")
    alone = signs.filter("words = 0 OR id IS NULL").select("id", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("copies"))
    return classes.union(alone).select(F.col("id").alias(id_col), "class_id", "copies")


def _within(rows: list[tuple[int, int, bool, str]], similarity: float) -> Iterator[tuple[int, int]]:
    """Links of the marked rows (rep, root, marked, text) with one similar row of each other set."""
    rep, root, marked, texts = (np.array(c) if i < 3 else pa.array(c, pa.string()) for i, c in enumerate(zip(*rows)))
    key, weight = tx.bags(*tx.shingles(tx.words(texts)))
    row = (key >> np.uint64(48)).astype(np.int64)
    known, at = np.unique(key & np.uint64((1 << 48) - 1), return_inverse=True)
    total = np.bincount(row, weight, len(rows))
    starts = np.searchsorted(row, np.arange(len(rows) + 1))
    own = np.zeros(len(known))
    for x in np.flatnonzero(marked):
        mine = slice(starts[x], starts[x + 1])
        own[at[mine]] = weight[mine]
        both = np.bincount(row, np.minimum(own[at], weight), len(rows))
        own[at[mine]] = 0
        near = np.flatnonzero((both >= similarity * (total + total[x] - both) - 1e-9) & (root != root[x]))
        for y in near[np.unique(root[near], return_index=True)[1]]:
            yield int(rep[x]), int(rep[y])


def _buckets(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []

        def links() -> pa.RecordBatch:
            found = list(_within(rows, similarity)) if rows else []
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            for key, *row in zip(*(batch.column(c).to_pylist() for c in ("part", "rep", "root", "outside", "text"))):
                if key != now:
                    yield links()
                    now, rows = key, []
                rows.append(tuple(row))
        yield links()

    return run


def _across(buckets: DataFrame, sets: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """Links between different sets in a bucket: texts outside its main set against all others.

    Members of a bucket meet in one task, which compares them there, so that only links
    become rows. A bucket of many members is cut into blocks that meet two by two. Buckets
    with the same members are looked at once; in those of two, the leader was compared.
    """
    placed = written(
        buckets.join(sets.select(F.col("node").alias("rep"), "root"), "rep", "left").select("band", "rep", F.coalesce("root", "rep").alias("root")), "placed"
    )
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum(F.xxhash64("rep").cast("decimal(20,0)")).alias("members"))
    mixed = (
        sizes.groupBy("band").agg(F.sum("n").alias("n"), F.sum("members").alias("members"), F.count("*").alias("sets"), F.max(F.struct("n", "root"))["root"].alias("main"))
        .filter("sets > 1 AND n > 2")
        .groupBy("members", "n").agg(F.min(F.struct("band", "main")).alias("x")).select("n", "x.*")
    )
    blocks = F.ceil(F.col("n") / BLOCK)
    rows = (
        placed.join(mixed, "band")
        .withColumn("block", F.pmod(F.xxhash64("rep"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("part"), "rep", "root", (F.col("root") != F.col("main")).alias("outside"))
    )
    met = rows.join(bodies, "rep").select("part", "rep", "root", "outside", "text")
    return met.repartition("part").sortWithinPartitions("part").mapInArrow(_buckets(similarity), "a long, b long")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, unchanged, with only the smallest id of each class of near duplicates.

    Of rows that repeat an id and its text one stays. If an id has several texts, all of them
    stay as long as one does, so that no text is lost. Rows without an id stay.
    """
    classes = near_duplicates(docs, id_col, text_col, similarity).filter(F.col(id_col).isNotNull())
    stays = F.max(F.col(id_col) == F.col("class_id")).alias("stays")
    ids = written(classes.groupBy(id_col).agg(stays, F.count("*").alias("n")).filter("NOT stays OR n > 1"), "spare")
    kept = docs.join(ids.filter("NOT stays").select(id_col), id_col, "left_anti").select(docs.columns)
    repeated = ids.filter("stays").select(id_col)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, id_col, "left_anti").union(once).select(docs.columns)
