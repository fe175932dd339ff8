"""Drop lines that repeat across documents, except in the first document that holds them.

Most lines of a corpus occur once, so only few should travel. Every task notes the hashes of
its lines in two Bloom filters: lines seen once, and lines seen at least twice. Merged over
all tasks, a line that two tasks saw once each counts as seen twice. The second filter then
goes to all tasks, and only lines that it holds, suspected repeats, are shuffled: an exact
comparison by SHA-256 tells true repeats and finds the first document of each.

A filter never misses a repeat. Filters grow with the number of lines up to a bound; beyond
it more lines are suspected by mistake and the shuffle grows, while results stay the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.tables import written
from orderlake.llm.text import pieces

#: Lines with fewer code points always stay.
MIN_CHARS = 10
#: Bits of a filter for each line, and at most (64 MB).
BITS_PER_LINE, MAX_BITS = 16, 1 << 29
#: Lines that fill more than this share of the suspected ones are joined by broadcast.
HOT_SHARE = 1e-4

_SPACE = b" \t\n\x0b\x0c\r"
_BLOCK = 1 << 13


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """What equal lines share: the line without outer white space, A-Z as a-z; None if too short."""
    key = line.strip(_SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key


def _keys(text: bytes | None, min_chars: int) -> set[bytes]:
    found = {line_key(line, min_chars) for line in (text or b"").split(b"\n")}
    found.discard(None)
    return found


def _hashes(keys: set[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


class Bloom:
    """A Bloom filter with two hash functions, the halves of a 64-bit hash."""

    def __init__(self, bits: int, data: np.ndarray | None = None):
        self.mask = np.uint64(bits - 1)
        self.data = np.zeros(bits // 8, np.uint8) if data is None else data

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for half in (hashes, hashes >> np.uint64(32)):
            at = half & self.mask
            yield (at >> np.uint64(3)).astype(np.int64), np.left_shift(1, at & np.uint64(7), dtype=np.uint64).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        first, second = ((self.data[byte] & bit) != 0 for byte, bit in self._places(hashes))
        return first & second


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for part in pieces(batch, "text"):
            yield part, part.column("text").cast(pa.binary()).to_pylist()


def _note_lines(bits: int, min_chars: int):
    """Both filters of a task's lines, in blocks; empty blocks are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = Bloom(bits), Bloom(bits)
        for _, texts in _texts(batches):
            hashes = [_hashes(_keys(text, min_chars)) for text in texts]
            found, n = np.unique(np.concatenate(hashes), return_counts=True)
            twice.add(found[(n > 1) | once.holds(found)])
            once.add(found)
        size = min(_BLOCK, len(once.data))
        blocks = [f.data.reshape(-1, size) for f in (once, twice)]
        used = np.flatnonzero(blocks[0].any(1))
        for at in range(0, len(used), 512):
            rows = used[at : at + 512]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *(pa.array([b[i].tobytes() for i in rows], pa.binary()) for b in blocks)], names=["block", "once", "twice"]
            )

    return run


def _merge_blocks(table: pa.Table) -> pa.Table:
    once = twice = 0
    for a, b in zip(table.column("once"), table.column("twice")):
        a, b = np.frombuffer(a.as_py(), np.uint8), np.frombuffer(b.as_py(), np.uint8)
        twice = twice | b | (once & a)
        once = once | a
    return pa.table({"block": table.column("block")[:1], "twice": pa.array([twice.tobytes()], pa.binary())})


def seen_twice(texts: DataFrame, min_chars: int = MIN_CHARS, max_bits: int = MAX_BITS) -> Bloom:
    """A filter that holds every line key of two or more texts, and few others.

    One task per core builds filters, so their number does not grow with the input.
    """
    spark = texts.sparkSession
    lines = texts.select(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    bits = min(max_bits, 1 << max(6, int(lines * BITS_PER_LINE).bit_length()))
    noted = texts.select("text").coalesce(spark.sparkContext.defaultParallelism)
    noted = noted.mapInArrow(_note_lines(bits, min_chars), "block long, once binary, twice binary")
    merged = noted.groupBy("block").applyInArrow(_merge_blocks, "block long, twice binary").toArrow()
    found = Bloom(bits)
    size = min(_BLOCK, len(found.data))
    for block, twice in zip(merged.column("block").to_pylist(), merged.column("twice")):
        found.data[block * size : (block + 1) * size] = np.frombuffer(twice.as_py(), np.uint8)
    return found


def _repeats(texts: DataFrame, min_chars: int, max_bits: int) -> DataFrame:
    """(doc, body, keys): the line keys that a text loses since an earlier document holds them."""
    shared = texts.sparkSession.sparkContext.broadcast(seen_twice(texts, min_chars, max_bits))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, bodies in _texts(batches):
            keys = [list(_keys(text, min_chars)) for text in bodies]
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            keys = [key for some in keys for key in some]
            hit = np.flatnonzero(shared.value.holds(_hashes(keys)))
            digests = pa.array([hashlib.sha256(keys[i]).digest() for i in hit], pa.binary())
            held = part.select(["doc", "body"]).take(pa.array(row[hit]))
            yield pa.RecordBatch.from_arrays([*held.columns, digests], names=["doc", "body", "key"])

    suspects = written(texts.mapInArrow(suspect, "doc long, body long, key binary"), "suspected-lines")
    firsts = suspects.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count("*").alias("n"))
    firsts = written(firsts.filter("first < last").drop("last"), "repeated-lines")
    # fewer than 1 / HOT_SHARE lines can exceed the share, so their table is small
    hot = F.col("n") > suspects.count() * HOT_SHARE
    known = F.broadcast(firsts.filter(hot).drop("n"))
    rest = suspects.join(known, "key", "left_anti").join(firsts.filter(~hot).drop("n"), "key")
    lost = suspects.join(known, "key").unionByName(rest).filter("doc > first")
    return lost.groupBy("doc", "body").agg(F.collect_set("key").alias("keys"))


def _keep(min_chars: int):
    def kept(text: bytes | None, lost: list[bytes] | None) -> tuple[bytes, int, int]:
        lines = (text or b"").split(b"\n")
        if not lost:
            return text or b"", len(lines), 0
        lost = set(lost)
        keys = ((line, line_key(line, min_chars)) for line in lines)
        stay = [line for line, key in keys if key is None or hashlib.sha256(key).digest() not in lost]
        return b"\n".join(stay), len(lines), len(lines) - len(stay)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _texts(batches):
            text, lines, dropped = zip(*map(kept, texts, part.column("keys").to_pylist()))
            columns = [part.column("row"), pa.array(text, pa.binary()).cast(pa.string()), pa.array(lines), pa.array(dropped)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "text", "n_lines", "n_dropped"])

    return run


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The documents without lines that a document of smaller id holds too.

    Lines end at ``\\n`` and are compared without outer white space, A-Z as a-z. Columns stay
    as they are, but for the text and two that are added or replaced: ``n_lines`` before
    dropping and ``n_dropped``. A null or empty text is one empty line and comes back empty.
    Rows that share an id count as one document, and so do those without an id, which come
    after all others; a line within one document is no repeat.
    """
    doc, body = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)), F.xxhash64(text_col)
    texts = docs.select(doc.alias("doc"), body.alias("body"), F.col(text_col).alias("text"))
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("row"), doc.alias("doc"), body.alias("body"), F.col(text_col).alias("text"))
    joined = rows.join(_repeats(texts, min_chars, max_bits), ["doc", "body"], "left").select("row", "text", "keys")
    kinds = T.StructType([rows.schema["row"]]).add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    done = joined.mapInArrow(_keep(min_chars), kinds)
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names), "n_lines", "n_dropped")


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of the text that is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
