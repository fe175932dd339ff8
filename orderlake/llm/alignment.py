"""Align the tokens that two tokenizers cut from the same texts, and count linked ids.

Tokens of both cover the same bytes. Sorted by start, a token that starts where all tokens
before it have ended begins a new group; a group is thus the shortest run of bytes that both
tokenizers cut at its ends. Two tokens are linked if their bytes overlap.

No token of either tokenizer reaches over a single space between two other characters
into the next word, so texts are encoded word by word, and words that come again in a task
are neither encoded nor aligned again. Texts are read twice: the first time to count every
pair of linked ids, the second time to look the counts up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import written
from orderlake.llm.text import pieces

#: Frequent pairs of ids whose counts every task gets; counts of others are joined.
SENT_PAIRS = 1 << 20

_CUT = re.compile(r"(?<=\S) (?=\S)")
#: A task forgets the words it knows once they have this many links.
_KNOWN_LINKS = 1 << 22
_TEXT_WORDS = 64
_STATISTICS = "n_a long, n_b long, n_groups long, n_links long"


class Vocabulary:
    """A tokenizer with the bytes of each of its ids; ``encode`` sets a space before each text."""

    def __init__(self, entries: dict[int, bytes]):
        self.bytes = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.size = np.array([len(entry) for entry in self.bytes])

    def encode(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def gives_back(self, text: str, ids: list[int]) -> bool:
        return b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode("utf-8", "replace")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """All tokens of words without outer white space and the place of the word of each.

        Many words are encoded as one text, since no token reaches over a single space. None
        if the words are not given back.
        """
        texts = [" ".join(words[i : i + _TEXT_WORDS]) for i in range(0, len(words), _TEXT_WORDS)]
        ids = list(chain.from_iterable(self.encode(texts)))
        if words and not self.gives_back(" ".join(texts), ids):
            return None
        token = np.array(ids, np.int64)
        end = np.cumsum(np.asarray(pc.binary_length(pa.array(words, pa.string())), np.int64) + 1)
        return token, np.searchsorted(end, np.cumsum(self.size[token]) - self.size[token], "right")


class ByteLevel(Vocabulary):
    """A byte-level vocabulary of a tokenizers JSON file; texts are encoded after a space."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.model = Tokenizer.from_str(vocabulary)
        self.model.encode_special_tokens = True
        # byte-level entries write visible Latin-1 characters as themselves, other bytes from 256 on
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        entries = self.model.get_vocab().items()
        super().__init__({i: bytes(byte[c] for c in entry) if all(c in byte for c in entry) else entry.encode() for entry, i in entries})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.model.encode_batch([" " + text for text in texts], add_special_tokens=False)]


class Pieces(Vocabulary):
    """A sentencepiece model that sets a space before each text and writes spaces as U+2581."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        whole = lambda i, name: bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
        super().__init__({i: whole(i, name) for i, name in enumerate(names)})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def cut_words(text: str) -> list[str]:
    """Cut a text at single spaces, which stand between other characters."""
    words = text.split(" ")
    return _CUT.split(text) if "" in words else words


def _ranges(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, n numbers each, one after the other."""
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


def groups(start: np.ndarray, end: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The group of each token: it changes where a token starts at or after all ends before it."""
    order = np.lexsort((kind, start))
    reached = np.maximum.accumulate(end[order])
    found = np.zeros(len(start), np.int64)
    found[order[1:]] = np.cumsum(start[order[1:]] >= reached[:-1])
    return found


def links(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of A and B whose bytes overlap; both are given in order."""
    first = np.searchsorted(b_end, a_start, "right")
    n = np.searchsorted(b_start, a_end, "left") - first
    return np.repeat(np.arange(len(a_start)), n), _ranges(first, n)


class _Numbers(dict):
    """Numbers words as they are first asked for, and lists those not learnt yet."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class Aligner:
    """Words met so far with their groups and linked ids, by number."""

    def __init__(self, a: Vocabulary, b: Vocabulary, named: bool = True):
        self.both, self.named = (a, b), named  # groups are written out only if ``named``
        most = max(len(a.bytes), len(b.bytes))
        # each id in decimal, followed by the mark of what comes next: an id of the same
        # tokenizer, of the other one, of the next group or of the next word
        self.marked = [f"{i}{mark}" for i in range(most) for mark in ",|;\n"]
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)  # tokens of A and B, groups, links; all 0 if not aligned
        self.pairs = np.zeros(0, np.int64)  # linked ids of all words in order, A's above 32 bits of B's

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, and the place of the first word of each text."""
        cut = [cut_words(text or "") for text in texts]
        n = np.array([len(words) for words in cut])
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64, n.sum())
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []
        return numbers, np.cumsum(n) - n

    def _tokens(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Tokens of both tokenizers with the place of their word, without words not given back."""
        inner = np.array([i for i, word in enumerate(words) if word and not (word[0].isspace() or word[-1].isspace())], np.int64)
        found = [of.encode_words([words[i] for i in inner]) for of in self.both]
        if found[0] is None or found[1] is None:  # a word is not given back: look at each
            inner, found = inner[:0], [(inner[:0], inner[:0])] * 2
        rest = np.setdiff1d(np.arange(len(words)), inner)
        alone = [words[i] for i in rest]
        ids = [of.encode(alone) for of in self.both]
        good = [i for i, word in enumerate(alone) if word and all(of.gives_back(word, some[i]) for of, some in zip(self.both, ids))]
        tokens, places = [], []
        for (token, place), some in zip(found, ids):
            n = np.array([len(some[i]) for i in good], np.int64)
            place = np.concatenate([inner[place], np.repeat(rest[good], n)])
            order = np.argsort(place, kind="stable")
            tokens.append(np.concatenate([token, np.array([t for i in good for t in some[i]], np.int64)])[order])
            places.append(place[order])
        return tokens, places

    def _learn(self, words: list[str]) -> None:
        token, word = self._tokens(words)
        end = [np.cumsum(of.size[ids]) for of, ids in zip(self.both, token)]
        start = [e - of.size[ids] for of, ids, e in zip(self.both, token, end)]
        kind = np.repeat([0, 1], [len(t) for t in token])
        group = groups(np.concatenate(start), np.concatenate(end), kind)
        a, b = links(start[0], end[0], start[1], end[1])
        self.pairs = np.concatenate([self.pairs, token[0][a] << 32 | token[1][b]])

        order = np.lexsort((kind, group))
        word_of = np.concatenate(word)[order]
        last = np.append(np.diff(group[order]) > 0, True)[: len(order)]
        count = lambda which: np.bincount(which, minlength=len(words))
        counts = np.column_stack([count(word[0]), count(word[1]), count(word_of[last]), count(word[0][a])])
        self.counts = np.concatenate([self.counts, counts])
        if not self.named:
            return
        mark = np.where(last, 2, np.append(np.diff(kind[order]), 0)[: len(order)])
        mark[last & np.append(np.diff(word_of) > 0, True)[: len(order)]] = 3
        text = iter("".join(map(self.marked.__getitem__, (np.concatenate(token)[order] * 4 + mark).tolist())).split("\n"))
        self.groups += [next(text) if n else "" for n in counts[:, 0].tolist()]

    def totals(self, numbers: np.ndarray, first: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sums of a value of each word over the words of each text; 0 for texts that cannot be aligned."""
        whole = np.logical_and.reduceat(self.counts[numbers, 0] > 0, first)
        return np.add.reduceat(values[numbers], first, axis=0) * whole[:, None]


class Tokenizers(NamedTuple):
    """Both vocabularies as read from their files, so that tasks need no files."""

    a: str
    b: bytes

    @classmethod
    def read(cls, a_file: str, b_file: str) -> Tokenizers:
        with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
            return cls(a.read(), b.read())

    def aligner(self, named: bool = True) -> Aligner:
        return Aligner(ByteLevel(self.a), Pieces(self.b), named)


def _texts(batches: Iterator[pa.RecordBatch], aligner: Aligner, forgetting: Callable[[], object] = lambda: None) -> Iterator[tuple]:
    for batch in batches:
        for part in pieces(batch, "text"):
            yield part, *aligner.read(part.column("text").to_pylist())
            if len(aligner.pairs) > _KNOWN_LINKS:
                forgetting()
                aligner.forget()


def token_groups(docs: DataFrame, tokenizers: Tokenizers, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, groups) per row: the ids of each group, as in ``5,6|7;8|9,10``, A's before B's.

    Groups are those of the text with a space before it. They are empty for null and empty
    texts, and for texts that a tokenizer does not give back byte for byte.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value.aligner()
        for part, numbers, first in _texts(batches, aligner):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(_joined(aligner, numbers, first), pa.string())], names=["id", "groups"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, rows.select("id", F.lit("").alias("groups")).schema).withColumnRenamed("id", id_col)


def _joined(aligner: Aligner, numbers: np.ndarray, first: np.ndarray) -> Iterator[str]:
    whole = np.logical_and.reduceat(aligner.counts[numbers, 0] > 0, first)
    for some, good in zip(np.split(numbers, first[1:]), whole):
        yield ";".join(map(aligner.groups.__getitem__, some.tolist())) if good else ""


def pair_counts(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """(pair, n, best): how many links hold two ids, and whether no other id of A has more with B's."""
    shared = texts.sparkSession.sparkContext.broadcast(tokenizers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, used, sent = shared.value.aligner(named=False), np.zeros(0, np.int64), []

        def sum_up() -> None:
            pair, at = np.unique(aligner.pairs, return_inverse=True)
            n = np.zeros(len(pair), np.int64)
            np.add.at(n, at, np.repeat(used, aligner.counts[:, 3]))
            sent.append(pa.RecordBatch.from_pydict({"pair": pair[n > 0], "n": n[n > 0]}))
            used.resize(0, refcheck=False)

        for _, numbers, first in _texts(batches, aligner, sum_up):
            yield from sent
            sent.clear()
            used.resize(len(aligner.counts), refcheck=False)
            whole = np.logical_and.reduceat(aligner.counts[numbers, 0] > 0, first)
            used += np.bincount(numbers[np.repeat(whole, np.diff(np.append(first, len(numbers))))], minlength=len(used))
        sum_up()
        yield from sent

    counts = written(texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    b = F.col("pair").bitwiseAND((1 << 32) - 1).alias("b")
    highest = counts.groupBy(b).agg(F.max("n").alias("highest"))  # one row per id of B at most
    return written(counts.withColumn("b", b).join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-counts")


def _frequent(counts: DataFrame, most: int) -> tuple[Column, pa.Table]:
    """The pairs above a count that at most ``most`` pairs exceed, and what tells them."""
    size = F.floor(F.log2("n") * 8).cast("int")
    held, limit = 0, 0
    for r in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += r["count"]
        if held > most:
            limit = r["size"] + 1
            break
    return size >= limit, counts.filter(size >= limit).toArrow().sort_by("pair")


class KnownCounts:
    """Counts of frequent pairs, summed over the links of each word that a task has met."""

    def __init__(self, pair: np.ndarray, n: np.ndarray, best: np.ndarray):
        self.pair, self.n, self.best = pair, np.append(n, 0), np.append(best, False)
        self.forget()

    def forget(self) -> None:
        self.sums = np.zeros((0, 3), np.int64)  # count, best links and links of rare pairs
        self.links, self.rare = 0, np.zeros(0, np.int64)

    def follow(self, aligner: Aligner) -> None:
        """Look up the links of words that are new to the aligner."""
        new, size = aligner.pairs[self.links :], aligner.counts[len(self.sums) :, 3]
        at = np.searchsorted(self.pair, new)
        rare = np.append(self.pair, -1)[at] != new
        at[rare] = len(self.pair)
        total = np.zeros((len(new) + 1, 3), np.int64)
        np.cumsum(np.column_stack([self.n[at], self.best[at], rare]), axis=0, out=total[1:])
        end = np.cumsum(size)
        self.sums = np.concatenate([self.sums, total[end] - total[end - size]])
        self.links, self.rare = len(aligner.pairs), np.concatenate([self.rare, new[rare]])

    def rest(self, numbers: np.ndarray) -> np.ndarray:
        """The rare pairs of words, in order."""
        n = self.sums[:, 2]
        numbers = numbers[n[numbers] > 0]
        return self.rare[_ranges((np.cumsum(n) - n)[numbers], n[numbers])]


def alignment_statistics(
    docs: DataFrame, tokenizers: Tokenizers, id_col: str = "doc_id", text_col: str = "text", sent_pairs: int = SENT_PAIRS
) -> DataFrame:
    """Per row: tokens, groups and links, and how common its links are in the whole corpus.

    (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256). The count of a link is
    the number of links between the same two ids in all texts; ``n_best`` links have the
    highest count of their id of B. The digest is that of ``token_groups``. Null and empty
    texts, and those that a tokenizer does not give back byte for byte, have zeros and an
    empty digest. Repeated rows count each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = pair_counts(texts, tokenizers)
    frequent, table = _frequent(counts, sent_pairs)
    shared = spark.sparkContext.broadcast((tokenizers, *(table.column(c).to_numpy() for c in ("pair", "n", "best"))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, *counts = shared.value
        aligner, known = tokenizers.aligner(), KnownCounts(*counts)
        for part, numbers, first in _texts(batches, aligner, known.forget):
            known.follow(aligner)
            total, of_rare = aligner.totals(numbers, first, aligner.counts), aligner.totals(numbers, first, known.sums)
            rest = known.rest(numbers[np.repeat(total[:, 0] > 0, np.diff(np.append(first, len(numbers))))])
            ends = np.append(0, np.cumsum(of_rare[:, 2])).astype(np.int32)
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in _joined(aligner, numbers, first)]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("id"), *map(pa.array, total.T), *map(pa.array, of_rare.T[:2]), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(ends, rest)],
                names=["row", "id", "n_a", "n_b", "n_groups", "n_links", "sum", "best", "groups_sha256", "rest"],
            )

    kinds = f"row long, id long, {_STATISTICS}, sum long, best long, groups_sha256 string, rest array<long>"
    found = written(texts.mapInArrow(look_up, kinds), "alignments")
    rest = found.select("row", F.explode("rest").alias("pair")).join(counts.filter(~frequent), "pair")
    rest = rest.groupBy("row").agg(F.sum("n").alias("rest_sum"), F.count_if("best").alias("rest_best"))
    more = lambda c: F.coalesce(c, F.lit(0))
    return found.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        (F.col("best") + more("rest_best")).alias("n_best"), (F.col("sum") + more("rest_sum")).alias("count_sum"), "groups_sha256",
    )


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level and a sentencepiece tokenizer over all documents.

    Their files lie in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return alignment_statistics(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizers)
