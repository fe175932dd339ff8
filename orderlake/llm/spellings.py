"""Group spelling variants: rare words with the frequent word one letter away.

Two words are near if one inserted, deleted or replaced letter tells them apart. To find
all near pairs without comparing all words, the shorter word of a pair gives two disjoint
chunks, its halves, and the longer one its grams of that size. One edit leaves one half
whole, and it stands in the other word at the same place or one further. Words that meet at
a shared chunk are then compared letter by letter.

Chunks that very many words share would make large groups. They are told apart further by
the rest of the word with one letter left out, so that few words meet however common a half is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import written

#: Words are runs of these characters, with A-Z as a-z.
LETTERS = "A-Za-zÀ-ÿ"
MIN_CHARS, MIN_COUNT, RATIO = 6, 5, 5
#: A chunk is split further if more words hold it than this number and than this share of all.
HOT_WORDS, HOT_SHARE = 64, 1e-5

_RUN = re.compile(f"[{LETTERS}]+")
_SENT_WORDS = 1 << 19


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): words of at least ``min_chars`` letters that occur ``min_count`` times or more."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                lower = (text.as_py() or b"").lower().decode("utf-8", "replace")
                seen.update(word for found in _RUN.finditer(lower) if len(word := found.group()) >= min_chars)
                if len(seen) >= _SENT_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    counted = docs.select(text_col).mapInArrow(counts, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _keys(longer: int) -> Column:
    """Both halves of words with ``longer`` letters less, as such a word and this one share them.

    ``rest`` is what the shared half leaves of this word.
    """
    size, word = F.length("word") - longer, F.col("word")
    half = F.floor(size / 2).cast("int")
    head, tail = F.substring(word, F.lit(1), half), F.substring(word, half + 1 + longer, size)
    key = lambda side, chunk: F.concat_ws(":", size.cast("string"), F.lit(side), chunk)
    return F.array(
        F.struct(key("head", head).alias("key"), F.substring(word, half + 1, size + longer).alias("rest")),
        F.struct(key("tail", tail).alias("key"), F.substring(word, F.lit(1), half + longer).alias("rest")),
    )


def _gaps(rest: str = "rest") -> Column:
    """What is left of a text without its first, second, ... letter, with the letter's number."""
    cut = lambda i: F.concat(F.substring(F.col(rest), F.lit(1), i - 1), F.substring(F.col(rest), i + 1, F.length(rest)))
    return F.transform(F.sequence(F.lit(1), F.length(rest)), lambda i: F.struct(i.alias("i"), cut(i).alias("left")))


def near_words(words: DataFrame, hot_words: int = HOT_WORDS) -> DataFrame:
    """Each pair of distinct words (a, b) that one letter tells apart, once, with their numbers n_a and n_b."""
    signed = lambda longer: words.select("word", "n", F.lit(longer).alias("longer"), F.inline(_keys(longer)))
    chunks = signed(0)
    grams = chunks.union(signed(1).filter(F.length("word") > 1))
    sizes = chunks.groupBy("key").count()
    # fewer than 1 / HOT_SHARE keys can exceed the share, so their table is small
    hot = written(sizes.filter(F.col("count") > F.greatest(F.lit(hot_words), F.lit(2 * words.count() * HOT_SHARE))).select("key"), "common-chunks")

    def split(rows: DataFrame, gaps: Column) -> DataFrame:
        common = rows.join(F.broadcast(hot), "key").select("word", "n", "key", F.explode(gaps).alias("gap"))
        finer = common.select("word", "n", F.concat_ws(":", "key", F.col("gap.i").cast("string"), "gap.left").alias("key"))
        return rows.join(F.broadcast(hot), "key", "left_anti").select("word", "n", "key").union(finer)

    whole = F.array(F.struct(F.lit(0).alias("i"), F.col("rest").alias("left")))
    unnumbered = F.transform(_gaps(), lambda gap: F.struct(F.lit(0).alias("i"), gap["left"].alias("left")))
    a = split(chunks, F.concat(whole, _gaps())).select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = split(grams, F.when(F.col("longer") == 1, unnumbered).otherwise(_gaps())).select("key", F.col("word").alias("b"), F.col("n").alias("n_b"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return a.join(b, "key").filter(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b", "n_a", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's forms lead, two, four, eight ... steps at a time."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("end"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("end", "root").alias("root")), "roots")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: float = RATIO
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts.

    ``form`` is the most frequent near word, of equally frequent ones the first in
    code-point order, if it is at least ``ratio`` times as frequent as the word, else null.
    ``root`` is where forms lead from the word in the end, the word itself if it has none.
    ``n`` and ``form_n`` count occurrences, ``n_near`` the near words. Null and empty texts
    have no words; repeated rows count each.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or words could be forms of each other")
    words = written(word_counts(docs, text_col, min_chars, min_count), "words")
    pairs = near_words(words)
    both = pairs.toDF("word", "near", "n", "near_n").union(pairs.select("b", "a", "n_b", "n_a"))
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    best = best.select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.order")).alias("form_n"))
    near = written(best, "near-words")
    formed = near.filter(F.col("form_n") >= ratio * F.col("n")).select("word", "form", "form_n")
    return (
        words.join(near.select("word", "n_near"), "word", "left").join(formed, "word", "left").join(_roots(formed), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
