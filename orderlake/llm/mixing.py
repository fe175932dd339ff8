"""Mix sources to target weights by minimum-cost flow over membership patterns."""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.tables import written
from orderlake.llm.text import WORD_PATTERN

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Patterns are combinations of sources, solved together; far more than any mix has.
MAX_PATTERNS = 200_000
_START = object()  # where ways through the network begin; None is a source
_DIGIT = 12  # bits of a document's draw looked at in one pass


def targets(sizes: dict, weights: dict, total: float, max_repeats: int = MAX_REPEATS) -> dict:
    """Share ``total`` by weight; what a source can't give at ``max_repeats`` goes to the others."""
    fixed: dict = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left = total - sum(fixed.values())
        weight = sum(weights[s] for s in free)
        over = [s for s in free if weight and left * weights[s] / weight > max_repeats * sizes[s]]
        if not over:
            return {s: fixed[s] if s in fixed else left * weights[s] / weight if weight else 0.0 for s in sizes}
        fixed.update({s: float(max_repeats * sizes[s]) for s in over})


def route(patterns: dict[str, tuple[tuple, int]], quotas: dict, max_repeats: int = MAX_REPEATS) -> dict[str, dict]:
    """Tokens that each pattern gives to each of its sources: a minimum-cost maximum flow.

    ``patterns`` maps a name to its sources and its size. Each further repetition of a
    pattern costs more than the one before. As only repetitions cost anything, filling the
    network with one repetition after the other, each time as far as it goes, is cheapest.
    """
    flow: dict[str, dict] = {p: dict.fromkeys(sources, 0) for p, (sources, _) in patterns.items()}
    room = dict(quotas)
    holders: dict = {}
    for p, (sources, _) in patterns.items():
        for s in sources:
            holders.setdefault(s, []).append(p)
    for _ in range(max_repeats):
        for p, (sources, size) in patterns.items():
            left = size
            while left > 0:
                # the shortest way from the pattern to a source with room, moving others aside
                came: dict = {s: (p, _START) for s in sources}
                queue, end = deque(sources), _START
                while queue:
                    s = queue.popleft()
                    if room[s] > 0:
                        end = s
                        break
                    for other in holders[s]:
                        if flow[other][s] > 0:
                            for t in patterns[other][0]:
                                if t not in came:
                                    came[t] = (other, s)
                                    queue.append(t)
                if end is _START:
                    break
                way, s = [], end
                while s is not _START:
                    by, before = came[s]
                    way.append((by, before, s))
                    s = before
                moved = min([left, room[end], *(flow[by][before] for by, before, _ in way if before is not _START)])
                for by, before, s in way:
                    flow[by][s] += moved
                    if before is not _START:
                        flow[by][before] -= moved
                room[end] -= moved
                left -= moved
    return flow


def _edges(sized: DataFrame, parts: list[tuple[str, int]], seed: int) -> DataFrame:
    """How much of each document lies in the first ``part`` words of its pattern's random order.

    The place where a pattern's part ends is found digit by digit of the documents' draws,
    from sums by digit, so no pattern is ever sorted as a whole.
    """
    spark = sized.sparkSession
    edge = spark.createDataFrame([(p, n, 0) for p, n in parts], "pattern string, need long, prefix long")
    for level in range(1, 4):
        digit = F.shiftrightunsigned("draw", 64 - _DIGIT * level)
        above = F.shiftrightunsigned("draw", 64 - _DIGIT * (level - 1)) if level > 1 else F.lit(0).cast("long")
        sums = (
            sized.join(F.broadcast(edge), "pattern").filter(above == F.col("prefix"))
            .groupBy("pattern", "need", digit.alias("digit")).agg(F.sum("size").alias("size"))
        )
        before = F.sum("size").over(Window.partitionBy("pattern").orderBy("digit")) - F.col("size")
        last = sums.withColumn("before", before).filter("before <= need").groupBy("pattern").agg(F.max_by(F.struct("need", "before", "digit"), "digit").alias("x"))
        edge = spark.createDataFrame(
            last.select("pattern", (F.col("x.need") - F.col("x.before")).alias("need"), F.col("x.digit").alias("prefix")).collect(),
            "pattern string, need long, prefix long",
        )
    digit = F.shiftrightunsigned("draw", 64 - _DIGIT * 3)
    placed = sized.join(F.broadcast(edge), "pattern", "left")
    whole = F.when(F.col("need").isNull() | (digit > F.col("prefix")), 0).when(digit < F.col("prefix"), F.col("size"))
    out = placed.filter(F.col("need").isNull() | (digit != F.col("prefix"))).withColumn("extra", whole.cast("long"))
    ordered = Window.partitionBy("pattern").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    at_edge = placed.filter(digit == F.col("prefix")).withColumn("ahead", F.coalesce(F.sum("size").over(ordered), F.lit(0)))
    part = F.greatest(F.lit(0), F.least("size", F.col("need") - F.col("ahead"))).cast("long")
    return out.drop("need", "prefix").unionByName(at_edge.withColumn("extra", part).drop("need", "prefix", "ahead"))


def mix(
    docs: DataFrame,
    sources: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    weights: tuple[float, ...] | dict = WEIGHTS,
    total: int | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    carry: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """How many words of each document a mix takes: (id, size, sources, taken) per row.

    The second table holds (source, source_size, target) of each source.

    ``sources`` is an array column with the sources that hold a document; a null element is
    a source of its own. ``weights`` is a weight per source, or a list dealt out in turn to
    the sources by code point, null last. ``total`` words, by default as many as there are,
    are shared by weight; no source gives more than ``max_repeats`` times its size.

    Documents are summed by the set of their sources, and the flow decides how often each
    set is repeated. Of the last, partial repetition a seeded draw picks the documents; the
    one at its edge is taken in part, so every quota is met to the word. ``taken`` counts
    repetitions; no document is taken more than ``max_repeats`` times. Null and empty texts
    have size 0, and documents without a source are not taken. Repeated rows count each.
    ``carry`` is a further column to hand through, named ``carried``.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.array_sort(F.array_distinct(sources.cast("array<string>"))), F.array().cast("array<string>")).alias("sources"),
        F.xxhash64(F.lit(seed), F.col(id_col).cast("long"), F.col(text_col)).alias("draw"),
        *([] if carry is None else [carry.alias("carried")]),
    )
    sized = written(rows.select("*", F.to_json("sources").alias("pattern")), "sizes")
    summed = sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(summed) > MAX_PATTERNS:
        raise ValueError(f"documents have more than {MAX_PATTERNS} combinations of sources")
    patterns = {r.pattern: (tuple(r.sources), r.size) for r in sorted(summed, key=lambda r: r.pattern)}

    sizes: dict = {}
    for held, size in patterns.values():
        for s in held:
            sizes[s] = sizes.get(s, 0) + size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    if not isinstance(weights, dict):
        weights = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    whole = sum(size for held, size in patterns.values() if held) if total is None else total
    wanted = targets({s: sizes[s] for s in order}, weights, whole, max_repeats)
    flow = route(patterns, {s: round(t) for s, t in wanted.items()}, max_repeats)

    given = {p: sum(f.values()) for p, f in flow.items()}
    full = [(p, given[p] // size if size else 0) for p, (_, size) in patterns.items()]
    parts = [(p, given[p] % size) for p, (_, size) in patterns.items() if size and given[p] % size]
    copies = spark.createDataFrame(full, "pattern string, copies long")
    taken = _edges(sized, parts, seed).join(F.broadcast(copies), "pattern")
    by_source = spark.createDataFrame([(s, sizes[s], float(wanted[s])) for s in order], "source string, source_size long, target double")
    mixed = taken.select(F.col("id").alias(id_col), "size", "sources", (F.col("copies") * F.col("size") + F.col("extra")).alias("taken"), *([] if carry is None else ["carried"]))
    return mixed, by_source


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's size and target."""
    mixed, sources = mix(spark.read.parquet(f"{data_dir}/documents.parquet"), F.array("source"))
    one = mixed.withColumn("source", F.col("sources")[0])
    return one.join(F.broadcast(sources), one.source.eqNullSafe(sources.source)).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, sources: Column, id_col: str = "doc_id", text_col: str = "text", weights: tuple[float, ...] | dict = WEIGHTS, total: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``taken``: their words in the mix, repeats counted.

    Repeated rows, and rows without an id, are taken each by itself.
    """
    whole = F.struct(docs.drop("taken").columns)
    mixed, _ = mix(docs, sources, id_col, text_col, weights, total, seed=seed, carry=whole)
    return mixed.filter("taken > 0").select("carried.*", "taken")
