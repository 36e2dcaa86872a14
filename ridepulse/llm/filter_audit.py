"""What each of several document filters removes, for every order in which they can run.

Documents are first counted by the set of filters that they fail. All orders, sorted by
their letters, have ranks: an order's rank is its number in the factorial system (its
Lehmer code). A set of failed filters is removed at a given step by a given filter in all
orders that share their first letters up to there, and those have neighbouring ranks. So
each set adds its documents to a few intervals of ranks: plus at the start, minus after the
end. One running sum over the ranks then gives what every order removes at every step.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\f\r"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: short, repetitive, in capitals, with signs of markup or code."""
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.split(trimmed, "[ \t\n\x0b\f\r]+")
    n_words = F.when(F.length(trimmed) > 0, F.size(words)).otherwise(0)
    n_distinct = F.when(F.length(trimmed) > 0, F.size(F.array_distinct(words))).otherwise(0)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": n_words < 100,
        "B": 100 * n_distinct < 80 * n_words,
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_sets(
    docs: DataFrame, filters: dict[str, Column], copies: str, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "part"
) -> DataFrame:
    """Documents counted by part and by the set of filters that they fail.

    ``filters`` are conditions on ``docs``; the letter ``copies`` stands for one more, which a
    document fails if a smaller id has the same text. ``labels`` has one row for each labelled
    ``doc_id`` and boolean columns, its marks; marked documents are counted too, and a document
    without a row has no mark. Returns part, failed (a bit for each letter in alphabetical
    order), documents and a count for each mark. A null text is an empty one. A null id is
    neither smaller nor larger than others; rows with equal ids aren't copies of each other.
    """
    marks = [c for c in labels.columns if c != doc_id]
    letters = sorted([*filters, copies])
    bits = sum((F.when(F.coalesce(c, F.lit(False)), 1 << letters.index(k)).otherwise(0) for k, c in filters.items()), F.lit(0))
    keys = ["digest", "part", "failed", *marks]
    narrow = docs.select(
        F.col(doc_id).alias("id"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"), F.col(part).alias("part"),
        bits.cast("int").alias("failed"),
    ).join(labels.withColumnRenamed(doc_id, "id"), "id", "left").fillna(False, marks)
    # Equal texts are counted before they meet, so that a text with many copies is a few rows.
    rows = narrow.groupBy("id", *keys).agg(F.count(F.lit(1)).alias("n"))
    alike = rows.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("id").isNotNull(), F.col("n"))).alias("with_id"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
    )
    first = F.min("first.id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.id") == first, F.col("first.n")).otherwise(0)
    copied = alike.withColumn("copies", F.coalesce(F.col("with_id") - originals, F.lit(0)))
    both = F.array(
        F.struct(F.col("failed").alias("failed"), (F.col("n") - F.col("copies")).alias("documents")),
        F.struct((F.col("failed") + (1 << letters.index(copies))).alias("failed"), F.col("copies").alias("documents")),
    )
    counted = copied.select("part", *marks, F.inline(both))
    return counted.groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"), *[F.sum(F.when(F.col(m), F.col("documents")).otherwise(0)).alias(m) for m in marks]
    )


def removals(filters: int) -> list[tuple[int, int, int, int]]:
    """(failed set, step from 1, first rank, rank after the last) of every interval of orders that remove a set alike."""
    found = []

    def extend(passed: tuple[int, ...], rank: int) -> None:
        left = [f for f in range(filters) if f not in passed]
        width = factorial(len(left) - 1)
        for place, f in enumerate(left):
            low = rank + place * width
            # Any failed set that holds f and none of the filters before it.
            others = [g for g in left if g != f]
            for chosen in range(1 << len(others)):
                failed = (1 << f) + sum(1 << g for i, g in enumerate(others) if chosen >> i & 1)
                found.append((failed, len(passed) + 1, low, low + width))
            if others:
                extend((*passed, f), low)

    extend((), 0)
    return found


def audit_orders(counts: DataFrame, letters: str, marks: list[str]) -> DataFrame:
    """Every order of the filters and each of its steps, for each part of ``counts`` (see :func:`failed_sets`).

    ``letters`` names the filters in alphabetical order, at most seven. Returns part,
    filter_order, step, kept, removed, redundant (documents that the step's filter would have
    removed, had none before done so), unique_fails (documents that only this filter finds), for
    each mark the number of marked documents removed, as ``<mark>_lost``, and shapley: what the
    filter removes in all orders together. No documents, no rows.
    """
    if not 1 <= len(letters) <= 7 or list(letters) != sorted(set(letters)):
        raise ValueError("letters must be one to seven different ones in alphabetical order")
    n, orders = len(letters), ["".join(p) for p in permutations(letters)]
    measures = ["documents", *marks]
    intervals = counts.sparkSession.createDataFrame(removals(n), "failed int, step int, low int, high int")
    # A fixed table for the number of filters; it doesn't grow with the documents.
    ends = counts.join(F.broadcast(intervals), "failed").select(
        "part", "step", F.inline(F.array(
            F.struct(F.col("low").alias("rank"), *[F.col(m) for m in measures]),
            F.struct(F.col("high").alias("rank"), *[(-F.col(m)).alias(m) for m in measures]),
        ))
    )
    changes = ends.groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in measures])

    def failing(i: int) -> Column:
        return F.sum(F.when(F.col("failed").bitwiseAND(1 << i) != 0, F.col("documents")).otherwise(0))

    def only(i: int) -> Column:
        return F.sum(F.when(F.col("failed") == 1 << i, F.col("documents")).otherwise(0))

    parts = counts.groupBy("part").agg(
        F.sum("documents").alias("all"),
        F.array(*[failing(i) for i in range(n)]).alias("failing"), F.array(*[only(i) for i in range(n)]).alias("only"),
    )
    steps = parts.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1)))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(n)))
    )
    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    summed = steps.join(changes, ["part", "step", "rank"], "left").select(
        "part", "rank", "step", "all", "failing", "only",
        *[F.coalesce(F.sum(m).over(by_rank), F.lit(0)).alias(m) for m in measures],
    )
    order = F.get(F.lit(orders), F.col("rank"))
    named = summed.withColumn("filter_order", order).withColumn("filter", F.instr(F.lit(letters), F.col("filter_order").substr(F.col("step"), F.lit(1))) - 1)
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return named.select(
        "part", "filter_order", "step",
        (F.col("all") - F.sum("documents").over(so_far)).alias("kept"),
        F.col("documents").alias("removed"),
        (F.get("failing", F.col("filter")) - F.col("documents")).alias("redundant"),
        F.get("only", F.col("filter")).alias("unique_fails"),
        *[F.col(m).alias(f"{m}_lost") for m in marks],
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
