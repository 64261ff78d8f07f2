"""Which filter removes what, in any order: an exact audit of filters that overlap.

A document fails some of the filters.  Counting documents by the set of
filters they fail gives what every coalition of filters removes together.
Differences of coalitions are then the removals of each step in each order,
and a filter's fair share (its Shapley value) is the solution of a least
squares problem over all coalitions.  Only these counts ever meet; no text is
moved.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockbook.llm.shared import stored

WORD = "([^ \\t-\\r]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STEP_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: str = "text") -> dict[str, Column]:
    """Four conditions under which a text fails; a null text counts as empty.

    A: under 200 words.  B: fewer than half of its words are distinct.
    C: over 2 % of its characters are capitals (A to Z).  D: it holds one of
    the characters # $ % & * |.
    """
    held = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(held, F.lit(WORD), 1)

    def odd(words: Column) -> Column:
        return F.struct((F.size(words) < 200).alias("few"), (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("repeated"))

    # The words are found once; a transform over one element names them for both conditions.
    counted = F.transform(F.array(words), odd)[0]
    capitals = F.length(held) - F.length(F.translate(held, CAPITALS, ""))
    return {"A": counted["few"], "B": counted["repeated"], "C": 100 * capitals > 2 * F.length(held), "D": held.rlike("[#$%&*|]")}


def shapley_weights(n: int) -> list[list[int]]:
    """For each of n players, the factor of each coalition's value in n! times the player's Shapley value.

    The values minimise the squared error of "a coalition is worth the sum of
    its members", weighted by the Shapley kernel, while all of them together
    must sum to the whole coalition's worth.  The normal equations with that
    constraint are solved in exact fractions, once for all coalitions.
    """
    everyone = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + everyone + 1) for _ in range(n + 1)]
    for coalition in range(1, everyone):
        members = [i for i in range(n) if coalition >> i & 1]
        kernel = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += kernel
            rows[i][n + 1 + coalition] += kernel
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + everyone] = Fraction(1)
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [[int(x * factorial(n)) for x in rows[i][n + 1 :]] for i in range(n)]


def _failures(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Documents counted by part and by the set of filters they fail (a bit each, the last one for later copies)."""
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    digest = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("content"),
        bits.alias("fails"),
    )
    # Rows without an id find no label; their own second key keeps them from meeting in one task.
    digest = digest.withColumn("spread", F.when(F.col("id").isNull(), F.xxhash64("content")).otherwise(0))
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("spread"))
    marks = marks.agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    known = digest.join(marks, ["id", "spread"], "left").na.fill(0, ["good", "toxic"]).drop("spread")
    known = stored(known)

    first = F.min(F.struct(F.col("id").isNull(), "id", "part", "fails", "good", "toxic")).alias("first")
    firsts = known.groupBy("content").agg(first).select("first.part", "first.fails", "first.good", "first.toxic")
    copies = 1 << len(filters)
    counts = (F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    everything = known.groupBy("part", (F.col("fails") + copies).alias("fails")).agg(*counts)
    spared = firsts.groupBy("part", "fails").agg(*counts)
    wrongly = spared.select("part", (F.col("fails") + copies).alias("fails"), *(-F.col(c) for c in ("n", "good", "toxic")))
    return everything.union(spared).union(wrongly)


def filter_interactions(
    docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str = "E", id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """What each filter removes at each step of every order in which the filters can run.

    `filters` maps one-letter names to conditions under which a row of `docs`
    fails (`text_filters` by default).  One further filter, named by `copies`,
    fails every document whose text a document with a smaller id has too,
    whether that one is removed or not.  `labels` has an id, `quality` and
    `toxic`.

    Returns one row per part (value of `part_col`, null as empty string),
    filter_order and step (from 1), with counts of the part's documents: kept
    after the step, removed by it, redundant (fail its filter, but were removed
    earlier), unique_fails (fail no other filter), good_lost and toxic_lost
    (removed here and labelled quality = 1 or toxic = 1), and shapley (removed
    by its filter, summed over all orders).

    A null text is an empty one.  Of rows equal in id and text, one counts as
    the first and the others as copies; rows without an id come last and have
    no label.  Several labels of one id count as good or toxic if one of them
    is.  Empty tables give no rows.  Other columns are ignored.
    """
    filters = text_filters(text_col) if filters is None else filters
    names = "".join([*filters, copies])
    n, everyone = len(names), (1 << len(names)) - 1

    def lost(count: str) -> Column:
        """By coalition: the documents that it removes."""
        return F.array(*(F.sum(F.when(F.col("fails").bitwiseAND(s) != 0, F.col(count)).otherwise(0)) for s in range(everyone + 1)))

    failures = _failures(docs, labels, filters, id_col, text_col, part_col)
    parts = failures.groupBy("part").agg(F.sum("n").alias("total"), lost("n").alias("lost"), lost("good").alias("good"), lost("toxic").alias("toxic"))
    fair = [sum((w * F.col("lost")[s] for s, w in enumerate(weights) if w), F.lit(0)) for weights in shapley_weights(n)]
    parts = parts.withColumn("shares", F.array(*fair))

    orders = F.explode(F.array(*(F.lit("".join(p)) for p in permutations(names)))).alias("filter_order")
    steps = parts.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    places = F.transform(F.split("filter_order", ""), lambda letter: F.instr(F.lit(names), letter) - 1)
    bits = F.transform("places", lambda place: F.get(F.array(*(F.lit(1 << i) for i in range(n))), place))
    steps = steps.withColumn("places", places).withColumn("bits", bits)
    before = F.aggregate(F.slice("bits", 1, F.col("step") - 1), F.lit(0), lambda total, bit: total + bit)
    steps = steps.withColumn("own", F.get("bits", F.col("step") - 1)).withColumn("before", before).withColumn("after", F.col("before") + F.col("own"))

    def removed(count: str) -> Column:
        return F.get(count, F.col("after")) - F.get(count, F.col("before"))

    values = (
        F.col("total") - F.get("lost", F.col("after")),
        removed("lost"),
        F.get("lost", F.col("own")) - removed("lost"),
        F.get("lost", F.lit(everyone)) - F.get("lost", F.lit(everyone) - F.col("own")),
        removed("good"),
        removed("toxic"),
        F.get("shares", F.get("places", F.col("step") - 1)),
    )
    return steps.select("part", "filter_order", "step", *(v.cast("long").alias(name) for name, v in zip(STEP_COUNTS, values, strict=True)))
