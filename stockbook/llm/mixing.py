"""Mix sources to target weights by raising their shares to a power.

The exponent (an inverse temperature) is found by bisection.  At 1 the mix
is as the data are; towards 0 all sources weigh the same and small ones are
read more often.  Each source is cut into blocks; every pass reads its
blocks in a new order, and the last pass stops when the budget is used.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockbook.llm.shared import stored

BLOCKS = 4096
POINTS = 15
ROUNDS = 6


class Mix(NamedTuple):
    exponent: float
    #: The sum of all shares raised to the exponent.
    norm: float
    tokens: float
    budget: float


def find_mix(sources: DataFrame, evenness: float, repetitions: float, budget: float | None = None) -> Mix:
    """The flattest mix within both limits, for a table of sources with their tokens.

    `evenness` limits the entropy of the weights, as a share of the largest
    possible one; sources that are more even already stay as they are.
    `repetitions` limits how often a source is read.  Without a
    budget it is the least with which every source is read in full.  Each
    round narrows the exponent to a sixteenth with one small aggregate.
    """
    used = sources.where("tokens > 0")
    total, n = used.agg(F.sum("tokens").cast("double"), F.count("*")).first()
    if not n:
        return Mix(1.0, 1.0, 0.0, 0.0)
    share = F.log(F.col("tokens") / F.lit(total))

    def measured(exponents: list[float]) -> list[tuple[float, float, float]]:
        """Entropy, most repetitions and norm for each exponent."""
        columns = []
        for a in exponents:
            power = F.exp(a * share)
            columns += [F.sum(power), F.sum(power * a * share), F.max((a - 1) * share), F.min((a - 1) * share)]
        got, found = used.agg(*columns).first(), []
        for i in range(0, len(got), 4):
            norm, weighted, high, low = got[i : i + 4]
            most = math.exp(high - low) if budget is None else budget / total * math.exp(high) / norm
            found.append((math.log(norm) - weighted / norm, most, norm))
        return found

    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        points = [low + (high - low) * i / (POINTS + 1) for i in range(POINTS + 2)]
        fits = [h <= evenness * math.log(n) + 1e-12 and most <= repetitions for h, most, _ in measured(points)]
        first = fits.index(True) if True in fits else len(points) - 1
        low, high = points[max(0, first - 1)], points[first]
    norm = measured([high])[0][2]
    least = used.agg(F.min((high - 1) * share)).first()[0]
    return Mix(high, norm, total, total * norm / math.exp(least) if budget is None else budget)


def mix_sources(
    docs: DataFrame,
    evenness: float = 0.95,
    repetitions: float = 4.0,
    budget: float | None = None,
    tokens: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    out: str = "mix",
) -> DataFrame:
    """Repeat or leave out documents so that sources get their mixed weights.

    All columns are kept; the struct column `out` (it replaces one of that
    name) has pass (from 1) and place, by which the mix is to be read: all
    sources run through it evenly.  `tokens` counts a document's tokens; by
    default its words.  A source's last pass ends within half a block of its
    share of the budget.  Without a budget no document is left out.

    Null sources are a source of their own.  Documents without tokens follow
    their source's blocks; a source without any token is read once.
    """
    words = F.regexp_count(text_col, F.lit(r"\S+")) if tokens is None else tokens
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    keyed = docs.select(F.col(source_col).cast("string").alias("source"), block.alias("block"), F.coalesce(words, F.lit(0)).cast("long").alias("tokens"))
    blocks = stored(keyed.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")))
    sources = stored(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("blocks")))
    mix = find_mix(sources, evenness, repetitions, budget)

    share = F.col("all") / F.lit(max(mix.tokens, 1.0))
    reads = F.when(F.col("all") > 0, F.lit(mix.budget / mix.norm) * F.pow(share, F.lit(mix.exponent)) / F.col("all")).otherwise(1.0)
    reads = F.round(reads, 9)
    passes = sources.select("source", F.col("tokens").alias("all"), "blocks").withColumn("reads", reads).withColumn("pass", F.explode(F.expr("sequence(1, greatest(1, cast(ceil(reads) as int)))")))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    planned = (
        blocks.alias("b")
        .join(passes.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
        .select("b.source", "b.block", "b.tokens", "p.all", "p.blocks", "p.reads", "p.pass")
        .withColumn("before", F.sum("tokens").over(order) - F.col("tokens") / 2)
        .withColumn("rank", F.row_number().over(order))
        .where((F.col("pass") <= F.col("reads")) | (F.col("before") < (F.col("reads") - F.col("pass") + 1) * F.col("all")))
    )
    place = (F.col("pass") - 1 + (F.col("rank") - 0.5) / F.col("blocks")) / F.greatest("reads", F.lit(1.0))
    planned = planned.groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("pass", place.alias("place")))).alias("reads"))
    # The documents travel as one column, so that none of theirs can clash with the plan's.
    held = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.drop(out).columns)).alias("doc"), F.col(source_col).cast("string").alias("from"), block.alias("at"))
    joined = held.join(planned, F.col("from").eqNullSafe(F.col("source")) & (F.col("at") == F.col("block")))
    return joined.select("doc.*", F.explode("reads").alias(out))
