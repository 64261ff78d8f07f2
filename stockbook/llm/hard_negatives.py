"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

A threshold join in two passes, first for positives, then for negatives in
the score windows that the positives set.  Anchors and vectors meet in blocks.
Within a block an inverted index over the dimensions leaves out those that
can't carry a vector to the threshold alone, by the norm of what is left.
Partial scores over the index and the remaining norms rule out most vectors;
the others get their exact score.  Thresholds start high and are lowered for
the windows that are not full yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockbook.llm.chunks import column
from stockbook.llm.shared import stored

BLOCK_ANCHORS, BLOCK_VECTORS = 16_384, 16_384
ANCHORS_AT_ONCE = 64
SEGMENTS = 8
#: Shares of the largest possible score at which the search for a window starts and goes on; the last step is the window's own end.
STEPS = (0.6, 0.35, 0.15)
FOUND = "anchor_id long, window long, vec_id long, score long"
ENDLESS = float(1 << 53)


class Index:
    """Vectors of one block in an inverted index over segments of dimensions, the heaviest first."""

    def __init__(self, vectors: np.ndarray) -> None:
        heaviest = np.argsort(-(vectors**2).sum(0), kind="stable")
        self.vectors, self.order = vectors[:, heaviest], heaviest
        self.cuts = np.unique(np.linspace(0, len(heaviest), SEGMENTS + 1).astype(int))
        self.rests = self.norms_after(self.vectors)

    def norms_after(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector the norm of its dimensions from each cut on."""
        squares = np.add.reduceat(vectors**2, self.cuts[:-1], axis=1)
        return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1)), axis=1))

    def reaching(self, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Positions of all vectors that may score `least` or more with one of the anchors, and maybe some others."""
        anchors = anchors[:, self.order]
        rests = self.norms_after(anchors)
        slack = 1e-6 + 1e-9 * rests[:, 0].max(initial=0) * self.rests[:, 0].max(initial=0)
        least = least - slack
        if (least <= 0).any():
            return np.arange(len(self.vectors))
        # A vector's dimensions after its own cut can't reach the lowest threshold by themselves and stay out of the index.
        lowest = (least / np.maximum(rests[:, 0], 1e-300)).min()
        depth = (self.rests >= lowest).sum(1)
        by_depth = np.argsort(-depth, kind="stable")
        held = np.searchsorted(-depth[by_depth], -np.arange(1, len(self.cuts)), side="right")
        partial = np.zeros((len(anchors), held[0] if len(held) else 0))
        for segment, n in enumerate(held[held > 0]):
            dims = slice(self.cuts[segment], self.cuts[segment + 1])
            partial[:, :n] += anchors[:, dims] @ self.vectors[by_depth[:n], dims].T
        inside = by_depth[: partial.shape[1]]
        after = depth[inside]
        room = rests[:, after] * self.rests[inside, after]
        return np.sort(inside[(partial + room >= least[:, None]).any(0)])


def best_in_windows(
    index: Index, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray,
    lows: np.ndarray, highs: np.ndarray, same: bool, k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each window (anchor, low, high) the k best vectors of the same or of other labels: window, position, score.

    `lows` and `highs` have a row per anchor and a column per window, NaN where there is none.  Positions of
    equal scores rise, and so do ids.
    """
    norms = np.linalg.norm(anchors, axis=1)
    top = index.rests[:, 0].max(initial=0) * norms
    width = lows.shape[1]
    for step in (*STEPS, None):
        todo = np.flatnonzero(~np.isnan(lows).all(1))
        todo = todo[np.argsort(anchor_labels[todo], kind="stable")]
        for at in range(0, len(todo), ANCHORS_AT_ONCE):
            rows = todo[at : at + ANCHORS_AT_ONCE]
            ends = np.nanmin(lows[rows], axis=1)
            least = ends if step is None else np.maximum(ends, step * np.minimum(top[rows], np.nanmax(highs[rows], axis=1)))
            places = index.reaching(anchors[rows], least)
            scores = anchors[rows][:, index.order] @ index.vectors[places].T
            fits = (labels[places] == anchor_labels[rows, None]) == same
            fits &= (ids[places] != anchor_ids[rows, None]) & (scores >= least[:, None])
            for i, row in enumerate(rows):
                held = np.flatnonzero(fits[i])
                for window in np.flatnonzero(~np.isnan(lows[row])):
                    inside = held[(scores[i, held] >= lows[row, window]) & (scores[i, held] <= highs[row, window])]
                    if len(inside) < k and least[i] > lows[row, window]:
                        continue
                    best = inside[np.argsort(-scores[i, inside], kind="stable")[:k]]
                    lows[row, window] = np.nan
                    yield np.full(len(best), row * width + window), places[best], scores[i, best]


def _matrix(lists: pa.ListArray, width: int, filled: float) -> np.ndarray:
    """A row for each list, filled up at its end."""
    ends = lists.offsets.to_numpy()
    held = np.full((len(lists), width), filled)
    held[np.arange(width) < np.diff(ends)[:, None]] = lists.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
    return held


def _solve(table: pa.Table, same: bool, k: int) -> pa.Table:
    """The best of a block of vectors for the windows of a block of anchors."""
    widths = {name: max(1, pc.max(pc.list_value_length(table[name])).as_py()) for name in ("codes", "lows")}
    asked, given = (table.filter(pc.equal(table["anchor"], side)).sort_by("id") for side in (True, False))
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
    if len(asked) and len(given):
        (anchors, vectors), (anchor_ids, ids), (anchor_labels, labels) = (
            (_matrix(column(asked, "codes"), widths["codes"], 0.0), _matrix(column(given, "codes"), widths["codes"], 0.0)),
            *((asked[name].to_numpy(), given[name].to_numpy()) for name in ("id", "label")),
        )
        lows, highs = (_matrix(column(asked, name), widths["lows"], np.nan) for name in ("lows", "highs"))
        for windows, places, scores in best_in_windows(Index(vectors), ids, labels, anchors, anchor_ids, anchor_labels, lows, highs, same, k):
            found.append((anchor_ids[windows // widths["lows"]], windows % widths["lows"], ids[places], scores.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.table(dict(zip(("anchor_id", "window", "vec_id", "score"), columns, strict=True)))


def _joined(anchors: DataFrame, vectors: DataFrame, n_anchors: int, n_vectors: int, same: bool, k: int) -> DataFrame:
    """For each window of each anchor the k best vectors of every block of vectors.

    An anchor goes to each block of vectors, a vector to each block of anchors.
    """
    blocks, slots = max(1, -(-n_anchors // BLOCK_ANCHORS)), max(1, -(-n_vectors // BLOCK_VECTORS))
    own_block, own_slot = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (blocks, slots))
    every_block, every_slot = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, slots))
    none = F.array().cast("array<double>")
    asked = anchors.select(own_block.alias("block"), every_slot.alias("slot"), F.lit(True).alias("anchor"), "id", "label", "codes", "lows", "highs")
    given = vectors.select(every_block.alias("block"), own_slot.alias("slot"), F.lit(False).alias("anchor"), "id", "label", "codes", none.alias("lows"), none.alias("highs"))
    return asked.union(given).groupBy("block", "slot").applyInArrow(lambda sent: _solve(sent, same, k), FOUND)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, label: Column | None = None, positives: int = 5, negatives: int = 3,
    least_percent: int = 50, most_percent: int = 95, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Per anchor and positive, the vectors of other labels that score between two shares of the positive's score.

    Components become floor(scale * x) first; a score is the inner product
    with the anchor.  An anchor's positives are the `positives` other rows of
    its label with the highest scores.  For each, the `negatives` rows of other
    labels with the highest scores from `least_percent` to `most_percent` of
    the positive's are returned: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.  Ties go to the smaller id.

    `label` is the column `label` by default.  Rows without an id or a label,
    and vectors that are null or hold a null or non-finite component, take no
    part.  Of rows that share an id, one counts (the smallest by label, then by
    vector).  A shorter vector counts as filled up with zeros.  Where a
    positive scores below zero no row can lie between the shares.  Components
    must fit 32 bits and scores 53.  Other columns are ignored.
    """
    value = F.col(vector_col).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    label = F.col("label") if label is None else label
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), value.alias("value"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), bad.alias("bad"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("value").isNotNull() & ~F.col("bad"))
    coded = usable.select("id", "label", F.transform("value", lambda x: F.floor(x * scale).cast("int")).alias("codes"), "anchor")
    coded = stored(coded.groupBy("id").agg(F.min(F.struct("label", "codes", "anchor")).alias("row")).select("id", "row.*"))
    rows, asked = coded.agg(F.count("*"), F.count_if("anchor")).first()
    anchors = coded.where("anchor").select("id", "label", "codes")

    near = _joined(anchors.select("*", F.array(F.lit(-ENDLESS)).alias("lows"), F.array(F.lit(ENDLESS)).alias("highs")), coded, asked, rows, True, positives)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    chosen = near.withColumn("place", place).where(F.col("place") <= positives)
    chosen = stored(chosen.select("anchor_id", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    # Positives by falling score: as those below zero come last, an anchor's n-th window is that of its n-th positive.
    scores = chosen.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("scores"))
    least, most = (lambda s, percent=percent: s * percent for percent in (least_percent, most_percent))
    lows = F.transform("scores", lambda s: ((least(s) + F.pmod(-least(s), F.lit(100))) / 100).cast("double"))
    highs = F.transform("scores", lambda s: ((most(s) - F.pmod(most(s), F.lit(100))) / 100).cast("double"))
    hard = _joined(anchors.join(scores, "id").select("id", "label", "codes", lows.alias("lows"), highs.alias("highs")), coded, asked, rows, False, negatives)
    hard = hard.select("anchor_id", (F.col("window") + 1).alias("place"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    hard = hard.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return hard.join(chosen, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
