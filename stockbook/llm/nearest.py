"""Exact nearest neighbours by inner product, as a join over Voronoi cells.

Queries are grouped by their closest pivot.  From a summary of every cell
(members, radius) follows a score that the k best of all queries of a group
reach at least.  A vector is sent to a group only if its product with the
pivot leaves it a chance to reach that score.  Groups are solved in blocks
of bounded size, and the blocks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockbook.llm.chunks import column
from stockbook.llm.shared import stored

PIVOTS = 16
GROUP_QUERIES = 2048
SLOT_VECTORS = 32_768
SENT = "cell int, part int, slot int, query boolean, ids binary, codes binary"
BEST = "query_id long, vec_id long, score long"
EXACT = float(1 << 53)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point only while it holds them exactly."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if largest < EXACT:
        return queries @ vectors.T
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _read(batch: pa.RecordBatch | pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch; shorter vectors are filled up with zeros."""
    codes = column(batch if isinstance(batch, pa.Table) else pa.table(batch.columns, batch.schema.names), "codes")
    sizes = np.diff(codes.offsets.to_numpy())
    vectors = np.zeros((len(sizes), width))
    vectors[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(s) for s in sizes]) if len(sizes) else []] = codes.flatten().to_numpy()
    return batch["vec_id"].to_numpy(), vectors


def _closest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest pivot of each vector, and its distance."""
    squares = (vectors**2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(1)
    cells = squares.argmin(1)
    return cells, np.linalg.norm(vectors - pivots[cells], axis=1)


def least_scores(pivots: np.ndarray, radii: np.ndarray, counts: np.ndarray, query_radii: np.ndarray, k: int) -> np.ndarray:
    """Per group of queries: a score that at least k + 1 vectors reach for each of its queries."""
    norms = np.linalg.norm(pivots, axis=1)
    low = pivots @ pivots.T - query_radii[:, None] * (norms + radii)[None, :] - norms[:, None] * radii[None, :]
    order = np.argsort(-low, axis=1)
    enough = np.cumsum(counts[order], axis=1) > k
    found = np.take_along_axis(low, order, axis=1)
    return np.where(enough.any(1), found[np.arange(len(low)), enough.argmax(1)], -np.inf)


def _best(table: pa.Table, width: int, k: int) -> pa.Table:
    """The k best of a slot's vectors for every query of the group, ties to the smaller id."""

    def joined(query: bool) -> tuple[np.ndarray, np.ndarray]:
        rows = [(i, c) for q, i, c in zip(*(table[n].to_pylist() for n in ("query", "ids", "codes")), strict=True) if q == query]
        ids = np.frombuffer(b"".join(i for i, _ in rows), np.int64)
        order = np.argsort(ids, kind="stable")
        return ids[order], np.frombuffer(b"".join(c for _, c in rows), np.float64).reshape(-1, width)[order]

    (queries, wanted), (ids, vectors) = joined(True), joined(False)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(queries) if len(ids) else 0, 64):
        for query, scores in zip(queries[at : at + 64], _products(wanted[at : at + 64], vectors), strict=True):
            others = np.flatnonzero(ids != query)
            scores = scores[others]
            if len(scores) > k:
                bar = np.partition(scores, len(scores) - k)[len(scores) - k]
                above = np.flatnonzero(scores > bar)
                picked = np.append(above, np.flatnonzero(scores == bar)[: k - len(above)])
            else:
                picked = np.arange(len(scores))
            out.append((np.full(len(picked), query), ids[others][picked], scores[picked].astype(np.int64)))
    columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product for each query row, its own id left out.

    Components become floor(scale * x) first.  Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller id.  A query gets fewer rows
    if there are fewer other vectors.

    Rows without an id, and vectors that are null or hold a null or
    non-finite component, take no part.  A shorter vector counts as filled up
    with zeros.  Products must fit 64 bits.  Other columns are ignored.
    """
    spark, value = vectors.sparkSession, F.col(vector_col).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    codes = F.transform(value, lambda x: F.floor(x * scale).cast("double"))
    coded = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad)
    coded = stored(coded.select(F.col(id_col).cast("long").alias("vec_id"), codes.alias("codes"), F.coalesce(is_query, F.lit(False)).alias("query")))
    rows, width = coded.agg(F.count("*"), F.max(F.size("codes"))).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, 1)
    picked = coded.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("codes").collect()
    pivots = np.unique(np.array([[*r.codes, *[0.0] * (width - len(r.codes))] for r in picked]), axis=0)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, away = _closest(_read(batch, width)[1], pivots)
            yield pa.record_batch({"cell": cells.astype(np.int32), "away": away, "query": batch["query"]})

    cells = coded.mapInArrow(summarise, "cell int, away double, query boolean").groupBy("cell")
    counts, queries, radii, query_radii = (np.zeros(len(pivots)) for _ in range(4))
    for r in cells.agg(F.count("*").alias("n"), F.count_if("query").alias("q"), F.max("away").alias("r"), F.max(F.when(F.col("query"), F.col("away"))).alias("s")).collect():
        counts[r.cell], queries[r.cell], radii[r.cell], query_radii[r.cell] = r.n, r.q, r.r, r.s or 0.0
    needed = least_scores(pivots, radii, counts, query_radii, k)
    parts = np.ceil(queries / GROUP_QUERIES).astype(int)
    slots = max(1, -(-rows // SLOT_VECTORS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held = _read(batch, width)
            own, _ = _closest(held, pivots)
            slot, asks = ids % slots, batch["query"].to_numpy(zero_copy_only=False)
            reach = held @ pivots.T + np.linalg.norm(held, axis=1)[:, None] * query_radii
            out = []
            for cell in np.flatnonzero(parts):
                useful = reach[:, cell] * (1 + 1e-9 * np.sign(reach[:, cell])) + 1e-6 >= needed[cell]
                for part in range(parts[cell]):
                    asked = asks & (own == cell) & (ids // slots % parts[cell] == part)
                    for s in range(slots):
                        for query, rows in ((True, asked), (False, useful & (slot == s))):
                            if rows.any():
                                out.append((int(cell), part, s, query, ids[rows].tobytes(), held[rows].tobytes()))
            names = ("cell", "part", "slot", "query", "ids", "codes")
            kinds = (pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], names=names)

    best = coded.mapInArrow(send, SENT).groupBy("cell", "part", "slot").applyInArrow(lambda sent: _best(sent, width, k), BEST)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
