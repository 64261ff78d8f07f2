"""Find documents that hold passages of a benchmark, also when reordered.

Greedy string tiling: matching seeds of a few words are grown to maximal
matches, found by rolling (Karp-Rabin) hashes.  The longest match is marked
again and again; marked words take no part in further matches.  The share of
a benchmark text's words that end up marked is its coverage.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.llm.chunks import column
from stockbook.llm.hashing import WORD_BASE, Stretches, whole_windows, word_hashes

FOUND = "doc_id long, item_id long, coverage double, tiles int, longest int"
ITEM_BLOCK_BYTES = 8 << 20


class Seeds(NamedTuple):
    """Benchmark texts of a bounded size, by the hashes of their seeds."""

    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray


def seeds_of(ids: list[int], texts: list[str], least: int, whole: bool = False) -> Seeds:
    """The runs of `least` words of the texts; with `whole`, only those that are a whole text."""
    words, offsets = word_hashes(pa.array(texts, pa.string()), lower=True)
    sizes = np.diff(offsets)
    at = np.flatnonzero(whole_windows(offsets, least))
    items = np.searchsorted(offsets, at, side="right") - 1
    if whole:
        at, items = at[sizes[items] == least], items[sizes[items] == least]
    hashes = Stretches(words, WORD_BASE).rolling(least)[at]
    order = np.argsort(hashes, kind="stable")
    return Seeds(hashes[order], items[order], (at - offsets[items])[order], np.array(ids, dtype=np.int64), sizes)


def tile(doc_places: np.ndarray, item_places: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (document word, item word, length) from the places where equal seeds start, longest first."""
    order = np.lexsort((item_places, doc_places - item_places))
    a, b = doc_places[order], item_places[order]
    breaks = np.flatnonzero((np.diff(a - b) != 0) | (np.diff(b) != 1)) + 1
    begins, ends = np.append(0, breaks), np.append(breaks, len(a))
    matches = [(-(int(e - s) + least - 1), int(a[s]), int(b[s])) for s, e in zip(begins, ends, strict=True)]
    heapq.heapify(matches)
    in_doc: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while matches:
        size, x, y = heapq.heappop(matches)
        free = [i for i in range(-size) if x + i not in in_doc and y + i not in in_item]
        if len(free) == -size:
            tiles.append((x, y, -size))
            in_doc.update(range(x, x - size))
            in_item.update(range(y, y - size))
            continue
        start = 0
        for i in range(1, len(free) + 1):
            if i == len(free) or free[i] != free[i - 1] + 1:
                if i - start >= least:
                    heapq.heappush(matches, (start - i, x + free[start], y + free[start]))
                start = i
    return tiles


def _covered_items(batch: pa.RecordBatch, seeds: Seeds, least: int, coverage: float) -> pa.RecordBatch:
    words, offsets = word_hashes(column(pa.table([batch["text"]], ["text"]), "text"), lower=True)
    at = np.flatnonzero(whole_windows(offsets, least))
    hashes = Stretches(words, WORD_BASE).rolling(least)[at]
    low, high = (np.searchsorted(seeds.hashes, hashes, side=s) for s in ("left", "right"))
    hit = np.flatnonzero(high > low)
    times = (high - low)[hit]
    which = np.repeat(low[hit] - np.append(0, np.cumsum(times))[:-1], times) + np.arange(times.sum())
    places = np.repeat(at[hit], times)
    docs, items = np.searchsorted(offsets, places, side="right") - 1, seeds.items[which]
    order = np.lexsort((items, docs))
    cuts = np.flatnonzero((np.diff(docs[order]) != 0) | (np.diff(items[order]) != 0)) + 1
    rows = []
    for group in np.split(order, cuts) if len(order) else []:
        doc, item = docs[group[0]], items[group[0]]
        if len(np.unique(seeds.places[which[group]])) * least < coverage * seeds.sizes[item]:
            continue
        tiles = tile(places[group], seeds.places[which[group]], least)
        share = sum(n for *_, n in tiles) / seeds.sizes[item]
        if share >= coverage:
            rows.append((batch["doc_id"][doc].as_py(), int(seeds.ids[item]), float(share), len(tiles), tiles[0][2]))
    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
    return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["doc_id", "item_id", "coverage", "tiles", "longest"])


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.5, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = ITEM_BLOCK_BYTES
) -> DataFrame:
    """Pairs of a document and a benchmark text of which it holds at least the share `coverage`.

    Tiles are runs of `least` or more equal words (A to Z lowered, split at
    ASCII white space).  Returns doc_id, item_id, coverage, tiles and longest
    (words in the longest tile).  `benchmark` has the columns item_id and
    text.  It is sent to all executors in blocks of at most `block_bytes` of
    text (or one text), each compared with all documents, so its size is not
    limited.

    A benchmark text of fewer than `least` words is found where a document
    holds it as a whole.  Null and empty texts match nothing.  Rows without an id or with
    a repeated one are compared like others.  Other columns are ignored.
    """
    held = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for ids, texts in _item_blocks(benchmark, block_bytes):
        by_size = {n: seeds_of(ids, texts, n, whole=n < least) for n in range(1, least + 1)}
        seeds = docs.sparkSession.sparkContext.broadcast({n: s for n, s in by_size.items() if len(s.hashes)})

        def match(batches: Iterator[pa.RecordBatch], seeds=seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for size, held in seeds.value.items():
                    yield _covered_items(batch, held, size, coverage)

        found = found.union(held.mapInArrow(match, FOUND))
    return found


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, size = [], [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        if texts and size + len(row.text) > block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    if texts:
        yield ids, texts
