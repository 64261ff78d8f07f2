"""Remove passages of words that an earlier document already holds.

Level-wise doubling: windows of a few words are compared first, across all
documents.  Only where such a window repeats is the window of twice that
length (at most the wanted one) compared, until the wanted length is reached
or no candidate survives.  A long window is represented by the least hash
among its short windows, so a level sends about a quarter of its windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.llm import chunks as ch
from stockbook.llm.hashing import CHECK_BASE, WORD_BASE, Stretches, covered, sliding_min, whole_windows, word_hashes

SHORTEST = 6
RESULT = "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<first:long,last:long>>"


def level_lengths(window: int) -> list[int]:
    """Window lengths, each at most twice the one before, ending at the wanted one."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _survivors(words: np.ndarray, offsets: np.ndarray, lengths: list[int], replies: pa.Table | None, buckets: int, upto: int) -> tuple[np.ndarray, np.ndarray]:
    """Which long windows are still candidates after `upto` levels, and the keys of the next level."""
    window = lengths[-1]
    alive = whole_windows(offsets, window)
    stretches = Stretches(words, WORD_BASE)
    keys = np.zeros(0, np.uint64)
    for step, length in enumerate(lengths[: min(upto + 1, len(lengths) - 1)]):
        short = stretches.rolling(length)
        least = sliding_min(short, window - length + 1)
        chosen = np.zeros(len(short), dtype=bool)
        for shift in range(window - length + 1 if len(least) else 0):
            chosen[shift : shift + len(least)] |= alive & (short[shift : shift + len(least)] == least)
        keys, counts = np.unique(short[chosen], return_counts=True)
        if step < upto:
            repeated = (counts > 1) | ch.heard(replies, step, keys, buckets)
            alive[alive] = repeated[np.searchsorted(keys, least[alive])]
    return alive, keys


def _passages(table: pa.Table, words: np.ndarray, offsets: np.ndarray, alive: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The surviving windows' distinct contents, and for each window its content and its document's id."""
    at = np.flatnonzero(alive)
    keys = Stretches(words, WORD_BASE).rolling(window)[at]
    checks = (Stretches(words ^ (words >> np.uint64(29)), CHECK_BASE).rolling(window)[at] >> np.uint64(32)).astype(np.uint32)
    ids = ch.column(table, "doc_id").to_numpy()[np.searchsorted(offsets, at, side="right") - 1]
    order = np.lexsort((checks, keys))
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0)
    begins = order[new]
    content = np.empty(len(at), dtype=np.int64)
    content[order] = np.cumsum(new) - 1
    return keys[begins], checks[begins], ids[begins], content, ids, at


def _ask(table: pa.Table, replies: pa.Table | None, lengths: list[int], buckets: int, step: int) -> pa.Table:
    table, chunk = ch.in_order(table), table["chunk"][0].as_py()
    words, offsets = word_hashes(ch.column(table, "text"))
    alive, keys = _survivors(words, offsets, lengths, replies, buckets, step)
    if step < len(lengths) - 1:
        return ch.messages(chunk, step, keys, buckets)
    keys, checks, firsts, *_ = _passages(table, words, offsets, alive, lengths[-1])
    return ch.messages(chunk, step, keys, buckets, checks, firsts)


def _clean(table: pa.Table, replies: pa.Table, lengths: list[int], buckets: int) -> pa.Table:
    table, last = ch.in_order(table), len(lengths) - 1
    words, offsets = word_hashes(ch.column(table, "text"))
    alive, _ = _survivors(words, offsets, lengths, replies, buckets, last)
    keys, _, firsts, content, ids, at = _passages(table, words, offsets, alive, lengths[-1])
    hits = np.zeros(len(alive), dtype=bool)
    hits[at] = (ids > firsts[content]) | ch.heard(replies, last, keys, buckets)[content]
    gone = covered(hits, lengths[-1], len(words))
    n_removed = np.diff(np.append(0, np.cumsum(gone))[offsets]) if len(offsets) else offsets
    kept, spans = [], []
    for i, text in enumerate(ch.column(table, "text").cast(pa.large_binary()).fill_null(b"")):
        parts, runs = text.as_py().split(), []
        if n_removed[i]:
            drop = gone[offsets[i] : offsets[i + 1]]
            parts = [w for w, d in zip(parts, drop.tolist(), strict=True) if not d]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], drop.view(np.int8), [0]))))
            runs = [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]
        kept.append(b" ".join(parts))
        spans.append(runs)
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "n_words": pa.array(np.diff(offsets), pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "removed": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = ch.CHUNK_BYTES
) -> DataFrame:
    """Remove every word covered by a `window` of words that also starts in a document with a smaller id.

    Words are the stretches between ASCII white space, compared unchanged.
    Windows are judged on the input, not on what is left.  Returns one row
    per input row: doc_id, n_words, n_removed, kept_text (kept words joined
    by one space) and removed (positions of the first and last word of each
    removed run).

    Null, empty and short texts lose nothing.  Rows that share an id do not
    count as earlier than each other.  A row without an id counts as earlier
    than all with one, and comes back without one.  Other columns are ignored.
    """
    chunks = ch.chunk_count(docs, text_col, chunk_bytes)
    lengths = level_lengths(window)
    dealt = ch.in_chunks(docs, id_col, text_col, chunks).groupBy("chunk")

    def ask(step: int) -> DataFrame:
        if step == 0:
            return dealt.applyInArrow(lambda docs: _ask(docs, None, lengths, chunks, step), ch.MESSAGE)
        return dealt.cogroup(replies.groupBy("chunk")).applyInArrow(lambda docs, said: _ask(docs, said, lengths, chunks, step), ch.MESSAGE)

    replies = ch.answered(ask(0))
    for step in range(1, len(lengths)):
        replies = replies.union(ch.answered(ask(step)))
    cleaned = dealt.cogroup(replies.groupBy("chunk")).applyInArrow(lambda docs, said: _clean(docs, said, lengths, chunks), RESULT)
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != ch.NO_ID, F.col("doc_id")))
