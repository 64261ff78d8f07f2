"""Remove byte strings that already start earlier in the corpus, by suffix order.

The suffixes of all documents are sorted by their first `width` bytes.  In
that order, a suffix's longest previous factor is found at its neighbours
with a smaller text position: the previous or the next one.  It reaches
`width` exactly if one of them lies in the same run of equal prefixes, so
every suffix but the earliest of its run repeats something.

No machine holds the whole suffix array.  A window's place is decided by the
least hash among its short grams, so equal windows meet in one bucket, and
neighbouring windows travel as one segment of text.  Grams that occur once
in the corpus are ruled out before any text is sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.llm import chunks as ch
from stockbook.llm.hashing import BYTE_BASE, Stretches, covered, flat, gathered, slabs, sliding_min, whole_windows

BUCKETS_PER_CHUNK = 8
SLICE = 1 << 16
SEGMENTS = "bucket int, chunk int, text binary, lengths binary, ids binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, removed array<struct<start:long,end:long>>"


def _place_mask(n: int) -> np.uint64:
    return np.uint64((1 << max(20, n.bit_length())) - 1)


def _placed(hashes: np.ndarray) -> np.ndarray:
    """The hashes' high bits above their positions, so a least value tells its first place."""
    return (hashes & ~_place_mask(len(hashes))) | np.arange(len(hashes), dtype=np.uint64)


class Runs:
    """A chunk's runs of neighbouring windows whose least gram is the same occurrence.

    Two windows of one run hold it at different distances, so equal windows
    are always in different runs.
    """

    def __init__(self, docs: pa.Table, width: int) -> None:
        self.data, self.offsets = flat(ch.column(docs, "text"))
        gram = max(1, width // 3)
        begins, ends, grams, contents = ([np.zeros(0, t)] for t in (np.int64, np.int64, np.uint64, np.uint64))
        for first, last in slabs(self.offsets):
            at = int(self.offsets[first])
            part = self.data[at : self.offsets[last]]
            inside = whole_windows(self.offsets[first : last + 1] - at, width)
            if not inside.any():
                continue
            stretches = Stretches(part.astype(np.uint64) + np.uint64(1), BYTE_BASE)
            hashes = stretches.rolling(gram)
            least = sliding_min(_placed(hashes), width - gram + 1) & _place_mask(len(hashes))
            new, done = inside.copy(), inside.copy()
            same = inside[1:] & inside[:-1] & (np.diff(least) == 0)
            new[1:] &= ~same
            done[:-1] &= ~same
            a, b = np.flatnonzero(new), np.flatnonzero(done) + 1
            begins.append(a + at)
            ends.append(b + at)
            grams.append(hashes[least[a]])
            contents.append(stretches(a, b + width - 1))
        self.begins, self.ends, self.grams, self.contents = (np.concatenate(x) for x in (begins, ends, grams, contents))

    def distinct_grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rising distinct grams, the gram of each run, and whether a gram repeats inside the chunk."""
        keys, of_run, counts = np.unique(self.grams, return_inverse=True, return_counts=True)
        return keys, of_run, counts > 1


def _ask_grams(docs: pa.Table, width: int, chunks: int) -> pa.Table:
    chunk = docs["chunk"][0].as_py()
    return ch.messages(chunk, 0, Runs(ch.in_order(docs), width).distinct_grams()[0], chunks)


def _candidates(runs: Runs, replies: pa.Table, chunks: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs whose gram repeats, in the order in which they are sent, and which of them are the first of their content."""
    keys, of_run, repeated = runs.distinct_grams()
    picked = np.flatnonzero((repeated | ch.heard(replies, 0, keys, chunks))[of_run])
    buckets = ch.by_range(runs.grams[picked], chunks * BUCKETS_PER_CHUNK)
    picked = picked[np.argsort(buckets, kind="stable")]
    sizes = (runs.ends - runs.begins)[picked].astype(np.uint64)
    content = runs.contents[picked] ^ (sizes * np.uint64(BYTE_BASE))
    order = np.lexsort((picked, content))
    first = np.ones(len(picked), dtype=bool)
    first[order[1:]] = np.diff(content[order]) != 0
    return picked, first


def _send_segments(docs: pa.Table, replies: pa.Table, width: int, chunks: int) -> pa.Table:
    chunk, docs = docs["chunk"][0].as_py(), ch.in_order(docs)
    runs = Runs(docs, width)
    picked, first = _candidates(runs, replies, chunks)
    picked = picked[first]
    held, cuts = np.unique(ch.by_range(runs.grams[picked], chunks * BUCKETS_PER_CHUNK), return_index=True)
    ids = ch.column(docs, "doc_id").to_numpy()[np.searchsorted(runs.offsets, runs.begins[picked], side="right") - 1]
    rows: dict[str, list] = {"text": [], "lengths": [], "ids": []}
    for a, b in zip(cuts, np.append(cuts, len(picked))[1:], strict=True):
        begins, ends = runs.begins[picked[a:b]], runs.ends[picked[a:b]] + width - 1
        rows["text"].append(gathered(runs.data, begins, ends).tobytes())
        rows["lengths"].append((ends - begins).astype(np.int32).tobytes())
        rows["ids"].append(ids[a:b].tobytes())
    n = len(held)
    return pa.table({"bucket": pa.array(held, pa.int32()), "chunk": pa.array(np.full(n, chunk), pa.int32())} | {k: pa.array(v, pa.binary()) for k, v in rows.items()})


def repeats_by_suffix_order(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each start, in text order: do the `width` bytes there also begin at an earlier start?

    The suffixes are ordered by their first bytes, then slice by slice in
    full.  Both sorts are stable and leave equal prefixes in text order, so
    the earliest one leads its run and every other has a smaller position
    next to it.
    """
    repeats = np.zeros(len(starts), dtype=bool)
    lead = np.zeros(len(starts), dtype=np.uint64)
    for i in range(min(8, width)):
        lead = (lead << np.uint64(8)) | text[starts + i]
    suffixes = np.argsort(lead, kind="stable")
    borders = np.append(np.flatnonzero(np.diff(lead[suffixes])) + 1, len(starts))
    at = 0
    while at < len(starts):
        end = borders[min(np.searchsorted(borders, at + SLICE), len(borders) - 1)]
        prefixes = np.lib.stride_tricks.sliding_window_view(text, width)[starts[suffixes[at:end]]].view(f"S{width}").ravel()
        order = np.argsort(prefixes, kind="stable")
        repeats[suffixes[at:end][order[1:]]] = prefixes[order[1:]] == prefixes[order[:-1]]
        at = end
    return repeats


def _sort_suffixes(table: pa.Table, width: int) -> pa.Table:
    sent = [table[c].to_pylist() for c in ("text", "lengths", "ids")]
    text, lengths, ids = (np.frombuffer(b"".join(x), dtype=t) for x, t in zip(sent, (np.uint8, np.int32, np.int64), strict=True))
    counts = [len(x) // 4 for x in sent[1]]
    chunks = np.repeat(table["chunk"].to_numpy(), counts)
    begins = np.append(0, np.cumsum(lengths, dtype=np.int64))[:-1]
    order = np.lexsort((np.arange(len(ids)), chunks, ids))
    windows = lengths.astype(np.int64) - width + 1
    starts = gathered(np.arange(len(text)), begins[order], begins[order] + windows[order])
    repeats = repeats_by_suffix_order(text, starts, width)
    place = np.append(0, np.cumsum(windows[order]))[:-1]
    back = np.empty(len(order), dtype=np.int64)
    back[order] = place
    said = gathered(repeats, back, back + windows)
    per_row = np.add.reduceat(windows, np.append(0, np.cumsum(counts))[:-1])
    bits = [np.packbits(x).tobytes() for x in np.split(said, np.cumsum(per_row)[:-1])]
    return pa.table({"chunk": table["chunk"], "step": pa.array(np.ones(len(bits)), pa.int32()), "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})


def _clean(docs: pa.Table, replies: pa.Table, width: int, chunks: int) -> pa.Table:
    docs = ch.in_order(docs)
    runs = Runs(docs, width)
    picked, first = _candidates(runs, replies, chunks)
    sizes = (runs.ends - runs.begins)[picked]
    sent = picked[first]
    buckets = ch.by_range(runs.grams[sent], chunks * BUCKETS_PER_CHUNK)
    cuts = np.unique(buckets, return_index=True)[1]
    totals = np.add.reduceat(sizes[first], cuts) if len(cuts) else cuts
    said = sorted((b, bits) for b, s, bits in zip(*(replies[c].to_pylist() for c in ("bucket", "step", "bits")), strict=True) if s == 1)
    answers = ch.joined_bits((bits, n) for (_, bits), n in zip(said, totals, strict=True))
    hits = np.zeros(max(0, len(runs.data) - width + 1), dtype=bool)
    every = gathered(np.arange(len(hits), dtype=np.int32), runs.begins[picked], runs.ends[picked])
    repeats = np.ones(len(every), dtype=bool)
    repeats[np.repeat(first, sizes)] = answers
    hits[every] = repeats
    gone = covered(hits, width, len(runs.data))
    removed = np.append(0, np.cumsum(gone))[runs.offsets]
    kept, spans = [], []
    for a, b, n in zip(runs.offsets[:-1].tolist(), runs.offsets[1:].tolist(), np.diff(removed).tolist(), strict=True):
        drop = gone[a:b]
        kept.append((runs.data[a:b][~drop] if n else runs.data[a:b]).tobytes())
        edges = np.flatnonzero(np.diff(np.concatenate(([0], drop.view(np.int8), [0])))) if n else np.zeros(0, np.int64)
        spans.append([{"start": x, "end": y} for x, y in edges.reshape(-1, 2).tolist()])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": pa.array(np.diff(runs.offsets), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()),
            "n_spans": pa.array([len(x) for x in spans], pa.int64()),
            "kept": pa.array(kept, pa.binary()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        }
    )


def remove_repeated_bytes(
    docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = ch.CHUNK_BYTES
) -> DataFrame:
    """Remove every byte covered by a string of `width` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at an earlier start in
    the same document; the two strings may overlap.  Strings are judged on
    the input, not on what is left, and never cross documents.  Returns one
    row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept (the remaining bytes, which may cut a character) and removed
    (start and end of each run).

    A null text is empty; texts shorter than `width` lose nothing.  Among rows
    that share an id, the smaller text counts as earlier.  A row without an id
    counts as earlier than all with one.  Other columns are ignored.
    """
    chunks = ch.chunk_count(docs, text_col, chunk_bytes)
    dealt = ch.in_chunks(docs, id_col, text_col, chunks).groupBy("chunk")
    grams = ch.answered(dealt.applyInArrow(lambda docs: _ask_grams(docs, width, chunks), ch.MESSAGE))
    segments = dealt.cogroup(grams.groupBy("chunk")).applyInArrow(lambda docs, said: _send_segments(docs, said, width, chunks), SEGMENTS)
    repeats = segments.groupBy("bucket").applyInArrow(lambda sent: _sort_suffixes(sent, width), ch.REPLY)
    cleaned = dealt.cogroup(grams.union(repeats).groupBy("chunk")).applyInArrow(lambda docs, said: _clean(docs, said, width, chunks), RESULT)
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != ch.NO_ID, F.col("doc_id")))
