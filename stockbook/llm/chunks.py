"""Compare documents through small messages instead of moving their texts together.

Documents are dealt into chunks of a bounded size.  A chunk sends every
distinct hash of its content once, packed by hash range (bucket), and hears
for each whether the same hash occurs elsewhere.  However many documents
share a passage, a bucket gets it once per chunk, so no key is ever hot.
Both sides are pure functions of the input, so a lost task can run again.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
NO_ID = -(1 << 63)
SENT_BYTES = 7

MESSAGE = "bucket int, chunk int, step int, keys binary, checks binary, firsts binary"
REPLY = "chunk int, step int, bucket int, bits binary"


def chunk_count(docs: DataFrame, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Chunks needed for a table of texts, from one aggregate over their lengths."""
    size = docs.agg(F.sum(F.octet_length(text_col) + F.lit(64))).first()[0] or 0
    return max(1, -(-size // chunk_bytes))


def in_chunks(docs: DataFrame, id_col: str, text_col: str, chunks: int) -> DataFrame:
    """Columns chunk, doc_id and text; rows without an id get the smallest one."""
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    spread = F.xxhash64(doc_id, F.when(F.col(id_col).isNull(), F.col(text_col)))
    return docs.select(
        F.pmod(spread, F.lit(chunks)).cast("int").alias("chunk"), doc_id.alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )


def in_order(table: pa.Table) -> pa.Table:
    """A chunk's documents by id; texts decide between repeated ids, so every run sees one order."""
    ids = table["doc_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (np.diff(ids[order]) == 0).any():
        texts = table["text"].to_pylist()
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], texts[i] or "")), dtype=np.int64)
    return table.take(pa.array(order)).combine_chunks()


def column(table: pa.Table, name: str) -> pa.Array:
    """One column of a table as a single array."""
    held = table[name]
    return held.chunk(0) if held.num_chunks == 1 else pa.concat_arrays(held.chunks) if held.num_chunks else pa.array([], held.type)


def by_range(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key; it rises with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _planes(keys: np.ndarray) -> bytes:
    """The seven high bytes of rising keys, plane by plane: the first planes hardly change, so a shuffle packs them well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].T.tobytes()


def _from_planes(planes: bytes) -> np.ndarray:
    held = np.frombuffer(planes, np.uint8).reshape(SENT_BYTES, -1)
    keys = np.zeros((held.shape[1], 8), dtype=np.uint8)
    keys[:, :SENT_BYTES] = held.T
    return keys.view(">u8").ravel().astype(np.uint64)


def messages(chunk: int, step: int, keys: np.ndarray, buckets: int, checks: np.ndarray | None = None, firsts: np.ndarray | None = None) -> pa.Table:
    """A chunk's rising distinct keys, one row for each bucket that gets any."""
    held, begins = np.unique(by_range(keys, buckets), return_index=True)
    ends = np.append(begins, len(keys))[1:]

    def packed(values: np.ndarray | None) -> list[bytes]:
        return [b"" if values is None else values[a:b].tobytes() for a, b in zip(begins, ends, strict=True)]

    n = len(held)
    return pa.table(
        {
            "bucket": pa.array(held, pa.int32()),
            "chunk": pa.array(np.full(n, chunk), pa.int32()),
            "step": pa.array(np.full(n, step), pa.int32()),
            "keys": pa.array([_planes(keys[a:b]) for a, b in zip(begins, ends, strict=True)], pa.binary()),
            "checks": pa.array(packed(checks), pa.binary()),
            "firsts": pa.array(packed(firsts), pa.binary()),
        }
    )


def _answer(table: pa.Table) -> pa.Table:
    sent = [table[c].to_pylist() for c in ("keys", "checks", "firsts")]
    sizes = [len(k) // SENT_BYTES for k in sent[0]]
    keys = np.concatenate([_from_planes(k) for k in sent[0]])
    checks, firsts = (np.frombuffer(b"".join(x), dtype=t) for x, t in zip(sent[1:], (np.uint32, np.int64), strict=True))
    order = np.lexsort((checks, keys)) if len(checks) else np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=bool)
    new[1:] = np.diff(keys[order]) != 0
    if len(checks):
        new[1:] |= np.diff(checks[order]) != 0
    runs, begins = np.cumsum(new) - 1, np.flatnonzero(new)
    said = np.empty(len(keys), dtype=bool)
    if len(firsts):
        said[order] = firsts[order] > np.minimum.reduceat(firsts[order], begins)[runs]
    else:
        said[order] = np.diff(np.append(begins, len(keys)))[runs] > 1
    cuts = np.cumsum(sizes)[:-1]
    return pa.table(
        {
            "chunk": table["chunk"],
            "step": table["step"],
            "bucket": table["bucket"],
            "bits": pa.array([np.packbits(x).tobytes() for x in np.split(said, cuts)], pa.binary()),
        }
    )


def answered(sent: DataFrame) -> DataFrame:
    """For every key sent: does another chunk have it too?  With firsts: under a smaller first document?"""
    return sent.groupBy("bucket").applyInArrow(_answer, REPLY)


def heard(replies: pa.Table, step: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The answers for the keys a chunk sent in one step, in the order of the keys."""
    said = sorted((b, bits) for b, s, bits in zip(*(replies[c].to_pylist() for c in ("bucket", "step", "bits")), strict=True) if s == step)
    sizes = np.unique(by_range(keys, buckets), return_counts=True)[1]
    if len(said) != len(sizes):
        raise RuntimeError(f"{len(sizes)} buckets were asked and {len(said)} answered")
    return joined_bits(((bits, n) for (_, bits), n in zip(said, sizes, strict=True)))


def joined_bits(parts: Iterable[tuple[bytes, int]]) -> np.ndarray:
    held = [np.unpackbits(np.frombuffer(bits, np.uint8), count=int(n)).astype(bool) for bits, n in parts]
    return np.concatenate(held) if held else np.zeros(0, dtype=bool)
