"""Token ids of a corpus as compressed binary blocks that decode in parallel.

A folder holds two tables.  `frequencies` is the shared table of token
counts (id, count).  `blocks` has one row per range of document ids, rising
with them: its documents and their lengths, the coded ids, and checkpoints
with which any part of a block can be read alone.  Every row carries a
checksum of its content.
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockbook.llm import chunks as ch
from stockbook.llm.hashing import BYTE_BASE, Stretches, distinct, gathered, words_of
from stockbook.llm.rans import Block, Frequencies, decode, encode
from stockbook.llm.shared import stored
from stockbook.operators.joins import join_dimension

WORDS = "bucket int, chunk int, text binary, lengths binary, counts binary"
CODED = "chunk int, bucket int, lengths binary, ids binary"
BLOCKS = "block int, n_tokens long, lanes int, doc_ids binary, lengths binary, words binary, positions binary, states binary, checksum long"
TOKENS = "doc_id long, start long, ids binary"
COUNTS_ROW = -1
SEPARATOR, WORDS_AT_ONCE = "\x01", 128
PARTS = ("doc_ids", "lengths", "words", "positions", "states")


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _planes(values: np.ndarray) -> bytes:
    """The numbers byte plane by byte plane: the high planes are nearly empty, so files and shuffles pack them well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(parts: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    held = [np.frombuffer(p, np.uint8).reshape(size, -1).T for p in parts]
    return np.concatenate([np.zeros((0, size), np.uint8), *held]).view(kind).ravel()


def _distinct_words(docs: pa.Table):
    found = words_of(ch.column(docs, "text"))
    return found, *distinct(found.hashes)


def _send_words(docs: pa.Table, buckets: int) -> pa.Table:
    """A chunk's distinct words with their counts, packed by hash range."""
    found, keys, first, _, counts = _distinct_words(ch.in_order(docs))
    held, cuts = np.unique(ch.by_range(keys, buckets), return_index=True)
    rows: dict[str, list] = {"text": [], "lengths": [], "counts": []}
    for a, b in zip(cuts, np.append(cuts, len(keys))[1:], strict=True):
        begins, ends = found.starts[first[a:b]], found.ends[first[a:b]]
        rows["text"].append(gathered(found.data, begins, ends).tobytes())
        rows["lengths"].append(_planes((ends - begins).astype(np.int32)))
        rows["counts"].append(_planes(counts[a:b].astype(np.int64)))
    chunk = np.full(len(held), docs["chunk"][0].as_py())
    return pa.table({"bucket": pa.array(held, pa.int32()), "chunk": pa.array(chunk, pa.int32())} | {k: pa.array(v, pa.binary()) for k, v in rows.items()})


def word_ids(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words one after the other, and how many each word has.

    Words are encoded many at a time with a separator between them, as each
    call costs more than a word.  Where the separator's id turns up in a word
    too, that group is encoded word by word.
    """
    mark = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
    groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
    ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int32)]
    for group, coded in zip(groups, tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(g) for g in groups], add_special_tokens=False), strict=True):
        held = np.array(coded.ids, dtype=np.uint32)
        is_mark = np.isin(held, mark)
        if len(mark) == 1 and is_mark.sum() == len(group) - 1:
            ids.append(held[~is_mark])
            sizes.append((np.diff(np.flatnonzero(is_mark), prepend=-1, append=len(held)) - 1).astype(np.int32))
        else:
            single = [x.ids for x in tokenizer.encode_batch_fast(group, add_special_tokens=False)]
            ids.append(np.array([i for x in single for i in x], dtype=np.uint32))
            sizes.append(np.array([len(x) for x in single], dtype=np.int32))
    return np.concatenate(ids), np.concatenate(sizes)


def _encode_words(table: pa.Table, tokenizer_path: str) -> pa.Table:
    """Encode each distinct word once; a row for each chunk, and one with the bucket's token counts."""
    tokenizer = _tokenizer(tokenizer_path)
    sent = [table[c].to_pylist() for c in ("text", "lengths", "counts")]
    text, lengths, counts = b"".join(sent[0]), _from_planes(sent[1], np.int32), _from_planes(sent[2], np.int64)
    ends = np.cumsum(lengths, dtype=np.int64)
    hashes = Stretches(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), BYTE_BASE)(ends - lengths, ends)
    _, first, of, _ = distinct(hashes)
    words = [text[ends[i] - lengths[i] : ends[i]].decode() for i in first.tolist()]
    ids, sizes = word_ids(tokenizer, words)
    closes = np.cumsum(sizes, dtype=np.int64)
    uses = np.bincount(of, weights=counts, minlength=len(first)).astype(np.int64)
    totals = np.bincount(ids, weights=np.repeat(uses, sizes), minlength=1).astype(np.int64)
    used = np.flatnonzero(totals)
    rows = [(COUNTS_ROW, totals[used].tobytes(), used.astype(np.uint32).tobytes())]
    cuts = np.append(0, np.cumsum([len(x) // 4 for x in sent[1]]))
    for chunk, a, b in zip(table["chunk"].to_pylist(), cuts[:-1], cuts[1:], strict=True):
        rows.append((chunk, _planes(sizes[of[a:b]]), _planes(gathered(ids, (closes - sizes)[of[a:b]], closes[of[a:b]]))))
    return pa.table(
        {
            "chunk": pa.array([r[0] for r in rows], pa.int32()),
            "bucket": pa.array(np.full(len(rows), table["bucket"][0].as_py()), pa.int32()),
            "lengths": pa.array([r[1] for r in rows], pa.binary()),
            "ids": pa.array([r[2] for r in rows], pa.binary()),
        }
    )


def _pack_block(docs: pa.Table, coded: pa.Table, table: Frequencies, end_id: int) -> pa.Table:
    """Look the chunk's words up in what came back and code the ids of all its documents."""
    block, docs = docs["chunk"][0].as_py(), ch.in_order(docs)
    found, _, _, of, _ = _distinct_words(docs)
    said = sorted(zip(*(coded[c].to_pylist() for c in ("bucket", "lengths", "ids")), strict=True))
    sizes = _from_planes([x[1] for x in said], np.int32).astype(np.int64)
    ids = np.append(_from_planes([x[2] for x in said], np.uint32), np.uint32(end_id))
    ends = np.cumsum(sizes)
    stops = found.offsets[1:]
    begins = np.insert((ends - sizes)[of], stops, len(ids) - 1)
    closes = np.insert(ends[of], stops, len(ids))
    totals = np.append(0, np.cumsum(closes - begins))
    lengths = np.diff(totals[np.append(0, stops + np.arange(1, len(stops) + 1))])
    packed = encode(gathered(ids, begins, closes), table)
    parts = {
        "doc_ids": ch.column(docs, "doc_id").to_numpy().tobytes(),
        "lengths": lengths.tobytes(),
        "words": packed.words.tobytes(),
        "positions": packed.positions.tobytes(),
        "states": packed.states.tobytes(),
    }
    values = {"block": block, "n_tokens": packed.n, "lanes": packed.lanes} | parts | {"checksum": _checksum(parts)}
    kinds = {"block": pa.int32(), "n_tokens": pa.int64(), "lanes": pa.int32(), "checksum": pa.int64()}
    return pa.table({k: pa.array([v], kinds.get(k, pa.binary())) for k, v in values.items()})


def _checksum(parts: dict[str, bytes]) -> int:
    value = 0
    for name in PARTS:
        value = zlib.crc32(parts[name], value)
    return value


def _unpack_block(row: dict, table: Frequencies) -> pa.Table:
    if _checksum(row) != row["checksum"]:
        raise ValueError(f"block {row['block']} is damaged: its checksum differs")
    words, positions, states = (np.frombuffer(row[c], dtype=t) for c, t in (("words", np.uint32), ("positions", np.int64), ("states", np.uint64)))
    ids = decode(Block(row["n_tokens"], row["lanes"], words, positions, states), table).astype("<u4").tobytes()
    ends = np.cumsum(np.frombuffer(row["lengths"], dtype=np.int64))
    begins = np.append(0, ends)[:-1]
    return pa.table(
        {
            "doc_id": pa.array(np.frombuffer(row["doc_ids"], dtype=np.int64)),
            "start": pa.array(begins + row["base"], pa.int64()),
            "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)], pa.binary()),
        }
    )


def _in_ranges(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Deal the documents into ranges of ids with about as many rows each."""
    chunks = ch.chunk_count(docs, text_col, chunk_bytes)
    kept = ch.in_chunks(docs, id_col, text_col, 1).drop("chunk")
    place = kept.withColumn("at", F.col("doc_id").cast("double"))
    cuts = place.approxQuantile("at", [i / chunks for i in range(1, chunks)], 0.25 / chunks) if chunks > 1 else []
    if not cuts:
        return kept.select(F.lit(0).alias("chunk"), "doc_id", "text"), chunks
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(place)
    return ranged.select(F.col("range").cast("int").alias("chunk"), "doc_id", "text"), chunks


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = ch.CHUNK_BYTES
) -> None:
    """Encode every text, end each with `end_id`, and write the ids below a new folder in ascending order of ids.

    The tokenizer must treat words between white space on their own and drop
    the white space; each distinct word is then encoded once per hash range
    instead of at each use.  Null and empty texts hold the end id alone.
    Rows that share an id are ordered by text; a row without an id comes
    first.  An empty table writes no block.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ranged, chunks = _in_ranges(docs, id_col, text_col, chunk_bytes)
    dealt = ranged.groupBy("chunk")
    words = dealt.applyInArrow(lambda docs: _send_words(docs, 2 * chunks), WORDS)
    coded = stored(words.groupBy("bucket").applyInArrow(lambda sent: _encode_words(sent, tokenizer_path), CODED))
    ends = ranged.agg(F.count("*").alias("count")).select(F.lit(end_id).cast("long").alias("id"), "count")
    unused = spark.range(_tokenizer(tokenizer_path).get_vocab_size()).select("id", F.lit(0).cast("long").alias("count"))
    counts = coded.where(F.col("chunk") == COUNTS_ROW).mapInArrow(_token_counts, "id long, count long")
    counts = counts.union(ends).union(unused).groupBy("id").agg(F.sum("count").alias("count"))
    counts.coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(_frequencies(spark, folder))
    said = coded.where(F.col("chunk") != COUNTS_ROW).groupBy("chunk")
    blocks = dealt.cogroup(said).applyInArrow(lambda docs, said: _pack_block(docs, said, shared.value, end_id), BLOCKS)
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")


def _token_counts(batches):
    for batch in batches:
        for counts, ids in zip(batch["lengths"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            yield pa.record_batch({"id": np.frombuffer(ids, np.uint32).astype(np.int64), "count": np.frombuffer(counts, np.int64)})


def _frequencies(spark: SparkSession, folder: str) -> Frequencies:
    """The shared table: one row per token of the vocabulary, so its size is bounded."""
    rows = spark.read.schema("id long, count long").parquet(f"{folder}/frequencies").collect()
    counts = np.zeros(1 + max(r["id"] for r in rows), dtype=np.int64)
    counts[[r["id"] for r in rows]] = [r["count"] for r in rows]
    return Frequencies(counts)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it) and ids (little-endian unsigned 32-bit).

    Only the block totals, one row per block, are summed in order.  They join
    the coded blocks, so decoded ids are never shuffled.
    """
    table = spark.sparkContext.broadcast(_frequencies(spark, folder))
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    totals = blocks.select("block", "n_tokens").withColumn("base", F.sum("n_tokens").over(Window.orderBy("block")) - F.col("n_tokens"))

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield from _unpack_block(row, table.value).to_batches()

    placed = join_dimension(blocks, totals.select("block", "base"), "block", "inner")
    doc_id = F.when(F.col("doc_id") != ch.NO_ID, F.col("doc_id")).alias("doc_id")
    return placed.mapInArrow(unpack, TOKENS).select(doc_id, "start", "ids")
