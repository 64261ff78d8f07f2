"""Group documents whose sets of word n-grams are similar, without missing a pair.

Parity sketches: every n-gram hash is XORed into one cell of its document's
sketch, so each n-gram that only one of two documents has changes one cell
at most.  The number of cells that differ is thus a lower bound of the
symmetric difference.  Similar documents of a size band differ in at most d
n-grams; with d + 1 cells, one cell at least must be equal (pigeonhole).
Documents that share a cell are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockbook.llm import chunks as ch
from stockbook.llm.components import connected_components
from stockbook.llm.hashing import WORD_BASE, Stretches, mix, whole_windows, word_hashes
from stockbook.llm.shared import Replaced, stored

PARITY_WORDS = 8
PARITY = [f"parity_{i}" for i in range(PARITY_WORDS)]
SETS = "doc_id long, n_shingles long, copy_of long, cells array<long>, shingles array<long>, " + ", ".join(f"{c} long" for c in PARITY)
SALTS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))
CENTRES_GROW = 32
DEALS, LARGE = 4, 64


def most_differences(sizes: np.ndarray, tops: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams at most are in only one of two similar sets: one of the given size, one no larger than the top."""
    return (sizes + np.minimum(tops, 100 * sizes // percent)) * (100 - percent) // (100 + percent)


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last size of each band, the cells of its sketches, and how many n-grams a cell needs to count.

    Similar sets lie in one band or in neighbouring ones.  A cell with a
    single n-gram would tie all documents that use a common phrase, so large
    sets join on cells of two n-grams or more.  Cells are added until nearly
    every set has more good cells than a similar one can change.
    """
    firsts = [1]
    while firsts[-1] <= largest or len(firsts) < 4:
        firsts.append(max(firsts[-1] + 1, -(-100 * firsts[-1] // percent)))
    firsts.append(max(firsts[-1] + 1, -(-100 * firsts[-1] // percent)))
    sizes = np.array(firsts, dtype=np.int64)
    tops, lows = sizes[1:] - 1, np.append(1, sizes[:-2])
    fewest = np.where(lows >= LARGE, 2, 1)
    within = lows + (tops - lows) * np.arange(9)[:, None] // 8
    differences = most_differences(within, tops, percent)
    cells = differences.max(axis=0) + 1
    for _ in range(5):  # room for twice the usual deviation from the mean
        load = within / cells
        poor = cells * np.exp(-load) * np.where(fewest > 1, 1 + load, 1)
        needed = np.ceil(differences + 1 + poor + 2 * np.sqrt(poor)).max(axis=0).astype(np.int64)
        cells = np.where(differences.max(axis=0) > 0, needed, 1)
    return sizes[:-1], tops, cells, fewest


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text the rising distinct hashes of its n-grams of words; a shorter text is one n-gram."""
    words, offsets = word_hashes(texts, lower=True)
    stretches = Stretches(words, WORD_BASE)
    grams = stretches.rolling(n)[whole_windows(offsets, n)]
    counts = np.diff(offsets)
    ends = np.cumsum(np.maximum(counts - n + 1, 0))
    whole = stretches(offsets[:-1], offsets[1:]) ^ mix(counts.astype(np.uint64))
    return [np.unique(grams[max(0, e - c + n - 1) : e]) if c >= n else whole[i : i + min(c, 1)] for i, (c, e) in enumerate(zip(counts.tolist(), ends.tolist(), strict=True))]


def _cells(elements: np.ndarray, owners: np.ndarray, cells: np.ndarray, salt: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sketches one after the other: each cell's parity word, how many elements it holds, and where each sketch begins."""
    begins = np.append(0, np.cumsum(cells))
    slots = begins[owners] + (mix(elements ^ salt) % cells[owners].astype(np.uint64)).astype(np.int64)
    words = np.zeros(begins[-1], dtype=np.uint64)
    np.bitwise_xor.at(words, slots, elements)
    return words, np.bincount(slots, minlength=begins[-1]), begins


def sketch_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two similar sets share at least one, and the set each key belongs to.

    Cells that hold next to nothing say too little to join on.  A set with
    too many of them is dealt into cells anew: two similar sets either share
    a good cell or are both dealt again.  Sets that fail in all deals, which
    happens at low percentages only, get keys for every poor cell, so that
    sets which are equal there still share one.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    used = np.flatnonzero(sizes)
    if not len(used):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    firsts, tops, band_cells, fewest = size_bands(percent, int(sizes.max()))
    own_band = np.searchsorted(firsts, sizes[used], side="right") - 1
    keys, of = [], []
    for step in (0, 1):
        left, band = used, own_band + step
        elements, owners = np.concatenate([sets[i] for i in used]), np.repeat(np.arange(len(used)), sizes[used])
        for deal in range(DEALS):
            cells = band_cells[band]
            words, counts, starts = _cells(elements, owners, cells, SALTS[0] + np.uint64(deal))
            owner = np.repeat(np.arange(len(left)), cells)
            place = mix((band[owner] << 40).astype(np.uint64) + np.uint64(deal << 32) + (np.arange(len(words)) - starts[owner]).astype(np.uint64))
            good = counts >= fewest[band][owner]
            keys.append(mix(words + place)[good])
            of.append(left[owner[good]])
            unsure = np.bincount(owner[good], minlength=len(left)) <= most_differences(sizes[left], tops[band], percent)
            if deal < DEALS - 1:
                again = unsure[owners]
                elements, owners = elements[again], (np.cumsum(unsure) - 1)[owners[again]]
                left, band = left[unsure], band[unsure]
                if not len(left):
                    break
        else:
            for slot in np.flatnonzero(~good & unsure[owner]):
                i = owner[slot]
                last, _, _ = _cells(sets[left[i]], np.zeros(len(sets[left[i]]), np.int64), cells[i : i + 1], SALTS[1])
                keys.append(mix(last + mix(place[slot] + np.arange(1, len(last) + 1, dtype=np.uint64))))
                of.append(np.full(len(last), left[i]))
    return np.concatenate(keys), np.concatenate(of)


def parity_bits(sets: list[np.ndarray]) -> np.ndarray:
    """Per set 512 parities of its hashes; as many bits of two sets differ as hashes do, at most."""
    elements = np.concatenate([np.zeros(0, np.uint64), *sets])
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    spots = mix(elements ^ SALTS[1])
    words = np.zeros(len(sets) * PARITY_WORDS, dtype=np.uint64)
    np.bitwise_xor.at(words, owners * PARITY_WORDS + (spots >> np.uint64(61)).astype(np.int64), np.uint64(1) << (spots & np.uint64(63)))
    return words.reshape(-1, PARITY_WORDS)


def _sketched(docs: pa.Table, n: int, percent: int) -> tuple[pa.Table, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The chunk in order, its sets, each document's first copy in the chunk, and the keys of the first copies."""
    docs = ch.in_order(docs)
    sets = shingle_sets(ch.column(docs, "text"), n)
    known = ch.column(docs, "doc_id").to_numpy() != ch.NO_ID
    sums = np.array([s.sum(dtype=np.uint64) if len(s) and k else i for i, (s, k) in enumerate(zip(sets, known, strict=True))], dtype=np.uint64)
    _, first, of = np.unique(np.stack([sums, np.array([len(s) * k for s, k in zip(sets, known, strict=True)], np.uint64)]), axis=1, return_index=True, return_inverse=True)
    copy_of = first[of.ravel()]
    own = (copy_of == np.arange(len(sets))) & known
    keys, owners = sketch_keys([s if o else s[:0] for s, o in zip(sets, own, strict=True)], percent)
    return docs, sets, copy_of, keys, owners


def _ask(docs: pa.Table, n: int, percent: int, chunks: int) -> pa.Table:
    return ch.messages(docs["chunk"][0].as_py(), 0, np.unique(_sketched(docs, n, percent)[3]), chunks)


def _candidates(docs: pa.Table, replies: pa.Table, n: int, percent: int, chunks: int) -> pa.Table:
    docs, sets, copy_of, keys, owners = _sketched(docs, n, percent)
    distinct, of, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = ((counts > 1) | ch.heard(replies, 0, distinct, chunks))[of]
    order = np.argsort(owners[shared], kind="stable")
    cuts = np.searchsorted(owners[shared][order], np.arange(len(sets) + 1))
    held = keys[shared][order].view(np.int64)
    sizes = [len(s) if b > a else 0 for s, a, b in zip(sets, cuts[:-1], cuts[1:], strict=True)]
    kept = [s for s, k in zip(sets, sizes, strict=True) if k]
    shingles = np.concatenate(kept).view(np.int64) if kept else np.zeros(0, np.int64)
    ids = ch.column(docs, "doc_id").to_numpy()
    parity = parity_bits(sets).view(np.int64)
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "copy_of": pa.array(ids[copy_of], pa.int64()),
            "cells": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(held, pa.int64())),
            "shingles": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(shingles, pa.int64())),
        }
        | {c: pa.array(parity[:, i]) for i, c in enumerate(PARITY)}
    )


def may_be_similar(parity: list[str], left: str, right: str, percent: int) -> Column:
    """Bits that differ are at most the n-grams that differ, and similar sets have few of those."""
    differ = sum(F.bit_count(F.col(f"{c}{left}").bitwiseXOR(F.col(f"{c}{right}"))) for c in parity)
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"n_shingles{left}") + F.col(f"n_shingles{right}"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    held = sets.where(F.size("cells") > 0)

    def side(name: str, *columns: str) -> DataFrame:
        return held.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    near = may_be_similar(PARITY, "_a", "_b", percent)
    close = stored(pairs.join(side("a", "n_shingles", *PARITY), "a").join(side("b", "n_shingles", *PARITY), "b").where(near).select("a", "b"))
    # Only sets of these pairs are moved.
    held = held.join(close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    alike = 100 * both >= percent * (F.size("shingles_a") + F.size("shingles_b") - both)
    return close.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b").where(alike).select("a", "b")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = ch.CHUNK_BYTES
) -> DataFrame:
    """Group documents by links between similar ones.

    A document's set holds its distinct n-grams of `words` words (A to Z
    lowered, split at ASCII white space); a shorter text is one n-gram.  Two
    documents are linked if 100 * |intersection| >= percent * |union|.
    Returns one row per input row: doc_id, n_shingles (size of its set) and
    component_id (the smallest id that links reach, its own included).

    Each document is compared with the smallest one that it shares a sketch
    cell with.  In every group that shares a cell and is still split, members
    are compared with one centre, then only members of different components
    with 31 further centres, 992 more, and so on until no two components are
    left or every member has been a centre.  Most groups of copies end after
    the first round, and no possible link is skipped.

    Null and empty texts have an empty set and link with nothing.  Rows that
    share an id are one document for links.  A row without an id links with
    nothing and has no component.  Other columns are ignored.
    """
    chunks = ch.chunk_count(docs, text_col, chunk_bytes)
    dealt = ch.in_chunks(docs, id_col, text_col, chunks).groupBy("chunk")
    replies = ch.answered(dealt.applyInArrow(lambda docs: _ask(docs, words, percent, chunks), ch.MESSAGE))
    sets = stored(dealt.cogroup(replies.groupBy("chunk")).applyInArrow(lambda docs, said: _candidates(docs, said, words, percent, chunks), SETS))

    # Only documents and their cells go from round to round, and only cells that still hold documents of different components.
    version = Replaced(docs.sparkSession)
    active = sets.select("doc_id", F.explode("cells").alias("cell"))
    labels = sets.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).limit(0)
    links = None
    done, upto = 0, 0
    while True:
        known = active.withColumn("component", F.col("doc_id")) if links is None else active.join(labels, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", "cell", F.coalesce("component", "doc_id").alias("component")
        )
        # Cells with the same members make the same pairs, so one of them is enough.  An id that rows share leaves no trace in the XOR, but one in the sum.
        member = F.xxhash64("doc_id")
        members = [F.count("*").alias("n"), F.bit_xor(member).alias("mixed"), F.sum(F.shiftright(member, 32)).alias("summed")]
        split = known.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"), *members)
        open_cells = split.where((F.col("low") < F.col("high")) & (F.col("n") > done))
        open_cells = open_cells.groupBy("low", "high", "n", "mixed", "summed").agg(F.min("cell").alias("cell")).select("cell", "low")
        known = version.store(known.join(open_cells, "cell"))
        if known.isEmpty():
            break
        if not upto:
            # Most copies are settled by the smallest document that they share a cell with.
            pairs = known.groupBy(F.col("doc_id").alias("b")).agg(F.min("low").alias("a")).where("a < b").select("a", "b")
        else:
            # Parity bits rule out most pairs before they are made.
            sketched = known.join(sets.where(F.size("cells") > 0).select("doc_id", "n_shingles", *PARITY), "doc_id")
            place = F.dense_rank().over(Window.partitionBy("cell").orderBy("doc_id"))
            centres = sketched.withColumn("place", place).where(F.col("place") <= upto).where(F.col("place") > done)
            centres = centres.select("cell", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "n_shingles", *PARITY)))
            near = may_be_similar(PARITY, "", "_a", percent)
            pairs = centres.join(sketched, "cell").where((F.col("component_a") != F.col("component")) & near)
            pairs = pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id").alias("b")).distinct()
        found = stored(_similar(pairs, sets, percent))
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = connected_components(links)
        active = known.select("doc_id", "cell")
        done, upto = upto, max(1, upto * CENTRES_GROW)

    component = F.when(F.col("doc_id") != ch.NO_ID, F.coalesce("component", "copy_of"))
    return sets.join(labels, F.col("copy_of") == F.col("node"), "left").select(
        F.when(F.col("doc_id") != ch.NO_ID, F.col("doc_id")).alias("doc_id"), "n_shingles", component.alias("component_id")
    )
