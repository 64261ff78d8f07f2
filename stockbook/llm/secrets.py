"""Find secrets: three known patterns, and strings that look random.

Every long run of key characters is put to a battery of tests: are all
characters of its encoding equally frequent, do high and low ones alternate
as by chance, are neighbours unrelated?  Ordinary writing fails them, keys
pass.  A run that passes also needs evidence of its own: how much likelier are
its characters in a random string than in the table's ordinary text of that
encoding?  The inverse of that ratio bounds the chance that ordinary text
looks so random (Markov's inequality), so it serves as a p-value.  The share
of false finds is bounded per length class (Benjamini-Hochberg).
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockbook.llm.shared import stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
LEAST_VALUE = 6
#: A run that is too short holds no longer one, so the length can be part of the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the narrowest alphabet to the widest.
ALPHABETS = (DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", LOWER + DIGITS, UPPER + DIGITS, UPPER + LOWER, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_", UPPER + LOWER + DIGITS + "+/-_")
RANKS = tuple({c: i for i, c in enumerate(a)} for a in ALPHABETS)

#: A run with a smaller p-value in the battery isn't random; keys that use only part of an encoding's characters stay above.
NOT_RANDOM = 1e-6
#: Evidence is counted in steps of a factor of ten, up to this many.
MOST_STEPS = 60
#: Ordinary text is counted without case, as names may be written in capitals.
LETTERS = DIGITS + LOWER + "+/-_"
FOUND = "doc_id long, base array<struct<kind:int,start:int,end:int>>, runs array<struct<start:int,end:int,size:int,alphabet:int,random:boolean,known:boolean,counts:array<int>>>, ordinary array<long>"


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(codes: np.ndarray, letters: int) -> float:
    """The p-value of the battery for codes 0 to letters - 1: small if they aren't drawn evenly and independently."""
    n, free = len(codes), letters - 1
    chi = letters / n * float((np.bincount(codes, minlength=letters) ** 2).sum()) - n
    uneven = _tail(((max(chi, 1e-9) / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    high = codes >= letters / 2
    ups = int(high.sum())
    turns = 1 + int((high[1:] != high[:-1]).sum())
    mean = 1 + 2 * ups * (n - ups) / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    even = 2 * _tail(abs(turns - mean) / spread) if 0 < ups < n else 2.0 ** (1 - n)
    centred = codes - codes.mean()
    power = float((centred**2).sum())
    serial = 2 * _tail(abs(float((centred[1:] * centred[:-1]).sum()) / power) * math.sqrt(n)) if power else 0.0
    return min(1.0, 3 * min(uneven, even, serial))


def _is_random(text: str, alphabet: int) -> bool:
    ranks = RANKS[alphabet]
    return randomness(np.array([ranks[c] for c in text]), len(ranks)) >= NOT_RANDOM


def _letter_counts(text: str) -> np.ndarray:
    held = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    held[ord("a") : ord("z") + 1] += held[ord("A") : ord("Z") + 1]
    return held[np.frombuffer(LETTERS.encode(), np.uint8)]


def _scan(text: str) -> tuple[list[dict], list[dict]]:
    """The known patterns' spans, and every key-like run with the counts of its characters."""
    low = text.lower()
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE] if any(w in low for w in ASSIGN_WORDS) else []
    base += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base.sort()
    runs = []
    for m in KEY_LIKE.finditer(text):
        start, end = m.span()
        held = set(m[0])
        alphabet = next(i for i, ranks in enumerate(RANKS) if held <= ranks.keys())
        runs.append(
            {
                "start": start,
                "end": end,
                "size": min(7, (end - start).bit_length()),
                "alphabet": alphabet,
                "random": _is_random(m[0], alphabet),
                "known": any(a < end and start < b for a, _, b in base),
                "counts": _letter_counts(m[0]),
            }
        )
    return [{"kind": k, "start": a, "end": b} for a, k, b in base], runs


def _found(batches):
    kinds = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("base", pa.list_(pa.struct([(c, pa.int32()) for c in ("kind", "start", "end")]))),
            ("runs", pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "end", "size", "alphabet")] + [("random", pa.bool_()), ("known", pa.bool_()), ("counts", pa.list_(pa.int32()))]))),
            ("ordinary", pa.list_(pa.int64())),
        ]
    )
    for batch in batches:
        texts = [t.as_py() or "" for t in batch["text"]]
        both = [_scan(t) for t in texts]
        # The batch's first row has the counts of all its text outside the runs.
        ordinary = sum((_letter_counts(t) for t in texts), np.zeros(len(LETTERS), np.int64)) - sum(r["counts"] for _, runs in both for r in runs)
        counts = [ordinary, *[None] * (len(both) - 1)][: len(both)]
        yield pa.record_batch([batch["doc_id"], *(pa.array(x, kinds.field(i).type) for i, x in enumerate(([b for b, _ in both], [r for _, r in both], counts), 1))], schema=kinds)


def ordinary_text(counts: list[int]) -> list[list[float]]:
    """Per alphabet and letter: the decimal logarithm of its share in ordinary text over that in random strings."""
    tables = []
    for alphabet in ALPHABETS:
        held = Counter(alphabet.lower())
        # One more of each, so that no letter is impossible; without any text all are even.
        smooth = {c: counts[LETTERS.index(c)] + n * max(1.0, sum(counts) * 1e-4) for c, n in held.items()} if sum(counts) else dict(held)
        total = sum(smooth.values())
        tables.append([math.log10(smooth[c] / total * len(alphabet) / held[c]) if c in held else 0.0 for c in LETTERS])
    return tables


def pass_marks(runs: list[tuple[int, int, int]], false_share: float) -> dict[int, int]:
    """The least evidence per length class with at most that share of false finds.

    Rows are (length class, evidence, runs); evidence k stands for a p-value
    of 10 to the power -k at most.
    """
    by_size: dict[int, dict[int, int]] = defaultdict(dict)
    for size, evidence, n in runs:
        by_size[size][evidence] = n
    marks = {}
    for size, held in by_size.items():
        every, passing = sum(held.values()), 0
        for evidence in sorted(held, reverse=True):
            passing += held[evidence]
            if every * 10.0**-evidence <= false_share * passing:
                marks[size] = evidence
    return marks


def find_secrets(docs: DataFrame, false_share: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id and spans, an array of (kind, start, end) ordered by start, then kind.

    Offsets count code points; the end is exclusive.  Kinds 0 to 2 are the
    known patterns (a named value, an access key id, long hexadecimal), kind
    3 a random string that overlaps none of them.  What is ordinary follows
    from the table's text outside such strings; without any, no random string
    is reported.  One clear key is found in a small table as in a large one.

    Null and empty texts have no spans.  Rows without an id or with a repeated
    one are scanned like others.  Other columns are ignored.
    """
    found = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_found, FOUND))
    letters = found.where("ordinary is not null").select(F.posexplode("ordinary").alias("letter", "n")).groupBy("letter").agg(F.sum("n")).collect()
    tables = ordinary_text([n for _, n in sorted(letters)] or [0] * len(LETTERS))
    shares = F.array(*(F.array(*map(F.lit, t)) for t in tables))

    def evidence(r: Column) -> Column:
        likelier = F.aggregate(F.zip_with(r["counts"], F.get(shares, r["alphabet"]), lambda n, x: n * x), F.lit(0.0), lambda a, b: a - b)
        return F.when(r["random"], F.least(F.greatest(F.floor(likelier), F.lit(0)), F.lit(MOST_STEPS))).otherwise(0).cast("int")

    judged = F.transform(F.filter("runs", lambda r: ~r["known"]), lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"), r["size"].alias("size"), evidence(r).alias("evidence")))
    found = found.select("doc_id", "base", judged.alias("runs"))
    counts = found.select(F.inline("runs")).groupBy("size", "evidence").count()
    marks = pass_marks([tuple(r) for r in counts.collect()], false_share)
    limits = F.create_map(*(F.lit(int(x)) for pair in {0: MOST_STEPS + 1, **marks}.items() for x in pair))
    random = F.transform(
        F.filter("runs", lambda r: r["evidence"] >= F.coalesce(F.element_at(limits, r["size"]), F.lit(MOST_STEPS + 1))),
        lambda r: F.struct(r["start"].alias("start"), F.lit(3).alias("kind"), r["end"].alias("end")),
    )
    base = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["kind"].alias("kind"), b["end"].alias("end")))
    return found.select("doc_id", F.array_sort(F.concat(base, random)).alias("spans"))
