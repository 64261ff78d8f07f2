"""Hard negatives, byte pairs and the filter audit against brute force, on small made-up rows with odd ones among them."""

import math
import os
import random
import re
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockbook.llm import hard_negatives as hn
from stockbook.llm.byte_pairs import decode_ids, encode_texts, encoder_of, vocabulary_of
from stockbook.llm.filter_audit import filter_interactions, shapley_weights

VECTORS = "vec_id long, embedding array<float>, label int, block string, codes string, anchor string"


def made_up_vectors(n=600, width=12, labels=4):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(labels + 2, width))
    found = {i: ((centres[i % len(centres)] + rng.normal(size=width) * 0.5).astype(np.float32).tolist(), int(rng.integers(labels))) for i in range(n)}
    found |= {n: found[10], n + 1: found[10], n + 2: (found[10][0], 3), n + 3: ([0.0] * width, 1), n + 10: (found[0][0][:5], 2), n + 11: ([], 2)}
    found |= {n + 4: (None, 1), n + 5: (found[1][0], None), n + 6: ([1.0, float("nan")], 1), n + 7: ([1.0, None], 1), n + 8: ([float("inf")], 0), n + 20: (found[2][0], 77)}
    return found


def mined(vectors, positives=5, negatives=3):
    held = {i: (np.floor(np.array(v, dtype=float) * 256), label) for i, (v, label) in vectors.items() if v is not None and label is not None and None not in v and np.isfinite(v).all()}

    def score(a, b):
        n = min(len(a), len(b))
        return int(a[:n] @ b[:n])

    for a in (i for i in held if i % 20 == 0):
        scores = sorted(((-score(held[a][0], v), i) for i, (v, _) in held.items() if i != a))
        for p, i in [(-s, i) for s, i in scores if held[i][1] == held[a][1]][:positives]:
            fits = [(-s, j) for s, j in scores if held[j][1] != held[a][1] and 50 * p <= -100 * s <= 95 * p]
            yield from ((a, i, rank, j, p, s) for rank, (s, j) in enumerate(fits[:negatives], 1))


@pytest.mark.parametrize("block", [16_384, 50])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", max(10, block // 5))
    vectors = made_up_vectors()
    rows = [(i, v, label, "x", None, "y") for i, (v, label) in vectors.items()]
    rows += [(None, [1.0], 1, None, None, None), rows[0], rows[40]]
    found = hn.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(4), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(mined(vectors))


def test_hard_negatives_of_nothing(spark):
    assert hn.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 20 == 0).collect() == []


def test_the_index_leaves_out_vectors_that_cannot_reach_the_threshold():
    rng = np.random.default_rng(1)
    vectors, anchors = rng.normal(size=(2000, 16)), rng.normal(size=(3, 16))
    scores = anchors @ vectors.T
    least = np.sort(scores, axis=1)[:, -5]
    places = hn.Index(vectors).reaching(anchors, least)
    assert set(np.flatnonzero((scores >= least[:, None]).any(0))) <= set(places)
    assert len(places) < 1000


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(4)
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    made = ["".join(rng.choice(letters) if rng.random() < 0.3 else rng.choice("ab  \n\t'stre1é_") for _ in range(rng.randrange(80))) for _ in range(400)]
    return [*made, "", " ", "<|endoftext|>", "a<|endoftext|> <|endoftext|><|endoftext|", "ha" * 40_000, " " * 5000 + "x", "\x00a\x00", "it's  we'll\r\n 12 ABC　", "word " * 3000]


def test_ids_and_texts_match_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_file(vocabulary), odd_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, "again", "x"), (9999, None, None)]
    coded = decode_ids(encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), vocabulary), vocabulary)
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    got = [(r.doc_id, r.ids, r.text) for r in coded.collect()]

    def key(row):
        return (row[0] is None, row[0] or 0, row[1])

    assert sorted(got, key=key) == sorted([(i, ids, library.decode(ids, skip_special_tokens=False)) for i, ids in want], key=key)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(empty, vocabulary), vocabulary).collect() == []


def test_any_ids_decode_as_in_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library, rng = Tokenizer.from_file(vocabulary), random.Random(5)
    lists = [[rng.randrange(50_257) for _ in range(rng.randrange(9))] for _ in range(300)]
    found = decode_ids(spark.createDataFrame([*enumerate(lists), (300, None)], "doc_id long, ids array<int>"), vocabulary).collect()
    assert {r.doc_id: r.text for r in found} == {i: library.decode(ids, skip_special_tokens=False) for i, ids in enumerate(lists)} | {300: None}


def test_long_texts_are_cut_where_no_piece_is(vocabulary, monkeypatch):
    monkeypatch.setattr("stockbook.llm.byte_pairs.PART_CHARS", 7)
    monkeypatch.setattr("stockbook.llm.byte_pairs.HELD_IDS", 20)
    text = "some  words \n and it's  <|endoftext|>  more, " * 5
    short, _ = encoder_of(vocabulary)([text, "", text])
    monkeypatch.undo()
    assert short.tolist() == encoder_of(vocabulary)([text, text])[0].tolist()


def test_a_vocabulary_with_other_rules_is_refused(tmp_path):
    path = tmp_path / "other.json"
    path.write_text('{"model": {"type": "WordPiece"}, "pre_tokenizer": null, "normalizer": null}')
    with pytest.raises(ValueError, match="byte-level"):
        vocabulary_of(str(path))


def test_shapley_weights_match_their_definition():
    for n in (2, 3, 5):
        for i, weights in enumerate(shapley_weights(n)):
            for coalition, weight in enumerate(weights):
                size = coalition.bit_count()
                own = math.factorial(size - 1) * math.factorial(n - size) if coalition >> i & 1 else -math.factorial(size) * math.factorial(n - size - 1)
                assert weight == (own if coalition else 0)


def audited(docs, labels):
    """Every order and step, filter by filter over the documents."""
    fails = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and (j is not None and (i is None or j < i)) for j, t, _ in docs),
        }
        fails.append((part or "", {f for f, x in own.items() if x}, *labels.get(i, (0, 0))))
    for part in {f[0] for f in fails}:
        rows, fair, found = [f[1:] for f in fails if f[0] == part], dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = list(rows)
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                fair[name] += len(gone)
                failing = sum(name in r[0] for r in rows)
                only = sum(r[0] == {name} for r in rows)
                found.append(["".join(order), step, len(left), len(gone), failing - len(gone), only, sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)])
        yield from ((part, *row, fair[row[0][row[1] - 1]]) for row in found)


def test_filter_audit_matches_every_order_run_out(spark):
    rng = random.Random(6)
    words = ["ab", "Cd", "é", "x|y", "　", "b\x0bc", *(f"w{i}" for i in range(300))]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([3, 150, 220, 450]))), rng.choice(["s", "t", None, ""])) for i in range(60)]
    docs += [(i + 100, docs[i % 7][1], "t") for i in range(30)] + [(200, None, "s"), (201, "", "s"), (202, "same " * 210, "u"), (None, docs[0][1], "s"), (203, "AB " * 100_000, "s")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 130, 2)}
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, fails int, part string").repartition(3)
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_interactions(table, marks).collect())) == sorted(audited(docs, labels))


def test_filter_audit_of_odd_tables(spark):
    none, marks = spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(none, marks).collect() == []
    twice = spark.createDataFrame([(1, "a", "s"), (1, "a", "s")], none.schema)
    rows = filter_interactions(twice, marks, filters={"X": F.lit(False)}, copies="Y").collect()
    assert {(r.filter_order, r.step, r.kept, r.removed) for r in rows} == {("XY", 1, 2, 0), ("XY", 2, 1, 1), ("YX", 1, 1, 1), ("YX", 2, 1, 0)}


def test_digests_of_the_encoding_query(spark, vocabulary, tmp_path):
    from stockbook.llm.queries import texts_encoded

    spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in texts_encoded(spark, str(tmp_path)).collect()}
    ids = encoder_of(vocabulary)(["two words"])[0].tolist()
    digest = sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert got == {1: (len(ids), digest, sha256(b"two words").hexdigest()), 2: (0, sha256(b"").hexdigest(), sha256(b"").hexdigest())}
