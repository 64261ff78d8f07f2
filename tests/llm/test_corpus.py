"""The corpus operators against plain brute-force versions, on small made-up texts with odd rows."""

import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockbook.llm.components import connected_components
from stockbook.llm.contamination import benchmark_matches, tile
from stockbook.llm.line_templates import drop_recurring_lines
from stockbook.llm.mixing import find_mix, mix_sources
from stockbook.llm.near_duplicates import near_duplicates, sketch_keys
from stockbook.llm.nearest import nearest_by_product
from stockbook.llm.quality import fit_rules, with_statistics
from stockbook.llm.rans import STEPS_PER_CHECKPOINT, Frequencies, decode, encode
from stockbook.llm.repeated_bytes import remove_repeated_bytes
from stockbook.llm.repeated_passages import remove_repeated_passages
from stockbook.llm.secrets import find_secrets, pass_marks
from stockbook.llm.shared import new_folder
from stockbook.llm.token_files import read_tokens, word_ids, write_tokens

SCHEMA = "doc_id long, text string, source string, chunk string, bucket string, component string, mix string"


def made_up_texts():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeé"), 4)) for _ in range(300)]
    texts = {i: " ".join(rng.choice(words, int(rng.integers(1, 90)))) for i in range(60)}
    for i in range(60, 90):
        old = texts[int(rng.integers(0, 60))].split()
        old[int(rng.integers(0, len(old)))] = "changed"
        texts[i] = " ".join(old)
    shared = texts[3] + " " + texts[4]
    texts |= {90: f"{texts[1]} {shared}", 91: f"{shared}\n\t{texts[2]}", 92: texts[1], 93: None, 94: "", 95: " \n ", 96: "ab " * 120, 97: "Ab aB ab", 98: "ab ab ab", 99: shared * 30}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", "y", None, "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_a_window_by_window_search(docs, texts):
    seen = {}
    got = {r.doc_id: r for r in remove_repeated_passages(docs, chunk_bytes=3000).collect()}
    for i in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        gone = set()
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at : at + 13]), i) < i:
                gone.update(range(at, at + 13))
        assert got[i].kept_text == " ".join(w for at, w in enumerate(words) if at not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert sum(r["last"] - r["first"] + 1 for r in got[i].removed) == len(gone)


def test_repeated_bytes_match_a_position_by_position_search(docs, texts):
    seen = set()
    got = {r.doc_id: r for r in remove_repeated_bytes(docs, width=40, chunk_bytes=3000).collect()}
    for i in sorted(texts):
        data, gone = (texts[i] or "").encode(), set()
        for at in range(len(data) - 39):
            if data[at : at + 40] in seen:
                gone.update(range(at, at + 40))
            seen.add(data[at : at + 40])
        assert bytes(got[i].kept) == bytes(b for at, b in enumerate(data) if at not in gone)
        assert got[i].n_spans == sum(at - 1 not in gone for at in gone)


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (1, 60), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, texts, words, percent):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[a : a + words]) for a in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words, percent, chunk_bytes=3000).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}


def test_sets_are_tied_by_similarity_and_not_by_a_common_phrase():
    rng = np.random.default_rng(3)

    def hashes(n):
        return rng.integers(0, 1 << 63, n).astype(np.uint64)

    phrase = hashes(6)
    keys, _ = sketch_keys([np.append(hashes(294), phrase) for _ in range(300)], 85)
    assert len(np.unique(keys)) == len(keys)
    for size in (1, 9, 40, 90, 300, 2000):
        for _ in range(20):
            own = hashes(size)
            changed = (100 - 85) * size // (100 + 85)
            keys, of = sketch_keys([own, np.append(own[changed:], hashes(changed))], 85)
            assert len(np.intersect1d(keys[of == 0], keys[of == 1]))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.createDataFrame([(90, 80), (80, 80)], "a long, b long"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(40)} | {(90, 80), (80, 80)}


def test_coded_ids_come_back_from_any_checkpoint():
    rng = np.random.default_rng(1)
    for n in (0, 1, 63, 70_000):
        ids = np.minimum(rng.geometric(0.01, n), 999).astype(np.uint32)
        table = Frequencies(np.bincount(ids, minlength=1000))
        block = encode(ids, table)
        assert (decode(block, table) == ids).all()
        for first in range(len(block.positions)):
            at = first * STEPS_PER_CHECKPOINT * block.lanes
            assert (decode(block, table, first, first + 1) == ids[at : at + STEPS_PER_CHECKPOINT * block.lanes]).all()


def test_words_encoded_together_equal_words_encoded_alone():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = [f"word{i}" for i in range(300)] + ["é\u0301", "\u0301a", "don't", "\u00a0", "<|endoftext|>", "漢字", "x" * 5000]
    for words in ([], ["one"], plain, [*plain, "\x01", "a\x01b", "\x01\x01"]):
        ids, sizes = word_ids(tokenizer, words)
        want = [x.ids for x in tokenizer.encode_batch(words, add_special_tokens=False)]
        assert sizes.tolist() == [len(x) for x in want]
        assert ids.tolist() == [i for x in want for i in x]


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts):
    from tokenizers import Tokenizer

    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), new_folder(spark)
    write_tokens(docs, folder, path, end_id=2, chunk_bytes=3000)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in read_tokens(spark, folder).collect()}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_nearest_vectors_match_a_full_sort(spark):
    rng = np.random.default_rng(2)
    held = {i: rng.normal(size=6).tolist() for i in range(300)} | {i: [0.5] * 6 for i in range(300, 420)}
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame([*held.items(), *odd], "vec_id long, embedding array<double>").withColumn("rank", F.lit("clash"))
    codes = {i: np.floor(64 * np.array(v)).astype(int) for i, v in held.items()}
    got = {}
    for r in nearest_by_product(vectors, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: sorted(((i, int(codes[q] @ c)) for i, c in codes.items() if i != q), key=lambda x: (-x[1], x[0]))[:7] for q in codes if q % 20 == 0}


def test_lines_with_fields_share_a_template(spark):
    rows = [(i, f"Visited by user {i} from {'abcdef'[i]}-town today at noon sharp\nown words {'abcdef'[i] * 5} only {'bcdefg'[i] * 6}") for i in range(6)]
    got = {r.doc_id: r.dropped for r in drop_recurring_lines(spark.createDataFrame([*rows, (8, None), (9, ""), (None, "a b c")], "doc_id long, text string")).collect()}
    assert got == {0: [], **{i: [0] for i in range(1, 6)}, 8: [], 9: [], None: []}


def test_a_leaf_holds_many_templates(spark):
    # Notices and names made up for this test.
    names = ["".join(np.random.default_rng(i).choice(list("abcdefgh"), 6)) for i in range(40)]
    rows = [(i, f"Posted here by {n}\nSeen by {n}\nThis page was {n} today\nThis page was written by {n} and is kept for {n[::-1]} here") for i, n in enumerate(names)]
    rows += [(100 + i, f"This page was {n[::-1]} {n}\nThis page was seen {n}\nThis page was printed for {n} who then left {n[::-1]} there") for i, n in enumerate(names)]
    got = {r.doc_id: r.dropped for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: [], **{i: [0, 1, 2, 3] for i in range(1, 40)}, 100: [], **{i: [1, 2] for i in range(101, 140)}}


def test_short_lines_recur_too(spark):
    rows = [(i, f"Home\nContact us\n\n{'abcd'[i]}\nSee {'abcd'[i]}") for i in range(4)]
    got = {r.doc_id: (r.dropped, r.kept_text) for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: ([], rows[0][1]), **{i: ([0, 1], f"\n{'abcd'[i]}\nSee {'abcd'[i]}") for i in range(1, 4)}}


def test_two_copies_of_a_line_recur(spark):
    rows = [(1, "The same line of words\nSeen by one"), (2, "Seen by two\nThe same line of words")]
    got = {r.doc_id: r.dropped for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [1]}


def test_mix_reads_every_document_and_small_sources_more_often(spark, docs):
    sources = spark.createDataFrame([("a", 9000), ("b", 500), ("c", 500), ("d", 0)], "source string, tokens long")
    mix = find_mix(sources, evenness=1.0, repetitions=3.0)
    assert (9000 / 500) ** (1 - mix.exponent) == pytest.approx(3.0, rel=1e-3)
    mixed = mix_sources(docs, repetitions=2.0)
    assert mixed.select("doc_id").distinct().count() == docs.count()
    assert mixed.agg(F.max("mix.pass")).first()[0] <= 2
    assert mixed.columns == [*[c for c in docs.columns if c != "mix"], "mix"]


def test_reordered_benchmark_text_is_found(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, "x y six seven eight nine ten eleven z One two three four five q"), (2, "one two three four else"), (3, None), (4, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.tiles, r.longest) for r in benchmark_matches(docs, bench).collect()] == [(1, 7, 2, 6)]
    assert tile(np.array([0, 1, 9]), np.array([0, 1, 1]), 5) == [(0, 0, 6)]


def test_rules_tell_noise_from_prose_on_unseen_rows(spark, texts):
    rows = [(i, t, 1) for i, t in texts.items() if i < 90 and len(t) > 40] + [(1000 + i, "###!! " * (9 + i), 0) for i in range(60)]
    docs = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    scored = docs.withColumn("score", fit_rules(docs.where("doc_id % 3 > 0"), "quality").score()).where("doc_id % 3 = 0")
    assert scored.where((F.col("score") >= 0.3) != (F.col("quality") == 1)).count() == 0
    assert fit_rules(docs.where("quality = 5"), "quality").weights == ()


def test_secrets_by_pattern_and_by_randomness(spark):
    # Credentials made up for this test.
    letters = list("ABCDEFGHJKabcdefghjk0123456789")
    keys = ["".join(np.random.default_rng(i).choice(letters, 40)) for i in range(80)]
    prose = "ordinary writing continues here with ordinary words that continue " * 3
    rows = [(i, f"{prose} {keys[i]} {prose}") for i in range(80)] + [(100, 'é api_key = "abcdef12" AKIA' + "A1" * 8), (101, "token:token:abcdefgh"), (102, None)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100] == [(2, 0, 21), (23, 1, 43)] and got[101] == got[102] == []
    assert sum(got[i] == [(len(prose) + 1, 3, len(prose) + 41)] for i in range(80)) > 70
    assert pass_marks([(6, 0, 10)], 0.05) == {}


def test_few_clear_keys_are_found_in_any_table(spark):
    # Keys and names made up for this test.
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    keys = ["".join(np.random.default_rng(i).choice(letters, 64)) for i in range(10)]
    prose = "ordinary writing continues here with quite common words that just follow each other, "
    rows = [(i, f"{prose}{k}") for i, k in enumerate(keys)]
    names = [(100 + i, f"{prose}the_{'long_' * (i % 5)}name_of_some_setting_in_a_program_that_nobody_reads THE_{'OTHER_' * (i % 7)}SETTING_OF_THAT_PROGRAM") for i in range(300)]
    for table in (rows[:1], rows, rows + names):
        got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(spark.createDataFrame(table, "doc_id long, text string")).collect()}
        assert got == {i: [(len(prose), 3, len(prose) + 64)] if i < 100 else [] for i, _ in table}


def test_empty_tables(spark, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_folder(spark)
    write_tokens(no_docs, folder, path, end_id=2)
    bench = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    found = [remove_repeated_passages(no_docs), remove_repeated_bytes(no_docs), near_duplicates(no_docs), read_tokens(spark, folder), drop_recurring_lines(no_docs)]
    found += [mix_sources(no_docs), benchmark_matches(no_docs, bench), find_secrets(no_docs), with_statistics(no_docs), nearest_by_product(vectors, F.lit(True))]
    assert [df.count() for df in found] == [0] * len(found)


def test_columns_that_clash_with_working_names_are_kept(spark):
    rows = [(i, f"some words {i}", "ab"[i % 2], i, i, i, i, i, i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _source int, _at int, reads int, block int, doc int, `from` int")
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "mix"]
    assert sorted(tuple(r)[:-1] for r in mixed.collect()) == rows
    measured = with_statistics(docs.withColumn("statistics", F.lit("old")))
    assert measured.columns == [*docs.columns, "statistics"] and len(measured.first().statistics) > 1


def test_short_benchmark_texts_are_found_whole(spark):
    # Benchmark items made up for this test.
    benchmark = spark.createDataFrame([(1, "Why is water wet"), (2, "Pi"), (3, ""), (4, None), (5, "one two three four five six")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "asked why is water wet today"), (2, "why is water very wet"), (3, "pi pi pi"), (4, None), (5, ""), (6, "one two three four five six")], "doc_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.coverage) for r in benchmark_matches(docs, benchmark).collect())
    assert got == [(1, 1, 1.0), (3, 2, 1.0), (6, 5, 1.0)]
