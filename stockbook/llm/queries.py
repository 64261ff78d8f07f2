"""Named queries of the corpus operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.llm.byte_pairs import encode_texts
from stockbook.llm.contamination import benchmark_matches
from stockbook.llm.filter_audit import filter_interactions
from stockbook.llm.hard_negatives import hard_negatives
from stockbook.llm.line_templates import drop_recurring_lines
from stockbook.llm.mixing import mix_sources
from stockbook.llm.near_duplicates import near_duplicates
from stockbook.llm.nearest import nearest_by_product
from stockbook.llm.quality import fit_rules, with_statistics
from stockbook.llm.repeated_bytes import remove_repeated_bytes
from stockbook.llm.repeated_passages import remove_repeated_passages
from stockbook.llm.secrets import KINDS, find_secrets
from stockbook.llm.shared import new_folder, stored
from stockbook.llm.token_files import read_tokens, write_tokens

TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
END_ID = 2
GOOD_ENOUGH = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many an earlier document already holds, and a digest of the rest."""
    found = remove_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")


def bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many repeat a string that starts earlier, and a digest of the rest."""
    found = remove_repeated_bytes(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of 4-word shingles and its group of documents linked at 0.85 or more."""
    return near_duplicates(table(spark, folder, "documents"), words=4, percent=85)


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of a table of documents, read the files back, and digest each document's ids."""
    folder = new_folder(spark)
    write_tokens(docs, folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    read = read_tokens(spark, folder)
    return read.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def tokens_written(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where its token ids start in the corpus, how many there are, and their checksum."""
    return token_digests(spark, table(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the known kinds of secrets, a digest of their spans, and all spans with random strings."""
    found = find_secrets(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        name = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [counted(kind) for kind in range(3)]
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their ids; their labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score by rules learned from the labels of the others."""
    docs = stored(with_statistics(table(spark, folder, "documents").select("doc_id", "text")).drop("text"))
    known = docs.join(table(spark, folder, "labels").where(~held_out()).select("doc_id", "quality"), "doc_id")
    score = fit_rules(known, "quality").score()
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))


def leaked_benchmark_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold half or more of a benchmark text, also in another order."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def recurring_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped because their template recurs, and a digest of the rest."""
    found = drop_recurring_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"), "dropped")


def sources_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """The reading plan of a flatter mix of sources: each document as often as its source is read."""
    mixed = mix_sources(table(spark, folder, "documents"), evenness=0.95, repetitions=2.0)
    return mixed.select("doc_id", "source", F.col("mix.pass").alias("pass"), F.col("mix.place").alias("place"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest integer inner product for every twentieth vector."""
    return nearest_by_product(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def negatives_mined(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector and each of its 5 best positives, 3 vectors of other labels that score half as high or more.

    The label of every seventh vector moves on by one, so that near vectors carry different labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, label)


def texts_encoded(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of byte-pair tokens, and digests of their ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    coded = encode_texts(table(spark, folder, "documents"), path, round_trip=True)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def filters_audited(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, at each step of every order."""
    return filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))
