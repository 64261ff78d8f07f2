"""From raw documents to token files: the corpus operators applied one after the other.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps; the last one returns a digest of the token ids it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.llm.contamination import benchmark_matches
from stockbook.llm.mixing import mix_sources
from stockbook.llm.near_duplicates import near_duplicates
from stockbook.llm.quality import fit_rules, with_statistics
from stockbook.llm.queries import GOOD_ENOUGH, table, token_digests
from stockbook.llm.shared import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    labelled = with_statistics(docs.select("doc_id", "text").join(labels, "doc_id")).select("quality", "statistics")
    score = fit_rules(labelled, "quality").score("_statistics")
    return with_statistics(docs, name="_statistics").where(score >= GOOD_ENOUGH).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold half or more of a benchmark text."""
    leaks = benchmark_matches(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources up to half as often again; none is left out."""
    return mix_sources(docs, repetitions=1.5).select(docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids and digest them as read back."""
    return token_digests(spark, docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token_files", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents, each written before the next reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
