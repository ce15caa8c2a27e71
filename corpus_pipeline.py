"""From raw documents to token files for training, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns documents; the last one returns where each
document lies in the token files.  :func:`run` stores the documents after every
stage, so that a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewise.llm import decontamination, language, mixing, ngram_join, token_files
from tidewise.llm.storage import load, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without letters or in no learned language go."""
    return language.in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document stays of each group that shares at least 80 % of its runs of five words."""
    return ngram_join.without_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other numbers or names, go."""
    return decontamination.without_leaks(docs, load(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are left out or repeated until each source has its share of the words."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token files are written and read back."""
    return token_files.packed(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
