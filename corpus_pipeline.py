"""From raw documents to token ids: the stages of a training corpus.

Each stage works on all rows that the one before kept, and its result is
written before the next one reads it, so a lost executor never costs more than
the work of one stage.  Every run starts anew in a folder of its own.  All stages
but the last keep the columns of `documents`.

Texts reach the Python workers in small batches.  A stage's result is computed when
it is written, so a stage called by itself leaves that setting in the session, unless
the session has its own; `run` puts the former setting back.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierfare.llm import language, mixing, near_copies, personal_data, tokens
from tierfare.llm.batches import BATCH_BYTES, BATCH_SETTING, prefer_small_batches, small_batches
from tierfare.sources.tables import read_table

__all__ = ["BATCH_BYTES", "BATCH_SETTING", "STAGES", "run"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be told; texts without a letter go."""
    prefer_small_batches(spark)
    return language.with_a_language(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_copies.one_of_each(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that disclose it replaced in their texts."""
    return personal_data.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixing.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    prefer_small_batches(spark)
    return tokens.with_tokens(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each result is kept as Parquet in the checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all workers share")
    folder = f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            path = f"{folder}/{name.replace(' ', '-')}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
