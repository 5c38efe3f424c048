"""From raw documents to token ids: drop unsound texts and near-duplicates, hide personal data, mix the sources, encode.

Each stage takes a session, the documents that the stage before has left and
the folder of source tables. All but the last keep the documents' columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm import bpe, mixing, near_duplicates, pii, quality
from spokehouse.llm.common import shared_folder


def sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_sound(docs)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pii.redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.encode(docs)


STAGES = [
    ("quality rules", sound),
    ("near-duplicates", distinct),
    ("personal data", redacted),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus; each stage's documents are written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(docs)}/pipeline-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
