"""From raw documents to packed training sequences, one stored step at a time.

    python corpus_pipeline.py FOLDER    # the folder that holds documents.parquet

Stages, in order: documents of poor quality go; one document of each group of near copies
stays; personal data is masked; sources are mixed to target weights; sequences are
packed in the order of the mix.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from balancebook.llm import mixing, ngram_join, packing, pii, quality
from balancebook.session import get_spark, work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return ngram_join.keep_one_of_each_group(docs, n=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pii.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed_in_order(docs, capacity=1024, end_id=2, with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written as Parquet and read again by the next."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(get_spark(), sys.argv[1]).groupBy("sequence_id").sum("length").summary().show()
