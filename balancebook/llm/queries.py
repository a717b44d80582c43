"""The operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancebook.llm import (
    collocations, language, mixing, near_vectors, ngram_join, packing, pii, quality, repeated_spans, token_counts, warc)
from balancebook.session import work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens."""
    return packing.packed(_documents(spark, folder), capacity=1024, end_id=2)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its words, those in passages of 35 words or more that recur, and a digest of the rest."""
    kept = repeated_spans.without_repeated_passages(_documents(spark, folder), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Slot of every document in a mix that favours small sources."""
    return mixing.mixed(_documents(spark, folder))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number and places of personal data."""
    return pii.listed_by_document(_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its quality measures and whether the rules together keep it."""
    return quality.judged(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return ngram_join.similar_groups(_documents(spark, folder), n=3, percent=90)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of encoded lengths by source, with the tokens that each context limit keeps."""
    return token_counts.length_histogram(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of the fit."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.filter(~held_out))
    predicted = language.identified(docs, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more, and the one of each group to keep."""
    return near_vectors.near_copies(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.9)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language."""
    return collocations.collocations(_documents(spark, folder), min_count=10, absorbed_percent=50, top=2000)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives: size, digest, and the page whose content it repeats."""
    archives = f"{work_dir(spark, 'warc')}/archives"
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    found = warc.captures(warc.read_records(spark, archives))
    page = F.regexp_extract(F.col("metadata")[0]["payload"].cast("string"), r"page-id: (-?\d+)", 1)
    return found.select(page.cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
                        F.regexp_extract("refers_to", r"page:(-?\d+):", 1).cast("long").alias("refers_to"))
