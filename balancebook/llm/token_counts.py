"""Exact token counts of a corpus for every context limit, from one histogram of lengths.

Documents of the same encoded length count together.  Sums over the histogram from its long end
then say for any limit how many documents are longer and how many tokens are left if documents
are cut there.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancebook.llm.tokens import Encoder, read_vocabulary


def encoded_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``source`` and encoded ``length`` of every document; null and empty texts have length 0."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(batches):
        encoder = Encoder(ranks.value)
        for batch in batches:
            lengths = [len(encoder.ids(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("source"), pa.array(lengths, pa.int64())], ["source", "length"])

    return docs.select("source", "text").mapInArrow(count, "source string, length long")


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per source and occurring length, with sums for a context limit of that length.

    ``docs`` needs ``text`` and ``source``; other columns are ignored.  Returns ``source``,
    ``length``, ``n_docs``; ``longer_docs``; ``kept_tokens``, the source's tokens if every
    document is cut at ``length``; ``total_tokens``; and ``quantile``, the share of documents that
    are no longer.  For a limit between two lengths, ``kept_tokens`` of the lower one grows by
    ``longer_docs`` per token.  An empty table gives an empty result.
    """
    counts = encoded_lengths(docs, vocabulary).groupBy("source", "length").agg(F.count("*").alias("n_docs"))
    longer = Window.partitionBy("source").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("source")
    tokens = F.col("length") * F.col("n_docs")
    summed = counts.select(
        "source", "length", "n_docs", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("longer_docs"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("_longer_tokens"),
        F.sum(tokens).over(every).alias("total_tokens"), F.sum("n_docs").over(every).alias("_docs"))
    return summed.select(
        "source", "length", "n_docs", "longer_docs",
        (F.col("total_tokens") - F.col("_longer_tokens") + F.col("length") * F.col("longer_docs")).alias("kept_tokens"),
        "total_tokens", (1 - F.col("longer_docs") / F.col("_docs")).alias("quantile"))


def kept_tokens(histogram: DataFrame, limit: int) -> int:
    """Tokens of the whole corpus if every document is cut at ``limit``, from its histogram."""
    below = F.when(F.col("length") <= limit, F.col("length")).otherwise(limit)
    return histogram.agg(F.coalesce(F.sum(below * F.col("n_docs")), F.lit(0))).first()[0]
