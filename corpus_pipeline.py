"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept.  The filtering
stages return the columns of ``documents``; the last one returns token pieces with
their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import toxicity as tox
from tickflow.llm.decontaminate import remove_test_text
from tickflow.llm.line_dedup import dedup_lines
from tickflow.llm.packing import pack
from tickflow.llm.simhash import drop_near_duplicates
from tickflow.llm.tables import stored, table


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the character counts up to date after texts were cut."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxic score of 0.3 or more, learned from the table ``labels``."""
    model = tox.fit(docs, table(spark, folder, "labels"))
    return docs.where(tox.toxicity(model, "text").score < tox.TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier one; the documents stay."""
    return _counted(dedup_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (three-word shingles, two bits)."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that share ten successive words, or most of an item, with the table ``benchmark``; the documents stay."""
    return _counted(remove_test_text(docs, table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
