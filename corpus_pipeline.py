"""Turns a table of documents into packed training sequences.

``STAGES`` names the steps in order. Each function takes ``(spark, docs,
data_dir)`` and returns the documents that go on to the next step, with their
columns unchanged; the last one returns the packed pieces. ``run`` applies all
steps to the ``documents`` of a data folder and stores the table after each one,
so that a lost executor repeats one step at most.

Every step handles null and empty texts, repeated rows and empty tables as its
operator's documentation says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from lexmesh.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not call toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = queries.toxicity_model(docs, labels)
    return toxicity.score(docs, model).where(F.col("score") < 0.5).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text, the one with the largest ``doc_id``."""
    return exact_dedup.drop_copies(docs, "largest")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, queries.SHINGLE_WORDS, queries.MOST_DIFFERENT_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order in which every stretch follows the sources'
    target weights until one of them runs out. No document is repeated, so the
    end holds only the sources that have more text than their weight asks for."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's pieces and their places in sequences of 2048 tokens, which
    follow the order of the stored documents and so the mix of sources."""
    return packing.pack_in_order(docs, queries.tokenizer("word_bpe_49k.json"), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of a data folder's ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
