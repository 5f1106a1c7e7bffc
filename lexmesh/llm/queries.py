"""The operators of this package over the tables of a data folder.

Every function takes ``(spark, data_dir)`` and applies its operator, with
production parameters, to whole tables. Where an operator returns texts or
token ids, the result has their sizes and checksums instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.llm import (
    exact_dedup,
    fill_in_middle,
    licenses,
    mixing,
    packing,
    resampling,
    sharding,
    simhash,
    token_files,
    topk_search,
    toxicity,
    url_filter,
    wrappers,
)
from lexmesh.sources.tables import table_path

SHINGLE_WORDS = 4
MOST_DIFFERENT_BITS = 4
SEQUENCE_TOKENS = 2048

URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the 20 nearest vectors by inner product,
    in whole 64ths, of every vector whose ``vec_id`` is divisible by 20."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    # infinite and undefined components would not survive the rounding
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(sound).select("vec_id", whole.alias("vector"))
    found = topk_search.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: all
    documents in sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard, virtual_slot``:
    all documents in eight shards of about equal bytes, read back from their
    files. ``slot`` is a document's place in its shard."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    written = sharding.write_shards(docs, storage.fresh_dir(spark, "shards"), 8)
    text = F.coalesce("row.text", F.lit(""))
    return written.select(
        "row.doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def coded_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the
    entropy-coded files of the corpus."""
    ids = token_files.round_trip(_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    n = (F.octet_length("ids") / 4).cast("long")
    return ids.select("doc_id", "start", n.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, license, notice, contained, word``: license notices in documents."""
    return licenses.find_notices(_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` of every page."""
    return url_filter.judge(_table(spark, data_dir, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every document; of
    equal texts the largest ``doc_id`` stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_copies(docs, "largest")
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of their id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learned from the labelled documents that are not held out."""
    toxic = labels.select(F.col("doc_id").alias("labelled_id"), "toxic").where(~held_out("labelled_id"))
    known = docs.select("doc_id", "text").join(toxic, F.col("doc_id") == F.col("labelled_id"))
    return toxicity.train(known.select("doc_id", "text", "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, _table(spark, data_dir, "labels")))
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, source, target, block, position, release, deadline, place``:
    where each document stands in the mix of sources."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.text_size().alias("size"))
    mixed = mixing.interleave(docs, size=F.col("size"))
    return mixed.select("row.doc_id", "source", "target", "block", "position", "release", "deadline", "place")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document; fingerprints as 16
    hexadecimal digits."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS, MOST_DIFFERENT_BITS)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; the tenth of
    the longer ones that is most like the benchmark has ranks."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of every web page."""
    found = wrappers.extract(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output_sha256,
    restored_sha256``: every document as a fill-in-the-middle text, with the
    checksum of the original text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return cut.select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
