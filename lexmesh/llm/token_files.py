"""Token ids in entropy-coded files that can be decoded in parallel.

One table of frequencies, counted over the whole corpus, is shared by all
blocks. A block holds whole documents. Its ids are dealt over interleaved
lanes, each an asymmetric numeral system of its own (range variant, 64-bit
state, 32-bit output; Duda 2013), so that a lane's steps run for all lanes at
once. At every checkpoint the block stores all states and a checksum of the ids
up to the next one; any checkpoint can be decoded without those before it.

Files are Parquet tables, so they work on any store that Spark reaches:
``ids`` (documents before coding), ``frequencies`` and ``blocks``.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.llm import token_ids

SCALE_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 256
BLOCK_IDS = 1 << 20
_LOW = np.uint64(1 << 31)
_U32, _SCALE = np.uint64(32), np.uint64(SCALE_BITS)

BLOCKS = (
    "part long, first long, doc_ids array<long>, lengths array<long>, words binary, states binary, "
    "word_starts array<long>, checksums array<long>"
)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 for every id that add up to 2^20."""
    total, room = max(1, int(counts.sum())), (1 << SCALE_BITS) - len(counts)
    if room < 0:
        raise ValueError(f"at most {1 << SCALE_BITS} different ids")
    scaled = 1 + (counts.astype(np.float64) * room / total).astype(np.int64)
    scaled[int(scaled.argmax())] += (1 << SCALE_BITS) - int(scaled.sum())
    return scaled


class Coder:
    """Encodes and decodes blocks of ids with one table of frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> dict:
        """Words, lane states and word numbers at each checkpoint, and checksums."""
        state = np.full(LANES, _LOW)
        written, states, before = [], [], []
        steps = -(-len(ids) // LANES)
        for step in range(steps - 1, -1, -1):  # the decoder reads in the opposite order
            now = ids[step * LANES : (step + 1) * LANES]
            frequency, x = self.frequency[now], state[: len(now)]
            full = x >= frequency << np.uint64(63 - SCALE_BITS)
            written.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _U32, x)
            turns, rest = np.divmod(x, frequency)
            state[: len(now)] = (turns << _SCALE) + rest + self.start[now]
            if step % CHECKPOINT_STEPS == 0:
                states.append(state.copy())
                before.append(sum(map(len, written)))
        words = np.concatenate(written[::-1]) if written else np.zeros(0, np.uint32)
        size = LANES * CHECKPOINT_STEPS
        return {
            "words": words.astype("<u4").tobytes(),
            "states": b"".join(s.astype("<u8").tobytes() for s in states[::-1]),
            "word_starts": [len(words) - n for n in before[::-1]],
            "checksums": [crc32(ids[at : at + size].astype("<u4").tobytes()) for at in range(0, len(ids), size)],
        }

    def decode(self, block: dict, n: int, checkpoint: int) -> np.ndarray:
        """The ids from one checkpoint to the next, of a block of ``n`` ids."""
        size = LANES * CHECKPOINT_STEPS
        n = min(size, n - checkpoint * size)
        state = np.frombuffer(block["states"], "<u8", LANES, checkpoint * LANES * 8).copy()
        words = np.frombuffer(block["words"], "<u4")
        at, out, mask = block["word_starts"][checkpoint], np.empty(n, np.uint32), np.uint64((1 << SCALE_BITS) - 1)
        for first in range(0, n, LANES):
            x = state[: min(LANES, n - first)]
            slot = x & mask
            now = out[first : first + len(x)] = self.id_at[slot]
            x = self.frequency[now] * (x >> _SCALE) + slot - self.start[now]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << _U32) | words[at : at + len(short)]
            at += len(short)
            state[: len(x)] = x
        if crc32(out.astype("<u4").tobytes()) != block["checksums"][checkpoint]:
            raise ValueError(f"checksum of checkpoint {checkpoint} does not match")
        return out


def _tokenize(docs: DataFrame, tokenizer_path: str, path: str) -> DataFrame:
    """Writes and rereads ``doc_id, ids``; ids take two bytes each where the
    vocabulary allows it, four otherwise, as ``wide`` tells."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(token_ids.read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids.shared(tokenizer.value)
        for batch in batches:
            wide = encoder.vocabulary > 1 << 16
            ids = [x.astype("<u4" if wide else "<u2").tobytes() for x in encoder.encode(batch["text"])]
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(ids, pa.binary()), pa.array([wide] * len(ids), pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "wide"])

    coded = docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, wide boolean")
    coded.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(coded.schema).parquet(path)


def _count(ids: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            wide = pc.any(batch["wide"]).as_py()  # the same for all rows, as one tokenizer made them
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4" if wide else "<u2")
            # many documents at once: a count has as many places as the vocabulary
            for at in range(0, len(ids), BLOCK_IDS):
                part = np.bincount(ids[at : at + BLOCK_IDS])
                if len(part) > len(total):
                    total, part = part, total
                total[: len(part)] += part
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return ids.select("ids", "wide").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_ids(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Writes the token ids of all ``docs`` below ``path`` in ascending order of
    ``doc_id`` (nulls first), an end id 0 after each document."""
    spark = docs.sparkSession
    ids = _tokenize(docs, tokenizer_path, f"{path}/ids")
    counted = {r["id"]: r["n"] for r in _count(ids).collect()}  # at most one row per id of the vocabulary
    counts = np.zeros(max(counted, default=0) + 1, np.int64)
    counts[list(counted)] = list(counted.values())
    frequencies = scaled_frequencies(counts)
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(frequencies)], "id long, frequency long").write.parquet(
        f"{path}/frequencies"
    )
    table = spark.sparkContext.broadcast(frequencies)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, part = Coder(table.value), TaskContext.get().partitionId()
        doc_ids, texts, held, first = [], [], 0, 0

        def row() -> pa.RecordBatch:
            coded = coder.encode(np.concatenate(texts))
            values = {"part": part, "first": first, "doc_ids": doc_ids, "lengths": [len(t) for t in texts], **coded}
            return pa.RecordBatch.from_pylist([values], schema=schema)

        for batch in batches:
            for doc_id, x, wide in zip(*(batch[c].to_pylist() for c in ("doc_id", "ids", "wide")), strict=True):
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(x, "<u4" if wide else "<u2"))
                held += len(texts[-1])
                if held >= BLOCK_IDS:
                    yield row()
                    doc_ids, texts, held, first = [], [], 0, first + held
        if texts:
            yield row()

    longs = pa.list_(pa.int64())
    schema = pa.schema({
        "part": pa.int64(), "first": pa.int64(), "doc_ids": longs, "lengths": longs,
        "words": pa.binary(), "states": pa.binary(), "word_starts": longs, "checksums": longs,
    })
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_ids(spark, path: str) -> DataFrame:
    """``doc_id, start, ids`` from files of ``write_ids``: each document's token
    ids as binary unsigned 32-bit integers, and the number of ids before it."""
    counts = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()  # the vocabulary
    table = spark.sparkContext.broadcast(np.array([r["frequency"] for r in counts], np.int64))
    blocks = spark.read.parquet(f"{path}/blocks")
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    parts = blocks.groupBy("part").agg(F.sum(total).alias("n"))
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table.value)
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(block["lengths"], np.int64)
                n = int(lengths.sum())
                ids = np.concatenate([coder.decode(block, n, k) for k in range(len(block["checksums"]))]).astype("<u4")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["part"]] * len(ends), pa.int64()),
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(block["first"] + ends - lengths),
                        pa.array([ids[e - k : e].tobytes() for e, k in zip(ends, lengths, strict=True)], pa.binary()),
                    ],
                    ["part", "doc_id", "inside", "ids"],
                )

    decoded = blocks.mapInArrow(decode, "part long, doc_id long, inside long, ids binary")
    # one row per task that wrote a part, however many blocks it has
    return decoded.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "ids")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Writes ``docs`` to a new folder and returns what the files hold.

    Null and empty texts are their end id alone, rows with equal ``doc_id`` are
    written one after the other, and an empty table gives an empty result.
    Other columns are ignored.
    """
    path = storage.fresh_dir(docs.sparkSession, "token-files")
    write_ids(docs, tokenizer_path, path)
    return read_ids(docs.sparkSession, path)
