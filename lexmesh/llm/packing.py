"""Packs tokenized documents into sequences of fixed length.

Best-two-fit: a sequence is filled greedily with the longest documents that
fit; then its smallest document gives way to two unpacked ones if together they
fill the gap more tightly.

Only lengths decide which documents fit together, and there are at most as many
lengths as a sequence has tokens. So the packing is planned on the counts per
length, whatever the size of the corpus: each plan line says which lengths make
up one sequence and how many sequences repeat it. Documents then find their
sequence and offset from their running number among those of equal length,
without ever being gathered.

Where the order of the documents matters, ``pack_in_order`` cuts it into
stretches of about ``STRETCH_SEQUENCES`` sequences and packs each by itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmesh import storage
from lexmesh.llm import token_ids
from lexmesh.llm.running import with_running_total, with_start

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
STRETCH_SEQUENCES = 256
BLOCK_ROWS = 200
STRETCHES_AT_ONCE = 4096


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, kept: str = "") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: the token ids of each
    document with an end id 0, cut after every ``capacity`` tokens. ``kept``
    lists further columns of ``docs`` with their types, which every piece keeps."""
    more = [c.split()[0] for c in kept.split(",") if c]
    tokenizer = docs.sparkSession.sparkContext.broadcast(token_ids.read_tokenizer(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids.shared(tokenizer.value)
        for batch in batches:
            rows, of_doc = [], []
            for at_doc, (doc_id, ids) in enumerate(zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True)):
                of_doc += [at_doc] * -(-len(ids) // capacity)
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    rows.append((doc_id, piece, at, len(part), crc32(part.astype("<u4").tobytes())))
            columns = zip(*rows, strict=True) if rows else ([] for _ in range(5))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            arrays += [batch[c].take(pa.array(of_doc, pa.int64())) for c in more]
            yield pa.RecordBatch.from_arrays(arrays, [*names, *more])

    return docs.select("doc_id", "text", *more).mapInArrow(cut, ", ".join(filter(None, (PIECES, kept))))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Lengths of one sequence and the number of sequences filled that way,
    until all ``counts`` (documents per length) are used up."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        # longest[g]: the longest length left that fits a gap of g, or 0
        longest = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
        used, gap = Counter(), capacity
        while fit := _fitting(longest, left, used, gap):
            n = min(gap // fit, int(left[fit]) - used[fit])
            used[fit] += n
            gap -= n * fit
        smallest = min(used)
        if gap and (pair := _best_pair(longest, left, used, gap + smallest, smallest)):
            used[smallest] -= 1
            used.update(pair)
            used = +used
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * times
        plan.append((used, times))
    return plan


def _fitting(longest: np.ndarray, left: np.ndarray, used: Counter, gap: int) -> int:
    fit = int(longest[gap])
    while fit and used[fit] >= left[fit]:
        fit = int(longest[fit - 1])
    return fit


def _best_pair(longest: np.ndarray, left: np.ndarray, used: Counter, gap: int, least: int) -> tuple[int, int] | None:
    """Two unpacked lengths that fill ``gap`` best, if better than ``least``."""
    free = left.copy()
    for length, n in used.items():
        free[length] -= n
    lengths = np.arange(len(free))
    longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
    one = lengths[1:gap][free[1:gap] > 0]
    two = longest[gap - one]
    good = (two > 0) & ((one != two) | (free[one] > 1))
    total = np.where(good, one + two, 0)
    if not len(total) or total.max() <= least:
        return None
    at = int(total.argmax())
    return int(one[at]), int(two[at])


def assign(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    plan = plan_sequences(counts, capacity)
    lines, taken, first = [], Counter(), 0
    for used, times in plan:
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            lines.append((length, taken[length], n, first, offset))
            taken[length] += n * times
            offset += n * length
        first += times
    # a line's key orders it by length and by the first running number it takes
    top = max(taken.values(), default=0) + 1
    table = np.array(sorted(lines), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast((table[:, 0] * top + table[:, 1], table))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, table = shared.value
        line = table[np.searchsorted(keys, length.to_numpy() * top + number.to_numpy(), side="right") - 1]
        sequence, slot = np.divmod(number.to_numpy() - line[:, 1], line[:, 2])
        return pd.DataFrame({"sequence_id": line[:, 3] + sequence, "offset": line[:, 4] + slot * line[:, 0]})

    numbered = with_running_total(
        pieces, ["length"], F.struct("doc_id", "piece"), ["doc_id", "piece"], F.lit(1), "number"
    )
    placed = numbered.withColumn("place", place("length", "number"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.

    Every document takes part, whole: a null or empty text is its end id alone,
    and only documents of more than ``capacity`` tokens are cut. Pieces of a
    sequence lie one after the other from offset 0. Rows with equal or null
    ``doc_id`` are packed each for itself; an empty table gives an empty result;
    other columns are ignored.
    """
    return assign(storage.materialize(cut_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)


def _stored_order(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with ``file, row``, the place of each row in its files;
    a table that does not come from Parquet files is written to some first."""
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    try:
        return docs.select("doc_id", "text", *place)
    except AnalysisException:
        return storage.materialize(docs.select("doc_id", "text"), "in-order").select("doc_id", "text", *place)


def _pack_stretch(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """``pieces`` of one stretch with ``nth`` (their sequence in the stretch) and
    ``offset``. Sequences are numbered by the place of their first document."""
    pieces = pieces.assign(number=pieces["file"].str.extract(r"^part-(\d+)", expand=False).astype(float).fillna(0))
    pieces = pieces.sort_values(["number", "file", "row", "piece"], ignore_index=True).drop(columns="number")
    waiting = {length: iter(at) for length, at in pieces.groupby("length").indices.items()}
    sequences = []
    for used, times in plan_sequences(pieces["length"].value_counts().to_dict(), capacity):
        lengths = sorted(used.elements(), reverse=True)
        sequences += [[next(waiting[length]) for length in lengths] for _ in range(times)]
    nth, offset, lengths = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64), pieces["length"].to_numpy()
    for number, members in enumerate(sorted(sequences, key=min)):
        nth[members] = number
        offset[members] = np.cumsum(lengths[members]) - lengths[members]
    return pieces.assign(nth=nth, offset=offset)


def pack_in_order(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, stretch: int = STRETCH_SEQUENCES) -> DataFrame:
    """Like ``pack``, but sequences follow the order in which ``docs`` is stored.

    The order of files and rows is cut into stretches of about ``stretch``
    sequences. A sequence only holds documents of one stretch, and
    ``sequence_id`` counts through the stretches, so whatever holds for every
    stretch of the documents, such as a mix of sources, holds for the sequences.
    """
    pieces = storage.materialize(cut_pieces(_stored_order(docs), tokenizer_path, capacity, "file string, row long"), "pieces")
    block = F.floor(F.col("row") / BLOCK_ROWS)
    # part files are numbered, with more digits where five are too few
    number = F.coalesce(F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("long"), F.lit(0))
    sizes = pieces.groupBy(number.alias("number"), "file", block.alias("block")).agg(F.sum("length").alias("size"))
    begun = with_start(storage.materialize(sizes, "stretch-sizes"), ["number", "file"], "block", "size", "before")
    stretches = begun.select("file", "block", F.floor(F.col("before") / (stretch * capacity)).alias("stretch"))
    schema = f"{PIECES}, file string, row long, stretch long, nth long, offset long"
    packed = storage.materialize(
        pieces.withColumn("block", block)
        .join(stretches, ["file", "block"])
        .select(*pieces.columns, "stretch")
        .groupBy("stretch")
        .applyInPandas(lambda rows: _pack_stretch(rows, capacity), schema)
        .drop("file", "row"),
        "packed",
    )
    counts = packed.groupBy("stretch").agg((F.max("nth") + 1).alias("sequences"))
    counts = counts.withColumn("far", F.floor(F.col("stretch") / STRETCHES_AT_ONCE))
    first = with_start(counts, ["far"], "stretch", "sequences", "first").select("stretch", "first")
    columns = [c.split()[0] for c in PIECES.split(", ")]
    return packed.join(first, "stretch").select(*columns, (F.col("first") + F.col("nth")).alias("sequence_id"), "offset")
