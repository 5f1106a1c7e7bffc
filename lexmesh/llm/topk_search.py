"""Exact top-k search by inner product over an impact-ordered index.

The index cuts the vectors into blocks. A block's postings (vector, dimension,
value) are ordered by the quantised size of their value, largest first: the
impact on any score. A search adds up one segment of postings after the other.
What the unread postings can still change for a vector is at most the length of
the query in the unread dimensions times the length of the vector there
(Cauchy-Schwarz). The vectors that lead so far are scored exactly, so the k-th
of them is a score that an answer must reach. A query stops reading only when
this proves that few enough vectors can still be among its best k; those are
scored again exactly from their stored postings.

Every block travels once for ``PART_QUERIES`` queries, and the queries stream
past it. A block returns its best k per query, among which the final ones are
ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmesh import storage

BLOCK_ROWS = 8192
PART_QUERIES = 1 << 16
QUERIES_AT_ONCE = 128
LEVELS = 64
# a proof is tried each time that these shares of a block's postings are read
PROOFS = (0.3, 0.5, 0.6, 0.7, 0.8, 0.9)
RESCORED = 1024

INDEX = "block int, ids binary, width int, rows binary, dims binary, impacts binary, ends array<long>"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of all rows with an id whose vector is whole: not null,
    and without null, infinite or undefined components."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(~bad)


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    width = max(width, *map(len, vectors), 1)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per block of about ``block_rows`` vectors, from whole numbers in
    ``vec_id, vector``."""
    blocks = math.ceil(vectors.count() / block_rows) or 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        values = _matrix(rows["vector"])
        row, dim = np.nonzero(values)
        impact = values[row, dim]
        level = np.ceil(np.abs(impact) * (LEVELS / np.abs(impact).max(initial=1)))
        order = np.argsort(-level, kind="stable")
        # segments end with a whole level
        steps = np.append(np.flatnonzero(np.diff(level[order])) + 1, len(order))
        ends = np.unique(steps[np.searchsorted(steps, [p * len(order) for p in (*PROOFS, 1)])])
        return pd.DataFrame([{
            "block": int(rows["block"].iloc[0]),
            "ids": rows["vec_id"].to_numpy(np.int64).tobytes(),
            "width": values.shape[1],
            "rows": row[order].astype(np.int32).tobytes(),
            "dims": dim[order].astype(np.int32).tobytes(),
            "impacts": impact[order].tobytes(),
            "ends": ends.tolist(),
        }])

    cut = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return storage.materialize(cut.groupBy("block").applyInPandas(build, INDEX), "topk-index")


class Block:
    """A block of the index, ready to be searched."""

    def __init__(self, stored: dict) -> None:
        self.ids = np.frombuffer(stored["ids"], np.int64)
        rows, dims = (np.frombuffer(stored[c], np.int32) for c in ("rows", "dims"))
        impacts = np.frombuffer(stored["impacts"])
        shape = len(self.ids), int(stored["width"])
        self.vectors = np.zeros(shape)
        self.vectors[rows, dims] = impacts
        # per segment: the share of postings read with it, its values, and what is unread after it
        self.segments = []
        unread = self.vectors != 0
        start = 0
        for end in stored["ends"]:
            values = np.zeros(shape)
            values[rows[start:end], dims[start:end]] = impacts[start:end]
            unread[rows[start:end], dims[start:end]] = False
            length = np.sqrt(np.where(unread, self.vectors, 0) ** 2 @ np.ones(shape[1]))
            self.segments.append((end / max(len(rows), 1), values, unread.astype(float), length))
            start = end

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
        """For each query, in any order: its place in ``query_ids``, the ids and
        scores of the best ``k`` vectors, and the share of postings read."""
        width = self.vectors.shape[1]
        fitted = np.zeros((len(queries), width))
        fitted[:, : queries.shape[1]] = queries[:, :width]
        partial = np.zeros((len(queries), len(self.ids)))
        partial[query_ids[:, None] == self.ids[None, :]] = -np.inf  # a query is not its own answer
        reading = np.arange(len(queries))
        for read, values, unread, length in self.segments:
            asked = fitted[reading]
            partial += asked @ values.T
            rest = np.sqrt(asked**2 @ unread.T) * length * (1 + 1e-9)
            possible = partial + rest >= self._reached(asked, partial, k)[:, None]
            possible &= np.isfinite(partial)
            settled = (possible.sum(axis=1) <= RESCORED) | (read == 1)
            for at in np.flatnonzero(settled):
                left = np.flatnonzero(possible[at])
                score = self.vectors[left] @ asked[at]
                best = np.lexsort((self.ids[left], -score))[:k]
                yield int(reading[at]), self.ids[left][best], score[best], read
            reading, partial = reading[~settled], partial[~settled]
            if not len(reading):
                return

    def _reached(self, queries: np.ndarray, partial: np.ndarray, k: int) -> np.ndarray:
        """Per query, a score that at least ``k`` vectors reach."""
        if len(self.ids) <= k:
            return np.full(len(queries), -np.inf)
        leading = np.argpartition(partial, -k, axis=1)[:, -k:]
        exact = np.einsum("qkw,qw->qk", self.vectors[leading], queries)
        return np.where(np.isfinite(np.take_along_axis(partial, leading, axis=1)), exact, -np.inf).min(axis=1)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score, read``: for every row of ``queries`` the
    ``k`` rows of ``vectors`` with the highest inner product, without the query's
    own ``vec_id``; all of them if there are fewer. ``read`` is the share of its
    block's postings that were read to find a row.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers whose
    scores stay below 2^53. Equal scores rank by smaller ``vec_id``. Rows
    without ``vec_id`` and vectors that are null or hold null, infinite or
    undefined components take no part, on either side. Shorter vectors count as filled up with zeros. Repeated rows
    are answered and found as often as they come. Empty tables give an empty
    result. Other columns are ignored.
    """
    index = build_index(usable(vectors.select("vec_id", "vector")))
    repeats = Window.partitionBy("vec_id").orderBy("vector")
    asked = usable(queries.select("vec_id", "vector")).withColumn("turn", F.row_number().over(repeats))
    parts = math.ceil(asked.count() / PART_QUERIES) or 1
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    blocks = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    last = index.agg(F.max("block")).first()[0] or 0
    sent = asked.withColumns({"part": part, "block": F.explode(F.sequence(F.lit(0), F.lit(last)))})
    # a block comes before its queries
    meeting = (
        blocks.unionByName(sent, allowMissingColumns=True)
        .repartition("block", "part")
        .sortWithinPartitions("block", "part", F.col("turn").asc_nulls_first())
    )

    def search(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, block = None, None
        for table in tables:
            for key, rows in table.groupby(["block", "part"], sort=False):
                if rows["ids"].iloc[0] is not None:
                    held, block, rows = key, Block(rows.iloc[0].to_dict()), rows.iloc[1:]
                if key != held:  # no vector fell into this block
                    continue
                for at in range(0, len(rows), QUERIES_AT_ONCE):
                    some = rows.iloc[at : at + QUERIES_AT_ONCE]
                    ids, turns = some["vec_id"].to_numpy(np.int64), some["turn"].to_numpy(np.int64)
                    found = list(block.search(ids, _matrix(some["vector"]), k))
                    sizes = [len(f[1]) for f in found]
                    places = np.repeat([f[0] for f in found], sizes)
                    yield pd.DataFrame({
                        "query_id": ids[places],
                        "turn": turns[places],
                        "vec_id": np.concatenate([f[1] for f in found]),
                        "score": np.concatenate([f[2] for f in found]).astype(np.int64),
                        "read": np.repeat([f[3] for f in found], sizes),
                    })

    best = meeting.mapInPandas(search, "query_id long, turn long, vec_id long, score long, read double")
    order = Window.partitionBy("query_id", "turn").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "read")
