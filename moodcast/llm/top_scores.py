"""Exact top-k search by inner product with one threshold for all slices of the vectors.

The components of every vector are dealt into ``SLICES``, each scored on its own, so a
row's score is the sum of its slice scores. Three phases find each query's best rows:

1. Every slice lists its own best rows. Scores can be negative, so a sum over some slices
   bounds nothing; the listed rows are therefore scored in full. The k-th best of them is
   a score that the answer reaches at least: the cutoff.
2. A row that reaches the cutoff has at least ``cutoff / SLICES`` in some slice. Every
   slice sends all rows that reach this threshold.
3. The slice scores still unknown for the rows sent are worked out, and the best k stay.

Rows and queries are dealt into blocks of about ``BLOCK``; a task holds one block of each,
never a whole table. Equal vectors are one candidate with the smallest ids that could make
an answer, so thousands of copies cost no more than one.

Results for odd input: vectors that are NULL or hold a NULL or non-finite component take no
part, nor do rows without an id and vectors whose squared length exceeds a 64-bit integer.
Vectors of different length are compared as if the shorter one ended in zeros. Of rows that
repeat an id, the smallest vector counts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodcast.session import stored

SLICES = 2
#: Vectors of one side that a task compares at a time, on average.
BLOCK = 2048
#: Below every score.
NO_CUTOFF = -(1 << 62)


def whole_steps(embedding: Column, scale: int = 64) -> Column:
    """Components times ``scale``, rounded down; NULL where one is missing or not finite."""
    values = embedding.cast("array<double>")
    steps = F.transform(values, lambda x: F.floor(x * scale))
    length = F.aggregate(values, F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale).cast("double"), F.lit(2)))
    return F.when(length < float(1 << 62), steps.try_cast("array<int>"))


def _matrix(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = codes.combine_chunks()
    filled = np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]
    matrix = np.zeros(filled.shape, np.int64)
    matrix[filled] = lists.flatten().to_numpy()
    return matrix


def _matrices(rows: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    width = max(max(map(len, t["codes"]), default=0) for t in (rows, queries))
    return _matrix(rows["codes"], width), _matrix(queries["codes"], width)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def _sent(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a slice of a block: each query's best ``k`` rows, or all that reach its threshold."""

    def choose(rows: pa.Table, queries: pa.Table) -> pa.Table:
        x, q = _matrices(rows, queries)
        longest = [np.square(m, dtype=float).sum(axis=1).max(initial=0) for m in (x, q)]
        if longest[0] * longest[1] < 2.0**104:  # every sum on the way is a whole number that a float holds
            x, q = x.astype(float), q.astype(float)
        scores = (q @ x.T).astype(np.int64)
        if "cutoff" in queries.column_names:
            cutoffs = queries["cutoff"].to_numpy()
            reached = scores >= -(-cutoffs // SLICES)[:, None]
        else:
            reached = np.ones(scores.shape, bool)
            if len(x) > k:
                reached[:] = False
                np.put_along_axis(reached, np.argpartition(-scores, k - 1, axis=1)[:, :k], True, axis=1)
        sent = rows["node"].to_numpy()[np.nonzero(reached)[1]]
        return pa.table({"query_id": queries["query_id"], "part": queries["part"], "nodes": _lists(sent, reached.sum(axis=1))})

    return choose


def _resolved(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``k`` of the rows sent for each query, by their full scores."""

    def best(rows: pa.Table, queries: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        x, q = _matrices(rows, queries)
        nodes = rows["node"].to_numpy()
        places, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        # Where the cutoff is known, nothing below it can be an answer.
        least = queries["cutoff"].to_numpy() if "cutoff" in queries.column_names else np.full(len(q), NO_CUTOFF)
        for vector, sent, cutoff in zip(q, queries["nodes"], least, strict=True):
            at = np.searchsorted(nodes, np.unique(sent.values.to_numpy()))
            total = x[at] @ vector
            at, total = at[total >= cutoff], total[total >= cutoff]
            first = np.argsort(-total, kind="stable")[:k]  # ties stay in the order of ids
            places.append(at[first])
            scores.append(total[first])
        ids = np.repeat(queries["query_id"].to_numpy(), [len(p) for p in places[1:]])
        return pa.table(
            {"query_id": ids, "ids": rows["ids"].combine_chunks().take(pa.array(np.concatenate(places))), "score": np.concatenate(scores)}
        )

    return best


def _best(rows: DataFrame, queries: DataFrame, sent: DataFrame, k: int) -> DataFrame:
    """Each query's best ``k`` other rows among those sent: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    sent = sent.groupBy("query_id", "part").agg(F.flatten(F.collect_list("nodes")).alias("nodes")).where(F.size("nodes") > 0)
    asked = queries.join(sent, "query_id").groupBy("part", "block")
    blocks = rows.groupBy("part", "block")
    scored = blocks.cogroup(asked).applyInArrow(_resolved(k + 1), "query_id long, ids array<long>, score long")
    others = scored.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _sliced(codes: Column) -> Column:
    def part(number: int) -> Column:
        return F.filter(codes, lambda _, i: i % SLICES == number)

    return F.posexplode(F.array(*map(part, range(SLICES)))).alias("slice", "codes")


def top_scores(vectors: DataFrame, asked: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that meets ``asked``.

    ``vectors`` has ``vec_id`` and whole-numbered ``codes``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a row never finds itself.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("codes").isNotNull())
    usable = stored(usable.groupBy("vec_id").agg(F.min("codes").alias("codes")), "vectors")
    place = F.row_number().over(Window.partitionBy("codes").orderBy("vec_id"))
    first = usable.withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = first.groupBy("codes").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = stored(distinct.select(F.col("ids")[0].alias("node"), "ids", "codes"), "distinct-vectors")
    queries = usable.where(asked).select(F.col("vec_id").alias("query_id"), "codes")

    parts, blocks = (max(1, -(-df.count() // BLOCK)) for df in (distinct, queries))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    rows = distinct.select("*", F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias("part"), every_block)
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))

    def sent(queries: DataFrame) -> DataFrame:
        left = rows.select("part", "block", "node", _sliced(F.col("codes")))
        right = queries.select("*", every_part).select(*[c for c in queries.columns if c != "codes"], "part", _sliced(F.col("codes")))
        left, right = (df.groupBy("part", "block", "slice") for df in (left, right))
        return left.cogroup(right).applyInArrow(_sent(k + 1), "query_id long, part int, nodes array<long>")

    listed = _best(rows, queries, sent(queries), k)
    reached = listed.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    # With fewer than k rows listed there are no others.
    cutoff = F.when(F.col("n") == k, F.col("least"))
    cutoffs = stored(reached.select("query_id", cutoff.alias("cutoff")), "cutoffs")
    queries = queries.join(cutoffs, "query_id", "left").fillna(NO_CUTOFF, "cutoff")
    return _best(rows, queries, sent(queries), k)
