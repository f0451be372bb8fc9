"""What each text filter removes alone, after others and in any order.

With five filters there are 32 subsets that could have been applied. Each document becomes
a 32-bit word whose bit ``s`` tells whether it survives subset ``s``. Adding up the words
position by position gives the survivors of every subset, from which all orders of the
filters follow without another look at the documents.

The words are added by carry-save steps: three words become one of their sum bits and one
of their carries, which counts twice. So a task handles 32 counters in each operation, and
all groups at once. Counts are kept per part (a document's source) and label.

Equality with an earlier document needs no join back to the copies: every document enters as
if it were a copy, and the first document of each text adds what it survives beyond that.

Results for odd input: a NULL text is an empty one, and a NULL source the empty string. A
document without labels is neither good nor toxic; of repeated labels the highest counts. A
NULL id is larger than all others. Of rows that repeat both id and text, one is the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from moodcast.session import stored

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: The filter for copies: the only one that looks at other documents.
COPY = 1 << FILTERS.index("E")

_KEY = ["part", "good", "toxic"]


def failed(text: str | None) -> int:
    """The filters among A to D that reject a text, as bits.

    A: under 200 words. B: under half of the words are distinct. C: over 2% capital letters
    A to Z. D: any of ``#$%&*|``.
    """
    data = (text or "").encode()
    words = data.split()  # for bytes, exactly the six ASCII white-space characters
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    rules = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 2 * len(text or ""),
        len(data.translate(None, b"#$%&*|")) < len(data),
    )
    return sum(1 << i for i, fails in enumerate(rules) if fails)


@F.arrow_udf(IntegerType())
def _failed(texts: pa.Array) -> pa.Array:
    return pa.array([failed(t.as_py()) for t in texts], pa.int32())


def survival_word(failed: int) -> int:
    """Bit ``s`` is 1 if a document that fails ``failed`` survives the filters of subset ``s``."""
    return sum(1 << subset for subset in range(SUBSETS) if not subset & failed)


def _starts(groups: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])


def positional_counts(groups: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each bit is set among the ``words`` of each group: groups and their 32 counts."""
    names, groups = np.unique(groups, return_inverse=True)
    counts = np.zeros((len(names), SUBSETS), np.int64)
    weight = 1
    while len(words):
        order = np.argsort(groups, kind="stable")
        groups, words = groups[order], words[order]
        carried = [(groups[:0], words[:0])]
        while len(starts := _starts(groups)) < len(groups):
            place = np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))
            # Up to three words of a group at a time; missing ones are zero.
            a, b, c = np.zeros((3, len(groups)), np.uint32)
            a[:] = words
            b[:-1] = np.where(place[1:] % 3 == 1, words[1:], 0)
            c[:-2] = np.where(place[2:] % 3 == 2, words[2:], 0)
            lead = place % 3 == 0
            a, b, c, groups = a[lead], b[lead], c[lead], groups[lead]
            words = a ^ b ^ c
            carry = a & b | c & (a ^ b)
            carried.append((groups[carry > 0], carry[carry > 0]))
        counts[groups] += weight * (words[:, None] >> np.arange(SUBSETS, dtype=np.uint32) & 1)
        groups, words = (np.concatenate(x) for x in zip(*carried, strict=True))
        weight *= 2
    return names, counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.table(batch.select(_KEY)).to_pandas()
        groups = keys.groupby(_KEY, sort=False).ngroup().to_numpy()
        words = batch["word"].to_numpy(zero_copy_only=False).astype(np.uint32)
        names, counts = positional_counts(groups, words)
        first = np.unique(groups, return_index=True)[1]
        lists = pa.FixedSizeListArray.from_arrays(counts.ravel(), SUBSETS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*(batch[k].take(pa.array(first)) for k in _KEY), lists], [*_KEY, "survivors"])


def _lookup(values: list[int], index: Column) -> Column:
    return F.lit(values).cast("array<long>")[index]


def survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` that survive each subset: ``kept``, ``good`` and ``toxic``, 32 counts each."""
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    read = docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("text"),
        _failed("text").alias("failed"),
    )
    rows = read.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    rows = stored(rows, "filter-marks")

    as_copy = [survival_word(f | COPY) for f in range(COPY)]
    beyond = [survival_word(f) - survival_word(f | COPY) for f in range(COPY)]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", *_KEY, "failed")).alias("first")
    firsts = rows.groupBy("text").agg(first).select("first.*")
    words = rows.select(*_KEY, _lookup(as_copy, F.col("failed")).alias("word")).union(
        firsts.select(*_KEY, _lookup(beyond, F.col("failed")).alias("word"))
    )
    counted = words.mapInArrow(_counted, "part string, good boolean, toxic boolean, survivors array<long>")

    def total(subset: int, where: Column) -> Column:
        return F.sum(F.when(where, F.col("survivors")[subset]).otherwise(0))

    groups = {"kept": F.lit(True), "good": F.col("good"), "toxic": F.col("toxic")}
    return counted.groupBy("part").agg(
        *[F.array(*[total(s, where) for s in range(SUBSETS)]).alias(name) for name, where in groups.items()]
    )


def _lost(counts: str, before: Column, after: Column) -> Column:
    return F.col(counts)[before] - F.col(counts)[after]


def _over_all_orders(bit: int) -> Column:
    """What the filter removes, summed over every order of the filters."""
    terms = []
    for subset in (s for s in range(SUBSETS) if not s & bit):
        earlier = subset.bit_count()
        orders = factorial(earlier) * factorial(len(FILTERS) - 1 - earlier)
        terms.append(_lost("kept", F.lit(subset), F.lit(subset | bit)) * orders)
    return sum(terms[1:], terms[0])


def audited(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there."""
    bits = [1 << i for i in range(len(FILTERS))]
    parts = stored(survivors(docs, labels), "filter-survivors")
    parts = parts.withColumn("shapley", F.array(*map(_over_all_orders, bits)))
    orders = F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])).alias("filter_order")
    steps = parts.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    places = [F.instr("filter_order", name) for name in FILTERS]
    before = sum((F.when(place < F.col("step"), bit).otherwise(0) for place, bit in zip(places, bits, strict=True)), F.lit(0))
    number = F.ascii(F.substring("filter_order", F.col("step"), F.lit(1))) - ord(FILTERS[0])
    steps = steps.withColumns({"before": before, "number": number, "own": F.lit(bits)[number]})
    after, own, every = F.col("before") + F.col("own"), F.col("own"), F.lit(SUBSETS - 1)
    removed = _lost("kept", F.col("before"), after)
    return steps.select(
        "part",
        "filter_order",
        "step",
        F.col("kept")[after].alias("kept"),
        removed.alias("removed"),
        (_lost("kept", F.lit(0), own) - removed).alias("redundant"),
        _lost("kept", every - own, every).alias("unique_fails"),
        _lost("good", F.col("before"), after).alias("good_lost"),
        _lost("toxic", F.col("before"), after).alias("toxic_lost"),
        F.col("shapley")[F.col("number")].alias("shapley"),
    )
