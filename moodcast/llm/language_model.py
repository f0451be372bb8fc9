"""Scores texts with a log-bilinear language model trained on the corpus itself.

Each word that occurs ``MIN_COUNT`` times or more has embeddings of its own, so the model
grows with the corpus, up to ``MAX_UNITS`` units (under 10 MB of weights). The end of a
text is a unit too. All other words belong to a few groups by their last two bytes; a word
takes its share of its group by its count. With ``c`` the unit before ``w``:

    P(w | c) = P(w) * exp(context[c] . target[w]) / Z(c)

Training is noise-contrastive estimation in numpy: the model learns to tell pairs of
neighbouring units from pairs with drawn noise. Every task learns from the documents of its
partition, starting from the same weights. Spark then averages each unit's weights over the
tasks, by how much each of them learned about it, and the next of ``ROUNDS`` goes on from
there with other documents. Z(c) comes from matrix products of all contexts with all targets,
so the probabilities are normalised exactly.

Counts of rare words are joined by word, since a vocabulary that grows with the corpus
can't be sent to every task. Words that make up at least one part in ``COMMON`` of all
tokens can: there are no more than ``COMMON`` of them. The end's count always goes along.

Results for odd input: a NULL or empty text is one end token; a NULL id counts as held
out; repeated rows are scored alike, each on its own; very long texts are learned from and
scored whole, in slices of ``SLICE`` tokens.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.session import stored


END = b""
#: Added to the count of each word, known or not.
PRIOR = 0.1
#: Unit 0 is the end, the next ones are groups of rare words, the others are single words.
GROUPS = 64
MIN_COUNT = 10
#: Units are stored as 16-bit numbers.
MAX_UNITS = 1 << 16
DIMENSIONS = 16
#: Noise words drawn for each batch of pairs.
NOISE = 64
BATCH = 2048
RATE = 0.1
ROUNDS = 2
#: Batches that a task learns from at least; a small partition is gone through repeatedly.
STEPS = 400
#: Tokens that a task holds at a time.
SLICE = 1 << 20
#: Contexts whose scores of all units a task holds at a time.
CONTEXTS = 64
COMMON = 1 << 20
#: Different words that a task counts before it passes the counts on.
HELD = 500_000


def held_out(doc_id: Column) -> Column:
    """A tenth of all documents, chosen by their id, from which nothing is learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A to Z in lower case; white space is ASCII white space."""
    return (text or "").encode().lower().split()


class _Units(dict):
    """Units of words; groups are worked out when a word is first met."""

    def __init__(self, own: list[bytes]):
        super().__init__({word: 1 + GROUPS + i for i, word in enumerate(own)})

    def __missing__(self, word: bytes) -> int:
        unit = 1 + zlib.crc32(word[-2:]) % GROUPS
        if len(self) < HELD:
            self[word] = unit
        return unit

    def of(self, words: list[bytes]) -> np.ndarray:
        """The units of a text, the end included."""
        units = np.zeros(len(words) + 1, np.uint16)
        units[:-1] = np.fromiter(map(self.__getitem__, words), np.uint16, len(words))
        return units


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(tokens(text.as_py()))
            counts[END] += 1
            if len(counts) > HELD:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts = Counter()
    if counts:
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})


def vocabulary(training: DataFrame) -> DataFrame:
    """``word`` (bytes; the end is empty) and its count ``n`` in ``training``."""
    counted = training.select("text").mapInArrow(_count_words, "word binary, n long")
    return stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")


@dataclass
class Weights:
    """Embeddings by unit, and the summed squared slopes that they have met."""

    context: np.ndarray
    target: np.ndarray
    context_slopes: np.ndarray
    target_slopes: np.ndarray

    @classmethod
    def first(cls, units: int, seed: int = 5) -> Weights:
        random = np.random.default_rng(seed)
        context, target = random.normal(0, 0.03, (2, units, DIMENSIONS)).astype(np.float32)
        return cls(context, target, *np.full((2, units), 1e-4, np.float32))

    def copy(self) -> Weights:
        return Weights(*(a.copy() for a in vars(self).values()))


def _descend(weights: np.ndarray, slopes: np.ndarray, units: np.ndarray, slope: np.ndarray) -> None:
    """One step for the rows ``units``, of which each may occur repeatedly."""
    order = units.argsort(kind="stable")
    ordered = units[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    rows, total = ordered[starts], np.add.reduceat(slope.take(order, 0), starts, axis=0)
    slopes[rows] += np.einsum("ij,ij->i", total, total) / DIMENSIONS
    weights[rows] -= total * (np.float32(RATE) / np.sqrt(slopes[rows]))[:, None]


def learn(weights: Weights, before: np.ndarray, after: np.ndarray, shares: np.ndarray, random: np.random.Generator) -> None:
    """Goes once through pairs of neighbouring units in random order and changes ``weights``.

    ``shares`` are the summed shares of the units, from which noise is drawn. As scores are
    relative to the share of the unit, true and drawn pairs differ by the odds of ``NOISE`` alone.
    """
    order, odds = random.permutation(len(before)), np.float32(math.log(NOISE))
    for start in range(0, len(order), BATCH):
        at = order[start : start + BATCH]
        near, true = before[at], after[at]
        drawn = np.minimum(np.searchsorted(shares, random.random(NOISE)), len(shares) - 1)
        context, target, noise = weights.context.take(near, 0), weights.target.take(true, 0), weights.target.take(drawn, 0)
        missed = -1 / (1 + np.exp(np.einsum("ij,ij->i", context, target) - odds))[:, None]
        taken = 1 / (1 + np.exp(odds - context @ noise.T))
        _descend(weights.context, weights.context_slopes, near, taken @ noise + missed * target)
        _descend(weights.target, weights.target_slopes, true, missed * context)
        _descend(weights.target, weights.target_slopes, drawn, taken.T @ context)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of neighbouring units, about ``SLICE`` at a time. A text begins after an end."""
    held, size = [], 0
    for batch in batches:
        for text in batch.column("units"):
            units = np.frombuffer(text.as_buffer(), np.uint16)
            for start in range(0, len(units), SLICE):
                held.append((units[start - 1 : start] if start else np.zeros(1, np.uint16), units[start : start + SLICE]))
                size += len(held[-1][1])
                if size >= SLICE:
                    yield _pairs(held)
                    held, size = [], 0
    if held:
        yield _pairs(held)


def _pairs(texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    before = np.concatenate([part for first, units in texts for part in (first, units[:-1])])
    return before, np.concatenate([units for _, units in texts])


def trained(encoded: DataFrame, counts: np.ndarray) -> Weights:
    """Weights learned from ``units`` of all rows of ``encoded``; ``counts`` are those of the units."""
    context = [f"context{i}" for i in range(DIMENSIONS)]
    target = [f"target{i}" for i in range(DIMENSIONS)]
    names = [*context, *target, "context_slopes", "target_slopes"]
    shares = np.cumsum(counts / counts.sum())
    weights = Weights.first(len(counts))
    for turn in range(ROUNDS):
        sent = encoded.sparkSession.sparkContext.broadcast((weights, shares))

        def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first, shares = sent.value
            own, random = None, np.random.default_rng(turn)
            for before, after in _slices(batches):
                # A partition of one slice may be too small to learn from at one go.
                passes = 1 if own else max(1, STEPS * BATCH // len(before))
                own = own or first.copy()
                for _ in range(passes):
                    learn(own, before, after, shares, random)
            if own:
                # Weighted by what the task learned about each unit.
                by_context = own.context_slopes - first.context_slopes
                by_target = own.target_slopes - first.target_slopes
                met = np.flatnonzero(by_context + by_target)
                columns = [*(own.context.T * by_context), *(own.target.T * by_target), by_context, by_target]
                yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(c[met]) for c in columns)], ["unit", *names])

        schema = "unit long, " + ", ".join(f"{name} float" for name in names)
        texts = encoded.where(F.col("row") % ROUNDS == turn).select("units")
        sums = texts.mapInArrow(learned, schema).groupBy("unit").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
        met, weights = sums["unit"].to_numpy(), weights.copy()
        for part, columns in (("context", context), ("target", target)):
            gained = sums[f"{part}_slopes"].to_numpy()
            some = gained > 0
            rows = np.column_stack([sums[c].to_numpy() for c in columns])[some] / gained[some, None]
            getattr(weights, part)[met[some]] = rows
            getattr(weights, f"{part}_slopes")[met] += gained
        sent.destroy()
    return weights


def normalisers(spark: SparkSession, weights: Weights, counts: np.ndarray) -> np.ndarray:
    """log Z of every context, in blocks of contexts that Spark deals out to tasks."""
    sent = spark.sparkContext.broadcast((weights.context, weights.target, (counts / counts.sum()).astype(np.float32)))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, target, shares = sent.value
        for batch in batches:
            for start in batch.column("id").to_numpy():
                scores = context[start : start + CONTEXTS] @ target.T
                most = scores.max(axis=1, keepdims=True)
                scores -= most
                logs = np.log(np.exp(scores, out=scores) @ shares) + most[:, 0]
                yield pa.RecordBatch.from_arrays([pa.array(start + np.arange(len(logs))), pa.array(logs, pa.float64())], ["unit", "log"])

    table = spark.range(0, len(counts), CONTEXTS).mapInArrow(totals, "unit long, log double").toArrow()
    logs = np.zeros(len(counts))
    logs[table["unit"].to_numpy()] = table["log"].to_numpy()
    sent.destroy()
    return logs


def _log_probability(units: np.ndarray, weights: Weights, unit_logs: np.ndarray, totals: np.ndarray) -> float:
    """log10 probability of a text's units."""
    total, before = 0.0, np.concatenate([np.zeros(1, np.uint16), units[:-1]])
    for start in range(0, len(units), SLICE):
        near, true = before[start : start + SLICE], units[start : start + SLICE]
        scores = np.einsum("ij,ij->i", weights.context.take(near, 0), weights.target.take(true, 0))
        total += float((scores + unit_logs[true] - totals[near]).sum())
    return total / math.log(10)


def scored(docs: DataFrame) -> DataFrame:
    """One row per document: ``score`` of the model and ``base_score`` of word counts.

    Both are log10 probabilities of the whole text with its end. ``n_known`` counts tokens
    that occur in the training documents, ``train_tokens`` all tokens of these.
    """
    spark = docs.sparkSession
    words = vocabulary(docs.where(~held_out(F.col("doc_id"))))
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    base_total = math.log10(totals["n"] + PRIOR * (totals["v"] + 1))

    frequent = words.where((F.col("word") != END) & (F.col("n") >= MIN_COUNT))
    top = frequent.orderBy(F.desc("n"), "word").limit(MAX_UNITS - GROUPS - 1).toArrow()
    own = top["word"].to_pylist()
    common = words.where((F.col("n") * COMMON >= totals["n"]) | (F.col("word") == END)).toArrow()
    met = {w: n for t in (common, top) for w, n in zip(t["word"].to_pylist(), t["n"].to_pylist(), strict=True)}
    unit_counts = np.full(1 + GROUPS + len(own), PRIOR)
    unit_counts[0] += met.get(END, 0)
    unit_counts[1 + GROUPS :] += top["n"].to_numpy()
    # What a word of a group loses against its count; single words lose nothing.
    group_logs = np.full(1 + GROUPS, math.log10(PRIOR))
    last = (top["n"][-1].as_py(), top["word"][-1].as_py()) if own else (math.inf, END)
    rare = words.where((F.col("word") != END) & ((F.col("n") < last[0]) | ((F.col("n") == last[0]) & (F.col("word") > last[1]))))
    group = F.crc32(F.substring("word", -2, 2)) % GROUPS
    for row in rare.groupBy(group.alias("g")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        unit_counts[1 + row["g"]] += row["n"]
        group_logs[1 + row["g"]] = math.log10(row["n"] + PRIOR * (row["v"] + 1))
    known = spark.sparkContext.broadcast((own, {w: math.log10(n + PRIOR) for w, n in met.items()}, group_logs))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts, group_logs = known.value
        numbers = _Units(own)
        for batch in batches:
            lengths, met, bases, within, rare, encoded = [], [], [], [], [], []
            for text in batch.column("text"):
                words = tokens(text.as_py())
                units = numbers.of(words)
                logs = np.fromiter(map(counts.get, words, [math.nan] * len(words)), float, len(words))
                logs = np.append(logs, counts.get(END, math.log10(PRIOR)))
                new = np.isnan(logs)
                logs[new] = 0
                grouped = (units > 0) & (units <= GROUPS)
                lengths.append(len(units))
                met.append(int(len(units) - new.sum()) - (END not in counts))
                bases.append(float(logs.sum()) - len(units) * base_total)
                within.append(float((logs[grouped] - group_logs[units[grouped]]).sum()))
                rare.append([words[i] for i in np.flatnonzero(new)])
                encoded.append(units.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(lengths), pa.array(met), pa.array(bases), pa.array(within),
                 pa.array(rare, pa.list_(pa.binary())), pa.array(encoded, pa.binary())],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "within", "rare", "units"],
            )

    encoded = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        encode,
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, within double, rare array<binary>, units binary",
    )
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "units")
    weights = trained(encoded.where(~F.col("held_out")), unit_counts)
    unit_logs = np.log(unit_counts / unit_counts.sum())
    model = spark.sparkContext.broadcast((weights, unit_logs, normalisers(spark, weights, unit_counts)))

    passed = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "within"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, unit_logs, totals = model.value
        for batch in batches:
            texts = (np.frombuffer(units.as_buffer(), np.uint16) for units in batch.column("units"))
            logs = [_log_probability(units, weights, unit_logs, totals) for units in texts]
            yield batch.select(passed).append_column("model", pa.array(logs, pa.float64()))

    started = encoded.select(*passed, "units").mapInArrow(
        score,
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, within double, model double",
    )
    count = F.coalesce("n", F.lit(0))
    rest = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(count + PRIOR)).alias("logs"), F.count_if(count > 0).alias("met"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return started.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(totals["n"]).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"),
        (F.col("model") + F.col("within") + logs).alias("score"),
    )
