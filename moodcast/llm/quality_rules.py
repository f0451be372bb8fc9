"""Quality rules: repetition and length limits, and divergence from the language.

A document is compared with its own language: one histogram counts character
classes, the other counts common words. The reference of a language is the sum of
the histograms of all its documents, so it follows the corpus. The Jensen-Shannon
distance (0 to 1) between document and reference grows when symbols, capitals or
lists replace running text, or when the text is in another language than its label says.
Short documents have noisy histograms, so each distance counts only from a minimum length
on, and the limit for words falls with length. A text without any common word is also
rejected if its language hardly ever has none in so many words.

Everything is built-in column functions in one narrow pass, without a shuffle of
texts. Results for odd input: a NULL or empty text has no words and fails the length
rule; a NULL language is a language of its own; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.llm.text import let, words
from moodcast.session import stored

#: Characters that mark up or decorate text rather than form sentences.
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it as with on be by this are or at from was "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les un une du est que dans pour par au qui sur pas avec "
    "el en y a los se del las por con no su para es al lo"
).split()

MIN_WORDS = 20
MAX_REPEATED_SHARE = 30
WINDOW = 8
#: Distances above these reject a document that is long enough for the histogram.
MAX_CLASS_DISTANCE, MIN_CLASS_CHARS = 0.2, 100
#: The limit with digits as a class of their own: sentences may hold long numbers.
MAX_DIGIT_DISTANCE = 0.5
MIN_COMMON_WORDS = 50
#: The limit for words is the first number plus the second over the root of the word count.
WORD_DISTANCE, WORD_NOISE = 0.12, 2.2
#: Chance below which the lack of any common word is no accident.
MIN_CHANCE = 1e-4


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            by_hash,
            lambda s: F.filter(
                s,
                lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False)),
            ),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        # Each start adds the words that the window before it doesn't reach.
        return let(
            starts,
            lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.least(F.lit(WINDOW), at - F.get(p, k - 1))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def doubled(hashes: Column, step: int) -> Column:
        """Hashes of runs twice as long, from those of runs of ``step`` words."""

        def joined(h: Column) -> Column:
            n = F.size(h) - step
            return F.zip_with(F.slice(h, F.lit(1), n), F.slice(h, F.lit(1 + step), n), lambda a, b: F.xxhash64(a, b))

        return let(hashes, joined)

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = doubled(hashes, step)
    repeated = let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)),
    )
    return F.when(F.size(tokens) > WINDOW, repeated).otherwise(0)


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _special(text: Column) -> Column:
    """The text without what makes up most of it: small letters and blanks."""
    return F.regexp_replace(text, r"[\p{Ll}\x20]+", "")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` plus a struct ``quality``: counts, repetition and both histograms."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.withColumn("quality", F.struct(words(text).alias("words"), _special(text).alias("special")))
    tokens, special = F.col("quality.words"), F.col("quality.special")
    common = F.filter(tokens, lambda w: w.isin(COMMON_WORDS))
    word_counts = let(
        common,
        lambda c: F.array(
            *[(F.size(c) - F.size(F.array_remove(c, w))).cast("long") for w in dict.fromkeys(COMMON_WORDS)],
            (F.size(tokens) - F.size(c)).cast("long"),
        ),
    )
    counts = F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        _count(special, SYMBOLS).alias("n_symbols"),
        _repeated_lines(text).cast("long").alias("n_dup_lines"),
        _repeated_words(tokens).cast("long").alias("n_repeat_words"),
        _count(special, r"\p{Lu}").alias("n_capitals"),
        _count(special, r"[!-/:-@\[-`{-~]").alias("n_punctuation"),
        _count(special, r"\p{Nd}").alias("n_digits"),
        word_counts.alias("common_words"),
    )
    return split.withColumn("quality", counts)


def _classes() -> Column:
    q = F.col("quality")
    marks = q["n_punctuation"] - q["n_symbols"]
    rest = q["word_chars"] - q["n_capitals"] - q["n_punctuation"] - q["n_digits"]
    return F.array(q["n_capitals"], marks, q["n_symbols"], q["n_digits"], rest)


def _without_digits(classes: Column) -> Column:
    """The histogram of classes with digits among the other characters."""
    return F.array(classes[0], classes[1], classes[2], classes[3] + classes[4])


def references(measured_docs: DataFrame) -> DataFrame:
    """One row per language: the summed histograms ``ref_classes`` and ``ref_words``.

    Documents with symbols or with many capitals or digits are left out where others exist:
    the reference should show running text, not the corpus' share of rubbish.
    """
    q = F.col("quality")
    plain = (q["n_symbols"] == 0) & (5 * F.greatest(q["n_capitals"], q["n_digits"]) < q["word_chars"])

    def total(array: Column, n: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(plain, array[i])), F.sum(array[i])) for i in range(n)])

    return measured_docs.groupBy(F.col("lang").alias("ref_lang")).agg(
        total(_classes(), 5).alias("ref_classes"),
        total(F.col("quality.common_words"), len(dict.fromkeys(COMMON_WORDS)) + 1).alias("ref_words"),
    )


def jensen_shannon(left: Column, right: Column) -> Column:
    """Distance of two histograms of counts, 0 for equal shares, 1 for disjoint ones."""
    def total(array: Column) -> Column:
        return F.greatest(F.aggregate(array, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(1)).cast("double")

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def distance(sums: Column) -> Column:
        terms = F.zip_with(
            left, right, lambda a, b: part(a / sums["l"], b / sums["r"]) + part(b / sums["r"], a / sums["l"])
        )
        return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))

    return let(F.struct(total(left).alias("l"), total(right).alias("r")), distance)


def judged(measured_docs: DataFrame, language_references: DataFrame) -> DataFrame:
    """``measured_docs`` with the distances, ``base_failed`` and ``kept`` in ``quality``."""
    q = F.col("quality")
    joined = measured_docs.join(language_references, F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
    other = F.element_at("ref_words", -1) / F.aggregate("ref_words", F.lit(0).cast("long"), lambda a, x: a + x)
    none_common = F.element_at(q["common_words"], -1) == q["n_words"]
    distances = joined.withColumn(
        "quality",
        q.withField("class_distance", jensen_shannon(_classes(), F.col("ref_classes")))
        .withField("mark_distance", jensen_shannon(_without_digits(_classes()), _without_digits(F.col("ref_classes"))))
        .withField("word_distance", jensen_shannon(q["common_words"], F.col("ref_words")))
        .withField("chance", F.when(none_common & (q["n_words"] > 0), F.pow(other, q["n_words"])).otherwise(1.0)),
    ).drop(*language_references.columns)
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_SHARE * q["n_words"])
    limit = WORD_DISTANCE + WORD_NOISE / F.sqrt(q["n_words"])
    decorated = (q["mark_distance"] > MAX_CLASS_DISTANCE) | (q["class_distance"] > MAX_DIGIT_DISTANCE)
    far = ((q["word_chars"] >= MIN_CLASS_CHARS) & decorated) | (
        (q["n_words"] >= MIN_COMMON_WORDS) & ((q["word_distance"] > limit) | (q["chance"] < MIN_CHANCE))
    )
    return distances.withColumn("quality", q.withField("base_failed", failed).withField("kept", ~failed & ~far))


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject.

    The references are stored first. The documents are then measured again and judged in
    one pass, which is cheaper than moving their texts to a stored verdict.
    """
    known = stored(references(measured(docs.select("text", "lang"))), "language-references")
    whole = docs.select("text", "lang", F.struct("*").alias("document"))
    return judged(measured(whole), known).where("quality.kept").select("document.*")
