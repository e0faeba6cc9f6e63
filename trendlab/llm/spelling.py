"""Spelling variants: words one edit apart, and the form that most writers use.

Letters are first mapped to a few symbols. Words one edit apart are then at
most one edit apart in symbols too, and over so few symbols all neighbours of
a reduced word can be written out and looked up in the reduced vocabulary.
What is found is verified on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.storage import new_run_dir, write_parquet

SYMBOLS = "abcdefgh"
# The neighbours of a word take space in the square of its length; longer words are compared by their halves.
LONG_WORD = 40


def words_of(text: Column | str) -> Column:
    """Runs of Latin letters in a text, with A-Z in lower case; none if it is null."""
    runs = F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit("([A-Za-zÀ-ÿ]+)"), F.lit(1))
    small = lambda w: F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.transform(runs, small), F.array().cast("array<string>"))


def _symbols(word: Column) -> Column:
    """The word over the reduced alphabet."""
    one = lambda c: F.substring(F.lit(SYMBOLS), F.pmod(F.ascii(c), F.lit(len(SYMBOLS))) + 1, F.lit(1))
    return F.array_join(F.transform(F.split(word, ""), one), "")


def _neighbours(reduced: Column) -> Column:
    """Hashes of a reduced word, of all words with one symbol less, and of those with one later symbol in place of another.

    Insertions and earlier symbols are left to the neighbour, which reaches this word the other way round.
    """
    before, after = lambda i: F.substring(reduced, F.lit(1), i - 1), lambda i: F.substring(reduced, i + 1, F.length(reduced))
    places = F.sequence(F.lit(1), F.length(reduced))
    shorter = F.transform(places, lambda i: F.concat(before(i), after(i)))
    later = lambda i: F.filter(F.split(F.lit(SYMBOLS), ""), lambda s: s > F.substring(reduced, i, F.lit(1)))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(later(i), lambda s: F.concat(before(i), s, after(i)))))
    return F.transform(F.array_distinct(F.concat(F.array(reduced), shorter, replaced)), lambda s: F.xxhash64(s))


def _halves(word: Column, longer: Column) -> Column:
    """Hashes of both halves of a word, for pairs whose longer word has the given length. One edit leaves a half as it is."""
    half = F.floor(longer / 2).cast("int")
    return F.array(F.xxhash64(longer, F.lit("first"), F.left(word, half)), F.xxhash64(longer, F.lit("last"), F.right(word, longer - half)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter turns into each other, each pair once.

    ``vocabulary`` has distinct ``word`` and their counts ``n``; the pairs have ``a``, ``n_a``, ``b`` and ``n_b``.
    """
    length, word = F.length("word"), F.col("word")
    whole = vocabulary.withColumn("reduced", _symbols(word))
    side = lambda df, keys, x: df.select(F.explode(keys).alias("key"), *[F.col(c).alias(d) for c, d in (("word", x), ("n", f"n_{x}"), ("reduced", f"reduced_{x}"))])
    verified = lambda pairs, once: pairs.where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")
    short = whole.where(length <= LONG_WORD)
    near = side(short, _neighbours(F.col("reduced")), "a").join(side(short, F.array(F.xxhash64("reduced")), "b"), "key")
    long = side(whole.where(length > LONG_WORD), _halves(word, length), "a")
    far = long.join(side(whole.where(length >= LONG_WORD), F.concat(_halves(word, length), _halves(word, length + 1)), "b"), "key")
    # Words of one length that share a key meet from both sides, so one of the two ways counts.
    ordered = F.col("a") < F.col("b")
    return verified(near, ordered | (F.col("reduced_a") != F.col("reduced_b"))).union(
        verified(far, ordered | (F.length("a") > F.length("b"))).distinct()
    )


def _roots(forms: DataFrame, run: str) -> DataFrame:
    """Follow each word's form to the last one: ``word``, ``root``.

    Every round doubles how far a word sees. Counts at least double from form
    to form, so the longest chain has fewer steps than the largest count has bits.
    """
    up, turn = write_parquet(forms.toDF("word", "root"), f"{run}/roots-0"), 0
    while True:
        turn += 1
        further = up.select(F.col("word").alias("root"), F.col("root").alias("next"))
        up = up.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        up = write_parquet(up, f"{run}/roots-{turn}")
        if up.where("moved").isEmpty():
            return up.select("word", "root")
        up = up.drop("moved")


def spelling_variants(words: DataFrame, *, word: str = "word", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """For each word, the more common word that it is probably a variant of.

    ``words`` has a row per occurrence. Words of at least ``least_length``
    letters that occur ``least_count`` times are returned, each once: ``word``,
    its count ``n``, ``n_near`` (how many others are one edit away), ``form``
    (the most common of those, of equally common ones the first in code-point
    order, if it occurs at least twice as often as the word, else null),
    ``form_n`` (its count) and ``root``, where following the forms ends: the
    word itself if it has none. Null words are passed over.
    """
    run = new_run_dir(words.sparkSession, "spelling")
    counted = words.select(F.col(word).alias("word")).where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = write_parquet(counted.where(F.col("n") >= least_count), f"{run}/words")
    pairs = near_words(vocabulary)
    way = lambda a, b: F.struct(F.col(a).alias("word"), F.col(b).alias("near"), F.col(f"n_{b}").alias("n"))
    best = pairs.select(F.inline(F.array(way("a", "b"), way("b", "a")))).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= 2 * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    )
    found = write_parquet(found, f"{run}/forms")
    roots = _roots(found.where("form is not null").select("word", "form"), run)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
