"""Quality rules: counts over whole texts, and likeness to trusted text.

Likeness is the mean over a document's hashed one- and two-word grams of the
log ratio between two multinomials: one counted over trusted documents, one
over the whole corpus.  Grams are hashed into buckets, whose number grows with
the corpus up to ``MOST_BUCKETS``, so the ratios fit into every task's memory
and no gram is shuffled but as a count.  Every document below the threshold is
turned away; nothing is drawn at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import staged, words_of

BLOCK = 1 << 10
ROW = 16  # Divides BLOCK; a power of two.
BYTES_A_BUCKET = 4
MOST_BUCKETS = 1 << 21
BROADCAST_IDS = 1 << 20
LEAST_LIKENESS = -0.25


def worked_out(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_hashes(text: Column) -> Column:
    """The hash of every word of a text, in order."""
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def gram_buckets(words: Column, buckets: int) -> Column:
    """The bucket of every word, and of every word with the one after it, from the hashes of the words.

    Pairs have a half of the buckets to themselves.  Most are rare, and would
    hide rare words that they share a bucket with.
    """
    half = buckets // 2

    def bucket(gram: Column) -> Column:
        return gram.bitwiseAND(F.lit(half - 1)).cast("int")

    pairs = F.transform(words, lambda w, i: bucket(F.xxhash64(w, F.get(words, i + 1))) + half)
    return F.concat(F.transform(words, bucket), pairs)


def bucket_number(docs: DataFrame) -> int:
    """A power of two: a bucket for every ``BYTES_A_BUCKET`` bytes of text, ``MOST_BUCKETS`` at most (8 MB of ratios)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_BUCKETS, max(BLOCK, 1 << (size // BYTES_A_BUCKET).bit_length()))


def likeness_model(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """One row: ``ratios``, the log ratio of every bucket.

    ``trusted`` holds ``doc_id``; all of them form the target.  The corpus counts cover all of ``docs``
    and are scaled to the size of the target, then both are smoothed by one.
    """
    known = staged(trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("known", F.lit(1)), "trusted")
    # Up to this many ids (about 20 MB) go to every executor; with more, the texts are shuffled to meet them.
    if known.count() <= BROADCAST_IDS:
        known = F.broadcast(known)
    grams = (
        docs.select("doc_id", "text")
        .join(known, "doc_id", "left")
        .select("known", F.explode(worked_out(word_hashes(F.col("text")), lambda w: gram_buckets(w, buckets))).alias("bucket"))
    )
    counts = staged(bucket_counts(grams), "gram-counts")

    def total(column: str) -> Column:
        return F.sum(sum(F.get(column, F.lit(i)) for i in range(ROW)))

    n, m = counts.agg(total("every"), total("target")).first()

    def ratio(every: Column, target: Column) -> Column:
        # The occurrence that is judged is no evidence itself: a gram found once in the corpus says nothing.
        expected = (every - 1) * F.lit((m or 0) / (n or 1))
        return F.when(every > 0, F.log(target + 1) - F.log(expected + 1)).otherwise(0).cast("float")

    ratios = F.array(*(ratio(F.get("every", F.lit(i)), F.get("target", F.lit(i))) for i in range(ROW)))
    every_row = docs.sparkSession.range(buckets // ROW).select(F.col("id").cast("int").alias("row"))

    def in_order(key: str, value: str) -> Column:
        return F.flatten(F.transform(F.sort_array(F.collect_list(F.struct(key, value))), lambda x: x[value]))

    return (
        every_row.join(counts.select("row", ratios.alias("ratios")), "row", "left")
        .select("row", F.coalesce("ratios", F.array_repeat(F.lit(0).cast("float"), ROW)).alias("ratios"))
        .groupBy(F.floor(F.col("row") / (BLOCK // ROW)).alias("block")).agg(in_order("row", "ratios").alias("part"))
        .agg(in_order("block", "part").alias("ratios"))
    )


def bucket_counts(grams: DataFrame) -> DataFrame:
    """``row, every, target``: how often each of ``ROW`` neighbouring buckets occurs, in all and where ``known`` is set.

    Every task meets most of the buckets and sends counts for them.  With a row for
    each bucket, keys and row headers would be most of what is shuffled.
    """
    place = F.col("bucket").bitwiseAND(ROW - 1)
    return grams.groupBy(F.floor(F.col("bucket") / ROW).cast("int").alias("row")).agg(
        F.array(*(F.count(F.when(place == i, 1)) for i in range(ROW))).alias("every"),
        F.array(*(F.count(F.when(place == i, F.col("known"))) for i in range(ROW))).alias("target"),
    )


def mean_ratio(buckets: Column, ratios: Column) -> Column:
    """The mean of the ratios of a text's grams; without any, zero."""
    total = F.aggregate(buckets, F.lit(0.0), lambda a, b: a + F.get(ratios, b))
    return F.coalesce(F.try_divide(total, F.size(buckets)), F.lit(0.0))


def repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that a text holds twice or more.

    ``words`` are hashes.  In a text with repeated windows each becomes one
    long: as much of its hash as leaves room for its place.  Once sorted,
    repeated windows stand next to each other, where whole hashes are compared.  A repeated window covers three
    words less what the one before it covers.
    """

    none = F.lit(0).cast("long")
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return worked_out(
        windows,
        lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), none).otherwise(covered_words(x)),
    )


def covered_words(windows: Column) -> Column:
    """Words that repeated windows cover, of the hashes of all windows."""

    def shifted(name: str, value: Column, by: Column) -> Column:
        return F.call_function(name, value, by)

    def repeated(s: Column, b: Column) -> Column:
        mask = shifted("shiftleft", F.lit(1).cast("long"), b) - 1

        def same(x: Column, y: Column) -> Column:
            def window(z: Column) -> Column:
                return F.get(windows, z.bitwiseAND(mask).cast("int"))

            return (shifted("shiftright", x.bitwiseXOR(y), b) == 0) & (window(x) == window(y))

        equal = F.transform(s, lambda x, k: F.when(same(x, F.get(s, k + 1)) | same(x, F.get(s, k - 1)), x.bitwiseAND(mask)))
        return F.sort_array(F.array_compact(equal))

    def union(places: Column) -> Column:
        return F.aggregate(
            places,
            F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("sum")),
            lambda a, i: F.struct(i.alias("last"), (a["sum"] + F.least(F.lit(3), i - a["last"])).alias("sum")),
            lambda a: a["sum"],
        )

    def packed(b: Column) -> Column:
        return F.sort_array(F.transform(windows, lambda h, i: shifted("shiftleft", h, b).bitwiseOR(i.cast("long"))))

    return worked_out(F.length(F.bin(F.size(windows))), lambda b: worked_out(packed(b), lambda s: union(repeated(s, b))))


def judged(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``likeness`` and ``kept`` of every document.

    A null or empty text has no words, a likeness of zero, and fails.  Texts
    of any length are counted whole; every row is judged by itself, repeated
    ones too.  No documents give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\u000b\f\r")) != "")
    buckets = bucket_number(docs)
    ratios = likeness_model(docs, trusted, buckets).scalar()
    by_words = worked_out(
        word_hashes(F.col("text")),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_words(w).alias("n_repeat_words"),
            mean_ratio(gram_buckets(w, buckets), F.col("ratios")).alias("likeness"),
        ),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        docs.select("doc_id", "text", ratios.alias("ratios"))
        .select(
            "doc_id",
            by_words.alias("by_words"),
            (F.length(text) - F.regexp_count(text, F.lit("[ \t-\r]"))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            worked_out(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )
        .select("doc_id", "by_words.*", "word_chars", "n_symbols", "n_dup_lines")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= LEAST_LIKENESS))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness"
        )
    )
