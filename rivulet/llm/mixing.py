"""Mix sources to target weights by systematic sampling.

Every source gets a share of words by its weight, at most ``ceiling`` times
what it has.  Documents of a source are laid out in order of size; each adds
its expected copies to a running sum that starts at one random offset, and is
emitted once for every whole number the sum crosses.  Neighbours in that order
have nearly equal sizes, so the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import staged, words_of

SPLITS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, ceiling: float) -> DataFrame:
    """Targets of sources from ``(source, source_size)``: one row a source.

    The level ``L`` at which ``sum(min(ceiling * size, weight * L))`` is the
    whole amount is found by one pass over the sources in the order in which
    they reach their ceiling, which is what resharing the excess leads to.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ceiling = Window.orderBy("reach", "place")
    up_to = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ceiling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    most = F.lit(float(ceiling)) * F.col("source_size")
    level = (F.col("amount") - F.coalesce(F.sum("most").over(up_to), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("reach", F.col("most") / F.col("weight"))
        .withColumn("amount", F.sum("source_size").over(everything) * float(share))
        .withColumn("level", F.when(level <= F.col("reach"), level))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target"))
    )


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    ceiling: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Copies of each document in the mix, from ``(doc_id, source, size)`` rows.

    Returns the rows with ``source_size``, ``target`` and ``copies`` (0, 1 or
    2 with a ceiling of 2).  Sources take the weights in turn by code point, a
    null source last.  Documents without words are taken like others but add
    nothing.  Repeated rows are documents of their own.  A rerun with the same
    seed takes the same copies.  No documents give no rows.

    The running sum is split: documents of one source and size are dealt to
    64 parts by a hash, counts of the parts are summed first, and the place
    within a part is added, so no source has to pass through one task.
    """
    key = ["source", "size", "part"]
    parts = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPLITS)))
    counts = parts.groupBy(*key).count()
    before = Window.partitionBy("source").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
    targets = source_targets(sizes, weights, share, ceiling)
    targets = targets.withColumnRenamed("source", "of")
    starts = (
        starts.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("of")))
        .select(*(F.col(c).alias(f"at_{c}") for c in key), "before", "source_size", "target")
    )
    same = [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in key]
    joined = parts.join(starts, same[0] & same[1] & same[2]).drop(*(f"at_{c}" for c in key))
    place = F.col("before") + F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor(F.col("place") * rate + offset) - F.floor((F.col("place") - 1) * rate + offset)
    return (
        joined.withColumn("place", place)
        .withColumn("copies", F.least(crossed, F.ceil(rate)).cast("long"))
        .drop("part", "before", "place")
    )


def word_count(text: Column) -> Column:
    """Words of a text as a long; null has none."""
    return F.size(words_of(text)).cast("long")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document of ``(doc_id, text, source)``: see :func:`mix`."""
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    return mix(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def resampled(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; rows taken not at all go.

    Only ids, hashes and sizes take part in the mix; texts are joined once.
    """
    mark = F.xxhash64("text")
    sized = docs.select("doc_id", "source", mark.alias("mark"), word_count(F.col("text")).alias("size"))
    key = ["doc_id", "source", "mark"]
    taken = mix(staged(sized, "mixing-sizes")).groupBy(*key).agg(F.sum("copies").alias("copies_")).where("copies_ > 0")
    taken = taken.select(*(F.col(c).alias(f"taken_{c}") for c in key), "copies_")
    same = F.col("doc_id").eqNullSafe(F.col("taken_doc_id")) & F.col("source").eqNullSafe(F.col("taken_source"))
    once = Window.partitionBy("taken_doc_id", "taken_source", "taken_mark").orderBy("taken_mark")
    return (
        docs.join(taken, same & (mark == F.col("taken_mark")))
        .withColumn("turn_", F.row_number().over(once))
        .where("turn_ = 1")
        .select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies_")).alias("copy_"))
        .drop("copy_")
    )
