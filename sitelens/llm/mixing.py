"""Mixing the documents of several sources so that each source gives a set number
of words.

A source that must give more words than it has repeats every document as often as
fits: these whole copies are certain. The words still missing come from a sample in
which each document has the same or a given chance of one more copy. Documents are
ranked by random odds divided by the odds of their inclusion (Pareto sampling) and
taken in this order until the words are reached; the last one is taken in part.

No source is sorted or collected. The place in the order at which a source's words are
reached is found by sums over ever finer ranges of places, so a source of any size is
spread over all tasks, and each document then decides for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.llm.word_windows import words_of
from sitelens.operators.ordering import global_row_number
from sitelens.sources.store import materialize

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
RANGES = 1 << 12  # in which each pass looks for the end of a source's sample
SMALL_SOURCES = 100_000  # sources whose table (some 60 bytes each) goes to all tasks


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """`source`, `source_size` and `target` for rows of `source` and `size`.

    Sources in code-point order, NULL last, have the weights in turn and share the
    sum of all sizes by weight. No target is above `most_copies` times its source's
    size; what is cut off there goes to the others by weight."""
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = global_row_number(sums, [F.asc_nulls_last("source")], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    sources = materialize(numbered.select("source", "source_size", weight.alias("weight"), (most_copies * F.col("source_size")).alias("most")))
    total, shares = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    full, level = 0, total / shares if shares else 0.0
    while True:
        target = F.least("most", level * F.col("weight")).cast("double").alias("target")
        capped = F.col("most") < level * F.col("weight")
        now_full, fixed, shares = sources.agg(F.count_if(capped), F.sum(F.when(capped, F.col("most"))), F.sum(F.when(~capped, F.col("weight")))).first()
        if now_full == full:
            return sources.select("source", "source_size", target)
        full, level = now_full, (total - fixed) / shares


def _place(draw: Column, chance: Column, preference: Column) -> Column:
    """Place from 0 to 1 in the order of random odds by inclusion odds."""
    ratio = draw / (1 - draw) * (1 - chance) / (chance * preference)
    return ratio / (1 + ratio)


def _reached(sums: DataFrame, place: str) -> DataFrame:
    """For each source the first row in the order of `place` at which `size`, summed up,
    reaches `missing`; `missing` becomes what the rows before it leave over."""
    before = F.coalesce(F.sum("size").over(Window.partitionBy("number").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.col("missing") - F.col("before")
    return sums.withColumn("before", before).where((left > 0) & (left <= F.col("size"))).withColumn("missing", left).drop("before")


def sample_ends(rows: DataFrame) -> DataFrame:
    """`number`, `end` and `part`: documents of a source before place `end` have one more
    copy, and those at `end` only `part` words of it. Reads `number` (of the source),
    `missing`, `size` and `place`."""
    ranged = rows.where("missing > 0 AND size > 0")
    for fineness in (RANGES, RANGES * RANGES):
        found = ranged.withColumn("range", F.floor(F.col("place") * fineness))
        ends = _reached(found.groupBy("number", "range").agg(F.sum("size").alias("size"), F.first("missing").alias("missing")), "range")
        ranged = found.drop("missing").join(ends.select("number", "range", "missing"), ["number", "range"]).drop("range")
    equal = ranged.groupBy("number", "place").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.first("missing").alias("missing"))
    return _reached(equal, "place").select("number", F.col("place").alias("end"), F.floor(F.col("missing") / F.col("n")).alias("part"))


def mix_sources(df: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The rows of `df` with `source_size`, `target` and `taken`, the words that the mix
    takes of each row, repeats counted.

    `df` has `doc_id`, `source` and `size` (words), and may have `preference`, a positive
    factor on the odds of one more copy (NULL: 1). Other columns stay. The same rows and
    `seed` give the same mix. Rows of size 0 are never taken, NULL is a source of its own,
    and rows equal in all columns are taken alike."""
    targets = source_targets(df, weights, most_copies)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = materialize(
        targets.select(
            F.monotonically_increasing_id().alias("number"), F.col("source").alias("of_source"), "source_size", "target",
            whole.alias("whole"), F.round(F.col("target") - whole * F.col("source_size")).cast("long").alias("missing"),
        )
    )
    spread = F.broadcast if sources.count() <= SMALL_SOURCES else lambda table: table
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), 12)
    chance = F.least(F.try_divide("missing", "source_size"), F.lit(0.999999))  # below 1, so that odds exist
    preference = F.coalesce("preference", F.lit(1.0)) if "preference" in df.columns else F.lit(1.0)
    placed = df.join(spread(sources), F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "place", F.when(F.col("missing") > 0, _place((bits + 0.5) / 2**52, chance, preference))
    )
    ends = materialize(sample_ends(placed.select("number", "missing", "size", "place")))
    more = F.when(F.col("place") < F.col("end"), F.col("size")).when(F.col("place") == F.col("end"), F.least("part", "size")).otherwise(0)
    taken = (F.col("whole") * F.col("size") + more).cast("long")
    return placed.join(spread(ends), "number", "left").select(*df.columns, "source_size", "target", taken.alias("taken"))


def document_shares(documents: DataFrame) -> DataFrame:
    """Words that a mix of all documents takes of each. A NULL text has no words."""
    sizes = materialize(documents.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_texts(df: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows and columns of `df` (with `doc_id`, `source` and `text`), each
    repeated as often as it is taken. A copy taken in part holds the text's first words,
    joined by spaces."""
    words = words_of(F.col("__text"))
    rows = df.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"), F.struct(*df.columns).alias("row"))
    taken = mix_sources(rows, **options).where("taken > 0")
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1)))
    length = F.least("size", F.col("taken") - F.col("copy") * F.col("size")).cast("int")
    text = F.when(length == F.col("size"), F.col("__text")).otherwise(F.array_join(F.slice(words, 1, length), " "))
    return copies.withColumn("__text", F.col("row.text")).select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in df.columns])
