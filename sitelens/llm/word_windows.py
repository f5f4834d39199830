"""Column expressions on the words of texts, free of Python at run time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words of a text, split at ASCII white space; NULL has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def eight_word_hashes(words: Column) -> Column:
    """A hash of every window of eight words, in order. Hashes of one word are
    joined to those of two, four and eight."""

    def joined(hashes: Column, step: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, step + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    one = F.transform(words, lambda word: F.xxhash64(word))
    eight = let(let(let(one, lambda h: joined(h, 1)), lambda h: joined(h, 2)), lambda h: joined(h, 4))
    return let(eight, lambda h: F.slice(h, 1, F.greatest(F.size(h) - 7, F.lit(0))))


def words_in_repeats(windows: Column) -> Column:
    """Words that lie in windows of eight found more than once."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = let(
            ordered,
            lambda o: F.zip_with(
                o, F.slice(o, 2, F.size(o)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))
            ),
        )
        places = F.sort_array(F.array_distinct(F.flatten(equal)))
        lengths = let(places, lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(8), F.coalesce(b - a, F.lit(8)))))
        return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
