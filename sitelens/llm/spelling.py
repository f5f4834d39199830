"""Spellings of one word, grouped around the most frequent one.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. As sets of counted letters ("the second e"), near words differ in at most
two elements. The letters are dealt into three parts, so near words have
all the same letters in at least one part: these letters are a word's signatures.
One edit also leaves the first or the last half of a word alone, so half a word is
added to each signature. Words that share a key are joined and compared.

Only the distinct words and their counts are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.line_dedup import LOWER, UPPER
from sitelens.sources.store import materialize

RUN = r"[a-zÀ-ÿ]+"
MIN_CHARS, MIN_COUNT = 5, 3
PARTS = 3  # one more than the elements in which near words may differ


def letter_runs(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`doc` and `run` for each run of Latin letters in the texts, A-Z in lower
    case. A NULL or empty text has none."""
    lower = F.translate(text_column, UPPER, LOWER)
    return df.select(F.col(id_column).alias("doc"), F.explode(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))).alias("run"))


def _signatures(word: Column) -> list[Column]:
    """The word's sorted letters in each part."""
    letters = F.array_sort(F.split(word, ""))
    return [F.array_join(F.filter(letters, lambda c: F.ascii(c) % PARTS == part), "") for part in range(PARTS)]


def _keys(word: Column, shorter: Column) -> Column:
    """Keys that `word` shares with any near word if the shorter of both, or each,
    has `shorter` letters."""
    half = (shorter / 2).cast("int")
    ends = [F.left(word, half), F.right(word, half)]
    return F.array(*[
        F.xxhash64(shorter, F.lit(side), end, F.lit(part), letters)
        for part, letters in enumerate(_signatures(word)) for side, end in enumerate(ends)
    ])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs `a`, `b` of near words, each once. `words` has distinct words of two
    letters or more in the column `word`."""
    length = F.char_length("word")
    short = words.select(F.col("word").alias("a"), F.explode(_keys(F.col("word"), length)).alias("key"))
    longer = words.select(F.col("word").alias("b"), F.explode(_keys(F.col("word"), length - 1)).alias("key"))
    equal = short.withColumnRenamed("a", "b")
    joined = short.join(equal, "key").where("a < b").unionByName(short.join(longer, "key"))
    return joined.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def spelling_variants(runs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Each distinct `run` of at least `min_chars` letters found `min_count` times.

    `n` is its count and `n_near` the number of its near words. `form` is the most
    frequent near word (of equally frequent ones the first in code-point order) if at
    least twice as frequent, else NULL, with its count `form_n`. `root` is the
    last word reached from form to form, or the word itself. NULL and empty runs
    are left out, and a table without runs gives no rows."""
    counted = runs.where(F.char_length("run") >= min_chars).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
    words = materialize(counted.where(F.col("n") >= min_count))
    pairs = near_words(words.select("word"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(words.select(F.col("word").alias("b"), "n"), "b")
    near = others.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("rank"), "b")).alias("best"))
    best_n = -F.col("best")["rank"]
    leads = best_n >= 2 * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word", F.when(leads, F.col("best")["b"]).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, best_n).alias("form_n"),
        )
    )
    return found.join(roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the end of its chain of forms, for words with a `form`.
    Each round doubles the steps taken; counts double from form to form, so chains
    are short."""
    steps = materialize(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return steps
