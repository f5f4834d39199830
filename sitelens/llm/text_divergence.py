"""Quality rules on how far a text lies from ordinary text of its language.

Every document gets two histograms: its characters by class, and its words by
the language and rank of frequent function words. References are the mean
histograms of all documents of each known language. For other languages with
enough documents, the frequent words are taken from these; documents of a
language without a reference are not judged by words. A document is rejected if
its Jensen-Shannon distance from the nearest reference is too large; histograms
of very few words say little and are not judged.

Everything runs on built-in functions. One row of counts for each document is
stored before references are formed, so texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.common_words import COMMON_WORDS
from sitelens.llm.word_windows import WHITE_SPACE, eight_word_hashes, words_in_repeats, words_of
from sitelens.sources.store import materialize

MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Largest distances (0 to 1) from the nearest reference, and the number of
#: words from which the word histogram is judged.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE, MIN_JUDGED_WORDS = 0.3, 0.2, 50
#: Documents that a language needs for a reference of its own, and the number of
#: its most frequent words, of which the first ones form the top bin.
MIN_DOCUMENTS, FREQUENT_WORDS, TOP_WORDS = 20, 25, 8

#: Character classes beside lower-case and other characters of words.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "stop": r"[.,;:!?'\"()-]"}
SYMBOLS = r"[#*$%&|<>]"
CHARACTER_BINS = ["c_upper", "c_digit", "c_stop", "n_symbols", "c_rest"]


def word_bins() -> dict[str, list[str]]:
    """Frequent words by language and rank, each in its first bin only."""
    bins, seen = {}, set()
    for lang, words in COMMON_WORDS.items():
        for part, some in (("top", words[:8]), ("next", words[8:])):
            bins[f"w_{lang}_{part}"] = [w for w in some if w not in seen]
            seen.update(some)
    return bins


WORD_BINS = word_bins()
#: Frequent words of the document's own language, if it is not a known one.
OWN_BINS = ["own_top", "own_next"]


def frequent_words(df: DataFrame, text_column: str, lang_column: str) -> DataFrame | None:
    """For each language (`lang`) that is not a known one and has enough
    documents, its most frequent words `top` and `next`; None if there is none."""
    lang = F.col(lang_column)
    unknown = df.where(lang.isNotNull() & ~lang.isin(list(COMMON_WORDS))).select(lang.alias("lang"), F.col(text_column).cast("string").alias("text"))
    languages = materialize(unknown.groupBy("lang").count().where(F.col("count") >= MIN_DOCUMENTS).select("lang"))
    if languages.isEmpty():
        return None
    texts = unknown.join(F.broadcast(languages), "lang", "left_semi")
    counts = texts.select("lang", F.explode(words_of(F.lower(F.coalesce("text", F.lit(""))))).alias("word")).where(F.col("word").rlike(r"^\p{L}+$")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    ranked = counts.withColumn("rank", rank).where(F.col("rank") <= FREQUENT_WORDS)
    top = F.col("rank") <= TOP_WORDS
    return materialize(ranked.groupBy("lang").agg(F.collect_list(F.when(top, F.col("word"))).alias("top"), F.collect_list(F.when(~top, F.col("word"))).alias("next")))


def number_among(frequent: Column) -> Column:
    """How many of a row's `words` are in a list; 0 without a list."""
    return F.when(frequent.isNull(), 0).otherwise(F.size(F.filter("words", lambda word: F.array_contains(frequent, F.lower(word)))))


def text_counts(df: DataFrame, id_column: str, text_column: str, lang_column: str) -> DataFrame:
    """Counts and histograms, one row for each input row."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = df.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), text.alias("text"), words_of(text).alias("words"))
    frequent = frequent_words(df, text_column, lang_column)
    if frequent is None:
        own = [F.lit(0).cast("long").alias(name) for name in OWN_BINS]
    else:
        rows = rows.join(F.broadcast(frequent), "lang", "left")
        own = [number_among(F.col(words)).cast("long").alias(name) for name, words in zip(OWN_BINS, ("top", "next"))]
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        words_in_repeats(eight_word_hashes(F.col("words"))).cast("long").alias("n_repeat_words"),
        *[F.regexp_count("text", F.lit(form)).cast("long").alias(f"c_{name}") for name, form in CLASSES.items()],
        *own,
        "words",
    )
    keys = [c for c in counted.columns if c != "words"]
    word = F.lower("word")
    bins = [F.count(F.when(word.isin(words), 1)).alias(name) for name, words in WORD_BINS.items()]
    return counted.select(*keys, F.explode_outer("words").alias("word")).groupBy(*keys).agg(*bins)


def shares(bins: list[Column], total: Column) -> Column:
    return F.array(*[F.greatest(b, F.lit(0)) / F.greatest(total, F.lit(1)) for b in bins])


def distance(own: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""

    def half(p: Column, middle: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)

    parts = F.zip_with(own, reference, lambda p, q: half(p, (p + q) / 2) + half(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, part: total + part) / 2, F.lit(0.0)))


def nearest(own: Column, references: Column) -> Column:
    """Distance from the nearest reference; 0 without any."""
    return F.coalesce(F.array_min(F.transform(references, lambda reference: distance(own, reference))), F.lit(0.0))


def means(histogram: str, bins: int) -> Column:
    """Mean of each bin over all rows."""
    return F.array(*[F.avg(F.col(histogram)[i]) for i in range(bins)]).alias(histogram)


def judge_texts(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """One row for each input row: `id`, counts (`n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines`, `n_repeat_words`), `base_failed`, the distances
    `character_distance` and `word_distance`, and `kept`.

    NULL and empty texts have no words and are rejected. Without a reference for a
    document, its distance is 0; so the words of a text of no stated language, which
    may be of any, are not judged. Rows with a NULL or repeated id are judged like
    any other."""
    rest = F.col("word_chars") - F.col("c_upper") - F.col("c_digit") - F.col("c_stop") - F.col("n_symbols")
    common = [F.col(c) for c in WORD_BINS]
    own = [F.col(c) for c in OWN_BINS]
    figures = ["id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "own_top"]
    counts = materialize(text_counts(df, id_column, text_column, lang_column).withColumn("c_rest", rest).select(
        *figures,
        shares([F.col(c) for c in CHARACTER_BINS], F.col("word_chars")).alias("characters"),
        shares([*common, F.col("n_words") - sum(common, F.lit(0))], F.col("n_words")).alias("words"),
        shares([*own, F.col("n_words") - sum(own, F.lit(0))], F.col("n_words")).alias("own_words"),
    ))
    of_known = F.col("lang").isin(list(COMMON_WORDS))
    judged_by_words = F.col("n_words") >= MIN_JUDGED_WORDS
    references = counts.where(judged_by_words & of_known).groupBy("lang").agg(means("characters", len(CHARACTER_BINS)), means("words", len(WORD_BINS) + 1))
    known = references.select("characters", "words").collect()  # one row for each known language

    def literals(name: str) -> Column:
        return F.array(*[F.array(*map(F.lit, row[name])) for row in known]).cast("array<array<double>>")

    # Documents of other languages are compared with their own language.
    others = counts.where(~F.coalesce(of_known, F.lit(False)) & judged_by_words & (F.col("own_top") > 0)).groupBy("lang").agg(
        means("characters", len(CHARACTER_BINS)).alias("ref_characters"), means("own_words", len(OWN_BINS) + 1).alias("ref_words"), F.count("*").alias("n")
    )
    counts = counts.join(F.broadcast(others.where(F.col("n") >= MIN_DOCUMENTS)), "lang", "left")  # one row for each language
    has_own = F.col("ref_words").isNotNull()
    own_reference = F.when(has_own, F.array("ref_characters")).otherwise(F.array().cast("array<array<double>>"))
    character_distance = nearest(F.col("characters"), F.concat(literals("characters"), own_reference))
    word_distance = (
        F.when(of_known, nearest(F.col("words"), literals("words")))
        .when(has_own, distance(F.col("own_words"), F.col("ref_words"))).otherwise(0.0)
    )

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = counts.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        character_distance.alias("character_distance"), word_distance.alias("word_distance"),
    )
    few = F.col("n_words") < MIN_JUDGED_WORDS
    near = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (few | (F.col("word_distance") <= MAX_WORD_DISTANCE))
    return judged.withColumn("kept", ~F.col("base_failed") & near)


def document_quality(documents: DataFrame) -> DataFrame:
    """Per document the counts and the verdict of the quality rules."""
    return judge_texts(documents).withColumnRenamed("id", "doc_id")


def keep_good_texts(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The rows of `df` that the rules keep. A row without an id can't be
    looked up and is rejected only if its text is NULL or empty."""
    rejected = judge_texts(df, id_column, text_column, lang_column).where("NOT kept").select(F.col("id").alias("__id")).distinct()
    kept = df.join(rejected, F.col(id_column) == F.col("__id"), "left_anti")
    return kept.where(F.col(id_column).isNotNull() | (F.coalesce(text_column, F.lit("")) != ""))
