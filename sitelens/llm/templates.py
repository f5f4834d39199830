"""Benchmark questions in documents, also with other numbers and names.

Numbers, names and units become typed placeholders. Windows of the resulting
template are hashed and joined with those of the benchmark. Of the documents
found, the values behind the placeholders are lined up with those of the
question: a question asked again with new values replaces each value by one and
the same other value, while a chance likeness of form does not. A document may
hold a question several times, each time with other values, so every occurrence
is judged by itself.

Only built-in functions are used. The windows of documents are not shuffled
while the benchmark is small enough to broadcast, which is measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.sources.store import materialize

WINDOW = 8
#: The template of a shorter question says too little, so it must stand in a
#: document word for word. Phrases below SHORTEST words occur in any text.
SHORTEST = 4
#: A question counts as found if this share of its windows stands in a document
#: and this share of its values is replaced consistently.
MIN_SHARE, MIN_CONSISTENT = 0.5, 0.8
BROADCAST_WINDOWS = 500_000

UNITS = "mm|cm|m|km|mg|g|kg|t|ml|cl|l|s|sec|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inch|inches|pounds?|dollars?|euros?|percent|°c|°f"
#: Placeholders in the order in which they are put in. Each keeps the value
#: behind a mark, so `5 km` becomes `\x01n5` and `\x01ukm`.
NUMBER = r"(?<![\p{L}\p{N}])(\p{Nd}+(?:[.,]\p{Nd}+)*)(?![\p{L}\p{N}])"
UNIT = rf"(?i)(\x01n[\p{{Nd}}.,]+\s*)({UNITS})(?![\p{{L}}\p{{N}}])"
CAPITALISED = r"(\p{Lu}\p{Ll}+)(?![\p{L}\p{N}])"
NAME = rf"(?<![\p{{L}}\p{{N}}\x01]){CAPITALISED}"
#: A name for sure; another capitalised word may only start a sentence or line.
INNER_NAME = rf"(?<=[\p{{L}}\p{{N}},;] ){CAPITALISED}"
MARKED, FIRST = "\x01", "\x01s"
VALUES = "^\x01[np]"  # units may stay as they are


def marked_words(text: Column, tell_first: bool = False) -> Column:
    """Lower-case words of a text; a value is marked with its type. Every
    capitalised word counts as a name; with `tell_first`, one that may only
    start a sentence has a mark of its own."""
    text = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), NUMBER, "\x01n$1")
    text = F.regexp_replace(text, UNIT, "$1 \x01u$2")
    if tell_first:
        text = F.regexp_replace(F.regexp_replace(text, INNER_NAME, "\x01p$1"), NAME, f"{FIRST}$1")
    else:
        text = F.regexp_replace(text, NAME, "\x01p$1")
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"(?:[^\p{L}\p{N}\x01.,]|[.,](?!\p{Nd}))+", " ")), " ")


def first_words_as(words: Column, mark: str) -> Column:
    """The words with another mark, or none, for those that start a sentence."""
    return F.transform(words, lambda w: F.when(w.startswith(FIRST), F.concat(F.lit(mark), F.substr(w, F.lit(len(FIRST) + 1)))).otherwise(w))


def template_of(words: Column) -> Column:
    """The words with every value replaced by its type."""
    return F.transform(words, lambda w: F.when(w.startswith(MARKED), F.substring(w, 1, 2)).otherwise(w))


def windows_of(rows: DataFrame, key: str) -> DataFrame:
    """A hash for every window of the templates in `words`, with its place."""
    placed = rows.select(key, template_of(F.col("words")).alias("template")).where(F.size("template") >= WINDOW)
    each = placed.select(key, "template", F.posexplode("template").alias("at", "word")).where(F.col("at") <= F.size("template") - WINDOW)
    return each.select(key, "at", F.xxhash64(*[F.get("template", F.col("at") + i) for i in range(WINDOW)]).alias("window"))


def find_short_questions(documents: DataFrame, items: DataFrame) -> DataFrame | None:
    """Pairs `doc`, `item` of questions of SHORTEST to WINDOW - 1 words that stand
    in a document with the same values; None if there are no such questions."""

    def plain(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(key, F.transform("words", lambda w: F.regexp_replace(w, "^\x01[a-z]", "")).alias("words"))

    asked = plain(items, "item").where(F.size("words").between(SHORTEST, WINDOW - 1))
    asked = materialize(asked.select("item", F.size("words").alias("n"), F.array_join("words", " ").alias("phrase")))
    lengths = sorted(row.n for row in asked.select("n").distinct().collect())
    if not lengths:
        return None
    known = asked.select("item", "phrase")
    if asked.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    places = plain(documents, "doc").select("doc", "words", F.posexplode("words").alias("at", "word"))
    phrases = [
        F.when(F.col("at") + n <= F.size("words"), F.concat_ws(" ", *[F.get("words", F.col("at") + i) for i in range(n)])) for n in lengths
    ]
    return places.select("doc", F.explode(F.array(*phrases)).alias("phrase")).join(known, "phrase").select("doc", "item").distinct()


def with_occurrences(pairs: DataFrame) -> DataFrame:
    """Matching windows (`doc`, `item`, `at`, `item_at`, and `once` for a window
    that its question has once), each with the `parts` of the document in which
    it is judged.

    These are the windows equally far from their place in the question, which
    hold a copy without added or missing words; those up to the next place where
    the question starts again, which hold a copy with such changes; and the whole
    document, for a question spread over it."""
    in_order = Window.partitionBy("doc", "item").orderBy("at", "item_at")
    before = F.last(F.when(F.col("once"), F.col("item_at")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    again = pairs.withColumn("again", (F.col("once") & (F.col("item_at") <= before)).cast("int"))
    numbered = again.withColumn("run", F.sum(F.coalesce("again", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    parts = [("shift", F.col("at") - F.col("item_at")), ("run", F.col("run")), ("all", F.lit(0))]
    each = F.array(*[F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number")) for kind, number in parts])
    return numbered.select("doc", "item", "at", "item_at", each.alias("parts"))


def find_questions(
    df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """A row for each document and question found in it: `doc`, `item`, the
    `share` of the question's windows found, and `consistent`, the share of its
    values that are replaced by one value each (1 if it has none), both of the
    occurrence that fits best.

    A question of fewer than WINDOW words is found only with its own values, and
    one of fewer than SHORTEST words never, as it can't be told from chance. Rows with a NULL id or text are not searched; questions without an
    id or text are not looked for. Repeated rows count once."""
    items = benchmark.where(F.col(item_column).isNotNull()).select(F.col(item_column).alias("item"), marked_words(F.col(item_text), True).alias("words"))
    items = items.dropDuplicates(["item"])
    # The first word of a sentence may be a name, or stand in lower case in a document.
    either = [items.withColumn("words", first_words_as(F.col("words"), mark)) for mark in ("\x01p", "")]
    asked = materialize(windows_of(either[0].unionByName(either[1]), "item").withColumnRenamed("at", "item_at").distinct())
    known = asked.select("window").distinct()
    small = asked.count() <= BROADCAST_WINDOWS
    texts = df.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    documents = texts.select("doc", marked_words(F.col("text")).alias("words"))
    hits = materialize(windows_of(documents, "doc").join(F.broadcast(known) if small else known, "window", "left_semi").distinct())
    matched = hits.join(F.broadcast(asked) if small else asked, "window")

    sizes = asked.groupBy("item").agg(F.count_distinct("item_at").alias("windows"))
    enough = F.col("n") / F.col("windows") >= MIN_SHARE
    found = matched.groupBy("doc", "item").agg(F.count_distinct("item_at").alias("n")).join(sizes, "item")
    found = materialize(found.where(enough).select("doc", "item", "windows"))

    # Occurrences with enough windows, of the pairs found.
    once = F.count("*").over(Window.partitionBy("item", "window")) == 1
    places = asked.select("item", "item_at", once.alias("once")).groupBy("item", "item_at").agg(F.min("once").alias("once"))
    pairs = matched.join(found.select("doc", "item"), ["doc", "item"]).select("doc", "item", "at", "item_at").distinct()
    pairs = materialize(with_occurrences(pairs.join(places, ["item", "item_at"])).select("doc", "item", "at", "item_at", F.explode("parts").alias("part")))
    parts = pairs.groupBy("doc", "item", "part").agg(F.count_distinct("item_at").alias("n")).join(found, ["doc", "item"])
    parts = parts.where(enough).select("doc", "item", "part", (F.col("n") / F.col("windows")).alias("share"))

    # Their values on both sides, place by place. A first word that questions
    # also hold in lower case is no name.
    plain = items.select(F.explode("words").alias("plain")).where(~F.col("plain").startswith(MARKED)).distinct()
    held = texts.join(found.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"]).select("doc", marked_words(F.col("text")).alias("words"))

    def values(rows: DataFrame, key: str, place: str, value: str) -> DataFrame:
        each = rows.select(key, F.posexplode("words").alias(place, value))
        return each.where(F.col(value).rlike(VALUES))

    judged_windows = pairs.join(parts.select("doc", "item", "part"), ["doc", "item", "part"])
    offsets = judged_windows.select("doc", "item", "part", F.explode(F.sequence(F.lit(0), F.lit(WINDOW - 1))).alias("k"), "at", "item_at")
    lined_up = offsets.select("doc", "item", "part", (F.col("at") + F.col("k")).alias("at"), (F.col("item_at") + F.col("k")).alias("item_at")).distinct()
    first = items.select("item", F.posexplode("words").alias("item_at", "word")).where(F.col("word").startswith(FIRST))
    first = first.select("item", "item_at", F.substr("word", F.lit(len(FIRST) + 1)).alias("plain")).join(plain, "plain", "left_anti")
    asked_values = values(items, "item", "item_at", "asked").unionByName(first.select("item", "item_at", F.concat(F.lit("\x01p"), "plain").alias("asked")))
    slots = lined_up.join(asked_values, ["item", "item_at"])
    slots = slots.join(values(held, "doc", "at", "found"), ["doc", "at"])
    each = slots.groupBy("doc", "item", "part", "asked").agg((F.min("found") == F.max("found")).cast("double").alias("one"))
    consistent = each.groupBy("doc", "item", "part").agg(F.avg("one").alias("consistent"))
    judged = parts.join(consistent, ["doc", "item", "part"], "left").withColumn("consistent", F.coalesce("consistent", F.lit(1.0)))
    best = judged.where(F.col("consistent") >= MIN_CONSISTENT).groupBy("doc", "item").agg(F.max(F.struct("share", "consistent")).alias("best"))
    result = best.select("doc", "item", "best.share", "best.consistent")
    short = find_short_questions(documents, items)
    return result if short is None else result.unionByName(short.select("doc", "item", F.lit(1.0).alias("share"), F.lit(1.0).alias("consistent")))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items found in them."""
    return find_questions(documents, benchmark).withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def drop_contaminated(df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `df` in which no benchmark question was found."""
    found = find_questions(df, benchmark, id_column, text_column).select(F.col("doc").alias("__doc")).distinct()
    return df.join(found, F.col(id_column) == F.col("__doc"), "left_anti")
