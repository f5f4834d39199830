"""Languages of documents as mixtures.

A document is read as a mixture of languages, each word drawn from one of them.
Words get a likelihood in every language from its character 3-grams;
expectation-maximisation finds the proportions, and the number of languages is
the one with the best likelihood less a penalty for every language. The
predicted language is the one with the largest share.

Profiles are fitted on at most SAMPLE_DOCUMENTS labelled documents of each
language, chosen by a hash of their id, and read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.llm.pretokens import REMEMBERED, chunks, small_batches

SAMPLE_DOCUMENTS = 5_000
GRAMS = 1 << 15
MAX_STEPS, SETTLED = 15, 0.002
UNKNOWN = "und"


def gram_codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 3-grams around every character that is not a space, and the
    positions of these characters. `text` starts and ends with a space."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = chars[:-2] * np.uint64(0x9E3779B97F4A7C15) + chars[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + chars[2:] * np.uint64(0x165667B19E3779F9)
    middle = np.flatnonzero(chars[1:-1] != 32)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49))[middle].astype(np.int64), middle + 1


def count_grams(batches, names: list[str]):
    """3-gram counts of a task's texts: rows of language, gram and count."""
    totals: dict[str, np.ndarray] = {}
    for batch in small_batches(batches):
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            codes, _ = gram_codes(f" {' '.join(text.lower().split())} ")
            totals[language] = totals.get(language, 0) + np.bincount(codes, minlength=GRAMS)
    for language, counts in totals.items():
        grams = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams)), pa.array(grams), pa.array(counts[grams])], names=names)


def fit_profiles(labelled: DataFrame, id_column: str, text_column: str, lang_column: str, sample_documents: int) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each 3-gram in each of them."""
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_column).count().collect()}  # one row for each language
    if not sizes:
        return [], np.zeros((GRAMS, 0), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_documents / n))])
    draw = F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < share[F.col(lang_column)]).select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    schema = "lang string, gram long, n long"
    counted = sample.mapInArrow(lambda batches: count_grams(batches, ["lang", "gram", "n"]), schema)
    # At most GRAMS rows for each language reach the driver.
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.full((GRAMS, len(languages)), 0.5)
    table[counts["gram"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


class Mixture:
    """Language proportions of texts under fitted profiles."""

    def __init__(self, profiles: np.ndarray):
        self.profiles = profiles
        self.known: dict[str, int] = {}
        self.likelihood = np.zeros((0, profiles.shape[1]), np.float32)

    def learn(self, words: list[str]) -> None:
        """Remember the likelihood of new words, scaled to 1 in the best
        language; a word without letters says nothing."""
        if not words:
            return
        codes, at = gram_codes(f" {' '.join(words)} ")
        starts = np.cumsum([0, *(len(word) + 1 for word in words[:-1])]) + 1
        logs = np.add.reduceat(self.profiles[codes], np.searchsorted(at, starts), axis=0)
        logs[[not any(map(str.isalpha, word)) for word in words]] = 0
        new = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -12))
        self.known.update(zip(words, range(len(self.likelihood), len(self.likelihood) + len(words))))
        self.likelihood = np.concatenate([self.likelihood, new])

    def proportions(self, texts: list[str]) -> np.ndarray:
        """Share of every language in every text (each has a word)."""
        split = [text.lower().split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.likelihood = self.likelihood[:0]
        self.learn(list(set().union(*split).difference(self.known)))
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        starts = np.cumsum(lengths) - lengths
        words = self.likelihood[np.fromiter((self.known[word] for part in split for word in part), np.int64, int(lengths.sum()))]

        def step(shares: np.ndarray) -> np.ndarray:
            joint = words * np.repeat(shares, lengths, axis=0)
            joint /= joint.sum(axis=1, keepdims=True)
            return np.add.reduceat(joint, starts, axis=0) / lengths[:, None]

        languages = words.shape[1]
        shares = np.full((len(texts), languages), 1 / languages, np.float32)
        for _ in range(MAX_STEPS):
            before, shares = shares, np.maximum(step(shares), 1e-9).astype(np.float32)
            if np.abs(shares - before).max() < SETTLED:
                break
        rank = np.argsort(np.argsort(-shares, axis=1), axis=1)
        best, chosen = np.full(len(texts), -np.inf), shares
        for size in range(1, languages + 1):
            some = np.where(rank < size, shares, 1e-9).astype(np.float32)
            some /= some.sum(axis=1, keepdims=True)
            fit = np.log((words * np.repeat(some, lengths, axis=0)).sum(axis=1, dtype=np.float64))
            score = np.add.reduceat(fit, starts) - size * np.log(lengths + 1)
            better = score > best
            best, chosen = np.where(better, score, best), np.where(better[:, None], some, chosen)
        return chosen


def is_held_out(id_column: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, for tests only."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def identify_languages(
    df: DataFrame,
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """One row for each row of `df`: id, `lang_pred`, `score` (the share of that
    language, 0 to 1), and `languages` with `shares` for every language found.
    `labelled` gives the texts and languages to learn from. Texts that are NULL
    or have no letter get `und` and 0, as do all when nothing is labelled."""
    languages, profiles = fit_profiles(labelled, id_column, text_column, lang_column, sample_documents)
    model = df.sparkSession.sparkContext.broadcast(profiles)  # GRAMS numbers for each language
    names = [id_column, "lang_pred", "score", "languages", "shares"]

    def identify(batches):
        mixture = Mixture(model.value)
        for batch in small_batches(batches):
            results = []
            for run in chunks(batch.column(1).to_pylist()):
                some = [text for text in run if languages and any(map(str.isalpha, text))]
                shares = iter(mixture.proportions(some) if some else ())
                for text in run:
                    if not languages or not any(map(str.isalpha, text)):
                        results.append((UNKNOWN, 0.0, [], []))
                        continue
                    own = next(shares)
                    order = [i for i in np.argsort(-own) if own[i] > 1e-6]
                    results.append((languages[order[0]], min(1.0, float(own[order[0]])), [languages[i] for i in order], own[order].tolist()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*results), (pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())))]
            if results:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    rows = df.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    found = T.StructType.fromDDL("lang_pred string, score double, languages array<string>, shares array<double>")
    return rows.mapInArrow(identify, T.StructType([rows.schema[0], *found.fields]))


def document_languages(documents: DataFrame) -> DataFrame:
    """Predicted languages of documents, learnt from those not held out."""
    held_out = is_held_out(F.col("doc_id"))
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")
