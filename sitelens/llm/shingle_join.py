"""Similarity join of documents on the Jaccard index of their word shingles.

Two sets that are similar enough must share a token among the first few of
either set, whatever the order of all tokens. The join uses several orders. In
each, tokens found in many documents come last, so passages that many documents
share don't make candidates. An index over the first order proposes pairs; sizes
and a parity sketch bound what two sets can share; the pair must then share first
tokens in two further orders before the whole sets are compared.

Only groups are asked for, so not all pairs of a group are compared. Each token
of the index first links its documents to one of them, chosen by a hash that
differs from token to token. Afterwards only documents of the same token that
still lie in different groups are compared, so no link between groups is lost.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.components import smallest_reachable
from sitelens.llm.pretokens import REMEMBERED, small_batches
from sitelens.sources.store import materialize

WORDS, PERCENT = 5, 80

#: A token is common if at least one document in COMMON_SHARE, and LEAST_COMMON
#: in all, hold it. Common
#: tokens are marked in a bitmap of fixed size; a token marked by chance only
#: moves back in the order, for all documents alike.
COMMON_SHARE, LEAST_COMMON = 20_000, 16
BITMAP_BITS = 26
COUNTED_AT_ONCE = 4_000_000

SKETCH_WORDS = 8
BROADCAST_IDS = 500_000

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


class Shingler:
    """Sorted distinct 64-bit hashes of the word shingles of texts."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def tokens(self, text: bytes | None) -> np.ndarray:
        """Shingles of a text; a shorter text is one shingle. Words are split
        at ASCII white space, and A-Z count as lower case."""
        words = (text or b"").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        width = min(self.words, len(words))
        count = len(words) - width + 1
        mixed = np.full(count, width, np.uint64)
        for k in range(width):
            mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX[0] + hashes[k : k + count]
        return np.unique((mixed ^ (mixed >> np.uint64(29))) * _MIX[1])


def common_tokens(texts: DataFrame, words: int) -> np.ndarray:
    """Bitmap of tokens found in many documents. Tasks count the tokens that
    repeat among a few thousand documents at a time; sums over all tasks decide."""

    def count(batches):
        shingler, parts, size = Shingler(words), [], 0

        def repeats():
            tokens, counts = np.unique(np.concatenate(parts), return_counts=True)
            some = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(tokens[some].view(np.int64)), pa.array(counts[some])], names=["token", "n"])

        for batch in small_batches(batches):
            for text in batch.column(1).to_pylist():
                parts.append(shingler.tokens(text))
                size += len(parts[-1])
                if size > COUNTED_AT_ONCE:
                    yield repeats()
                    parts, size = [], 0
        if parts:
            yield repeats()

    least = max(LEAST_COMMON, texts.count() // COMMON_SHARE)
    common = texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.shiftrightunsigned("token", 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))
    marks = common.groupBy(F.floor(place / 32).alias("word")).agg(F.bit_or(bit).alias("bits"))
    bitmap = np.zeros(1 << (BITMAP_BITS - 5), np.uint32)
    found = marks.toPandas()  # no more rows than the bitmap has words
    bitmap[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bitmap


def first_tokens(tokens: np.ndarray, bitmap: np.ndarray, percent: int, order: int) -> np.ndarray:
    """The tokens of a set of which a similar set must share one: the first in
    an order by mark in the bitmap, then by a hash of its own."""
    count = len(tokens) - -(-percent * len(tokens) // 100) + 1 if len(tokens) else 0
    place = tokens >> np.uint64(64 - BITMAP_BITS)
    common = (bitmap[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1)
    ranked = tokens if not order else (tokens ^ (tokens >> np.uint64(32))) * _MIX[order]
    return tokens[np.lexsort((ranked, common))[:count]]


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts) if parts else [], kind))


def parities(tokens: np.ndarray, places: int) -> np.ndarray:
    """For each place whether an odd number of tokens falls into it, packed.
    Halves of the result combined by XOR are the parities in half the places."""
    counts = np.bincount((tokens & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def indexed_sets(texts: DataFrame, bitmap, words: int, percent: int) -> DataFrame:
    """Per document: size and digest of its set, its parity sketch folded to 512
    places, in about as many places as it has tokens and in half as many, and
    its first tokens."""

    def index(batches):
        shingler = Shingler(words)
        for batch in small_batches(batches):
            sizes, digests, sketches, wides, halves, firsts = [], [], [], [], [], []
            for text in batch.column(1).to_pylist():
                tokens = shingler.tokens(text)
                sizes.append(len(tokens))
                digests.append(np.frombuffer(blake2b(tokens.tobytes(), digest_size=16).digest(), np.int64))
                wide = parities(tokens, max(64 * SKETCH_WORDS, 1 << len(tokens).bit_length()))
                wides.append(wide)
                halves.append(wide[: len(wide) // 2] ^ wide[len(wide) // 2 :])
                sketches.append(np.bitwise_xor.reduce(wide.reshape(-1, SKETCH_WORDS), axis=0))
                firsts.append(first_tokens(tokens, bitmap.value, percent, 0).view(np.int64))
            if not sizes:
                continue
            digest = np.array(digests)
            columns = [pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1])]
            columns += [_lists(parts, pa.int64()) for parts in (sketches, wides, halves, firsts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "n", "d1", "d2", "sketch", "wide", "half", "first"])

    return texts.mapInArrow(index, "doc long, n long, d1 long, d2 long, sketch array<long>, wide array<long>, half array<long>, first array<long>")


def whole_sets(texts: DataFrame, bitmap, words: int, percent: int) -> DataFrame:
    """Per document its whole set, and its first tokens in two further orders."""

    def sets(batches):
        shingler = Shingler(words)
        for batch in small_batches(batches):
            tokens = [shingler.tokens(text) for text in batch.column(1).to_pylist()]
            if not tokens:
                continue
            firsts = [[first_tokens(t, bitmap.value, percent, order).view(np.int64) for t in tokens] for order in (1, 2)]
            columns = [_lists([t.view(np.int64) for t in tokens], pa.int64()), *(_lists(f, pa.int64()) for f in firsts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "tokens", "second", "third"])

    return texts.mapInArrow(sets, "doc long, tokens array<long>, second array<long>, third array<long>")


def may_be_similar(percent: int, n: tuple[Column, Column], sketch: tuple[list[Column], list[Column]]) -> Column:
    """False only if the sets can't reach the similarity. Tokens in just one of
    two sets number at least the places whose parities differ, and at most
    (100 - percent) / (100 + percent) of both sizes together."""
    differing = sum((F.bit_count(a.bitwiseXOR(b)).cast("long") for a, b in zip(*sketch)), F.lit(0).cast("long"))
    near = 100 * F.least(*n) >= percent * F.greatest(*n)
    return near & ((100 + percent) * differing <= (100 - percent) * (n[0] + n[1]))


def still_possible(percent: int) -> Column:
    """The same bound for pairs `a`, `b`, with sketches as long as the sets. Sizes
    of possible pairs are so near that one sketch is at most twice the other."""
    longer, shorter = F.size("a_wide") > F.size("b_wide"), F.size("a_wide") < F.size("b_wide")
    left = F.when(longer, F.col("a_half")).otherwise(F.col("a_wide"))
    right = F.when(shorter, F.col("b_half")).otherwise(F.col("b_wide"))
    differing = F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return (100 + percent) * differing <= (100 - percent) * (F.col("a_n") + F.col("b_n"))


def similar_groups(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row for each input row: `doc`, `n_shingles` (size of its set) and
    `component`, the smallest id reachable by links, itself included. Documents
    link if their sets' Jaccard index is at least `percent` / 100.

    Ids are whole numbers and should be unique; a row that repeats one gets the
    group of its own text. NULL and empty texts have no shingles and link with
    nothing. A row with a NULL id gets the group of rows with the same set, or
    NULL."""
    sc = df.sparkSession.sparkContext
    texts = df.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").cast("binary").alias("text"))
    bitmap = sc.broadcast(common_tokens(texts, words))  # of fixed size
    sets = materialize(indexed_sets(texts, bitmap, words, percent))
    digest = ["n", "d1", "d2"]

    # Equal sets are one node, named by the smallest id.
    names = materialize(sets.where("n > 0").groupBy(*digest).agg(F.min("doc").alias("node")).where("node IS NOT NULL"))
    nodes = sets.withColumnRenamed("doc", "node").join(names, [*digest, "node"], "left_semi")
    rows = nodes.select("node", F.explode("first").alias("token"))
    chosen = rows.groupBy("token").agg(F.min_by("node", F.xxhash64("node", "token")).alias("centre"), F.count("*").alias("size")).where("size > 1")
    shared = materialize(rows.join(chosen.select("token", "centre"), "token"))
    light = nodes.select("node", "n", *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)])

    def side(name: str) -> DataFrame:
        return light.select(*[F.col(c).alias(f"{name}_{c}" if c != "node" else name) for c in light.columns])

    def sketches(*names: str) -> tuple[list[Column], ...]:
        return tuple([F.col(f"{name}_s{i}") for i in range(SKETCH_WORDS)] for name in names)

    possible = may_be_similar(percent, (F.col("a_n"), F.col("b_n")), sketches("a", "b"))

    def links_of(pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets are similar."""
        first, second = (nodes.select(F.col("node").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in ("n", "wide", "half")]) for x in "ab")
        pairs = materialize(pairs.join(first, "a").join(second, "b").where(still_possible(percent)).select("a", "b"))
        ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct())
        few = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
        whole = materialize(whole_sets(texts.join(few, "doc", "left_semi"), bitmap, words, percent))
        left, right = (whole.select(*[F.col(c).alias(f"{name}_{c}" if c != "doc" else name) for c in whole.columns]) for name in "ab")
        both = F.size(F.array_intersect("a_tokens", "b_tokens"))
        together = F.size("a_tokens") + F.size("b_tokens") - both
        ordered = F.arrays_overlap("a_second", "b_second") & F.arrays_overlap("a_third", "b_third")
        return pairs.join(left, "a").join(right, "b").where(ordered).where(100 * both >= percent * together).select("a", "b").distinct()

    stars = shared.where("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    near = materialize(stars.join(side("a"), "a").join(side("b"), "b").where(possible).select("a", "b"))
    first_links = materialize(links_of(near))
    groups = smallest_reachable(first_links)

    # Documents of one token that lie in different groups still.
    labels = groups.select("node", F.col("component").alias("own"))
    placed = shared.join(labels, "node", "left").withColumn("own", F.coalesce("own", "node"))
    mixed = placed.groupBy("token").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.count("*").alias("size")).where("low < high AND size > 2")
    centres = labels.select(F.col("node").alias("centre"), F.col("own").alias("main"))
    apart = materialize(
        placed.join(mixed.select("token"), "token").join(centres, "centre", "left").withColumn("main", F.coalesce("main", "centre")).join(light, "node")
    )
    left, right = (apart.select("token", *[F.col(c).alias(f"{name}_{c}" if c != "node" else name) for c in ["node", "own", "main", *light.columns[1:]]]) for name in "ab")
    # One side is outside its token's main group; two such documents meet once.
    meet = (F.col("a_own") != F.col("b_own")) & ((F.col("b_own") == F.col("b_main")) | (F.col("a") < F.col("b")))
    rest = left.where("a_own != a_main").join(right, (left["token"] == right["token"]) & meet & possible)
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(near, ["a", "b"], "left_anti")
    more = links_of(materialize(rest))
    groups = smallest_reachable(first_links.union(more)).withColumnRenamed("node", "linked")

    named = sets.select("doc", *digest).join(names, digest, "left")
    return named.join(groups, named["node"] == groups["linked"], "left").select(
        "doc", F.col("n").alias("n_shingles"), F.coalesce("component", "node", "doc").alias("component")
    )


def document_groups(documents: DataFrame) -> DataFrame:
    """Per document the size of its shingle set and its group of similar ones."""
    return similar_groups(documents).select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def keep_one_of_each_group(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `df` without those similar to a document of smaller id in
    their group. Rows without an id stay."""
    others = similar_groups(df, id_column, text_column).where("component < doc").select(F.col("doc").alias("__doc")).distinct()
    return df.join(others, F.col(id_column).cast("long") == F.col("__doc"), "left_anti")
