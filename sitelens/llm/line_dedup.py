"""Lines repeated across documents, as bitmaps of the lines to keep.

Hashes of all long lines are range-partitioned and sorted by hash, document
and position, newest document first. Each task streams its part once: the first
document of a hash keeps the line, and the others lose it if enough documents
hold it. The range is cut by hash and document, so a line found everywhere is
spread over many tasks; hashes that lie across a cut are summed up from at most
two rows of each partition.

Texts take no part in this. The result is one compressed bitmap for each
document that loses a line.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources.store import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS, MIN_DOCUMENTS = 40, 5

DROPPED = "doc long, version long, line int"


def line_key(line: Column) -> Column:
    """A line as it is compared: trimmed, and A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def line_hashes(df: DataFrame, id_column: str, text_column: str, min_chars: int) -> DataFrame:
    """A row for each line of at least `min_chars`: two hashes, id, a hash of
    the text (rows that repeat an id stay apart) and the line's number."""
    texts = df.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc"), F.xxhash64(text_column).alias("version"), F.split(text_column, "\n").alias("lines")
    )
    rows = texts.select("doc", "version", F.posexplode("lines").alias("line", "raw"))
    keyed = rows.where(F.char_length("raw") >= min_chars).withColumn("key", line_key(F.col("raw"))).where(F.char_length("key") >= min_chars)
    return keyed.select(F.xxhash64("key").alias("h1"), F.xxhash64("key", F.lit(1)).alias("h2"), "doc", "version", "line")


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it, and in the first row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return changed


def edge_groups(batches):
    """Documents of a partition's first and last hash, with the largest id."""
    edges: list[list] = []  # [h1, h2, largest id, documents, last id seen]
    for batch in batches:
        h1, h2, doc = _columns(batch)[:3]
        if not len(h1):
            continue
        starts = np.flatnonzero(_changes(h1, h2))
        new_doc = _changes(h1, h2, doc)
        numbers = np.add.reduceat(new_doc, starts, dtype=np.int64)
        for i in sorted({0, len(starts) - 1}):
            at, end = starts[i], (starts[i + 1] if i + 1 < len(starts) else len(h1)) - 1
            key = [int(h1[at]), int(h2[at])]
            if edges and edges[-1][:2] == key:
                edges[-1][3] += int(numbers[i]) - int(edges[-1][4] == doc[at])
                edges[-1][4] = int(doc[end])
            else:
                edges[1:] = [[*key, int(doc[at]), int(numbers[i]), int(doc[end])]]
    if edges:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*edges))[:4]], names=["h1", "h2", "newest", "n"])


def stream_repeats(batches, across: dict[tuple[int, int], tuple[int, int]], min_documents: int):
    """Lines to drop from one sorted partition. `across` has the largest id and
    the number of documents of hashes that other partitions hold too. Rows wait
    only while their hash has fewer than `min_documents` documents."""
    key, newest, decided = None, 0, False
    waiting: list[np.ndarray] | None = None
    for batch in batches:
        columns = _columns(batch)
        if waiting is not None:
            columns = [np.concatenate(pair) for pair in zip(waiting, columns)]
            waiting = None
        h1, h2, doc = columns[:3]
        if not len(h1):
            continue
        starts = np.flatnonzero(_changes(h1, h2))
        lengths = np.diff(np.r_[starts, len(h1)])
        first = doc[starts].copy()
        repeated = np.add.reduceat(_changes(h1, h2, doc), starts, dtype=np.int64) >= min_documents
        if decided and key == (h1[0], h2[0]):
            first[0], repeated[0] = newest, True
        for i in {0, len(starts) - 1}:
            if known := across.get((int(h1[starts[i]]), int(h2[starts[i]]))):
                first[i], repeated[i] = known[0], known[1] >= min_documents
        key, newest, decided = (h1[-1], h2[-1]), first[-1], bool(repeated[-1])
        drop = np.repeat(repeated, lengths) & (doc != np.repeat(first, lengths))
        if not decided and (int(h1[-1]), int(h2[-1])) not in across:
            waiting = [c[starts[-1] :] for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(c[drop]) for c in columns[2:]], names=["doc", "version", "line"])


def pack_bitmaps(batches):
    """A compressed bitmap for each list of dropped lines: bit i is 1 if line i
    stays; lines after the last bit stay."""
    for batch in batches:
        packed = []
        for lines in batch.column(2).to_pylist():
            keep = np.ones(max(lines) // 8 * 8 + 8, bool)  # whole bytes
            keep[lines] = False
            packed.append((zlib.compress(np.packbits(keep).tobytes()), int((~keep).sum())))
        columns = [pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc", "version", "keep", "n_dropped"])


def keep_bitmaps(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """`doc`, `version` (a hash of the text), `keep` and `n_dropped` for each
    document that loses lines. Lines of at least `min_chars` code points found
    in `min_documents` documents stay only in the one with the largest id.

    Ids are whole numbers; rows that share one count as one document. Rows with
    a NULL id or text lose nothing and count for nothing."""
    by = ["h1", "h2", F.desc("doc")]
    # Stored, as the range partitioning reads them twice: for its bounds and its rows.
    hashes = materialize(line_hashes(df, id_column, text_column, min_chars))
    ordered = materialize(hashes.repartitionByRange(*by).sortWithinPartitions(*by, "version", "line"))
    edges = ordered.mapInArrow(edge_groups, "h1 long, h2 long, newest long, n long")
    shared = edges.groupBy("h1", "h2").agg(F.max("newest"), F.sum("n"), F.count("*").alias("parts")).where("parts > 1")
    across = {(r[0], r[1]): (r[2], r[3]) for r in shared.collect()}  # at most one for each partition
    dropped = ordered.mapInArrow(lambda batches: stream_repeats(batches, across, min_documents), DROPPED)
    lists = dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("lines"))
    return lists.mapInArrow(pack_bitmaps, "doc long, version long, keep binary, n_dropped long")


@F.pandas_udf(T.StringType())
def _kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    def kept(whole: str | None, bitmap: bytes | None) -> str | None:
        if whole is None or bitmap is None:
            return None
        lines = whole.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)]
        return "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :])

    return pd.Series([kept(a, b) for a, b in zip(text, keep)], dtype=object)


def drop_repeated_lines(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", count_column: str = "dropped_lines", **limits: int
) -> DataFrame:
    """The rows and columns of `df` with repeated lines removed from the text,
    and a last column `count_column`, their number, which replaces a column of
    that name. See `keep_bitmaps`."""
    bitmaps = keep_bitmaps(df, id_column, text_column, **limits).select(
        F.col("doc").alias("__doc"), F.col("version").alias("__version"), F.col("keep").alias("__keep"), F.col("n_dropped").alias("__dropped")
    )
    joined = df.join(bitmaps, (F.col(id_column).cast("long") == F.col("__doc")) & (F.xxhash64(text_column) == F.col("__version")), "left")
    cut = F.col("__keep").isNotNull()  # other texts don't leave the JVM
    text = F.when(cut, _kept_lines(F.when(cut, F.col(text_column)), F.col("__keep"))).otherwise(F.col(text_column))
    columns = [text.alias(c) if c == text_column else F.col(c) for c in df.columns if c != count_column]
    return joined.select(*columns, F.coalesce("__dropped", F.lit(0)).cast("long").alias(count_column))


def document_lines(documents: DataFrame) -> DataFrame:
    """Per document the number of lines, of those dropped, and a digest of the
    lines that stay."""
    lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    rows = documents.select("doc_id", "text", F.coalesce(lines, F.lit(1)).cast("long").alias("n_lines"))
    return drop_repeated_lines(rows).select(
        "doc_id", "n_lines", F.col("dropped_lines").alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
