"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as `password`, access keys and long
hexadecimal strings. Other long strings go through a battery of tests for their
encoding (the smallest usual alphabet that holds them): chi-squared uniformity
over the alphabet, runs above and below its middle, and serial correlation. A
string is reported if no test finds it less than random and ordinary text of
its length would hardly be as even or, for hexadecimal digits, hold no other
letters. The last is a p-value that falls with length; the Benjamini-Hochberg rule over all candidates of a document bounds
the share of false reports.
"""

from __future__ import annotations

import math
import re
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.llm.pretokens import small_batches

ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
OTHER = re.compile(r"[A-Za-z0-9+/_-]{20,}")
SHORTEST = {"assign": 6, "access": 20, "hex": 24, "random": 20}
KINDS = ("assign", "access", "hex", "random")

ALPHABETS = [
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/_-",
]
PLACES = [{c: i for i, c in enumerate(alphabet)} for alphabet in ALPHABETS]

#: Chance that two letters of ordinary text are equal.
TEXT_EVENNESS = 0.065
#: Chance that a letter of ordinary text is one of a to f.
TEXT_HEX_LETTERS = 0.32
#: Level below which a test finds a string less than random, and the bound on
#: the share of false reports.
NOT_RANDOM, FALSE_REPORTS = 0.001, 0.01


def tail(z: float) -> float:
    """Chance that a standard normal variable exceeds z."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def text_chance(found: str) -> float:
    """Chance that ordinary text of this length looks as random as `found`; 1
    for a string that a test finds less than random, a number or a plain word."""
    if found.isdigit() or found.isalpha() and (found[1:].islower() or found.isupper()):
        return 1.0
    places = next(p for p in PLACES if p.keys() >= set(found))
    size, n = len(places), len(found)
    values = [places[c] for c in found]
    counts = [0] * size
    for v in values:
        counts[v] += 1
    free = size - 1
    chi = sum(c * c for c in counts) * size / n - n
    uneven = tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))

    high = [v >= size / 2 for v in values]
    ups = sum(high)
    downs = n - ups
    if not ups or not downs:
        return 1.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 1 + 2 * ups * downs / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    in_runs = 2 * tail(abs(runs - mean) / spread)

    middle = sum(values) / n
    variance = sum((v - middle) ** 2 for v in values)
    serial = sum((a - middle) * (b - middle) for a, b in zip(values, values[1:])) / variance
    correlated = 2 * tail(abs(serial + 1 / n) * math.sqrt(n))

    if min(uneven, in_runs, correlated) < NOT_RANDOM / 3:
        return 1.0
    if size == 16:  # text is about as even over so few letters; numbers hold any digits
        return TEXT_HEX_LETTERS ** sum(c.isalpha() for c in found)
    extra = n * max(size * TEXT_EVENNESS - 1, 0)
    return tail((free + extra - chi) / math.sqrt(2 * (free + 2 * extra)))


def reported(chances: list[float], level: float = FALSE_REPORTS) -> float:
    """Largest p-value that the Benjamini-Hochberg rule accepts, or -1."""
    ordered = sorted(chances)
    return max((p for i, p in enumerate(ordered, 1) if p <= level * i / len(ordered)), default=-1.0)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points) of every span, by start and kind."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST["assign"]]
    others, at = [], 0
    for word in text.split():  # the other forms hold no white space
        if len(word) < 20:
            continue
        at = text.index(word, at)
        for kind, form in (("access", ACCESS), ("hex", HEX)):
            spans += [(kind, at + m.start(), at + m.end()) for m in form.finditer(word) if m.end() - m.start() >= SHORTEST[kind]]
        others += [(at + m.start(), at + m.end()) for m in OTHER.finditer(word)]
        at += len(word)
    others = [(a, b) for a, b in others if all(b <= start or a >= end for _, start, end in spans)]
    if others:
        chances = [text_chance(text[a:b]) for a, b in others]
        limit = reported(chances)
        spans += [("random", a, b) for (a, b), chance in zip(others, chances) if chance <= limit]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan_texts(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each input row: id and `found`, the spans with kind, start
    and end. NULL and empty texts have none; rows with NULL or repeated ids are
    scanned like any other."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in small_batches(batches):
            found = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=[id_column, "found"])

    rows = df.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    found = T.StructType.fromDDL("found array<struct<kind: string, start: bigint, end: bigint>>")
    return rows.mapInArrow(scan, T.StructType([rows.schema[0], *found.fields]))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(documents: DataFrame) -> DataFrame:
    """Per document the number of spans of each known form, a digest of them,
    and all spans as `kind:start:end`."""
    found = F.col("found")

    def number_of(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter(found, lambda s: s["kind"] != "random")
    return scan_texts(documents).select("doc_id", *map(number_of, KINDS[:3]), F.sha2(_joined(known).cast("binary"), 256).alias("base_sha256"), _joined(found).alias("spans"), number_of("random"))
