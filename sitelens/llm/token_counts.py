"""Token counts of whole texts under a byte-level BPE tokenizer file.

Pieces (pre-tokens) new to a worker are held as ragged numpy arrays: one array
of symbols and the start of each piece. A step finds the lowest-ranked pair of
every piece and merges it in all pieces at once; pieces without a mergeable
pair leave the arrays, and the symbols they still hold are their tokens. Only
counts are kept, so a document costs one look-up for each piece.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.llm.pretokens import PieceMemory, small_batches, tokenizer_path

NO_RANK = np.int64(2**62)


def printable_bytes() -> list[str]:
    """The character that stands for each byte in the tokenizer file: printable
    Latin-1 characters for themselves, the others from code point 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Counter:
    """Counts tokens as the tokenizer described by `content` would."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model, before = spec["model"], spec["pre_tokenizer"]
        plain = model["type"] == "BPE" and before["type"] == "ByteLevel" and not before["add_prefix_space"]
        added = spec["added_tokens"]
        if not plain or spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level BPE tokenizer files are supported")
        vocabulary = model["vocab"]
        self.size = len(vocabulary) + 1
        self.byte_ids = np.array([vocabulary[c] for c in printable_bytes()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.special = [token["content"] for token in added]
        self.memory = PieceMemory(self.count_all, sum)

    def pair_ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Rank of each symbol with the next; NO_RANK at a piece's end."""
        ranks = np.full(len(symbols), NO_RANK)
        keys = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = (self.keys[at] == keys) & ~last[:-1]
        ranks[:-1][found] = self.order[at[found]]
        return ranks

    def count_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each piece (none is empty)."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = np.zeros(len(pieces), np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        which = np.arange(len(pieces))
        while len(which):
            ends = np.cumsum(lengths)
            last = np.zeros(len(symbols), bool)
            last[ends - 1] = True
            ranks = self.pair_ranks(symbols, last)
            lowest = np.minimum.reduceat(ranks, ends - lengths)
            active = lowest < NO_RANK
            counts[which[~active]] = lengths[~active]
            stay = np.repeat(active, lengths)
            symbols, ranks = symbols[stay], ranks[stay]
            which, lengths, lowest = which[active], lengths[active], lowest[active]
            if not len(which):
                break
            hit = ranks == np.repeat(lowest, lengths)
            # Of pairs that overlap (a run of one symbol), every other one merges.
            same = np.flatnonzero(hit)
            run_start = np.r_[True, np.diff(same) > 1]
            first = np.maximum.accumulate(np.where(run_start, np.arange(len(same)), 0))
            same = same[(np.arange(len(same)) - first) % 2 == 0]
            symbols[same] = self.merged[ranks[same]]
            gone = np.zeros(len(symbols), bool)
            gone[same + 1] = True
            lengths = lengths - np.add.reduceat(gone, np.cumsum(lengths) - lengths, dtype=np.int64)
            symbols = symbols[~gone]
        return counts

    def count_all(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece, found for pieces of like length together."""
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        counts = np.zeros(len(pieces), np.int64)
        for start in range(0, len(order), 50_000):
            some = order[start : start + 50_000]
            counts[some] = self.count_pieces([pieces[i].encode() for i in some])
        return counts.tolist()

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a special token's string is one token."""
        counts = self.memory.values([text if self._plain(text) else None for text in texts])
        for i, text in enumerate(texts):
            if not self._plain(text):
                parts = regex.split("|".join(map(regex.escape, self.special)), text)
                counts[i] = sum(self.memory.values(parts)) + len(parts) - 1
        return counts

    def _plain(self, text: str | None) -> bool:
        return not text or not any(special in text for special in self.special)


@lru_cache(maxsize=2)
def counter_for(content: bytes) -> Counter:
    """One counter for each worker process and tokenizer file."""
    return Counter(content)


def count_tokens(
    df: DataFrame, tokenizer: str | None = None, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each input row: id, `n_bytes` (UTF-8), `n_tokens`, and
    `over_limit`, true above `limit` tokens. No begin or end tokens are added;
    a special token's string inside a text counts as that one token. NULL and
    empty texts have no bytes and no tokens; rows with NULL or repeated ids
    are counted like any other."""
    with open(tokenizer or tokenizer_path("byte_bpe_50k.json"), "rb") as f:
        content = df.sparkSession.sparkContext.broadcast(f.read())  # a file of fixed size

    def count(batches):
        counter = counter_for(content.value)
        for batch in small_batches(batches):
            n = counter.count(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n, pa.int64())], names=[id_column, "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = df.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
