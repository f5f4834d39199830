"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

Each task gathers the distinct pieces (pre-tokens) of its texts and replays the
merges in rank order on all of them at once. Pieces of usual length are rows of
a matrix of symbols: a step applies to every row the merge that is next there.
The symbols of long pieces lie in one array, and an inverted index leads from
the rank of a symbol pair to the places where the pair stands, so the time does
not grow with the square of a piece's length. Either way only the pairs beside a
merged one are ranked anew. Texts are then encoded by looking their pieces up.

Encoding and decoding keep the rows of their input and need no shuffle.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.llm.pretokens import REMEMBERED, PieceMemory, small_batches, tokenizer_path

#: Bytes of the pieces that share a matrix, and rows of a matrix (bounds memory).
WIDTHS = (8, 16, 32, 64)
ROWS = 20_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 and rank a line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class PairRanks(dict):
    """Rank of the token that two adjacent tokens make together, or NONE; the
    key is the left token's id times 2**20 plus the right one's."""

    NONE = 1 << 40

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, pair: int) -> int:
        rank = self.ranks.get(self.tokens[pair >> 20] + self.tokens[pair & 0xFFFFF], self.NONE)
        self[pair] = rank
        return rank


class PairTable:
    """Ranks of pairs of tokens, given as arrays of ids."""

    NONE = np.int32(2**31 - 1)
    APART = 2**20 - 1  # a symbol that merges with none

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[token[:cut]] << 20) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.r_[keys[order], np.int64(2**62)]
        self.ranks = np.r_[np.fromiter(pairs.values(), np.int32, len(pairs))[order], self.NONE]
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, or NONE."""
        keys = (left.astype(np.int64) << 20) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], self.NONE)


def replay_in_rows(pieces: list[bytes], width: int, table: PairTable) -> list[bytes]:
    """Token ids, as 32-bit integers, of pieces of 1 to `width` bytes."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    across = width + 2  # a symbol that merges with none stands on either side
    columns = np.arange(across)
    symbols = np.full((len(pieces), across), table.APART, np.int32)
    symbols[(columns > 0) & (columns <= lengths[:, None])] = table.single[np.frombuffer(b"".join(pieces), np.uint8)]
    symbols = symbols.ravel()
    ranks = np.full(len(symbols), table.NONE)  # of each symbol with the next
    ranks[:-1] = table.find(symbols[:-1], symbols[1:])
    by_row = ranks.reshape(-1, across)
    after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)

    rows = np.arange(len(pieces))
    while len(rows):
        left = rows * across + by_row[rows].argmin(axis=1)  # the first of equal pairs
        merged = ranks[left]
        going = merged < table.NONE
        rows, left, merged = rows[going], left[going], merged[going]
        right, previous = after[left], before[left]
        following = after[right]
        symbols[left], symbols[right], ranks[right] = merged, -1, table.NONE
        after[left], before[following] = following, left
        ranks[left] = table.find(merged, symbols[following])
        ranks[previous] = table.find(symbols[previous], merged)

    kept = (symbols >= 0) & (symbols != table.APART)
    ends = np.cumsum(4 * kept.reshape(-1, across).sum(axis=1)).tolist()
    ids = symbols[kept].tobytes()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


def replay_merges(pieces: list[bytes], ranks: PairRanks) -> list[list[int]]:
    """Token ids of every piece (none is empty) by an inverted index; a token's id is its rank."""
    none = ranks.NONE
    single = np.array([ranks.ranks[bytes([b])] for b in range(256)], np.int64)
    found = single[np.frombuffer(b"".join(pieces), np.uint8)]
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    starts = np.r_[0, ends[:-1]]

    # Places of the byte pairs that can merge, by rank.
    pairs, which = np.unique((found[:-1] << 20) + found[1:], return_inverse=True)
    first = np.array([ranks[pair] for pair in pairs.tolist()], np.int64)[which]
    first[ends[:-1] - 1] = none
    order = np.argsort(first, kind="stable")
    order = order[first[order] < none]
    distinct, cuts = np.unique(first[order], return_index=True)
    places = {rank: at.tolist() for rank, at in zip(distinct.tolist(), np.split(order, cuts[1:]))}

    symbols = found.tolist()
    after = np.arange(1, len(found) + 1)
    before = np.arange(-1, len(found) - 1)
    after[ends - 1] = before[starts] = -1
    after, before = after.tolist(), before.tolist()
    waiting = list(places)
    heapq.heapify(waiting)

    while waiting:
        rank = heapq.heappop(waiting)
        here = places.pop(rank)
        here.sort()
        for n, left in enumerate(here):
            symbol, right = symbols[left], after[left]
            if symbol < 0 or right < 0 or ranks[(symbol << 20) + symbols[right]] != rank:
                continue  # a neighbour was merged since the pair was entered
            symbols[left], symbols[right] = rank, -1
            following, previous, lowest = after[right], before[left], none
            after[left] = following
            if following >= 0:
                before[following] = left
                lowest = new = ranks[(rank << 20) + symbols[following]]
                if new < none:
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        heapq.heappush(waiting, new)
            if previous >= 0:
                new = ranks[(symbols[previous] << 20) + rank]
                if new < none:
                    if new in places:
                        places[new].append(previous)
                    else:
                        places[new] = [previous]
                        heapq.heappush(waiting, new)
                    lowest = min(lowest, new)
            if lowest < rank and n + 1 < len(here):  # the new pair goes before the rest of this rank
                places[rank] = here[n + 1 :]
                heapq.heappush(waiting, rank)
                break

    return [[s for s in symbols[a:b] if s >= 0] for a, b in zip(starts.tolist(), ends.tolist())]


class Codec:
    """Encoder and decoder for one rank file, with a memory of pieces."""

    def __init__(self, content: bytes):
        self.ranks = parse_ranks(content)
        self.pair_ranks = PairRanks(self.ranks)
        tokens = self.pair_ranks.tokens
        self.token_bytes = pa.array(map(tokens.get, range(max(tokens, default=-1) + 1)), pa.binary())
        self.memory = PieceMemory(self._encode_pieces, b"".join)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as 32-bit integers."""
        encoded = [piece.encode() for piece in pieces]
        found = [b""] * len(pieces)
        groups = np.searchsorted(WIDTHS, np.fromiter(map(len, encoded), np.int64, len(encoded)))
        for group, width in enumerate(WIDTHS):
            members = np.flatnonzero(groups == group).tolist()
            for start in range(0, len(members), ROWS):
                some = members[start : start + ROWS]
                for i, ids in zip(some, replay_in_rows([encoded[i] for i in some], width, self.pair_table)):
                    found[i] = ids
        long = np.flatnonzero(groups == len(WIDTHS)).tolist()
        if long:
            if len(self.pair_ranks) > REMEMBERED:
                self.pair_ranks.clear()
            for i, ids in zip(long, replay_merges([encoded[i] for i in long], self.pair_ranks)):
                found[i] = array("i", ids).tobytes()
        return found

    @cached_property
    def pair_table(self) -> PairTable:
        return PairTable(self.ranks)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text."""
        encoded = self.memory.values(texts)
        offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for. The tokens' bytes are gathered
        one after the other, so a text is what lies between two of them."""
        tokens = self.token_bytes.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("unknown token id")
        if not len(tokens):
            return pa.array([b""] * len(ids), pa.binary())
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)])
        places = np.frombuffer(tokens.buffers()[1], np.int32)[ends]
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(places), tokens.buffers()[2]])


@lru_cache(maxsize=2)
def codec_for(content: bytes) -> Codec:
    """One codec for each worker process and rank file."""
    return Codec(content)


def _rank_file(df: DataFrame, path: str | None):
    """The rank file's bytes, sent once to every executor; a vocabulary's size
    does not depend on the data."""
    with open(path or tokenizer_path("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(df: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each input row: its id and `token_ids`, the text encoded
    without special tokens. NULL and empty texts give an empty list; rows with
    a NULL or repeated id are encoded like any other."""
    content = _rank_file(df, ranks_path)

    def encode(batches):
        codec = codec_for(content.value)
        for batch in small_batches(batches):
            ids = codec.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_column, "token_ids"])
            pa.default_memory_pool().release_unused()  # else a worker keeps some 200 MB

    rows = df.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField(id_column, df.schema[id_column].dataType), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, ranks_path: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """The rows of `encode_texts` with `decoded`, the bytes their ids stand
    for. A NULL list decodes to no bytes; an unknown id fails."""
    content = _rank_file(encoded, ranks_path)

    def decode(batches):
        codec = codec_for(content.value)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, codec.decode(batch.column(1))], names=[id_column, "token_ids", "decoded"])

    rows = encoded.select(id_column, "token_ids")
    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())]))


def encoded_documents(df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids (decimal,
    joined by commas) and of the bytes decoded from them."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode_tokens(encode_texts(df, ranks_path), ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
