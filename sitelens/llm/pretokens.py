"""Splitting text into the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import regex

#: The split pattern of the byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text split at a time, and entries remembered by one Python
#: worker. Both bound memory only; neither changes a result.
CHUNK_CHARS = 500_000
REMEMBERED = 300_000

#: Rows of an Arrow batch turned into Python objects at a time.
ROWS_AT_ONCE = 1_000

find_pieces = regex.compile(SPLIT_PATTERN).findall


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ROWS_AT_ONCE."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def chunks(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive runs of whole texts of about CHUNK_CHARS characters each
    (a longer text is a run of its own); NULL reads as the empty text."""
    run, size = [], 0
    for text in texts:
        text = text or ""
        if run and size + len(text) > CHUNK_CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class Pieces(dict):
    """Values of pieces. Those of a space and a whole part are kept with the parts alone."""

    def __init__(self, parts: dict[str, Any]):
        super().__init__()
        self.parts = parts

    def __missing__(self, piece: str) -> Any:
        return self.parts[piece[1:]]

    def unknown(self, pieces: set[str]) -> list[str]:
        return [p for p in pieces.difference(self) if p[0] != " " or p[1:] not in self.parts]


class PieceMemory:
    """Combines a value over the pieces of each text, remembering the values.

    `evaluate` gives the values of new distinct pieces, `combine` the value of
    a list of values in text order. A space that follows a character other than
    white space always starts a piece, so the part of a text between two such
    spaces has the same pieces wherever it stands, and its combined value is
    remembered too. Texts with a space after white space are split as a whole.
    """

    def __init__(self, evaluate: Callable[[list[str]], list], combine: Callable[[list], Any]):
        self.evaluate, self.combine = evaluate, combine
        self.parts: dict[str, Any] = {}
        self.pieces = Pieces(self.parts)

    def _value(self, pieces: list[str]) -> Any:
        return self.combine(list(map(self.pieces.__getitem__, pieces)))

    def values(self, texts: list[str | None]) -> list:
        """The combined value of each text."""
        found = []
        for run in chunks(texts):
            split = [text.split(" ") for text in run]
            new = list(set().union(*(parts[1:] for parts in split)).difference(self.parts))
            unsafe = {part for part in new if not part or part[-1].isspace()}
            whole = [parts[0][-1:].isspace() or bool(unsafe) and not unsafe.isdisjoint(parts[1:]) for parts in split]
            # A space and letters alone are one piece.
            words = [part for part in new if part.isalpha()]
            mixed = [part for part in new if not part.isalpha()]
            spaced = [" " + word for word in words]
            pieces_of = [find_pieces(" " + part) for part in mixed]
            heads = [find_pieces(text if alone else parts[0]) for text, parts, alone in zip(run, split, whole)]
            new_pieces = self.pieces.unknown(set(spaced).union(*pieces_of, *heads))
            self.pieces.update(zip(new_pieces, self.evaluate(new_pieces)))
            self.parts.update((part, self._value(pieces)) for part, pieces in zip(mixed, pieces_of))
            self.parts.update(zip(words, map(self.pieces.pop, spaced)))
            for parts, head, alone in zip(split, heads, whole):
                values = [self._value(head)]
                if not alone:
                    values += map(self.parts.__getitem__, parts[1:])
                found.append(self.combine(values))
            for pieces in pieces_of:
                if len(pieces) == 1:
                    self.pieces.pop(pieces[0], None)
            # Frequent parts come early, so a full memory keeps what it has.
            for memory, keys in ((self.parts, unsafe), (self.parts, new), (self.pieces, new_pieces)):
                if keys is unsafe or len(self.parts) + len(self.pieces) > REMEMBERED:
                    for key in keys:
                        memory.pop(key, None)
        return found
