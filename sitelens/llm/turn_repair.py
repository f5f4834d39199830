"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty or starts with at most one system turn, followed by one or
more pairs of a user's and an assistant's turn. Turns can be kept, given another role
or deleted, and empty turns inserted, each at a price.

The edits of a conversation are a path through nodes: a number of turns read, and the
role before. Min-plus products over 1, 2, 4, ... turns give each node's cheapest way to
the end. Of the edits that lie on a cheapest way, each node takes the one with the least
letter. Nodes are then ranked by the first 1, 2, 4, ... letters of their audits, following
pointers that double their steps alike. Conversations of one rank have the same audit,
which is read from the pointers once.

Turns are sorted by conversation and streamed twice: first a few numbers of each, to find
the edits, then the texts, to apply them. No task holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sitelens.llm.line_dedup import WHITE_SPACE

START, SYSTEM, USER, ASSISTANT = range(4)  # the role before a turn
INITIALS = "sua"
DEAD = 4
#: State after a turn of role s, u, a or another one, by the state before it.
AFTER = np.array([[SYSTEM, USER, DEAD, DEAD], [DEAD, USER, DEAD, DEAD], [DEAD, DEAD, ASSISTANT, DEAD], [DEAD, USER, DEAD, DEAD]])
#: State after an inserted turn or one that was given its role.
FITTING = np.array([USER, USER, ASSISTANT, USER])
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # prices; a kept turn is free
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
FAR = 1 << 28
ROWS_AT_ONCE = 100_000
FIGURES = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
NAMES = [figure.split()[0] for figure in FIGURES.split(", ")]


def _min_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.minimum.reduce([a[:, :, j, None] + b[:, j, None, :] for j in range(4)])


def _inserts() -> np.ndarray:
    """Price of getting from state to state by inserted turns alone."""
    prices = np.full((4, 4), FAR, np.int32)
    for state in range(4):
        prices[state, FITTING[FITTING[state]]] = 2 * INSERT
        prices[state, FITTING[state]] = INSERT
        prices[state, state] = 0
    return prices


def _ways_to_end(role: np.ndarray, must_go: np.ndarray, truncated: np.ndarray, is_end: np.ndarray, longest: int) -> np.ndarray:
    """Cheapest price from each place and state to the end of its conversation."""
    n = len(role)
    turn = np.full((n, 4, 5), FAR, np.int32)
    kept = np.where(must_go, FAR, TRUNCATED * truncated)
    for state in range(4):
        turn[:, state, FITTING[state]] = np.minimum(kept + REROLE, FAR)
        after = AFTER[state, role]
        turn[np.arange(n), state, after] = np.minimum(turn[np.arange(n), state, after], kept)
        turn[:, state, state] = np.minimum(turn[:, state, state], DELETE)
    ways = _min_plus(np.broadcast_to(_inserts(), (n, 4, 4)), turn[:, :, :4])
    ways[is_end] = np.where(np.eye(4, dtype=bool), 0, FAR)
    at = np.arange(n) + ~is_end
    steps = 1
    while steps < longest:
        ways, at, steps = np.minimum(_min_plus(ways, ways[at]), FAR), at[at], 2 * steps
    close = _inserts()[:, [START, ASSISTANT]].min(axis=1)
    return (ways + close).min(axis=2)


def least_audits(role: np.ndarray, must_go: np.ndarray, truncated: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of each conversation. Turns of all conversations follow each other:
    `role` is the place in INITIALS or 3, and `lengths` has the number of turns of each."""
    ends = np.cumsum(lengths + 1) - 1  # each conversation has one more place than turns
    n = int(ends[-1]) + 1
    is_end = np.zeros(n, bool)
    is_end[ends] = True
    columns = []
    for values in (role, must_go, truncated):
        columns.append(np.zeros(n, values.dtype))
        columns[-1][~is_end] = values
    role, must_go, truncated = columns
    price = _ways_to_end(role, must_go, truncated, is_end, int(lengths.max()))

    # The edit of least letter among those on a cheapest way, and where it leads.
    place, state = np.divmod(np.arange(4 * n), 4)
    ahead = np.minimum(place + 1, n - 1)
    kept = np.where(must_go | is_end, FAR, TRUNCATED * truncated)[place]
    after = AFTER[state, role[place]]
    prices = np.pad(price, ((0, 0), (0, 1)), constant_values=FAR)
    edits = [  # letter, price, place and state after it
        (1, np.where(is_end[place], FAR, DELETE), ahead, state),
        (2, INSERT, place, FITTING[state]),
        (3, kept, ahead, after),
        (4, kept + REROLE, ahead, FITTING[state]),
    ]
    letter, leads = np.zeros(4 * n, np.int64), np.arange(4 * n)
    open_ = ~(is_end[place] & (price.ravel() == 0))
    for code, cost, next_place, next_state in edits:
        best = open_ & (letter == 0) & (cost + prices[next_place, next_state] == price.ravel())
        letter[best], leads[best] = code, (4 * next_place + next_state)[best]

    starts = 4 * (ends - lengths)
    rank, at = letter, leads
    while letter[at[starts]].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[at], return_inverse=True)[1]
        at = at[at]
    _, one_of, which = np.unique(rank[starts], return_index=True, return_inverse=True)
    texts = _read(letter, leads, starts[one_of])
    return price[ends - lengths, START], [texts[i] for i in which]


def _read(letter: np.ndarray, leads: np.ndarray, nodes: np.ndarray) -> list[str]:
    """Letters on the paths from `nodes`, whose known part doubles each time."""
    found = [""] * len(nodes)
    paths, of, at = nodes[:, None], np.arange(len(nodes)), leads
    while len(of):
        over = letter[paths[:, -1]] == 0
        for i, path in zip(of[over], LETTERS[letter[paths[over]]]):
            found[i] = path.tobytes().rstrip(b"\0").decode()
        paths, of = paths[~over], of[~over]
        paths, at = np.concatenate([paths, at[paths]], axis=1), at[at]
    return found


def _whole_conversations(batches):
    """Tables of whole conversations, each of which starts with a row without `initial`."""
    waiting, rows = [], 0
    for batch in batches:
        heads = np.flatnonzero(batch.column("initial").is_null().to_numpy(zero_copy_only=False))
        if len(heads) and rows + heads[-1] >= ROWS_AT_ONCE:
            yield pa.Table.from_batches([*waiting, batch.slice(0, heads[-1])])
            waiting, rows, batch = [], 0, batch.slice(heads[-1])
        waiting.append(batch)
        rows += batch.num_rows
    if rows:
        yield pa.Table.from_batches(waiting)


def find_edits(batches):
    """Figures and audit of each conversation, from its sorted turns."""
    for table in _whole_conversations(batches):
        conversation, *columns = table.combine_chunks().columns
        turns = pd.DataFrame({name: c.to_pandas() for name, c in zip(table.column_names[1:], columns)})
        head = turns["initial"].isna().to_numpy()
        turns["of"] = np.cumsum(head) - 1
        count = int(head.sum())
        turns = turns[~head]
        of = turns["of"].to_numpy()
        blank = (turns["last"] == "").to_numpy()
        duplicate = turns.duplicated(["of", "h1", "h2"]).to_numpy() & ~blank
        truncated = ~(turns["last"].isin(list(".!?")).to_numpy() | blank | duplicate)
        role = turns["initial"].map({c: i for i, c in enumerate(INITIALS)}).fillna(3).to_numpy(np.int64)
        lengths = np.bincount(of, minlength=count)
        cost, audits = least_audits(role, blank | duplicate, truncated, lengths)
        fits = AFTER[1 + np.minimum(role[:-1], 2), role[1:]] != DEAD
        illegal = (of[1:] == of[:-1]) & ~(fits & (role[:-1] < 3))
        known = turns[turns["turn"].notna()].groupby("of")["turn"].agg(["min", "max", "nunique"]).reindex(range(count))
        gaps = (known["max"] - known["min"] + 1 - known["nunique"]).fillna(0).astype("int64")
        sums = [np.bincount(of[which], minlength=count) for which in (blank, duplicate, truncated)]
        sums.append(np.bincount(of[1:][illegal], minlength=count))
        figures = [pa.array(c, pa.int64()) for c in (gaps, *sums, cost)]
        ids = conversation.filter(pa.array(head)).combine_chunks()
        yield pa.RecordBatch.from_arrays([ids, *figures, pa.array(audits, pa.string())], names=["conversation", *NAMES])


def _replay(batches):
    """Repaired conversations from rows that start with the audit of each, sorted alike:
    (values of the first row, None) for each conversation, then (role, text) of its turns."""
    audit, at, state = "", 0, START

    def inserted():
        nonlocal at, state
        while audit[at : at + 1] == "I":
            at, state = at + 1, FITTING[state]
            yield ROLE_OF[state], ""

    for batch in batches:
        for conversation, *figures, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if figures[-1] is not None:
                yield from inserted()
                audit, at, state = figures[-1], 0, START
                yield (conversation, *figures), None
                continue
            yield from inserted()
            edit = audit[at]
            at += 1
            if edit == "R":
                state = FITTING[state]
                yield ROLE_OF[state], text
            elif edit == "K":
                state = AFTER[state, INITIALS.index(role[0])]
                yield role, text
    yield from inserted()


def _batches(rows, names: list[str], types: list[pa.DataType], size: int = 10_000):
    """Arrow batches of up to `size` rows."""
    while block := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names=names)


def _digests(turns):
    """The values of each conversation's first row with a digest of its turns."""
    values, digest, first = None, None, True
    for a, b in turns:
        if b is None:
            if values is not None:
                yield (*values, digest.hexdigest())
            values, digest, first = a, hashlib.sha256(), True
        else:
            digest.update(f"{'' if first else chr(10)}{a}:{b}".encode())
            first = False
    if values is not None:
        yield (*values, digest.hexdigest())


def _numbered(turns):
    conversation, number = None, 0
    for a, b in turns:
        if b is None:
            conversation, number = a[0], 0
        else:
            yield conversation, number, a, b
            number += 1


def _with_audits(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Figures and audit of each conversation, followed by its turns in order."""
    rows = turns.select(
        F.col("conv_id").alias("conversation"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.withColumns({"start": F.left("text", F.lit(40)), "h1": F.xxhash64("role", "text"), "h2": F.xxhash64(F.lit(1), "role", "text")})
    order = ["conversation", "first", F.asc_nulls_first("turn"), "role", "start", "h1", "h2"]
    ids = (conversations if conversations is not None else turns).select(F.col("conv_id").alias("conversation")).distinct()
    short = rows.select(
        "conversation", F.left("role", F.lit(1)).alias("initial"), F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("last"),
        "turn", "h1", "h2", "role", "start", F.lit(1).alias("first"),
    )
    heads = ids.withColumns({"h1": F.lit(0), "h2": F.lit(0), "first": F.lit(0)})
    id_type = ids.schema["conversation"].dataType.simpleString()
    edits = (
        short.unionByName(heads, allowMissingColumns=True).repartition("conversation").sortWithinPartitions(*order)
        .select("conversation", "initial", "last", "turn", "h1", "h2")
        .mapInArrow(find_edits, f"conversation {id_type}, {FIGURES}")
    )
    both = edits.withColumn("first", F.lit(0)).unionByName(rows.withColumn("first", F.lit(1)), allowMissingColumns=True)
    return both.repartition("conversation").sortWithinPartitions(*order).select("conversation", *NAMES, "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Repaired conversations: `conv_id`, `turn` (from 0), `role` and `text`.

    `turns` has these columns too. They are read in the order of `turn`, NULL first; turns
    of one number are ordered by role and text. Turns without text or equal to an
    earlier one of the conversation go. NULL roles and texts count as empty, and a turn whose
    role does not start with s, u or a gets another role or goes. A NULL `conv_id` is
    a conversation of its own. Conversations left without turns give no rows."""
    rows = _with_audits(turns, None)
    kind = rows.schema["conversation"].dataType
    names = ["conv_id", "turn", "role", "text"]

    def repaired(batches):
        return _batches(_numbered(_replay(batches)), names, [to_arrow_type(kind), pa.int64(), pa.string(), pa.string()])

    return rows.mapInArrow(repaired, f"conv_id {kind.simpleString()}, turn long, role string, text string")


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each `conv_id` of `conversations` (or else of `turns`), also if it has no turns.

    `gaps` counts missing turn numbers. `blank`, `duplicate` and `truncated` count turns without
    text, equal to an earlier one, or without a full stop, question or exclamation mark at
    the end; each turn counts once, in this order. `illegal` counts neighbours whose roles may not
    follow each other. `cost` and `audit` are the price and initials of the cheapest edits (Delete,
    Insert, Keep, Rerole), and `repaired_sha256` is a digest of the repaired turns. Rows are
    read as in `repaired_turns`."""
    rows = _with_audits(turns, conversations)
    kind = rows.schema["conversation"].dataType
    names = ["conv_id", *NAMES, "repaired_sha256"]
    types = [to_arrow_type(kind), *[pa.int64()] * 6, pa.string(), pa.string()]
    return rows.mapInArrow(lambda batches: _batches(_digests(_replay(batches)), names, types), f"conv_id {kind.simpleString()}, {FIGURES}, repaired_sha256 string")
