"""Token counts and ids equal those of the public tokenizer libraries."""

import hashlib
import random

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitelens.llm import merge_replay, pretokens, token_counts
from sitelens.llm.pretokens import SPLIT_PATTERN, PieceMemory, tokenizer_path

COUNTS = token_counts.Counter(open(tokenizer_path("byte_bpe_50k.json"), "rb").read())
LIBRARY_COUNTS = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
RANK_FILE = open(tokenizer_path("byte_bpe_multi_50k.tiktoken"), "rb").read()
CODEC = merge_replay.Codec(RANK_FILE)
LIBRARY_IDS = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=CODEC.ranks, special_tokens={})

TEXTS = [None, "", " ", "a" * 3000, "x  y \n\n z\t ", "<|endoftext|>a<|endoftext|>", "Étés à 12 km, don't!\n", "abcab" * 200, "\x1c\x85　 b"]


def same(texts):
    assert COUNTS.count(texts) == [len(LIBRARY_COUNTS.encode(t or "", add_special_tokens=False).ids) for t in texts]
    ids = CODEC.encode(texts)
    assert ids.to_pylist() == [LIBRARY_IDS.encode_ordinary(t or "") for t in texts]
    for start in {0, len(texts) // 2}:  # a part of a batch too
        assert CODEC.decode(ids[start:]).to_pylist() == [(t or "").encode() for t in texts[start:]]


def test_fixed_texts():
    same(TEXTS)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("abcdent  \n.'sé"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=60), max_size=4))
def test_any_text(texts):
    same(texts)


def test_steps_follow_length_of_words_not_their_number(monkeypatch):
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeinorstéß", k=draw.randint(1, 30))) for _ in range(4000)]  # made up for the test
    codec, looked_up = merge_replay.Codec(RANK_FILE), []
    find = merge_replay.PairTable.find
    monkeypatch.setattr(merge_replay.PairTable, "find", lambda *pairs: looked_up.append(1) or find(*pairs))
    assert codec.encode([" ".join(words)]).to_pylist() == [LIBRARY_IDS.encode_ordinary(" ".join(words))]
    assert 0 < len(looked_up) <= sum(1 + 2 * width for width in merge_replay.WIDTHS)


def test_long_and_short_pieces_merge_alike(monkeypatch):
    draw = random.Random(8)
    pieces = [bytes(draw.choices(b" aabent.\xc3\xa9", k=n)) for n in range(1, 65) for _ in range(5)]
    in_rows = merge_replay.replay_in_rows(pieces, 64, CODEC.pair_table)
    assert [list(memoryview(ids).cast("i")) for ids in in_rows] == merge_replay.replay_merges(pieces, CODEC.pair_ranks)
    monkeypatch.setattr(merge_replay, "ROWS", 3)
    texts = [p.decode("latin-1") for p in pieces]
    assert merge_replay.Codec(RANK_FILE).encode(texts).to_pylist() == list(map(LIBRARY_IDS.encode_ordinary, texts))


def test_memory_keeps_each_word_once(monkeypatch):
    monkeypatch.setattr(pretokens, "REMEMBERED", 8)
    memory = PieceMemory(lambda pieces: [[p] for p in pieces], lambda values: sum(values, []))
    for text in ("one two three four", "one two, three", "five six seven eight nine", "two  spaces \n one", "one two three four"):
        assert memory.values([text]) == [pretokens.find_pieces(text)]
        assert not {f" {part}" for part in memory.parts} & set(memory.pieces)
        assert len(memory.parts) + len(memory.pieces) <= 8


def test_rows_and_columns(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a b", "x"), (0, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counts = token_counts.count_tokens(df, limit=5).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in counts) == sorted(
        (i is None, i or 0, len((t or "").encode()), n, n > 5) for (i, t, _), n in zip(rows, COUNTS.count([r[1] for r in rows]))
    )
    digests = {r.doc_id: r for r in merge_replay.encoded_documents(df.where("doc_id > 0")).collect()}
    for i, text in list(enumerate(TEXTS))[1:]:
        ids = LIBRARY_IDS.encode_ordinary(text)
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_counts.count_tokens(df.limit(0)).count() == merge_replay.encode_texts(df.limit(0)).count() == 0
