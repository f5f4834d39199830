"""Similar documents and repeated lines against brute force."""

import hashlib
import random
import re
from collections import defaultdict

from sitelens.llm import line_dedup, shingle_join

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Random texts with edited copies, exact copies and a shared passage."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(1, 6)))
    shared = " ".join(word() for _ in range(30))
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "a b c", "É x y z w v", "é x y z w v"]
    for _ in range(25):
        base = [word() for _ in range(draw.randint(5, 120))]
        for _ in range(draw.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + draw.choice(["", f"\n{shared}"]))
        texts.append(" ".join(base).upper())
    return list(enumerate(texts))


def brute_force_groups(rows):
    sets = {}
    for doc, text in rows:
        words = WORDS.findall((text or "").translate(ASCII_LOWER))
        width = min(5, len(words))
        sets[doc] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_groups_equal_brute_force(spark):
    rows = made_up_texts(1)
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.document_groups(df).collect()}
    assert found == brute_force_groups(rows)
    kept = {r.doc_id for r in shingle_join.keep_one_of_each_group(df).collect()}
    assert kept == {group for _, group in found.values()}


def test_groups_of_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "x")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in shingle_join.document_groups(df).collect())
    assert found == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert shingle_join.document_groups(df.limit(0)).count() == 0


def brute_force_lines(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    result = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc]
        result[doc] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return result


def test_lines_equal_brute_force(spark):
    draw = random.Random(2)
    lines = [f"{i} " + "line " * draw.randint(5, 12) for i in range(12)]
    rows = [(d, "\n".join(draw.choice([str.upper, str, " {}\t".format])(x) for x in draw.choices(lines, k=draw.randint(0, 20)))) for d in range(60)]
    rows += [(60, None), (61, ""), (62, lines[0] * 50), (63, "\n\n")] + [(d, lines[3]) for d in range(100, 400)]
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, keep string").repartition(7)
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.document_lines(df).collect()}
    assert found == brute_force_lines(rows)
    assert line_dedup.drop_repeated_lines(df).columns == ["doc_id", "text", "keep", "dropped_lines"]
    assert line_dedup.document_lines(df.limit(0)).count() == 0


def test_lines_of_rows_without_or_with_equal_ids(spark):
    line = "the same long line in every one of these documents"
    df = spark.createDataFrame([(None, line)] * 2 + [(i, line) for i in (1, 2, 3, 3)], "doc_id long, text string")
    assert {r.n_dropped for r in line_dedup.document_lines(df).collect()} == {0}  # three documents with an id
