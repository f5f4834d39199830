"""Spelling variants equal those found by comparing all words."""

import random
from collections import Counter

from sitelens.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)) :] == b[i + 1 :] for i in range(len(b)))


def compared(counts):
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def test_random_words(spark):
    draw = random.Random(2)
    runs = []
    for _ in range(150):
        word = "".join(draw.choices("abcéÀ", k=draw.randint(4, 9)))
        for _ in range(draw.randint(1, 6)):
            i = draw.randrange(len(word))
            runs += [word] * draw.randint(1, 40)
            word = word[:i] + draw.choice(["", word[i] + "a", "b"]) + word[i + 1 :]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(runs)], "doc long, run string")
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}
    assert {tuple(r) for r in spelling.spelling_variants(df).collect()} == compared(counts)
    short = {w: n for w, n in Counter(r[:3] for r in runs).items()}
    df = spark.createDataFrame([(r[:3],) for r in runs], "run string")
    assert {tuple(r) for r in spelling.spelling_variants(df, min_chars=1, min_count=1).collect()} == compared(short)


def test_runs_of_texts(spark):
    df = spark.createDataFrame([(1, "Été x2y, NAÏVE\n-don't ÿ_Ω"), (2, None), (3, ""), (4, "123")], "doc_id long, text string")
    assert [r.run for r in spelling.letter_runs(df).collect()] == ["Été", "x", "y", "naÏve", "don", "t", "ÿ"]
    assert spelling.spelling_variants(spelling.letter_runs(df)).count() == 0
