"""Quality, languages, secrets, licences, benchmark questions and web pages."""

import os
import random
import re
import time
from collections import defaultdict

from pyspark.sql import functions as F

from sitelens.llm import language_mixture, licence_digests, page_text, secrets_scan, templates, text_divergence
from tests.conftest import data_root


def documents(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet"))


def quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", " \t\n", "a", "a " * 100, "a b c d e f g h " * 2, "x # y\n\n x # y\nx y"]
    texts += ["".join(draw.choice(["a ", "b ", "c\n", "| ", "  "]) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    df = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, row int")
    for row in text_divergence.document_quality(df).collect():
        counts = quality_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    assert text_divergence.document_quality(df.limit(0)).count() == 0


def test_quality_rejects_symbols_and_keeps_prose(spark):
    docs = documents(spark)
    labels = spark.read.parquet(os.path.join(data_root(), "sf0.001", "labels.parquet"))
    judged = text_divergence.document_quality(docs).join(labels, "doc_id").where("n_words >= 50")
    right = judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("right")).collect()
    assert {r.quality: r.right >= 0.95 for r in right} == {0: True, 1: True}


def test_quality_keeps_prose_of_other_languages(spark):
    """Made-up texts: frequent words of a language among random ones."""
    draw = random.Random(6)

    def text(frequent, share=0.35):
        return " ".join(draw.choice(frequent) if draw.random() < share else "".join(draw.choices("abcdefghij", k=7)) for _ in range(120))

    english, polish, finnish = "the of and to a in is that".split(), "i w na się nie z do że".split(), "ja on ei se että oli hän mutta".split()
    rows = [(i, text(english), "en") for i in range(30)] + [(i, text(polish), "pl") for i in range(100, 130)]
    rows += [(200, text(finnish), "fi"), (201, text(finnish), None), (300, text(polish, 0), "pl"), (301, text(english, 0), "en")]
    judged = text_divergence.document_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {300, 301}


def test_languages_of_held_out_documents(spark):
    docs = documents(spark)
    found = language_mixture.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    right, low, high = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right >= 0.95 and 0 <= low <= high <= 1


def test_language_shares_of_a_mixed_text(spark):
    """Made-up rows: two languages with different letters."""
    rows = [(i, "abba baab abab " * 20, "x") for i in range(8)] + [(i, "cddc dccd cdcd " * 20, "y") for i in range(8, 16)]
    asked = [(1, "abba baab " * 30 + "cddc dcdc " * 10, None), (2, None, None), (3, "12 !", None), (None, "abba", None)]
    schema = "doc_id long, text string, lang string"
    labelled, df = spark.createDataFrame(rows, schema), spark.createDataFrame(asked, schema)
    found = {r.doc_id: r for r in language_mixture.identify_languages(df, labelled).collect()}
    assert found[1].languages == ["x", "y"] and abs(found[1].score - 0.75) < 0.05
    assert (found[2].lang_pred, found[3].lang_pred, found[None].lang_pred) == ("und", "und", "x")
    assert {r.lang_pred for r in language_mixture.identify_languages(df, labelled.limit(0)).collect()} == {"und"}


def test_secrets():
    """All credentials here are made up for the test."""
    cases = {
        'Token = "abc123def"': [("assign", 0, 18)],
        "password: short": [],
        "x AKIA" + "A1B2" * 4 + " y": [("access", 2, 22)],
        "é " + "0a1b2c" * 4: [("hex", 2, 26)],
        "see thequickbrownfoxjumpsoverthelazydogagain": [],
        "ſecret=abcdefgh": [],
        "": [],
    }
    for text, expected in cases.items():
        assert secrets_scan.find_secrets(text) == expected, text


def test_random_strings_are_told_from_long_words():
    draw = random.Random(4)
    letters = secrets_scan.ALPHABETS[-2]
    strings = ["".join(draw.choices(letters, k=40)) for _ in range(200)]
    found = sum(any(kind == "random" for kind, _, _ in secrets_scan.find_secrets(f"key {s} end")) for s in strings)
    assert found >= 180
    words = ["".join(draw.choices(["the", "ing", "tion", "er", "and", "re"], k=12)) for _ in range(200)]
    assert not any(secrets_scan.find_secrets(w) for w in words)


def test_random_hexadecimal_strings():
    """All keys here are made up for the test."""
    draw = random.Random(5)
    for digits, length, least in [("0123456789ABCDEF", 32, 190), ("0123456789ABCDEF", 40, 190), ("0123456789ABCDEF", 64, 190), ("0123456789abcdef", 22, 170)]:
        keys = ["".join(draw.choices(digits, k=length)) for _ in range(200)]
        assert sum(secrets_scan.find_secrets(f"key {key} end") == [("random", 4, 4 + length)] for key in keys) >= least, length
    numbers = ["".join(draw.choices("0123456789", k=22)) + "A" for _ in range(200)]
    assert not any(secrets_scan.find_secrets(number) for number in numbers)


def test_secret_columns(spark):
    df = spark.createDataFrame([(1, "secret=abcdef", 5), (2, None, 5)], "doc_id long, text string, spans int")
    rows = {r.doc_id: r for r in secrets_scan.document_secrets(df).collect()}
    assert rows[1].spans == "assign:0:13" and rows[1].n_assign == 1
    assert rows[2].spans == "" and rows[2].base_sha256.startswith("e3b0c44298fc1c14")


def test_licences(spark):
    mit = dict(licence_digests.LICENCE_TEXTS)["MIT"]
    rows = [
        (1, mit.upper().replace("MIT LICENSE\n", "MIT Licence\nCopyright (c) 2020 A. Person\n")),
        (2, "text\nReleased under the MIT license!\nmore"),
        (3, "Licensed under the Apache Licence, version 2.0."),
        (4, "The MIT license is short."),
        (5, None),
        (6, ""),
    ]
    found = licence_digests.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc, r.licence, r.whole, r.lines) for r in found) == [(1, "MIT", True, 0), (2, "MIT", False, 1), (3, "Apache-2.0", False, 1)]


def test_full_licence_texts(spark):
    """Whole texts with usual titles, copyright lines and endings."""
    short, long = dict(licence_digests.LICENCE_TEXTS), dict(licence_digests.long_texts())
    body = {key: text.split("\n", 1)[1] for key, text in short.items()}
    owner = "Copyright (c) 2020, A. Person\n"
    texts = [
        ("MIT", owner + body["MIT"]),
        ("MIT", f"The MIT License (MIT)\n\n{owner}\n{body['MIT']}"),
        ("BSD-2-Clause", f"BSD 2-Clause License\n\n{owner}All rights reserved.\n\n{body['BSD-2-Clause']}"),
        ("BSD-3-Clause", owner + body["BSD-3-Clause"]),
        ("Apache-2.0", long["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A. Person")),
        ("Apache-2.0", long["Apache-2.0"].split("   APPENDIX")[0]),
        *long.items(),
    ]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc, r.licence) for r in licence_digests.find_licences(df).where("whole").collect()}
    assert found == {(i, key) for i, (key, _) in enumerate(texts)}
    assert {"Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0"} <= long.keys()


def test_benchmark_questions(spark):
    question = "A train leaves the station with Anna at 40 km an hour and reaches the town after 3 hours; how far did Anna travel in all?"
    again = question.replace("Anna", "Boris").replace("40", "65").replace("3 hours", "7 hours")
    mixed = question.replace("Anna at", "Boris at").replace("did Anna", "did Clara").replace("40", "1").replace(" 3 ", " 2 ")
    rows = [(1, f"Before. {question} After."), (2, f"Some words first. {again}"), (3, "A train leaves the station on time."), (4, None), (None, question), (5, mixed)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, item int")
    benchmark = spark.createDataFrame([(7, question), (8, "too short"), (None, question), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in templates.contaminated_documents(docs, benchmark).collect()}
    assert found == {(1, 7), (2, 7)}
    assert {r.doc_id for r in templates.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, None}
    assert templates.contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_benchmark_question_asked_several_times_in_a_document(spark):
    """Made-up question and values."""
    form = "A train leaves the station with {} at {} km an hour and reaches the town after {} hours; how far did {} travel in all?"
    asked = [form.format(name, speed, hours, name) for name, speed, hours in [("Anna", 40, 3), ("Boris", 65, 7), ("Clara", 80, 2)]]
    longer = [text.replace("reaches the town", "after a long stop at the border finally reaches the town") for text in asked]
    mixed = form.format("Boris", 1, 2, "Clara")
    rows = [(1, " ".join(asked)), (2, "\n".join(asked[1:])), (3, " ".join(longer[1:])), (4, f"{mixed} {mixed}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, asked[0])], "item_id long, text string")
    assert {r.doc_id for r in templates.contaminated_documents(docs, benchmark).collect()} == {1, 2, 3}


def test_benchmark_question_whose_sentences_start_with_names(spark):
    """Made-up question and values."""
    question = "Anna has 5 red apples in a basket. Anna buys 3 more of them today. Boris then takes 2 apples from the basket. How many are left there?"
    again = question.replace("Anna", "Clara").replace("Boris", "David").replace("5", "9")
    lower = question.replace("How many", "how many").replace("Boris then", "Emil then")
    docs = spark.createDataFrame([(1, again), (2, f"Text.\n{question}"), (3, lower), (4, "Anna has 5 red apples.")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert {r.doc_id for r in templates.contaminated_documents(docs, benchmark).collect()} == {1, 2, 3}
    plain = "the number of apples that are left in the basket at the end of a day is asked. Then the basket is emptied."
    benchmark, docs = spark.createDataFrame([(8, plain)], "item_id long, text string"), spark.createDataFrame([(5, plain.lower())], "doc_id long, text string")
    assert templates.contaminated_documents(docs, benchmark).count() == 1


def test_page_text(spark):
    article = (
        "<h1>Title &amp; more</h1><p>The first paragraph of the text is long enough to be told from a menu, and it has stop words.</p>"
        "<p>Short\n  one.<p>x<br>y &eacute;</p>"
    )
    noise = (
        '<nav><a href="/">Home</a></nav><header>Site</header><script>var a="</p><p>no";</script><div class="cookie-notice">We use cookies.</div>'
        '<aside>Side</aside><form><input><label>Name</label></form><section id="comments"><p>First comment of the reader, and it is long enough too.</p></section>'
    )
    text = (
        "Title & more The first paragraph of the text is long enough to be told from a menu, and it has stop words. Short one. x y é"
    )
    pages = [(1, f"<html><body>{noise}<article>{article}</article><footer>&copy;</footer>"), (2, f"<body>{noise}<div>{article}</div>"), (3, None), (4, "plain"), (5, noise)]
    df = spark.createDataFrame([(i, "u", h, 0) for i, h in pages], "page_id long, url string, html string, text int")
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(df).collect()}
    assert found == {i: (t, len(t)) for i, t in [(1, text), (2, text), (3, ""), (4, "plain"), (5, "")]}


def test_page_text_inside_wrappers_with_telling_names():
    """Made-up pages."""
    text = "The first paragraph of the text is long enough to be told from a menu, and it has stop words."
    menu = '<nav><a href="/">Home</a></nav><div class="sidebar">Side text</div>'
    comments = f'<section id="comments">{"<p>This is one of the many comments that the readers of a page have left.</p>" * 9}</section>'
    for start, end in [
        ('<body class="right-sidebar">', ""),
        ('<body><article class="post comments-open">', "</article>"),
        ('<body><main class="banner">', "</main>"),
        ('<form id="page">', "</form>"),
        ('<div class="has-navbar">', "</div>"),
        ('<div class="page social"><h1></h1>', "</div>"),
    ]:
        assert page_text.main_text(f"{start}{menu}<p>{text}</p>{comments}{end}<footer>End</footer>") == text, start


def test_page_text_by_blocks():
    """Made-up pages."""
    first = "The first paragraph of the text is long enough to be told from a menu, and it has stop words."
    second = "It is followed by a second one that says more about the subject of the page and ends with a list."
    text = f"<h1>Title</h1><p>{first}</p><p>{second}</p><ul><li>One</li><li>Two</li></ul>"
    expected = f"Title {first} {second} One Two"
    teaser = '<article><h3>Next story</h3><p>Five words tell of it.</p><a href="/next">Read more</a></article>'
    notice, codes = "<div>Prices without tax</div>", f"<div>{'AB12 CD34 EF56 ' * 5}</div>"
    assert page_text.main_text(f"<body>{notice}<div>{text}</div>{codes}{notice}") == expected
    assert page_text.main_text(f"<body><div>{text}</div>{teaser}") == expected
    assert page_text.main_text(f"<body>{notice}<article>{text}</article>{codes}{notice}") == expected
    polish = "Dzisiaj rano poszliśmy całą rodziną na długi spacer brzegiem rzeki, potem wróciliśmy do domu."
    assert page_text.main_text(f"<body>{notice}<div><p>{polish}</p></div>{notice}") == polish


def test_page_text_reads_attributes_by_name():
    """Made-up pages."""
    text = "The first paragraph of the text is long enough to be told from a menu, and it has stop words."
    shown = [
        f'<article data-title="The hidden cost of rent"><p>{text}</p></article>',
        f'<p title="display: none > class=menu">{text}</p>',
        f"<svg/><p>{text}</p>",
        f"<math /><p>{text}</p>",
        f"<p>{text}</p><svg><text>Drawn words</text></svg>",
    ]
    assert [page_text.main_text(page) for page in shown] == [text] * len(shown)
    assert page_text.main_text(f'<div HIDDEN>{text}</div><div style="color: red; display : none">{text}</div>') == ""


def test_long_broken_pages_take_time_in_proportion():
    """Each page would take minutes if every tag were read to the end of the page."""
    text = "The first paragraph of the text is long enough to be told from a menu, and it has stop words."
    size = 2_000_000
    for broken in ("<a ", '<a b="x>" ', "<a b='x\" c=\">", "</script ", "<nav>", '<div class="menu"><h1>', "<!-"):
        start = time.process_time()
        page = f"<p>{text}</p>" + broken * (size // len(broken))
        assert page_text.main_text(page).startswith(text)
        assert time.process_time() - start < 30


def test_short_benchmark_questions_are_found_word_for_word(spark):
    """Made-up questions; compared with a search in the words of each text."""
    questions = {1: "Who wrote the 3 letters?", 2: "Name the river in Paris.", 3: "Why?", 4: "", 5: None, 6: "How far is 5 km really, Anna?"}
    texts = {
        1: "Quiz. who wrote the 3 letters", 2: "Who wrote the 4 letters?", 3: "Name the river in London. Why? Because.",
        4: "Text\nName the RIVER, in Paris! How far is 5 km really, Anna? Who wrote the 3 letters?", 5: None, 6: "", 7: "the river in Paris",
        8: "How far is 5km really, Anna?",
    }

    def words(text):
        return re.findall(r"[a-z0-9]+", (text or "").lower())  # `5km` is one word, `5 km` are two

    def holds(text, question):
        return any(text[i : i + len(question)] == question for i in range(len(text)))

    asked = {item: words(question) for item, question in questions.items()}
    expected = {(doc, item) for doc, text in texts.items() for item, question in asked.items() if len(question) >= 4 and holds(words(text), question)}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    found = [(row.doc_id, row.item_id) for row in templates.contaminated_documents(docs, benchmark).collect()]
    assert len(expected) == 4 and sorted(found) == sorted(expected)
