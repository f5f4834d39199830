"""Made-up documents followed through all stages of the corpus pipeline."""

import random

import corpus_pipeline

SUBJECTS = "the farmer,a young doctor,the old teacher,our neighbour,the captain,a tired driver,the baker,her brother,the judge,a painter".split(",")
VERBS = "walked to,looked at,wrote about,came back from,asked for,was afraid of,had heard of,took care of,went past,told them about".split(",")
OBJECTS = "the river,a small garden,the market in town,an empty house,the long road,the first ship,a field of wheat,the school,the bridge,his letters".split(",")
ENDS = "before the rain began,on that cold morning,and then it was late,with all of his friends,when the bells rang,as he did every year,but no one knew why".split(",")
QUESTION = "A train leaves the station with Anna at 40 km an hour and reaches the town after 3 hours; how far did Anna travel in all?"
NOTICE = "this notice about our shop is printed below every single article of the site"


def prose(seed, sentences=12):
    draw = random.Random(seed)
    return " ".join(" ".join(map(draw.choice, (SUBJECTS, VERBS, OBJECTS, ENDS))).capitalize() + "." for _ in range(sentences))


def test_documents_through_all_stages(spark, scratch_dir):
    texts = {n: prose(n) for n in range(1, 9)}
    texts |= {n: f"{prose(n)}\n{NOTICE}" for n in range(10, 16)}  # one notice on six documents
    texts |= {20: prose(20, 40), 21: prose(20, 40) + " The end.", 22: prose(20, 40)}  # near and exact copies
    texts |= {30: f"{prose(30)} {QUESTION} {prose(31)}", 31: "too short", 32: "", 33: None, 34: "again and again " * 40}
    rows = [(n, text, None, 5, "kept") for n, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, dropped_lines int, note string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, scratch_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "dropped_lines", "note"]
        left.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, groups, clean = left
    assert set(texts) - set(good) == {31, 32, 33, 34}
    assert set(lines) == set(good)
    assert {n for n, text in lines.items() if NOTICE in text} == {15}
    assert len(set(groups) & {20, 21, 22}) == 1 and set(lines) - set(groups) < {20, 21, 22}
    assert set(groups) - set(clean) == {30}
    tokens = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in tokens.select("doc_id").collect()} == set(clean)
