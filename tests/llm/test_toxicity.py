import random

from pyspark.sql import functions as F

from scrutin.llm.common import fold
from scrutin.llm.toxicity import fit_toxicity

WORDS = "the of and to in is was for that with on as are by from at have this not be which".split()
RUDE = ["blorg", "blorgish", "snarfle"]  # made up for the test


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = rng.choices(WORDS, k=rng.randint(40, 300))
        if i % 4 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), 0.0))
    extra = [(1000, None, 0.0), (1001, "", 0.0), (None, "of the", 0.0), (1002, "the " * 300_000 + "blorg snarfle blorg blorg", 0.0)]
    docs = spark.createDataFrame(rows + extra, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _, _ in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(docs, labels, ~held_out)
    got = model.score(docs, keep=["doc_id"]).withColumn("held_out", held_out).collect()
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert len(got) == len(rows) + len(extra) and all(0 <= r.score <= 1 for r in got)
    assert len(held) > 80 and sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in held) / len(held) > 0.97
    assert {r.doc_id: r.score >= 0.5 for r in got if r.doc_id and r.doc_id >= 1000} == {1000: False, 1001: False, 1002: True}
    for label, score in ((0, 0), (1, 1)):
        one = fit_toxicity(docs, labels.where(F.col("toxic") == label), F.lit(True))
        assert {round(r.score) for r in one.score(docs.limit(3), keep=["doc_id"]).collect()} == {score}


def test_scores_follow_the_natural_share_of_toxic_texts(spark):
    rude = F.when(F.col("id") < 6000, "blorg").otherwise("of")  # made up for the test
    docs = spark.range(42_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("this is"), rude, F.lit("and that"), F.concat(F.lit("w"), "id")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") < 2000).cast("int").alias("toxic"))
    scores = fit_toxicity(docs, labels, F.lit(True)).score(docs.where("doc_id in (1, 3000, 20000)"), keep=["doc_id"])
    got = {r.doc_id: r.score for r in scores.collect()}
    assert abs(got[1] - 1 / 3) < 0.05 and abs(got[3000] - 1 / 3) < 0.05 and got[20000] < 0.01


def test_clean_documents_stay_with_few_labels(spark):
    rng = random.Random(9)
    texts = [rng.choices(WORDS + [f"w{i}" for i in range(400)], k=120) for _ in range(200)]
    for words in texts[::12]:
        words[10:10] = rng.choices(RUDE, k=4)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 12 == 0)) for i in range(0, 200, 2)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in fit_toxicity(docs, labels, F.lit(True)).score(docs, keep=["doc_id"]).collect()}
    assert sum(scores[i] >= 0.5 for i in scores if i % 12) <= 4
