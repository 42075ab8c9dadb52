import random

from corpus_pipeline import STAGES, run

WORDS = "the of and to in is was for that with on as are by from at have this not be which".split()


def test_stages_keep_clean_rows_and_columns(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n) + [f"w{rng.randrange(10**6)}" for _ in range(n)])
    clean = [(i, prose(60), "en") for i in range(60)]
    item = " ".join(f"question{i}" for i in range(12))
    rude = [(100 + i, prose(30) + " blorg snarfle blorg", "en") for i in range(40)]  # made-up words
    rows = clean + rude + [(200, clean[0][1], "en"), (201, prose(20) + " " + item, "en"), (202, prose(40) + " a.b@c.de", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i >= 100)) for i, _, _ in clean + rude], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    for _, stage in STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    found = {r.doc_id: r.text for r in left.collect()}
    assert set(found) == {*range(60), 202, None}
    assert found[202].endswith(" [EMAIL]") and found[5] == clean[5][1]
    packed = run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(found)
