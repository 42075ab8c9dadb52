import hashlib

from scrutin.llm.warc import read_archives, write_archives

BIG = "<p>é</p>" * 40


def test_round_trip_of_odd_pages(spark, tmp_path):
    rows = [(5, "http://a/é\r\nX: y", BIG), (3, None, BIG), (9, "u", BIG), (1, "u", "small"), (2, "u", "small"), (4, "u", None), (6, "u", ""), (None, "u", BIG), (7, "u", "x\r\n\r\ny" * 90_000), (3, None, BIG)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    write_archives(pages.repartition(3), str(tmp_path / "a"), "page_id", "url", "html", frame=500, size=700)
    files = [f for f in (tmp_path / "a").iterdir() if f.name.startswith("part-")]
    assert len(files) >= 3
    got = read_archives(spark, str(tmp_path / "a"))
    want = []
    for key, _, html in rows:
        data = (html or "").encode()
        again = html == BIG and key != 3
        want.append((str(key) if key else None, "revisit" if again else "response", "3" if again else None, len(data), hashlib.sha256(data).hexdigest(), None if again else data))
    order = lambda r: str(r[:5])
    assert sorted(((*r[:5], None if r[5] is None else bytes(r[5])) for r in got.collect()), key=order) == sorted(want, key=order)
    assert {r.id for r in read_archives(spark, str(tmp_path / "a"), only=["7", "1", "none"]).collect()} == {"7", "1"}


def test_frames_read_with_plain_zstandard(spark, tmp_path):
    import zstandard

    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(50)], "page_id long, url string, html string").coalesce(1)
    write_archives(pages, str(tmp_path / "b"), "page_id", "url", "html", frame=2_000)
    (file,) = [f for f in (tmp_path / "b").iterdir() if f.name.startswith("part-")]
    with zstandard.ZstdDecompressor().stream_reader(file.read_bytes(), read_across_frames=True) as reader:
        assert reader.read().count(b"WARC/1.1\r\n") == 50
