import random
import re
from collections import Counter
from itertools import permutations

from scrutin.llm.filter_audit import audit_filters, count_failures


def plain_audit(rows, labels):
    """Every order applied to every document, straight from the definition."""
    labels = {i: (q, t) for i, q, t in labels}
    first = {}
    for i, text, _ in rows:
        i = float("inf") if i is None else i
        first[text or ""] = min(first.get(text or "", i), i)
    judged = []
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < (float("inf") if i is None else i),
        }
        judged.append((part or "", fails, labels.get(i, (None, None))))
    found, removed_in_all = Counter(), Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, fails, (quality, toxic) in judged:
            gone = False
            for step, f in enumerate(order, 1):
                at = (part, order, step)
                removed = fails[f] and not gone
                found[at, "redundant"] += fails[f] and gone
                gone |= fails[f]
                found[at, "kept"] += not gone
                found[at, "removed"] += removed
                found[at, "unique_fails"] += fails[f] and sum(fails.values()) == 1
                found[at, "good_lost"] += removed and quality == 1
                found[at, "toxic_lost"] += removed and toxic == 1
                removed_in_all[part, f] += removed
    for (part, order, step), _ in list(found):
        found[(part, order, step), "shapley"] = removed_in_all[part, order[step - 1]]
    return found


def test_audit_matches_plain_filters_when_smaller_ids_come_late(spark, tmp_path):
    rng = random.Random(8)
    words = ["alpha", "beta", "Gamma", "delta", "épsilon", "ZETA", "eta"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words[: rng.choice([7, 307])], k=rng.randint(0, 400))) for _ in range(12)] + ["", "a | b"]
    rows = [(i, rng.choice([*texts, None]), rng.choice(["x", "y", None, ""])) for i in range(100)]
    rows += [(None, texts[0], "x"), (None, "only here", "y"), rows[5], rows[5]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 100, 2)]
    # the files come in the order of their age: larger ids first
    rows.sort(key=lambda r: -1 if r[0] is None else -r[0])
    for at in range(0, len(rows), 35):
        part = spark.createDataFrame([(*r, "clash") for r in rows[at : at + 35]], "doc_id long, text string, source string, failed string")
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_filters(count_failures(spark, str(tmp_path / "docs"), known, batch_bytes=1)).collect()
    want = plain_audit(rows, labels)
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert len(got) == 3 * 600  # null and empty sources are one part
    for row in got:
        assert [row[n] for n in names] == [want[(row.part, row.filter_order, row.step), n] for n in names]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(str(tmp_path / "docs"))
    known = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(count_failures(spark, str(tmp_path / "docs"), known)).count() == 0
