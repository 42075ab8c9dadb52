import random
import re

from scrutin.llm.pii import KINDS, find_personal_data, find_spans, luhn, redact_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# made up for the test: none of these belongs to anyone
PARTS = ["a.b@c.de", "@", "x@y", "@z.org", ".", "1.2.3.4", "300.1.1.1", "..5", " ", "-", "4111 1111-1111 1111", "79927398713", "+1 (017) 555-7713", "+", "(0)", "é", "9", "0", "%", "12"]


def plain(text):
    """Whole-text pattern search, then the checks."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((kind, m.start(), m.end()))
    return found


def test_base_kinds_equal_pattern_search():
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        assert [s for s in find_spans(text) if s[0] in PATTERNS] == plain(text), text


def test_further_kinds():
    # made-up values with valid check digits
    text = 'IBAN: GB82 WEST 1234 5698 7654 32, token = "abcd1234abcd" ftp://me:pw@host.example/x IBAN GB00 WEST 1234 5698 7654 32'
    assert [(k, text[a:b]) for k, a, b in find_spans(text) if k not in PATTERNS] == [
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("secret", "abcd1234abcd"),
        ("url", "ftp://me:pw@host.example"),
    ]
    assert KINDS[:4] == tuple(PATTERNS)


def test_frames_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "é a@b.cd", "x"), (3, "no data", "x"), (3, "no data", "x"), (4, "w " * 100_000 + "10.0.0.1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {(r.doc_id, tuple(map(tuple, r.spans))) for r in find_personal_data(docs).collect()}
    assert found == {(1, ()), (2, ()), (None, (("email", 2, 8),)), (3, ()), (4, (("ip", 200_000, 200_008),))}
    clean = redact_personal_data(docs)
    assert clean.schema == docs.schema and clean.count() == len(rows)
    assert {r.text for r in clean.where("doc_id is null or doc_id < 4").collect()} == {None, "", "é [EMAIL]", "no data"}
    assert find_personal_data(docs.limit(0)).count() == 0
