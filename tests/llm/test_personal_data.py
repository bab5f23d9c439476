import random
import re

from seriesforge.llm import personal_data
from tests.llm.rows import documents

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def brute_force(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    return (
        [("email", *m.span()) for m in EMAIL.finditer(text)]
        + [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        + [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
        + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    )


def found(text):
    return [s for s in personal_data.find(text) if s[0] in personal_data.PATTERNS]


def test_pattern_kinds_match_a_plain_search():
    rng = random.Random(9)
    # Made up for this test: pieces that form and break addresses, numbers and phone numbers.
    pieces = ["a", "@", ".", "b.c", "1", "22", "255", "256", "+", "-", " ", "(", "4111 1111 1111 1111", "4539578763621486", "é", "0", "x@y.z", "1.2.3.4", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))
        assert found(text) == brute_force(text), text


def test_long_runs_stay_linear():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "a@" * 150_000, "+1 " * 100_000, "@" * 300_000):
        personal_data.find(text)


def test_logins_and_accounts():
    # Made up for this test; the IBAN is the usual documentation example.
    text = "see https://ann:pw@host.example/x IBAN: GB82 WEST 1234 5698 7654 32, iban GB82 WEST 1234 5698 7654 33 account no 12345678 accounts 5"
    kinds = [(k, text[s:e]) for k, s, e in personal_data.find(text) if k not in personal_data.PATTERNS]
    assert kinds == [("login", "ann:pw@host.example"), ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "12345678")]


def test_column_handles_nulls_and_empty_tables(spark):
    docs = documents(spark, [None, "", "é me@site.example"])
    rows = docs.select("doc_id", personal_data.personal_data(docs["text"]).alias("found")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.found] for r in rows] == [[], [], [("email", 2, 17)]]
    assert docs.limit(0).select(personal_data.personal_data(docs["text"])).count() == 0
