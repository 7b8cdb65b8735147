from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from placelens.llm import pii

SPECS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> list[str]:
    found = []
    for kind, pattern in SPECS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pii.span_summary(pii.find_personal_data(docs)).collect():
        expected = plain_spans(texts[r["doc_id"]])
        base = [s for s in r["spans"].split(",") if s.split(":")[0] in SPECS]
        assert base == expected, texts[r["doc_id"]]
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in SPECS] == [sum(s.startswith(k) for s in expected) for k in SPECS]


# Made-up addresses and numbers.
PIECES = ["a.b@c.de", "x@y", "@", "a@b.c@d.ef", "a@b.c.d%x@y.z", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-1111",
          "4111111111111111 2", "6304000000000000000", "+1 (832) 555-8455", "+1", "+12345678", "+1 2 3 (4) . 5678  ", "+123456789012345678", " ", "  ", "-", "é", "😀", "\n", "7", ".", "tel ", "a"]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=80, max_size=120))
def test_base_spans_equal_a_plain_search(spark, texts):
    check(spark, texts)


def test_odd_rows(spark):
    check(spark, [None, "", "1 2" * 30_000, "a" * 50_000, "9" * 50_000, "a@" * 20_000, "+1 " * 20_000, "1." * 20_000, "a@b.c " * 3000])
    docs = spark.createDataFrame([(1, "x@y.zz", 3), (1, "x@y.zz", 3), (None, None, 3)], "doc_id long, text string, spans int")
    assert sorted(len(r["spans"]) for r in pii.find_personal_data(docs).collect()) == [0, 1, 1]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "spans"),  # published examples of account numbers, and made-up social security numbers
    [
        ("pay GB82 WEST 1234 5698 7654 32 now", [("iban", 4, 31, 0.7)]),
        ("my bank account DE89370400440532013000", [("iban", 16, 38, 0.95)]),
        ("GB82 WEST 1234 5698 7654 33", []),
        ("DE89370400440532013000 Please pay", [("iban", 0, 22, 0.7)]),
        ("GB82 WEST 1234 5698 7654 32 EUR 500", [("iban", 0, 27, 0.7)]),
        ("DE89370400440532013000 GB82WEST12345698765432 7", [("iban", 0, 22, 0.7), ("iban", 23, 45, 0.7)]),
        ("SSN: 219-09-9999", [("ssn", 5, 16, 0.95)]),
        ("part 219-09-9999", []),
        ("SSN 219-09-9999, 219-09-9998", [("ssn", 4, 15, 0.95), ("ssn", 17, 28, 0.95)]),
        ("219-09-9999 (SSN)", [("ssn", 0, 11, 0.95)]),
        ("SSN " + "219-09-9999, " * 30, [("ssn", 4 + 13 * n, 15 + 13 * n, 0.95) for n in range(30)]),
        ("219-09-9999 and 219-09-9998 are social security numbers", [("ssn", 0, 11, 0.95), ("ssn", 16, 27, 0.95)]),
        ("SSN 219-09-9999. " + "Some other text follows. " * 3 + "part 219-09-9998", [("ssn", 4, 15, 0.95)]),
        ("write to a@b.cd", [("email", 9, 15, 0.95)]),
    ],
)
def test_checksums_and_context(spark, text, spans):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(s) for s in pii.find_personal_data(docs).first()["spans"]] == spans


def test_runs_without_python_in_tasks(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = pii.span_summary(pii.find_personal_data(docs))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
