"""Secrets and personal data. All credentials, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from quarry.llm.personal_data import likely_formats, personal_spans, redact, redact_documents
from quarry.llm.secrets import scan_secrets

KEY = "AKIA" + "ABCD1234" * 2
FREE = "Zx8Kq2Lm9Pw4Rt7Yv3Bn6"


def test_secrets_are_judged_by_their_owners(spark):
    rows = [(i, f"o{i}", f"r{i}", f"key {KEY} and password = 'hunter22x'", 0) for i in range(4)]
    rows += [(9, "o9", "r9", f"é {FREE} " + "a1" * 14, 0), (10, None, None, None, 0), (11, "o1", "r1", "", 0)]
    rows += rows[:1]
    df = spark.createDataFrame(rows, "id long, owner string, repository string, text string, secrets int")
    found = {r.id: r.secrets for r in scan_secrets(df).collect()}
    assert scan_secrets(df).count() == len(rows)
    assert [(s.kind, s.owners, s.live) for s in found[0]] == [("access", 4, False), ("assign", 4, False)]
    assert [(s.kind, s.start, s.live) for s in found[9]] == [("key", 2, True), ("hex", 24, True)]
    assert found[10] == found[11] == []
    assert scan_secrets(df.limit(0)).isEmpty()


def test_shared_free_form_keys_are_left_out(spark):
    df = spark.createDataFrame([(f"o{i}", "r", f"see {FREE}") for i in range(5)], "owner string, repository string, text string")
    assert {len(r.secrets) for r in scan_secrets(df).collect()} == {0}


TEXTS = ["mail jo.doe@mail.example.com, tel +44 20 7946 0958", "from 10.0.0.1 to 300.1.1.1 or 1.2.3.4.5.6.7.8",
         "card 4111 1111 1111 1111 and 4111 1111 1111 1112", "é🙂 a@b.co a@b.co", "nothing here", "", None,
         "x" * 50_000 + " q@r.st " + "1" * 5_000]


def test_certain_spans_equal_plain_patterns(spark):
    strict = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
              "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def holds(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    for row in df.select("text", personal_spans(F.col("text"), []).alias("spans")).collect():
        expected = sorted((m.start(), rank, m.end()) for rank, (kind, p) in enumerate(strict.items())
                          for m in re.finditer(p, row.text or "") if holds(kind, m[0]))
        assert [(s.start, s.rank, s.stop) for s in row.spans] == expected


def test_redaction_keeps_the_rest(spark):
    df = spark.createDataFrame([(t, 1) for t in TEXTS] * 2, "text string, spans int")
    got = [r.text for r in redact_documents(df).collect()]
    assert len(got) == 2 * len(TEXTS) and got.count(None) == 2 and got.count("") == 2 and "nothing here" in got
    assert "é🙂 [EMAIL] [EMAIL]" in got and not any("jo.doe" in (t or "") for t in got)
    assert redact_documents(df.limit(0)).isEmpty()


def test_overlapping_spans_are_redacted_once(spark):
    spans = "array(named_struct('start', 1, 'kind', 'a', 'stop', 4), named_struct('start', 2, 'kind', 'b', 'stop', 6))"
    assert spark.range(1).select(redact(F.lit("01234567"), F.expr(spans)).alias("t")).first().t == "0[A]67"


def test_trees_accept_formats_that_are_nearly_always_certain(spark):
    rows = [(f"write to user{i}@mail.example.org today",) for i in range(300)] + [(f"order 12 34 {i + 10} 56",) for i in range(300)]
    formats = likely_formats(spark.createDataFrame(rows, "text string"))
    assert formats and all(f.startswith("0,") for f in formats)  # addresses are accepted, order numbers are not


def test_dates_among_many_addresses_stay(spark):
    rows = [(f"write to user{i}@mail.example.org today",) for i in range(400)] + [(f"on 2024-01-{i} we met",) for i in range(10, 15)]
    df = spark.createDataFrame(rows, "text string")
    assert all(f.startswith("0,") for f in likely_formats(df))
    assert {r.text for r in redact_documents(df).collect()} == {"write to [EMAIL] today", *(t for t, in rows[400:])}


def test_other_spellings_of_addresses_and_numbers_are_found(spark):
    rows = [(t.format(i),) for i in range(10, 29) for t in (
        "write to user{0} (at) mail.example.org. Thanks", "phone number: (017) 555-77{0} today", "see user{0}@mail.example.org",
        "call 2024-01-{0} again", "order 12 34 {0} 56", "meet (at) noon {0}")]
    got = {r.text for r in redact_documents(spark.createDataFrame(rows, "text string")).collect()}
    assert got == {"write to [LIKELY]. Thanks", "phone number: [LIKELY] today", "see [EMAIL]",
                   *(t for t, in rows if t.startswith(("call", "order", "meet")))}


def test_a_number_is_redacted_where_it_stands(spark):
    """Made-up numbers, one of which also occurs inside a longer word before."""
    rows = [("call phone 555%04d now" % k,) for k in range(200)] + [("ref A5551234 then call phone 5551234 now",)]
    got = {r.text for r in redact_documents(spark.createDataFrame(rows, "text string")).collect()}
    hidden = {t for t in got if t.startswith("ref")}
    assert len(hidden) == 1 and "A5551234 then call phone [" in hidden.pop()
