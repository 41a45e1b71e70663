"""Personal data: plain identifiers against the stated patterns, and disguised ones by hand-worked spans.

All identifiers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from helpers import documents

from fareflow.llm import pii


def expected(text):
    """The patterns as stated, one kind after the other."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def test_plain_identifiers_follow_the_patterns():
    rng = random.Random(5)
    known = ["a.b@x.org", "a@b@c.d.e_f@g.h", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111-1111 1111", "+1 (555) 010-2030",
             "@x.y", "0001.2.3.4", "+1 2", "é@x.é"]
    for _ in range(4000):
        text = "".join(rng.choice([*known, *"ab@@..1234+ -()_é\n"]) for _ in range(rng.randrange(25)))
        assert pii.identifiers(text) == expected(text), text


def test_disguised_identifiers_map_to_their_source():
    cases = {
        "write jo.do [at] mail (dot) example [dot] com now": "jo.do [at] mail (dot) example [dot] com",
        "write jo at example dot com now": "jo at example dot com",
        "é jo＠example．com é": "jo＠example．com",
        "jо@exаmple.com": "jо@exаmple.com",  # Cyrillic letters in the name and the domain
        "host one nine two dot one six eight dot one dot seven up": "one nine two dot one six eight dot one dot seven",
        "call plus one five five five zero one zero two zero three zero!":
            "plus one five five five zero one zero two zero three zero",
        "call plus 44 20 7946 0958 now": "plus 44 20 7946 0958",
        "call +1 555 five five 1234 now": "+1 555 five five 1234",
        "host 10.0.0.one up": "10.0.0.one",
        "٤١١١ 1111 1111 1111": "٤١١١ 1111 1111 1111",
        "a​b@x.o­rg": "a​b@x.o­rg",
    }
    for text, span in cases.items():
        plain = pii.identifiers(text)
        found = [text[a:b] for _, a, b in pii.disguised(text, plain)]
        assert span in found, (text, found, plain)
    for clean in ["look at the dot com boom", "one at a time", "two three four", "at noon (at) home", "naïve café", " " * 200_000]:
        assert pii.disguised(clean, []) == []


def test_disguised_identifiers_around_plain_ones_are_found_and_redacted_whole():
    cases = {
        "ask john.d\u043ee@example.com now": ("john.d\u043ee@example.com", "ask [EMAIL] now"),  # a Cyrillic letter in the name
        "ask jo@mail.example [dot] com now": ("jo@mail.example [dot] com", "ask [EMAIL] now"),
        "call +1 555 010 2030 four five now": ("+1 555 010 2030 four five", "call [PHONE] now"),
    }
    for text, (span, clean) in cases.items():
        plain = pii.identifiers(text)
        assert plain and span in [text[a:b] for _, a, b in pii.disguised(text, plain)], text
        assert pii.redacted(text) == clean


def test_very_long_numbers_are_no_addresses():
    zeros = "0" * 5000
    assert pii.identifiers(f"1.2.3.{zeros}") == [(1, 0, 5006)]  # still the number 0
    assert pii.identifiers(f"1.2.3.{zeros[:-1]}7") == [(1, 0, 5006)]
    assert pii.identifiers("1.2.3." + "9" * 5000) == []


def test_query_columns_and_redaction(spark, tmp_path):
    texts = [None, "", "mail a@b.cd, c@d.ef", "call +1 555 010 2030 or jo [at] b [dot] com", "nothing"]
    docs = documents(spark, texts).withColumnRenamed("source", "spans")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    assert [(got[i].n_email, got[i].n_phone, got[i].n_disguised) for i in range(5)] == [
        (0, 0, 0), (0, 0, 0), (2, 0, 0), (0, 1, 1), (0, 0, 0)]
    assert got[3].spans == "email:24:43,phone:5:20"
    clean = pii.redact_documents(spark, docs, "")
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [
        "", "", "mail [EMAIL], [EMAIL]", "call [PHONE] or [EMAIL]", "nothing"]
