"""Personal data in texts; all names and numbers are made up or published test numbers."""

import time

import pytest

from ingestflow.llm.personal_data import find_personal_data, find_spans, passes_luhn, passes_mod_97


def kinds(text, **options):
    return [(x["kind"], text[x["start"]:x["end"]]) for x in find_spans(text, **options)]


@pytest.mark.parametrize(("text", "found"), [
    ("write to a.b@mail.example.com.", [("email", "a.b@mail.example.com")]),
    ("a@b.c_d@e.f @g.h x@y", [("email", "a@b.c"), ("email", "_d@e.f")]),
    ("hosts 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8", [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
    ("card 4111 1111-1111 1111, not 4111 1111 1111 1112", [("card", "4111 1111-1111 1111")]),
    ("+1 (555) 555-0100 or +1 234", [("phone", "+1 (555) 555-0100")]),
    ("pay DE89 3704 0044 0532 0130 00 now, not DE88370400440532013000", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("SSN 123-45-6789", [("ssn", "123-45-6789")]),
    ("part 123-45-6789", []),
    ("call 555-555-0100", [("local_phone", "555-555-0100")]),
    ("sum 555-555-0100", []),
    ("", []),
])
def test_spans(text, found):
    assert kinds(text) == found


def test_words_around_change_scores():
    def score(text):
        return find_spans(text)[0]["score"]
    assert score("version 10.1.2.3") < score("see 10.1.2.3") < score("server 10.1.2.3")
    assert kinds("version 10.1.2.3", min_score=0.6) == []


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97("GB83WEST12345698765432")


@pytest.mark.parametrize("text", ["a" * 10**6, "1" * 10**6, "a@" * 10**5, "+1" + " " * 10**6, "DE89 " * 10**5])
def test_long_texts_take_linear_time(text):
    start = time.monotonic()
    assert find_spans(text) == []
    assert time.monotonic() - start < 20


def test_tables(spark):
    schema = "doc_id long, text string, personal_data int"
    rows = [(1, "é😀 a@b.cd", 5), (1, "é😀 a@b.cd", 5), (2, None, None), (None, "", 1)]
    got = find_personal_data(spark.createDataFrame(rows, schema)).collect()
    assert sorted(len(r.personal_data) for r in got) == [0, 0, 1, 1]
    assert {(x.start, x.end) for r in got for x in r.personal_data} == {(3, 9)}  # code points
    assert find_personal_data(spark.createDataFrame([], schema)).count() == 0
