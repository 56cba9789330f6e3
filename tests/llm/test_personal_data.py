"""Undisguised identifiers equal plain pattern search; disguises map back to
the text. All addresses and numbers are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidyspark.llm.personal_data import find_plain, find_spans, may_be_disguised, normalise, personal_data, redacted


def by_pattern(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return {(m.start(), k, m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])}


@settings(max_examples=600, deadline=None)
@given(st.one_of(st.text("a1@.-+ (", max_size=30), st.text("05 -+.", max_size=40), st.text("a@._b-", max_size=20)))
def test_plain_search_equals_patterns(text):
    assert set(find_plain(text)) == by_pattern(text)


@pytest.mark.parametrize("hidden, kind", [
    ("jo.doe [at] mail (dot) example (dot) com", "email"), ("jo.doe at example dot com", "email"), ("jo(at)example.com", "email"),
    ("jо@exаmple.com", "email"), ("jo@exam​ple.com", "email"), ("jo＠example．com", "email"),
    ("plus one five five five one two three four five six seven", "phone"), ("+1 five five five one two three four five six seven", "phone"),
    ("four one one one one one one one one one one one one one one one", "card"), ("192 dot 168 dot 1 dot 20", "ip"),
    ("１９２.168.1.20", "ip"), ("jo@example dot com", "email"), ("jo@ example.com", "email"), ("jo@ example dot com", "email"),
    ("plus 49 170 1234567", "phone"), ("jo_at_example_dot_com", "email"), ("jo @ example . com", "email"), ("jo&#64;example.com", "email"),
    ("jo&commat;example&#46;com", "email"), ("𝐣𝐨@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐜𝐨𝐦", "email"), ("+1 555 double five 1234567", "phone"), ("+49 (0) 170 / 1234567", "phone"),
    ("plus one triple five double five one two three four", "phone")])
def test_disguises_map_back(hidden, kind):
    text = f"Please write, é to {hidden}, thanks"
    spans = [(k, text[s:e]) for k, s, e, plain in find_spans(text)]
    assert (kind, hidden) in spans


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from([*" @.-([<)]>a1", " at ", " dot ", "At", "dot", "one", "Two", "ſix", "plus ", "PLUS", "\u200b", "о", "é", "_at_", "_dot_", "double ", "triple", "&#64;", "&period;", " . com", "/", "+"]), max_size=9).map("".join))
def test_every_disguise_is_looked_at(text):
    assert may_be_disguised(text) or normalise(text)[0] == text


def test_ordinary_text_has_no_spans():
    text = "She sat at home. One two three dots at the end, arrived at noon. Look: dot by dot (at least) 3 + 4 = 7."
    assert find_spans(text) == []
    text = "Look at example.com . Commas follow. Set look_at_me.x, see a/2023/04/12/4111111111111111/5 + 2, a double one."
    assert [text[s:e] for _, s, e, _ in find_spans(text)] == ["4111111111111111"]


def test_long_runs_are_quick():
    assert find_plain("a" * 300_000 + " 1" * 100_000 + "1" * 300_000 + "@") == []
    assert find_spans("a" + " " * 300_000 + "b") == []
    for piece in ("_at_a", "a_dot_", "double ", "double one ", "1/", "&#", " . com", " @ a"):
        find_spans("+" + piece * 50_000)


def test_columns(spark):
    texts = [None, "", "jo@example.com and jo (at) example.org", "+1 (555) 555-0100", "+1 (555) 555-0100"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", personal_data("text").alias("p"), redacted("text").alias("r")).orderBy("doc_id").collect()
    assert [r.r for r in rows] == [None, "", "<EMAIL> and <EMAIL>", "<PHONE>", "<PHONE>"]
    assert [[(s.kind, s.start, s.end, s.plain) for s in r.p] for r in rows] == [find_spans(t) for t in texts]
