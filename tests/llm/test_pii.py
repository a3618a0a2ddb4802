import hashlib
import random
import re

from pettyledger.llm import pii

# The patterns as stated, without any rewriting for speed.
STATED = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def stated_spans(text):
    def fits(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return (True, all(int(p) <= 255 for p in match.split(".")) if kind == 1 else True,
                16 <= len(digits) <= 19 and luhn(digits), 8 <= len(digits) <= 15)[kind]
    return [(k, *m.span()) for k, p in enumerate(STATED) for m in re.finditer(p, text) if fits(k, m[0])]


def test_pattern_matches_equal_the_stated_patterns():
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices("a_@.1234567890+-( )é", k=draw.randint(0, 40)))
        assert pii.pattern_spans(text) == stated_spans(text), text
    card = "made-up card 4465 7583 8288 9437, again 4465758382889437"  # invented for this test
    assert pii.pattern_spans(card) == stated_spans(card) != []


def kinds_found(text):
    (_, spans), = pii.all_spans([text], pii.trained_field(), 0.9)
    return [(pii.KINDS[k], text[s:e]) for k, s, e in spans]


# All contact data below is invented for the tests.
def test_a_repeated_number_is_found_in_another_form_far_away():
    filler = "and so the day went on " * 200
    assert ("phone", "(743) 555-3824") in kinds_found(f"It is +1 (743) 555-3824. {filler} It is (743) 555-3824.")
    assert kinds_found("4465758382889437 4465758382889437") == [("card", "4465758382889437")] * 2


def test_other_numbers_are_left_alone():
    assert kinds_found("In 2024 order 4930211876 had 1,250 parts; see ref 12345678901234.") == []


def test_spans_and_redaction_of_a_table(spark, tmp_path):
    rows = [(1, "é bob@site.example.com, 10.0.0.1", "x"), (2, None, "x"), (3, "", "x"), (4, "1" * 100_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, Spans string")
    found = {r.doc_id: r for r in pii.find_personal_data(df).collect()}
    assert found[1].redacted == "é <email>, <ip>"
    assert [found[i].spans for i in (2, 3, 4)] == [[], [], []]
    df.write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in pii.document_spans(spark, str(tmp_path)).collect()}
    assert (out[1].n_email, out[1].n_ip, out[1].n_card, out[1].spans) == (1, 1, 0, "email:2:22,ip:24:32")
    assert out[1].base_sha256 == hashlib.sha256(b"email:2:22,ip:24:32").hexdigest()
    assert out[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    assert pii.find_personal_data(spark.createDataFrame([], "text string")).count() == 0
