"""Test PII detection against Python regexes, and redaction of injected identifying terms.

All addresses, numbers and names are synthetic.
"""

import hashlib
import random
import re

from starloom.llm import datasets, queries
from starloom.llm.personal_data import find_personal_data, sanitise
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    get_executed_plan,
    make_df,
    make_documents_df,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_entities(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entities_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"a_@@..-+( )😀\n1", "a@b.c", "255", "256", "0000000000007", "1.2.3"]
    fragments += ["+49 30", "4111 1111 1111 1111"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)),
    ]
    actual = collect_by_id(find_personal_data(make_documents_df(spark, texts)))
    assert {span.kind for row in actual.values() for span in row.spans} >= set(PATTERNS)
    for doc_id, text in enumerate(texts):
        assert [
            s[:3] for s in actual[doc_id].spans if s.kind != "term"
        ] == reference_entities(text), text


def test_identifying_terms_are_generalised_or_removed(spark):
    redactions = {
        "😀 Quorvex wrote from Harbourton as q@example.org": (
            "😀 [REMOVED] wrote from harb* as [EMAIL]"
        ),
        "q@example.org is quorvex of harbourton today": "[EMAIL] is [REMOVED] of harb* today",
        "\ufeffa zebra seen once at 10.0.0.1\ufeff": "\ufeffa zebra seen once at [IP]\ufeff",
        "+1 10.200.30.40 is today": "[PHONE] is today",
    }
    clean = [f"note {n} is from the harbour as of today wrote" for n in range(60)]
    duplicates = [list(redactions)[2]] * 3
    sanitised = sanitise(make_documents_df(spark, [*redactions, *clean, *duplicates]))
    expected = [
        redactions.get(text, text) for text in [*redactions, *clean, *duplicates]
    ]
    assert_same_rows(sanitised, list(enumerate(expected)))
    assert not re.search("Python|Arrow|Pandas|Cartesian", get_executed_plan(sanitised))


def test_redacts_names_when_entity_appears_in_only_one_text(spark):
    redactions = {
        "Today Quorvex wrote from Harbourton as q@example.org": (
            "Today [REMOVED] wrote from harb* as [EMAIL]"
        ),
        "ask velmorin about zebras: j.velmorin7@example.org": "ask [REMOVED] about zebras: [EMAIL]",
        "Today Ölbrandt is at 10.0.0.1": "Today [REMOVED] is at [IP]",
    }
    clean = [f"Today note {n} is from the harbour" for n in range(60)]
    texts = [*redactions, *clean, "Xanthrop has no address", *[list(redactions)[2]] * 3]
    expected = [redactions.get(text, text) for text in texts]
    assert_same_rows(
        sanitise(make_documents_df(spark, texts)), list(enumerate(expected))
    )


def test_long_character_runs_and_email_lists_are_fully_scanned(spark):
    emails = " ".join(f"u{n}@example.org" for n in range(20_000))
    runs = f"{'a' * 400_000} {'1' * 400_000} x {'1 ' * 100_000}x +1{'.' * 200_000} "
    texts = [f"{runs}a@b{'.c' * 50_000}", emails, f"{emails} é"]
    actual = collect_by_id(sanitise(make_documents_df(spark, texts)))
    assert actual[0].text == f"{runs}[EMAIL]"
    assert actual[2].text == "[EMAIL] " * 20_000 + "é"


def test_edge_case_rows_preserve_columns(spark):
    ddl = "doc_id long, text string, n_chars long, spans int, `row.fingerprint` int"
    rows = [(None, None, None, 1, 2), (1, "", 9, 1, 2), *[(2, "to a@b.c", 8, 1, 2)] * 2]
    sanitised = sanitise(make_df(spark, rows, ddl), length_column="n_chars")
    assert_same_rows(sanitised, [*rows[:2], *[(2, "to [EMAIL]", 10, 1, 2)] * 2])


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_df(spark, [])).collect() == []


def test_report_matches_reference_regexes(spark, sample_dir):
    report = collect_by_id(queries.personal_data_spans(spark, sample_dir))
    for doc in datasets.documents(spark, sample_dir).collect():
        spans, row = reference_entities(doc.text), report[doc.doc_id]
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans) for kind in PATTERNS
        )
        assert set(span_strings) <= set(row.spans.split(","))
