"""Tests for PII detection against reference regexes and for pattern bootstrapping. All values are synthetic."""

import re
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainshed.llm import personal_data, queries
from rainshed.llm.mentions import BASE_KINDS, find_base_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_documents,
    collect_by_id,
    create_documents_df,
    sha256,
)


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(text):
    doubled = "".join(
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_PII_RULES = {
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda text: max(map(int, text.split(".")))
    <= 255,
    r"[0-9]([\x20-]?[0-9])+": lambda text: 14 <= len(extract_digits(text)) <= 19
    and passes_luhn(text),
    r"\+[0-9][\x20().0-9-]+[0-9]": lambda text: 10 <= len(extract_digits(text)) <= 15,
}
FRAGMENTS = [
    *"a@._-+( é٣",
    "0",
    "255",
    "256",
    "0001.",
    "1.2.",
    "b@c.d",
    "4111 1111 1111 1111",
    "+1 (555) 01",
    "2345",
]


def find_pii_reference(text):
    matches = (
        (kind_index, match)
        for kind_index, pattern in enumerate(REFERENCE_PII_RULES)
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (match.start(), kind_index, match.end())
        for kind_index, match in matches
        if REFERENCE_PII_RULES[match.re.pattern](match[0])
    )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == find_pii_reference(text)


def test_pii_query_matches_reference(spark, sample_folder, sample_texts):
    rows = queries.personal_data_spans(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        spans = [
            f"{BASE_KINDS[kind_index]}:{start}:{end}"
            for start, kind_index, end in find_pii_reference(sample_texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in BASE_KINDS
        )


def make_bootstrap_corpus():
    """Build a corpus where seeds support one context pattern, whose matches support a second pattern with no seeds."""
    accounts = [f"AB-{7000 + i}" for i in range(8)]
    return [
        *(f"Please contact me via user{i}@example.org" for i in range(80)),
        *(f"Please contact me via {account}." for account in accounts),
        *(f"Member badge {account}" for account in accounts),
        "Member badge ZZ-9999",
        "Lost: zz-9999",
        *(f"Invoice number {100_000 + i}" for i in range(20)),
        *["Invoice number 10.0.0.1"] * 50,
    ]


def test_bootstrap_accepts_patterns_in_successive_rounds(spark):
    patterns_df = personal_data.bootstrap_patterns(
        personal_data.scan_documents(
            create_documents_df(spark, make_bootstrap_corpus())
        )
    ).patterns
    accepted = collect_by_id(patterns_df, "round_no", "confidence")
    assert accepted["contact me via _"] == (1, pytest.approx(80 / 89))
    assert accepted["member badge _"] == (2, pytest.approx(8 * 0.9 * 80 / 89 / 10))
    assert not any("number" in pattern for pattern in accepted)


def test_detects_unseen_identifiers_and_ignores_other_numbers(
    spark, without_broadcasts
):
    texts = make_bootstrap_corpus()
    spans = collect_by_id(
        personal_data.find_personal_data(create_documents_df(spark, texts)), "spans"
    )
    identifiers = {
        texts[doc_id][start:end]
        for doc_id in spans
        for kind, start, end in spans[doc_id]
        if kind == "identifier"
    }
    assert identifiers == {"ZZ-9999", "zz-9999", *(f"AB-{7000 + i}" for i in range(8))}


def test_confidence_propagates_until_below_threshold(spark):
    """Each value has its own context pattern, supported by all values from the previous level."""
    levels = [[f"user{i}@example.org" for i in range(120)]]
    levels += [[f"{letter}X-{1000 + i}" for i in range(120)] for letter in "ABCD"] + [
        ["EX-1000"]
    ]
    texts = []
    for known_values, new_values in pairwise(levels):
        for value in new_values:
            context = value.translate(str.maketrans("-0123456789", "qabcdefghij"))
            texts.append(
                "\n".join(f"{context} {mention}" for mention in (*known_values, value))
            )
    documents_df = create_documents_df(
        spark, [*texts, "CX-1000, DX-1000, EX-1000, FX-1000"]
    )
    masked_df = personal_data.mask_personal_data(documents_df).where(
        f"doc_id = {len(texts)}"
    )
    assert masked_df.first().text == "[IDENTIFIER], [IDENTIFIER], [IDENTIFIER], FX-1000"


def test_masking_only_changes_pii_spans(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "version 2.0",
        "1" * 100_000,
        "a" * 100_000 + "@",
        "a-" * 50_000 + " 1",
    ]
    rows = [
        *((doc_id, text, text) for doc_id, text in enumerate(clean_texts)),
        *[(-1, "🙂 jo@example.org, 10.0.0.1\n", "🙂 [EMAIL], [IP]\n")] * 2,
        (-1, "4111-1111-1111-1111 or +1 (555) 010-0000", "[CARD] or [PHONE]"),
        (None, "root@10.0.0.1!", "[EMAIL]!"),
    ]
    documents_df = create_documents_df(
        spark, [text for _, text, _ in rows], ids=[doc_id for doc_id, _, _ in rows]
    )
    assert_documents(
        personal_data.mask_personal_data(documents_df),
        documents_df,
        [(doc_id, text) for doc_id, _, text in rows],
    )


def test_empty_input(no_documents):
    assert_documents(personal_data.mask_personal_data(no_documents), no_documents, [])
