"""Tests for seed-and-extend substring deduplication against a brute-force n-gram index."""

import random
import re

import pytest

from rainshed.llm import batches, queries, substrings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_documents,
    collect_by_id,
    create_documents_df,
    generate_text,
    sha256,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def deduplicate_brute_force(texts, width=13):
    first_doc_by_ngram, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = WORD_PATTERN.findall(text or ""), set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + width))
        result[doc_id] = (
            len(words),
            len(removed_positions),
            [word for i, word in enumerate(words) if i not in removed_positions],
        )
    return result


def overlapping_texts(rng):
    """Yield spliced and edited passages, then texts with a two-word vocabulary that share many anchors."""
    passages = [generate_text(seed, 60).split() for seed in range(4)]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 5)):
            start = rng.randrange(50)
            words += rng.choice(passages)[start : start + rng.randint(5, 30)]
            words += rng.choices("xy", k=rng.randrange(3))
        yield " ".join(words)
    for _ in range(60):
        yield " ".join(rng.choices("ab", k=rng.randint(10, 70)))


@pytest.mark.parametrize(
    ("width", "slice_bytes"), [(13, 3 << 20), (13, 2000), (1, 2000), (24, 2000)]
)
def test_matches_brute_force_on_overlapping_and_edge_case_texts(
    spark, without_broadcasts, monkeypatch, width, slice_bytes
):
    monkeypatch.setattr(batches, "SLICE_BYTES", slice_bytes)
    rng = random.Random(width + slice_bytes)
    texts = [*overlapping_texts(rng), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduplicated_df = substrings.remove_duplicate_spans(
        create_documents_df(spark, texts.values(), ids=list(texts)), width
    )
    result = {
        row.doc_id: (row.n_words, row.n_removed, WORD_PATTERN.findall(row.text or ""))
        for row in deduplicated_df.collect()
    }
    assert result == deduplicate_brute_force(texts, width)


def test_query_matches_brute_force_and_shuffles_texts_once(
    spark, without_broadcasts, sample_folder, sample_texts
):
    result_df = queries.repeated_passages(spark, sample_folder)
    expected = {
        doc_id: (*counts, sha256(" ".join(retained_words)))
        for doc_id, (*counts, retained_words) in deduplicate_brute_force(
            sample_texts
        ).items()
    }
    assert collect_by_id(result_df, "n_words", "n_removed", "kept_sha256") == expected
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", plan)) == 1


def test_duplicate_spans_are_maximal_and_include_source_doc_id(spark):
    passage = generate_text(1, 100)
    short_passage = generate_text(2, 12)
    texts = [f"{passage} {short_passage}", f"one two {passage} three {short_passage}"]
    duplicate_spans = collect_by_id(
        substrings.remove_duplicate_spans(create_documents_df(spark, texts)), "repeats"
    )
    assert duplicate_spans == {0: [], 1: [(2, 102, 0)]}


def test_preserves_whitespace_and_intra_document_duplicates(spark):
    passage = generate_text(1, 13)
    self_repeating_text = f" {generate_text(2, 20)}\n{generate_text(2, 20)}\n"
    rows = [
        (1, passage, passage),
        (1, passage, passage),
        (2, f"Title\n\n{passage} stays\there", "Title\n\nstays\there"),
        (2, f"another text with {passage} this id", "another text with this id"),
        (3, passage, ""),
        (4, self_repeating_text, self_repeating_text),
        (5, None, None),
        (None, passage, passage),
    ]
    documents_df = create_documents_df(
        spark, [text for _, text, _ in rows], ids=[doc_id for doc_id, _, _ in rows]
    )
    expected = [
        (doc_id, expected_text)
        for doc_id, _, expected_text in rows
        if expected_text != ""
    ]
    assert_documents(substrings.without_repeats(documents_df), documents_df, expected)


def test_empty_input(no_documents):
    assert_documents(substrings.without_repeats(no_documents), no_documents, [])
