"""Detect PII with a verifiable format in a text, along with candidate spans that look like identifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator

from xxhash import xxh3_128_digest

from rainshed.llm.function_words import STOP_WORDS

BASE_KINDS = ("email", "ip", "card", "phone")
SPAN_SCHEMA = "struct<start: int, kind_no: int, end: int>"
MENTION_SCHEMA = "struct<start: int, end: int, instance: binary, is_seed: boolean, patterns: array<string>>"

# Every PII or candidate span contains at least one of these characters.
PII_PREFILTER_RE = re.compile("[0-9@]")
# These two patterns also consume incomplete matches, to avoid rescanning a long run from every character.
EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP_RE = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A token containing a digit or @, optionally followed by digit groups separated by single spaces.
CANDIDATE_RE = re.compile(
    r"(?<![\w.@+/-])[A-Za-z._+/-]*+[0-9@][\w.@+/-]*+(?:(?<=[0-9]) [0-9][\w.@+/-]*+)*+"
)
MIN_CANDIDATE_CHARS, MIN_CANDIDATE_DIGITS = 6, 4
CONTEXT_WORD_RE = re.compile(r"[^\W\d_]+")
CONTEXT_CHARS = 80


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_checksum % 10 == 0


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def find_base_spans(text: str) -> list[tuple[int, int, int]]:
    """Return (start, ``BASE_KINDS`` index, end) spans with code point offsets. Only different kinds can overlap."""
    matches_by_kind = (
        (match for match in EMAIL_RE.finditer(text if "@" in text else "") if match[1]),
        (match for match in IP_RE.finditer(text) if match[1] and _is_ip(match[0])),
        (match for match in CARD_RE.finditer(text) if _is_card(match[0])),
        (
            match
            for match in PHONE_RE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return sorted(
        (match.start(), kind_no, match.end())
        for kind_no, matches in enumerate(matches_by_kind)
        for match in matches
    )


def _find_candidate_spans(
    text: str, seeds: list[tuple[int, int, int]]
) -> Iterator[tuple[int, int]]:
    seed_mask = bytearray(len(text))
    for start, _, end in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    for match in CANDIDATE_RE.finditer(text):
        value = match[0].rstrip(".@+/-")
        start = match.start()
        end = match.start() + len(value)
        is_candidate = len(value) >= MIN_CANDIDATE_CHARS and (
            "@" in value or len(_extract_digits(value)) >= MIN_CANDIDATE_DIGITS
        )
        if is_candidate and 1 not in seed_mask[start:end]:
            yield start, end


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line context patterns, with ``_`` in its place. Skip uninformative stop-word-only patterns."""
    before = CONTEXT_WORD_RE.findall(
        text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2].lower()
    )
    after = CONTEXT_WORD_RE.findall(
        text[end : end + CONTEXT_CHARS].partition("\n")[0].lower()
    )
    contexts = [
        (before[-1:], []),
        (before[-2:], []),
        (before[-3:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    ]
    return sorted(
        {
            " ".join([*left, "_", *right])
            for left, right in contexts
            if not STOP_WORDS.issuperset(left + right)
        }
    )


def scan(text: str) -> tuple[list[tuple], list[tuple]]:
    """Return a text's base spans and its seed and candidate mentions. Mentions store a hash instead of the raw value."""
    if not PII_PREFILTER_RE.search(text):
        return [], []
    seeds = find_base_spans(text)
    spans = [(start, end, True) for start, _, end in seeds] + [
        (*span, False) for span in _find_candidate_spans(text, seeds)
    ]
    return seeds, [
        (
            start,
            end,
            xxh3_128_digest(text[start:end].lower().encode()),
            is_seed,
            extract_context_patterns(text, start, end),
        )
        for start, end, is_seed in spans
    ]
