"""Format-preserving pseudonymization of PII and secrets.

Each value that passes validation is replaced using a keyed Feistel permutation over its format: a card number becomes
a valid card number, and a date becomes a valid date in the same layout. The mapping is one-to-one and consistent
across documents, regardless of separators, and requires no lookup table or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from covercast.llm.feistel import FeistelCipher
from covercast.llm.pii_formats import FORMATS, PREFILTER_PATTERN, PREFILTER_KEYWORDS
from covercast.llm.texts import TEXT, map_texts, decode_texts

_OUTPUT_SCHEMA = f"{TEXT} string, findings array<struct<start: long, end: long, kind: string, pseudonym: string>>"


class Finding(NamedTuple):
    """A replaced value, located by code point offsets in the original text. The original value is not stored."""

    start: int
    end: int
    kind: str
    pseudonym: str


def pseudonymize(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Replace PII and secrets with pseudonyms, returning ``doc_id``, the updated ``text`` and its ``findings``.

    Supported kinds are email, secret, iban, card, ssn, ip, phone and date (1900 to 2099). Anyone with the key can
    reverse the replacement with ``restore``, unless a pseudonym is ambiguous: a date that parses both day-first and
    month-first, or a grouped number that happens to also validate with an adjacent group. Only ASCII letters and
    digits are permuted, so non-ASCII letters in an address or secret remain in plaintext.

    Null and empty texts are returned unchanged, with no findings. Long texts are scanned in full. When matches
    overlap, the format listed first takes precedence. Each input row, including duplicates and rows with a null id,
    produces one output row. Empty input returns no rows.
    """
    cipher = FeistelCipher(key, inverse=restore)

    def pseudonymize_batch(texts: pa.BinaryArray) -> list[tuple]:
        return list(
            zip(*(pseudonymize_text(text, cipher) for text in decode_texts(texts)))
        )

    return map_texts(docs, lambda: pseudonymize_batch, _OUTPUT_SCHEMA)


def pseudonymize_text(text: str, cipher: FeistelCipher) -> tuple[str, list[Finding]]:
    """Replace valid matches in a single text with pseudonyms, returning the new text and its findings."""
    findings, offset = [], 0
    for line in text.split("\n"):
        if PREFILTER_PATTERN.search(line) or any(
            keyword in line for keyword in PREFILTER_KEYWORDS
        ):
            findings += sorted(_find_pii_in_line(line, offset, cipher))
        offset += len(line) + 1
    parts, prev_end = [], 0
    for finding in findings:
        parts += text[prev_end : finding.start], finding.pseudonym
        prev_end = finding.end
    return "".join([*parts, text[prev_end:]]), findings


def _find_pii_in_line(
    line: str, offset: int, cipher: FeistelCipher
) -> Iterator[Finding]:
    matched_mask = bytearray(len(line))
    for kind, pattern, make_pseudonym, has_open_end in FORMATS:
        next_pos = 0
        while match := pattern.search(line, next_pos):
            if (last_overlap := matched_mask.rfind(1, *match.span("value"))) >= 0:
                next_pos = last_overlap + 1
                continue
            # A valid value may start inside an invalid match, e.g. a card number that follows a year.
            next_pos = match.start() + 1
            for candidate in _iter_candidate_matches(match, has_open_end):
                if pseudonym := make_pseudonym(candidate, cipher):
                    start, next_pos = candidate.span("value")
                    matched_mask[start:next_pos] = b"\1" * (next_pos - start)
                    yield Finding(offset + start, offset + next_pos, kind, pseudonym)
                    break


def _iter_candidate_matches(match: re.Match, has_open_end: bool) -> Iterator[re.Match]:
    """Yield the match and, if ``has_open_end``, shorter matches with trailing groups dropped one at a time."""
    yield match
    while has_open_end and " " in match[0]:
        match = match.re.match(
            match.string, match.start(), match.start() + match[0].rindex(" ")
        )
        if not match:
            return
        yield match
