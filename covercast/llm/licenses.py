"""Rule-based license detection.

A rule's pattern runs only on texts that contain all its keywords, so most documents skip regex matching entirely.
Overlaps are resolved by priority, match length and rule order. A detection inside a kept one is ``contained``, such as
"general public license" in "lesser general public license"; one that partially overlaps a kept one is ``outranked``.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from covercast.llm.license_rules import RULES, LicenseRule
from covercast.llm.texts import map_texts

KEPT = "kept"
CONTAINED = "contained"
OUTRANKED = "outranked"

_OUTPUT_SCHEMA = """n_words long, labels array<string>, score double,
    detections array<struct<rule: int, label: string, first_word: long, end_word: long, outcome: string>>"""
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Scan documents for licenses and return ``doc_id``, ``n_words``, ``labels``, ``score`` and ``detections``.

    ``labels`` holds the sorted labels of the kept detections, and ``score`` is their highest confidence. Words are
    runs of ASCII letters, digits and any non-ASCII characters. Each detection has a ``rule`` index into ``rules``,
    a ``label``, a ``[first_word, end_word)`` range and an ``outcome``.

    Null and empty texts have no words, no detections and score 0. Long texts are not truncated. Ties between
    detections go to the earlier rule. The output has one row per input row, including duplicates and rows with a
    null id. Empty input produces empty output.
    """
    return map_texts(docs, partial(LicenseScanner, rules), _OUTPUT_SCHEMA)


class LicenseScanner:
    """Match texts against compiled license rules, indexed by their first keyword."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated = defaultdict(list)
        self._keywords = set()
        for rule_id, rule in enumerate(rules):
            keywords = rule.keywords.encode().split()
            self._gated[keywords[0]].append((rule_id, frozenset(keywords)))
            self._keywords.update(keywords)

    def __call__(self, texts: pa.BinaryArray) -> list[tuple]:
        return list(zip(*map(self.scan, texts.to_pylist())))

    def scan(self, text: bytes) -> tuple[int, list[str], float, list[tuple]]:
        """Return the word count, labels, score and detections for one text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        keywords = self._keywords.intersection(words)
        candidate_ids = [
            rule_id
            for word in keywords
            for rule_id, required in self._gated.get(word, ())
            if required <= keywords
        ]
        normalized = b" %b " % b" ".join(words) if candidate_ids else b""
        detections = self._resolve(
            [
                match
                for rule_id in candidate_ids
                for match in self._matches(rule_id, normalized)
            ]
        )
        matched_rules = [
            self._rules[rule_id]
            for rule_id, label, _, _, outcome in detections
            if label and outcome == KEPT
        ]
        score = max((rule.confidence for rule in matched_rules), default=0.0)
        return (
            len(words),
            sorted({rule.label for rule in matched_rules}),
            score,
            detections,
        )

    def _matches(
        self, rule_id: int, normalized: bytes
    ) -> Iterator[tuple[int, int, int]]:
        word_index, prev_offset = 0, 0
        for match in self._patterns[rule_id].finditer(normalized):
            word_index = word_index + normalized.count(b" ", prev_offset, match.start())
            prev_offset = match.start()
            yield rule_id, word_index, word_index + match[0].count(b" ")

    def _resolve(self, matches: list[tuple[int, int, int]]) -> list[tuple]:
        def precedence_key(match: tuple[int, int, int]) -> tuple:
            rule_id, start, end = match
            return -self._rules[rule_id].priority, start - end, rule_id, start

        detection_by_word, detections = {}, []
        for rule_id, start, end in sorted(matches, key=precedence_key):
            overlaps = {
                detection_by_word.get(word_index) for word_index in range(start, end)
            }
            outcome = (
                KEPT
                if overlaps == {None}
                else CONTAINED if len(overlaps) == 1 else OUTRANKED
            )
            if outcome == KEPT:
                detection_by_word.update(
                    dict.fromkeys(range(start, end), len(detections))
                )
            detections.append(
                (rule_id, self._rules[rule_id].label, start, end, outcome)
            )
        return sorted(detections, key=lambda detection: detection[2])
