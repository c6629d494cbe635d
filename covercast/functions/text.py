"""Free-text matching. Case-insensitive for ASCII letters only, so results are locale-independent."""

from __future__ import annotations

import re

from pyspark.sql import Column

# Space, tab, line feed, carriage return and no-break space.
PADDING_PATTERN = r"[ \t\n\r\u00a0]*+"


def contains_word(text: Column, word: str) -> Column:
    """Check whether the text contains the word, ignoring case, with no ASCII letter directly before or after it."""
    return text.rlike(rf"(?<![A-Za-z])(?i:{re.escape(word)})(?![A-Za-z])")


def is_blank_or_word(text: Column, word: str) -> Column:
    """Check whether the trimmed text is empty or equals the word, ignoring case."""
    return text.rlike(rf"^{PADDING_PATTERN}(?i:{re.escape(word)})?{PADDING_PATTERN}\z")
