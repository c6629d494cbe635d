"""Load tokenizer files and split text into pre-tokens, the segments whose boundaries no token can cross."""

from __future__ import annotations

import json
import os
from pathlib import Path

import regex
from tokenizers import Tokenizer

# Pipeline steps of tokenizers that lowercase and drop whitespace, as serialized in their files.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def byte_alphabet() -> str:
    """Return the byte-level BPE alphabet. Printable bytes map to themselves, the rest to code points from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    )


def read_bpe_file(path: str | Path) -> dict:
    """Parse a ``tokenizers`` file and validate that it describes deterministic BPE with plain added tokens."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if (
        spec["model"]["type"] != "BPE"
        or spec["model"].get("dropout")
        or not spec["pre_tokenizer"]
    ):
        raise ValueError(
            f"{path} is not a deterministic BPE tokenizer with a pre-tokenizer"
        )
    if any(
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError(f"{path} has added tokens that depend on their surroundings")
    if spec["normalizer"] and any(
        token["normalized"] for token in spec["added_tokens"]
    ):
        raise ValueError(
            f"{path} has added tokens that are matched after normalization"
        )
    return spec


class PreTokenizer:
    """Runs the pre-merge steps of a ``tokenizers`` file: added token matching, normalization and splitting."""

    def __init__(self, spec: dict):
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self._around_added = regex.compile(f"({self.added_pattern})")
        empty_vocab = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._steps = Tokenizer.from_str(json.dumps(spec | empty_vocab))
        steps = (spec["normalizer"] or {}).get("normalizers"), spec[
            "pre_tokenizer"
        ].get("pretokenizers")
        self.works_by_word = steps == (
            _WORD_NORMALIZERS,
            _WORD_PRETOKENIZERS,
        ) and not any(regex.search(r"\s", token) for token in self.added)

    def split(self, text: str) -> list[str | int]:
        """Split text into pre-tokens in the vocabulary's alphabet, replacing each added token with its id."""
        normalizer = self._steps.normalizer
        pre_tokenizer = self._steps.pre_tokenizer
        pretokens = []
        for i, part in enumerate(self._around_added.split(text)):
            if i % 2:
                pretokens.append(self.added[part])
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                pretokens.extend(
                    pretoken
                    for pretoken, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
        return pretokens
