"""Exact token counting with a fast path for pre-tokens that encode to a single token.

Before any text is read, each vocabulary entry is encoded on its own to check whether it produces exactly one token.
Vocabulary membership is not sufficient, because the BPE merges may segment the string differently. Verified pre-tokens
count as 1 without being encoded. Only the rest go through BPE merging, and their token counts are cached per task.
"""

from __future__ import annotations

import json
import re
from functools import partial
from itertools import chain, filterfalse
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from covercast.llm.pretokens import PreTokenizer, read_bpe_file
from covercast.llm.texts import map_texts, decode_texts

MAX_CACHED_CHARACTERS = 6_000_000
_SPACE_MARK = "▁"


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` and ``n_whole``, the number of tokens counted by the fast path.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file on the driver. Counts match
    that library's, excluding BOS and EOS tokens. Null and empty texts count as 0, and long texts are not truncated.
    Returns one row per input row, including duplicates and rows with a null id. Empty input returns no rows.
    """
    model = load_tokenizer(tokenizer_path)
    return map_texts(
        docs,
        partial(_TokenCounter, model, find_single_token_pretokens(model)),
        "n_bytes long, n_tokens long, n_whole long",
    )


def load_tokenizer(path: str | Path) -> SentencePieceModel | JsonBpeModel:
    """Load a tokenizer, inferring its format from the file extension."""
    return (
        SentencePieceModel(Path(path).read_bytes())
        if Path(path).suffix == ".model"
        else JsonBpeModel(read_bpe_file(path))
    )


def find_single_token_pretokens(model: SentencePieceModel | JsonBpeModel) -> frozenset:
    """Return the pre-tokens verified to encode to exactly one token."""
    candidates = model.vocabulary()
    verified = (
        piece
        for piece, count in zip(candidates, model.merged_lengths(candidates))
        if count == 1
    )
    return frozenset(chain(verified, model.added_ids))


class SentencePieceModel:
    """A SentencePiece model. Pre-tokens are represented without their single leading space."""

    added_ids = ()

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = self._pieces()
        if self._processor.normalize(" Ａ  ﬁ\t") != "  Ａ  ﬁ\t".replace(
            " ", _SPACE_MARK
        ):
            raise ValueError(
                "the model must put a space before a text and otherwise leave it unchanged"
            )
        if _SPACE_MARK not in pieces or any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        ):
            raise ValueError("the model's pieces must hold spaces only at their start")

    def vocabulary(self) -> list[str]:
        """Return the pieces that could match an entire pre-token."""
        return [
            piece[1:].replace(_SPACE_MARK, " ")
            for piece in self._pieces()
            if piece.startswith(_SPACE_MARK)
        ]

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens at the first space after each word, a boundary that no piece can span."""
        text = text.replace(_SPACE_MARK, " ")
        if text.startswith(" ") or "  " in text:
            return re.split("(?<=[^ ]) ", text)
        return text.split(" ") if text else []

    def merged_lengths(self, pretokens: list[str]) -> list[int]:
        """Return the token count of each pre-token. An empty pre-token represents a single space, which is one token."""
        return [
            len(ids) or 1 for ids in self._processor.encode(pretokens, num_threads=1)
        ]

    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(list(range(len(self._processor))))


class JsonBpeModel:
    """A BPE model in the ``tokenizers`` JSON format. Text that matches an added token counts as that token."""

    def __init__(self, spec: dict):
        self._tokenizer = Tokenizer.from_str(json.dumps(spec))
        pretokenizer = PreTokenizer(spec)
        self.split = pretokenizer.split
        self.added_ids = tuple(pretokenizer.added.values())

    def vocabulary(self) -> list[str]:
        """Return the vocabulary entries that could match an entire pre-token."""
        return list(self._tokenizer.get_vocab(with_added_tokens=False))

    def merged_lengths(self, pretokens: list[str]) -> list[int]:
        """Return the token count of each pre-token."""
        return [
            len(tokens) for tokens in map(self._tokenizer.model.tokenize, pretokens)
        ]


class _TokenCounter:
    def __init__(
        self,
        model: SentencePieceModel | JsonBpeModel,
        single_token_pretokens: frozenset,
    ):
        self._model = model
        self._whole = single_token_pretokens
        self._lengths, self._characters = {}, 0

    def __call__(self, texts: pa.BinaryArray) -> tuple:
        fast_path_counts, remaining_per_doc = [], []
        for pretokens in map(self._model.split, decode_texts(texts)):
            remaining_per_doc.append(
                list(filterfalse(self._whole.__contains__, pretokens))
            )
            fast_path_counts.append(len(pretokens) - len(remaining_per_doc[-1]))
        self._merge_new(remaining_per_doc)
        totals = [
            count + sum(map(self._lengths.__getitem__, remaining))
            for count, remaining in zip(fast_path_counts, remaining_per_doc)
        ]
        return pc.binary_length(texts), totals, fast_path_counts

    def _merge_new(self, remaining_per_doc: list[list[str]]) -> None:
        if self._characters > MAX_CACHED_CHARACTERS:
            self._lengths, self._characters = {}, 0
        uncached = list(
            set(
                filterfalse(
                    self._lengths.__contains__, chain.from_iterable(remaining_per_doc)
                )
            )
        )
        self._lengths.update(zip(uncached, self._model.merged_lengths(uncached)))
        self._characters += sum(map(len, uncached))
