"""Byte-level BPE encoding and decoding with forced boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so it is safe to split between them.
Pre-tokens are split at all such boundaries. The resulting fragments are shorter and repeat more often than words;
they are deduplicated and encoded independently, and their tokens are concatenated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from covercast.llm.merges import MergeTable
from covercast.llm.pretokens import (
    WORD_PATTERN,
    PreTokenizer,
    byte_alphabet,
    read_bpe_file,
)
from covercast.llm.ragged import (
    to_list_array,
    concat_lists,
    list_sizes,
    sizes_to_offsets,
)
from covercast.llm.texts import Kernel, map_texts, decode_texts

TOKEN_IDS = "token_ids"
DECODED = "decoded"

# Symbol id ranges, in order: regular bytes, bytes that end a pre-token, and added tokens.
_FINAL, _ADDED = 256, 512
# Code points below U+0250 never compose, and all Unicode versions agree on letters, digits and lowercasing there.
_NON_LATIN_PATTERN = r"[^\x00-\x{024F}]"


def encode(
    docs_df: DataFrame, tokenizer_path: str | Path, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids``, matching the ``tokenizers`` library with no special tokens added.

    ``with_decoded`` also adds the output column of ``decode`` in the same pass. ``tokenizer_path`` is a file on the
    submitting machine. Null and empty texts produce no tokens, and long texts are not truncated. Each input row
    produces one output row, including duplicates and rows with a null id. Empty input produces empty output.
    """
    vocabulary = Vocabulary(read_bpe_file(tokenizer_path))

    def make_kernel() -> Kernel:
        encoder = BpeEncoder(vocabulary)

        def kernel(texts: pa.BinaryArray) -> list[pa.Array]:
            ids = encoder.encode(decode_texts(texts))
            return [ids, vocabulary.decode(ids)] if with_decoded else [ids]

        return kernel

    return map_texts(
        docs_df,
        make_kernel,
        f"{TOKEN_IDS} array<int>" + (f", {DECODED} string" if with_decoded else ""),
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add or replace the ``decoded`` column by decoding ``token_ids``, keeping special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped.
    """
    vocabulary = Vocabulary(read_bpe_file(tokenizer_path))

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.decode, batches)

    return encoded_df.withColumn(DECODED, decode_udf(TOKEN_IDS))


class Vocabulary:
    """Lookup arrays built from a tokenizer file: token ids by symbol, merge rules and joinable byte pairs."""

    def __init__(self, spec: dict):
        model, alphabet = spec["model"], byte_alphabet()
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        base_tokens = [*alphabet, *(char + suffix for char in alphabet)]
        pretokenizer_specs = spec["pre_tokenizer"].get(
            "pretokenizers", [spec["pre_tokenizer"]]
        )
        if pretokenizer_specs[-1]["type"] != "ByteLevel" or not vocab.keys() >= set(
            base_tokens
        ):
            raise ValueError(
                "the tokenizer must be byte-level and have a token for every byte"
            )
        if model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("subword prefixes and ignore_merges are not supported")
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("the decoder must be byte-level or absent")

        self.pretokenizer = PreTokenizer(spec)
        self._byte_of = {ord(char): byte for byte, char in enumerate(alphabet)}
        self.symbol_tokens = np.array(
            [
                *(vocab[token] for token in base_tokens),
                *self.pretokenizer.added.values(),
            ]
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        self.joinable = self._joinable_bytes(vocab)

        id_to_token = {
            token_id: token
            for token, token_id in (vocab | self.pretokenizer.added).items()
        }
        self._separator = b"" if spec["decoder"] else b" "
        to_bytes = self.token_bytes if spec["decoder"] else str.encode
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 2)
            ]
        )

    def token_bytes(self, token: str) -> bytes:
        """Convert a token in the byte alphabet to raw bytes. Any other string is encoded as UTF-8."""
        if all(ord(char) in self._byte_of for char in token):
            return token.translate(self._byte_of).encode("latin-1")
        return token.encode()

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids. If the tokenizer has no decoder, join the raw token strings with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(list_sizes(ids))
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        texts = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), self._separator
        )
        return (
            texts.cast(pa.string())
            if self._separator
            else pa.array(decode_texts(texts), pa.string())
        )

    def _joinable_bytes(self, vocab: dict[str, int]) -> np.ndarray:
        joinable = np.zeros((256, 256), bool)
        for left, right in {
            pair
            for token in map(self.token_bytes, vocab)
            for pair in zip(token, token[1:])
        }:
            joinable[left, right] = True
        return joinable


class BpeEncoder:
    """Byte-level BPE encoder that processes texts in batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pretokenizer = vocabulary.pretokenizer
        self._merges = MergeTable(vocabulary.merges)
        self._added_symbols = {
            token_id: _ADDED + i
            for i, token_id in enumerate(self._pretokenizer.added.values())
        }
        self._latin_pretokens = regex.compile(f"{WORD_PATTERN}|\n")

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self._pretokenizer.works_by_word:
            return self._encode_any(texts)
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_array = words.flatten().dictionary_encode()
        needs_fallback = pc.match_substring_regex(
            dict_array.dictionary, _NON_LATIN_PATTERN
        )
        for token in self._pretokenizer.added:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(dict_array.dictionary, token)
            )
        latin_ids = self._encode_latin(
            dict_array.dictionary.filter(pc.invert(needs_fallback)).to_pylist()
        )
        ids = pa.concat_arrays(
            [
                latin_ids,
                self._encode_any(
                    dict_array.dictionary.filter(needs_fallback).to_pylist()
                ),
            ]
        )
        positions = pc.subtract(pc.rank(needs_fallback, tiebreaker="first"), 1)
        return concat_lists(
            ids.take(positions.take(dict_array.indices)),
            sizes_to_offsets(list_sizes(words)),
        )

    def _encode_latin(self, words: list[str]) -> pa.ListArray:
        """Encode Latin-script words on a fast path that pre-tokenizes with just lowercasing and one regex pass."""
        matches = pa.array(
            self._latin_pretokens.findall("\n".join([*words, ""]).lower()), pa.string()
        )
        is_pretoken = pc.not_equal(matches, "\n").to_numpy(zero_copy_only=False)
        word_ends = np.flatnonzero(~is_pretoken) - np.arange(len(words))
        ids = self._encode_pretokens(matches.filter(is_pretoken).cast(pa.binary()), {})
        return concat_lists(ids, np.concatenate([[0], word_ends]))

    def _encode_any(self, texts: list[str]) -> pa.ListArray:
        pieces_by_text = [self._pretokenizer.split(text) for text in texts]
        pieces = list(chain.from_iterable(pieces_by_text))
        added_symbols = {
            i: self._added_symbols[piece]
            for i, piece in enumerate(pieces)
            if isinstance(piece, int)
        }
        piece_bytes = {
            piece: self._vocabulary.token_bytes(piece)
            for piece in set(pieces)
            if isinstance(piece, str)
        }
        ids = self._encode_pretokens(
            pa.array([piece_bytes.get(piece, b"\0") for piece in pieces], pa.binary()),
            added_symbols,
        )
        return concat_lists(
            ids, sizes_to_offsets([len(pieces) for pieces in pieces_by_text])
        )

    def _encode_pretokens(
        self, pretokens: pa.BinaryArray, added_symbols: dict[int, int]
    ) -> pa.ListArray:
        """Encode each pre-token. ``added_symbols`` maps indices of one-byte added-token placeholders to symbols."""
        data, offsets = _bytes_and_offsets(pretokens)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        symbols = data.astype(np.uint16)
        symbols[offsets[1:] - 1] += _FINAL
        symbols[offsets[list(added_symbols)]] = list(added_symbols.values())
        buffers = [
            None,
            pa.py_buffer(boundaries * symbols.itemsize),
            pa.py_buffer(symbols),
        ]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        distinct_bytes, distinct_offsets = _bytes_and_offsets(fragments.dictionary)
        base_ids = self._vocabulary.symbol_tokens[distinct_bytes.view(symbols.dtype)]
        merged_ids = self._merges.encode(
            base_ids, np.diff(distinct_offsets) // symbols.itemsize
        )
        return concat_lists(
            merged_ids.take(fragments.indices), np.cumsum(is_boundary)[offsets] - 1
        )


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must not be a slice of another array."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
