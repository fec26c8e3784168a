"""Load tokenizer files and pre-tokenize texts at boundaries that do not change their tokens.

A pre-token is usually a space followed by a word. Pre-tokens repeat often within a batch, but each distinct
one only needs to be encoded once. If splitting cannot be proven safe for a tokenizer, texts are encoded whole.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from quadrille.llm.arrays import lengths_to_offsets, concat_utf8_bytes
from quadrille.runtime import register_module_by_value

ENCODE_BATCH_SIZE = 1 << 14
SPACE_MARKER = "▁"
# True for bytes that cannot be the last byte of a whitespace character or of the space marker.
WORD_END_MASK = np.ones(256, bool)
WORD_END_MASK[
    [
        char.encode()[-1]
        for char in (*filter(str.isspace, map(chr, range(0x3001))), SPACE_MARKER)
    ]
] = False
# The regex that byte-level tokenizers use to split text before applying merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Latin, Greek and Cyrillic, whose character classes are the same in all current regex engines.
PLAIN_TEXT_PATTERN = r"^[\x{0}-\x{52F}]*$"
PLAIN_BYTES = 256


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens of a batch. Text i is ``indices[bounds[i]:bounds[i + 1]]`` into ``distinct``."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


class Vocabulary(ABC):
    """A tokenizer that is serialized to executors as its file content and loaded lazily."""

    prefix = b""
    can_cut = False

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Split texts before every space that follows a word, if safe. Null and empty texts have no pre-tokens."""
        has_text = pc.binary_length(texts).fill_null(0).to_numpy() > 0
        data, bounds = concat_utf8_bytes(texts.filter(has_text), self.prefix)
        text_bounds = bounds[lengths_to_offsets(has_text)]
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.can_cut:
            before_space = np.flatnonzero(data[1:] == ord(" "))
            is_boundary[1:][before_space] = WORD_END_MASK[data[before_space]]
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        encoded = pieces.dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, text_bounds),
        )

    def encode(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each pre-token."""
        ids, lengths = [np.zeros(0, np.uint32)], []
        for start in range(0, len(pre_tokens), ENCODE_BATCH_SIZE):
            encoded = self._encode(pre_tokens[start : start + ENCODE_BATCH_SIZE])
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return np.concatenate(ids), np.array(lengths, np.int64)

    @abstractmethod
    def spellings(self) -> list[str]:
        """Return the vocabulary entries as pre-token strings."""

    @abstractmethod
    def _encode(self, pre_tokens: pa.Array) -> list[list[int]]:
        """Return the token ids of each pre-token."""


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model. Every pre-token starts with a space, which corresponds to the model's dummy prefix."""

    prefix = b" "

    def __init__(self, content: bytes) -> None:
        self.content = content
        sample_text = (
            "  "
            + "".join(map(chr, chain(range(1, 0xD800), range(0xE000, 0x20000))))
            + "  "
        )
        preserves_text = self._model.normalize(
            sample_text
        ) == f" {sample_text}".replace(" ", SPACE_MARKER)
        pieces = self._pieces()
        self.can_cut = (
            preserves_text
            and " " in pieces
            and not any(" " in piece.lstrip(" ") for piece in pieces)
        )

    def spellings(self) -> list[str]:
        return [piece for piece in self._pieces() if piece.startswith(" ")]

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def _pieces(self) -> list[str]:
        return [
            self._model.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            for token_id in range(len(self._model))
        ]

    def _encode(self, pre_tokens: pa.Array) -> list[list[int]]:
        texts = (
            pc.utf8_slice_codeunits(pre_tokens, 1)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        space_ids = [self._model.piece_to_id(SPACE_MARKER)]
        return [
            ids if text else space_ids
            for text, ids in zip(texts, self._model.encode(texts, num_threads=1))
        ]


class JsonVocabulary(Vocabulary):
    """A Hugging Face ``tokenizers`` file. Special tokens in a text are recognized, as is that library's default.

    If the model is a byte-level BPE whose ids follow merge order and whose tokens all encode to themselves,
    merging by rank gives the same ids. Plain pre-tokens are then encoded with ``tiktoken``, which is much faster.
    """

    def __init__(self, content: bytes) -> None:
        self.content = content
        config = json.loads(self._model.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.added = [token["content"] for token in config["added_tokens"]]
        self.can_cut = (
            config["normalizer"] is None
            and [
                pre_tokenizer.get(name)
                for name in ("type", "use_regex", "add_prefix_space")
            ]
            == ["ByteLevel", True, False]
            and not any(
                " " in token["content"] or token["rstrip"]
                for token in config["added_tokens"]
            )
        )
        self.ranks = self._merge_ranks(config["model"]) if self.can_cut else None

    def spellings(self) -> list[str]:
        return [
            self._model.decode([token_id], False)
            for token_id in range(self._model.get_vocab_size())
        ]

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def _merge_ranks(self, model: dict) -> dict[bytes, int] | None:
        if model["type"] != "BPE" or model["dropout"] or model["ignore_merges"]:
            return None
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = {
            0x100 + index: byte
            for index, byte in enumerate(sorted(set(range(256)) - set(printable)))
        }
        token_to_id = model["vocab"]
        merged_tokens = ["".join(pair) for pair in model["merges"]]
        tokens = [*map(chr, [*printable, *byte_decoder]), *merged_tokens]
        if any(
            [piece.id for piece in self._model.model.tokenize(token)]
            != [token_to_id.get(token)]
            for token in tokens
        ):
            return None
        if any(
            token_to_id[earlier] >= token_to_id[later]
            for earlier, later in zip(merged_tokens, merged_tokens[1:])
        ):
            return None
        return {
            token.translate(byte_decoder).encode("latin-1"): token_to_id[token]
            for token in tokens
        }

    def _encode(self, pre_tokens: pa.Array) -> list[list[int]]:
        texts = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        if self.ranks is None:
            return [
                self._model.encode(text, add_special_tokens=False).ids for text in texts
            ]
        short_mask = pc.less_equal(pc.binary_length(pre_tokens), PLAIN_BYTES)
        plain_mask = pc.and_(
            short_mask, pc.match_substring_regex(pre_tokens, PLAIN_TEXT_PATTERN)
        )
        for token in self.added:
            plain_mask = pc.and_not(plain_mask, pc.match_substring(pre_tokens, token))
        tiktoken_encode = self._by_rank.encode_ordinary
        return [
            (
                tiktoken_encode(text)
                if is_plain
                else self._model.encode(text, add_special_tokens=False).ids
            )
            for text, is_plain in zip(
                texts, plain_mask.to_numpy(zero_copy_only=False).tolist()
            )
        ]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` file (``.json``) or a SentencePiece model (``.model``). Only the driver needs the file."""
    class_by_suffix = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}
    if Path(path).suffix not in class_by_suffix:
        raise ValueError(f"Expected a .json or .model tokenizer file, not {path}.")
    return class_by_suffix[Path(path).suffix](Path(path).read_bytes())


register_module_by_value(__name__)
