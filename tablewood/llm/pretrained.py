"""Text encoding using the Hugging Face ``tokenizers`` library, with per-word caching."""

import json
import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers

from tablewood.llm.batches import flatten_to_bytes
from tablewood.llm.piece_cache import PieceCache

_WORD_DELIMITERS = " \n.,"
# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


class PretrainedTokenizer:
    """Produces the same token IDs as ``tokenizers`` on full texts, without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and each
    distinct piece is encoded once. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _preserves_word_boundaries(json.loads(tokenizer_json))
        self._model = self._tokenizer.model
        self._byte_spelling = normalizers.ByteLevel()
        self._cache = PieceCache(self._ask_library)
        self._is_cut = _build_byte_boundary_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token IDs. Nulls yield empty lists; invalid UTF-8 becomes U+FFFD."""
        if not self._can_cut:
            return self._ask_library(texts.cast(pa.binary()).fill_null(b""))
        data, offsets = flatten_to_bytes(texts)
        is_piece_start = np.zeros(len(data) + 1, bool)
        is_piece_start[1:-1] = self._is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_piece_start[offsets] = True
        return self._cache.encode_texts(
            data, offsets, np.flatnonzero(is_piece_start[:-1])
        )

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array([self._ids_of(text) for text in decoded], pa.list_(pa.int32()))

    def _ids_of(self, text: str) -> list[int]:
        # Fast path: single words skip pre-tokenization and offset tracking, which dominate runtime.
        if self._can_cut and _PLAIN_WORD_PATTERN.fullmatch(text):
            tokens = self._model.tokenize(self._byte_spelling.normalize_str(text))
            return [token.id for token in tokens]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}

    def affects_word_boundaries(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        content = token["content"]
        return (
            is_context_sensitive
            or content.isalpha()
            or any(delimiter in content for delimiter in _WORD_DELIMITERS)
        )

    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            affects_word_boundaries(token) for token in config.get("added_tokens", [])
        )
    )


def _build_byte_boundary_table() -> np.ndarray:
    """Build a lookup table of byte pairs that the byte-level pre-tokenizer always splits."""
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(b" \n")] = True
    is_boundary[[character.encode()[-1] for character in whitespace]] = False
    is_boundary[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
    return is_boundary
