"""Tokenizers that split text into *pre-tokens*. No token crosses a pre-token boundary, so token counts are additive."""

import json
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quoteloom.llm.arrays import as_bytes, flatten_bytes

# SentencePiece represents spaces with this character, so it also treats the character as a space in the input.
_SPACE_MARKER = "▁"

# Prepended to each pre-token before encoding, to absorb the leading space that the model adds to its input.
_DUMMY_PREFIX = b"a"

# Lookup table of the bytes that can end a UTF-8 whitespace character. U+3000 (ideographic space) is the highest one.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class SentencePieceEncoder:
    """SentencePiece BPE encoder with byte fallback. Splits text before each run of spaces and each line feed."""

    def __init__(self, model_bytes: bytes):
        self._processor = SentencePieceProcessor(model_proto=model_bytes)

    def check_cuts_are_safe(self) -> None:
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        if any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}|.\n", piece, re.DOTALL)
            for piece in pieces
        ):
            raise ValueError(
                "this model has pieces that span words, so its counts do not add up by pre-token"
            )
        # Detect normalization using input it typically changes: padding, an uppercase letter, a ligature and a tab.
        sample = "  Aﬁ\t "
        if (
            self._processor.normalize(sample)
            != f" {sample}".replace(" ", _SPACE_MARKER)
            or "<0x0A>" not in pieces
        ):
            raise ValueError("this model normalises its input or has no byte fallback")

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Prepend a space to each text, then return the flattened pre-tokens and each text's offsets into them."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " "), " "
        )
        data, offsets = flatten_bytes(prefixed)
        is_space = data == ord(" ")
        return _split_pre_tokens(
            data, offsets, (data[1:] == ord("\n")) | (is_space[1:] & ~is_space[:-1])
        )

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        prefixed = (_DUMMY_PREFIX + text for text in as_bytes(pre_tokens))
        prefix_ids, *encoded = self._processor.encode(
            [_DUMMY_PREFIX, *prefixed], num_threads=1
        )
        return np.fromiter(map(len, encoded), np.int64, len(encoded)) - len(prefix_ids)

    def encode(self, texts: pa.Array) -> list[list[int]]:
        return self._processor.encode(list(as_bytes(texts)), num_threads=1)


class ByteLevelEncoder:
    """Byte-level BPE encoder backed by ``tokenizers``. Splits text before spaces, but never within a whitespace run."""

    def __init__(self, model_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def check_cuts_are_safe(self) -> None:
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if not is_supported or config["normalizer"] or config["model"].get("dropout"):
            raise ValueError(
                "this model changes its input, drops merges or does not split words at the byte level"
            )
        if any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        ):
            raise ValueError(
                "this model has added tokens that span words, so its counts do not add up by pre-token"
            )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened pre-tokens of all texts and each text's offsets into them."""
        data, offsets = flatten_bytes(texts)
        return _split_pre_tokens(
            data, offsets, (data[1:] == ord(" ")) & ~_IS_WHITESPACE_LAST_BYTE[data[:-1]]
        )

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        return np.fromiter(map(len, self.encode(pre_tokens)), np.int64, len(pre_tokens))

    def encode(self, texts: pa.Array) -> list[list[int]]:
        # Encode texts individually, because batch encoding would start one thread per CPU core in every task.
        strings = (text.decode(errors="replace") for text in as_bytes(texts))
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        ]


Encoder = SentencePieceEncoder | ByteLevelEncoder


def encoder_factory(model_path: str | Path) -> Callable[[], Encoder]:
    """Return a picklable encoder factory for a ``.json`` or SentencePiece model. Reject models unsafe to pre-tokenize."""
    path = Path(model_path)
    factory = partial(
        ByteLevelEncoder if path.suffix == ".json" else SentencePieceEncoder,
        path.read_bytes(),
    )
    factory().check_cuts_are_safe()
    return factory


def _split_pre_tokens(
    data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pre_tokens = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return pre_tokens.dictionary_encode(), np.searchsorted(boundaries, offsets)
