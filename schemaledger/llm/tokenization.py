"""Encode batches of text as token ids using a `tokenizers` file.

Most words in a corpus are repeats, so texts are split into pieces at boundaries where the tokenizer
would split them anyway, and only pieces missing from the worker's cache are tokenized.
"""

import json
import os
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from schemaledger.llm import batches
from schemaledger.llm.batches import RaggedArray

_SLICE_BYTES = 2**20
_CACHE_BYTES = 40 * 2**20
_PIECES_PER_CALL = 256

_BOUNDARY_PUNCTUATION = ".,;:!?"
# Pre-tokenizer regex used by tokenizers that mark word endings and discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_IS_ALPHANUMERIC = batches.build_byte_class_table(_ALPHANUMERIC)
_IS_BOUNDARY_PUNCTUATION = batches.build_byte_class_table(
    _BOUNDARY_PUNCTUATION.encode()
)
_IS_VISIBLE = batches.build_byte_class_table(
    _ALPHANUMERIC + string.punctuation.encode()
)
# Exclude the UTF-8 lead bytes C2, E1, E2 and E3, which can start non-ASCII whitespace.
_IS_WORD_START = batches.build_byte_class_table(
    bytes([*_ALPHANUMERIC, *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes each text without adding special tokens, then appends `end_id`.

    Intended to be broadcast: it is about the size of the tokenizer file, and tasks on the same
    Python worker then share its piece cache. The cache is cleared when it exceeds a fixed size.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._is_wordwise = _is_wordwise(definition)
        added_ids = (token["id"] for token in definition["added_tokens"])
        self.largest_id = max(len(definition["model"]["vocab"]) - 1, end_id, *added_ids)
        self.end_id = end_id
        self._forget()

    def encode_batches(
        self, rows: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        """Yield size-limited batches with the token ids of their `text`, treating null as empty."""
        for batch in batches.split_batches_by_bytes(rows, _SLICE_BYTES):
            yield batch, self.encode(batch["text"])

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        data, text_offsets = batches.concat_texts(texts, terminator="")
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._is_wordwise:
            is_boundary[1:-1] = _is_token_boundary(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = batches.split_at_offsets(data, piece_offsets).dictionary_encode()
        token_ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        values = np.insert(token_ids.values.to_numpy(), offsets[1:], self.end_id)
        return RaggedArray(
            values.astype("<u4", copy=False), offsets + np.arange(len(offsets))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = unique_pieces.take(misses)
        self._ids = pa.concat_arrays(
            [self._ids, *self._tokenize(new_pieces.to_pylist())]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return self._ids.take(cache_indices)

    def _tokenize(self, pieces: list[str]) -> Iterator[pa.Array]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            chunk = pieces[start : start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                np.array(encoding.word_ids, int), np.arange(len(chunk) + 1)
            )
            yield pa.LargeListArray.from_arrays(
                offsets, np.array(encoding.ids, np.uint32)
            )


def _is_token_boundary(data: bytes) -> np.ndarray:
    """Return a mask of the safe split points between adjacent bytes.

    A split is safe before a space adjacent to a word, or before boundary punctuation after a word.
    """

    def classify(table: bytes) -> np.ndarray:
        return batches.classify_bytes(data, table).view(bool)

    is_space = np.frombuffer(data, np.uint8)[1:] == ord(" ")
    adjacent_to_word = classify(_IS_VISIBLE)[:-1].copy()
    adjacent_to_word[:-1] |= classify(_IS_WORD_START)[2:]
    return (is_space & adjacent_to_word) | (
        classify(_IS_ALPHANUMERIC)[:-1] & classify(_IS_BOUNDARY_PUNCTUATION)[1:]
    )


def _is_wordwise(definition: dict) -> bool:
    """Return whether splitting at `_is_token_boundary` is known to preserve the tokenizer's ids."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    is_byte_level = first_step.get("use_regex") and not first_step.get(
        "add_prefix_space"
    )
    splits_words = (
        first_step.get("pattern") == {"Regex": _WORD_PATTERN} and first_step["invert"]
    )
    return (
        bool(is_byte_level or (splits_words and first_step["behavior"] == "Removed"))
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(_BOUNDARY_PUNCTUATION + " ")
            for token in definition["added_tokens"]
        )
    )
