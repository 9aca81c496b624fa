"""Tokenize text using a `tokenizers` file, caching token ids so each distinct word is encoded once per worker."""

import hashlib
import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 120 << 20
BYTES_PER_ENTRY = 130
PIECES_PER_SEQUENCE = 64
SEQUENCE_BATCH_SIZE = 256

# UTF-8 byte classes. No whitespace character starts with a SAFE_PAIR or SAFE_TRIPLE lead byte.
LETTER, MARK, BLANK, NEWLINE, SAFE_PAIR, SAFE_TRIPLE, OTHER = range(7)
CLASS_PATTERNS = (
    rb"[A-Za-z]",
    rb"[!-~]",
    rb"[ \t\r]",
    rb"\n",
    rb"[\xc3-\xdf]",
    rb"[\xe0\xe4-\xef]",
    rb"(?s).",
)
BYTE_CLASSES = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(CLASS_PATTERNS)
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)


class TextEncoder:
    """Encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    The tokenizer file (by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`) is read on the driver. Broadcast the
    encoder: it is only as large as the file, and each worker then reuses its word cache across tasks.
    """

    def __init__(self, path: str | None = None):
        tokenizer_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        self._definition = tokenizer_path.read_text(encoding="utf-8")
        self.version = f"{tokenizer_path.stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:12]}"
        self._by_piece = _splits_like_plain_byte_bpe(json.loads(self._definition))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Invalid UTF-8 is replaced with U+FFFD."""
        decoded = [text.decode(errors="replace") for text in texts]
        if not self._by_piece:
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            return _concat_token_ids(encodings), np.array(
                [len(encoding) for encoding in encodings]
            )

        texts = [text.encode() for text in decoded]
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        piece_offsets = self._cuts(data, text_offsets)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._encoded(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        dict_indices = pieces.indices.to_numpy()
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        token_ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges(
                lengths_to_offsets(token_counts)[dict_indices],
                token_counts[dict_indices],
            )
        ]
        return token_ids, np.diff(
            lengths_to_offsets(token_counts[dict_indices])[
                np.searchsorted(piece_offsets, text_offsets)
            ]
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where the pre-tokenizer regex always splits, regardless of context."""
        classes = np.frombuffer(
            (b"\0\0\0" + data + b"\0").translate(BYTE_CLASSES), np.uint8
        )
        prev3 = classes[:-3]
        prev2 = classes[1:-2]
        prev1 = classes[2:-1]
        current = classes[3:]
        after_non_whitespace = (
            (prev1 <= MARK) | (prev2 == SAFE_PAIR) | (prev3 == SAFE_TRIPLE)
        )
        is_boundary = after_non_whitespace & ((current == BLANK) | (current == NEWLINE))
        is_boundary |= (prev1 == LETTER) & (current == MARK)
        is_boundary |= (prev2 <= MARK) & (prev1 == NEWLINE) & (current <= MARK)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            content = token.content.encode()
            start = data.find(content)
            while start >= 0:
                is_boundary[start + 1 : start + len(content)] = False
                start = data.find(content, start + 1)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encoded(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's token ids as packed uint32 values, using the cache where possible."""
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, pieces))
        cache_misses = [
            idx for idx, cached_ids in enumerate(encoded) if cached_ids is None
        ]
        for batch in _batches(cache_misses, PIECES_PER_SEQUENCE * SEQUENCE_BATCH_SIZE):
            uncached_pieces = [pieces[idx] for idx in batch]
            sequences = _batches(
                [piece.decode() for piece in uncached_pieces], PIECES_PER_SEQUENCE
            )
            token_ids = _concat_token_ids(
                self._tokenizer.encode_batch_fast(
                    sequences, is_pretokenized=True, add_special_tokens=False
                )
            )
            # Recover piece boundaries by matching cumulative token byte lengths to the piece offsets.
            piece_offsets = lengths_to_offsets(
                [len(piece) for piece in uncached_pieces]
            )
            packed_offsets = (
                4
                * np.searchsorted(
                    lengths_to_offsets(self._token_bytes[token_ids]), piece_offsets
                )
            ).tolist()
            packed = token_ids.tobytes()
            for idx, start, end in zip(batch, packed_offsets, packed_offsets[1:]):
                self._known[pieces[idx]] = encoded[idx] = packed[start:end]
            self._known_bytes += (
                len(uncached_pieces) * BYTES_PER_ENTRY + piece_offsets[-1] + len(packed)
            )
        return encoded

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _splits_like_plain_byte_bpe(config: dict) -> bool:
    """Check whether encoding piece by piece matches encoding the full text. If not, texts must be encoded whole."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].isascii()
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _batches(items: list, size: int) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _concat_token_ids(encodings: list) -> np.ndarray:
    return np.concatenate([np.array(encoding.ids, np.uint32) for encoding in encodings])
