"""Text tokenization using a ``tokenizers`` library definition file."""

import os
from array import array
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lendscope.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    hash_byte_spans,
    translate_bytes,
)
from lendscope.llm.shipping import broadcast_with_code

# Token ids are stored as little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits for each Python worker's cache of encoded words.
MEMORY_BYTES = 32 * 2**20
MEMORY_SLOTS = 2**22
WORDS_PER_CALL = 500

# UTF-8 lead bytes that never start a whitespace character, ASCII or otherwise.
_NEVER_SPACE_TABLE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)
_ASCII_LETTER_TABLE = bytes(bytes([byte]).isalpha() for byte in range(256))

# A splitter is enabled only if it leaves the token ids for this text unchanged.
_PROBE_TEXT = (
    "It's 12 345.6,  a  b \n c.\n\n d\t e of the\xa0 \u2003Été \u0301x 中 文 . , 's !? "
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast an ``Encoder``. Its size matches the tokenizer file, regardless of corpus size."""
    return broadcast_with_code(
        spark, Encoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    )


class Encoder:
    """Encodes texts to token ids, tokenizing each distinct word only once.

    Most tokenizers never merge across the space before a word or into trailing punctuation, so a
    text's ids are the concatenation of its words' ids. If a tokenizer fails a probe for this
    property, the encoder falls back to whole texts. Special token strings are treated as ordinary
    text, so a document cannot inject control tokens.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        if self._tokenizer is None:
            self._load()
        token_ids, offsets = self._encode(texts, self._cutters)
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _load(self) -> None:
        # Each task has a single core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _EncodingCache(self._ask)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT, *added_tokens])
        expected_ids = self._encode(probe, [])[0]
        self._cutters = [
            splitter
            for splitter in (_find_space_splits, _find_punctuation_splits)
            if np.array_equal(self._encode(probe, [splitter])[0], expected_ids)
        ]

    def _encode(
        self, texts: pa.Array, splitters: list[Callable]
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        for positions in (offsets, *(splitter(data) for splitter in splitters)):
            is_split[positions] = True
        splits = np.flatnonzero(is_split)
        words = to_binary_array(data, splits).dictionary_encode()
        id_bytes, word_offsets = flatten_to_bytes(
            self._memory.answers_to(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(splits, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ask(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        batches = (
            texts[start : start + WORDS_PER_CALL]
            for start in range(0, len(texts), WORDS_PER_CALL)
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        token_ids, offsets = array("I"), [0]
        for encoding in chain.from_iterable(map(encode, batches)):
            token_ids.fromlist(encoding.ids)
            offsets.append(len(token_ids))
        return to_binary_array(np.array(token_ids, TOKEN_ID_DTYPE), np.array(offsets))


class _EncodingCache:
    """Caches the encodings of byte strings, up to ``MEMORY_BYTES``.

    Each string hashes to a single slot. Entries are never evicted, so a slot keeps the first string
    stored in it, which tends to be a frequent one. Strings are compared to rule out collisions.
    """

    def __init__(self, encode_fn: Callable[[pa.Array], pa.Array]) -> None:
        self._ask = encode_fn
        self._entries = np.zeros(MEMORY_SLOTS, np.int32)
        self._strings = self._answers = pa.array([b""])

    def answers_to(self, keys: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(keys)
        slots = hash_byte_spans(data, offsets[:-1], offsets[1:]) % np.uint64(
            MEMORY_SLOTS
        )
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._strings.take(entries), keys))
        new_keys = keys.take(misses)
        encodings = pa.concat_arrays([self._answers, self._ask(new_keys)])
        empty_slot_misses = misses[entries[misses] == 0]
        entries[misses] = np.arange(len(self._answers), len(encodings))
        if encodings.nbytes + self._strings.nbytes + new_keys.nbytes <= MEMORY_BYTES:
            self._strings, self._answers = (
                pa.concat_arrays([self._strings, new_keys]),
                encodings,
            )
            self._entries[slots[empty_slot_misses]] = entries[empty_slot_misses]
        return encodings.take(entries)


def _find_space_splits(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        (data[:-1] == ord(" "))
        & translate_bytes(_NEVER_SPACE_TABLE, data[1:]).view(bool)
    )


def _find_punctuation_splits(data: np.ndarray) -> np.ndarray:
    is_punctuation = (data[1:] == ord(",")) | (data[1:] == ord("."))
    return (
        np.flatnonzero(
            is_punctuation & translate_bytes(_ASCII_LETTER_TABLE, data[:-1]).view(bool)
        )
        + 1
    )
