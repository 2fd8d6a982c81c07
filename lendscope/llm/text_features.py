"""Text feature extraction for the quality classifier."""

import string

import numpy as np
import pyarrow.compute as pc

from lendscope.llm.arrays import (
    LETTER_TABLE,
    TextArray,
    WordSpans,
    flatten_to_bytes,
    is_in,
    translate_bytes,
    sorted_distinct,
    sums,
)

# Character classes whose ratios are used as features. All other bytes are lowercase or non-ASCII text.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "#$%&*<>|^~\\{}[]",
)

_BYTE_CLASS_TABLE = bytes(
    next(
        (i for i, chars in enumerate(CHARACTER_CLASSES) if chr(byte) in chars),
        len(CHARACTER_CLASSES),
    )
    for byte in range(256)
)


class TextFeatures:
    """Style and cue-word features for a batch of texts. A word is a contiguous run of letters."""

    COUNT = len(CHARACTER_CLASSES) + 7

    def __init__(self, texts: TextArray) -> None:
        self._words = words = WordSpans(pc.ascii_lower(texts), LETTER_TABLE)
        self._hashes = hashes = words.hashes().view(np.int64)
        self.vocabularies = [
            sorted_distinct(doc_hashes)
            for doc_hashes in np.split(hashes, words.first[1:-1])
        ]

        word_counts = np.maximum(words.counts, 1)
        repeats_previous = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
        repeats_previous[words.first[:-1][words.counts > 0]] = False
        self._style = [
            *np.sqrt(_compute_character_class_ratios(texts)),
            np.log(word_counts),
            1 / np.sqrt(word_counts),
            np.log1p(sums(words.ends - words.starts, words.first) / word_counts),
            np.array([len(vocabulary) for vocabulary in self.vocabularies])
            / word_counts,
            sums(repeats_previous, words.first) / word_counts,
        ]

    def matrix(self, cue_hashes: np.ndarray) -> np.ndarray:
        """Return one row per text: its style features, then its cue-word count and density."""
        cue_counts = sums(is_in(self._hashes, cue_hashes), self._words.first)
        density = np.sqrt(cue_counts / np.maximum(self._words.counts, 1))
        return np.column_stack([*self._style, np.log1p(cue_counts), density])


def _compute_character_class_ratios(texts: TextArray) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    class_ids = translate_bytes(_BYTE_CLASS_TABLE, data)
    num_classes = len(CHARACTER_CLASSES)
    counts = [
        np.bincount(ids, None, num_classes)[:num_classes]
        for ids in np.split(class_ids, offsets[1:-1])
    ]
    return np.transpose(counts) / np.maximum(np.diff(offsets), 1)
