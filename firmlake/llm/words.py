"""Split a block of texts into dictionary-encoded words or lines."""

from dataclasses import dataclass

import numpy as np

from firmlake.llm.arrays import lengths_to_offsets
from firmlake.llm.blocks import Texts

ASCII_WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Word byte ranges (``starts``, ``ends``) in a block, with each text's ``offsets`` into the word arrays.

    ``kinds`` holds zero-based dictionary IDs. Two words share an ID if and only if their bytes are equal.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, separators: bytes = ASCII_WHITESPACE) -> "Words":
        """Split texts into maximal runs of bytes that are not in ``separators``."""
        is_content = np.ones(256, bool)
        is_content[list(separators)] = False
        word_mask = is_content[texts.data]
        starts, ends, offsets = texts.runs(word_mask)
        words = Texts.cut(
            texts.data[word_mask], lengths_to_offsets(ends - starts)
        ).column
        return cls(starts, ends, offsets, words.dictionary_encode().indices.to_numpy())
