"""Byte-pair encoding of arbitrarily long words in bounded memory."""

from collections.abc import Callable, Sequence

import numpy as np

from firmlake.llm.arrays import lengths_to_offsets

WINDOW_BYTES = 4096

# Fraction of each window's tokens to re-encode, since the trailing tokens lack right context and may be wrong.
_OVERLAP_FRACTION = 1 / 16


def encode_in_windows(
    word: bytes,
    encode: Callable[[bytes], Sequence[int]],
    token_lengths: np.ndarray,
    window_bytes: int = WINDOW_BYTES,
) -> np.ndarray:
    """Compute ``encode(word)`` in overlapping windows, given each token's length in bytes.

    A token sequence is a valid encoding if and only if every adjacent pair is. Two windows can therefore be merged if the
    second starts with the token that the first has at that offset. Otherwise, the first is re-encoded at twice the size.
    """
    is_char_boundary = np.append(np.frombuffer(word, np.uint8) & 0xC0 != 0x80, True)
    start, encoded_windows = 0, []
    while True:
        end = min(start + window_bytes, len(word))
        end += is_char_boundary[end : end + 4].argmax()
        tokens = np.array(encode(word[start:end]), np.int32)
        if encoded_windows and encoded_windows[-1][1][-1] != tokens[0]:
            start = encoded_windows.pop()[0]
            window_bytes = 2 * window_bytes
        elif end == len(word):
            return np.concatenate(
                [*(window_tokens[:-1] for _, window_tokens in encoded_windows), tokens]
            )
        else:
            token_offsets = start + lengths_to_offsets(
                token_lengths[tokens[: int(len(tokens) * (1 - _OVERLAP_FRACTION))]]
            )
            if split_index := np.flatnonzero(is_char_boundary[token_offsets])[-1]:
                encoded_windows.append((start, tokens[: split_index + 1]))
            start = token_offsets[split_index]
            window_bytes = window_bytes if split_index else 2 * window_bytes
