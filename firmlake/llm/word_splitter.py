r"""Pre-tokenization: split texts into the words within which byte-level BPE merges apply.

The tokenizer defines words with this regular expression::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

This module implements it as a nine-state transducer that reads character classes and emits word
boundaries. Where the regex uses lookahead, the transducer emits the boundary one character later.
"""

import re
import sys
from collections.abc import Iterable
from enum import IntEnum

import numpy as np
from tokenizers import Regex, normalizers

from firmlake.llm.arrays import spread
from firmlake.llm.blocks import SMALL_BLOCK_BYTES, Texts
from firmlake.llm.transducers import Transducer

Kind = IntEnum("Kind", "SIGN QUOTE DIGIT SPACE BLANK LETTER STMD RV E L", start=0)
State = IntEnum(
    "State", "START LETTERS DIGITS SIGNS SPACE BLANK QUOTE QUOTE_RV QUOTE_L", start=0
)

_NO_CUT, _CUT_HERE, _CUT_BEFORE_LAST = 0, 1, 2

# Whitespace after a visible character starts a word in the same state as at the start of a text.
_RESTART_PATTERN = re.compile(rb"(?<=[!-~])[ \n]")

# Later entries override earlier ones; unmatched characters default to Kind.SIGN.
_KINDS = {
    r"\p{L}": Kind.LETTER,
    r"\p{N}": Kind.DIGIT,
    r"\s": Kind.BLANK,
    " ": Kind.SPACE,
    "'": Kind.QUOTE,
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
}
# State for a run of each character class; unlisted classes default to State.LETTERS.
_RUN_STATES = {
    Kind.SIGN: State.SIGNS,
    Kind.QUOTE: State.SIGNS,
    Kind.DIGIT: State.DIGITS,
    Kind.SPACE: State.SPACE,
    Kind.BLANK: State.BLANK,
}
_CONTRACTIONS = {
    (State.QUOTE, Kind.STMD): State.START,
    (State.QUOTE, Kind.RV): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.START,
    (State.QUOTE_L, Kind.L): State.START,
}


class WordSplitter:
    """Splits texts into words, treating each special token as a separate word."""

    def __init__(self, special_tokens: Iterable[bytes] = ()):
        # Each character class has two input symbols: one within a text and one at the start of a text.
        table = [
            [step(state, kind) for state in State]
            for step in (_transition, _initial_transition)
            for kind in Kind
        ]
        next_states, outputs = np.moveaxis(np.array(table, np.uint8), -1, 0)
        self._machine = Transducer(next_states, outputs)
        self._kinds = _character_kinds()
        self._first = len(Kind)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            b"|".join(map(re.escape, longest_first)) or rb"\A(?!)"
        )
        self._can_restart = not any(map(_RESTART_PATTERN.search, longest_first))

    def cuts(self, texts: Texts, piece_bytes: int = SMALL_BLOCK_BYTES) -> np.ndarray:
        """Return sorted byte offsets of word boundaries. ``piece_bytes`` limits memory without changing the result."""
        boundary_masks = [
            self._word_starts(block)
            for block in self._pieces(texts, piece_bytes).blocks()
        ]
        return np.flatnonzero(np.concatenate([*boundary_masks, [True]]))

    def _pieces(self, texts: Texts, piece_bytes: int) -> Texts:
        """Split texts longer than ``piece_bytes`` at positions where the transducer can safely restart."""
        restarts = []
        for row in np.flatnonzero(
            (np.diff(texts.offsets) > piece_bytes) & self._can_restart
        ):
            pos, end = texts.offsets[row : row + 2].tolist()
            while match := _RESTART_PATTERN.search(texts.data, pos + piece_bytes, end):
                restarts.append(pos := match.start())
        return (
            Texts.cut(texts.data, np.union1d(texts.offsets, restarts))
            if restarts
            else texts
        )

    def _word_starts(self, texts: Texts) -> np.ndarray:
        # Append a sentinel character as a separate text to flush any pending boundary.
        raw = texts.data.tobytes() + b" "
        special_spans = self._special_spans(raw, texts.offsets)
        char_offsets = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
        symbols = self._kinds.take(
            np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        )
        symbols[
            np.searchsorted(char_offsets, np.union1d(texts.offsets, special_spans))
        ] += self._first
        outputs = self._machine.run(symbols)

        is_start = np.zeros(len(raw), bool)
        is_start[char_offsets[:-1]] = (
            outputs[:-1] & _CUT_HERE | outputs[1:] & _CUT_BEFORE_LAST
        )
        is_start[
            spread(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return is_start[:-1]

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        spans = [
            match.span()
            for start, end in bounds
            for match in self._special.finditer(raw, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    """Return the next state and the boundary flags to emit."""
    run_state = _RUN_STATES.get(kind, State.LETTERS)
    whitespace_states = (State.SPACE, State.BLANK)
    if (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], _NO_CUT
    if state == State.QUOTE:
        return _transition(State.SIGNS, kind)
    if state in (State.QUOTE_RV, State.QUOTE_L):
        # The contraction did not match, so the letter after the quote started a new word.
        next_state, flags = _transition(State.LETTERS, kind)
        return next_state, flags | _CUT_BEFORE_LAST
    if state == run_state or (
        state in whitespace_states and run_state in whitespace_states
    ):
        return run_state, _NO_CUT
    if state == State.SPACE:
        return run_state, _CUT_BEFORE_LAST
    next_state = State.QUOTE if kind == Kind.QUOTE else run_state
    return next_state, _CUT_HERE | (
        _CUT_BEFORE_LAST if state == State.BLANK else _NO_CUT
    )


def _initial_transition(state: State, kind: Kind) -> tuple[State, int]:
    """Return the transition for a text's first character, which also terminates the previous text."""
    next_state, flags = _transition(State.START, kind)
    return next_state, flags | (
        _CUT_BEFORE_LAST if state in (State.QUOTE_RV, State.QUOTE_L) else _NO_CUT
    )


def _character_kinds() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Character categories vary between Unicode versions, so this uses the regex engine of the
    ``tokenizers`` library, whose word boundaries must be reproduced.
    """
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    kinds = np.full(sys.maxunicode + 1, Kind.SIGN, np.uint8)
    for char_class, kind in _KINDS.items():
        matched_chars = normalizers.Replace(
            Regex(f"[^{char_class}]+"), ""
        ).normalize_str(characters)
        kinds[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = kind
    return kinds
