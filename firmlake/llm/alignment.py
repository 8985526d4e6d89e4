"""Token alignment between two tokenizers over the same bytes.

Tokenizer A is a byte-level BPE and tokenizer B is a SentencePiece BPE. Both prepend a space to the text and treat
special token strings as plain text. Token boundaries shared by both tokenizers split the text into *groups*.
The last A token and last B token of a group form a *link*.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from firmlake.llm.arrays import list_array, lengths_to_offsets, struct_array
from firmlake.llm.blocks import Texts, WordCache, map_text_blocks, share
from firmlake.llm.bpe import Codec
from firmlake.llm.long_words import WINDOW_BYTES, encode_in_windows
from firmlake.llm.vocabulary import MergeRules

BLOCK_BYTES = 1024 * 1024

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE = ord(" ")


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's token ``ids`` for a block of texts, with ``offsets`` marking the group boundaries."""

    ids: np.ndarray
    offsets: np.ndarray

    def of_groups(self, start: int, stop: int) -> "Tokens":
        """Return the tokens of the groups in ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return Tokens(self.ids[offsets[0] : offsets[-1]], offsets - offsets[0])

    def linked(self) -> np.ndarray:
        """Return the last token id of each group."""
        return self.ids[self.offsets[1:] - 1]


@dataclass(frozen=True)
class Alignment:
    """Both tokenizers' tokens for a block of texts, with ``offsets`` marking each text's range of groups."""

    a: Tokens
    b: Tokens
    offsets: np.ndarray


class SentencePieceCodec:
    """Wraps a SentencePiece BPE model that prepends a space to each text, and maps its token ids to bytes."""

    def __init__(self, model: bytes):
        self._model, self._memo = model, WordCache()
        processor = SentencePieceProcessor(model_proto=model)

        def token_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return (
                b""
                if processor.is_unknown(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )

        token_bytes = list(map(token_to_bytes, range(len(processor))))
        self.spelling_by_id = pa.array(token_bytes, pa.large_binary())
        # Words can be encoded independently if no token spans a word and the spaces that follow it.
        self._by_word = not any(b" " in token.lstrip(b" ") for token in token_bytes)

    def encode(self, prefixed: Texts) -> pa.ListArray:
        """Return the token ids of each text. Non-empty texts must already include the model's leading space."""
        is_boundary = np.zeros(len(prefixed.data) + 1, bool)
        is_space = prefixed.data == _SPACE
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & self._by_word
        is_boundary[prefixed.offsets] = True
        words, word_indices, text_offsets = prefixed.distinct_parts(
            np.flatnonzero(is_boundary)
        )
        word_tokens = self._memo.results(words, self._encode_words).take(word_indices)
        return list_array(
            word_tokens.values, word_tokens.offsets.to_numpy()[text_offsets]
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _encode_parts(self, parts: list[bytes]) -> list[list[int]]:
        """Encode text fragments. No piece can contain NUL, so a NUL prefix isolates each from the model's own space."""
        prefix_tokens, *encoded = self._processor.encode(
            ["\0" + part.decode() for part in (b"", *parts)], num_threads=1
        )
        return [tokens[len(prefix_tokens) :] for tokens in encoded]

    def _encode_words(self, words: Texts) -> pa.ListArray:
        is_long = np.diff(words.offsets) > WINDOW_BYTES
        lengths = pc.binary_length(self.spelling_by_id).to_numpy()
        encoded = self._encode_parts(pc.if_else(is_long, b"", words.column).to_pylist())
        for i in np.flatnonzero(is_long):
            encoded[i] = encode_in_windows(
                words.column[i].as_py(),
                lambda part: self._encode_parts([part])[0],
                lengths,
            )
        return list_array(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            lengths_to_offsets(list(map(len, encoded))),
        )


class Aligner:
    """Aligns tokenizer A (from a ``tokenizers`` JSON file) with tokenizer B (from a SentencePiece model file)."""

    def __init__(self, merges_path: str, sp_model_path: str):
        self._codecs = Codec(
            MergeRules.read(merges_path).without_special()
        ), SentencePieceCodec(Path(sp_model_path).read_bytes())

    def align(self, texts: Texts) -> Alignment:
        """Align a block of texts. Texts that are empty or fail to round-trip through either tokenizer get no tokens."""
        is_non_empty = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][is_non_empty], _SPACE)
        prefixed = Texts.cut(data, texts.offsets + lengths_to_offsets(is_non_empty))
        encodings = [
            (codec.encode(prefixed), codec.spelling_by_id) for codec in self._codecs
        ]
        is_lossless = np.all(
            [
                _tokens_match_texts(ids, token_bytes, prefixed)
                for ids, token_bytes in encodings
            ],
            axis=0,
        )

        byte_offsets = lengths_to_offsets(np.diff(prefixed.offsets) * is_lossless)
        tokenizations = []
        boundary_counts = np.zeros(byte_offsets[-1] + 1, np.uint8)
        for ids, token_bytes in encodings:
            ids = ids.filter(is_lossless).flatten().to_numpy()
            ends = lengths_to_offsets(
                pc.binary_length(token_bytes).to_numpy().astype(np.int32)[ids]
            ).astype(np.uint32)
            boundary_counts[ends] += 1
            tokenizations.append((ids, ends))
        a, b = (
            Tokens(ids, np.flatnonzero(boundary_counts[ends] == 2))
            for ids, ends in tokenizations
        )
        return Alignment(
            a, b, np.searchsorted(np.flatnonzero(boundary_counts == 2), byte_offsets)
        )


def align_tokens(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Add a ``groups`` column with the token ids ``a`` and ``b`` of each group in ``text``, in order. Does not shuffle.

    Null and empty texts have no groups, nor do texts that a tokenizer would alter (e.g. those containing U+2581).
    Duplicate rows get identical results, and empty input gives empty output. A very long text uses about 30 bytes
    of memory per input byte.
    """
    broadcast_aligner = share(docs.sparkSession, aligner)

    def align_block(texts: Texts) -> pa.Array:
        aligned = broadcast_aligner.value.align(texts)
        a, b = (
            list_array(tokens.ids, tokens.offsets) for tokens in (aligned.a, aligned.b)
        )
        return list_array(struct_array(a=a, b=b), aligned.offsets)

    return docs.withColumn(
        "groups",
        map_text_blocks(
            align_block, "array<struct<a:array<int>, b:array<int>>>", BLOCK_BYTES
        ),
    )


def _tokens_match_texts(
    ids: pa.ListArray, token_bytes: pa.Array, texts: Texts
) -> np.ndarray:
    """Check whether each token list decodes to the exact bytes of its text."""
    tokens = Texts(token_bytes.take(ids.values))
    decoded = Texts.cut(tokens.data, tokens.offsets[ids.offsets.to_numpy()])
    return pc.equal(decoded.column, texts.column).to_numpy(zero_copy_only=False)
