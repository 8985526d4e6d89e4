"""Vocabulary loading and vectorized token lookup for public byte-level tokenizers."""

import base64
import heapq
import json
import os
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd

# Vocabularies used by the built-in queries for encoding, multilingual text and alignment, respectively.
MERGES_FILE = "byte_bpe_50k.json"
PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

NO_TOKEN = -1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_rank_file(path: str) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file in rank order. Each line holds a base64 token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return [
        base64.b64decode(token)
        for token, _ in sorted(lines, key=lambda line: int(line[1]))
    ]


class Trie:
    """A token trie that supports vectorized prefix matching from many start positions."""

    def __init__(self, tokens: Mapping[bytes, int]):
        # Node 0 is the root, and edge n leads to node n + 1.
        edges: dict[int, int] = {}
        token_by_node = {}
        for token, token_id in tokens.items():
            node = 0
            for byte in token:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            token_by_node[node] = token_id
        self.depth = max(map(len, tokens), default=0)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges) + 1, NO_TOKEN, np.int32)
        self._token_at[list(token_by_node)] = list(token_by_node.values())

    def matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield span indices and token IDs for prefix matches of length 1, 2 and so on. Spans must be non-empty."""
        spans = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        positions = starts
        while len(spans):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions]) + 1
            tokens = self._token_at[nodes]
            positions = positions + 1
            matched = np.flatnonzero(tokens != NO_TOKEN)
            yield spans[matched], tokens[matched]
            active = np.flatnonzero((nodes > 0) & (positions < ends))
            spans = spans[active]
            nodes = nodes[active]
            positions = positions[active]
            ends = ends[active]


class MergeRules:
    """A byte-level BPE vocabulary.

    Tokens are indexed in creation order: the 256 bytes, then one per merge, then the special
    tokens. ``spellings`` maps each index to the token's bytes, and ``ids`` to its external token ID.
    """

    def __init__(
        self,
        merges: Sequence[tuple[bytes, bytes]],
        ids: Mapping[bytes, int],
        special: Mapping[bytes, int],
    ):
        regular_tokens = [bytes([byte]) for byte in range(256)] + [
            left + right for left, right in merges
        ]
        token_index = {token: n for n, token in enumerate(regular_tokens)}
        self.merged = {
            (token_index[left], token_index[right]): n
            for n, (left, right) in enumerate(merges, 256)
        }
        if len(token_index) < len(regular_tokens) or any(
            max(pair) > n for pair, n in self.merged.items()
        ):
            raise ValueError("Every merge must make a new token out of earlier ones.")
        self._halves = [*zip(range(256), range(256)), *self.merged]
        self.special = {
            token: n for n, token in enumerate(special, len(regular_tokens))
        }
        self.spellings = [*regular_tokens, *special]
        self.ids = np.array(
            [*(ids[token] for token in regular_tokens), *special.values()], np.int32
        )

    @classmethod
    def read(cls, path: str) -> "MergeRules":
        """Read a ``tokenizers`` JSON file. Unsupported settings that affect tokenization raise ``ValueError``."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        # The file stores printable Latin-1 bytes as is and maps the rest to code points starting at U+0100.
        escaped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, 0x100))

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        return cls(
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {
                to_bytes(token): id_
                for token, id_ in config["model"]["vocab"].items()
                if token not in special
            },
            {content.encode(): id_ for content, id_ in special.items()},
        )

    def without_special(self) -> "MergeRules":
        """Return a copy of the vocabulary that treats special tokens as regular text."""
        merges = [
            (self.spellings[left], self.spellings[right]) for left, right in self.merged
        ]
        return MergeRules(
            merges,
            dict(zip(self.spellings[: 256 + len(merges)], self.ids.tolist())),
            {},
        )

    def stay_apart(self, left: int, right: int, rank_limit: int | None = None) -> bool:
        """Return whether no merge (ranked below ``rank_limit``, if given) crosses the boundary between two tokens.

        Undoes both tokens' merges in reverse order to check whether a cross-boundary merge would have applied first.
        """
        rank_limit = len(self._halves) if rank_limit is None else rank_limit
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def reachable(self) -> list[int]:
        """Return the tokens whose bytes encode back to the same token. Only these can appear in an encoding."""
        reachable_tokens = dict.fromkeys(range(256))
        for (left, right), token in self.merged.items():
            if (
                left in reachable_tokens
                and right in reachable_tokens
                and self.stay_apart(left, right, token)
            ):
                reachable_tokens[token] = None
        return list(reachable_tokens)

    def merge(self, word: bytes) -> list[int]:
        """Encode one word with standard BPE: apply the lowest-ranked merge, leftmost first, until none applies."""
        tokens, merges = [*word, NO_TOKEN], self.merged
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            token, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if merges.get((tokens[pos], tokens[right_pos])) != token:
                continue
            tokens[pos], tokens[right_pos] = token, NO_TOKEN
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if merged_token := merges.get((tokens[left], tokens[right])):
                    heapq.heappush(heap, (merged_token, left))
        return [token for token in tokens if token != NO_TOKEN]


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
