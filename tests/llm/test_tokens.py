import json
import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmlake.llm import queries
from firmlake.llm.blocks import Texts, WordCache
from firmlake.llm.bpe import Codec, decode_tokens, encode_texts
from firmlake.llm.long_words import encode_in_windows
from firmlake.llm.token_counts import CountingTransducer, count_tokens
from firmlake.llm.transducers import Transducer, running_counts
from firmlake.llm.vocabulary import MergeRules
from firmlake.llm.word_splitter import WordSplitter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    documents,
    preserves_colliding_columns,
    random_text,
    sha256,
    with_colliding_columns,
)
from tests.support import make_df, collect_tuples

# Text fragments that exercise every word splitter rule: contractions, whitespace types, scripts and special tokens.
PIECES = [
    *"''strevlldmS  \n\ta1!=é漢😀\x85\x1c\xa0́²",
    "<|endoftext|>",
    "<|",
    "\U0001e5d0",
]


def make_edge_case_texts():
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(5000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "=" * 3001,
        " " * 999 + "x",
        "ab" * 4000,
        random_text(2, 2000) * 60,
    ]


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_corpus_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, tokenizer
):
    ids = {
        doc_id: get_token_ids(tokenizer, text) for doc_id, text in sample_texts.items()
    }
    digests = [
        (
            n,
            len(ids[n]),
            sha256(struct.pack(f"<{len(ids[n])}I", *ids[n])),
            sha256(sample_texts[n]),
        )
        for n in ids
    ]
    counts = [
        (n, len(sample_texts[n].encode()), len(ids[n]), len(ids[n]) > 1024) for n in ids
    ]
    assert collect_tuples(queries.bpe_round_trip(spark, sample_dir)) == sorted(
        digests, key=repr
    )
    assert collect_tuples(queries.token_counts(spark, sample_dir)) == sorted(
        counts, key=repr
    )


def test_edge_case_encoding_matches_reference_and_round_trips(spark, rules, tokenizer):
    texts = make_edge_case_texts()
    round_trip_df = decode_tokens(
        encode_texts(
            with_colliding_columns(documents(spark, texts)).coalesce(2), rules
        ),
        rules,
    )
    rows = sorted(collect_tuples(round_trip_df, "doc_id", "token_ids", "decoded"))
    assert rows == [
        (n, get_token_ids(tokenizer, text), text or "") for n, text in enumerate(texts)
    ]


def test_edge_case_token_counts_match_reference_with_small_transition_cache(
    spark, rules, tokenizer
):
    texts = make_edge_case_texts()
    counts_df = count_tokens(
        documents(spark, texts).coalesce(2), rules, compiled_transitions=500
    )
    assert column_by_doc_id(counts_df, "n_tokens") == {
        n: len(get_token_ids(tokenizer, text)) for n, text in enumerate(texts)
    }


@pytest.mark.parametrize("special", [b"<|endoftext|>", b"a "])
def test_chunking_long_texts_preserves_word_boundaries(special):
    rng = random.Random(5)
    splitter = WordSplitter([special])
    texts = Texts(
        pa.array([*make_edge_case_texts(), "".join(rng.choices(PIECES, k=50_000))])
    )
    assert np.array_equal(
        splitter.cuts(texts, piece_bytes=3),
        splitter.cuts(texts, piece_bytes=len(texts.data)),
    )


@pytest.mark.parametrize("window", [3, 20, 4096])
def test_windowed_encoding_matches_whole_word_encoding(rules, window):
    token_lengths = np.array(list(map(len, rules.spellings)))
    for word in map(
        str.encode,
        (
            random_text(1, 1500).replace(" ", ""),
            "a" + "-" * 9000,
            "漢字é😀" * 700,
            "x" * 5001 + "y",
        ),
    ):
        assert encode_in_windows(
            word, rules.merge, token_lengths, window
        ).tolist() == rules.merge(word)


def test_encoding_word_longer_than_block_matches_reference(rules, tokenizer):
    texts = ["before", random_text(2, 100_000).replace(" ", "") + " after"]
    assert Codec(rules).encode(Texts(pa.array(texts))).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_decoding_arbitrary_token_ids_matches_reference(spark, rules, tokenizer):
    rng = random.Random(3)
    id_sequences = [
        [rng.randrange(rng.choice([300, 50_300])) for _ in range(rng.randint(0, 6))]
        for _ in range(500)
    ]
    tokens_df = make_df(
        spark, doc_id=range(502), token_ids=[*id_sequences, None, [None, -1, 64]]
    )
    expected = [
        *tokenizer.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "a",
    ]
    assert column_by_doc_id(decode_tokens(tokens_df, rules), "decoded") == dict(
        enumerate(expected)
    )


def test_handles_duplicate_rows_colliding_columns_invalid_utf8_and_empty_input(
    spark, rules, tokenizer
):
    docs = with_colliding_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, None)]),
        "token_ids",
        "n_tokens",
    )
    counts_df = count_tokens(encode_texts(docs, rules), rules)
    assert collect_tuples(counts_df, "doc_id", "token_ids", "n_tokens") == [
        (1, [64, 275], 2),
        (1, [64, 275], 2),
        (None, [], 0),
    ]
    assert preserves_colliding_columns(counts_df)
    # The text is deliberately corrupted: its second byte is invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert collect_tuples(encode_texts(invalid_utf8_df, rules), "token_ids") == [
        (get_token_ids(tokenizer, "a�"),)
    ]
    assert (
        collect_tuples(count_tokens(encode_texts(documents(spark, []), rules), rules))
        == []
    )


@pytest.mark.parametrize("seed", range(20))
def test_encoding_and_counting_match_naive_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = [bytes([byte]) for byte in range(256)] + tokens[2:]
    rules = MergeRules(merges, {token: n for n, token in enumerate(vocab)}, {})

    def reference_encode(word):
        delimited = b" " + b"  ".join(bytes([byte]) for byte in word) + b" "
        for left, right in merges:
            delimited = delimited.replace(
                b" %s  %s " % (left, right), b" %s " % (left + right)
            )
        return [vocab.index(token) for token in delimited.split()]

    words = [
        bytes(letters)
        for length in range(1, 10)
        for letters in product(b"ab", repeat=length)
    ]
    words += [
        bytes(rng.choices(b"ab", k=500)),
        b"b" + b"a" * 700,
        b"ab" * 300 + b"b",
        b"",
    ]
    expected = [reference_encode(word) for word in words]
    assert [rules.merge(word) for word in words] == expected
    assert CountingTransducer(rules).count_each(
        Texts(pa.array(words))
    ).tolist() == list(map(len, expected))
    assert Codec(rules).encode(Texts(pa.array(words))).to_pylist() == expected


@pytest.mark.parametrize("length", [0, 1, 2, 7, 1000])
def test_prefix_scan_matches_sequential_run_of_non_synchronizing_transducer(length):
    counter = Transducer(
        targets=np.array([[0, 1, 2], [1, 2, 0]]),
        outputs=np.array([[0, 1, 2], [0, 1, 2]]),
    )
    symbols = np.random.default_rng(4).integers(2, size=length)
    assert (
        counter.run(symbols).tolist() == ((np.cumsum(symbols) - symbols) % 3).tolist()
    )


@pytest.mark.parametrize("length", [1, 2, 7, 1000])
def test_composed_state_maps_accumulate_counts(length):
    targets, counts = np.random.default_rng(length).integers(5, size=(2, length, 5))
    state, total, expected = 0, 0, []
    for chunk in range(length):
        state, total = targets[chunk, state], total + counts[chunk, state]
        expected.append((state, total))
    assert list(zip(*running_counts(targets, counts))) == expected


def test_counts_long_word_tokens_across_scans_and_cache_resets(
    rules, tokenizer, monkeypatch
):
    monkeypatch.setattr("firmlake.llm.token_counts._CHUNKS_AT_ONCE", 101)
    words = [
        random_text(3, 3000).replace(" ", ""),
        "." + "-" * 20_001,
        "漢字" * 2000,
        "word",
    ]
    counts = CountingTransducer(rules, capacity=500).count_each(Texts(pa.array(words)))
    assert counts.tolist() == [len(get_token_ids(tokenizer, word)) for word in words]


def test_word_cache_avoids_recomputation_until_full():
    cache, computed = WordCache(capacity=60), []

    def compute_lengths(words):
        computed.append(words.strings().to_pylist())
        return pa.array(np.diff(words.offsets))

    for words in (["a", "bb"], ["bb"], ["ccc", "a", "dddd"], ["a"]):
        assert cache.results(
            Texts(pa.array(words)), compute_lengths
        ).to_pylist() == list(map(len, words))
    assert computed == [["a", "bb"], [], ["ccc", "dddd"], ["a"]]


def test_rejects_tokenizer_with_normalizer(tokenizer, tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(
            json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeRules.read(str(path))
