"""Test token alignment and the pair index against the two tokenizer libraries. All texts are synthetic."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from firmlake.errors import MissingInput
from firmlake.llm import queries
from firmlake.llm.alignment import Aligner, align_tokens
from firmlake.llm.bitmaps import DOCUMENTS_PER_SEGMENT, BitmapWords, unpack_bitmaps
from firmlake.llm.pair_index import PairIndex
from firmlake.llm.vocabulary import MERGES_FILE, SENTENCEPIECE_FILE, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    random_text,
    sha256,
    with_colliding_columns,
)
from tests.support import assert_same_rows, configured, make_df, records, collect_tuples

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@pytest.fixture(scope="module")
def aligner():
    return Aligner(tokenizer_file(MERGES_FILE), tokenizer_file(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def groups_of():
    """Return a function that computes reference alignment groups by encoding a whole text with both libraries."""
    bpe_tokenizer = Tokenizer.from_file(tokenizer_file(MERGES_FILE))
    sp_tokenizer = SentencePieceProcessor(model_file=tokenizer_file(SENTENCEPIECE_FILE))
    bpe_tokenizer.encode_special_tokens = True

    def token_to_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    def compute_groups(text):
        if (
            not text
            or b"".join(map(token_to_bytes, b_ids := sp_tokenizer.encode(text)))
            != f" {text}".encode()
        ):
            return []
        encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ids = encoding.ids
        a_ends = {
            end: n
            for n, end in enumerate(accumulate(map(len, encoding.tokens), initial=0))
        }
        b_ends = {
            end: n
            for n, end in enumerate(
                accumulate(map(len, map(token_to_bytes, b_ids)), initial=0)
            )
        }
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        spans = zip(boundaries, boundaries[1:])
        return [
            {"a": a_ids[a_ends[i] : a_ends[j]], "b": b_ids[b_ends[i] : b_ends[j]]}
            for i, j in spans
        ]

    return compute_groups


def make_edge_case_texts():
    rng = random.Random(3)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "a",
        "the",
        "'s",
        "12",
        "é",
        "漢",
        "😀",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
        "�",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)
    ]
    return [
        *EDGE_CASE_TEXTS,
        " ",
        " " * 50,
        f"a{SPACE_MARK}b",
        "la " * 700,
        *random_texts,
    ]


def get_alignment_links(groups):
    return [(group["a"][-1], group["b"][-1]) for group in groups]


def reference_scores(rows, groups_of):
    doc_groups = [(doc_id, groups_of(text)) for doc_id, text in rows]
    link_counts = Counter(
        link for _, groups in doc_groups for link in get_alignment_links(groups)
    )
    doc_frequencies = Counter(
        link for _, groups in doc_groups for link in set(get_alignment_links(groups))
    )
    max_counts = {b: count for (_, b), count in reversed(link_counts.most_common())}

    def score_document(doc_id, groups):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group.values())
            for group in groups
        )
        return {
            "doc_id": doc_id,
            **{f"n_{side}": sum(len(group[side]) for group in groups) for side in "ab"},
            **dict.fromkeys(("n_groups", "n_links"), len(groups)),
            "n_best": sum(
                link_counts[link] == max_counts[link[1]]
                for link in get_alignment_links(groups)
            ),
            "count_sum": sum(link_counts[link] for link in get_alignment_links(groups)),
            "groups_sha256": serialized and sha256(serialized),
            "n_private": sum(
                doc_frequencies[link] == 1 for link in get_alignment_links(groups)
            ),
        }

    pairs = sorted(
        (
            (*link, doc_frequencies[link], n, n == max_counts[link[1]])
            for link, n in link_counts.items()
        ),
        key=repr,
    )
    return [score_document(*row) for row in doc_groups], pairs


def test_alignment_groups_match_tokenizer_libraries(spark, aligner, groups_of):
    unspaced_texts = [
        random_text(2, 5000).replace(" ", "é😀"),
        random_text(3, 5000).replace(" ", ""),
        "a" + "=" * 20_000,
    ]
    docs = with_colliding_columns(
        documents(
            spark, [*make_edge_case_texts(), random_text(1, 100_000), *unspaced_texts]
        ),
        "groups",
    )
    aligned_df = align_tokens(docs, aligner)
    assert all(row["groups"] == groups_of(row["text"]) for row in records(aligned_df))
    assert (
        preserves_colliding_columns(aligned_df.drop("groups"))
        and aligned_df.columns == docs.columns
    )


def test_merged_bitmaps_preserve_occurrence_counts():
    rng = np.random.default_rng(1)
    keys = rng.zipf(1.5, 50_000) % 500
    doc_indices = rng.zipf(1.2, 50_000) % DOCUMENTS_PER_SEGMENT
    parts = [
        BitmapWords.of(
            keys[doc_indices % 3 == part], doc_indices[doc_indices % 3 == part]
        )
        for part in range(4)
    ]
    distinct_keys, columns = BitmapWords.union(parts).by_key()
    actual_counts = Counter()
    for row, doc_index, weight in zip(*unpack_bitmaps(pa.record_batch(columns))):
        actual_counts[distinct_keys[row], doc_index] += weight
    assert actual_counts == Counter(zip(keys, doc_indices))


def test_single_document_pair_uses_two_bitmap_words():
    _, columns = BitmapWords.of(np.array([7]), np.array([130])).by_key()
    assert pa.record_batch(columns).to_pylist() == [
        {"occupied": 0b100, "documents": [0b100], "planes": []}
    ]


@pytest.mark.parametrize(
    ("segment_words", "broadcast_bytes"), [(10**9, 10**9), (1, -1)]
)
def test_counts_and_scores_cover_every_row(
    spark, aligner, groups_of, monkeypatch, segment_words, broadcast_bytes
):
    monkeypatch.setattr(
        "firmlake.operators.merges.LARGEST_BROADCAST_BYTES", broadcast_bytes
    )
    duplicate_rows = [(-(2**62), "the same words")] * (DOCUMENTS_PER_SEGMENT + 1)
    rows = [
        *enumerate(make_edge_case_texts()),
        *duplicate_rows,
        (None, "without an id"),
    ]
    expected_scores, expected_pairs = reference_scores(rows, groups_of)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes)}
    ):
        docs = with_colliding_columns(documents(spark, rows), "a_id", "n_a").coalesce(1)
        index = PairIndex.build(docs, aligner, segment_words=segment_words)
        scores_df = index.scores().drop("summary")
        assert_same_rows(
            records(scores_df),
            [
                {name: row[name] for name in scores_df.columns}
                for row in expected_scores
            ],
        )
    assert collect_tuples(index.pair_counts()) == expected_pairs
    assert index.documents.select("segment").distinct().count() > 1

    query_pairs = {pair[:2] for pair in expected_pairs[::7]}
    expected_docs = [
        (doc_id,)
        for doc_id, text in rows
        if query_pairs & set(get_alignment_links(groups_of(text)))
    ]
    for dtype in (pa.int32(), pa.int64()):
        a_ids, b_ids = (pa.array(ids, dtype) for ids in zip(*query_pairs))
        assert collect_tuples(
            index.documents_with(make_df(spark, a_id=a_ids, b_id=b_ids))
        ) == sorted(expected_docs, key=repr)


def test_incrementally_indexed_batches_are_scored_as_one_corpus(
    spark, aligner, groups_of, tmp_path
):
    rows = list(enumerate(make_edge_case_texts()))
    batches = {
        str(tmp_path / name): batch
        for name, batch in zip("abc", (rows[::2], [], rows[1::2]))
    }
    for index_dir, batch in batches.items():
        PairIndex.build(documents(spark, batch).coalesce(1), aligner, folder=index_dir)
    index, (expected_scores, expected_pairs) = PairIndex.open(
        spark, *batches, *batches
    ), reference_scores(rows, groups_of)
    scores_df = index.scores().drop("summary")
    assert_same_rows(
        records(scores_df),
        [{name: row[name] for name in scores_df.columns} for row in expected_scores],
    )

    a_id, b_id, doc_frequency, *_ = expected_pairs[0]
    assert (
        index.documents_with(make_df(spark, a_id=[a_id], b_id=[b_id])).count()
        == doc_frequency
    )
    with pytest.raises(MissingInput):
        PairIndex.open(spark, *batches, str(tmp_path))


@pytest.mark.parametrize("texts", [[], [None, "", SPACE_MARK]])
def test_corpus_without_tokens_returns_zero_counts(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(doc_id, 0, 0, 0, 0, 0, 0, "", 0) for doc_id in range(len(texts))]
    assert collect_tuples(queries.token_alignment(spark, str(tmp_path))) == expected


def test_sample_corpus_matches_reference_scores(
    spark, sample_dir, sample_texts, groups_of
):
    expected, _ = reference_scores(sample_texts.items(), groups_of)
    assert_same_rows(records(queries.token_alignment(spark, sample_dir)), expected)
