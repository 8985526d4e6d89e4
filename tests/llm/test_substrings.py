import random
import re
import string
from collections import defaultdict
from itertools import accumulate, pairwise, takewhile

import numpy as np
import pytest

from firmlake.llm import queries
from firmlake.llm.substrings import gear_hashes, remove_repeated_passages, text_chunks
from firmlake.operators.ranking import HOT_GROUP_CONFIG_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    documents,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)
from tests.support import configured, records, collect_tuples

GEAR_TABLE = [int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)]


def chunk_texts(spark, texts):
    """Return the chunks of each text as decoded strings."""
    chunks_by_id = column_by_doc_id(
        documents(spark, texts).coalesce(1).withColumn("chunks", text_chunks()),
        "chunks",
    )
    encoded = [(text or "").encode() for text in texts]
    return [
        [data[c["start"] : c["start"] + c["size"]].decode() for c in chunks_by_id[n]]
        for n, data in enumerate(encoded)
    ]


def reference_chunk_boundaries(data):
    """Compute expected chunk boundaries from the score minima of 80-byte windows, skipping the first 16 bytes."""
    scores, rolling_hash = {}, 0
    for pos in range(1, len(data)):
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[data[pos - 1]]) % 2**16
        scores[pos] = (data[pos - 1] > 0x20) + (data[pos] & 0xC0 == 0x80), rolling_hash

    def measure_extent(pos, step):
        neighbors = range(pos + step, len(data) if step > 0 else 15, step)[:80]
        return sum(
            1
            for _ in takewhile(
                lambda neighbor: scores[neighbor] >= scores[pos], neighbors
            )
        )

    local_minima = [
        n
        for n in range(16, len(data))
        if scores[n][0] < 2 and measure_extent(n, -1) + 1 + measure_extent(n, 1) >= 80
    ]

    def is_boundary(prev_pos, pos):
        return pos - prev_pos >= 8 or (
            scores[prev_pos] == scores[pos] and data[pos - 1] <= 0x20 < data[pos]
        )

    return sorted(
        {
            0,
            *(
                pos
                for prev_pos, pos in pairwise([0, *local_minima])
                if is_boundary(prev_pos, pos)
            ),
            len(data),
        }
    )


def build_duplicate_masks(texts, spans):
    """Return two byte masks per text: one for all occurrences of duplicate spans, one for all but the first."""
    occurrences_by_content = defaultdict(list)
    masks = [np.zeros((2, len(data)), bool) for data in texts]
    for text_index, data in enumerate(texts):
        for start, end in spans[text_index]:
            occurrences_by_content[data[start:end]].append((text_index, start, end))
    for occurrences in occurrences_by_content.values():
        for occurrence_index, (text_index, start, end) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            masks[text_index][: 2 if occurrence_index else 1, start:end] = True
    return masks


def mask_to_spans(mask):
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def brute_force_duplicates(spark, texts):
    """Yield the expected output row for each text by comparing all 49-word windows and all chunks."""
    encoded = [text.encode() for text in texts]
    words = [list(re.finditer(rb"\S+", data)) for data in encoded]
    word_masks_per_text = build_duplicate_masks(
        encoded,
        [[(a.start(), b.end()) for a, b in zip(row, row[48:])] for row in words],
    )
    boundaries = [
        np.cumsum([0, *(len(chunk.encode()) for chunk in chunks)])
        for chunks in chunk_texts(spark, texts)
    ]
    chunk_masks_per_text = build_duplicate_masks(
        encoded, [zip(row, row[1:]) for row in boundaries]
    )
    for data, masks, chunk_masks in zip(
        encoded, word_masks_per_text, chunk_masks_per_text
    ):
        for mask, chunk_mask in zip(masks, chunk_masks):
            for start, end in mask_to_spans(chunk_mask):
                mask[start:end] |= end - start >= 8 * 49
        repeated, removed = masks
        yield {
            "text": np.frombuffer(data, np.uint8)[~removed].tobytes().decode(),
            "removed_spans": [
                {"start": start, "end": end} for start, end in mask_to_spans(removed)
            ],
            "n_removed_bytes": removed.sum(),
            "n_repeated_bytes": repeated.sum(),
        }


def assert_matches_brute_force(spark, result, texts_by_id):
    ids, texts = zip(*sorted(texts_by_id.items()))
    rows = {row.pop("doc_id"): row for row in records(result)}
    assert rows.keys() == texts_by_id.keys() and any(
        row["n_removed_bytes"] for row in rows.values()
    )
    for doc_id, expected in zip(ids, brute_force_duplicates(spark, texts)):
        assert rows[doc_id] == expected


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.random.default_rng(1).integers(256, size=200, dtype=np.uint8)
    rolling_hashes = [0]
    for pos in range(len(data)):
        rolling_hashes.append(
            (2 * rolling_hashes[-1] + int(gear_hashes(data[pos : pos + 1])[0])) % 2**16
        )
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


def test_chunking_is_lossless_and_insertion_changes_few_chunks(spark):
    text = random_text(2, 2000)
    cjk_text = "".join(
        map(chr, random.Random(3).choices(range(0x4E00, 0x5E00), k=2000))
    )
    texts = [
        text,
        text[:5000] + "shifted " + text[5000:],
        cjk_text,
        *EDGE_CASE_TEXTS,
        text,
    ]
    chunks = chunk_texts(spark, texts)
    assert ["".join(parts) for parts in chunks] == [text or "" for text in texts]
    boundaries = [
        list(accumulate((len(part.encode()) for part in parts), initial=0))
        for parts in chunks
    ]
    assert boundaries == [
        reference_chunk_boundaries((text or "").encode()) for text in texts
    ]
    assert chunks[0] == chunks[-1]
    assert len(chunks[0]) > 200 and len(set(chunks[0]) - set(chunks[1])) <= 5
    assert len(chunks[2]) > 100


def test_keeps_first_passage_occurrence_and_leaves_clean_documents_unchanged(spark):
    passages = [random_text(seed, 51) for seed in range(100)]
    texts_with_duplicates = [
        f"{random_text(1000 + n, 20 + n % 50)} {passages[n % 100]} {random_text(2000 + n, 30)}"
        for n in range(300)
    ]
    clean_texts = [
        f"{random_text(3000 + n, 200)}\nAll rights reserved, unless stated otherwise."
        for n in range(100)
    ]
    texts = texts_with_duplicates + clean_texts
    for row in records(remove_repeated_passages(documents(spark, texts))):
        doc_id = row["doc_id"]
        original = texts[row["doc_id"]]
        assert (row["n_repeated_bytes"] > 0) == (doc_id < 300)
        if 100 <= doc_id < 300:
            [span] = row["removed_spans"]
            assert (
                original[span["start"] : span["end"]].strip() in passages[doc_id % 100]
            )
            assert row["text"] == original[: span["start"]] + original[span["end"] :]
            assert row["n_removed_bytes"] == span["end"] - span["start"] >= 100
        else:
            assert (row["text"], row["n_removed_bytes"]) == (original, 0)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert_matches_brute_force(
        spark, queries.deduplicated_passages(spark, sample_dir), sample_texts
    )


def test_fully_removes_duplicate_passages_of_51_short_words(spark):
    rng = random.Random(9)
    letters = string.ascii_letters
    passages = [
        " ".join("".join(rng.choices(letters, k=1 + n % 4)) for _ in range(51))
        for n in range(80)
    ]
    texts = [
        f"{random_text(n, 30)} {passages[n % 80]} {random_text(1000 + n, 30)}"
        for n in range(160)
    ]
    texts += [
        f"{random_text(n, 30)} ({passages[n % 80]}) {random_text(1000 + n, 30)}"
        for n in range(160, 240)
    ]
    result = remove_repeated_passages(documents(spark, texts))
    for row in records(result):
        doc_id = row["doc_id"]
        assert (row["n_removed_bytes"] > 0) == (doc_id >= 80)
        if doc_id < 160:
            # The duplicate span can include the space on either side of the passage.
            assert 0 <= row["n_repeated_bytes"] - len(passages[doc_id % 80]) <= 2
        if 80 <= doc_id < 160:
            assert (
                row["text"].split()
                == texts[doc_id].replace(passages[doc_id % 80], "").split()
            )
    assert_matches_brute_force(spark, result, dict(enumerate(texts)))


@pytest.mark.parametrize("hot_rows", ["2", "50000"])
def test_overlapping_duplicates_within_and_across_texts_match_brute_force(
    spark, hot_rows
):
    rng = random.Random(10)

    def make_word(max_length):
        return "".join(
            rng.choices("abcdeé漢", k=rng.randint(1, max_length))
        ) + rng.choice([" ", " ", "\n", " \t"])

    def sample_excerpt():
        start = rng.randrange(3000)
        return "".join(
            rng.choice(sources)[
                start : start + rng.choice([5, 30, 48, 49, 50, 51, 120])
            ]
        )

    sources = [
        [make_word(max_length) for _ in range(3000)]
        for max_length in (1, 2, 4, 8, 16, 100)
    ]
    texts = [
        "".join(
            sample_excerpt() * rng.choice([1, 1, 1, 2])
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(200)
    ]
    with configured(spark, {HOT_GROUP_CONFIG_KEY: hot_rows}):
        result = remove_repeated_passages(
            documents(spark, [*enumerate(texts), *enumerate(texts[:50])])
        )
    assert_matches_brute_force(spark, result, dict(enumerate(texts)))


def test_detects_repeated_short_word_runs_of_different_lengths(spark):
    docs = documents(
        spark,
        [
            f"{random_text(6, 30)} {'as ' * 60}",
            f"{random_text(7, 30)} {'as ' * 75}{random_text(8, 30)}",
        ],
    )
    assert all(
        n_removed_bytes >= 100
        for n_removed_bytes in column_by_doc_id(
            remove_repeated_passages(docs), "n_removed_bytes"
        ).values()
    )


def test_handles_edge_case_rows(spark):
    text = "é" + random_text(4, 100)
    long_text = random_text(5, 150_000)
    duplicate_rows = [
        (10, text),
        (10, text),
        (11, text),
        (None, text),
        (12, "one"),
        (13, f"{long_text} {long_text}"),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), *duplicate_rows]
    result = remove_repeated_passages(
        with_colliding_columns(
            documents(spark, rows), "removed_spans", "n_removed_bytes"
        )
    )
    expected = [*rows[:-4], (11, ""), (None, text), (12, "one")]
    assert collect_tuples(
        result.filter("doc_id is distinct from 13"), "doc_id", "text"
    ) == sorted(expected, key=repr)
    deduplicated_text = column_by_doc_id(result, "text")[13]
    assert (
        deduplicated_text.startswith(long_text)
        and len(deduplicated_text) < len(long_text) + 250
    )
    assert preserves_colliding_columns(result)
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
