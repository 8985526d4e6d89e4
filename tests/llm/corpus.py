"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
import string

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï 漢字 😀",
    "nul\0inside",
    "<|endoftext|>",
    "x" * 30_000,
]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "doc",
    "key",
    "hash",
    "start",
    "length",
    "window",
    "words",
    "spans",
    "removed",
    "range",
    "site",
    "component",
    "node",
    "chunks",
    "count",
    "toxic",
    "kept",
    "_key_hash",
    "a.b",
    "quality",
    "fold",
    "segment",
    "number",
)


def random_text(seed, n_words):
    """Generate random words, so that texts with different seeds share no multi-word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def documents(spark, texts):
    """Create a DataFrame from texts, which are assigned ids from 0, or from (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_colliding_columns(docs, *output_columns):
    """Add columns that each hold their own name. The operator under test should overwrite ``output_columns``."""
    return docs.select(
        "*",
        *[F.lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *output_columns)],
    )


def preserves_colliding_columns(result):
    """Return whether the columns from :func:`with_colliding_columns` are unchanged and all column names are unique."""
    rows = result.toArrow().to_pylist()
    has_unique_names = len(set(result.columns)) == len(result.columns)
    return (
        bool(rows)
        and has_unique_names
        and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    )


def column_by_doc_id(result, column):
    """Collect one column of a result into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row[column] for row in result.toArrow().to_pylist()}


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
