import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from firmlake.llm.vocabulary import MERGES_FILE, MergeRules, tokenizer_file


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample document texts keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def rules():
    return MergeRules.read(tokenizer_file(MERGES_FILE))


@pytest.fixture(scope="session")
def tokenizer():
    """Return the reference tokenizer whose output our implementation must match."""
    return Tokenizer.from_file(tokenizer_file(MERGES_FILE))
