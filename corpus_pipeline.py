"""Preprocessing pipeline that converts raw documents to token IDs for training.

The pipeline removes toxic documents, near duplicates and benchmark-contaminated documents, in that order, then
masks secrets and tokenizes the text. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the
directory of corpus tables, and processes the full output of the previous stage.

Each ID identifies one text. In every stage, duplicate rows are kept or dropped together, null text is treated as
empty, and empty input produces empty output. Extra columns pass through until the last stage. Very long texts are
not split, and need up to about 30 bytes of executor memory per input byte.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.blocks import limit_arrow_batch_size
from firmlake.llm.bpe import round_trip
from firmlake.llm.decontamination import drop_contaminated
from firmlake.llm.near_duplicates import drop_near_duplicates
from firmlake.llm.secret_scan import SecretScanner
from firmlake.llm.tables import load_table
from firmlake.llm.toxicity import ToxicityModel
from firmlake.llm.vocabulary import MERGES_FILE, MergeRules, tokenizer_file
from firmlake.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Without labels, keep all."""
    limit_arrow_batch_size(spark)
    model = ToxicityModel.fit(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's lowest ID and all texts without words."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts without words are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and recompute ``n_chars`` if that column exists. Null texts stay null."""
    limit_arrow_batch_size(spark)
    masked_df = SecretScanner.fit(docs).redact(docs)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and lossless round-trip flag. Null text is treated as empty."""
    limit_arrow_batch_size(spark)
    tokenized = round_trip(spark, MergeRules.read(tokenizer_file(MERGES_FILE)))
    return docs.select("doc_id", "text", tokenized.alias("coded")).select(
        "doc_id",
        "coded.token_ids",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared checkpoint directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
