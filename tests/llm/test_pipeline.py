import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmlake.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    documents,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_tuples

BENCHMARK_ITEM = random_text(1, 30)
CLEAN_DOCS = {doc_id: random_text(1000 + doc_id, 60) for doc_id in range(60)}
# The toxic term and the credential are both synthetic.
TOXIC_DOCS = {
    doc_id: f"{random_text(1000 + doc_id, 60)} grobnik" for doc_id in range(100, 120)
}
DOCS_WITH_SECRET = {200: f'{random_text(2, 40)} token = "0123456789abcdef0123"'}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: f"{CLEAN_DOCS[1]} more"}
CONTAMINATED_DOCS = {400: f"{random_text(3, 60)} {BENCHMARK_ITEM}"}
EDGE_CASE_DOCS = {
    **dict(enumerate(EDGE_CASE_TEXTS[:-1], 500)),
    510: f"{random_text(4, 500)}\n" * 300,
    None: "Without an id.",
}


def write_corpus(spark, corpus_dir, texts):
    docs = with_colliding_columns(documents(spark, texts.items())).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    toxic_label = F.col("doc_id").isin(*TOXIC_DOCS).cast("int").alias("toxic")
    docs.filter("doc_id < 115").select("doc_id", toxic_label).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    documents(spark, [BENCHMARK_ITEM] if texts else []).toDF(
        "item_id", "text"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_applies_only_its_expected_changes(spark, tmp_path, tokenizer):
    expected = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DOCS_WITH_SECRET
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | EDGE_CASE_DOCS
    )
    corpus_dir = write_corpus(spark, tmp_path, expected)
    source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = source_df.unionByName(source_df.filter("doc_id in (5, 100, 300, 400)"))
    *filter_stages, (_, mask), (_, encode) = corpus_pipeline.STAGES
    for (name, stage), dropped_docs in zip(
        filter_stages, [TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS], strict=True
    ):
        docs = materialize(stage(spark, docs, corpus_dir), name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_docs
        }
        assert column_by_doc_id(docs, "text") == expected

    docs = materialize(mask(spark, docs, corpus_dir), "masked")
    expected[200] = f'{random_text(2, 40)} token = "[SECRET]"'
    assert column_by_doc_id(docs, "text") == expected
    assert column_by_doc_id(docs, "n_chars")[200] == len(expected[200])
    assert docs.columns == source_df.columns and preserves_colliding_columns(docs)

    token_ids = {
        doc_id: tokenizer.encode(text or "").ids for doc_id, text in expected.items()
    }
    expected_rows = [
        (doc_id, token_ids[doc_id], len(token_ids[doc_id]), True)
        for doc_id in [*token_ids, 5]
    ]
    assert collect_tuples(encode(spark, docs, corpus_dir)) == sorted(
        expected_rows, key=repr
    )


def test_pipeline_keeps_most_sample_documents(spark, sample_dir, sample_texts):
    lossless = column_by_doc_id(corpus_pipeline.run(spark, sample_dir), "lossless")
    assert len(lossless) == pytest.approx(0.8 * len(sample_texts), rel=0.1) and all(
        lossless.values()
    )
    assert len({sample_texts[doc_id] for doc_id in lossless}) == len(lossless)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).isEmpty()
