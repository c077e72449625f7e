"""End-to-end tests of the corpus pipeline, validating each stage against the previous stage's output."""

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_TEXTS, query_corpus, with_conflicting_columns
from tests.llm.test_near_dedup import reference_duplicate_clusters
from tests.llm.test_pii import reference_spans
from tests.support.compare import by
from touchline.sources.store import Store


@pytest.fixture
def store_with(larger_dir, tmp_path):
    """Return a factory that builds a store from the given documents and the sample labels and benchmark."""

    def create_store(docs_df) -> str:
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        for table in ("labels.parquet", "benchmark.parquet"):
            (tmp_path / table).symlink_to(f"{larger_dir}/{table}")
        return str(tmp_path)

    return create_store


def test_pipeline_applies_every_stage(
    spark, larger_dir, frame_of, store_with, piece_model
):
    edge_case_df = frame_of(
        [*enumerate(EDGE_CASE_TEXTS, 1000), (1004, "one"), (None, "the one")]
    )
    sample_store = Store(spark, larger_dir)
    labelled_df = sample_store.read("documents").join(
        sample_store.read("labels"), "doc_id", "left_semi"
    )
    docs_df = with_conflicting_columns(
        labelled_df.unionByName(edge_case_df, allowMissingColumns=True)
    )
    store_dir = store_with(docs_df)
    tokens = by(corpus_pipeline.run(spark, store_dir, store_dir), "doc_id")
    stage_dfs = [
        Store(spark, store_dir).read(name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    non_toxic, deduplicated, decontaminated, masked = (
        by(df, "doc_id") for df in [stage_dfs[0].distinct(), *stage_dfs[1:]]
    )

    toxic_labels = {
        row["doc_id"]: row["toxic"] for row in query_corpus(larger_dir, "FROM labels")
    }
    dropped_labels = [
        toxic_labels[doc_id] for doc_id in toxic_labels if doc_id not in non_toxic
    ]
    assert sum(dropped_labels) >= 0.8 * sum(toxic_labels.values())
    assert len(dropped_labels) - sum(dropped_labels) <= 2

    clusters = reference_duplicate_clusters(
        [
            (doc_id, row["text"])
            for doc_id, row in non_toxic.items()
            if doc_id is not None
        ]
    )
    assert deduplicated == {
        doc_id: non_toxic[doc_id] for doc_id in [None, *clusters.values()]
    }

    benchmark_items = [
        row["text"] for row in query_corpus(larger_dir, "FROM benchmark")
    ]
    expected = {
        doc_id: row
        for doc_id, row in deduplicated.items()
        if not any(item in (row["text"] or "") for item in benchmark_items)
    }
    assert decontaminated == expected != deduplicated

    reference_tokenizer = SentencePieceProcessor(model_proto=piece_model.content)
    assert masked != decontaminated
    assert masked.keys() == decontaminated.keys() == tokens.keys()
    for doc_id, row in masked.items():
        if len(row["text"] or "") < 20_000 and reference_spans(
            decontaminated[doc_id]["text"]
        ):
            assert (reference_spans(row["text"]), row["n_chars"]) == (
                [],
                len(row["text"]),
            )
        else:
            assert row == decontaminated[doc_id]
        assert tokens[doc_id]["token_ids"] == reference_tokenizer.encode(
            row["text"] or ""
        )
        assert tokens[doc_id]["is_lossless"] == ("▁" not in (row["text"] or ""))


def test_empty_input_produces_no_tokens(spark, larger_dir, store_with):
    store_dir = store_with(
        Store(spark, larger_dir).read("documents").filter(lit(False))
    )
    assert (
        corpus_pipeline.run(spark, store_dir).select("doc_id", "token_ids").collect()
        == []
    )


def test_final_stages_work_without_n_chars_and_preserve_extra_columns(
    spark, frame_of, larger_dir
):
    # The email address is fictitious.
    docs_df = frame_of(
        [(1, "to a@b.example", "mine", 7)] * 2,
        "doc_id BIGINT, text STRING, decoded STRING, n_tokens INT",
    )
    tokens_df = corpus_pipeline.tokenise(
        spark, corpus_pipeline.mask_people(spark, docs_df, larger_dir), larger_dir
    )
    assert tokens_df.columns == [
        "doc_id",
        "text",
        "decoded",
        "token_ids",
        "n_tokens",
        "is_lossless",
    ]
    assert [
        (row.text, row.decoded, row.is_lossless) for row in tokens_df.collect()
    ] == [("to [EMAIL]", "mine", True)] * 2
