"""Test that each corpus pipeline stage takes effect and that clean documents are retained."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gaugeline.llm import queries
from gaugeline.sources.folders import materialize
from gaugeline.sources.inputs import load
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS
from tests.support.compare import to_tuples
from tests.support.rows import create_dataframe

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


def test_each_filter_stage_removes_its_injected_document(spark, large_dir):
    recorded_df = load(spark, large_dir, "documents")
    labelled_df = recorded_df.join(load(spark, large_dir, "labels"), "doc_id")
    high_quality_df = labelled_df.filter(
        "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars > 1500"
    )
    items = [text for _, text in to_tuples(load(spark, large_dir, "benchmark"))]
    sample_rows = to_tuples(high_quality_df.sort("doc_id").select("text").limit(24))
    deduplicated_texts = {text[100:120]: text for (text,) in sample_rows}.values()
    clean_texts = [
        text for text in deduplicated_texts if not any(item in text for item in items)
    ]
    # The spam and toxic text are synthetic test data.
    injected_by_stage = {
        "quality": "buy$$$ now### cheap%%% " * 50,
        "toxicity": f"{clean_texts.pop()} You stupid idiot, you worthless moron.",
        "near_duplicates": clean_texts[0].replace(" ", "  "),
        "decontamination": f"{clean_texts.pop()} {items[2]}",
    }
    texts = [*clean_texts, *injected_by_stage.values()]
    rows = [
        (n, text, "en", f"source{n % 2}", len(text)) for n, text in enumerate(texts)
    ]
    docs = create_dataframe(spark, rows, recorded_df.schema.toDDL())
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, large_dir))
        texts.remove(injected_by_stage[name])
        assert docs.dtypes == recorded_df.dtypes
        assert sorted(text for (text,) in to_tuples(docs.select("text"))) == sorted(
            texts
        )
    mix_df = mix_stage(spark, docs, large_dir)
    word_counts = dict(to_tuples(mix_df.groupBy("source").sum("size")))
    assert word_counts["source1"] / word_counts["source0"] == pytest.approx(2, rel=0.25)


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(
    spark, dataset, small_dir
):
    recorded_df = load(spark, small_dir, "documents")
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT], -20),
        (None, "No id."),
        (None, None),
    ]
    docs = recorded_df.union(recorded_df).union(
        create_dataframe(spark, edge_case_rows, recorded_df.schema.toDDL())
    )
    conflicting_columns = [
        "score",
        "row",
        "key",
        "bits",
        "_hash",
        "size",
        "copies",
        "copy",
        "dotted.name",
    ]
    data_dir = dataset(
        documents=docs.select(
            "*", *(lit("mine").alias(name) for name in conflicting_columns)
        ),
        labels=load(spark, small_dir, "labels"),
        benchmark=load(spark, small_dir, "benchmark"),
    )
    corpus_df = corpus_pipeline.run(spark, data_dir)
    copies = to_tuples(corpus_df.select("doc_id", "copy"))
    assert (
        100 < len(copies) == len(set(copies)) and max(copy for _, copy in copies) == 3
    )
    assert set(to_tuples(corpus_df.select("score", "row", "key", "_hash"))) == {
        ("mine",) * 4
    }


def test_empty_tables_give_empty_results(spark, dataset, small_dir):
    data_dir = dataset(
        **{name: load(spark, small_dir, name).limit(0) for name in TABLES}
    )
    other_queries = [
        queries.language_model_scores,
        queries.nearest_embeddings,
        queries.document_token_counts,
    ]
    for query in (corpus_pipeline.run, *other_queries):
        assert to_tuples(query(spark, data_dir)) == []
