"""Test the corpus queries and pipeline on sample and empty tables."""

from statistics import fmean
from uuid import uuid4

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fitrank import workspace
from fitrank.llm import queries, queries_sql
from fitrank.workspace import materialize_as_parquet
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_colliding_columns
from tests.running import run_queries

TABLES = ("documents", "labels", "embeddings", "pages")

QUERIES = {
    query.__name__: query
    for query in (
        corpus_pipeline.run,
        queries.duplicate_documents,
        queries.token_round_trip,
        queries.nearest_embeddings,
        queries.document_languages,
        queries.document_quality,
        queries.document_toxicity,
        queries.page_texts,
        queries.url_verdicts,
        queries.packed_documents,
    )
}

SQL = {
    "nearest_embeddings": queries_sql.NEAREST_EMBEDDINGS_SQL,
    "duplicate_documents": queries_sql.DUPLICATE_DOCUMENTS_SQL,
}


@pytest.fixture(scope="module")
def corpus(sample_folder):
    return sample_folder.with_name("sf0.01")


@pytest.fixture(scope="module")
def rows_of(spark, corpus):
    return run_queries(spark, QUERIES, set(QUERIES) - {"run"}, str(corpus))


def read_column_by_id(corpus, table, column):
    arrow_table = pq.read_table(corpus / f"{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(name, rows_of, corpus):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
        expected = connection.sql(SQL[name])
        assert list(rows_of(name)[0].asDict()) == expected.columns
        assert_same_rows(rows_of(name), expected.fetchall())


def test_held_out_language_accuracy(rows_of, corpus):
    langs = read_column_by_id(corpus, "documents", "lang")
    held_out = [row for row in rows_of("document_languages") if row.held_out]
    assert fmean(row.lang_pred == langs[row.doc_id] for row in held_out) >= 0.98


@pytest.mark.parametrize(
    "sample, caught, alarms", [("sf0.1", 0.9, 0.01), ("sf0.01", 0.8, 0.03)]
)
def test_held_out_toxicity_recall_and_false_positive_rate(
    spark, corpus, sample, caught, alarms
):
    folder = corpus.with_name(sample)
    labels = read_column_by_id(folder, "labels", "toxic")
    predictions = (
        queries.document_toxicity(spark, str(folder)).filter("held_out").collect()
    )
    assert (
        fmean(row.predicted for row in predictions if labels.get(row.doc_id) == 1)
        >= caught
    )
    assert (
        fmean(row.predicted for row in predictions if labels.get(row.doc_id) == 0)
        <= alarms
    )


def test_quality_rules_agree_with_the_labels(rows_of, corpus):
    labels = read_column_by_id(corpus, "labels", "quality")
    predictions = [
        r
        for r in rows_of("document_quality")
        if r.doc_id in labels and not r.base_failed
    ]
    assert fmean(row.kept == labels[row.doc_id] for row in predictions) >= 0.99


def test_all_queries_run_on_empty_tables(spark, corpus, tmp_path):
    for file in (f"{table}.parquet" for table in TABLES):
        pq.write_table(pq.read_table(corpus / file)[:0], tmp_path / file)
    get_rows = run_queries(spark, QUERIES, QUERIES, str(tmp_path))
    assert not any(map(get_rows, QUERIES))


def test_each_stage_processes_previous_stage_output(spark, rows_of, corpus):
    docs = queries.read_table(spark, str(corpus), "documents")
    edge_case_df = spark.createDataFrame(
        [(-1, *[None] * 4), (None, "", None, None, 0)], docs.schema
    )
    docs = with_colliding_columns(
        docs.union(docs.filter("doc_id < 20")).union(edge_case_df)
    )
    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize_as_parquet(stage(spark, docs, str(corpus)))
        ids_by_stage.append([row.doc_id for row in docs.select("doc_id").collect()])

    non_toxic_ids = {
        row.doc_id for row in rows_of("document_toxicity") if not row.predicted
    }
    high_quality_ids = non_toxic_ids & {
        row.doc_id for row in rows_of("document_quality") if row.kept
    }
    components = {
        row.doc_id: row.component_id for row in rows_of("duplicate_documents")
    }
    deduped_ids = {
        components[doc_id]: doc_id for doc_id in sorted(high_quality_ids, reverse=True)
    }.values()
    assert [set(ids) for ids in ids_by_stage] == [
        non_toxic_ids | {-1, None},
        high_quality_ids,
        set(deduped_ids),
        set(deduped_ids),
    ]
    assert (
        len(ids_by_stage[2])
        == len(deduped_ids)
        < len(high_quality_ids)
        < len(non_toxic_ids)
        < len(components)
    )


def test_pipeline_cleans_up_intermediate_output(
    spark, sample_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        workspace, "scratch_folder", lambda *_: str(tmp_path / uuid4().hex)
    )
    packed_df = corpus_pipeline.run(spark, str(sample_folder))
    (output_path,) = tmp_path.iterdir()
    assert pq.read_table(output_path).num_rows == packed_df.count() > 0
