"""Test the corpus queries and pipeline on the sample tables and on small synthetic datasets."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spokeline.llm import queries, statements
from spokeline.llm.__main__ import main
from spokeline.scratch import materialize_to_parquet
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)

TABLES = ("documents", "labels", "embeddings", "pages")
QUERY_TO_SQL = {
    queries.document_groups: statements.DOCUMENT_GROUPS,
    queries.embedding_groups: statements.EMBEDDING_GROUPS,
    queries.archived_pages: statements.ARCHIVED_PAGES,
}
QUERIES_WITHOUT_SQL = [
    queries.document_languages,
    queries.document_toxicity,
    queries.documents_with_surrogates,
    queries.sampled_pieces,
    queries.nearest_embeddings,
    queries.packed_documents,
    queries.stored_tokens,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


@pytest.mark.parametrize("query", QUERY_TO_SQL)
def test_queries_match_reference_sql_with_duplicated_rows(
    spark, sample_dir, tmp_path, query
):
    for table, id_col in zip(
        TABLES, ("doc_id", "doc_id", "vec_id", "page_id"), strict=True
    ):
        source = f"'{sample_dir}/{table}.parquet'"
        union_sql = f"FROM {source} UNION ALL SELECT * REPLACE (-1 - {id_col} AS {id_col}) FROM {source} WHERE {id_col} % 7 = 0"
        duckdb.sql(union_sql).write_parquet(str(tmp_path / f"{table}.parquet"))
    result_df = query(spark, str(tmp_path))
    columns, expected = run_duckdb_query(tmp_path, QUERY_TO_SQL[query])
    assert result_df.columns == columns and to_multiset(result_df) == to_multiset(
        expected
    )


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result_df = queries.nearest_embeddings(spark, data_dir)
    columns, expected = run_duckdb_query(data_dir, statements.EXACT_NEAREST_EMBEDDINGS)
    actual_pairs = {(row.query_id, row.vec_id) for row in result_df.collect()}
    assert result_df.columns == columns and len(actual_pairs) == len(expected)
    assert sum(
        (query_id, vec_id) in actual_pairs for query_id, _, vec_id, _ in expected
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "query, table, label, changed, predicted, accuracy",
    [
        (queries.document_languages, "documents", "lang", "'xx'", "lang_pred", 0.99),
        (queries.document_toxicity, "labels", "toxic", "1 - toxic", "predicted", 0.97),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, table, label, changed, predicted, accuracy
):
    for name in ("documents", "labels"):
        df = queries.table(spark, sample_dir, name).select("*", queries.is_held_out())
        select_exprs = (
            [f"* EXCEPT ({label})", f"IF(held_out, {changed}, {label}) AS {label}"]
            if name == table
            else ["*"]
        )
        df.selectExpr(*select_exprs).write.parquet(str(tmp_path / f"{name}.parquet"))
    held_out_df = (
        query(spark, str(tmp_path))
        .filter("held_out")
        .join(queries.table(spark, sample_dir, table), "doc_id")
    )
    assert (
        held_out_df.selectExpr(f"avg(INT({predicted} = {label}))").first()[0]
        >= accuracy
    )


@pytest.mark.parametrize("query", [*QUERY_TO_SQL, *QUERIES_WITHOUT_SQL])
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, query):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_cli_writes_near_optimal_packing_plan(spark, sample_dir, tmp_path):
    main(["packed_documents", "--data", sample_dir, "--output", str(tmp_path / "plan")])
    plan_df = spark.read.parquet(str(tmp_path / "plan"))
    assert (
        plan_df.selectExpr(
            "count(DISTINCT sequence_id) - ceil(sum(length) / 2048)"
        ).first()[0]
        <= 1
    )


def test_each_pipeline_stage_transforms_previous_stage_output(spark, tmp_path):
    # The insult and the email address are synthetic.
    rng = random.Random(1)
    syllables = {"aa": ["ka", "lo", "mi", "ten"], "cy": ["да", "не", "ство", "при"]}
    rows = [
        (generate_text(rng, 60, syllables[lang]), lang) for lang in ["aa", "cy"] * 100
    ]
    rows[:30] = [(f"{text} grobnik", lang) for text, lang in rows[:30]]
    rows += [
        (None, None),
        ("", "aa"),
        ("12 345", "aa"),
        rows[40],
        (f"{rows[41][0]} да", "cy"),
    ]
    rows += [
        (f"{generate_text(rng, 3000, syllables['aa'])} Mr. Oz, jo@example.com", None)
    ]
    records = [
        {"doc_id": doc_id, "text": text, "lang": lang, "n_chars": 0}
        for doc_id, (text, lang) in enumerate(rows)
    ]
    pq.write_table(
        pa.Table.from_pylist([*records, records[50]]), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(10, 150), "toxic": [1] * 20 + [0] * 120}),
        tmp_path / "labels.parquet",
    )

    docs_df = with_conflicting_columns(queries.table(spark, tmp_path, "documents"))
    expected_dtypes = docs_df.dtypes
    remaining_ids = [*range(206), 50]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(30), [200, 201, 202], [203, 204, 50], []]
    ):
        docs_df = materialize_to_parquet(stage(spark, docs_df, str(tmp_path)), name)
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes and sorted(
            row.doc_id for row in docs_df.select("doc_id").collect()
        ) == sorted(remaining_ids)
    anonymized_row = docs_df.filter("doc_id = 205").first()
    assert (
        "Oz," not in anonymized_row.text
        and "jo@example" not in anonymized_row.text
        and anonymized_row.n_chars == len(anonymized_row.text)
    )
    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        row.doc_id: len(reference_token_ids(row.text)) for row in docs_df.collect()
    }


def test_language_filter_keeps_all_documents_when_no_labels_exist(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_TEXTS).selectExpr("*", "STRING(NULL) AS lang")
    assert to_multiset(
        corpus_pipeline.remove_unidentified(spark, docs_df, str(tmp_path))
    ) == to_multiset(docs_df)
