from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PASSAGE = generate_text(77, 15, "fr")
CLEAN_DOCS = [
    (100 + i, generate_text(i, 200, language), language, f"site{i % 4}")
    for i, language in enumerate(list(SYLLABLES) * 10)
]
# One document per filter stage, in pipeline order. Each is dropped only by its corresponding stage.
DIRTY_DOCS = [
    (201, "12 34 -- 56", None, "site1"),
    (202, CLEAN_DOCS[0][1].replace(" ", "", 9), "en", None),
    (203, CLEAN_DOCS[1][1] + " und ein", "de", "site2"),
    (204, f"{generate_text(50, 100, 'fr')} {PASSAGE}", "fr", "site3"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, CLEAN_DOCS + DIRTY_DOCS, DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    documents(spark, [(1, PASSAGE)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def run_pipeline_stages(spark, docs_df, data_dir, tmp_path):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        yield docs_df


def test_each_filter_drops_expected_rows_and_preserves_columns(spark, folder, tmp_path):
    blank_rows = [(*row, None, None) for row in EDGE_CASE_ROWS[:3]]
    null_id_row = (None, generate_text(60, 30_000), None, None)
    docs_df = documents(
        spark,
        [*CLEAN_DOCS, *DIRTY_DOCS, *blank_rows, null_id_row, null_id_row],
        DOCUMENTS_SCHEMA,
    )
    *filtered_dfs, packed_df = run_pipeline_stages(spark, docs_df, folder, tmp_path)
    for stage_number, stage_df in enumerate(filtered_dfs, start=1):
        expected_rows = [
            *CLEAN_DOCS,
            *DIRTY_DOCS[stage_number:],
            *[null_id_row] * (2 if stage_number == 1 else 1),
        ]
        assert stage_df.columns == docs_df.columns and collect_sorted_tuples(
            stage_df
        ) == collect_sorted_tuples(documents(spark, expected_rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_tuples(
        packed_df.filter("piece = 0").select("doc_id")
    ) == collect_sorted_tuples(filtered_dfs[-1].select("doc_id"))


def test_all_stages_handle_empty_input(spark, folder, tmp_path):
    assert [
        stage_df.count()
        for stage_df in run_pipeline_stages(
            spark, documents(spark, [], DOCUMENTS_SCHEMA), folder, tmp_path
        )
    ] == [0] * 5


def test_pipeline_packs_only_clean_documents(spark, folder):
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, folder).select("doc_id")
    ) == [(row[0],) for row in CLEAN_DOCS]
