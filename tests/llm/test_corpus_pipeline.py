"""End-to-end tests for the corpus pipeline, using a synthetic corpus with cases targeting each stage."""

import corpus_pipeline
from farebox.sources.tables import table_path
from tests.comparison import assert_rows_equal
from tests.llm.texts import sentence
from tests.odd_tables import write_rows

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "n_chars": "bigint",
    "score": "string",
}


def write_corpus(data_dir, documents, labels, benchmark_items):
    write_rows(
        table_path(data_dir, "documents"),
        DOCUMENTS_SCHEMA,
        [(*row, None, None, "extra") for row in documents],
    )
    write_rows(
        table_path(data_dir, "labels"), {"doc_id": "bigint", "quality": "int"}, labels
    )
    write_rows(
        table_path(data_dir, "benchmark"),
        {"item_id": "bigint", "text": "string"},
        benchmark_items,
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, folder, monkeypatch
):
    stage_cases = {
        20: sentence(20, 40).replace(" ", "### "),
        21: sentence(1, 60),
        22: f"{sentence(2, 60)}\n{sentence(22, 9)}",
        23: f"{sentence(3, 60)} more",
        24: f"{sentence(24, 30)} {sentence(99, 20)}",
    }
    examples = {
        doc_id: sentence(doc_id, 60).replace(" ", " " if doc_id < 8 else "### ")
        for doc_id in range(12)
    }
    edge_cases = [
        (30, None),
        (31, ""),
        (None, sentence(32, 9)),
        (33, sentence(33, 30_000)),
        *[(34, sentence(34, 9))] * 2,
    ]
    labels = [(doc_id, int(doc_id < 8)) for doc_id in examples] + [(31, 1)]
    write_corpus(
        folder,
        [*examples.items(), *stage_cases.items(), *edge_cases],
        labels,
        [(1, sentence(99, 20)), (2, None)],
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, folder)
    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in stage_inputs
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{8, 9, 10, 11, 20}, {21}, {23}, {24}]
    assert all(df.dtypes == list(DOCUMENTS_SCHEMA.items()) for df in stage_inputs)
    assert_rows_equal(
        stage_inputs[-1].filter("doc_id = 22"),
        [(22, sentence(22, 9), None, len(sentence(22, 9)), "extra")],
    )
    expected_ids = [*range(8), 22, *[doc_id for doc_id, _ in edge_cases]]
    assert_rows_equal(
        encoded_df.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id in expected_ids],
    )


def test_empty_corpus_returns_empty_result(spark, folder):
    write_corpus(folder, [], [], [])
    assert corpus_pipeline.run(spark, folder).isEmpty()
