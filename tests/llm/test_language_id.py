"""Tests for string-kernel language identification."""

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import queries
from farebox.llm.language_id import KernelBasis, ngram_presence, train_language_model
from farebox.operators.frames import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.texts import with_conflicting_columns

DOCUMENTS_SCHEMA = {"text": "string", "lang": "string"}
ENGLISH = "the weather is thick with thunder"
GREEK = "ο καιρός είναι καλός σήμερα"


def test_kernel_equals_normalized_shared_ngram_count():
    def get_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }

    ngram_indices = np.flatnonzero(ngram_presence(["banana"], 3))
    basis = KernelBasis(
        3, ngram_indices, np.full((len(ngram_indices), 1), len(ngram_indices) ** -0.5)
    )
    texts = ["banana", "bandana nanana", "é😀"]
    expected = [
        len(get_ngrams(text) & get_ngrams("banana"))
        / (len(get_ngrams(text)) * len(get_ngrams("banana"))) ** 0.5
        for text in texts
    ]
    assert basis.products(pa.array(texts)).ravel() == pytest.approx(expected)


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_column):
    languages = sample_column("documents", "lang")
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    assert len(predictions) == len(languages) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_ignores_invalid_training_rows_and_predicts_edge_cases(spark, docs):
    examples = [
        *[(ENGLISH, "en")] * 50,
        (GREEK, "el"),
        (None, "xx"),
        ("12 34", "xx"),
        ("unlabelled", None),
    ]
    model = train_language_model(
        with_conflicting_columns(
            create_local_df(spark, examples, DOCUMENTS_SCHEMA), "rank", "draw"
        )
    )
    assert model.languages == ["el", "en"]
    input_df = docs(
        None,
        "",
        "12 + 3",
        "THE THUNDER",
        "1 " * 1_200_000 + GREEK,
        (None, GREEK),
        (None, GREEK),
    )
    predictions_df = model.predict(
        with_conflicting_columns(input_df, "lang_pred", "score")
    )
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0"),
        [
            (0, "und", False),
            (1, "und", False),
            (2, "und", False),
            (3, "en", True),
            (4, "el", True),
        ]
        + [(None, "el", True)] * 2,
    )
    assert model.predict(docs()).isEmpty()


def test_empty_training_set_predicts_undetermined(spark, docs):
    model = train_language_model(create_local_df(spark, [], DOCUMENTS_SCHEMA))
    assert_rows_equal(
        model.predict(docs(ENGLISH)).select("lang_pred", "score"), [("und", 0.0)]
    )


def test_ties_are_broken_alphabetically(spark, docs):
    model = train_language_model(
        create_local_df(spark, [(ENGLISH, "b"), (ENGLISH, "a")], DOCUMENTS_SCHEMA)
    )
    assert model.predict(docs(ENGLISH)).first().lang_pred == "a"
