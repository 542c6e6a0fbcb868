import zlib

import numpy as np
import pytest

from searchlake.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from searchlake.llm.queries import document_languages
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_rows,
    settings,
    read_table_rows,
)

# Synthetic languages. The last uses two scripts, so a single centroid cannot fit it well.
ALPHABETS = [("aa", "aeiklmn"), ("bb", "ouprstv"), ("cc", "абвгде"), ("cc", "αβγδεζ")]
LABELLED_DOCS = [
    (i, generate_text(i, 60, ALPHABETS[i % 4][1]), ALPHABETS[i % 4][0])
    for i in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [*LABELLED_DOCS, (None, None, "dd"), (1, "123", "ee"), (2, "zzz", None)],
        )
    )


def test_identifies_language_of_unseen_texts(spark, model):
    unseen_rows = [
        (i, generate_text(i, 30, ALPHABETS[i % 4][1]).upper(), "wrong")
        for i in range(1000, 1040)
    ]
    predictions_df = identify_languages(documents(spark, unseen_rows), model).drop(
        "score"
    )
    assert_same_rows(
        predictions_df, [(i, ALPHABETS[i % 4][0], False) for i in range(1000, 1040)]
    )
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("cc") > 1
    )


def test_rejects_out_of_distribution_and_non_alphabetic_texts(spark, model):
    docs_df = documents(
        spark,
        list(
            enumerate(
                [
                    generate_text(0, 60, "aeiklmn"),
                    generate_text(1, 60, "漢字仮名文"),
                    "12 + 3",
                    "",
                    None,
                ]
            )
        ),
    )
    predictions = sorted(collect_rows(identify_languages(docs_df, model)))
    assert predictions[1][1] in model.languages and predictions[1][3]
    assert [row[1:] for row in predictions[2:]] == [("und", 0.0, True)] * 3
    assert_same_rows(
        filter_identified_documents(docs_df, model), docs_df.filter("doc_id = 0")
    )


def test_predictions_are_independent_of_batch_size(spark, model):
    batched_predictions = collect_rows(
        identify_languages(documents(spark, make_edge_case_rows()), model)
    )
    assert len(batched_predictions) == len(make_edge_case_rows()) and all(
        0 <= row[2] <= 1 for row in batched_predictions
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_same_rows(
            identify_languages(documents(spark, make_edge_case_rows()), model),
            batched_predictions,
        )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(0, 20, 'aeiklmn')} {'- ' * 100_000} {generate_text(1, 500, 'ouprstv')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_training_sample_is_independent_of_row_order(spark):
    forward_model, reversed_model = (
        fit_language_model(documents(spark, rows), 2, 60)
        for rows in (LABELLED_DOCS, LABELLED_DOCS[::-1])
    )
    assert np.array_equal(
        forward_model.centroids, reversed_model.centroids
    ) and np.array_equal(forward_model.usual_cosine, reversed_model.usual_cosine)


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    assert {
        row.lang_pred
        for row in identify_languages(docs_df, fit_language_model(docs_df)).collect()
    } == {"mm"}


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert not identify_languages(documents(spark, []), empty_model).collect()
    assert collect_rows(
        identify_languages(documents(spark, [(1, "words")]), empty_model)
    ) == [(1, "und", 0.0, True)]


def test_held_out_accuracy_on_sample_data(spark):
    labels = {
        row[0]: row[2] for row in read_table_rows(get_data_dir("sf0.01"), "documents")
    }
    predictions = document_languages(spark, get_data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in held_out]) < 0.03
