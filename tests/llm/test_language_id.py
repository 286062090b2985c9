"""Tests for language identification."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm import language_id
from tallyward.llm.queries import document_languages
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_documents_df

# Synthetic languages with distinct syllables but mostly overlapping alphabets.
SYLLABLES = {
    "aa": "ka ri to na me",
    "bb": "ak ir ot an em",
    "cc": "kri tra mon ek i",
    "dd": "kk rr tto nna e",
    "ee": "ко ри то на ме",
    "ff": "山 川 の 日 は",
    "gg": "ki ra te no ma",
}


def random_sentence(lang, seed, num_words=30):
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def predict_languages(spark, model, texts):
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", language_id.predict_language(model).alias("verdict")
    )
    return [row.verdict for row in predictions_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def training_rows():
    rows = [
        (random_sentence(lang, seed), lang) for lang in SYLLABLES for seed in range(12)
    ]
    return [
        *rows,
        rows[0],
        (None, "aa"),
        ("123", "digits"),
        (random_sentence("aa", 99), None),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return language_id.fit(make_labelled_df(spark, training_rows), max_examples=2000)


def test_identifies_unseen_texts_in_all_languages(spark, model):
    assert model.languages == sorted(SYLLABLES)
    expected = [lang for lang in SYLLABLES for _ in range(5)]
    predictions = predict_languages(
        spark,
        model,
        [random_sentence(lang, 100 + i) for i, lang in enumerate(expected)],
    )
    assert [pred.lang for pred in predictions] == expected
    assert all(0.8 < pred.score <= 1 and not pred.ambiguous for pred in predictions)


def test_long_text_is_not_truncated(spark, model):
    (pred,) = predict_languages(
        spark,
        model,
        [f"{random_sentence('aa', 0, 20_000)} {random_sentence('bb', 0, 200_000)}"],
    )
    assert pred.lang == "bb"


def test_texts_without_letters_are_undetermined_and_unknown_scripts_ambiguous(
    spark, model
):
    texts = [None, "", "12 — 😀 !", "ש", random_sentence("cc", 50)]
    *non_alpha_preds, unknown_script_pred, _ = predict_languages(spark, model, texts)
    assert {tuple(pred) for pred in non_alpha_preds} == {("und", 0.0, None, False)}
    assert unknown_script_pred.ambiguous and unknown_script_pred.lang in SYLLABLES
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (None, texts[-1]), (4, texts[-1])]
    )
    identified_df = language_id.drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert collect_sorted_rows(identified_df, "doc_id") == [(None,), (4,), (4,)]


def test_model_is_independent_of_row_order(spark, model, training_rows):
    retrained = language_id.fit(
        make_labelled_df(spark, training_rows[::-1]).repartition(5), max_examples=2000
    )
    assert np.array_equal(retrained.weights, model.weights)


@pytest.mark.parametrize("count", [4, 5, 7, 40])
def test_decoding_corrects_bit_errors(count):
    codewords = language_id.generate_codewords(count)
    correctable_bits = (language_id.separation(codewords) - 1) // 2
    margins = 3.0 * codewords
    margins[:, :correctable_bits] *= -1
    uniform_model = language_id.LanguageModel(
        [], codewords, None, np.full(codewords.shape, 1 / codewords.shape[1])
    )
    assert correctable_bits >= 1
    assert uniform_model.decode(margins).argmax(axis=1).tolist() == list(range(count))


def test_handles_single_language_and_empty_training_sets(spark):
    single_lang_model = language_id.fit(make_labelled_df(spark, [("some words", "xx")]))
    assert tuple(predict_languages(spark, single_lang_model, ["other"])[0]) == (
        "xx",
        1.0,
        None,
        False,
    )
    empty_model = language_id.fit(make_labelled_df(spark, []))
    assert tuple(predict_languages(spark, empty_model, ["other"])[0]) == (
        "und",
        0.0,
        None,
        False,
    )
    assert predict_languages(spark, empty_model, []) == []
    assert (
        language_id.drop_unidentified(
            make_documents_df(spark, ["a", "1"]), empty_model
        ).count()
        == 1
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.97
    )
