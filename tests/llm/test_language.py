"""Test language identification on held-out texts."""

from __future__ import annotations

import re
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from barloom.llm import language
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, prose
from tests.support import sample_tables_dir


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (100 + n, prose(n, 30, lang), lang) for n in range(100) for lang in SYLLABLES
    ]
    rows_without_letters = [(50, None, "void"), (51, "7", "void")]
    return language.train_language_model(
        documents(spark, EDGE_CASE_TEXTS + labelled_rows + rows_without_letters)
    )


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    texts = [
        (1, prose(900, 8)),
        (2, prose(901, 8, "south").upper()),
        (3, "Это совсем другой язык"),
        (4, "日本語の文章"),
    ]
    predictions = {
        row.doc_id: row
        for row in language.identify_language(documents(spark, texts), model).collect()
    }
    assert model.languages == ("north", "south")
    assert [predictions[n].lang_pred for n in (1, 2)] == ["north", "south"]
    assert [predictions[n].kept for n in (1, 2, 3, 4)] == [True, True, False, False]


def test_prediction_uses_full_text(spark, model):
    text = prose(1, 3_000) + " " + prose(2, 30_000, "south")
    assert (
        language.identify_language(documents(spark, [(1, text, "north")]), model)
        .first()
        .lang_pred
        == "south"
    )


def test_handles_edge_case_rows(spark, model):
    predictions = language.identify_language(
        documents(spark, EDGE_CASE_TEXTS), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 and row.tokens == "extra" for row in predictions
    )
    assert {
        (row.doc_id, row.score, row.kept)
        for row in predictions
        if row.lang_pred == "und"
    } == {(doc_id, 0, False) for doc_id in (1, 2, 3, 4)}


def test_model_trained_without_labels_rejects_only_texts_without_letters(spark):
    model = language.train_language_model(documents(spark, []))
    predictions = language.identify_language(
        documents(spark, EDGE_CASE_TEXTS), model
    ).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("und", 0)}
    assert {row.doc_id for row in predictions if not row.kept} == {1, 2, 3, 4}


def test_model_trained_on_few_documents_keeps_training_rows(spark):
    docs_df = documents(
        spark,
        [
            (n, prose(n, 40, lang), lang)
            for n, lang in enumerate(["north", "north", "south"])
        ],
    )
    predictions = language.identify_language(
        docs_df, language.train_language_model(docs_df)
    ).collect()
    assert all(row.kept and row.lang_pred == row.lang for row in predictions)


def test_many_languages_share_fixed_size_embeddings(spark):
    def to_synthetic_language(text, language_index):
        """Shift the letters of a "north" text into a language-specific range of Han characters."""
        return "".join(
            char if char == " " else chr(0x4E00 + 256 * language_index + ord(char))
            for char in text
        )

    texts = [
        (n, to_synthetic_language(prose(n, 20), n % 40), f"made-up-{n % 40}")
        for n in range(440)
    ]
    model = language.train_language_model(documents(spark, texts[:360]))
    predictions = language.identify_language(
        documents(spark, texts[360:]), model
    ).collect()
    assert len(model.languages) == 40 and model.embeddings.nbytes <= 16 << 20
    assert all(row.kept and row.lang_pred == row.lang for row in predictions)


def test_calibration_rejects_low_confidence_misclassifications(spark, model):
    # Mostly "north" texts labelled "south": the model misclassifies them, with lower confidence than on monolingual texts.
    mixed_rows = [
        (n, prose(n, 240) + " " + prose(n, 160, "south"), "south") for n in range(20)
    ]
    monolingual_rows = [(100 + n, prose(n, 60), "north") for n in range(200)]
    docs_df = documents(spark, mixed_rows + monolingual_rows)
    calibrated_model = language.calibrate(model, docs_df, precision=0.999)
    accepted_df = (
        language.identify_language(docs_df, calibrated_model)
        .where(col("kept"))
        .select("doc_id")
    )
    assert sorted(row.doc_id for row in accepted_df.collect()) == list(range(100, 300))


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    data_dir = sample_tables_dir("sf0.01")
    docs_pdf = spark.read.parquet(f"{data_dir}/documents.parquet").toPandas()
    result_pdf = docs_pdf.merge(language.document_languages(spark, data_dir).toPandas())
    assert result_pdf["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf["doc_id"]
    ]
    assert (result_pdf["lang"] == result_pdf["lang_pred"])[
        result_pdf["held_out"]
    ].mean() > 0.99 and result_pdf["kept"].mean() > 0.99

    docs_pdf.assign(
        lang=docs_pdf["lang"].mask(result_pdf["held_out"], "secret")
    ).to_parquet(tmp_path / "documents.parquet")
    rerun_pdf = docs_pdf.merge(
        language.document_languages(spark, str(tmp_path)).toPandas()
    )
    assert rerun_pdf["lang_pred"].equals(result_pdf["lang_pred"]) and np.allclose(
        rerun_pdf["score"], result_pdf["score"]
    )


@pytest.mark.parametrize("noise", [0, 0.03, 0.05, 0.1, 0.3])
def test_label_noise_does_not_raise_threshold(noise):
    rng = np.random.default_rng(1)
    bins = np.arange(199, 139, -1)
    for _ in range(200):
        counts = rng.poisson(np.geomspace(150, 1, len(bins))) + 1
        assert (
            language.find_score_threshold(
                bins, counts, rng.binomial(counts, 1 - noise), 0.98, 0.25
            )
            <= 0.625
        )


def test_keeps_known_languages_and_rejects_unseen_despite_label_noise(spark):
    docs_df = spark.read.parquet(f"{sample_tables_dir('sf0.01')}/documents.parquet")
    wrong_label = (
        when(col("lang") == "en", "de").when(col("lang") == "de", "fr").otherwise("en")
    )
    noisy_label = when(pmod(F.hash("doc_id"), lit(20)) == 0, wrong_label).otherwise(
        col("lang")
    )
    model = language.train_language_model(
        docs_df.where(col("lang") != "es").withColumn("lang", noisy_label)
    )
    retention_rates = (
        language.identify_language(docs_df, model)
        .toPandas()
        .groupby("lang")["kept"]
        .mean()
    )
    assert retention_rates["es"] < 0.1 and retention_rates.drop("es").min() >= 0.98


def test_predictions_match_reference_subword_averaging(spark, model):
    texts = [prose(5, 9), f"{prose(6, 4, 'south')} skar,vin 12".upper()]
    for row in language.identify_language(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        buckets = []
        for word in (
            f" {' '.join(re.findall(r'[^\W\d_]+', word))} "
            for word in row.text.lower().split()
        ):
            ngrams = (
                word[start : start + size]
                for size in range(1, 5)
                for start in range(len(word) - size + 1)
            )
            for ngram in filter(str.strip, ngrams):
                hash_value = 0
                for char in ngram:
                    hash_value = (
                        (hash_value ^ hash_value >> 15 ^ ord(char))
                        * int(language.HASH_MULTIPLIER)
                        % 2**32
                    )
                buckets.append(hash_value >> 32 - language.BUCKET_BITS)
        exp_logits = np.exp(
            model.layer
            @ model.embeddings[:, buckets].mean(axis=1, dtype=float)
            / model.temperature
        )
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert 1 - row.score == pytest.approx(
            1 - exp_logits.max() / exp_logits.sum(), rel=1e-3
        )


def test_tie_selects_first_language_and_empty_input_returns_no_rows(spark, model):
    uniform_model = replace(model, layer=np.zeros_like(model.layer))
    tied_row = language.identify_language(
        documents(spark, [(1, prose(1, 9, "south"))]), uniform_model
    ).first()
    assert (tied_row.lang_pred, tied_row.score, tied_row.kept) == ("north", 0.5, False)
    assert language.identify_language(documents(spark, []), model).collect() == []
