"""Test quality rules against a pure-Python reference, and the ordinal model on held-out ratings."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from barloom.llm import quality_model, quality_rules
from barloom.llm.quality_rules import (
    POLICIES,
    ablate_rules,
    apply_policy,
    evaluate_rules,
    rule_mask,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, collect_rows, sample_tables_dir


def reference_measurements(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "top_word_count": max(Counter(words).values(), default=0),
    }


def test_measurements_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "<|>", " ", " ", "\n", "\r\n", "\t", "\x1c"]
    texts = EDGE_CASE_TEXTS + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    expected = [reference_measurements(*row) for row in texts]
    assert_same_rows(
        evaluate_rules(documents(spark, texts)).select(*expected[0]), expected
    )


def test_policies_and_ablations_use_only_rule_bitmask(spark):
    texts = [
        prose(1),
        prose(2, 49),
        prose(3).replace(" ", "# "),
        prose(4).upper(),
        prose(5, 20).upper(),
        None,
    ]
    rule_results_df = evaluate_rules(documents(spark, list(enumerate(texts)))).cache()
    failed_rules_by_doc = {
        row.doc_id: row.failed_rules for row in apply_policy(rule_results_df).collect()
    }
    assert [failed_rules_by_doc[n] for n in range(6)] == [
        [],
        ["too_short"],
        ["symbols"],
        ["shouting"],
        ["too_short", "shouting"],
        ["too_short"],
    ]
    assert {
        row.doc_id for row in apply_policy(rule_results_df, "v1").collect() if row.kept
    } == {0, 2, 3}

    report = {
        (row.policy, row.rule): tuple(row)[2:]
        for row in ablate_rules(rule_results_df).collect()
    }
    assert len(report) == sum(map(len, POLICIES.values()))
    assert report["v2", "too_short"] == (1, 3, 2, 49, rule_mask(["too_short"]))
    assert report["v2", "shouting"] == (1, 2, 1, 80, rule_mask(["shouting"]))
    assert report["v1", "too_short"][:4] == (3, 3, 3, 69)
    assert ablate_rules(evaluate_rules(documents(spark, []))).count() == 0


def test_verdicts_match_sql_on_sample_corpus(spark, out_dir):
    data_dir = sample_tables_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.execute(quality_rules.BASE_MEASUREMENTS_SQL).df()
    verdicts_df = quality_rules.quality_verdicts(spark, data_dir, out_dir)
    assert_same_rows(verdicts_df.select(*expected.columns), expected)
    labelled_pdf = verdicts_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert (
        labelled_pdf["kept"]
        == ((labelled_pdf["quality"] == 1) & ~labelled_pdf["base_failed"])
    ).all()


def test_ordinal_model_recovers_held_out_grades(spark):
    prefix_by_grade = {1: "SPAM!! " * 30, 2: "dull " * 3, 4: "", 5: "lucid " * 3}
    grades = {100 + n: list(prefix_by_grade)[n % 4] for n in range(400)}
    docs_df = documents(
        spark,
        EDGE_CASE_TEXTS
        + [(n, prefix_by_grade[grade] + prose(n, 30)) for n, grade in grades.items()],
    )
    edge_case_ratings = [(None, 1), (2, None), (99, 3), (103, 5), (103, 5)]
    ratings_df = spark.createDataFrame(
        [*list(grades.items())[:320], *edge_case_ratings], "doc_id bigint, grade int"
    )

    model = quality_model.train_quality_model(docs_df, ratings_df)
    assert model.grades == (1, 2, 4, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    graded_rows = collect_rows(
        quality_model.grade_documents(docs_df, model, min_grade=3)
    )
    assert len(graded_rows) == len(EDGE_CASE_TEXTS) + 400
    assert all(
        1 <= row["expected_grade"] <= 5 and 0 <= row["tail_probability"] <= 1
        for row in graded_rows
    )
    assert {row["score"] for row in graded_rows if not row["text"]} == {0}
    for row in graded_rows:
        if row["doc_id"] in range(420, 500):
            assert row["expected_grade"] == pytest.approx(
                grades[row["doc_id"]], abs=0.5
            )
            assert row["kept"] == (grades[row["doc_id"]] >= 3)
        tail_probs = [
            1,
            *(
                1 / (1 + math.exp(min(threshold - row["score"], 500)))
                for threshold in model.thresholds
            ),
            0,
        ]
        grade_probs = [tail_probs[index] - tail_probs[index + 1] for index in range(4)]
        assert row["expected_grade"] == pytest.approx(
            math.sumprod(grade_probs, model.grades)
        )
        assert row["tail_probability"] == pytest.approx(sum(grade_probs[2:]), abs=1e-12)

    # Synthetic junk text is rejected even when min_grade accepts every grade.
    consonants = " ".join(
        "".join(random.Random(n).choices("bcdfghjklmnpqrstvwxz", k=6))
        for n in range(200)
    )
    junk_df = documents(
        spark, list(enumerate([None, " ", "?!", "x", "a" * 5_000, consonants]))
    )
    assert not any(
        row.kept
        for row in quality_model.grade_documents(junk_df, model, min_grade=1).collect()
    )


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, None, True)), ([(8, 1)], (1, 0, False))]
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model = quality_model.train_quality_model(
        docs_df, spark.createDataFrame(ratings, "doc_id bigint, grade int")
    )
    for row in quality_model.grade_documents(docs_df, model, 2).collect():
        assert (row.expected_grade, row.tail_probability) == expected[:2]
        assert row.kept == (expected[2] and row.doc_id not in (1, 2, 3))
    assert quality_model.grade_documents(documents(spark, []), model, 2).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = sample_tables_dir("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labelled_pdf = (
        quality_model.document_grades(spark, data_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    retention_rates = (
        labelled_pdf[labelled_pdf["held_out"]]
        .groupby(["quality", "toxic"])["kept"]
        .mean()
    )
    assert (
        retention_rates[1, 0] > 0.98
        and retention_rates[0, 0] < 0.05
        and retention_rates[1, 1] < 0.03
    )
