"""Test personal data (PII) detection. All addresses, numbers and credentials here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from barloom.llm import personal_data
from barloom.llm.personal_data import (
    find_candidate_spans,
    find_strict_spans,
    find_personal_data,
    generate_synthetic_annotations,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_rows, sample_tables_dir

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield (kind, *match.span())


@pytest.fixture(scope="module")
def detector(spark):
    return personal_data.train_detector(generate_synthetic_annotations(spark))


def test_strict_spans_match_reference_patterns():
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        "0",
        "1.",
        "0025",
        "256",
        "4111 1111",
        "1111",
        "é",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=20))
        assert list(find_strict_spans(text)) == list(reference_spans(text)), text
        seen_kinds.update(span.kind for span in find_strict_spans(text))
    assert seen_kinds == set(REFERENCE_PATTERNS)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1", "a@", "@a.", "a:", "a-", "A1", "a at "]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    list(find_strict_spans(unit * 100_000)), list(find_candidate_spans(unit * 100_000))
    assert time.process_time() - start_time < 5


def test_prefilter_matches_every_text_with_candidate_spans():
    rng = random.Random(2)
    fragments = [
        "kim",
        "é",
        "Beef",
        " ",
        ".",
        ":",
        " at ",
        " AT ",
        "(at)",
        " dot ",
        "[dot]",
        " (DOT) ",
        "-",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(40_000)]
    candidate_texts = [text for text in texts if any(find_candidate_spans(text))]
    assert (
        len(candidate_texts) > 200
        and pc.all(
            pc.match_substring_regex(candidate_texts, personal_data.PREFILTER_PATTERN)
        ).as_py()
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = personal_data.fit_boosted_trees(
        features[:2_000], labels[:2_000], rounds=20, depth=3
    )
    assert ((trees.margins(features[2_000:]) > 0) == labels[2_000:]).mean() > 0.96


def test_redaction_depends_on_format_and_context(spark, detector):
    digest = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    redactions = {
        "🙂 kim@mail.example.org, 10.0.0.1 or +44 20 7946 0000.": "🙂 [EMAIL], [IP] or [PHONE].",
        "Pay with 4111 1111 1111 1111 today": "Pay with [CARD] today",
        "Write to kim [at] example [dot] org": "Write to [EMAIL]",
        "Call (415) 555-0134 now": "Call [PHONE] now",
        "SSN 900-12-3456": "SSN [NATIONAL_ID]",
        "IBAN DE00 1234 5678 1234 5678 90.": "IBAN [IBAN].",
        "from 2001:db8:85a3::8a2": "from [IP]",
        f'token = "{digest}"': 'token = "[SECRET]"',
        "+1 555 010 0000 4111@example.org": "[PHONE]",
        "call 415-555-0134 415-555-0199 now": "call [PHONE] [PHONE] now",
        "email kim at example.com now": "email [EMAIL] now",
        "server dead:beef::cafe is up": "server [IP] is up",
    }
    non_pii_texts = [
        f"commit {digest}",
        "order 415-555-0134",
        "on 2021-03-14 at 12:30:45",
        "pi is 3.14159265",
        "1914-2018",
    ]
    non_pii_texts += [
        f"the file's SHA-1 is {digest}",
        "request 123e4567-e89b-12d3-a456-42661417400f failed",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    result_df = find_personal_data(
        documents(spark, list(enumerate(expected))), detector
    )
    assert {row.text: row.redacted for row in result_df.collect()} == expected


def test_number_failing_luhn_check_is_redacted_only_with_card_context(spark, detector):
    redactions = {
        "my card 4111 1111 1111 1112 is": "my card [CARD] is",
        "and so 4111.1111.1111.1111 is": "and so [CARD] is",
        "and so 3782 822463 10005 is": "and so [CARD] is",
    }
    non_pii_texts = [
        "and so 4111111111111112 is",
        "and so 5111 1111 1111 1112 is",
        "tracking 0919255729746466",
    ]
    expected = redactions | {text: text for text in non_pii_texts}
    result_df = find_personal_data(
        documents(spark, list(enumerate(expected))), detector
    )
    assert {row.text: row.redacted for row in result_df.collect()} == expected


def test_precision_and_recall_on_unseen_sentences(spark, detector):
    unseen_df = generate_synthetic_annotations(spark, 8_000).exceptAll(
        generate_synthetic_annotations(spark)
    )
    n_correct = n_predicted = n_expected = 0
    for row in find_personal_data(
        unseen_df.withColumn("truth", col("spans")), detector
    ).collect():
        spans = {tuple(span)[:3] for span in row.spans}
        n_correct = n_correct + len(spans & set(row.truth))
        n_predicted = n_predicted + len(spans)
        n_expected = n_expected + len(row.truth)
    assert (
        n_expected > 900
        and n_correct / n_predicted > 0.95
        and n_correct / n_expected > 0.95
    )


def test_edge_case_rows_are_unchanged(spark, detector):
    rows = find_personal_data(documents(spark, EDGE_CASE_TEXTS), detector).collect()
    assert [(row.doc_id, row.redacted, row.spans) for row in rows] == [
        (*row, []) for row in EDGE_CASE_TEXTS
    ]
    assert find_personal_data(documents(spark, []), detector).collect() == []


def test_span_digests_match_reference_on_sample_corpus(spark):
    data_dir = sample_tables_dir("sf0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = collect_rows(personal_data.personal_data_spans(spark, data_dir))
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_PATTERNS
        )
