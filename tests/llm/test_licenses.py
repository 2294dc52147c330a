"""Test license scanning against a brute-force block-by-template comparison. All copyright holders are fictional."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from barloom.llm import licenses
from barloom.llm.license_texts import GNU_NOTICE, STANDARD_TEMPLATES, LicenseTemplate
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, uses_python_worker
from tests.support import sample_tables_dir


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010FFFF]+", (text or "").encode().lower().decode()
    )


def reference_matches(text: str | None, templates, min_containment: Fraction):
    """Yield the template index, start offset and containment of each matching block."""
    words = reference_words(text)
    for template_index, template in enumerate(templates):
        template_words = reference_words(template.text)
        for start in (
            range(0, len(words), len(template_words)) if template_words else ()
        ):
            overlap = len(
                set(template_words)
                & set(words[start : start + 2 * len(template_words)])
            )
            if overlap >= min_containment * len(set(template_words)):
                yield template_index, start, overlap / len(set(template_words))


@pytest.mark.parametrize("containment", ["0.55", "0.8", "1"])
def test_filters_return_each_matching_block_exactly_once(spark, containment):
    rng = random.Random(2)
    vocabulary = [f"w{index}" for index in range(40)]

    def random_text(size):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(2, 42)], k=size)
        )

    templates = [
        LicenseTemplate("x", random_text(size)) for size in (0, 1, 3, 5, 5, 8, 13, 30)
    ]
    texts = [
        *((doc_id, random_text(rng.randrange(120))) for doc_id in range(100, 200)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [texts[0], (200, templates[-1].text.upper())]
    min_containment = Fraction(containment)
    expected = sorted(
        (doc_id, *match)
        for doc_id, text in texts
        for match in reference_matches(text, templates, min_containment)
    )
    matches_df = licenses.find_matching_blocks(
        documents(spark, texts), templates, float(containment)
    )
    assert (
        sorted(row[:4] for row in matches_df.collect()) == expected
        and len(expected) > 100
    )


def test_distinguishes_similar_licenses_at_any_offset(spark):
    reworded_notice = (
        GNU_NOTICE.format("GNU Lesser General Public License")
        .replace("program", "tool")
        .replace("3", "2.1")
    )
    labels_by_notice = {
        reworded_notice.replace(" the ", "\n * the "): ["lgpl"],
        "Licensed under the GNU Affero General Public License": ["agpl"],
        "(c) Nobody Ltd. ALL RIGHTS RESERVED. SPDX-License-Identifier: BSD-3-Clause": [
            "all-rights-reserved",
            "bsd",
        ],
        "Released under the ISC License.": ["isc"],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa"],
        "All of my rights were kept, and a table was reserved": [],
    }
    cases = [(notice, offset) for notice in labels_by_notice for offset in range(12)]
    texts = [
        (doc_id, f"{prose(1, offset)} {notice} {prose(2)}")
        for doc_id, (notice, offset) in enumerate(cases)
    ]
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == [
        labels_by_notice[notice] for notice, _ in cases
    ]
    assert 0.8 < rows[0].score < 1 and rows[-1].score == 0


def test_document_licenses_match_reference_for_each_row(spark, tmp_path):
    texts = (
        spark.read.parquet(f"{sample_tables_dir('sf0.001')}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    texts += [
        *EDGE_CASE_TEXTS,
        (9, "cc BY cc_by; MIT\nlicense, mit licenseé"),
        (None, f"{prose(3, 9_000)} apache-license"),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text in texts:
        words = reference_words(text)
        ngrams = [
            (start, " ".join(words[start : start + size]))
            for size in (2, 4)
            for start in range(len(words) - size + 1)
        ]
        labels_by_offset = {
            start: licenses.LICENSE_NAME_PHRASES[phrase]
            for start, phrase in ngrams
            if phrase in licenses.LICENSE_NAME_PHRASES
        }
        score = max(
            (
                match[2]
                for match in reference_matches(text, STANDARD_TEMPLATES, Fraction(4, 5))
            ),
            default=0.0,
        )
        offset_range = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_offset),
                *offset_range,
                ",".join(sorted(set(labels_by_offset.values()))),
                score,
            )
        )
    result_df = licenses.document_licenses(spark, str(tmp_path))
    rows = result_df.collect()
    assert sorted((row[:6] + row[7:] for row in rows), key=str) == sorted(
        expected, key=str
    ) and not uses_python_worker(result_df)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )


def test_handles_empty_documents_templates_and_phrases(spark):
    assert licenses.scan_licenses(documents(spark, [])).collect() == []
    result_df = licenses.scan_licenses(
        documents(spark, [(1, "MIT License")]), templates=[], phrases={}
    )
    assert result_df.collect() == [(1, 2, [], [], [], 0)]
