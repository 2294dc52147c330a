"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from barloom.llm.byte_pairs import StreamDecoder, load_ranks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def write_inputs(spark, data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, prose(777, 20))], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out_dir):
    clean_rows = [
        (100 + n, prose(100 + n, 40, lang), lang)
        for n, lang in enumerate(["north", "south"] * 60)
    ]
    dirty_rows = [
        (300, "Это совсем другой язык"),
        (301, clean_rows[0][1].replace(" ", "\n")),
        (302, f"{prose(302)} {prose(777, 20)} {prose(303)}"),
        (303, f"{prose(304)} kim@example.org"),
    ]
    docs = documents(
        spark,
        [row for row in EDGE_CASE_TEXTS if row[0] not in (5, 7)]
        + clean_rows
        + dirty_rows,
    )
    write_inputs(spark, tmp_path, docs)
    token_rows = corpus_pipeline.run(spark, str(tmp_path), out_dir).collect()

    input_ids = Counter(row.doc_id for row in docs.collect())
    dropped_ids = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = spark.read.parquet(f"{out_dir}/{name}")
        rows = stage_output.collect()
        assert stage_output.dtypes == docs.dtypes and {
            value for row in rows for value in row[5:]
        } == {"extra"}
        output_ids = Counter(row.doc_id for row in rows)
        assert not output_ids - input_ids
        dropped_ids.append(input_ids - output_ids)
        input_ids = output_ids
    assert dropped_ids == [
        Counter(ids) for ids in ([1, 2, 3, 4, 300], [8, None, 2**40, 301], [302], [])
    ]

    redacted = f"{prose(304)} [EMAIL]"
    assert [(row.text, row.n_chars) for row in rows if row.doc_id == 303] == [
        (redacted, len(redacted))
    ]
    decoder = StreamDecoder(load_ranks())
    assert Counter(decoder.feed(row.token_ids) for row in token_rows) == Counter(
        row.text for row in rows
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in token_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, documents(spark, [], clashing=False))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_downstream_stages_handle_null_and_empty_texts_in_isolation(spark, tmp_path):
    docs = documents(spark, [(1, None), (2, ""), (3, prose(3))])
    write_inputs(spark, tmp_path, docs)
    results = [
        stage(spark, docs, str(tmp_path)).orderBy("doc_id").collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert [row.doc_id for row in results[0]] == [1, 3] and results[1] == results[
        2
    ] == docs.collect()
    assert [(row.token_ids, row.round_trip) for row in results[3][:2]] == [
        ([], True)
    ] * 2
