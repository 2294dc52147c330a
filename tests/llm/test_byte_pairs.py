"""Tests comparing the BPE transducer with tiktoken, and the stream decoder with Python's UTF-8 decoder."""

from __future__ import annotations

import hashlib
import random
from array import array

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import byte_pairs
from barloom.llm.byte_pairs import SPLIT_PATTERN, StreamDecoder, Transducer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import sample_tables_dir

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf1\xf4\xff"


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.load_ranks()


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("seed", range(30))
def test_transducer_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = SINGLE_BYTES | {token: 256 + index for index, token in enumerate(tokens)}
    transducer = Transducer(ranks)
    reference_encode = make_tiktoken_encoder(ranks, ".+")
    for length in range(1, 80):
        piece = "".join(rng.choices("abc", k=length))
        assert array("i", transducer.encode(piece)).tolist() == reference_encode(piece)


def test_word_splitting_does_not_change_tokens(ranks):
    rng = random.Random(2)
    whitespace = [char for char in map(chr, range(0x3001)) if char.isspace()]
    pieces = [
        *" " * 8,
        "\n",
        "'",
        "s",
        "ll",
        "the",
        "Z",
        "7",
        ".",
        "[",
        "`",
        "@",
        "é",
        "…",
        "\x7f",
    ]
    texts = [
        "".join(rng.choices([*pieces, rng.choice(whitespace)], k=rng.randrange(9)))
        for _ in range(20_000)
    ]
    actual = byte_pairs.encode_batch(
        pa.array(texts), byte_pairs.build_encoding_cache(ranks)
    )
    assert actual.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))
    assert byte_pairs.encode_batch(
        pa.array([None, ""]), byte_pairs.build_encoding_cache(ranks)
    ).to_pylist() == [[], []]


def test_lookahead_and_memory_stay_bounded(ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "TABLE_BYTES", 30_000)
    transducer = Transducer(ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    for piece in (
        "".join(random.Random(0).choices("etaoin", k=5_000)),
        "a" * 20_000,
        "." * 20_000,
    ):
        assert array("i", transducer.encode(piece)).tolist() == reference_encode(piece)
        assert (
            len(transducer.transitions) <= 500
            and max(map(len, transducer.transitions)) <= 64
        )


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.lists(st.sampled_from(EDGE_BYTES), max_size=4)))
def test_chunked_decoding_matches_one_shot_decoding(chunks):
    decoder = StreamDecoder(SINGLE_BYTES)
    text = "".join([*map(decoder.feed, chunks), decoder.finish()])
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_decoder_emits_character_on_its_last_byte():
    decoder = StreamDecoder(SINGLE_BYTES)
    assert [decoder.feed([byte]) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(0)
    alphabet = [
        *map(chr, [*range(256), *range(0x2000, 0x2030), 0x180E, 0x3000, 0xFEFF]),
        "漢",
        "🙂",
        "'ll",
        "  ",
        "²",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + [(n, "".join(rng.choices(alphabet, k=200))) for n in range(100)]
        + [(0, "<|endoftext|>")]
    )
    encoded = byte_pairs.encode_texts(documents(spark, texts), ranks)
    rows = byte_pairs.decode_tokens(encoded, ranks).collect()
    reference_encode = make_tiktoken_encoder(ranks)
    assert [(row.token_ids, row.decoded) for row in rows] == [
        (reference_encode(text or ""), text or "") for _, text in texts
    ]
    assert (
        byte_pairs.encode_texts(documents(spark, []), ranks, decode=True).collect()
        == []
    )


def test_decode_handles_null_and_unknown_token_ids(spark):
    encoded = spark.createDataFrame(
        [(None,), ([97, None, -4, 999, 0xC3],)], "token_ids array<int>"
    )
    decoded = [
        row.decoded for row in byte_pairs.decode_tokens(encoded, SINGLE_BYTES).collect()
    ]
    assert decoded == ["", "a" + "\N{REPLACEMENT CHARACTER}" * 4]


def test_sample_corpus_digests_match_tiktoken(spark, ranks):
    data_dir = sample_tables_dir("sf0.001")
    reference_encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        token_ids = reference_encode(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc.text)
        ]
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert sorted(
        map(tuple, byte_pairs.token_round_trip(spark, data_dir).collect())
    ) == sorted(expected)
