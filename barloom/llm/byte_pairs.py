"""Byte-level byte-pair encoding (BPE) using a finite-state transducer, with streaming decoding.

No merge crosses a final token boundary, so the bytes on each side of a boundary can be encoded independently. The
encoder therefore only buffers the bytes since the last confirmed boundary, and its lookahead is bounded by the
vocabulary, not the text (Berglund and van der Merwe, 2023). Those pending bytes are the transducer's state. There
are too many states to enumerate, so each transition is computed lazily on first use.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size
from pyspark.sql.types import StructType

from barloom.llm.text_arrays import get_bytes_and_offsets, row_slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenisation pattern for that vocabulary. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

# A cache is cleared when it reaches this size. This bounds worker memory and does not affect results.
TABLE_BYTES = 32 << 20
ID_BYTES, DECODE_CHUNK = 4, 65_536

# State machine for well-formed UTF-8, from the Unicode standard: each state's accepted byte ranges and next states.
UTF8_STATES = {
    "ready": [
        (0x00, 0x7F, "ready"),
        (0xC2, 0xDF, "needs_1"),
        (0xE0, 0xE0, "after_e0"),
        (0xE1, 0xEC, "needs_2"),
        (0xED, 0xED, "after_ed"),
        (0xEE, 0xEF, "needs_2"),
        (0xF0, 0xF0, "after_f0"),
        (0xF1, 0xF3, "needs_3"),
        (0xF4, 0xF4, "after_f4"),
    ],
    "needs_1": [(0x80, 0xBF, "ready")],
    "needs_2": [(0x80, 0xBF, "needs_1")],
    "needs_3": [(0x80, 0xBF, "needs_2")],
    "after_e0": [(0xA0, 0xBF, "needs_1")],
    "after_ed": [(0x80, 0x9F, "needs_1")],
    "after_f0": [(0x90, 0xBF, "needs_2")],
    "after_f4": [(0x80, 0x8F, "needs_2")],
}
UTF8_STEPS = {
    (state, byte): next_state
    for state, ranges in UTF8_STATES.items()
    for low, high, next_state in ranges
    for byte in range(low, high + 1)
}


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a vocabulary with one base64 token and rank per line, by default ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class BoundedCache(dict):
    """Cache that computes each entry on first access and clears itself once it reaches ``TABLE_BYTES``."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute, self.size = compute, 0

    def __missing__(self, key: bytes | str) -> bytes | int:
        value = self.compute(key)
        if self.size >= TABLE_BYTES:
            self.clear()
            self.size = 0
        self[key] = value
        self.size += sys.getsizeof(key) + sys.getsizeof(value)
        return value


class Transducer:
    """BPE encoder that emits each token as soon as no later byte can change it. Tokens are packed 32-bit ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self.outputs, self.transitions = BoundedCache(self.merge), BoundedCache(
            self.determinise
        )

    def merge(self, pending: bytes) -> bytes:
        """Encode bytes that end at a token boundary, merging the lowest-ranked pair first and the leftmost on ties."""
        parts = [pending[i : i + 1] for i in range(len(pending))]
        while len(parts) > 1:
            pair_ranks = [
                self.ranks.get(left + right, sys.maxsize)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(pair_ranks)) == sys.maxsize:
                break
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
        return array("i", map(self.ranks.__getitem__, parts)).tobytes()

    def determinise(self, pending: bytes) -> int:
        """Return how many bytes of ``pending`` (a state plus one byte) to emit. The rest form the next state.

        The latest token boundary is either at the end or at any position where the suffix is a prefix of a longer
        token. A non-deterministic transducer would guess the position; this one emits the token prefix common to
        all candidates.
        """
        common_prefix = self.outputs[pending]
        for boundary in range(len(pending)):
            while pending[boundary:] in self.unfinished and not self.outputs[
                pending[:boundary]
            ].startswith(common_prefix):
                common_prefix = common_prefix[:-ID_BYTES]
        return sum(map(self.lengths.__getitem__, array("i", common_prefix)))

    def encode(self, piece: str) -> bytes:
        """Encode one match of the split pattern in linear time. A match in the vocabulary maps directly to its id."""
        data = piece.encode()
        if data in self.ranks:
            return self.ranks[data].to_bytes(ID_BYTES, sys.byteorder)
        tokens = []
        state = b""
        transitions = self.transitions
        outputs = self.outputs
        for i in range(len(data)):
            state += data[i : i + 1]
            if emit_length := transitions[state]:
                tokens.append(outputs[state[:emit_length]])
                state = state[emit_length:]
        return b"".join(tokens) + outputs[state]


class StreamDecoder:
    """Incremental decoder from token ids to text that buffers a partial character until its last byte arrives.

    Invalid UTF-8 and out-of-vocabulary ids are replaced with U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.held = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode a chunk of token ids and return the characters it completes."""
        clamped_ids = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self.tokens) - 1
        )
        data = (
            self.held
            + get_bytes_and_offsets(self.tokens.take(clamped_ids))[0].tobytes()
        )
        # A partial character has at most three bytes, and its lead byte resets the state machine from any state.
        state, complete_length = "ready", len(data)
        for i in range(max(len(data) - 3, 0), len(data)):
            if state == "ready" or (state, data[i]) not in UTF8_STEPS:
                state, complete_length = "ready", i
            state = UTF8_STEPS.get((state, data[i]), "ready")
        if state == "ready":
            complete_length = len(data)
        self.held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, replacing a truncated character with U+FFFD, and reset the decoder for a new stream."""
        remaining, self.held = self.held, b""
        return remaining.decode(errors="replace")

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids as a separate stream."""
        texts = []
        for id_list in id_lists:
            ids = id_list.values.fill_null(-1).to_numpy() if id_list.is_valid else []
            chunks = [
                self.feed(ids[start : start + DECODE_CHUNK])
                for start in range(0, len(ids), DECODE_CHUNK)
            ]
            texts.append("".join([*chunks, self.finish()]).encode())
        return pa.array(texts, pa.string())


def build_encoding_cache(ranks: Mapping[bytes, int]) -> BoundedCache:
    """Build a cache from text to packed token ids, so that frequent words are not re-encoded."""
    encode = Transducer(ranks).encode
    split = regex.compile(SPLIT_PATTERN).findall
    return BoundedCache(lambda word: b"".join(map(encode, split(word))))


def encode_batch(texts: pa.Array, cache: BoundedCache) -> pa.Array:
    """Return the token ids of each text, using a cache from ``build_encoding_cache``.

    Two adjacent bytes are often enough to detect the start of a split-pattern match: a space followed by a
    non-whitespace character, or an ASCII letter or digit followed by non-alphanumeric ASCII. Texts are split into
    words at those boundaries, and only the distinct words are looked up individually.
    """
    data, offsets = get_bytes_and_offsets(texts.fill_null(""))
    is_alphanumeric = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    is_non_space = (data > ord(" ")) & ~np.logical_or.reduce(
        [data == lead for lead in WIDE_SPACE_LEADS]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:-1] |= is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
    # The byte after a text's last byte belongs to the next text, so it must not create a boundary in this one.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True

    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    words = words.dictionary_encode()
    packed = pa.array(
        list(map(cache.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))),
        pa.large_binary(),
    )
    ids, id_offsets = get_bytes_and_offsets(packed.take(words.indices))
    return pa.ListArray.from_arrays(
        id_offsets[np.searchsorted(word_offsets, offsets)] // ID_BYTES,
        ids.view(np.int32),
    )


def encode_texts(
    docs_df: DataFrame, ranks: Mapping[bytes, int], decode: bool = False
) -> DataFrame:
    """Add or replace ``token_ids`` by encoding the full ``text`` without special tokens. No shuffle is required.

    If ``decode`` is set, also add the ``decoded`` column as ``decode_tokens`` would, without a second Python worker.
    All rows are preserved regardless of their other columns. A null or empty text produces no tokens.
    """
    # Workers reuse a broadcast across tasks, so the transition and word caches stored in it are reused too.
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        {"ranks": dict(ranks)}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "words" not in broadcast_state.value:
            broadcast_state.value["words"] = build_encoding_cache(
                broadcast_state.value["ranks"]
            )
        decoder = StreamDecoder(broadcast_state.value["ranks"])
        for batch in batches:
            for row_slice in row_slices(batch["text"]):
                id_lists = encode_batch(
                    batch["text"][row_slice], broadcast_state.value["words"]
                )
                encoded = batch[row_slice].append_column("token_ids", id_lists)
                yield (
                    encoded.append_column("decoded", decoder.decode_lists(id_lists))
                    if decode
                    else encoded
                )

    added_schema = StructType.fromDDL(
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    docs_df = docs_df.drop(*added_schema.names)
    return docs_df.mapInArrow(
        encode_partition, StructType([*docs_df.schema, *added_schema])
    )


def decode_tokens(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``. A null list gives an empty string, and a null id U+FFFD."""
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(dict(ranks))

    def decode(id_lists: pa.Array) -> pa.Array:
        return StreamDecoder(broadcast_ranks.value).decode_lists(id_lists)

    return encoded_df.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 hashes of the ids and decoded text."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return encode_texts(docs_df, load_ranks(ranks_path), decode=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
