"""Detect and redact PII with regex candidate generators and gradient-boosted trees.

Strict patterns find *strict* spans, which are always redacted. Loose patterns generate many more *candidates*, which
overlap and are often false positives: dates, order numbers, checksums. Boosted trees (Friedman, 2001) score each from
its format and context, and a threshold per kind, calibrated on held-out candidates, selects the redactions.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    lit,
    pmod,
    sha2,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from barloom.llm.text_arrays import row_slices
from barloom.storage import ensure_checkpoint_dir

STRICT_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*STRICT_KINDS, "national_id", "iban", "secret")

# Patterns must not retry from inside a character run they already failed on, or long runs would take quadratic time.
EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
STRICT_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
LOOSE_PATTERNS = {
    "email": re.compile(
        r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?@ ?| ?[\[(]at[\])] ?| at )"
        r"[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+){1,6}"
    ),
    "ip": re.compile(
        r"(?i)(?<![\w:.])(?:(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}|(?:[0-9]{1,3}\[\.\]){3}[0-9]{1,3})\b"
    ),
    "card": re.compile(
        r"(?<![0-9])(?:[0-9]{4}(?:[ .-]?[0-9]{4}){3}|[0-9](?:[ .-]?[0-9]){12,18})(?![0-9])"
    ),
    "phone": re.compile(r"(?<![\w+])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
    "national_id": re.compile(r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    "secret": re.compile(
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}", re.ASCII
    ),
}
# Every match of every pattern contains one of these, so texts without them can be skipped.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|:[a-f]*:|[\[(]at[\])]| at [^ .]+(?:\.[^ ]| ?[\[(]dot| dot )"
)

# Adjacent numbers match as one run. Any short sequence of its space-separated parts may be a value of these kinds.
NUMBER_RUN_PATTERN = re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){7,}+")
NUMBER_PART_PATTERN = re.compile(r"[+(]?[0-9](?:[()./-]{0,2}[0-9])*+")
NUMERIC_KINDS = ("card", "phone", "national_id")
MOST_PARTS = 6
FEWEST_DIGITS = 7

# Keywords that typically precede each kind of PII. The None entry lists those that precede non-PII look-alikes.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "reach"),
    "ip": ("ip", "address", "host", "client", "server"),
    "card": ("card", "visa", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "secret", "key", "password", "bearer", "apikey"),
    None: (
        *("order", "invoice", "isbn", "serial", "tracking", "version", "date", "total"),
        *("commit", "checksum", "digest", "hash", "sha", "md", "uuid"),
    ),
}
CONTEXT_CHARS = 40
DATE_PATTERN = re.compile(
    r"(?:19|20)[0-9]{2}[./-](?:[01][0-9][./-]|19|20)|[0-3][0-9][./-][0-3][0-9][./-](?:19|20)"
)

# Synthetic value templates: # is a digit, ~ a hex digit, * a letter or digit, ^ an uppercase letter and & a word.
SYNTHETIC_FORMATS = {
    "email": (
        "& [at] & [dot] com",
        "&.&(at)&.org",
        "&## at & dot net",
        "& @ &.de",
        "&é&@&.fr",
        "&[at]&.&.uk",
    ),
    "ip": (
        "2001:db8:~~~~::~~~",
        "~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "fe80::~~~~:~~",
        "1##[.]##[.]#[.]1##",
    ),
    "card": (
        "4###.####.####.####",
        "37## ###### #####",
        "34#############",
        "5### #### #### ####",
        "#" * 16,
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## ########",
        "0# ## ## ## ##",
        "0###/######",
    ),
    "national_id": ("###-##-####", "### ## ####"),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "FR## #### #### #### #### #### ###",
    ),
    "secret": (
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "&_" + "*" * 24,
        "^^^^#^^#^^^^#^^^^#^^",
        "*" * 42 + "==",
    ),
    None: (
        *(
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "19##-20##",
            "20##-1#-0# 1#:3#:0#",
            "1#:2#:4#",
            "#.##.####.##",
        ),
        *(
            "#.########",
            "### ### ###",
            "#" * 7,
            "#" * 9,
            "1" + "#" * 12,
            "978-#-###-#####-#",
            "## ## # ### ##",
        ),
        *(
            "& at &.com",
            "& at &.&",
            "&-&-&-&-20##",
            "&/&/&/&#",
            "&_&_&_v#",
            "^^## #### ####",
        ),
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    ),
}
# These formats can only be classified by context, so their negative examples always get a non-PII keyword.
AMBIGUOUS_FORMATS = ("~" * 32, "~" * 40, "~" * 64, "#" * 16, "###-###-####")

SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
SCORE_STEP = 0.25

# Keep slices small, because number-heavy text produces a candidate every few bytes.
SLICE_BYTES = 1 << 19


class Span(NamedTuple):
    """A range of code points with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row.

    ``signals`` holds each node's split feature index and ``cuts`` its split threshold. Node ``n`` leads to ``2n``, or
    to ``2n + 1`` if the feature exceeds the threshold.
    """

    signals: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values for each feature row: the log-odds that it is PII."""
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        num_leaves = self.leaves.shape[1]
        for split_features, thresholds, leaves in (
            zip(self.signals, self.cuts, self.leaves) if len(features) else ()
        ):
            nodes = np.ones(len(features), np.intp)
            while nodes[0] < num_leaves:
                nodes = 2 * nodes + (
                    features[rows, split_features[nodes]] > thresholds[nodes]
                )
            total += leaves[nodes - num_leaves]
        return total


@dataclass(frozen=True)
class PiiDetector:
    """A trained model and the minimum margin to redact per kind. Kinds without a threshold get only strict spans."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each strict pattern that pass validation for their kind."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())
    for kind, pattern in STRICT_PATTERNS.items():
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip":
                valid = all(
                    int(octet.lstrip("0")[:4] or 0) <= 255
                    for octet in match[0].split(".")
                )
            elif kind == "card":
                valid = 16 <= len(digits) <= 19 and passes_luhn(digits)
            else:
                valid = 8 <= len(digits) <= 15
            if valid:
                yield Span(kind, *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Return the deduplicated matches of the loose patterns. Candidates may overlap, even within one kind."""
    leftmost = [
        Span(kind, *match.span())
        for kind in PII_KINDS
        for match in LOOSE_PATTERNS[kind].finditer(text)
    ]
    return iter(dict.fromkeys([*leftmost, *_find_spans_in_number_runs(text)]))


def _find_spans_in_number_runs(text: str) -> Iterator[Span]:
    for run in NUMBER_RUN_PATTERN.finditer(text):
        parts = [
            part.span() for part in NUMBER_PART_PATTERN.finditer(text, *run.span())
        ]
        for first, (start, _) in enumerate(parts):
            for num_spaces, (_, end) in enumerate(parts[first : first + MOST_PARTS]):
                for kind in (
                    NUMERIC_KINDS if end - start - num_spaces >= FEWEST_DIGITS else ()
                ):
                    if LOOSE_PATTERNS[kind].fullmatch(text, start, end):
                        yield Span(kind, start, end)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, its format, and the surrounding characters and words."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    digits = re.sub("[^0-9]", "", value)
    group_lens = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    nearest_words = re.findall(r"[^\W\d_]+", before.lower())[::-1]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        len(re.findall("[g-zG-Z]", value)) / len(value),
        len(re.findall("[0-9][A-Za-z]|[a-z][A-Z]", value)),
        -sum(
            count / len(value) * math.log2(count / len(value))
            for count in Counter(value).values()
        ),
        *(
            len(group_lens),
            group_lens[0],
            group_lens[-1],
            min(group_lens),
            max(group_lens),
        ),
        *(
            value.count(separator)
            for separator in (" ", ".", "-", "/", ":", "(", "[", "@", "dot")
        ),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        value.startswith("0"),
        DATE_PATTERN.match(value) is not None,
        re.search(r"\w[./-]?\Z", before[-2:]) is not None,
        re.match(r"[./:-]?\w", after) is not None,
        re.search(r"[0-9)] \Z", before[-2:]) is not None,
        re.match(r" [0-9(]", after) is not None,
        *(
            next(
                (
                    distance
                    for distance, word in enumerate(nearest_words[:4])
                    if word in CONTEXT_KEYWORDS[kind]
                ),
                4,
            )
            for kind in (span.kind, None)
        ),
    ]


def generate_synthetic_annotations(
    spark: SparkSession, num_rows: int = 6_000
) -> DataFrame:
    """Generate synthetic sentences with labelled ``spans``, for training when no annotated documents are available.

    Half contain a PII value, or two adjacent numeric ones, and half a non-PII look-alike. Each row is seeded by its
    id, so the output is deterministic.
    """
    alphabets = {
        "#": string.digits,
        "~": string.hexdigits[:16],
        "*": string.ascii_letters + string.digits,
        "^": string.ascii_uppercase,
    }
    schema = pa.schema(
        [("text", pa.string()), ("spans", pa.list_(pa.struct(SPAN_FIELDS)))]
    )

    def generate_row(seed: int) -> dict:
        rng = random.Random(seed)

        def render(template: str) -> str:
            template = "".join(
                rng.choice(alphabets.get(char, char)) for char in template
            )
            return re.sub(
                "&",
                lambda _: "".join(
                    rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))
                ),
                template,
            )

        kind = rng.choice(PII_KINDS) if seed % 2 else None
        is_ambiguous = kind is None and rng.random() < 0.2
        has_keyword = is_ambiguous or rng.random() < 0.6
        value = render(
            rng.choice(AMBIGUOUS_FORMATS if is_ambiguous else SYNTHETIC_FORMATS[kind])
        )
        if kind == "card" or (kind is None and rng.random() < 0.15):
            # Cards pass the Luhn check, except for simulated typos after a keyword. Negative examples always fail it.
            value = render(rng.choice(SYNTHETIC_FORMATS["card"]))
            valid = kind == "card" and not (has_keyword and rng.random() < 0.4)
            while passes_luhn(re.sub("[^0-9]", "", value)) != valid:
                value = value[:-1] + rng.choice(string.digits)
        prefix = render(rng.choice(["", "& ", "& &. ", "&, & &\n", "& & & & "]))
        if has_keyword:
            prefix += rng.choice(CONTEXT_KEYWORDS[kind]) + render(
                rng.choice([" ", ": ", " & ", " & & ", ' = "', "="])
            )
        suffix = render(rng.choice(["", ".", " & &", ". & &", '" &', ", &", "\n&"]))
        spans = [Span(kind, len(prefix), len(prefix + value))] if kind else []
        if kind in ("phone", "national_id") and rng.random() < 0.3:
            value += " " + render(rng.choice(SYNTHETIC_FORMATS[kind]))
            spans.append(Span(kind, spans[0].end + 1, len(prefix + value)))
        return {"text": prefix + value + suffix, "spans": spans}

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [generate_row(seed) for seed in batch["id"].to_pylist()], schema
            )

    # Each Python operator in a stage keeps its own worker alive, so checkpoint to run this one in a separate stage.
    ensure_checkpoint_dir(spark)
    seeds_df = spark.range(num_rows, numPartitions=1 + num_rows // 2_000)
    return seeds_df.mapInArrow(generate_batches, from_arrow_schema(schema)).checkpoint()


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, choosing splits from histograms of 32 quantiles per feature."""
    num_bins, num_features = 32, features.shape[1]
    edges = np.quantile(
        features, np.arange(1, num_bins + 1) / num_bins, axis=0, method="lower"
    ).T
    for feature_idx, values in enumerate(map(np.unique, features.T)):
        if len(values) <= num_bins:
            edges[feature_idx] = np.pad(values, (0, num_bins - len(values)), "edge")
    bin_indices = np.column_stack(
        list(map(np.searchsorted, edges, features.T))
    ) + num_bins * np.arange(num_features)

    trees = BoostedTrees(
        np.zeros((rounds, 2**depth), np.intp),
        np.zeros((rounds, 2**depth)),
        np.zeros((rounds, 2**depth)),
    )
    rows = np.arange(len(features))
    margins = np.zeros(len(features))
    for split_features, thresholds, leaves in zip(
        trees.signals, trees.cuts, trees.leaves
    ):
        probs = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.ones(len(features), np.intp)
        for width in 2 ** np.arange(depth):
            hist_indices = ((nodes - width)[:, None] * edges.size + bin_indices).ravel()
            cum_resid, cum_hess = (
                np.bincount(
                    hist_indices, np.repeat(stat, num_features), width * edges.size
                )
                .reshape(width, num_features, num_bins)
                .cumsum(2)
                for stat in (residuals, hessians)
            )
            gain = cum_resid**2 / (cum_hess + 1) + (
                cum_resid[..., -1:] - cum_resid
            ) ** 2 / (cum_hess[..., -1:] - cum_hess + 1)
            best = gain.reshape(width, -1).argmax(axis=1)
            split_features[width : 2 * width], thresholds[width : 2 * width] = (
                best // num_bins,
                edges.ravel()[best],
            )
            nodes = 2 * nodes + (
                features[rows, split_features[nodes]] > thresholds[nodes]
            )
        nodes -= 2**depth
        leaves[:] = (
            learning_rate
            * np.bincount(nodes, residuals, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + 1)
        )
        margins += leaves[nodes]
    return trees


def train_detector(
    annotated_df: DataFrame, max_examples: int = 50_000, min_precision: float = 0.95
) -> PiiDetector:
    """Train a detector on rows of ``text`` and ground-truth ``spans``.

    A candidate is a positive example if it exactly matches a ground-truth span, including its kind. At most
    ``max_examples`` candidates, sampled by hash, are used for fitting. A quarter of the texts is held out, and all of
    their candidates are used for calibration. Each kind gets the threshold with the fewest errors among those that
    reach ``min_precision``, with ties going to the one closest to zero log-odds. Raises ``ValueError`` if there are
    no training candidates.
    """
    ensure_checkpoint_dir(annotated_df.sparkSession)
    schema = pa.schema(
        [
            ("draw", pa.int64()),
            *SPAN_FIELDS,
            ("signals", pa.list_(pa.float64())),
            ("right", pa.bool_()),
        ]
    )

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(batch["text"], SLICE_BYTES):
                examples = []
                for row in batch[row_slice].to_pylist():
                    true_spans = {
                        Span(*map(span.get, Span._fields))
                        for span in row["spans"] or []
                        if span
                    }
                    for span in find_candidate_spans(row["text"] or ""):
                        example = {
                            "signals": np.array(
                                extract_span_features(row["text"], span)
                            ),
                            "right": span in true_spans,
                        }
                        examples.append(
                            {"draw": row["draw"], **span._asdict(), **example}
                        )
                yield pa.RecordBatch.from_pylist(examples, schema)

    texts_df = annotated_df.select(xxhash64("text").alias("draw"), "text", "spans")
    candidates_df = texts_df.mapInArrow(
        label_candidates, from_arrow_schema(schema)
    ).checkpoint()
    is_holdout = pmod("draw", lit(4)) == 0
    train_sample = (
        candidates_df.where(~is_holdout)
        .orderBy("draw", *Span._fields)
        .limit(max_examples)
        .toArrow()
    )
    if not train_sample.num_rows:
        raise ValueError("the annotated texts have no candidates to learn from")
    trees = fit_boosted_trees(
        np.stack(train_sample["signals"].to_numpy()), train_sample["right"].to_numpy()
    )

    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            trees.margins(features.flatten().to_numpy().reshape(len(features), -1))
        )

    histogram = (
        candidates_df.where(is_holdout)
        .withColumn(
            "margin",
            floor(arrow_udf(score, "double")("signals") / SCORE_STEP) * SCORE_STEP,
        )
        .groupBy("kind", "margin")
        .agg(count_if("right").alias("right"), count_if(~col("right")).alias("wrong"))
        .toPandas()
    )
    threshold_grid = np.array(sorted(np.arange(-10, 10, SCORE_STEP), key=abs))
    thresholds = {}
    for kind, bins in histogram.groupby("kind"):
        true_pos, false_pos = (
            (bins["margin"].to_numpy() >= threshold_grid[:, None])
            @ bins[["right", "wrong"]].to_numpy()
        ).T
        net_gain = np.where(
            true_pos >= min_precision * (true_pos + false_pos), true_pos - false_pos, 0
        )
        if net_gain.max() > 0:
            thresholds[kind] = float(threshold_grid[net_gain.argmax()])
    return PiiDetector(trees, thresholds)


def choose_and_redact(text: str, accepted: list[tuple[float, Span]]) -> dict:
    """Redact all strict spans and, by descending margin, each accepted candidate that masks a new letter or digit."""
    spans, masked = [], np.zeros(len(text), bool)
    for margin, span in [
        *((math.inf, span) for span in find_strict_spans(text)),
        *sorted(accepted, reverse=True),
    ]:
        if margin == math.inf or any(
            text[i].isalnum() and not masked[i] for i in range(span.start, span.end)
        ):
            spans.append((*span, margin == math.inf, 1 / (1 + math.exp(-margin))))
            masked[span.start : span.end] = True
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    spans.sort(key=lambda span: (PII_KINDS.index(span[0]), *span[1:3]))
    return {
        "spans": spans,
        "redacted": "".join([*parts, text[cursor:]]) if spans else None,
    }


def find_personal_data(docs_df: DataFrame, detector: PiiDetector) -> DataFrame:
    """Scan each full ``text`` for PII and add or replace ``spans`` and ``redacted``. Keeps all rows, with no shuffle.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``certain`` flag for strict matches,
    and a ``score``. Spans are ordered by kind as in ``PII_KINDS``, then by start. In ``redacted``, each span or group
    of overlapping spans becomes one placeholder such as ``[EMAIL]``, named after the earliest span, or the longest on
    a tie. Null or empty text has no spans and is unchanged. Ties between overlapping candidates with equal scores are
    broken by kind and position, descending. Duplicate rows get the same spans, and empty input returns no rows.
    """
    span_type = pa.struct(
        [*SPAN_FIELDS, ("certain", pa.bool_()), ("score", pa.float64())]
    )
    result_type = pa.struct([("spans", pa.list_(span_type)), ("redacted", pa.string())])

    def detect(texts: pa.Array) -> pa.Array:
        results = []
        for row_slice in row_slices(texts, SLICE_BYTES):
            prefiltered = pc.if_else(
                pc.match_substring_regex(texts[row_slice], PREFILTER_PATTERN),
                texts[row_slice],
                "",
            )
            prefiltered = prefiltered.fill_null("").to_pylist()
            candidates = [
                (i, span)
                for i, text in enumerate(prefiltered)
                if text
                for span in find_candidate_spans(text)
            ]
            margins = detector.trees.margins(
                np.array(
                    [
                        extract_span_features(prefiltered[i], span)
                        for i, span in candidates
                    ]
                )
            )
            accepted = [[] for _ in prefiltered]
            for (i, span), margin in zip(candidates, margins):
                if margin >= detector.thresholds.get(span.kind, math.inf):
                    accepted[i].append((margin, span))
            results.append(
                pa.array(
                    list(map(choose_and_redact, prefiltered, accepted)), result_type
                )
            )
        return pa.concat_arrays(results)

    # Stage the UDF result in "spans", which is overwritten anyway. Unchanged texts are not serialized back from Python.
    return (
        docs_df.withColumn(
            "spans", arrow_udf(detect, from_arrow_type(result_type))("text")
        )
        .withColumn("redacted", coalesce("spans.redacted", "text"))
        .withColumn("spans", col("spans.spans"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict span counts by kind, a digest of those spans, and all spans as ``kind:start:end``."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    detector = train_detector(generate_synthetic_annotations(spark))
    strict_spans = F.filter("spans", lambda span: span["certain"])

    def count_strict_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(docs_df, detector).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
