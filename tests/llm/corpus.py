"""A small synthetic corpus with the edge cases that every text operator must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": [
        "skar",
        "vin",
        "thor",
        "grim",
        "holm",
        "sten",
        "bjø",
        "dal",
        "fjel",
        "und",
    ],
    "south": ["ma", "lo", "pe", "ña", "quí", "za", "cu", "ito", "ya", "xe"],
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    *(
        "row",
        "document",
        "id",
        "version",
        "start",
        "data",
        "count",
        "tokens",
        "position",
        "seed",
        "fingerprint",
    ),
    *(
        "score",
        "kept",
        "spans",
        "redacted",
        "lang_pred",
        "n_words",
        "token_ids",
        "decoded",
        "item_id",
        "finding",
    ),
    *(
        "draw",
        "grade",
        "copy",
        "contaminated",
        "digest",
        "payload",
        "part",
        "step",
        "end",
    ),
)


def prose(seed: int, words: int = 80, lang: str = "north") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "1234 !!"),
    (5, "Één\x00 漢字\N{NO-BREAK SPACE}🙂 x"),
    (6, prose(6, 30_000)),
    (7, "a" * 70_000),
    (8, prose(8)),
    (8, prose(8)),
    (9, prose(9)),
    (9, prose(90)),
    (None, prose(10)),
    (None, prose(9)),
    (-5, prose(11)),
    (2**40, prose(11)),
]


def documents(
    spark: SparkSession, texts: list[tuple], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples, adding the ``CLASHING_NAMES`` columns if ``clashing``."""
    rows = [
        (doc_id, text, lang[0] if lang else None, None, len(text or ""))
        for doc_id, text, *lang in texts
    ]
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), DOCUMENTS_SCHEMA
    )
    return (
        docs.withColumns({name: lit("extra") for name in CLASHING_NAMES})
        if clashing
        else docs
    )


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
