"""Training data pipeline: language identification, deduplication, decontamination, PII redaction and tokenisation.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, regardless of their names, and all stages accept an empty DataFrame.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from barloom.llm import byte_pairs, decontamination, language, personal_data, simhash
from barloom.storage import ensure_checkpoint_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the corpus's own ``lang`` labels.

    Texts that are null or contain no letters are always dropped; if no document is labelled, nothing else is. A null
    ``lang`` alone does not drop a document, and duplicate rows are kept or dropped together.
    """
    model = language.train_language_model(docs)
    predictions = language.identify_language(
        docs.select("text", struct("*").alias("document")), model
    )
    return predictions.filter(col("kept")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash of three-word shingles, keeping the smallest id in each cluster.

    Fingerprints within a Hamming distance of two are linked into a cluster. Null texts and texts without words form a
    single cluster, null ids sort last, and only one copy of a duplicate row is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` passage. Null or empty texts and uncontaminated duplicates are kept."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    texts = docs.select("doc_id", "text", struct("*").alias("document"))
    return (
        decontamination.flag_contaminated(texts, benchmark)
        .filter(~col("contaminated"))
        .select("document.*")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed. No rows are dropped."""
    detector = personal_data.train_detector(
        personal_data.generate_synthetic_annotations(spark)
    )
    detections = personal_data.find_personal_data(
        docs.select("text", struct("*").alias("document")), detector
    )
    document = col("document")
    redacted = col("redacted")
    if "n_chars" in docs.columns:
        n_chars = when(redacted != col("text"), length(redacted)).otherwise(
            document["n_chars"]
        )
        document = document.withField("n_chars", n_chars)
    return detections.select(
        document.withField("text", redacted).alias("document")
    ).select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trip`` flag per row. Null text is treated as empty."""
    encoded = byte_pairs.encode_texts(
        docs.select("doc_id", "text"), byte_pairs.load_ranks(), decode=True
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materialising each output as Parquet under the stage's name."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
