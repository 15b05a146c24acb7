"""Pipeline that turns raw documents into packed training sequences.

Toxic and low-quality documents are filtered first, so deduplication never keeps one as the first
occurrence. Repeated line chunks are then removed, near-duplicates are dropped, and the remaining
documents are tokenised and packed. Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir``
contains ``documents.parquet`` and ``labels.parquet``; all but the last preserve the columns of
``docs``. Each stage processes full texts of any length and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm import queries
from lakeline.llm.line_dedup import remove_repeated_chunks
from lakeline.llm.quality_rules import MIN_WORDS, filter_by_quality
from lakeline.llm.simhash import drop_near_duplicates
from lakeline.llm.tables import store
from lakeline.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those it predicts to be toxic.

    Null and empty texts are kept, and nothing is dropped if there are no usable labels. Duplicate
    rows are either all kept or all dropped.
    """
    return drop_toxic(
        docs, queries.train_toxicity_model(docs, queries.load(spark, sf_dir, "labels"))
    )


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and documents that fail a quality rule. Duplicates are allowed."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that appear in an earlier document, and recompute ``n_chars``.

    Documents that become too short for the quality rules are dropped. Null and empty texts pass
    through unchanged, and rows with the same id and text get the same result.
    """
    deduped_df = remove_repeated_chunks(docs, min_words=MIN_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null texts and texts with no words form one cluster. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids and position in a packed sequence.

    Every input row is packed. A null or empty text yields only the end-of-text token, and a long
    text spans multiple sequences.
    """
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each result for the next stage."""
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
