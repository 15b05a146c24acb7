"""Table-level queries that run each operator with production settings.

The queries take ``(spark, data_dir)``, where ``data_dir`` contains ``documents``, ``labels`` and
``pages`` as ``<name>.parquet``. Tokenizers are loaded from the ``TOKENIZER_DIR`` directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm import quality_rules
from lakeline.llm.exact_dedup import find_exact_duplicates
from lakeline.llm.html_text import extract_main_text
from lakeline.llm.language_id import fit_language_model, identify_languages
from lakeline.llm.line_dedup import remove_repeated_chunks
from lakeline.llm.packing import ID_BYTES, pack_documents, explode_sequence_pieces
from lakeline.llm.sentence_pieces import encode_pieces
from lakeline.llm.simhash import simhash_groups
from lakeline.llm.token_files import read_token_files, write_token_files
from lakeline.llm.tokens import get_tokenizer_path
from lakeline.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from lakeline.llm.warc import read_archives, write_archives
from lakeline.session import unique_work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# End-of-document token ids for packed sequences and token files, respectively.
SEQUENCE_END_ID, FILE_END_ID = 1, 2

SEQUENCE_LENGTH = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of ids whose labels are held out for evaluation and never used in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier, excluding held-out labels."""
    return fit_toxicity_model(docs, labels.filter(~is_held_out()))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece's position, checksum and token ids."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    sequences = pack_documents(docs, tokenizer_path, SEQUENCE_END_ID, SEQUENCE_LENGTH)
    return explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 2048-token sequences."""
    return pack_for_training(load(spark, data_dir, "documents")).drop("ids")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = load(spark, data_dir, "documents")
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), verify=True).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "round_trip"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = load(spark, data_dir, "documents")
    model = train_toxicity_model(docs, load(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicates, ignoring whitespace."""
    duplicates = find_exact_duplicates(load(spark, data_dir, "documents"))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already occur earlier in the corpus from each document."""
    docs = load(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", F.length("text").cast("bigint").alias("chars_before")
    )
    return remove_repeated_chunks(docs).select(
        "doc_id",
        "text",
        F.coalesce(F.col("chars_before") - F.length("text"), F.lit(0)).alias(
            "removed_chars"
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(load(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and summarise each document."""
    path = unique_work_dir(spark, "token-files")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        load(spark, data_dir, "documents"), path, tokenizer_path, FILE_END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    path = unique_work_dir(spark, "archives")
    write_archives(load(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and if it is kept."""
    metrics = [
        quality_rules.n_words,
        quality_rules.word_chars,
        quality_rules.n_symbols,
        quality_rules.n_dup_lines,
        quality_rules.n_repeat_words,
    ]
    evaluated = quality_rules.evaluate_documents(
        load(spark, data_dir, "documents"), report=metrics
    )
    too_short = quality_rules.TOO_SHORT.rejects(F.col("n_words"))
    repetitive = quality_rules.REPETITIVE.rejects(
        F.col("n_repeat_words"), F.col("n_words")
    )
    return evaluated.withColumns(
        {"base_failed": too_short | repetitive, "kept": F.col("rejected_by").isNull()}
    ).drop("rejected_by")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    groups = simhash_groups(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and the held-out flag."""
    docs = load(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


# Select each document's text (null becomes empty) and its whitespace-separated words.
WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

EXACT_COPIES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, length(coalesce(text, '')) AS chars,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents
    )
    SELECT doc_id,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size,
           doc_id = keep_id AS kept,
           sha256(content) AS text_sha256
    FROM texts
"""

DOCUMENT_QUALITY_SQL = rf"""
    WITH texts AS ({WORDS_SQL}),
    placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
    ),
    windows AS (
        SELECT doc_id, start,
               {" || ' ' || ".join(f"lead(word, {step}) OVER in_order" for step in range(8))}
                   AS passage
        FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
    ),
    repeated AS (
        SELECT doc_id, start FROM windows
        QUALIFY count(passage) OVER (PARTITION BY doc_id, passage) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated)
        GROUP BY doc_id
    ),
    measured AS (
        SELECT doc_id, text, len(words) AS n_words,
               length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
               [line FOR line IN string_split(text, chr(10))
                     IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(n, 0) AS n_repeat_words
        FROM texts LEFT JOIN covered USING (doc_id)
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           NOT (base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > len(lines)
                OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
                OR 2 * len(regexp_extract_all(text, '[\p{{L}}\p{{M}}]')) < word_chars
                OR 2 * len(regexp_extract_all(text, '\p{{Lu}}')) > word_chars) AS kept
    FROM measured
"""
