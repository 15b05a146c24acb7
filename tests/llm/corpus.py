"""Helpers for building small synthetic test corpora."""

import random

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from lakeline.llm.tokens import get_tokenizer_path

SYLLABLES = (
    "an ber co da el fi go hu is ja ko lem mi nor os pa qui ra sol tu ve wa".split()
)

# Edge cases: null, blank, special characters and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İstanbul ΟΔΟΣ ß é ́x 😀 漢字 nbsp line\x00nul\x1cfile",
    "It's <|endoftext|> <s> 12,345.6 #*$%&|<>",
    "\n\nfirst\r\nfirst\r\n\nfirst\r\n",
    "x" * 5_000,
    "long word list " * 20_000,
]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """row document removed copy salt lane content digest chunk number fingerprint
component group_size n_words rejected_by payload original start""".split()
)


def prose(seed: int, words: int = 60) -> str:
    """Generate one line of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from (id, text) pairs, or from texts assigned IDs 0, 1, ..."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(
        partitions
    )


def add_conflicting_columns(df):
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its own name as the value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_token_ids(
    texts, eos_id: int, tokenizer_name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
