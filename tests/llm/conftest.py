import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def write_corpus(output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(1),
        f"{prose(2)}\n{prose(2)}",
        prose(3).upper(),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
        labels=[(0, 1), (1, None), (9, 0)],
        pages=[(page_id, None, text) for page_id, text in enumerate(texts)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
