import pytest

import corpus_pipeline
from lakeline.llm.tables import store
from tests.llm.conftest import write_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    unpack_ids,
    add_conflicting_columns,
)
from tests.llm.test_toxicity import insulting


def generate_lines(first_seed: int, count: int) -> str:
    return "\n".join(prose(seed, 10) for seed in range(first_seed, first_seed + count))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {n: insulting(n) if n % 5 == 0 else prose(n, 30 + n) for n in range(200)}
    long_text = prose(300, 3_000)
    texts |= {
        300: long_text,
        301: f"{long_text} end",
        302: f"{generate_lines(400, 5)}\n{generate_lines(500, 30)}",
        303: f"{generate_lines(600, 9)}\n{generate_lines(500, 30)}",
        304: prose(304).upper(),
        305: insulting(305),
    }
    texts |= {400 + n: text for n, text in enumerate(EDGE_CASE_TEXTS)}
    rows = [(n, text, None, text and len(text) or 0) for n, text in texts.items()]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    data_dir = write_corpus(tmp_path, documents=[*rows, rows[1]], labels=labels)

    docs = add_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    expected_dtypes = docs.dtypes
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        docs = store(stage(spark, docs, data_dir), name)
        assert docs.dtypes == expected_dtypes
        removed_by_stage[name] = input_ids - {
            row.doc_id for row in docs.select("doc_id").collect()
        }
    assert removed_by_stage == {
        "toxicity": {*range(0, 200, 5), 305},
        "quality_rules": {304, *range(400, 400 + len(EDGE_CASE_TEXTS))},
        "line_dedup": set(),
        "near_dedup": {301},
    }
    retained_rows = docs.orderBy("doc_id").collect()
    assert [row.doc_id for row in retained_rows if row.text != texts[row.doc_id]] == [
        303
    ]
    assert all(row.n_chars == len(row.text) for row in retained_rows)

    pieces = corpus_pipeline.run(spark, data_dir).orderBy("doc_id", "start").collect()
    expected = reference_token_ids([row.text for row in retained_rows], 1)
    assert [i for row in pieces for i in unpack_ids(row.ids)] == [
        i for ids in expected for i in ids
    ]


@pytest.mark.parametrize(
    "folder, staying", [("odd_corpus", {9}), ("empty_corpus", set())]
)
def test_handles_edge_case_and_empty_corpora(spark, request, folder, staying):
    pieces = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    assert {row.doc_id for row in pieces.collect()} == staying
