"""End-to-end pipeline tests on a corpus with injected test cases. The credential is fake."""

import hashlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from epitally.llm.corpus import stored
from epitally.llm.secret_scan import MASK
from tests.building import make_df
from tests.llm.building import (
    LABELS_SCHEMA,
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

FAKE_SECRET = hashlib.sha1(b"made up").hexdigest()
BENCHMARK_ITEM = make_random_text(900, 30)
CLEAN_DOCS = [(doc_id, make_random_text(doc_id, 60)) for doc_id in range(100, 400)]
INJECTED_DOCS = [
    (400, make_random_text(400, 60).replace(" ", "### ")),
    (401, make_random_text(100, 60)),
    (402, make_random_text(101, 63).upper().capitalize()),
    (
        403,
        f"{make_random_text(403, 40)} {BENCHMARK_ITEM.replace(BENCHMARK_ITEM.split()[9], 'other')} {make_random_text(404, 40)}",
    ),
    (
        405,
        f'{make_random_text(405, 40)} token = "{FAKE_SECRET}" {make_random_text(406, 9)}',
    ),
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, CLEAN_DOCS + INJECTED_DOCS + make_edge_case_rows(3000))
        ),
        "labels": make_df(
            spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id, _ in CLEAN_DOCS]
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, start_cases):
    def run_case(case):
        if case == "all":
            return (
                corpus_pipeline.run(spark, data_dir)
                .orderBy("doc_id", "piece")
                .collect()
            )
        stage_name, input_kind = case
        docs_df = with_conflicting_columns(
            documents(spark, make_edge_case_rows(3000) if input_kind == "odd" else [])
        )
        return docs_df.dtypes, stored(
            STAGES[stage_name](spark, docs_df.coalesce(1), data_dir), stage_name
        )

    return start_cases(run_case)


@pytest.mark.parametrize("case", ["all"])
def test_outputs_each_clean_document_once_with_secrets_redacted(
    outcomes, tokenizer, case
):
    tokenized_docs = []
    for piece in outcomes[case].result():
        tokenized_docs += [(piece.doc_id, [])] * (piece.piece == 0)
        tokenized_docs[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    edge_case_docs = [
        (5, make_random_text(5, 40)),
        (6, make_random_text(6, 40)),
        (6, make_random_text(7, 40)),
        (None, make_random_text(8, 40)),
    ]
    expected = [
        *CLEAN_DOCS,
        *edge_case_docs,
        (10, make_random_text(10, 3000)),
        (405, INJECTED_DOCS[-1][1].replace(FAKE_SECRET, MASK)),
    ]
    assert Counter(
        (doc_id, tokenizer.decode(ids[:-1])) for doc_id, ids in tokenized_docs
    ) == Counter(expected)


@pytest.mark.parametrize(
    "case", [(n, k) for n in STAGES for k in ("odd", "empty")], ids="-".join
)
def test_each_stage_handles_edge_case_rows_and_empty_input(outcomes, case):
    input_dtypes, output_df = outcomes[case].result()
    stage_name, input_kind = case
    if stage_name == "packing":
        output_df = output_df.filter("piece = 0")
    else:
        assert output_df.dtypes == input_dtypes
    expected_count = {"quality_rules": 6, "jaccard_join": 11}.get(
        stage_name, len(make_edge_case_rows())
    )
    assert output_df.count() == (expected_count if input_kind == "odd" else 0)
