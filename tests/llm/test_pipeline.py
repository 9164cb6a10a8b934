"""Per-stage and end-to-end tests for the corpus pipeline."""

import subprocess
import sys
from importlib import import_module
from pkgutil import iter_modules

import pytest
import tiktoken
from pyspark import TaskContext, cloudpickle

import corpus_pipeline
from pricesift import llm
from pricesift.llm import (
    bpe,
    dom,
    language,
    lm_scoring,
    prefix_forest,
    quality,
    secret_scan,
    templates,
    vantage,
    warc,
)
from pricesift.llm.rows import stage
from pricesift.session import create_small_df
from tests.helpers import stored
from tests.llm.samples import (
    SYLLABLES,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_DOCS = [
    (seed, prose(150, seed, language), language)
    for seed, language in enumerate(list(SYLLABLES) * 10)
]
PLANTED_DOCS = [
    (100, None, "ka"),
    (101, "12 34 " * 30, None),
    (102, "kaki " * 200, "ka"),
    (103, CLEAN_DOCS[0][1].upper(), "ka"),
    CLEAN_DOCS[1],
    # This password is a fake test value.
    (104, f"{prose(150, 104)} password=made-up-for-the-test", None),
    (None, prose(150, 105), "ka"),
]
EDGE_CASE_DOCS = [
    (200, None, "ka"),
    (201, "", "ka"),
    (202, prose(70_000, 202), "ka"),
    *[(203, prose(150, 203), "ka")] * 2,
]


def count_tokens(texts: list[str | None]) -> int:
    ranks = bpe.read_ranks(corpus_pipeline.VOCABULARY_FILE)
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return sum(len(encoding.encode_ordinary(text or "")) + 1 for text in texts)


def corpus(spark, rows: list[tuple]):
    return create_small_df(
        spark,
        [(*row, None, None if row[1] is None else len(row[1])) for row in rows],
        SCHEMA,
    )


def test_stages_filter_expected_rows_and_preserve_schema(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, CLEAN_DOCS + PLANTED_DOCS),
        "kept",
        "score",
        "doc",
        "n_secrets",
        "fingerprint",
        "n_tokens",
    )
    input_dtypes, row_counts = docs_df.dtypes, []
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(stage_fn(spark, docs_df, ""), name)
        row_counts.append(docs_df.count())
        assert docs_df.dtypes == input_dtypes
    assert row_counts == [35, 34, 32, 32]

    expected_df = corpus(
        spark,
        [*CLEAN_DOCS, (104, f"{prose(150, 104)} [REDACTED]", "ka"), PLANTED_DOCS[-1]],
    )
    assert collect_sorted_tuples(
        docs_df.select(*expected_df.columns)
    ) == collect_sorted_tuples(expected_df)
    packed = corpus_pipeline.pack(spark, docs_df, "").collect()
    assert sum(row.n_tokens for row in packed) == count_tokens(
        [row.text for row in expected_df.collect()]
    )


@pytest.mark.parametrize(
    "name, staying",
    [
        ("language_id", [202, 203, 203]),
        ("quality_rules", [202, 203, 203]),
        ("near_duplicates", [200, 202, 203]),
        ("secret_scan", [200, 201, 202, 203, 203]),
    ],
)
def test_stage_handles_null_empty_long_and_duplicate_texts(spark, name, staying):
    actual_df = dict(corpus_pipeline.STAGES)[name](
        spark, corpus(spark, CLEAN_DOCS + EDGE_CASE_DOCS), ""
    ).filter("doc_id >= 200")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        corpus(spark, [EDGE_CASE_DOCS[doc_id - 200] for doc_id in staying])
    )


def test_packing_handles_null_empty_long_and_duplicate_texts(spark):
    packed = corpus_pipeline.pack(spark, corpus(spark, EDGE_CASE_DOCS), "").collect()
    assert sum(row.n_tokens for row in packed) == count_tokens(
        [text for _, text, _ in EDGE_CASE_DOCS]
    )
    assert [row.n_tokens for row in packed if row.doc_id < 202] == [1, 1]
    assert len({(row.batch_id, row.slot) for row in packed}) == len(packed) > 20


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input_and_task_retries(spark, name):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")

    stage_fn = dict(corpus_pipeline.STAGES)[name]
    docs_df = corpus(spark, CLEAN_DOCS + PLANTED_DOCS)
    assert stage_fn(spark, corpus(spark, []), "").count() == 0
    flaky_df = docs_df.repartition(2, "doc_id").mapInArrow(
        fail_at_end_of_first_attempt, docs_df.schema
    )
    assert collect_sorted_tuples(
        stage_fn(spark, flaky_df, "")
    ) == collect_sorted_tuples(stage_fn(spark, docs_df, ""))


def test_workers_do_not_require_package_installed(tmp_path):
    helpers = [
        bpe.Encoder,
        language._identify,
        lm_scoring._encode,
        prefix_forest._search_shards,
        templates.align,
    ]
    helpers += [vantage._spanning_links, warc._members, warc._joined]
    payload = cloudpickle.dumps(
        [
            dom.read_page,
            quality._MetricsCalculator(quality.QualityRules()),
            secret_scan.SecretScanner(),
            helpers,
        ]
    )
    worker_script = """
import pickle, sys
sys.modules["pricesift"] = None
read_page, gauge, scanner, _ = pickle.load(sys.stdin.buffer)
assert read_page(b"<p>text")[1] and gauge(b"two words")[0] == 2 and scanner.spans("0" * 16)
"""
    subprocess.run(
        [sys.executable, "-c", worker_script], input=payload, cwd=tmp_path, check=True
    )


def test_all_llm_callables_unpickle_without_package_installed(tmp_path):
    modules = [
        import_module(module.name)
        for module in iter_modules(llm.__path__, f"{llm.__name__}.")
    ]
    callables = [
        obj for module in modules for obj in vars(module).values() if callable(obj)
    ]
    payload = cloudpickle.dumps(
        [obj for obj in callables if obj.__module__.startswith(llm.__name__)]
    )
    worker_script = "import pickle, sys; sys.modules['pricesift'] = None; assert len(pickle.load(sys.stdin.buffer)) > 100"
    subprocess.run(
        [sys.executable, "-c", worker_script], input=payload, cwd=tmp_path, check=True
    )


def test_pipeline_end_to_end(spark, small_data):
    texts = {row["doc_id"]: row["text"] for row in stored(small_data, "documents")}
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, small_data).filter("piece = 0").collect()
    ]
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )
