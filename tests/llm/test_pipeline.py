import re

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, interrupted, collect_tuples
from tests.test_plans import get_physical_plan, plans_of_writes
from turnout.catalogue import find_module_jobs
from turnout.cli import main
from turnout.llm import bpe, jobs, simhash
from turnout.sinks.editions import Output
from turnout.sinks.tables import open_table
from turnout.workspace import create_small_dataframe

JVM_ONLY_JOBS = [
    jobs.quality_verdicts,
    jobs.policy_verdicts,
    jobs.quality_ablations,
    jobs.url_verdicts,
    jobs.chat_examples,
    jobs.chat_audit,
    jobs.document_shards,
    jobs.sharded_documents,
]
PYTHON_WORKER_JOBS = [
    jobs.training_shards,
    jobs.repeated_passages,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.token_ids,
    jobs.token_digests,
    jobs.language_model_scores,
    jobs.near_duplicate_embeddings,
    jobs.hard_negatives,
    jobs.compressed_vectors,
    corpus_pipeline.run,
]

AUXILIARY_SCHEMAS = {
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    for name, schema in AUXILIARY_SCHEMAS.items():
        create_small_dataframe(spark, [], schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_pipeline_and_decode(spark, data_dir, rows, benchmark_rows=()):
    documents(spark, rows, clashing=True).write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(
        spark, list(benchmark_rows), AUXILIARY_SCHEMAS["benchmark"]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return bpe.decode(corpus_pipeline.run(spark, str(data_dir)), bpe.load_vocabulary())


@pytest.mark.parametrize("job", JVM_ONLY_JOBS + PYTHON_WORKER_JOBS)
def test_job_handles_empty_input_and_avoids_expensive_operators(spark, empty_dir, job):
    with plans_of_writes() as plans:
        result_df = job(spark, empty_dir)
    python_operators = (
        "Python|Pandas|Arrow" if job in JVM_ONLY_JOBS else "BatchEvalPython"
    )
    assert not re.search(
        f"CartesianProduct|NestedLoopJoin|{python_operators}",
        "".join([*plans, get_physical_plan(result_df)]),
    )
    assert result_df.collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text(1, 1500)
    shared_text = generate_text(2, 60)
    benchmark_text = generate_text(3, 30)
    unique_text = generate_text(4, 200)
    rows = [
        (1, "too short"),
        (2, original),
        (3, f"{original} again"),
        (4, f"{generate_text(5, 200)}\n{shared_text}"),
        (5, f"{unique_text} {shared_text}"),
        (6, f"{generate_text(6, 100)} {benchmark_text}"),
    ]
    assert_same_rows(
        run_pipeline_and_decode(spark, tmp_path, rows, [(1, benchmark_text)]),
        [rows[1], rows[3], (5, f"{unique_text} ")],
    )


def test_deduplication_prefers_uncontaminated_docs_and_drops_short_remainders(
    spark, tmp_path
):
    shared_text = generate_text(1, 80)
    duplicate_text = generate_text(2, 6000)
    benchmark_text = generate_text(3, 14)
    rows = [
        (1, f"{generate_text(4, 100)} {shared_text} {benchmark_text}"),
        (2, f"{duplicate_text} {benchmark_text}"),
        (3, f"{generate_text(5, 100)} {benchmark_text} {generate_text(6, 100)}"),
        (4, shared_text),
        (5, duplicate_text),
        (6, f"{shared_text[:300]} {generate_text(7, 19)}"),
        (7, f"{shared_text[:300]} {generate_text(8, 20)}"),
    ]
    assert (
        simhash.fingerprint(duplicate_text.encode())
        ^ simhash.fingerprint(rows[1][1].encode())
    ).bit_count() <= 4
    actual = {
        doc_id: text.strip()
        for doc_id, text in collect_tuples(
            run_pipeline_and_decode(spark, tmp_path, rows, [(1, benchmark_text)])
        )
    }
    assert actual == {4: shared_text, 5: duplicate_text, 7: generate_text(8, 20)}


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    expected = [
        (6, generate_text(6, 30_000)),
        (7, generate_text(7, 60)),
        (9, generate_text(90, 60)),
        (9, f"{generate_text(91, 60)} "),
    ]
    expected.append((None, generate_text(10, 40)))
    assert_same_rows(run_pipeline_and_decode(spark, tmp_path, EDGE_CASE_ROWS), expected)


def test_interrupted_run_resumes_after_last_published_stage(spark, tmp_path, capsys):
    rows = [
        (1, "too short"),
        (2, generate_text(2, 60)),
        (3, generate_text(2, 60)),
        (4, generate_text(4, 60)),
    ]
    docs = documents(spark, rows, clashing=True)
    docs.write.parquet(f"{tmp_path}/documents")
    catalogue = {"run": corpus_pipeline.run}
    args = ["run", "--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    assert (
        main([*args, "--after", "bpe_encoding"], catalogue) == 1
        and "To go on" in capsys.readouterr().err
    )
    assert (
        main([*args, "--after", "quality_rules"], catalogue) == 1
        and "is missing" in capsys.readouterr().err
    )
    assert (
        main(args, catalogue) == 1
        and "table benchmark is missing" in capsys.readouterr().err
    )

    create_small_dataframe(
        spark, [(1, generate_text(4, 20))], AUXILIARY_SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark")
    with interrupted("benchmark_decontamination"):
        main([*args, "--after", "quality_rules"], catalogue)
    assert main([*args, "--after", "suffix_array_dedup"], catalogue) == 0
    assert [
        Output(spark, f"{tmp_path}/out/{name}").edition
        for name, _ in corpus_pipeline.STAGES
    ] == [1] * 5
    cleaned_df = open_table(spark, f"{tmp_path}/out/benchmark_decontamination")
    assert (
        cleaned_df.dtypes == docs.dtypes
        and cleaned_df.collect() == docs.where("doc_id = 2").collect()
    )
    assert collect_tuples(
        bpe.decode(
            open_table(spark, f"{tmp_path}/out/bpe_encoding"), bpe.load_vocabulary()
        )
    ) == [rows[1]]


def test_stages_preserve_extra_columns_of_any_type(spark, empty_dir):
    extra_columns = [
        "map('a', array(1)) AS tags",
        "TIMESTAMP '2020-03-08 09:00:00' AS seen",
        "1.50 AS price",
        "NULL AS unset",
    ]
    docs = documents(spark, [(1, generate_text(1, 50))]).selectExpr("*", *extra_columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, empty_dir)
        assert result_df.dtypes == docs.dtypes and result_df.collect() == docs.collect()


def test_cli_runs_job_and_reports_missing_input(spark, tmp_path, capsys):
    documents(spark, [(1, "Hello world")]).write.parquet(f"{tmp_path}/crawl")
    args = ["token_digests", "--input", str(tmp_path), "--output", str(tmp_path)]
    assert (
        main(args, find_module_jobs(jobs)) == 1
        and "table documents is missing" in capsys.readouterr().err
    )
    assert (
        main(
            [*args, "--table", "documents", f"{tmp_path}/crawl"], find_module_jobs(jobs)
        )
        == 0
    )
    assert collect_tuples(
        open_table(spark, f"{tmp_path}/token_digests").select("doc_id", "n_tokens")
    ) == [(1, 2)]
