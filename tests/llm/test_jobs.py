from pathlib import Path

import pytest

from newsloom.cli import find_jobs, main
from newsloom.llm import jobs, sql
from tests.support import rows, run_sql, to_sorted_tuples


@pytest.mark.parametrize(
    ("job", "statement"),
    [(jobs.exact_dedup, sql.EXACT_DUPLICATES), (jobs.jaccard_join, sql.SIMILAR_GROUPS)],
    ids=["exact", "similar"],
)
def test_job_matches_reference_sql(spark, data_root, data_dir, job, statement):
    input_dir = f"{data_root}/odd" if Path(data_root, "odd").exists() else data_dir
    actual = job(spark, input_dir)
    expected = run_sql(input_dir, statement)
    assert actual.columns == expected.column_names
    assert rows(actual) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "name", ["document_fingerprints", "source_mix", "token_counts"]
)
def test_cli_writes_one_row_per_document(spark, data_dir, tmp_path, name):
    main(
        [name, data_dir, "--result", f"{tmp_path}/result"],
        spark,
        find_jobs(jobs.__name__),
    )
    expected = to_sorted_tuples(run_sql(data_dir, "SELECT doc_id FROM documents"))
    assert rows(spark.read.parquet(f"{tmp_path}/result"), "doc_id") == expected
