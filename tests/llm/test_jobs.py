"""End-to-end tests for the corpus jobs: CLI execution and recovery from executor loss."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from curbside.llm import jobs
from curbside.llm.__main__ import main
from curbside.llm.corpus import read_documents

SHUFFLING_JOBS = [
    jobs.repeated_passage_removal,
    jobs.near_copy_groups,
    jobs.text_likelihoods,
    jobs.archive_round_trip,
    jobs.packed_pieces,
]


def simulate_executor_loss(spark):
    """Discard the executor's shuffle outputs and cached blocks, as if it had been lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("job", SHUFFLING_JOBS, ids=lambda job: job.__name__)
def test_result_is_unchanged_after_executor_loss(spark, small_data, job):
    result = job(spark, small_data)
    expected = sorted(result.collect())
    simulate_executor_loss(spark)
    assert sorted(result.collect()) == expected != []


def test_cli_runs_job_and_does_not_overwrite_output(spark, small_data, tmp_path):
    args = ["license_findings", small_data, str(tmp_path / "result")]
    main(args)
    assert (
        spark.read.parquet(args[-1]).count()
        == read_documents(spark, small_data).count()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
