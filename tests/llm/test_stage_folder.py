"""Tests for resuming a failed job from stage checkpoints without mixing input versions."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from curbside.llm.stage_folder import StageStore


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "input" / "nested").mkdir(parents=True)
    input_file = tmp_path / "input" / "nested" / "rows.txt"
    input_file.write_text("first")
    return input_file


def open_stage_folder(spark, tmp_path):
    return StageStore(spark, str(tmp_path / "output"), [str(tmp_path / "input")])


def test_restart_recomputes_only_failed_stage(spark, tmp_path, delivery):
    initial_store = open_stage_folder(spark, tmp_path)
    initial_store.result("early", lambda: spark.range(3))
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        initial_store.result("late", lambda: failing_df)

    resumed_store = open_stage_folder(spark, tmp_path)
    assert (
        resumed_store.result("early", lambda: pytest.fail("computed twice")).count()
        == 3
    )
    assert resumed_store.result("late", lambda: spark.range(5)).count() == 5
    assert resumed_store.result("empty", lambda: spark.range(0)).collect() == []


def test_rejects_checkpoints_when_input_files_change(spark, tmp_path, delivery):
    open_stage_folder(spark, tmp_path)
    delivery.write_text("corrected")
    with pytest.raises(FileExistsError):
        open_stage_folder(spark, tmp_path)


def test_rejects_directory_with_unrelated_content_without_modifying_it(
    spark, tmp_path, delivery
):
    (tmp_path / "output" / "early").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        open_stage_folder(spark, tmp_path)
    assert [path.name for path in (tmp_path / "output").iterdir()] == ["early"]
