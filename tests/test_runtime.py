from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.ml import PipelineModel

from propensity import cli
from propensity.plans.tables import Tables
from propensity.runtime import (
    run_concurrently,
    get_shared_folder,
    materialize,
    stored_briefly,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_table_cleanup_removes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(2))
    with stored_briefly(spark.range(3)) as temp_df:
        paths = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths) and materialized_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_folder_falls_back_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/data/"}, sparkContext=context
    )
    assert get_shared_folder(session) == "file:/data/propensity"


def test_concurrent_jobs_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        jobs = [
            lambda: context.getLocalProperty("spark.scheduler.pool"),
            spark.range(3).count,
        ]
        assert run_concurrently(spark, jobs) == ["nightly", 3]
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)


def test_cli_runs_job_with_options(spark, tiny_dir, tmp_path, capsys):
    cli.main(["top_prospects", tiny_dir, "--count", "2", "--output-dir", str(tmp_path)])
    result_df = spark.read.parquet(capsys.readouterr().out.split()[-1])
    assert {row.score_rank for row in result_df.collect()} == {1, 2}


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.find_jobs())


def test_readme_lists_all_jobs_and_example_runs(spark, tiny_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []
    example = readme.split("```python")[1].split("```")[0]
    exec(
        example,
        {
            "offers": Tables(spark, tiny_dir).earlier,
            "model_folder": str(tmp_path / "model"),
        },
    )
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 2
