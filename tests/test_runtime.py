"""Test the checkpoint directory, concurrent jobs and task retries."""

import threading
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from assayline import ColumnRule, EntitySpec, Expectation, KeyPair, ingest_entity
from assayline.errors import AssaylineError
from assayline.plans.reconcile import reconcile_entity
from assayline.runtime import (
    truncate_lineage,
    estimate_size_bytes,
    parallel_map,
    run_with_dependencies,
    new_scratch_path,
    get_checkpoint_dir,
)
from assayline.spec import DROP
from tests.support import assert_same_rows


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "work")
    second_path = new_scratch_path(spark, "work")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(AssaylineError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_job_does_not_cancel_other_jobs(spark):
    results = []

    def job(divisor):
        results.append(10 // divisor)

    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, job, [0, 1, 2])
    assert sorted(results) == [5, 10]


def test_task_retries_do_not_affect_rows_or_counts(spark, warehouse):
    def fail_on_first_attempt(number):
        if number % 250 == 200 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return number % 10

    spark.udf.register("fragile", fail_on_first_attempt, "bigint")
    warehouse.replace("bronze", spark.range(0, 1000, 1, 4))
    spec = EntitySpec(
        "shop.item",
        "item",
        "bronze",
        "silver",
        keys=[KeyPair("id", "id")],
        columns=[ColumnRule("id", "id"), ColumnRule("id", "digit", "fragile(src.id)")],
        expectations=[Expectation("not_round", "digit > 0", DROP)],
    )
    report = ingest_entity(warehouse, spec)
    assert (report.rows_in, report.rows_kept, list(report.failures.values())) == (
        1000,
        900,
        [100],
    )
    assert_same_rows(
        warehouse.read("silver"),
        [(number, number % 10) for number in range(1000) if number % 10],
    )
    summary = reconcile_entity(warehouse, spec).summary
    assert list(summary.values()) == [
        1000,
        900,
        0.9,
        1.0,
        1.0,
        900,
        {"id": 0, "digit": 0},
    ]


def test_job_waits_only_for_its_own_dependencies(spark):
    downstream_ran = threading.Event()
    jobs = {
        "slow": lambda: downstream_ran.wait(30),
        "quick": lambda: True,
        "follower": downstream_ran.set,
    }
    results = run_with_dependencies(
        spark,
        lambda name: jobs[name](),
        {"slow": [], "quick": [], "follower": ["quick"]},
    )
    assert results["slow"]


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(3)
    for _ in range(30):
        df = truncate_lineage(df.join(df.distinct(), "id"))
    assert estimate_size_bytes(df) < 2**63
    assert_same_rows(df, [(0,), (1,), (2,)])
