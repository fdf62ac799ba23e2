"""Check that results are unchanged when an executor failure loses shuffle output."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from runrate.llm import queries
from runrate.sources.scratch import unique_name
from tests.support import assert_rows_equal, tuples

POLL_INTERVAL_SECONDS = 0.02


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output once in every third job, then assert that a stage retried."""
    sc = spark.sparkContext
    job_group = unique_name("losses")
    stop_event = threading.Event()
    tracker = sc.statusTracker()
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    faulted_jobs = set()

    def inject_faults() -> None:
        while not stop_event.wait(POLL_INTERVAL_SECONDS):
            if (
                targets := {job for job in tracker.getActiveJobsIds() if job % 3 == 0}
                - faulted_jobs
            ):
                env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
                faulted_jobs.update(targets)

    fault_injector = threading.Thread(target=inject_faults)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = {
        n
        for job in tracker.getJobIdsForGroup(job_group)
        for n in tracker.getJobInfo(job).stageIds
    }
    assert any(
        info and info.currentAttemptId for info in map(tracker.getStageInfo, stage_ids)
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_tables):
    shuffle_queries = queries.source_mix, queries.packed_pieces, queries.near_duplicates
    expected = [tuples(query(spark, sample_tables)) for query in shuffle_queries]
    with losing_shuffle_output(spark):
        for query, rows in zip(shuffle_queries, expected):
            assert_rows_equal(query(spark, sample_tables), rows)
