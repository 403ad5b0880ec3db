"""Fault injection that simulates worker loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.002


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Mark the only worker as lost whenever a job starts inside the `with` block.

    Spark then unregisters all shuffle output, so running tasks fail and upstream stages are rerun.
    """
    sc, stop_event = spark.sparkContext, Event()
    scheduler = sc._jsc.sc().dagScheduler()
    tracker = sc.statusTracker()
    host = sc.getConf().get("spark.driver.host")

    def inject_failures() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(_POLL_SECONDS):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                scheduler.workerRemoved("local", host, "made up for a test")
                affected_job_ids |= new_job_ids
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()

    # Each shuffle is a separate job, so a job with no failures runs one stage and skips the rest.
    def count_executed_stages(job_id: int) -> int:
        stages = filter(
            None, map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )
        return sum(stage.numCompletedTasks > 0 for stage in stages)

    assert any(
        count_executed_stages(job_id) > 1 for job_id in future.result()
    ), "No stage had to be run again."
