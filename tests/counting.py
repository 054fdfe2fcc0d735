"""Helper for collecting row counts from Spark stage metrics."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def counting_rows(spark):
    """Yield a Counter, populated on exit, of the rows ``read`` from files and ``shuffled`` by the block's jobs."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    row_counts = Counter()
    sc.addJobTag(job_tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )
