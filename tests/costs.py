"""Shuffle cost measurement based on Spark's stage metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the shuffle write ``rows`` and ``bytes`` of the block's jobs."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    store = jvm_sc.statusStore()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    unread_stages = {
        stage_id
        for job in map(sc.statusTracker().getJobInfo, job_ids)
        for stage_id in job.stageIds
    }
    for stage_id in list(unread_stages):
        # In long sessions the status store evicts skipped stages first, even recent ones. They wrote no shuffle data.
        with suppress(Py4JJavaError):
            stage = store.lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            unread_stages.remove(stage_id)
    assert len(unread_stages) <= sum(
        store.job(job_id).numSkippedStages() for job_id in job_ids
    ), "Spark forgot stages that ran"
