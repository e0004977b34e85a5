"""Collect stage metrics for the Spark jobs run by a block of code."""

from contextlib import contextmanager


@contextmanager
def recorded_stages(spark):
    """Yield a list that is filled on exit with the metrics of the stages run in the ``with`` block."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        jvm_context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids, stages = get_job_ids(), []
    yield stages
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - prior_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    )
