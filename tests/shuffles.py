"""Test helper for counting the shuffle records written by a Spark action."""

from collections.abc import Callable


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext

    def get_stage_ids() -> set[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup()))
        return {stage_id for job in jobs for stage_id in job.stageIds}

    prior_stage_ids = get_stage_ids()
    action()
    status_store = sc._jsc.sc().statusStore()
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in get_stage_ids() - prior_stage_ids
    )
