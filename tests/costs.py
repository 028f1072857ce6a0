"""Helpers for measuring query cost from physical plan operators and execution metrics."""

import uuid
from collections import Counter
from contextlib import contextmanager


def get_executed_operators(rows):
    """Return the operators of the DataFrame's executed plan in post-order (children first)."""

    def walk_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif node.nodeName() != "ReusedExchange":
            children = node.children()
            for i in range(children.size()):
                yield from walk_plan(children.apply(i))
            yield node

    return list(walk_plan(rows._jdf.queryExecution().executedPlan()))


def shuffled_rows(rows):
    """Execute the DataFrame and count shuffle records written since the last materialization."""
    rows.collect()
    metrics = (
        node.metrics().get("shuffleRecordsWritten")
        for node in get_executed_operators(rows)
    )
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


@contextmanager
def shuffling(spark):
    """Yield a Counter that is populated on exit with metrics for all jobs run in the block.

    `rows` and `bytes` count shuffle writes; `scanned` counts input rows read from tables.
    """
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
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session, Spark quickly evicts skipped stages from its status store.
        if sc.statusTracker().getStageInfo(stage_id) is not None:
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics.update(scanned=stage.inputRecords())
