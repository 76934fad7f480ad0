"""What it takes to compute a table."""

from pyspark.sql import DataFrame


def sum_plan_metric(rows: DataFrame, name: str) -> int:
    """Compute `rows` and add up one metric, such as `shuffleRecordsWritten`, over the steps of their plan."""

    def total(step) -> int:
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(step.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(step.plan())
        own = step.metrics().apply(name).value() if step.metrics().contains(name) else 0
        return own + sum(
            total(step.children().apply(i)) for i in range(step.children().size())
        )

    rows.collect()
    return total(rows._jdf.queryExecution().executedPlan())
