"""Count the rows that a job shuffles and broadcasts."""

from collections import Counter

from pyspark.sql import DataFrameWriter


def record_exchange_metrics(monkeypatch) -> list[Counter]:
    """Return a list that collects `shuffled` and `broadcast` row counts for each Parquet write."""
    exchange_metrics = []
    original_parquet = DataFrameWriter.parquet

    def write_with_metrics(writer, *args, **options):
        plan = writer._df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
        exchange_metrics.append(_count_exchange_rows(plan))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return exchange_metrics


def _count_exchange_rows(plan) -> Counter:
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_exchange_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_exchange_rows(plan.plan())
    row_counts, children = Counter(), plan.children()
    if node_type == "ShuffleExchangeExec":
        row_counts["shuffled"] = plan.metrics().apply("shuffleRecordsWritten").value()
    if node_type == "BroadcastExchangeExec":
        row_counts["broadcast"] = plan.metrics().apply("numOutputRows").value()
    return sum(
        (_count_exchange_rows(children.apply(i)) for i in range(children.size())),
        row_counts,
    )
