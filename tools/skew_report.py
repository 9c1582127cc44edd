"""Report shuffle skew for each plan.

    python -m tools.skew_report FOLDER [NAME ...]

Plans run with broadcast joins disabled and AQE thresholds scaled down, so that a few million rows
exercise the same execution paths as a large cluster. For each plan, the report uses the event log
to find the stage whose largest task exceeds the per-partition average shuffle read by the most
records.
"""

import json
import re
import sys
import tempfile
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from shoptrail import build_session
from shoptrail.operators import joins
from shoptrail.plans.index import all_plans

NUM_PARTITIONS = 16


def run_plans(location: str, patterns: list[str], log_folder: str) -> None:
    spark = build_session(
        "skew-report",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "16g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": log_folder,
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        },
    )
    joins.MAX_BROADCAST_KEYS, joins.HEAVIEST_KEYS = 0, 10
    plans = all_plans()

    def run_plan(name: str) -> None:
        spark.sparkContext.setLocalProperty("plan", name)
        plans[name](spark, location).write.format("noop").mode("overwrite").save()

    plan_names = [
        n for n in plans if not patterns or any(re.fullmatch(p, n) for p in patterns)
    ]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_plan, plan_names))
    spark.stop()


def report(event_log_path: Path) -> None:
    plan_by_stage = {}
    shuffle_reads_by_stage = defaultdict(list)
    task_seconds_by_plan = defaultdict(list)
    for line in event_log_path.open():
        if line.startswith('{"Event":"SparkListenerStageSubmitted"'):
            event = json.loads(line)
            plan_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "plan"
            )
        elif line.startswith('{"Event":"SparkListenerTaskEnd"'):
            event = json.loads(line)
            if metrics := event.get("Task Metrics"):
                stage_id = event["Stage ID"]
                shuffle_reads_by_stage[stage_id].append(
                    metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
                task_seconds_by_plan[plan_by_stage[stage_id]].append(
                    metrics["Executor Run Time"] / 1000
                )
    print(
        f"{'plan':34}{'task s':>7}{'longest':>8}{'shuffled':>10}{'fullest':>9}{'of stage':>10}"
    )
    for name, task_seconds in task_seconds_by_plan.items():
        stage_reads = [
            reads
            for stage_id, reads in shuffle_reads_by_stage.items()
            if plan_by_stage[stage_id] == name
        ]
        most_skewed_reads = max(
            stage_reads, key=lambda reads: max(reads) - sum(reads) / NUM_PARTITIONS
        )
        print(
            f"{name:34}{sum(task_seconds):7.0f}{max(task_seconds):8.1f}{sum(map(sum, stage_reads)):10d}"
            f"{max(most_skewed_reads):9d}{sum(most_skewed_reads):10d}"
        )


if __name__ == "__main__":
    folder = tempfile.mkdtemp(prefix="run-")
    run_plans(sys.argv[1], sys.argv[2:], folder)
    report(
        next(path for path in Path(folder).iterdir() if not path.name.startswith("."))
    )
