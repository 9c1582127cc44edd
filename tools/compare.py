"""Benchmark plans on any data folder and validate their results against the reference SQL.

    python -m tools.compare FOLDER [NAME ...]

A name may be a regular expression. Extra Spark settings come from SPARK_SETTINGS, as JSON.
"""

import json
import os
import re
import sys
import time

from shoptrail import build_session
from shoptrail.plans import sql
from shoptrail.plans.index import all_plans
from tests.comparison import assert_matches_sql


def main(location: str, patterns: list[str]) -> int:
    settings = {
        "spark.master": "local[8]",
        "spark.driver.memory": "12g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        **json.loads(os.environ.get("SPARK_SETTINGS", "{}")),
    }
    spark = build_session("compare", settings)
    failures = 0
    for name, plan in all_plans().items():
        if patterns and not any(re.fullmatch(pattern, name) for pattern in patterns):
            continue
        try:
            start_time = time.perf_counter()
            result = plan(spark, location).toArrow()
            report = f"{time.perf_counter() - start_time:6.2f}s {len(result):7d} rows"
            if name in sql.list_sql_plans():
                assert_matches_sql(result, location, name)
                report += " ="
        except Exception as error:
            failures += 1
            report = f"FAILED {type(error).__name__}: {str(error)[:700]}"
        print(f"{name:34s}{report}", flush=True)
    return failures


if __name__ == "__main__":
    sys.exit(bool(main(sys.argv[1], sys.argv[2:])))
