"""Run a corpus job on a folder of tables and write its result."""

import argparse
from collections.abc import Sequence

from shoptrail.llm.plans import JOBS
from shoptrail.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="shoptrail.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="the corpus: a folder of <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    jobs[args.job](build_session(f"shoptrail-{args.job}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
