"""Run one job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from smogcast.plans.catalog import JOBS
from smogcast.plans.publish import CSV_LINES, MERGED_CSV
from smogcast.session import build_session

# Each job exposes only the options that match a parameter in its function signature.
OPTIONS = {
    "strict": {"action": "store_true", "help": "fail instead of reporting"},
    "every": {"help": "keep running at an interval such as '1 hour'"},
    "stations": {"nargs": "+", "metavar": "ID", "help": "read only these stations"},
    "start_date": {"type": date.fromisoformat, "help": "the first day, as YYYY-MM-DD"},
    "end_date": {"type": date.fromisoformat, "help": "the last day, as YYYY-MM-DD"},
    "hours_needed": {
        "type": int,
        "help": "forecast from so many recent rows and ten more",
    },
    "extended_hours": {
        "type": int,
        "help": "also answer from so many recent rows and ten more",
    },
    "source": {"choices": [CSV_LINES, MERGED_CSV], "help": "what to upload"},
    "skip_logs": {
        "action": "store_true",
        "help": "compact without appending the logs first",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smogcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--workspace", help="the folder for outputs, shared between jobs"
        )
        command.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        command.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
        for option in filter(OPTIONS.get, inspect.signature(job).parameters):
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(flag, default=argparse.SUPPRESS, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job, master, output = (args.pop(name) for name in ("job", "master", "output"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smogcast").setLevel(logging.INFO)
    result = JOBS[job](build_session(master), **args)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
