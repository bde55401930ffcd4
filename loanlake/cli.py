"""Command-line interface: ``python -m loanlake JOB INPUT [options]``.

Each job's options are generated from the keyword-only parameters of its function.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime, timezone
from typing import get_args, get_origin

from loanlake.jobs import JOBS
from loanlake.plans.reports.dispatch import REPORTS
from loanlake.session import create_cluster_session, create_local_session


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


_TYPE_PARSERS = {datetime: _parse_utc_datetime, date: date.fromisoformat}


def scheduled_defaults(now: datetime) -> dict[str, object]:
    """Return the default job options for a single scheduled run at ``now``."""
    return {
        "run_time": now,
        "run_times": [now],
        "run_dates": [now.date()],
        "report_dates": [now.date()],
        "reports": list(REPORTS),
        "load_cutoffs": [],
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanlake", description="Run a loan warehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("input", help="the folder that the job reads")
        subparser.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
        subparser.add_argument(
            "--result", help="save the result as Parquet in this new folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_list = get_origin(parameter.annotation) is Sequence
        kwargs = {
            "type": _TYPE_PARSERS.get(arg_type, arg_type),
            "nargs": "+" if is_list else None,
        }
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=argparse.SUPPRESS,
        required=parameter.name == "output",
        **kwargs,
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job, input_dir, cores, result_dir = (
        args.pop(k) for k in ("job", "input", "cores", "result")
    )
    now = args.get("run_time") or datetime.now(timezone.utc).replace(
        tzinfo=None, microsecond=0
    )
    job_params = inspect.signature(JOBS[job]).parameters
    defaults = {
        key: value
        for key, value in scheduled_defaults(now).items()
        if key in job_params
    }
    spark = create_local_session(cores) if cores else create_cluster_session()
    result_df = JOBS[job](spark, input_dir, **(defaults | args))
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)
