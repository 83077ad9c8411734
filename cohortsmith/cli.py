"""The command line: list the jobs, or run one."""

import argparse
import inspect
import logging
from collections.abc import Sequence

import yaml
from pyspark.sql import SparkSession

from cohortsmith.catalog import Job, discover_jobs
from cohortsmith.config import load_config
from cohortsmith.session import create_session
from cohortsmith.storage import Folder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    jobs = discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortsmith").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:38}{inspect.getdoc(job).splitlines()[0]}")
    else:
        try:
            options = _get_job_options(jobs[args.job], args)
        except (OSError, ValueError) as error:
            parser.error(str(error))
        _run_job(create_session(args.job), jobs[args.job], args, options)


def _run_job(
    spark: SparkSession, job: Job, args: argparse.Namespace, options: dict
) -> None:
    result_df = job(spark, args.data, **options)
    if args.save_result or (args.out and "out_dir" not in options):
        result_df = (Folder(spark, args.out) / args.job).write_table(result_df)
    if args.show:
        result_df.show(args.show, truncate=40)


def _get_job_options(job: Job, args: argparse.Namespace) -> dict:
    supported_options = list(inspect.signature(job).parameters)[2:]
    if args.save_result and not args.out:
        raise ValueError("--save-result needs --out")
    options = {}
    for option in args.option:
        name, _, value = option.partition("=")
        if name not in supported_options:
            raise ValueError(
                f"{args.job} has no option {name!r}; it takes {supported_options}"
            )
        options[name] = yaml.safe_load(value)
    if args.config:
        options["config"] = load_config(args.config)
    if args.out and "out_dir" in supported_options:
        options["out_dir"] = args.out
    return options


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortsmith", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it gives")

    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the source tables"
    )
    run_parser.add_argument(
        "--out",
        help="folder for the job's tables; a job without any stores its result in OUT/JOB",
    )
    run_parser.add_argument(
        "--save-result",
        action="store_true",
        help="store the result in OUT/JOB in any case",
    )
    run_parser.add_argument(
        "--config", help="YAML file with changes to the default configuration"
    )
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further argument of the job, such as resume=true",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    return parser
