"""Command-line interface for listing jobs, running a job and onboarding custom input files."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from promolift.campaign import Campaign
from promolift.plans.onboarding import onboard
from promolift.plans.registry import get_jobs
from promolift.session import build_session
from promolift.sources.inputs import CATALOG_PREFIX
from promolift.sources.outputs import Outputs
from promolift.sources.own_files import ItemLayout, OwnInput


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.command == "onboard":
        job, source = onboard, args.inputs
    else:
        job = get_jobs().get(args.job)
        source = args.data or dict(args.table)
    if job is None:
        parser.error(f"there is no job called {args.job!r}; 'list' shows them all")
    try:
        campaign = Campaign(
            **{field.name: getattr(args, field.name) for field in fields(Campaign)}
        )
    except ValueError as error:
        parser.error(str(error))
    job_params = inspect.signature(job).parameters
    if args.budget is not None and "budget" not in job_params:
        parser.error(f"{job.__name__} takes no budget")
    options = {"campaign": campaign, "output_dir": args.output, "budget": args.budget}

    spark = build_session(args.master)
    result = job(
        spark,
        source,
        **{name: value for name, value in options.items() if name in job_params},
    )
    if args.output:
        result = Outputs(spark, args.output).write(f"{job.__name__}_result", result)
    result.show(args.show, truncate=False)


def _named_table(text: str) -> tuple[str, str]:
    name, table = text.split("=", 1)
    return name, CATALOG_PREFIX + table


def _own_inputs(path: str) -> dict[str, OwnInput]:
    try:
        input_configs = json.loads(Path(path).read_text(encoding="utf-8"))
        return {
            name: OwnInput(
                **config
                | {"items": config.get("items") and ItemLayout(**config["items"])}
            )
            for name, config in input_configs.items()
        }
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="promolift", description="Evaluate A/B-tested coupon campaigns."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    parent_parsers = [_build_common_parser()]
    run_parser = subparsers.add_parser(
        "run", parents=parent_parsers, help="run one job"
    )
    run_parser.add_argument("job", help="the job's name")
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="a folder of <table>.parquet, or catalog:<name prefix>"
    )
    source_group.add_argument(
        "--table",
        type=_named_table,
        action="append",
        help="<input>=<catalog table>, for each input",
    )
    run_parser.add_argument(
        "--budget", type=float, help="reais to spend, for budgeted_offer_allocation"
    )
    onboard_parser = subparsers.add_parser(
        "onboard",
        parents=parent_parsers,
        help="load your own files and write the report from them",
    )
    onboard_parser.add_argument(
        "inputs",
        type=_own_inputs,
        help="a JSON file with each input's table, path, format and options",
    )
    onboard_parser.set_defaults(budget=None)
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="the folder for the job's tables and its result, <job>_result"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many result rows to print (default: %(default)s)",
    )
    campaign_group = parser.add_argument_group(
        "campaign", "the fields of promolift.Campaign; dates are YYYY-MM-DD"
    )
    for field in fields(Campaign):
        arg_type = (
            date.fromisoformat
            if isinstance(field.default, date)
            else type(field.default)
        )
        option = f"--{field.name.replace('_', '-')}"
        campaign_group.add_argument(
            option, type=arg_type, default=field.default, help="default: %(default)s"
        )
    return parser
