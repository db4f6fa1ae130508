"""The command line: run a whole job on folders of CSV files, or any named query."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from buycast import presets
from buycast.catalog import discover_queries
from buycast.jobs import from_csv
from buycast.jobs.deliveries import score_delivery
from buycast.session import build_session
from buycast.sources.csv_export import SUBMISSION_HEADER
from buycast.sources.csv_headers import load_by_header
from buycast.sources.csv_lines import read_lines
from buycast.sources.storage import write_table

_CSV_JOBS = {
    "features": from_csv.export_features,
    "submit": from_csv.submit_one_model,
    "predict": from_csv.predict_purchases,
}


def _docstring_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    try:
        return name, _lists_to_tuples(json.loads(value))
    except json.JSONDecodeError:
        return name, value


def _lists_to_tuples(value):
    """Recursively convert JSON lists to tuples, since learner parameters must be hashable."""
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="buycast", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    run = commands.add_parser("run", help="Run a named query on a folder of tables.")
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    run.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, as JSON or plain text",
    )

    for name, job in _CSV_JOBS.items():
        command = commands.add_parser(name, help=_docstring_summary(job))
        command.add_argument("training", help="folder of training CSV files")
        command.add_argument("scoring", help="folder of scoring CSV files")
        command.add_argument("output", help="folder for the results")
    commands.choices["predict"].add_argument(
        "--full-grids",
        action="store_true",
        help="search the full grids, not only their corners",
    )

    score = commands.add_parser("score", help=_docstring_summary(score_delivery))
    score.add_argument("saved", help="output folder of the run that saved the models")
    score.add_argument("delivery", help="folder of CSV files to score")
    score.add_argument("output", help="folder for the results")
    score.add_argument(
        "--models", nargs="+", metavar="NAME", help="use only these models"
    )
    for name in ("submit", "predict", "score"):
        commands.choices[name].add_argument(
            "--header",
            nargs=2,
            default=SUBMISSION_HEADER,
            metavar=("ID", "PREDICTION"),
            help="the column names of the submission",
        )

    load = commands.add_parser("load", help=_docstring_summary(load_by_header))
    load.add_argument("delivery", help="folder of CSV files with any columns")
    load.add_argument("output", help="folder for the results")
    return parser


def _run_query(args: argparse.Namespace) -> None:
    query = discover_queries()[args.query]
    params = dict(args.set)
    if "output" in inspect.signature(query).parameters:
        params["output"] = args.output
    result_df = query(build_session(args.local), args.data_dir, **params)
    if args.output:
        write_table(result_df, args.output, "result")
    else:
        result_df.show(truncate=False)


def _run_job(args: argparse.Namespace) -> None:
    spark = build_session(args.local)
    output = args.output.rstrip("/")
    options = {name: vars(args)[name] for name in ("header", "models") if name in args}
    if vars(args).get("full_grids"):
        options["searches"] = presets.FULL_SEARCHES
    if args.command == "load":
        load_by_header(read_lines(spark, args.delivery), output)
    elif args.command == "score":
        score_delivery(spark, args.saved.rstrip("/"), args.delivery, output, **options)
    else:
        job = _CSV_JOBS[args.command]
        job(spark, args.training, args.scoring, output, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("buycast").setLevel(logging.INFO)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{_docstring_summary(query)}"
                for name, query in discover_queries().items()
            )
        )
    elif args.command == "run":
        _run_query(args)
    else:
        _run_job(args)
