"""Predict whether health benefits are covered: load filings, train and compare classifiers, and score new ones."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from covercast.learning.families import MODEL_FAMILIES
from covercast.learning.parallel import PARALLELISM
from covercast.learning.tuning import BINNED_RAW, EXACT
from covercast.plans import (
    explanations,
    features,
    ingestion,
    metrics,
    predictions,
    preparation,
    profiles,
    rankings,
    retraining,
    searches,
    streams,
    study,
)
from covercast.session import create_cli_session
from covercast.sources.versions import (
    compact_appended,
    has_version,
    read_table,
    write_table,
)

JOB_MODULES = (
    *(study, rankings, ingestion, preparation, profiles, features),
    *(predictions, searches, retraining, explanations, metrics, streams),
)
ROC_AUC_METRICS = {"exact": EXACT, "binned-raw": BINNED_RAW}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public job functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""

    def is_job(function: Callable) -> bool:
        signature = inspect.signature(function)
        required = [
            name
            for name, parameter in signature.parameters.items()
            if parameter.default is parameter.empty
        ]
        return (
            required == ["spark", "data_dir"]
            and signature.return_annotation == "DataFrame"
        )

    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and is_job(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("covercast").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs available to 'run'."""
    for name, job in jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of tables. With --output, its result is stored there as the table 'result'."""
    job = jobs()[options.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result = job(
        create_cli_session(),
        options.data,
        **({"output": options.output} if accepts_output else {}),
    )
    _show(
        write_table(result, f"{options.output}/result") if options.output else result,
        options,
    )


def _study(options: argparse.Namespace) -> None:
    """Run the whole study on CSV files, and print its reports."""
    spark = create_cli_session()
    families = [
        MODEL_FAMILIES[name].untuned() if options.quick else MODEL_FAMILIES[name]
        for name in options.families
    ]
    metric = ROC_AUC_METRICS[options.measure]
    study.run_study(
        spark,
        options.input,
        options.output,
        families,
        options.parallelism,
        metric,
        **_get_csv_options(options),
    )
    for name in study.REPORTS:
        if has_version(spark, f"{options.output}/{name}"):
            print(name)
            _show(read_table(spark, f"{options.output}/{name}"), options)


def _prepare(options: argparse.Namespace) -> None:
    """Clean and label CSV files, overwriting the table 'prepared'."""
    _show(
        ingestion.prepare_files(
            create_cli_session(),
            options.input,
            options.output,
            **_get_csv_options(options),
        ),
        options,
    )


def _rank(options: argparse.Namespace) -> None:
    """Rank the plans in CSV files by the dental benefits they cover, overwriting the table 'ranking'."""
    _show(
        rankings.rank_files(
            create_cli_session(),
            options.input,
            options.output,
            **_get_csv_options(options),
        ),
        options,
    )


def _load(options: argparse.Namespace) -> None:
    """Incrementally append new CSV files in a folder to the table 'prepared'."""
    spark = create_cli_session()
    _show(
        streams.load_landed_files(
            spark, options.input, options.output, **_get_csv_options(options)
        ),
        options,
    )


def _score(options: argparse.Namespace) -> None:
    """Score every filing with a saved model, overwriting the table 'predictions'."""
    _show(
        predictions.score_filings(
            create_cli_session(), options.data, options.model, options.output
        ),
        options,
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact the batches that a stream has appended to a table, and print the folders that can now be expired."""
    for folder in compact_appended(create_cli_session(), options.table):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="covercast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    path_help = {
        "--input": "a CSV file or a folder of them",
        "--data": "the folder that holds the Parquet tables",
        "--model": "the folder of a stored model",
        "--output": "the folder that receives tables and models",
    }

    def add_command(
        name: str, handler: Callable, *required_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in required_flags:
            subparser.add_argument(flag, required=True, help=path_help[flag])
        if "--input" in required_flags:
            subparser.add_argument(
                "--delimiter", default=",", help="what separates the fields"
            )
            subparser.add_argument(
                "--no-header",
                action="store_true",
                help="the files start with their first record",
            )
            subparser.add_argument(
                "--max-fields",
                type=int,
                help="the most fields in any record; saves measuring it",
            )
        if required_flags:
            subparser.add_argument(
                "--rows",
                type=int,
                default=40,
                help="how many rows of each table to print",
            )
        return subparser

    add_command("jobs", _list_jobs)
    run_cmd = add_command("run", _run, "--data")
    run_cmd.add_argument("job", choices=jobs(), metavar="job")
    run_cmd.add_argument("--output", help=path_help["--output"])
    study_cmd = add_command("study", _study, "--input", "--output")
    study_cmd.add_argument(
        "--families", nargs="+", choices=MODEL_FAMILIES, default=list(MODEL_FAMILIES)
    )
    study_cmd.add_argument(
        "--quick", action="store_true", help="try only each family's default settings"
    )
    study_cmd.add_argument(
        "--parallelism",
        type=int,
        default=PARALLELISM,
        help="how many fits may run at once",
    )
    study_cmd.add_argument(
        "--measure",
        choices=ROC_AUC_METRICS,
        default="exact",
        help="the ROC area that picks each winner",
    )
    add_command("rank", _rank, "--input", "--output")
    add_command("prepare", _prepare, "--input", "--output")
    add_command("load", _load, "--input", "--output")
    add_command("score", _score, "--data", "--model", "--output")
    add_command("compact", _compact).add_argument(
        "table", help="the folder of a table that a stream adds to"
    )
    return parser


def _get_csv_options(options: argparse.Namespace) -> dict:
    column_limit = {"maxColumns": options.max_fields + 1} if options.max_fields else {}
    return {
        "sep": options.delimiter.replace(r"\t", "\t"),
        "header": not options.no_header,
        **column_limit,
    }


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=40)
