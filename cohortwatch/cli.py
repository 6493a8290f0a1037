"""Student retention reports and dropout early alerts."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cohortwatch.defaults import FEATURE_DEFAULTS, HOLDOUT_YEAR
from cohortwatch.operators.retention import STANDARD_REPORTS
from cohortwatch.plans import catalog
from cohortwatch.plans.early_alert import run_all_stages, run_risk_models
from cohortwatch.plans.reports import run_reports
from cohortwatch.plans.scoring import score_students
from cohortwatch.schema import FEATURE_FIELDS, FEATURES, STUDENTS, MissingColumnsError
from cohortwatch.session import start_session
from cohortwatch.sources.csv_files import read_csv, write_csv
from cohortwatch.sources.folders import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortwatch").setLevel(logging.INFO)
    try:
        arguments.command(start_session(), arguments)
    except (MissingColumnsError, FileExistsError) as error:
        raise SystemExit(f"cohortwatch: {error}") from error


def _run_pipeline(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run everything on a cohort file: reports, models, outreach list and saved model."""
    run_all_stages(
        spark,
        arguments.cohort,
        arguments.output,
        arguments.tune,
        arguments.holdout_year,
    ).show()


def _publish_reports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the retention reports on a cohort file."""
    custom_queries = {
        path.stem: path.read_text(encoding="utf-8") for path in arguments.sql
    }
    reports = run_reports(
        spark, arguments.cohort, arguments.output, custom_queries or STANDARD_REPORTS
    )
    for label, report in reports.items():
        print(label)
        report.show(truncate=40)


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train both models on a cohort file and publish the winner."""
    comparison = run_risk_models(
        spark,
        arguments.cohort,
        arguments.output,
        arguments.tune,
        arguments.holdout_year,
    )
    comparison.metrics.withColumn(
        "winner", col("model_name") == comparison.winner
    ).show()


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score a CSV file of students with a saved model. Absent features take their defaults."""
    schema = StructType([STUDENTS["student_id"], *FEATURE_FIELDS])
    students = read_csv(spark, arguments.cohort, schema, optional=FEATURES)
    scored = score_students(students, arguments.model)
    scores = scored.select("student_id", "n_defaulted", "risk", "risk_text")
    print(write_csv(scores, arguments.output, "scores"))


def _what_if(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the dropout risk of one student, who is typical except for the given features."""
    student = spark.range(1).withColumns(
        {name: lit(vars(arguments)[name]) for name in FEATURES}
    )
    print(score_students(student, arguments.model).first().risk_text)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one job on the warehouse and store its result as Parquet under results/NAME."""
    name, output = arguments.name, arguments.output
    options = {"output_dir": f"{output}/{name}"} if catalog.writes_files(name) else {}
    if arguments.tune is not None:
        if not catalog.supports_tuning(name):
            raise SystemExit(f"cohortwatch: {name} has no tuning to switch")
        options["tune"] = arguments.tune
    result = catalog.JOBS[name](spark, arguments.warehouse, **options)
    spark.read.parquet(write_table(result, f"{output}/results", name)).show(truncate=40)


_PATH_ARG_HELP = {
    "cohort": "CSV file of students, or a folder of such files",
    "model": "saved model, such as OUTPUT/model after a run",
    "output": "folder for the results; those of an earlier run are replaced",
    "warehouse": "folder with the Parquet tables",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    for train_parser in add_command(
        "run", _run_pipeline, "cohort", "output"
    ), add_command("train", _train, "cohort", "output"):
        train_parser.add_argument("--holdout-year", type=int, default=HOLDOUT_YEAR)
        train_parser.add_argument(
            "--no-tune",
            dest="tune",
            action="store_false",
            help="take the forest untuned",
        )

    add_command("reports", _publish_reports, "cohort", "output").add_argument(
        "--sql",
        type=Path,
        nargs="+",
        default=[],
        help="files with a query each, to run instead",
    )

    add_command("score", _score, "model", "cohort", "output")
    what_if_parser = add_command("what-if", _what_if, "model")
    for name, default in FEATURE_DEFAULTS.items():
        what_if_parser.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )

    job_parser = add_command("job", _run_job, "warehouse", "output")
    job_parser.add_argument(
        "name", choices=catalog.JOBS, metavar="NAME", help="one of the jobs below"
    )
    job_parser.add_argument(
        "--tune",
        action=argparse.BooleanOptionalAction,
        help="override whether the forest is tuned",
    )
    job_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    job_parser.epilog = "\n".join(
        f"{name}\n    {catalog.get_job_description(name)}" for name in catalog.JOBS
    )
    return parser
