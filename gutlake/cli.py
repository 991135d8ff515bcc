"""Publish a project or run a batch or streaming job from a scheduler or a shell."""

import argparse
import inspect
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gutlake.jobs import JOBS_BY_AREA, JOBS
from gutlake.plans.cohorts import KINDS
from gutlake.publishing.project import InvalidRequest, Request, publish_request
from gutlake.session import metastore_settings, start_session
from gutlake.sinks.tables import Destination, TableConflict, replace_folder
from gutlake.sources.database import Database
from gutlake.sources.warehouse import Warehouse
from gutlake.streaming.jobs import STREAMS, start_stream

# JDBC credentials are read from environment variables to keep them off the command line.
CREDENTIAL_ENV_VARS = {"user": "GUTLAKE_JDBC_USER", "password": "GUTLAKE_JDBC_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (InvalidRequest, TableConflict) as error:
        parser.error(str(error))


def _publish(options: argparse.Namespace) -> None:
    request_args = options.name, options.strict, options.sorted, options.max_samples
    request = Request(options.projects, options.type, options.otu, *request_args)
    spark = _create_session(request.table, options)
    destination = Destination(options.output, options.database)
    table = publish_request(_load_warehouse(spark, options), destination, request)
    print(
        f"{request.table}: {table.count()} rows in {destination.path(request.folder)}"
    )
    _warn_if_catalog_in_memory(spark, destination)


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    destination = Destination(options.output, options.database)
    parameters = inspect.signature(job).parameters
    if options.projects and "projects" not in parameters:
        raise InvalidRequest(f"{options.job} always covers all projects")
    job_kwargs = {"projects": options.projects} if options.projects else {}
    if options.client is not None and "client" not in parameters:
        raise InvalidRequest(f"{options.job} always covers all clients")
    job_kwargs |= {
        key: getattr(options, key)
        for key in ("client", "metastore")
        if key in parameters
    }
    spark = _create_session(options.job, options)
    warehouse = _load_warehouse(spark, options)
    if "destination" in parameters:
        job(spark, warehouse, destination, **job_kwargs).show()
        _warn_if_catalog_in_memory(spark, destination)
    else:
        path = destination.path(f"results/{options.job}")
        replace_folder(job(spark, warehouse, **job_kwargs), path)
        print(f"{options.job}: written to {path}")


def _stream(options: argparse.Namespace) -> None:
    spark = _create_session(options.stream, options)
    output_dir = Destination(options.output).path(f"streams/{options.stream}")
    with start_stream(
        options.stream, _load_warehouse(spark, options), options.landing, output_dir
    ) as job:
        job.catch_up()
        print(
            f"{options.stream}: caught up, {job.table.read().count()} rows in {job.table.folder}"
        )
        if not options.once:
            spark.streams.awaitAnyTermination()


def _list(options: argparse.Namespace) -> None:
    lines = []
    for area, jobs in JOBS_BY_AREA.items():
        lines += [
            area,
            *(f"  {job.__name__:36}{job.__doc__.splitlines()[0]}" for job in jobs),
        ]
    print("\n".join(lines))


def _create_session(job_name: str, options: argparse.Namespace) -> SparkSession:
    metastore_conf = metastore_settings(options.metastore) if options.metastore else {}
    return start_session(f"gutlake {job_name}", metastore_conf | dict(options.conf))


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _warn_if_catalog_in_memory(spark: SparkSession, destination: Destination) -> None:
    database = destination.database or spark.catalog.currentDatabase()
    in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    if (
        in_memory
        and spark.catalog.databaseExists(database)
        and spark.catalog.listTables(database)
    ):
        print(
            "the files stay, but the tables end with this run; see --metastore",
            file=sys.stderr,
        )


def _load_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.parquet:
        return Warehouse.from_parquet(spark, options.parquet)
    if options.catalog:
        return Warehouse.from_catalog(spark, options.catalog)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(
        options.jdbc, credentials, options.jdbc_schema, options.jdbc_slices
    )
    return Warehouse.from_database(spark, database)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    source_group = common_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--parquet", metavar="FOLDER", help="read FOLDER/<table>.parquet"
    )
    source_group.add_argument(
        "--catalog", metavar="DATABASE", help="read the tables of a Spark database"
    )
    source_group.add_argument(
        "--jdbc", metavar="URL", help="read the tables of a SQL database"
    )
    common_parser.add_argument("--jdbc-schema", help="the schema that holds the tables")
    common_parser.add_argument(
        "--jdbc-slices", type=int, default=8, help="connections per table"
    )
    common_parser.add_argument(
        "--output", required=True, help="the root folder of all that is written"
    )
    common_parser.add_argument(
        "--database", help="the Spark database to register tables in"
    )
    common_parser.add_argument(
        "--metastore", metavar="FOLDER", help="keep the catalog of tables there"
    )
    common_parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )

    parser = argparse.ArgumentParser(prog="gutlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    publish = subparsers.add_parser(
        "publish", parents=[common_parser], help="publish a project's dataset"
    )
    publish.add_argument("projects", nargs="+", metavar="PROJECT")
    publish.add_argument("--type", required=True, choices=KINDS)
    publish.add_argument(
        "--otu", action="store_true", help="the OTU matrix, not the sample table"
    )
    publish.add_argument(
        "--name", help="the name of the output, by default the first project"
    )
    publish.add_argument(
        "--strict", action="store_true", help="omit visits for other projects"
    )
    publish.add_argument(
        "--sorted", action="store_true", help="store a matrix in OTU order"
    )
    publish.add_argument(
        "--max-samples", type=int, help="refuse a matrix with more samples"
    )
    publish.set_defaults(command=_publish)
    run = subparsers.add_parser("run", parents=[common_parser], help="run a batch job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--projects", nargs="+", help="for jobs that can be limited to some projects"
    )
    run.add_argument("--client", help="for jobs that are about one client")
    run.set_defaults(command=_run)
    stream = subparsers.add_parser(
        "stream", parents=[common_parser], help="keep a table current"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="has a folder of arrivals per table"
    )
    stream.add_argument("--once", action="store_true", help="stop after catching up")
    stream.set_defaults(command=_stream)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list)
    return parser
