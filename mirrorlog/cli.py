"""Command-line interface: `python -m mirrorlog`, or `spark-submit mirrorlog/__main__.py` on a cluster."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from mirrorlog.config import Deployment
from mirrorlog.errors import ConfigurationError, MirrorlogError
from mirrorlog.jobs import JOBS
from mirrorlog.plans.sync_job import sync_tables
from mirrorlog.plans.table_sync import TableSync
from mirrorlog.session import build_session
from mirrorlog.sinks.table import Table
from mirrorlog.streaming.table_stream import TableStream, follow_tables

logger = logging.getLogger(__name__)


def _sync(arguments: argparse.Namespace) -> None:
    if arguments.upto and not arguments.connection:
        raise ConfigurationError(
            "--upto is a position in one log, so it needs --connection"
        )
    deployment = Deployment.load(arguments.config)
    spark = build_session()
    report = sync_tables(
        deployment.specs,
        partial(deployment.connect, spark),
        deployment.open_warehouse(spark),
        connection_id=arguments.connection,
        bound=arguments.upto,
        concurrent_tables=arguments.concurrent_tables,
    )
    for outcome in report.outcomes:
        detail = outcome.error if outcome.failed else f"now at {outcome.saved_lsn}"
        print(
            f"{outcome.spec.target_dataset}.{outcome.spec.target_table}: {outcome.mode}, {detail}"
        )
    report.raise_for_failures()


def _stream(arguments: argparse.Namespace) -> None:
    deployment = Deployment.load(arguments.config)
    spark = build_session()
    warehouse = deployment.open_warehouse(spark)
    connect = partial(deployment.connect, spark)
    specs = [spec for spec in deployment.specs if spec.is_due(arguments.connection)]
    limits = {
        "batch_bytes": arguments.batch_bytes,
        "keep_versions": arguments.keep_versions,
    }
    streams = [
        TableStream(connect(spec.connection_id), warehouse, spec, **limits)
        for spec in specs
    ]
    follow_tables(streams, arguments.interval)


def _get_table_syncers(arguments: argparse.Namespace) -> list[TableSync | TableStream]:
    """Return the syncers that replicate the requested table: batch, streaming, or both."""
    deployment = Deployment.load(arguments.config)
    spark = build_session()
    warehouse = deployment.open_warehouse(spark)
    for spec in deployment.specs:
        if spec.target == (arguments.dataset, arguments.table):
            source = deployment.connect(spark, spec.connection_id)
            sync = TableSync(source, warehouse, spec)
            streams = (
                [TableStream(source, warehouse, spec)]
                if warehouse.guarded_replica(*spec.target).exists()
                else []
            )
            return [sync, *streams] if sync.replica.exists() or not streams else streams
    raise ConfigurationError(f"no spec writes to {arguments.dataset}.{arguments.table}")


def _reload(arguments: argparse.Namespace) -> None:
    for syncer in _get_table_syncers(arguments):
        syncer.reload()
    print(f"reloaded {arguments.dataset}.{arguments.table}")


def _compact(arguments: argparse.Namespace) -> None:
    for syncer in _get_table_syncers(arguments):
        replica = syncer.replica.table
        if not isinstance(replica, Table):
            raise ConfigurationError(
                f"a table in the format {replica.provider} is compacted by its own tools"
            )
        logger.info(
            "replaced %d files",
            replica.compact(syncer.keys, everything=arguments.everything),
        )
        for table in (
            [replica, syncer.staging] if isinstance(syncer, TableSync) else [replica]
        ):
            for path in table.superseded_files(arguments.keep_versions):
                print(path)


def _list_jobs(_arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    if arguments.workspace:
        if "workspace" not in inspect.signature(job).parameters:
            raise ConfigurationError(f"{arguments.job} keeps nothing between calls")
        job = partial(job, workspace=arguments.workspace)
    result_df = job(build_session(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mirrorlog", description="Replicate tables from their change logs."
    )
    commands = parser.add_subparsers(required=True)

    sync = commands.add_parser(
        "sync", help="sync all active tables once; fails if any table does"
    )
    sync.add_argument("config")
    sync.add_argument("--connection", help="sync only the tables of this connection")
    sync.add_argument(
        "--upto",
        type=str.lower,
        help="stop at this earlier position in the log of --connection",
    )
    sync.add_argument("--concurrent-tables", type=int, default=8)
    sync.set_defaults(command=_sync)

    stream = commands.add_parser(
        "stream", help="follow the feed files of all active tables"
    )
    stream.add_argument("config")
    stream.add_argument(
        "--connection", help="follow only the tables of this connection"
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when no files are waiting",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog this many bytes of files at a time",
    )
    stream.add_argument(
        "--keep-versions",
        type=int,
        help="delete files of this run that only older versions need",
    )
    stream.set_defaults(command=_stream)

    table_parser = argparse.ArgumentParser(add_help=False)
    for name in ("config", "dataset", "table"):
        table_parser.add_argument(name)

    reload = commands.add_parser(
        "reload", parents=[table_parser], help="replace a replica with a fresh snapshot"
    )
    reload.set_defaults(command=_reload)

    compact = commands.add_parser(
        "compact",
        parents=[table_parser],
        help="merge small files and list superseded ones",
    )
    compact.add_argument(
        "--everything", action="store_true", help="sort the whole replica by key"
    )
    compact.add_argument(
        "--keep-versions",
        type=int,
        default=2,
        help="versions whose files are not listed",
    )
    compact.set_defaults(command=_compact)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser("run", help="run a ready-made job")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--workspace",
        help="keep the job's tables in this folder, and continue from what is there",
    )
    run.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
    run.set_defaults(command=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mirrorlog").setLevel(logging.INFO)
    arguments = _parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except MirrorlogError as error:
        logger.error("%s", error)
        return 1
    return 0
