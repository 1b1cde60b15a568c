"""Build, update and query a warehouse of short-term rentals."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from nightledger.catalogue import AREAS, get_all_queries, get_area_queries
from nightledger.errors import LoadError
from nightledger.functions.parsing import ISO_DATE
from nightledger.incremental.change_log import compact_log
from nightledger.incremental.jobs import UPDATE_JOBS
from nightledger.incremental.star import replay_quarantine
from nightledger.model.star import FACT, StarSchema
from nightledger.plans import acceptance, loads
from nightledger.session import build_session
from nightledger.sinks.database import SETTINGS_PREFIX, Database
from nightledger.sinks.warehouse import Warehouse
from nightledger.sources.exports import ExportLocations
from nightledger.sources.tables import MissingColumnsError, SourceTables
from nightledger.storage.tables import TableStore
from nightledger.streaming.jobs import STREAMS
from nightledger.streaming.loading import load_calendar_files
from nightledger.streaming.runner import StreamOptions

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Loads print the row count per table; a rejected load returns exit status 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(options)
    except (LoadError, MissingColumnsError) as error:
        log.error("%s", error)
        return 1
    return 0


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="nightledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        run: Callable[[Namespace], None],
        help_text: str,
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = commands.add_parser(name, parents=parents, help=help_text)
        subparser.set_defaults(run=run)
        return subparser

    source_args, store_args, sink_args, trigger_args, date_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    source_args.add_argument(
        "--tables", required=True, help="the folder of Parquet source tables"
    )
    store_args.add_argument(
        "--root", required=True, help="the shared folder that holds the stored tables"
    )
    store_args.add_argument(
        "--database",
        help="the catalog database that lists them; loads need one, and create it",
    )
    sink_args.add_argument(
        "--cluster-by-date",
        action="store_true",
        help="sort the fact so that date filters skip files",
    )
    sink_args.add_argument(
        "--copy-to-jdbc",
        action="store_true",
        help=f"also load the database at {SETTINGS_PREFIX}url",
    )
    sink_args.add_argument(
        "--batch-size", type=int, help="the rows in each insert into that database"
    )
    sink_args.add_argument(
        "--connections", type=int, help="the most connections to that database at once"
    )
    trigger_args.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, catch up with what has arrived and stop",
    )
    date_args.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a form of dates besides yyyy-MM-dd",
    )

    load = add_command(
        "load",
        _run_load,
        "load the warehouse from exported CSV and GeoJSON files",
        store_args,
        sink_args,
        date_args,
    )
    for source in fields(ExportLocations):
        load.add_argument(
            _to_cli_flag(source.name),
            required=True,
            help="a file, a folder or a pattern",
        )
    intake = add_command(
        "intake",
        _run_load,
        "judge each export in a folder, and load the accepted ones",
        store_args,
        sink_args,
    )
    intake.add_argument(
        "inbox", help="the folder that has one folder of CSV files for each export"
    )
    intake.add_argument("--geojson", default=[], help="a file, a folder or a pattern")
    add_command(
        "refresh",
        _run_load,
        "load it from source tables if all checks pass",
        source_args,
        store_args,
        sink_args,
    )
    add_command(
        "rebuild",
        _run_load,
        "load it from source tables, setting bad rows aside",
        source_args,
        store_args,
        sink_args,
    )
    resume = add_command(
        "resume",
        _run_load,
        "start or finish an unchecked load",
        source_args,
        store_args,
        sink_args,
    )
    resume.add_argument(
        "--load-id",
        required=True,
        help="a name that is the same for all attempts of one load",
    )

    update = add_command(
        "update",
        _run_update,
        "apply a change feed to stored tables",
        source_args,
        store_args,
    )
    update.add_argument("job", choices=UPDATE_JOBS)
    add_command(
        "release",
        _run_release,
        "retry quarantined calendar rows with other date formats",
        source_args,
        store_args,
        date_args,
    )
    compact = add_command(
        "compact",
        _run_compact,
        "fold appended and revised rows in, and list the unused folders",
        store_args,
    )
    compact.add_argument(
        "--retention-days",
        type=int,
        help="also thin out the log of changes before this many days",
    )
    streams = add_command(
        "stream", _run_stream, "follow the change feeds"
    ).add_subparsers(dest="job", required=True)
    for name, job in STREAMS.items():
        stream = streams.add_parser(
            name,
            parents=[source_args, store_args, trigger_args],
            help=f"keep the table {job.table} current",
        )
        for feed in job.feeds:
            stream.add_argument(
                _to_cli_flag(feed),
                required=True,
                help="the folder in which its Parquet files arrive",
            )
    add_command(
        "watch",
        _run_watch,
        "load calendar CSV files as they land in a folder",
        store_args,
        trigger_args,
    ).add_argument("folder")

    query = add_command("query", _query, "run a ready-made query", source_args)
    query.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of those that 'list' shows",
    )
    query.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    add_command("list", _list, "show the ready-made queries")
    return parser


def _run_load(options: Namespace) -> None:
    if not options.database:
        raise LoadError("A load needs --database.")
    spark = build_session()
    warehouse = Warehouse(
        spark,
        options.database,
        options.root,
        {FACT: "date_id"} if options.cluster_by_date else {},
    )
    database = _build_database_config(options) if options.copy_to_jdbc else None

    if options.command == "load":
        locations = {
            source.name: getattr(options, source.name)
            for source in fields(ExportLocations)
        }
        row_counts = loads.load_from_files(
            ExportLocations(**locations), warehouse, [*ISO_DATE, *options.date_format]
        )
    elif options.command == "intake":
        acceptance.validate_inbox(
            options.inbox, audit_store := loads.audit_store(warehouse)
        )
        row_counts = loads.load_from_files(
            acceptance.get_accepted_locations(
                options.inbox, audit_store, options.geojson
            ),
            warehouse,
        )
    elif options.command == "resume":
        row_counts = loads.resumable_load(
            SourceTables(spark, options.tables).star_sources(),
            warehouse,
            options.load_id,
        )
    else:
        job = (
            loads.refresh
            if options.command == "refresh"
            else loads.rebuild_with_quarantine
        )
        row_counts = job(SourceTables(spark, options.tables).star_sources(), warehouse)
    if database:
        database.replace_tables(StarSchema.read(warehouse.table).tables())
    print(json.dumps(row_counts))


def _build_database_config(options: Namespace) -> Database:
    if not (database := Database.from_settings(build_session())):
        raise LoadError(f"--copy-to-jdbc needs the setting {SETTINGS_PREFIX}url.")
    overrides = {"batch_size": options.batch_size, "connections": options.connections}
    return replace(
        database, **{name: value for name, value in overrides.items() if value}
    )


def _open_store(options: Namespace) -> TableStore:
    """Open the table store at ``--root``. If ``--database`` is set, its catalog is kept in sync with the store."""
    spark, root = build_session(), options.root
    return (
        Warehouse(spark, options.database, root).store
        if options.database
        else TableStore(spark, root)
    )


def _run_update(options: Namespace) -> None:
    store = _open_store(options)
    UPDATE_JOBS[options.job](SourceTables(store.spark, options.tables), store)


def _run_release(options: Namespace) -> None:
    store = _open_store(options)
    listings = SourceTables(store.spark, options.tables).listings
    replayed = replay_quarantine(
        store, listings, [*ISO_DATE, *options.date_format]
    ).fillna({"reason": "released"})
    print(json.dumps(dict(replayed.groupBy("reason").count().collect())))


def _run_compact(options: Namespace) -> None:
    store = _open_store(options)
    if options.retention_days is not None:
        compact_log(store, options.retention_days)
    for table_name in store.snapshots():
        store.compact(table_name)
    print(*store.unused_folders(), sep="\n")


def _run_stream(options: Namespace) -> None:
    store = _open_store(options)
    job = STREAMS[options.job]
    start_stream = job.prepare(SourceTables(store.spark, options.tables), store)
    feed_dirs = {feed: getattr(options, feed) for feed in job.feeds}
    start_stream(
        store=store, pace=StreamOptions(options.interval), **feed_dirs
    ).awaitTermination()


def _run_watch(options: Namespace) -> None:
    load_calendar_files(
        _open_store(options), options.folder, StreamOptions(options.interval)
    ).awaitTermination()


def _query(options: Namespace) -> None:
    result = get_all_queries()[options.name](build_session(), options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(options: Namespace) -> None:
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name}: {query.__doc__.splitlines()[0]}")
