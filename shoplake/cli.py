"""Command-line interface. Run as ``python -m shoplake <command>`` or with ``spark-submit``."""

import inspect
import json
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.log_fields import BROWSERS, KEYWORDS
from shoplake.operators.lemmas import Lemmatizer
from shoplake.plans.clickstream import backup
from shoplake.plans.clickstream.places import searcher_points
from shoplake.plans.clickstream.store import LogStore, parse_logs
from shoplake.plans.ingest import compaction, envelopes, publishing
from shoplake.plans.search import matching, ranking
from shoplake.plans.search.answers import search_logs, open_searchable_logs
from shoplake.plans.search.index import StoredIndex
from shoplake.plans.search.lemma_model import LemmaModel
from shoplake.plans.warehouse import catalog, incremental, refresh, route
from shoplake.plans.warehouse.erasure import erase_users
from shoplake.plans.warehouse.folder_import import import_folders
from shoplake.plans.warehouse.store import Warehouse
from shoplake.schemas import ENTITIES, INVENTORY, LOG_MESSAGE_FIELDS, SALES
from shoplake.sources.files import Folder
from shoplake.sources.plain_folders import PlainFolders
from shoplake.sources.raw_zone import FileCount, RawZone
from shoplake.sources.retired import list_obsolete_folders
from shoplake.sources.scratch import new_step_folder
from shoplake.sources.tables import TABLE_SCHEMAS, read_parquet, read_table
from shoplake.sources.topics import (
    BUSINESS_TOPIC,
    LOG_TOPIC,
    Broker,
    FolderBroker,
    KafkaBroker,
)
from shoplake.streaming import ingest, runner
from shoplake.streaming.sales import StreamDeduplicator, HourlyRevenue, UserUpserts
from shoplake.streaming.search import LiveIndex, SavedSearchAlerts, TrendingKeywords
from shoplake.streaming.stock import RestockAlerts
from shoplake.streaming.visits import CheckoutConfirmations, LiveVisits

_QUERY_PACKAGES = (
    "plans.ingest",
    "plans.warehouse",
    "plans.search",
    "plans.clickstream",
    "plans.sales",
    "plans.inventory",
    "plans.customers",
    "plans.models",
    "streaming",
)
STREAMING_JOBS = (
    "new-sales revenue users restock visits checkouts trends index searches".split()
)
_ENTITIES_BY_TAG = {entity.tag: entity for entity in ENTITIES}

_OPTIONS = {
    "--broker": {
        "required": True,
        "help": "kafka://host:port, or a folder that stands in for it",
    },
    "--kafka-options": {
        "type": Path,
        "help": "JSON file of options for the Kafka connector",
    },
    "--business-topic": {"default": BUSINESS_TOPIC},
    "--log-topic": {"default": LOG_TOPIC},
    "--data": {"required": True, "help": "directory of input tables"},
    "--raw": {"required": True, "help": "root of the raw zone"},
    "--warehouse": {"required": True, "help": "root of the warehouse"},
    "--store": {"required": True, "help": "root of the log store"},
    "--index": {"help": "root of the stored term index"},
    "--backup": {"required": True, "help": "root of the log store's backup"},
    "--first-day": {"type": date.fromisoformat, "default": date.min},
    "--last-day": {"type": date.fromisoformat, "default": date.max},
    "--run-id": {"default": "", "help": "a retry with the same id skips what is done"},
    "--checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "--lemmas": {"help": "Parquet table of inflected forms and their lemmas"},
    "--every": {"default": "10 seconds", "help": "how often to look for new messages"},
    "--once": {"action": "store_true", "help": "stop after catching up"},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
}
_BROKER_FLAGS = ("--broker", "--kafka-options")
_STREAM_FLAGS = (*_BROKER_FLAGS, "--every", "--once")
_TOPIC_FLAGS = ("--business-topic", "--log-topic")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a data directory, keyed by name."""
    modules = [
        import_module(f"shoplake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_broker(spark: SparkSession, args: Namespace) -> Broker:
    if not args.broker.startswith("kafka://"):
        return FolderBroker(Folder(spark, args.broker))
    options = json.loads(args.kafka_options.read_text()) if args.kafka_options else {}
    return KafkaBroker(spark, args.broker.removeprefix("kafka://"), options)


def _get_trigger(args: Namespace) -> runner.Trigger:
    return runner.AVAILABLE_NOW_TRIGGER if args.once else runner.every(args.every)


def _load_lemmatizer(spark: SparkSession, args: Namespace) -> Lemmatizer:
    folders = [Folder(spark, args.lemmas)] if args.lemmas else []
    return Lemmatizer(read_parquet(spark, folders, TABLE_SCHEMAS["lemma_forms"]))


def _get_stored_index(spark: SparkSession, args: Namespace) -> StoredIndex | None:
    return StoredIndex(Folder(spark, args.index)) if args.index else None


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored records and logs to their topics."""
    records = {
        entity: read_table(spark, args.data, f"raw_{entity.table}")
        for entity in ENTITIES
    }
    logs = read_table(spark, args.data, "site_logs")
    publishing.publish(
        _create_broker(spark, args), records, logs, args.business_topic, args.log_topic
    )


def _ingest_business(spark: SparkSession, args: Namespace) -> None:
    """Ingest the business topic into the raw zone."""
    ingest.start_business_ingest(
        _create_broker(spark, args).subscribe(args.business_topic),
        RawZone(Folder(spark, args.raw)),
        Folder(spark, args.checkpoint),
        _get_trigger(args),
        quarantine=Folder(spark, args.quarantine) if args.quarantine else None,
        files=FileCount(when_busy=args.busy_files),
    ).awaitTermination()


def _ingest_logs(spark: SparkSession, args: Namespace) -> None:
    """Ingest the log topic, partitioned by ingest date, and update the index if one is given."""
    ingest.start_log_ingest(
        _create_broker(spark, args).subscribe(args.log_topic).toDF(*LOG_MESSAGE_FIELDS),
        LogStore(Folder(spark, args.store)),
        Folder(spark, args.checkpoint),
        _get_trigger(args),
        dataset=args.log_topic,
        index=_get_stored_index(spark, args),
    ).awaitTermination()


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a stateful streaming job on the topics; with --once, output its current result."""
    broker = _create_broker(spark, args)
    state = Folder(spark, args.state)
    business = broker.subscribe(args.business_topic)
    log_messages = broker.subscribe(args.log_topic).toDF(*LOG_MESSAGE_FIELDS)
    logs = parse_logs(log_messages)
    sales, inventory = (
        envelopes.get_valid_records(envelopes.decode(business), [e])
        for e in (SALES, INVENTORY)
    )
    match args.job:
        case "new-sales":
            job, streams = StreamDeduplicator(state), [sales]
        case "revenue":
            job, streams = HourlyRevenue(state), [business]
        case "users":
            job = UserUpserts(Warehouse(state))
            streams = [business]
        case "restock":
            job, streams = RestockAlerts(state), [inventory]
        case "visits":
            job, streams = LiveVisits(state), [logs]
        case "checkouts":
            job = CheckoutConfirmations(state)
            streams = [logs, sales]
        case "trends":
            job = TrendingKeywords(state)
            streams = [log_messages]
        case "index":
            job = LiveIndex(state, dataset=args.log_topic)
            streams = [log_messages]
        case "searches":
            requests = matching.create_requests(spark, args.search)
            job = SavedSearchAlerts(state, requests, _load_lemmatizer(spark, args))
            streams = [log_messages]
    job.start(*streams, _get_trigger(args)).awaitTermination()
    return job.result()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge the whole raw zone into the warehouse and rebuild the summaries."""
    refresh.refresh(
        RawZone(Folder(spark, args.raw)),
        Warehouse(Folder(spark, args.warehouse)),
        run_id=args.run_id,
        null_keys_match=args.count_once,
        summarize_merged=args.count_once,
    )


def _import_folders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge external hourly JSON Lines folders into the warehouse, and report on each."""
    folders = PlainFolders(Folder(spark, args.root))
    return import_folders(
        folders, Warehouse(Folder(spark, args.warehouse)), args.run_id
    )


def _refresh_incremental(spark: SparkSession, args: Namespace) -> None:
    """Merge only newly ingested files into the warehouse and update the summaries."""
    raw_zone = RawZone(Folder(spark, args.raw))
    warehouse = Warehouse(Folder(spark, args.warehouse))
    incremental.refresh_incrementally(raw_zone, warehouse)


def _refresh_catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge the whole raw zone into catalog tables whose format supports MERGE."""
    catalog.refresh_in_place(
        RawZone(Folder(spark, args.raw)), args.database, args.provider
    )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the current warehouse table versions in the catalog."""
    catalog.publish(Warehouse(Folder(spark, args.warehouse)), args.database)


def _route(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the business topic, refresh the warehouse and run a SQL query, end to end."""
    messages = _create_broker(spark, args).subscribe(args.business_topic)
    return route.run_pipeline(messages, Folder(spark, args.root), args.statement)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on the five warehouse tables."""
    return Warehouse(Folder(spark, args.warehouse)).sql(args.statement)


def _scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read one entity from the raw zone for a range of ingest hours."""
    raw_zone = RawZone(Folder(spark, args.raw))
    return raw_zone.read(_ENTITIES_BY_TAG[args.entity], args.first_hour, args.last_hour)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the raw zone's small files into a few files per day."""
    for entity in ENTITIES:
        days = compaction.compact(
            RawZone(Folder(spark, args.raw)), entity, args.target_bytes
        )
        print(f"{entity.tag}: compacted {len(days)} days")


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Drop expired log partitions from datasets matching a prefix, after an optional backup."""
    store = LogStore(Folder(spark, args.store))
    if args.backup:
        backup.back_up(store, LogStore(Folder(spark, args.backup)))
    for partition in store.expire(
        args.prefix, args.days, args.as_of, _get_stored_index(spark, args)
    ):
        print(f"expired {partition.name}")


def _back_up(spark: SparkSession, args: Namespace) -> None:
    """Incrementally back up the log store."""
    store, backup_store = (
        LogStore(Folder(spark, path)) for path in (args.store, args.backup)
    )
    backup.back_up(store, backup_store, args.first_day, args.last_day)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore logs for a date range from a backup."""
    store, backup_store = (
        LogStore(Folder(spark, path)) for path in (args.store, args.backup)
    )
    backup.restore(backup_store, store, args.first_day, args.last_day)


def _erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase users from all stores. You must then delete the folders 'obsolete' lists for each."""
    roots = [Folder(spark, path) for path in (args.raw, args.warehouse, args.store)]
    for root in roots:
        root.require()
    stores = (
        RawZone(roots[0]),
        Warehouse(roots[1]),
        LogStore(roots[2]),
        _get_stored_index(spark, args),
    )
    return erase_users(
        spark.read.parquet(args.users), Folder(spark, args.request), *stores
    )


def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a store that are no longer read and can be deleted."""
    for folder in list_obsolete_folders(Folder(spark, args.root)):
        print(folder.path)


def _map(spark: SparkSession, args: Namespace) -> DataFrame:
    """List visitor locations, filtered by search keyword and browser."""
    logs = LogStore(Folder(spark, args.store)).read()
    return searcher_points(logs, args.keyword or KEYWORDS, args.browser or BROWSERS)


def _index(spark: SparkSession, args: Namespace) -> None:
    """Index the daily log partitions that are unindexed or only partially indexed."""
    store = LogStore(Folder(spark, args.store))
    store.root.require()
    StoredIndex(Folder(spark, args.index).create()).catch_up(store)


def _train_lemmas(spark: SparkSession, args: Namespace) -> None:
    """Train a lemmatizer on the stored logs and optional examples, and save the model."""
    index, _ = open_searchable_logs(
        LogStore(Folder(spark, args.store)), _get_stored_index(spark, args)
    )
    LemmaModel(Folder(spark, args.model)).train(
        index, _load_lemmatizer(spark, args).forms
    )


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a full-text search on the stored logs and output the top hits and total match count."""
    index, messages = open_searchable_logs(
        LogStore(Folder(spark, args.store)), _get_stored_index(spark, args)
    )
    requests = matching.create_requests(spark, args.text)
    lemmatizer = _load_lemmatizer(spark, args)
    if args.model:
        lemmatizer = LemmaModel(Folder(spark, args.model)).lemmatizer(requests)
    elif not args.lemmas:
        lemmatizer = (
            LemmaModel(new_step_folder(spark))
            .train(index, lemmatizer.forms)
            .lemmatizer(requests)
        )
    hits = search_logs(index, messages, requests, lemmatizer, hits=args.hits)
    return hits.orderBy("query_id", "hit_rank")


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return get_named_queries()[args.name](spark, args.data)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoplake")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command("publish", _publish, "--data", *_BROKER_FLAGS, *_TOPIC_FLAGS)

    ingest_flags = (*_STREAM_FLAGS, "--checkpoint")
    subparser = add_command(
        "ingest-business", _ingest_business, *ingest_flags, "--business-topic", "--raw"
    )
    subparser.add_argument(
        "--quarantine", help="where to keep the messages that cannot land"
    )
    subparser.add_argument(
        "--busy-files",
        type=int,
        default=FileCount.when_busy,
        help="files per folder under load",
    )

    add_command(
        "ingest-logs", _ingest_logs, *ingest_flags, "--log-topic", "--store", "--index"
    )

    subparser = add_command(
        "watch", _watch, *_STREAM_FLAGS, *_TOPIC_FLAGS, "--lemmas", "--output"
    )
    subparser.add_argument("job", choices=STREAMING_JOBS)
    subparser.add_argument(
        "--state", required=True, help="the job's folder; for users, the warehouse"
    )
    subparser.add_argument(
        "--search", action="append", default=[], help="a text to watch for"
    )

    subparser = add_command("refresh", _refresh, "--raw", "--warehouse", "--run-id")
    subparser.add_argument(
        "--count-once", action="store_true", help="never count a record twice"
    )

    subparser = add_command(
        "import-folders", _import_folders, "--warehouse", "--run-id", "--output"
    )
    subparser.add_argument(
        "root", help="holds folders such as sales/sales-2024050113.json"
    )

    add_command("refresh-incremental", _refresh_incremental, "--raw", "--warehouse")

    subparser = add_command("refresh-catalog", _refresh_catalog, "--raw")
    subparser.add_argument("--database", required=True)
    subparser.add_argument("--provider", required=True, help="such as iceberg or delta")

    add_command("register", _register, "--warehouse").add_argument(
        "--database", required=True
    )

    subparser = add_command(
        "route", _route, *_BROKER_FLAGS, "--business-topic", "--output"
    )
    subparser.add_argument(
        "--root", required=True, help="holds raw zone, checkpoint and warehouse"
    )
    subparser.add_argument(
        "statement", nargs="?", default=route.RAW_WAREHOUSE_RECONCILIATION
    )

    add_command("sql", _sql, "--warehouse", "--output").add_argument("statement")

    subparser = add_command("scan", _scan, "--raw", "--output")
    subparser.add_argument("entity", choices=_ENTITIES_BY_TAG)
    subparser.add_argument("--first-hour", help="yyyyMMddHH")
    subparser.add_argument("--last-hour", help="yyyyMMddHH")

    subparser = add_command("compact", _compact, "--raw")
    subparser.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )

    subparser = add_command("expire", _expire, "--store", "--index")
    subparser.add_argument("--backup", help="a backup to complete first")
    subparser.add_argument("--prefix", required=True)
    subparser.add_argument(
        "--days", type=int, required=True, help="the greatest age that is kept"
    )
    subparser.add_argument(
        "--as-of", type=date.fromisoformat, default=datetime.now(UTC).date()
    )

    for name, handler in (("back-up", _back_up), ("restore", _restore)):
        add_command(name, handler, "--store", "--backup", "--first-day", "--last-day")

    subparser = add_command(
        "erase", _erase, "--raw", "--warehouse", "--store", "--index", "--output"
    )
    subparser.add_argument(
        "--users", required=True, help="Parquet table with a column user_id"
    )
    subparser.add_argument(
        "--request", required=True, help="a new folder; the same one for a retry"
    )

    add_command("obsolete", _obsolete).add_argument("root")

    subparser = add_command("map", _map, "--store", "--output")
    subparser.add_argument("--keyword", action="append")
    subparser.add_argument("--browser", action="append")

    add_command("index", _index, "--store").add_argument("--index", required=True)

    subparser = add_command(
        "train-lemmas", _train_lemmas, "--store", "--index", "--lemmas"
    )
    subparser.add_argument("--model", required=True, help="where to store the model")

    subparser = add_command(
        "search", _search, "--store", "--index", "--lemmas", "--output"
    )
    subparser.add_argument("text", nargs="+", help="one or more queries")
    subparser.add_argument(
        "--model", help="a stored lemmatiser; by default one is trained on the spot"
    )
    subparser.add_argument("--hits", type=int, default=ranking.DEFAULT_MAX_HITS)

    subparser = add_command("query", _query, "--data", "--output")
    queries = get_named_queries()
    subparser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    subparser.formatter_class = RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.run(SparkSession.builder.appName("shoplake").getOrCreate(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=100)
