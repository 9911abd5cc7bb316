"""The command line: one command per scheduled job, and `run` for any job on a data set."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobsift import plans, streaming
from jobsift.functions.names import LANDING_PREFIX
from jobsift.plans.cleansing.refresh import refresh_warehouse, get_training_folder
from jobsift.plans.dashboard.publish import publish_dashboard, build_standard_catalogue
from jobsift.plans.documents.compile import compile_folder
from jobsift.plans.ingest.daily import run_pipeline
from jobsift.plans.ingest.loading import UndatedFileError, backfill, load_folder
from jobsift.plans.ingest.parsing import parse_folder, read_page_folder, read_selectors
from jobsift.plans.ingest.tables import create_tables, register_tables
from jobsift.plans.labelling.answer_store import process_backlog
from jobsift.plans.labelling.job import label_postings
from jobsift.plans.labelling.labellers import Labeller, ReplayLabeller
from jobsift.plans.labelling.prompts import (
    PAUSE_SECONDS,
    PREAMBLE,
    build_vocabulary_preamble,
)
from jobsift.plans.labelling.remote import (
    REQUEST_BATCH_SIZE,
    CallPolicy,
    ChatEndpoint,
    RemoteLabeller,
)
from jobsift.plans.learning.extractor import LexiconExtractor
from jobsift.plans.vocabulary.tagging import DictionaryLabeller
from jobsift.session import build_session
from jobsift.sources.dataset import SCHEMAS, read_tables
from jobsift.sources.landing import LandingFolder
from jobsift.sources.table import MissingTableError
from jobsift.sources.warehouse import Warehouse
from jobsift.streaming.ingest import FileLoader, watch_landing_folder

log = logging.getLogger(__name__)

Options = argparse.Namespace


def get_dataset_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that runs on a data set, by name."""
    jobs = {}
    for package in (plans, streaming):
        for _, module, _ in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module), inspect.isfunction
            ):
                is_own = function.__module__ == module and not name.startswith("_")
                if is_own and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table from Parquet, or from a JSON file that holds a list of objects."""
    reader = spark.read.schema(SCHEMAS[table])
    return (
        reader.json(path, multiLine=True, mode="FAILFAST")
        if path.endswith(".json")
        else reader.parquet(path)
    )


def _labeller(spark: SparkSession, options: Options) -> Labeller:
    if options.replies:
        return ReplayLabeller(_read(spark, options.replies, "label_replies"))
    if options.dictionary:
        return DictionaryLabeller(_read(spark, options.dictionary, "label_vocabulary"))
    if options.extractor:
        return LexiconExtractor(spark, options.extractor)
    preamble = (
        build_vocabulary_preamble(_read(spark, options.guide, "label_vocabulary"))
        if options.guide
        else PREAMBLE
    )
    model = ChatEndpoint(*options.endpoint, options.key_variable)
    return RemoteLabeller(
        model, CallPolicy(options.pause), options.lanes, preamble, options.wave_size
    )


def _setup(spark: SparkSession, options: Options) -> None:
    """Create the staging and label tables where they are absent."""
    warehouse = Warehouse(spark, options.warehouse)
    history = (
        read_tables(spark, options.history, "staged_postings", "posting_labels")
        if options.history
        else []
    )
    create_tables(warehouse, *history)
    if options.database:
        register_tables(warehouse, options.database)


def _parse(spark: SparkSession, options: Options) -> None:
    """Parse a folder of saved pages into a dated landing file."""
    selectors = read_selectors(_read(spark, options.selectors, "page_selectors"))
    result = parse_folder(
        spark,
        options.pages,
        options.landing,
        selectors,
        options.run_at,
        not options.drop_without_id,
    )
    log.info("%d files gave %d records", result.page_count, result.record_count)


def _load(spark: SparkSession, options: Options) -> None:
    """Load the newest landing file into the staging table."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = warehouse.staging.path, warehouse.rejected_records.path
    load_folder(
        spark,
        options.landing,
        *tables,
        options.prefix,
        options.create,
        options.overwrite,
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Load every dated landing file, to catch up after missed days."""
    warehouse = Warehouse(spark, options.warehouse)
    zone = LandingFolder(spark, options.landing, options.prefix)
    log.info(
        "Added %d rows",
        backfill(zone, warehouse.staging, warehouse.rejected_records).count(),
    )


def _watch(spark: SparkSession, options: Options) -> None:
    """Load landing files as they arrive."""
    loader = FileLoader(Warehouse(spark, options.warehouse), options.prefix)
    loader.start(
        watch_landing_folder(spark, options.landing), options.every
    ).awaitTermination()


def _label(spark: SparkSession, options: Options) -> None:
    """Label the staged postings that have no label yet."""
    label_postings(Warehouse(spark, options.warehouse), _labeller(spark, options))


def _label_backlog(spark: SparkSession, options: Options) -> None:
    """Label them with one request per description, keeping every answer for later runs."""
    process_backlog(Warehouse(spark, options.warehouse), _labeller(spark, options))


def _refresh(spark: SparkSession, options: Options) -> None:
    """Cleanse postings and labels, and rebuild the charts and the training set from them."""
    warehouse = Warehouse(spark, options.warehouse)
    catalogue = (
        _read(spark, options.charts, "chart_catalogue")
        if options.charts
        else build_standard_catalogue(spark)
    )
    refresh_warehouse(
        warehouse, _read(spark, options.vocabulary, "label_vocabulary"), catalogue
    )
    log.info(
        "Published charts at %s and examples at %s",
        warehouse.clean_charts.location(),
        get_training_folder(warehouse),
    )


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Refresh the dashboard's tables."""
    catalogue = (
        _read(spark, options.charts, "chart_catalogue") if options.charts else None
    )
    vocabulary = (
        _read(spark, options.vocabulary, "label_vocabulary")
        if options.vocabulary
        else None
    )
    for name, table in publish_dashboard(
        Warehouse(spark, options.warehouse), catalogue, vocabulary
    ).items():
        log.info("Published %s at %s", name, table.location())


def _daily(spark: SparkSession, options: Options) -> None:
    """Parse, land, load, label and publish one scrape run. Repeat its --run-at to resume it."""
    selectors = read_selectors(_read(spark, options.selectors, "page_selectors"))
    pages = read_page_folder(spark, options.pages, options.run_at)
    run_log = run_pipeline(
        Warehouse(spark, options.warehouse), pages, selectors, _labeller(spark, options)
    )
    run_log.orderBy("run_at", ascending=False).show()


def _compile_json(spark: SparkSession, options: Options) -> None:
    """Compile a folder of JSON files into one Parquet table."""
    compile_folder(spark, options.folder, options.output).skipped.show(truncate=False)


def _run(spark: SparkSession, options: Options) -> None:
    """Run one job or report on a data set."""
    result = get_dataset_jobs()[options.job](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobsift", description=__doc__)
    parser.add_argument(
        "--master",
        help="where Spark runs, such as 'local[8]'; not needed with spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *folders: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        arguments = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        arguments.set_defaults(action=action)
        for folder in folders:
            arguments.add_argument(
                folder, help="a folder on any file system that Spark can reach"
            )
        return arguments

    parsing = argparse.ArgumentParser(add_help=False)
    parsing.add_argument(
        "--selectors",
        required=True,
        help="table or .json list of field, selector and read_as",
    )
    parsing.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="start of the scrape run in UTC; default now",
    )

    naming = argparse.ArgumentParser(add_help=False)
    naming.add_argument(
        "--prefix",
        default=LANDING_PREFIX,
        help="what precedes the date in a landing file's name",
    )

    labelling = argparse.ArgumentParser(add_help=False)
    source = labelling.add_mutually_exclusive_group(required=True)
    source.add_argument("--replies", help="answer from this table of recorded replies")
    source.add_argument("--dictionary", help="answer by looking this vocabulary up")
    source.add_argument(
        "--extractor", help="answer with the lexicon extractor in this folder"
    )
    source.add_argument(
        "--endpoint",
        nargs=2,
        metavar=("URL", "MODEL"),
        help="ask a chat-completions endpoint",
    )
    labelling.add_argument(
        "--key-variable",
        help="the executors' environment variable with the endpoint's key",
    )
    labelling.add_argument("--guide", help="a vocabulary whose names the prompt lists")
    labelling.add_argument(
        "--pause",
        type=float,
        default=PAUSE_SECONDS,
        help="seconds between calls, cluster-wide",
    )
    labelling.add_argument("--lanes", type=int, help="how many tasks call the endpoint")
    labelling.add_argument(
        "--wave-size",
        type=int,
        default=REQUEST_BATCH_SIZE,
        help="store the answers after this many calls",
    )

    setup = command(_setup, "warehouse")
    setup.add_argument(
        "--history", help="a data set whose staged postings and labels are moved in"
    )
    setup.add_argument(
        "--database", help="also name the tables in this catalog database"
    )
    parse = command(_parse, "pages", "landing", parents=[parsing])
    parse.add_argument(
        "--drop-without-id",
        action="store_true",
        help="leave out records without a job_id",
    )
    load = command(_load, "landing", "warehouse", parents=[naming])
    load.add_argument(
        "--create", action="store_true", help="create the staging table if it is absent"
    )
    load.add_argument(
        "--overwrite", action="store_true", help="replace all staged rows by the file's"
    )
    command(_backfill, "landing", "warehouse", parents=[naming])
    watch = command(_watch, "landing", "warehouse", parents=[naming])
    watch.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command(_label, "warehouse", parents=[labelling])
    command(_label_backlog, "warehouse", parents=[labelling])
    refresh = command(_refresh, "warehouse")
    refresh.add_argument(
        "--vocabulary", required=True, help="the standard names of the labels' values"
    )
    refresh.add_argument(
        "--charts", help="a chart catalogue in place of the standard one"
    )
    dashboard = command(_dashboard, "warehouse")
    dashboard.add_argument(
        "--charts", help="a chart catalogue in place of the standard one"
    )
    dashboard.add_argument(
        "--vocabulary",
        help="count the labels' values under this vocabulary's standard names",
    )
    command(_daily, "pages", "warehouse", parents=[parsing, labelling])
    command(_compile_json, "folder", "output")

    run, jobs = command(_run), get_dataset_jobs()
    run.formatter_class = argparse.RawDescriptionHelpFormatter
    run.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    run.add_argument("job", choices=jobs, metavar="job", help="one of the jobs below")
    run.add_argument("data", help="the data set's folder")
    run.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing its start",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobsift").setLevel(logging.INFO)
    try:
        options.action(build_session(master=options.master), options)
    except (MissingTableError, UndatedFileError) as error:
        log.error("%s", error)
        return 1
    return 0
