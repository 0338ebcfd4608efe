"""Command-line interface. Run `python -m ballotmill --help`, or pass this file to spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmill.election import SELECT_ALL, Selection
from ballotmill.functions.text import LEVELS
from ballotmill.jobs.catalog import get_all_plans
from ballotmill.jobs.loading import (
    DATA_VARIABLE,
    STORE_VARIABLE,
    StoreConfig,
    refresh_totals,
    run_store_command,
)
from ballotmill.jobs.maps import VIEWS, publish_maps, publish_views
from ballotmill.jobs.scans import find_scans, summarize_unit_scans
from ballotmill.jobs.streams import start_folder_ingestion
from ballotmill.jobs.turnout import publish_overview
from ballotmill.operators.totals import get_filter_choices
from ballotmill.session import build_session
from ballotmill.sources.buckets import BucketedCopy
from ballotmill.sources.connectors import SPLIT_DEPTH
from ballotmill.sources.file_tree import FileTree
from ballotmill.sources.filesystem import Folder, escape_glob
from ballotmill.sources.store import Store, open_election
from ballotmill.sources.tables import read_coordinate_sheet
from ballotmill.sources.workspace import new_output_path
from ballotmill.vocabulary import (
    CONST,
    DEFAULT_YEAR,
    DOMESTIC,
    FILTER_LEVELS,
    LIST,
    OUTSIDE,
    PLACE_LEVELS,
)

_BALLOTS = {"list": LIST, "constituency": CONST}
_LOCATION_TYPES = {"domestic": DOMESTIC, "outside": OUTSIDE}
_STORE_ACTIONS = ("init", "delete", "fix_parties", "reload", "compact_tables", "split")


def _run_store(options: argparse.Namespace) -> None:
    config = StoreConfig.from_environment(options.store, options.data_dir, options.year)
    actions = {name: getattr(options, name) for name in _STORE_ACTIONS}
    print(f"{run_store_command(build_session(), config, **actions)}: done")


def _run_follow(options: argparse.Namespace) -> None:
    store = Store(build_session(), StoreConfig.from_environment(options.store).store)
    tree = FileTree(store.spark, options.folder, options.tasks, options.split_depth)
    start_folder_ingestion(
        tree, store, options.year, options.every, options.settle, options.reload
    ).awaitTermination()


def _run_publish(options: argparse.Namespace) -> None:
    config = StoreConfig.from_environment(options.store)
    spark = build_session()
    store = Store(spark, config.store)
    election = store.election()
    refresh_totals(store, options.out_dir)
    publish_overview(election, options.out_dir)
    if options.coordinates:
        publish_maps(
            election, read_coordinate_sheet(spark, options.coordinates), options.out_dir
        )


def _build_selection(options: argparse.Namespace) -> Selection:
    filters = {
        level: values for level in FILTER_LEVELS if (values := getattr(options, level))
    }
    if "location_type" in filters:
        filters["location_type"] = [
            _LOCATION_TYPES.get(name, name) for name in filters["location_type"]
        ]
    return Selection(_BALLOTS.get(options.ballot), filters)


def _open_session(data_dir: str) -> SparkSession:
    spark = build_session()
    if not Folder(spark, data_dir).exists():
        raise FileNotFoundError(f"the folder {data_dir} does not exist")
    return spark


def _run_plan(options: argparse.Namespace) -> None:
    plan = get_all_plans()[options.plan]
    plan_kwargs = {}
    parameters = inspect.signature(plan).parameters
    if options.out_dir:
        if "out_dir" not in parameters:
            sys.exit(
                f"{options.plan} writes nothing by itself; use --save to keep its result"
            )
        plan_kwargs["out_dir"] = options.out_dir
    if (selection := _build_selection(options)) != SELECT_ALL:
        if "selection" not in parameters:
            sys.exit(
                f"{options.plan} always covers all its data, and takes no ballot or filters"
            )
        plan_kwargs["selection"] = selection
    _output_result(
        plan(_open_session(options.data_dir), options.data_dir, **plan_kwargs),
        options,
        truncate=60,
    )


def _output_result(
    result_df: DataFrame, options: argparse.Namespace, truncate: int = 0
) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate)


def _run_choices(options: argparse.Namespace) -> None:
    election = open_election(_open_session(options.data_dir), options.data_dir)
    choices_df = get_filter_choices(
        election, {"selection": _build_selection(options).filters}
    ).drop("filter_name")
    _output_result(
        choices_df.orderBy(
            F.array_position(F.lit(list(FILTER_LEVELS)), F.col("level_name")),
            "position",
        ),
        options,
    )


def _run_scans(options: argparse.Namespace) -> None:
    spark = _open_session(options.root)
    level_filters = {level: getattr(options, level) or [] for level in LEVELS}
    page_counts_df = spark.read.parquet(escape_glob(options.page_counts))
    _output_result(
        summarize_unit_scans(
            find_scans(FileTree(spark, options.root), page_counts_df, **level_filters)
        ),
        options,
    )


def _run_bucket(options: argparse.Namespace) -> None:
    spark = _open_session(options.data_dir)
    bucketed_copy = BucketedCopy(spark, options.out_dir)
    store = Store(spark, options.data_dir)
    if store.exists():
        bucketed_copy.follow(store, options.buckets)
    else:
        bucketed_copy.refresh(open_election(spark, options.data_dir), options.buckets)


def _run_view(options: argparse.Namespace) -> None:
    spark = _open_session(options.data_dir)
    is_map = options.view != "leaderboard"
    election = open_election(spark, options.data_dir, _build_selection(options))
    coordinates_path = options.coordinates or f"{options.data_dir}/coordinates.parquet"
    coordinates_df = read_coordinate_sheet(spark, coordinates_path) if is_map else None
    out_dir = options.out_dir or new_output_path(spark, "view")
    report = publish_views(
        election, coordinates_df, {"selection": {}}, [options.view], out_dir
    )
    columns = [
        "election_type",
        *((*PLACE_LEVELS, "lat", "lon") if is_map else ("position", "candidate")),
        "party",
        "amount",
    ]
    report.read("rows").select(columns).orderBy(columns).show(options.rows, truncate=60)
    if is_map:
        report.read("centers").select(
            "election_type",
            F.col("lat").alias("center_lat"),
            F.col("lon").alias("center_lon"),
        ).show()


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in get_all_plans().items():
        print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ballotmill", description="Election tallies on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    store = subparsers.add_parser(
        "store", help="load new tally files into a store, or do the first action given"
    )
    store.add_argument(
        "--store", help=f"folder of the store (default: ${STORE_VARIABLE})"
    )
    store.add_argument(
        "--data-dir",
        help=f"tree of CSV files, or a .parquet table of them (default: ${DATA_VARIABLE})",
    )
    store.add_argument(
        "--year", default=DEFAULT_YEAR, help="election year of new locations"
    )
    store.add_argument(
        "--init", action="store_true", help="create the tables that are absent"
    )
    store.add_argument(
        "--delete",
        metavar="NAME",
        help="remove all that was loaded from this file name",
    )
    store.add_argument(
        "--fix-parties", action="store_true", help="fill in candidates' missing parties"
    )
    store.add_argument(
        "--reload",
        action="store_true",
        help="replace files that were edited since their load",
    )
    store.add_argument(
        "--compact",
        action="store_true",
        dest="compact_tables",
        help="merge small data files",
    )
    store.add_argument(
        "--split",
        action="store_true",
        help="keep each province's facts apart from now on",
    )
    store.set_defaults(command=_run_store)

    follow = subparsers.add_parser(
        "follow", help="load the tally files that have arrived in a folder, as a stream"
    )
    follow.add_argument("folder")
    follow.add_argument(
        "--store", help=f"folder of the store (default: ${STORE_VARIABLE})"
    )
    follow.add_argument(
        "--year", default=DEFAULT_YEAR, help="election year of new locations"
    )
    follow.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running and look so often, such as "1 minute"',
    )
    follow.add_argument(
        "--settle",
        type=float,
        default=0,
        metavar="SECONDS",
        help="wait until a file rests this long",
    )
    follow.add_argument(
        "--reload",
        action="store_true",
        help="also replace files that are edited after their load",
    )
    follow.add_argument(
        "--tasks",
        type=int,
        help="tasks that share the walk, fixed by the first run (default: cores)",
    )
    follow.add_argument(
        "--split-depth",
        type=int,
        default=SPLIT_DEPTH,
        help="folder level that is dealt out to them",
    )
    follow.set_defaults(command=_run_follow)

    bucket = subparsers.add_parser(
        "bucket", help="write or update a copy for results whose joins need no shuffle"
    )
    bucket.add_argument("data_dir", help="a store, or a folder of Parquet tables")
    bucket.add_argument("out_dir")
    bucket.add_argument(
        "--buckets", type=int, help="default: enough for the data and the cluster"
    )
    bucket.set_defaults(command=_run_bucket)

    scans = subparsers.add_parser(
        "scans", help="tell for each unit folder of a tree which two scans to read"
    )
    scans.add_argument("root")
    scans.add_argument(
        "page_counts",
        help="Parquet table with the file_path, form_id and page_count of the scans",
    )
    scans.add_argument("--rows", type=int, default=20, help="rows to show")
    scans.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    for level in LEVELS:
        scans.add_argument(
            f"--{level}",
            nargs="+",
            action="extend",
            metavar="VALUE",
            help="open only these folders",
        )
    scans.set_defaults(command=_run_scans)

    publish = subparsers.add_parser(
        "publish", help="precompute the results pages and maps of a store"
    )
    publish.add_argument("out_dir")
    publish.add_argument(
        "--store", help=f"folder of the store (default: ${STORE_VARIABLE})"
    )
    publish.add_argument(
        "--coordinates", help="coordinate sheet as CSV or Parquet; without it, no maps"
    )
    publish.set_defaults(command=_run_publish)

    selection_parser = argparse.ArgumentParser(add_help=False)
    selection_parser.add_argument("--rows", type=int, default=20, help="rows to show")
    selection_parser.add_argument(
        "--ballot", choices=_BALLOTS, help="only this ballot (default: both)"
    )
    for level in FILTER_LEVELS:
        values_help = (
            " or ".join(_LOCATION_TYPES)
            if level == "location_type"
            else "one of these values"
        )
        flag = f"--{level.replace('_', '-')}"
        selection_parser.add_argument(
            flag,
            nargs="+",
            action="extend",
            metavar="VALUE",
            help=f"locations with {values_help}",
        )

    view = subparsers.add_parser(
        "view",
        parents=[selection_parser],
        help="show the leaderboard or a map for your own filters",
    )
    view.add_argument("view", choices=VIEWS)
    view.add_argument("data_dir", help="a store, or a folder of Parquet tables")
    view.add_argument(
        "--coordinates",
        help="coordinate sheet as CSV or Parquet (default: that in the folder)",
    )
    view.add_argument(
        "--out-dir", help="keep the view's rows and centre in this report folder"
    )
    view.set_defaults(command=_run_view)

    choices = subparsers.add_parser(
        "choices",
        parents=[selection_parser],
        help="list what each level offers under your filters",
    )
    choices.add_argument("data_dir", help="a store, or a folder of Parquet tables")
    choices.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    choices.set_defaults(command=_run_choices)

    run = subparsers.add_parser(
        "run",
        parents=[selection_parser],
        help="run one plan over a folder of Parquet tables",
    )
    run.add_argument("plan", choices=get_all_plans(), metavar="plan")
    run.add_argument("data_dir")
    run.add_argument(
        "--out-dir", help="where a plan that writes puts its store, report or files"
    )
    run.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    run.set_defaults(command=_run_plan)

    subparsers.add_parser("list", help="list the plans").set_defaults(
        command=_list_plans
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ballotmill").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileNotFoundError, FileExistsError) as error:
        sys.exit(str(error))


if __name__ == "__main__":
    main()
