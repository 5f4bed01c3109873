"""Command-line interface to check and ingest source data, train models, serve requests and build reports."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from filmlake.films.catalogue import Catalogue
from filmlake.films.features import NoFilmsError
from filmlake.films.updates import apply_updates
from filmlake.models import inspection
from filmlake.models.clustering import DBSCAN, HIERARCHICAL, KMEANS, Clusterings
from filmlake.models.library import CLUSTERINGS, MODEL_NAMES, ModelLibrary, list_models
from filmlake.models.specs import COMPARED_MODELS, SERVED_MODELS, SPECS
from filmlake.models.store import ModelStore
from filmlake.operators.bounded import create_local_df
from filmlake.serving.answers import score_films
from filmlake.serving.requests import (
    BODY_FIELDS,
    CLASSIFY_ROUTE,
    RECOMMEND_ROUTE,
    REVENUE_ROUTE,
    ingest_request_bodies,
)
from filmlake.serving.service import FilmService
from filmlake.session import build_session
from filmlake.sources.deliveries import Delivery
from filmlake.sources.ingest import SOURCES, check_sources, ingest
from filmlake.sources.tables import (
    FILM_TABLE,
    SCHEMAS,
    read_optional_table,
    read_stream,
    read_table,
    table_path,
)
from filmlake.streaming.requests import answer_stream

_MAX_ROWS_SHOWN = 200

_OPTIONS = {
    "films": {
        "help": "folder or file of film CSVs",
        "dest": FILM_TABLE,
        "metavar": "FILMS",
    },
    "keywords": {"help": "folder or file of keyword CSVs, if any"},
    "credits": {"help": "folder or file of credit CSVs, if any"},
    "data": {"help": "folder of Parquet tables", "required": True},
    "models": {"help": "folder of the model store", "required": True},
    "output": {
        "help": "folder to write to; existing results are never replaced",
        "required": True,
    },
}

_REQUEST_LOGS = {
    "titles": ("title_requests", FilmService.answer_titles),
    "searches": ("search_requests", FilmService.answer_searches),
    "clusters": ("cluster_requests", FilmService.answer_clusters),
}

_REPORTS: dict[str, Callable[[SparkSession, ModelLibrary], DataFrame]] = {
    "metrics": lambda spark, library: inspection.metrics_table(
        spark, library.available(SERVED_MODELS)
    ),
    "comparison": lambda spark, library: inspection.comparison(
        spark, library.available(COMPARED_MODELS)
    ),
    "importances": lambda spark, library: inspection.feature_importances(
        spark, library.available(SERVED_MODELS)
    ),
    "revenue-tree": lambda _, library: inspection.tree_nodes(
        library.get("revenue_tree")
    ),
    "success-tree": lambda _, library: inspection.tree_nodes(
        library.get("decision_tree")
    ),
    "clusterings": lambda _, library: library.get(CLUSTERINGS).metrics,
    "cluster-sizes": lambda _, library: library.get(CLUSTERINGS).distribution(),
    "cluster-profiles": lambda _, library: library.get(CLUSTERINGS).profiles(),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except NoFilmsError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("check", _check_sources, "films", "keywords", "credits")
    add_command("ingest", _ingest, "films", "keywords", "credits", "output")
    add_command("update", _update, "data", "output")
    add_command("admit", _validate_requests, "data", "output")
    add_command("models", _list_models, "models")

    train = add_command("train", _train, "data", "models")
    train.add_argument(
        "--only", nargs="+", choices=MODEL_NAMES, default=MODEL_NAMES, metavar="MODEL"
    )
    train.add_argument(
        "--refit",
        action="store_true",
        help="also fit models that the store has, as new versions",
    )

    cluster = add_command("cluster", _cluster, "data", "models")
    cluster.add_argument(
        "--hierarchical",
        type=int,
        default=HIERARCHICAL.settings["n_clusters"],
        metavar="CLUSTERS",
    )
    cluster.add_argument(
        "--kmeans",
        type=int,
        nargs="+",
        default=[KMEANS.settings["n_clusters"]],
        metavar="CLUSTERS",
    )
    cluster.add_argument(
        "--eps", type=float, default=DBSCAN.settings["eps"], help="the radius of DBSCAN"
    )
    cluster.add_argument(
        "--min-samples",
        type=int,
        default=DBSCAN.settings["min_samples"],
        help="films to a core",
    )

    score = add_command("score", _score, "data", "models", "output")
    score.add_argument(
        "--only", nargs="+", choices=SPECS, default=SERVED_MODELS, metavar="MODEL"
    )

    rules = add_command("rules", _print_rules, "data", "models")
    rules.add_argument(
        "model", choices=["revenue_tree", "decision_tree", "baseline_tree"]
    )

    answer = add_command("answer", _process_request_log, "data", "models", "output")
    answer.add_argument("log", choices=_REQUEST_LOGS)
    answer.add_argument(
        "--requests", help="folder that holds the log, if it is not the data folder"
    )
    answer.add_argument(
        "--progress",
        help="folder that records what was answered; each run then takes only new files",
    )

    ask = add_command("ask", _process_single_request, "data", "models")
    ask.add_argument(
        "route", choices=[RECOMMEND_ROUTE, REVENUE_ROUTE, CLASSIFY_ROUTE, "search"]
    )
    ask.add_argument("movie_title")
    ask.add_argument(
        "-n", dest="n_recommendations", type=int, help="how many films to recommend"
    )
    ask.add_argument(
        "--model-type",
        help="gradient_boosting or tree for revenue; lr_knn, tree or ensemble for success",
    )
    ask.add_argument("--model", help="knn or logistic")
    ask.add_argument("--ensemble-model", help="random_forest or gradient_boosting")

    report = add_command("report", _report, "data", "models")
    report.add_argument("report", choices=_REPORTS)
    report.add_argument(
        "--output",
        help="write the whole report here as JSON lines instead of showing it",
    )
    return parser


def _check_sources(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show which CSV sources exist and what they contain."""
    _show(check_sources(_load_delivery(spark, options)))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV files into a new data folder."""
    delivery = _load_delivery(spark, options)
    if delivery.files.filter(delivery.files["source_name"] == FILM_TABLE).isEmpty():
        raise SystemExit("no film files found; give them with --films")
    for name, table in ingest(delivery, options.output).items():
        print(f"{name}: {table.count()} rows")


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply all film updates and write a new data folder for training."""
    records, updates = (
        read_table(spark, options.data, name) for name in (FILM_TABLE, "movie_updates")
    )
    apply_updates(records, updates).write.parquet(
        table_path(options.output, FILM_TABLE)
    )
    for name in ("movie_keywords", "movie_credits", "stop_words"):
        if (table := read_optional_table(spark, options.data, name)) is not None:
            table.write.parquet(table_path(options.output, name))


def _validate_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse raw JSON requests into a request log and quarantine invalid ones."""
    accepted, rejected = ingest_request_bodies(
        read_table(spark, options.data, "request_bodies"), options.output
    )
    print(f"accepted: {accepted.count()}, refused: {rejected.count()}")


def _list_models(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the models and whether each exists in the model store."""
    _show(list_models(ModelStore(spark, options.models)))


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the models that are missing from the model store."""
    failures = ModelLibrary.open(spark, options.data, options.models).train(
        options.only, options.refit
    )
    _list_models(spark, options)
    if failures:
        raise SystemExit(
            "\n".join(
                f"{name} was not fitted: {error}" for name, error in failures.items()
            )
        )


def _cluster(spark: SparkSession, options: argparse.Namespace) -> None:
    """Cluster the films with custom hyperparameters and save the result as a new version."""
    specs = [
        HIERARCHICAL.tuned(n_clusters=options.hierarchical),
        *[KMEANS.tuned(n_clusters=k) for k in sorted(set(options.kmeans))],
        DBSCAN.tuned(eps=options.eps, min_samples=options.min_samples),
    ]
    clusterings = Clusterings.fit(Catalogue.read(spark, options.data).facts, specs)
    ModelStore(spark, options.models).save(CLUSTERINGS, clusterings)
    _show(clusterings.metrics)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each model's prediction for every film."""
    library = ModelLibrary.open(spark, options.data, options.models)
    score_films(library.available(options.only), library.catalogue.facts).write.parquet(
        options.output
    )


def _print_rules(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the rules of a decision tree."""
    print(
        inspection.tree_text(
            ModelLibrary.open(spark, options.data, options.models).get(options.model)
        )
    )


def _process_request_log(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write one JSON response for each request in a log."""
    table_name, handler = _REQUEST_LOGS[options.log]
    service = FilmService(ModelLibrary.open(spark, options.data, options.models))
    requests_dir = options.requests or options.data
    if options.progress is None:
        handler(service, read_table(spark, requests_dir, table_name)).write.parquet(
            options.output
        )
        return
    requests = read_stream(spark, requests_dir, table_name)
    writer = answer_stream(
        requests,
        lambda batch: handler(service, batch),
        options.output,
        options.progress,
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def _process_single_request(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the JSON response to a single request."""
    service = FilmService(ModelLibrary.open(spark, options.data, options.models))
    if options.route == "search":
        (table_name, handler), fields = _REQUEST_LOGS["searches"], [options.movie_title]
    else:
        (table_name, handler), fields = _REQUEST_LOGS["titles"], [
            getattr(options, name) for name in ("route", *BODY_FIELDS)
        ]
    request = create_local_df(
        spark, [(0, datetime.now(UTC), *fields)], SCHEMAS[table_name]
    )
    print(handler(service, request).first()["response"])


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the metrics, feature importances, trees or clusters of the stored models."""
    report = _REPORTS[options.report](
        spark, ModelLibrary.open(spark, options.data, options.models)
    )
    if options.output:
        report.write.json(options.output)
    else:
        _show(report)


def _load_delivery(spark: SparkSession, options: argparse.Namespace) -> Delivery:
    return Delivery.from_folders(
        spark, {source.name: getattr(options, source.name) for source in SOURCES}
    )


def _show(df: DataFrame) -> None:
    df.orderBy(*df.columns[:3]).show(_MAX_ROWS_SHOWN, truncate=False)
