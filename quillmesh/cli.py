"""Command-line interface with one subcommand per job. Arguments are validated before a job runs."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quillmesh.operators.lexicon import Lexicon
from quillmesh.plans import (
    books,
    follows,
    movies,
    posts,
    review_models,
    reviews,
    routes,
    sentences,
    tweet_models,
    tweets,
)
from quillmesh.session import build_session
from quillmesh.sources import filesystem, schemas
from quillmesh.streaming import archive, kafka, messages, models, monitor, search
from quillmesh.streaming.job import (
    DEFAULT_INTERVAL,
    FILES_PER_BATCH,
    StreamJob,
    read_stream,
)

_MAX_DISPLAY_ROWS = 1_000


def _parse_text_arg(value: str) -> str:
    if not value.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return value


def _parse_count_arg(value: str) -> int:
    if not value.isdecimal():
        raise argparse.ArgumentTypeError(
            f"must be a whole number of 0 or more, not {value!r}"
        )
    return int(value)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.rpartition(".")
    try:
        query = getattr(
            importlib.import_module(f"quillmesh.{module_name}"), function_name
        )
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from None
    if not callable(query) or list(inspect.signature(query).parameters)[1:2] != [
        "data_dir"
    ]:
        raise argparse.ArgumentTypeError(f"{name!r} is not a query")
    return query


# Help text for input path arguments. These paths must exist.
_INPUT_HELP = {
    "routes_csv": "CSV files whose headers name ORIGIN and DEST",
    "edge_list": "text files of 'src dst' lines",
    "corpus": "text files of 'movie id, tab, summary' lines",
    "query_file": "text file with one query per line",
    "books": "a text file, or a folder of them",
    "tweets_csv": "the 15-column tweet CSV",
    "meta_file": "tab-separated review metadata",
    "content_file": "tab-separated review texts",
    "data_dir": "folder that holds the Parquet tables",
    "feed": "folder in which Parquet files arrive",
    "model": "the folder 'model' that train-sentence-model wrote",
}

_ARGUMENTS: dict[str, dict[str, Any]] = {
    **{
        name: {"type": _parse_text_arg, "help": text}
        for name, text in _INPUT_HELP.items()
    },
    "output": {"type": _parse_text_arg, "help": "output folder"},
    "state": {"type": _parse_text_arg, "help": "folder of the saved ranks"},
    "iterations": {"type": _parse_count_arg, "help": "number of iterations"},
    "keyword": {
        "type": _parse_text_arg,
        "help": "the word, hashtag or phrase to follow",
    },
    "--topics": {
        "nargs": "+",
        "required": True,
        "help": "words, hashtags and phrases to follow",
    },
    "servers": {
        "type": _parse_text_arg,
        "help": "Kafka bootstrap servers, as host:port",
    },
    "topic": {"type": _parse_text_arg, "help": "Kafka topic"},
    "query": {
        "type": _resolve_query,
        "help": "for example plans.follows.follow_pagerank",
    },
    "lexicon": {"type": _parse_text_arg, "help": "folder that holds lexicon.parquet"},
    "--lexicon": {
        "help": "folder that holds lexicon.parquet (default: English stop words only)"
    },
    "--output": {
        "help": f"store the result here instead of showing up to {_MAX_DISPLAY_ROWS} rows"
    },
    "--features": {
        "dest": "feature_sets",
        "nargs": "+",
        "choices": list(review_models.FEATURE_SETS),
        "default": ["extended"],
        "help": "TF-IDF alone, or extended by clusters and topics; models are tuned on the first",
    },
    "--echo": {
        "action": "store_true",
        "help": "show some of each batch on the console",
    },
    "--files-per-batch": {
        "type": _parse_count_arg,
        "default": FILES_PER_BATCH,
        "help": "the most files that one batch reads (%(default)s)",
    },
    "--interval": {
        "default": DEFAULT_INTERVAL,
        "help": "time between batches (%(default)s)",
    },
    "--once": {
        "dest": "interval",
        "action": "store_const",
        "const": None,
        "help": "work off the present input, then stop",
    },
}
_STREAM_ARGUMENTS = ("output", "--interval", "--once")


class _Command(NamedTuple):
    summary: str
    run: Callable[..., object]
    arguments: Sequence[str]


def _get_doc_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _job(job: Callable[..., object], *arguments: str) -> _Command:
    return _Command(_get_doc_summary(job), job, arguments)


def _build_stream_command(
    start: Callable[..., None], feed_schema: str, *arguments: str
) -> _Command:
    def run(
        spark: SparkSession, feed: str, output: str, interval: str | None, **kwargs: Any
    ) -> None:
        job = StreamJob(spark, output, interval)
        input_stream = read_stream(
            spark, feed, feed_schema, kwargs.pop("files_per_batch")
        )
        start(job, input_stream, **kwargs)
        job.wait()

    options = [*_STREAM_ARGUMENTS, "--files-per-batch"]
    return _Command(_get_doc_summary(start), run, ["feed", *arguments, *options])


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_query(
    spark: SparkSession, query: Callable, data_dir: str, output: str | None
) -> None:
    """Run any query over a folder of tables."""
    _write_or_show(query(spark, data_dir), output)


def _search_movies(spark: SparkSession, output: str | None, **inputs: Any) -> None:
    """Search plot summaries and output the top ten movies for each query in a file."""
    _write_or_show(
        movies.run_movie_search(spark, **inputs).orderBy("query_text", "position"),
        output,
    )


def _resume_route_rank(
    spark: SparkSession, routes_csv: str, iterations: int, state: str
) -> None:
    """Rank airports, resuming from the ranks saved by a previous run."""
    routes.run_resumable_route_rank(
        routes.read_route_csv(spark, routes_csv), iterations, state
    )


def _backfill(spark: SparkSession, feed: str, lexicon: Lexicon, output: str) -> None:
    """Rescore all English posts of a feed in one batch."""
    posts.run_backfill(
        spark.read.schema(schemas.LIVE_POSTS).parquet(feed), lexicon, output
    )


def _update_index(job: StreamJob, summaries: DataFrame, lexicon: Lexicon) -> None:
    """Incrementally update the term counts of a search index as summaries arrive."""
    search.start_index_updates(job, summaries, lexicon.stop_words)


def _answer_queries(
    job: StreamJob, queries: DataFrame, data_dir: str, lexicon: Lexicon
) -> None:
    """Answer search queries as they arrive."""
    plots = movies.read_plots(job.spark, data_dir)
    search.start_query_answers(job, queries, plots, lexicon.stop_words)


def _classify_posts(
    job: StreamJob, feed: DataFrame, data_dir: str, lexicon: Lexicon
) -> None:
    """Classify English posts with a model that is trained once on the labelled tweets."""
    models.start_predictions(
        job, feed, models.load_or_train_tweet_model(job, data_dir, lexicon)
    )


def _publish_to_kafka(
    job: StreamJob,
    feed: DataFrame,
    keyword: str,
    lexicon: Lexicon,
    servers: str,
    topic: str,
) -> None:
    """Score English posts that match a keyword and publish them to a Kafka topic."""
    scored = monitor.score_stream(job, posts.filter_by_keyword(feed, keyword), lexicon)
    kafka.start_topic_writer(job, monitor.sentiment_messages(scored), servers, topic)


def _dashboard_from_kafka(
    spark: SparkSession, servers: str, topic: str, output: str, interval: str | None
) -> None:
    """Index and count the sentiment messages of a Kafka topic."""
    job = StreamJob(spark, output, interval)
    messages.start_dashboard(job, kafka.read_topic(spark, servers, topic))
    job.wait()


_POSTS = schemas.LIVE_POSTS
_MESSAGES = schemas.SENTIMENT_MESSAGES

_COMMANDS = {
    "route-rank": _job(routes.run_route_rank, "routes_csv", "iterations", "output"),
    "resume-route-rank": _job(_resume_route_rank, "routes_csv", "iterations", "state"),
    "network-report": _job(follows.run_network_report, "edge_list", "output"),
    "movie-search": _job(
        _search_movies, "corpus", "query_file", "--output", "--lexicon"
    ),
    "topic-report": _job(books.run_topic_report, "books", "output", "--lexicon"),
    "tweet-report": _job(
        tweet_models.run_sentiment_report, "tweets_csv", "output", "--lexicon"
    ),
    "fake-review-report": _job(
        review_models.run_fake_review_report,
        *("meta_file", "content_file", "output", "--lexicon", "--features"),
    ),
    "traffic-report": _job(routes.run_traffic_report, "routes_csv", "output"),
    "train-sentence-model": _job(
        sentences.sentence_model_training, "data_dir", "output"
    ),
    "load-routes": _job(routes.load_route_pairs, "routes_csv", "output"),
    "load-edges": _job(follows.load_follow_graph, "edge_list", "output"),
    "load-tweets": _job(tweets.load_tweets, "tweets_csv", "output"),
    "load-reviews": _job(
        reviews.load_review_tables, "meta_file", "content_file", "output"
    ),
    "load-books": _job(books.load_books, "books", "output"),
    "backfill": _job(_backfill, "feed", "lexicon", "output"),
    "query": _job(_run_query, "query", "data_dir", "--output"),
    "filter-posts": _build_stream_command(
        monitor.start_keyword_filter, _POSTS, "keyword"
    ),
    "score-sentences": _build_stream_command(
        monitor.start_sentence_scores, _POSTS, "lexicon"
    ),
    "publish": _build_stream_command(
        monitor.start_publisher, _POSTS, "keyword", "lexicon", "--echo"
    ),
    "monitor": _build_stream_command(
        monitor.start_monitor, _POSTS, "keyword", "lexicon"
    ),
    "closed-windows": _build_stream_command(
        monitor.start_closed_windows, _POSTS, "keyword", "lexicon"
    ),
    "hashtags": _build_stream_command(monitor.start_hashtag_counts, _POSTS, "lexicon"),
    "track-topics": _build_stream_command(
        monitor.start_topic_tracking, _POSTS, "lexicon", "--topics"
    ),
    "archive": _build_stream_command(archive.start_archive, _POSTS),
    "classify-posts": _build_stream_command(
        _classify_posts, _POSTS, "data_dir", "--lexicon"
    ),
    "score-with-model": _build_stream_command(
        models.start_sentence_model_scores, _POSTS, "keyword", "model"
    ),
    "index-messages": _build_stream_command(messages.start_message_index, _MESSAGES),
    "dashboard": _build_stream_command(messages.start_dashboard, _MESSAGES),
    "kafka-publish": _build_stream_command(
        _publish_to_kafka, _POSTS, "keyword", "lexicon", "servers", "topic"
    ),
    "kafka-dashboard": _job(
        _dashboard_from_kafka, "servers", "topic", *_STREAM_ARGUMENTS
    ),
    "update-index": _build_stream_command(
        _update_index, schemas.PLOT_SUMMARIES, "--lexicon"
    ),
    "answer-queries": _build_stream_command(
        _answer_queries, schemas.SEARCH_QUERIES, "data_dir", "--lexicon"
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="quillmesh", description="Analytics jobs on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", metavar="command", required=True
    )
    for name, command in _COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.summary, description=command.summary
        )
        for argument in command.arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with status 2 if its arguments are invalid."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    name = args.pop("command")
    spark = build_session(f"quillmesh {name}")
    for argument in _INPUT_HELP.keys() & args.keys():
        if not filesystem.glob(spark, args[argument]):
            parser.error(f"{argument}: nothing found at {args[argument]}")
    if "lexicon" in args:
        folder = args["lexicon"]
        args["lexicon"] = (
            Lexicon.load(spark, folder) if folder else Lexicon.english(spark)
        )
    try:
        _COMMANDS[name].run(spark, **args)
    except ValueError as exc:
        parser.error(str(exc))
