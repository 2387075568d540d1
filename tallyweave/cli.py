"""Run a job or a named query. The exit status is 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweave.jobs import (
    averages,
    hot_keys,
    leaderboard,
    post_feed,
    sentiment,
    social,
    song_stream,
    songs,
    training,
    trends,
    user_table,
)
from tallyweave.operators.sentiment import lexicon_scorer
from tallyweave.operators.similarity.scores import DEFAULT_THRESHOLD
from tallyweave.plans import get_named_queries
from tallyweave.session import build_session
from tallyweave.sinks.connector import ConnectorTable
from tallyweave.sinks.store import KeyedStore
from tallyweave.sinks.tables import read_output, write_output
from tallyweave.sinks.topics import publish, to_messages
from tallyweave.sources import songs as song_files
from tallyweave.sources.lines import read_lines, scan_lines
from tallyweave.sources.messages import DEFAULT_TOPIC, read_message_stream
from tallyweave.sources.posts import (
    FEED_TOPIC,
    PANDEMIC_KEYWORDS,
    TrackingFilter,
    read_feed_stream,
    read_post_stream,
)
from tallyweave.sources.social import like_edges, member_vertices
from tallyweave.sources.tables import read_with_schema, stream_files, stream_with_schema

Command = Callable[[SparkSession, Namespace], object]

_MESSAGE_JOBS = {
    "deduplicated-average": averages.start_deduplicated_average,
    "hourly-average": averages.start_hourly_average,
    "session-averages": averages.start_session_averages,
    "average-per-event": averages.start_average_per_event,
    "smoothed-average": averages.start_smoothed_average,
    "key-summary": hot_keys.start_key_summary,
}
_FEED_JOBS = {
    "ingest-feed": post_feed.start_feed_ingest,
    "post-store": post_feed.start_post_store,
}
_SENTIMENT_JOBS = {
    "sentiment-per-event": sentiment.start_counts_per_event,
    "sliding-sentiment": sentiment.start_sliding_sentiment,
    "post-preview": sentiment.start_post_preview,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a session if none is given."""
    try:
        args = build_parser().parse_args(argv)
    except SystemExit as exc:
        return 1 if exc.code else 0
    try:
        args.command(spark or build_session(), args)
    except Exception:
        logging.getLogger("tallyweave").exception("%s failed", args.name)
        return 1
    return 0


class _CommandRegistry:
    """Registry of subcommands, each of which takes its paths as positional arguments."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._parsers = parser.add_subparsers(
            dest="name", metavar="COMMAND", required=True
        )

    def add(
        self, name: str, command: Command, doc_source: Callable, *path_args: str
    ) -> ArgumentParser:
        """Register a subcommand, using the first docstring line of `doc_source` as its help."""
        summary = doc_source.__doc__.splitlines()[0]
        parser = self._parsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        parser.set_defaults(command=command)
        for path_arg in path_args:
            parser.add_argument(path_arg)
        return parser


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyweave", description=__doc__)
    commands = _CommandRegistry(parser)
    _add_user_commands(commands)
    _add_message_commands(commands)
    _add_post_commands(commands)
    _add_graph_commands(commands)
    _add_song_commands(commands)
    _add_query_commands(commands)
    return parser


def _add_trigger_options(
    parser: ArgumentParser, interval: str = averages.DEFAULT_INTERVAL
) -> ArgumentParser:
    parser.add_argument(
        "--interval", default=interval, help="time between micro-batches"
    )
    parser.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        default=argparse.SUPPRESS,
        help="process what has arrived, then stop",
    )
    return parser


def _add_mirror_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--mirror", metavar="FORMAT", help="also upsert through this connector"
    )
    for name, metavar in (("option", "NAME=VALUE"), ("column", "NAME=SQL")):
        parser.add_argument(
            f"--mirror-{name}", metavar=metavar, action="append", default=[]
        )
    return parser


def _build_mirror_table(args: Namespace) -> ConnectorTable | None:
    options, columns = (
        dict(pair.split("=", 1) for pair in pairs)
        for pairs in (args.mirror_option, args.mirror_column)
    )
    return ConnectorTable(args.mirror, options, columns) if args.mirror else None


def _add_storage_options(parser: ArgumentParser) -> ArgumentParser:
    help_text = "the store is a namespace in this connector's catalog, not a folder"
    parser.add_argument("--connector", metavar="FORMAT", help=help_text)
    return parser


def _add_user_commands(commands: _CommandRegistry) -> None:
    def run_leaderboard(spark: SparkSession, args: Namespace) -> None:
        top_users_df = leaderboard.export_leaderboard(
            scan_lines(spark, args.dump), args.output, args.k
        )
        if mirror := _build_mirror_table(args):
            mirror.upsert(read_output(spark, f"{args.output}/topten"))
        top_users_df.show(args.k, truncate=False)

    def run_live_leaderboard(spark: SparkSession, args: Namespace) -> None:
        lines = stream_with_schema(spark, args.lines, "user_dump")
        query = leaderboard.start_live_leaderboard(
            lines, args.output, args.k, args.interval
        )
        query.awaitTermination()

    def run_user_cells(spark: SparkSession, args: Namespace) -> None:
        cells_df = leaderboard.export_user_cells(
            scan_lines(spark, args.dump), args.output
        )
        if mirror := _build_mirror_table(args):
            mirror.upsert(cells_df)

    def run_sync_cells(spark: SparkSession, args: Namespace) -> None:
        store = KeyedStore(args.store, args.connector)
        leaderboard.sync_cell_store(read_lines(spark, args.dump), store)

    def run_load_users(spark: SparkSession, args: Namespace) -> None:
        user_table.load_user_export(read_lines(spark, args.dump), args.output)

    leaderboard_parser = commands.add(
        "leaderboard", run_leaderboard, leaderboard.export_leaderboard, "dump", "output"
    )
    _add_mirror_options(leaderboard_parser)
    job = leaderboard.start_live_leaderboard
    for parser in (
        leaderboard_parser,
        _add_trigger_options(
            commands.add(
                "live-leaderboard", run_live_leaderboard, job, "lines", "output"
            )
        ),
    ):
        parser.add_argument(
            "-k", type=int, default=leaderboard.LEADERBOARD_SIZE, help="users to keep"
        )
    _add_mirror_options(
        commands.add(
            "user-cells",
            run_user_cells,
            leaderboard.export_user_cells,
            "dump",
            "output",
        )
    )
    _add_storage_options(
        commands.add(
            "sync-cells", run_sync_cells, leaderboard.sync_cell_store, "dump", "store"
        )
    )
    commands.add(
        "load-users", run_load_users, user_table.load_user_export, "dump", "output"
    )


def _add_message_commands(commands: _CommandRegistry) -> None:
    def run_consumer(job: Callable, spark: SparkSession, args: Namespace) -> None:
        stream = read_message_stream(spark, args.messages, args.topics)
        query = job(
            stream, output=args.output, topics=args.topics, interval=args.interval
        )
        query.awaitTermination()

    def run_running_average(spark: SparkSession, args: Namespace) -> None:
        run_consumer(
            partial(averages.start_running_average, mirror=_build_mirror_table(args)),
            spark,
            args,
        )

    def run_warm_average(spark: SparkSession, args: Namespace) -> None:
        archive = read_with_schema(spark, args.archive, "kv_messages")
        run_consumer(partial(averages.start_warm_average, archive=archive), spark, args)

    def run_publish(spark: SparkSession, args: Namespace) -> None:
        df = spark.read.parquet(args.table)
        if args.checkpoint:
            df = stream_files(spark, args.table, df.schema)
        messages = to_messages(df, col(args.key), col(args.value), args.topic)
        if query := publish(messages, args.destination, args.checkpoint, args.interval):
            query.awaitTermination()

    job = averages.start_running_average
    consumer_parsers = [
        _add_mirror_options(
            commands.add(
                "running-average", run_running_average, job, "messages", "output"
            )
        )
    ]
    for name, job in _MESSAGE_JOBS.items():
        consumer_parsers.append(
            commands.add(name, partial(run_consumer, job), job, "messages", "output")
        )
    job = averages.start_warm_average
    consumer_parsers.append(
        commands.add(
            "warm-average", run_warm_average, job, "archive", "messages", "output"
        )
    )
    for parser in consumer_parsers:
        _add_trigger_options(parser).add_argument(
            "--topics", default=DEFAULT_TOPIC, help="comma-separated list"
        )

    parser = _add_trigger_options(
        commands.add("publish", run_publish, publish, "table", "destination")
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC, help="topic to publish on")
    parser.add_argument("--key", default="dst_id", help="column with the message key")
    parser.add_argument(
        "--value", default="likes", help="column with the message value"
    )
    parser.add_argument(
        "--checkpoint", help="follow the table's folder as a stream from here"
    )


def _add_post_commands(commands: _CommandRegistry) -> None:
    def run_feed_job(job: Callable, spark: SparkSession, args: Namespace) -> None:
        job(
            read_feed_stream(spark, args.feed), args.output, args.interval
        ).awaitTermination()

    def run_tracking_job(job: Callable, spark: SparkSession, args: Namespace) -> None:
        posts = read_post_stream(spark, args.posts, args.format, args.topic)
        tracking = TrackingFilter(args.keywords, args.language)
        job(
            posts, output=args.output, tracking=tracking, interval=args.interval
        ).awaitTermination()

    def run_scoring_job(job: Callable, spark: SparkSession, args: Namespace) -> None:
        if args.lexicon:
            scorer = lexicon_scorer(
                read_with_schema(spark, args.lexicon, "sentiment_lexicon")
            )
        else:
            scorer = training.load_latest_model(spark, args.model).score
        run_tracking_job(partial(job, scorer=scorer), spark, args)

    def run_sentiment_counts(spark: SparkSession, args: Namespace) -> None:
        run_scoring_job(
            partial(sentiment.start_sentiment_counts, mirror=_build_mirror_table(args)),
            spark,
            args,
        )

    def run_feed_sentiment(spark: SparkSession, args: Namespace) -> None:
        store = KeyedStore(args.store, args.connector)
        run_scoring_job(
            partial(sentiment.start_stored_sentiment, store=store), spark, args
        )

    def run_trending_hashtags(spark: SparkSession, args: Namespace) -> None:
        posts = read_post_stream(spark, args.posts, args.format, args.topic)
        job = partial(trends.start_trending_hashtags, interval=args.interval)
        job(posts, args.output, args.keywords).awaitTermination()

    def run_sentiment_by_age(spark: SparkSession, args: Namespace) -> None:
        authors = member_vertices(read_with_schema(spark, args.members, "members"))
        run_scoring_job(
            partial(sentiment.start_sentiment_by_age, authors=authors), spark, args
        )

    def run_train_sentiment(spark: SparkSession, args: Namespace) -> None:
        training.train_sentiment_model(
            read_with_schema(spark, args.rated, "rated_sentences"), args.output
        )
        read_output(spark, f"{args.output}/confusion").orderBy(
            "cls", "predicted_cls"
        ).show(25)

    def run_model_sentiment(spark: SparkSession, args: Namespace) -> None:
        labeled_df = read_with_schema(spark, args.rated, "rated_sentences")
        run_tracking_job(
            partial(sentiment.start_model_sentiment, rated_sentences=labeled_df),
            spark,
            args,
        )

    def add_post_command(
        name: str, command: Command, job: Callable, *path_args: str
    ) -> ArgumentParser:
        parser = commands.add(name, command, job, "posts", *path_args, "output")
        formats = ["parquet", "json", "feed", "topic"]
        parser.add_argument(
            "--format", default="parquet", choices=formats, help="of a folder"
        )
        parser.add_argument(
            "--topic", default=FEED_TOPIC, help="topic with the raw feed"
        )
        parser.add_argument(
            "--keywords", nargs="+", default=PANDEMIC_KEYWORDS, help="to track"
        )
        return _add_trigger_options(parser, sentiment.DEFAULT_INTERVAL)

    def add_tracking_command(
        name: str, command: Command, job: Callable, *path_args: str
    ) -> ArgumentParser:
        parser = add_post_command(name, command, job, *path_args)
        parser.add_argument("--language", default="en", help="language code to track")
        return parser

    add_post_command(
        "trending-hashtags", run_trending_hashtags, trends.start_trending_hashtags
    )
    for name, job in _FEED_JOBS.items():
        _add_trigger_options(
            commands.add(name, partial(run_feed_job, job), job, "feed", "output")
        )
    job = post_feed.start_tracked_posts
    add_tracking_command("track-posts", partial(run_tracking_job, job), job)
    scoring_parsers = [
        _add_mirror_options(
            add_tracking_command(
                "sentiment", run_sentiment_counts, sentiment.start_sentiment_counts
            )
        )
    ]
    scoring_parsers += [
        add_tracking_command(name, partial(run_scoring_job, job), job)
        for name, job in _SENTIMENT_JOBS.items()
    ]
    job = sentiment.start_stored_sentiment
    scoring_parsers.append(
        _add_storage_options(
            add_tracking_command("feed-sentiment", run_feed_sentiment, job, "store")
        )
    )
    scoring_parsers[-1].set_defaults(format="feed")
    job = sentiment.start_sentiment_by_age
    for parser in (
        *scoring_parsers,
        add_tracking_command("sentiment-by-age", run_sentiment_by_age, job, "members"),
    ):
        scorer_group = parser.add_mutually_exclusive_group(required=True)
        scorer_group.add_argument("--lexicon", help="Parquet table of word and weight")
        scorer_group.add_argument("--model", help="output folder of train-sentiment")
    add_tracking_command(
        "model-sentiment", run_model_sentiment, sentiment.start_model_sentiment, "rated"
    )
    commands.add(
        "train-sentiment",
        run_train_sentiment,
        training.train_sentiment_model,
        "rated",
        "output",
    )


def _add_graph_commands(commands: _CommandRegistry) -> None:
    def read_inputs(
        spark: SparkSession, args: Namespace
    ) -> tuple[DataFrame, DataFrame]:
        return read_with_schema(spark, args.members, "members"), read_with_schema(
            spark, args.likes, "like_edges"
        )

    def run_social_graph(spark: SparkSession, args: Namespace) -> None:
        social.write_profiles(*read_inputs(spark, args), args.output, args.age_limit)

    def run_store_graph(spark: SparkSession, args: Namespace) -> None:
        social.store_graph(*read_inputs(spark, args), args.output)

    def run_live_degrees(spark: SparkSession, args: Namespace) -> None:
        edges = like_edges(stream_with_schema(spark, args.likes, "like_edges"))
        social.start_live_degrees(edges, args.output, args.interval).awaitTermination()

    path_args = ("members", "likes", "output")
    commands.add(
        "social-graph", run_social_graph, social.write_profiles, *path_args
    ).add_argument(
        "--age-limit",
        type=int,
        default=social.AGE_LIMIT,
        help="communities form above this age",
    )
    commands.add("store-graph", run_store_graph, social.store_graph, *path_args)
    _add_trigger_options(
        commands.add(
            "live-degrees",
            run_live_degrees,
            social.start_live_degrees,
            "likes",
            "output",
        )
    )


def _add_song_commands(commands: _CommandRegistry) -> None:
    def read_inputs(spark: SparkSession, args: Namespace) -> DataFrame:
        return song_files.read_tagged_songs(
            spark, args.catalogue, args.tags, args.dictionary
        )

    def run_catalogue_job(job: Callable, spark: SparkSession, args: Namespace) -> None:
        job(read_inputs(spark, args), args.output)

    def run_similarity_graph(spark: SparkSession, args: Namespace) -> None:
        songs.write_similarity_graph(
            song_files.catalogue(scan_lines(spark, args.catalogue)),
            read_lines(spark, args.tags),
            song_files.dictionary(scan_lines(spark, args.dictionary)),
            args.output,
            args.threshold,
            args.min_tags,
        )

    def run_match_songs(spark: SparkSession, args: Namespace) -> None:
        song_stream.start_song_matching(
            stream_with_schema(spark, args.tags, "song_tag_lines"),
            song_files.catalogue(scan_lines(spark, args.catalogue)),
            song_files.dictionary(scan_lines(spark, args.dictionary)),
            args.output,
            args.threshold,
            args.min_tags,
            args.interval,
        ).awaitTermination()

    path_args = ("catalogue", "tags", "dictionary", "output")
    catalogue_jobs = {
        "tag-songs": songs.write_tagged_catalogue,
        "merge-songs": songs.merge_duplicates,
    }
    for name, job in catalogue_jobs.items():
        commands.add(name, partial(run_catalogue_job, job), job, *path_args)
    for parser in (
        commands.add(
            "similarity-graph",
            run_similarity_graph,
            songs.write_similarity_graph,
            *path_args,
        ),
        _add_trigger_options(
            commands.add(
                "match-songs",
                run_match_songs,
                song_stream.start_song_matching,
                *path_args,
            )
        ),
    ):
        parser.add_argument(
            "--threshold", type=float, default=DEFAULT_THRESHOLD, help="to exceed"
        )
        parser.add_argument(
            "--min-tags", type=int, default=songs.MIN_TAGS, help="per linked song"
        )


def _add_query_commands(commands: _CommandRegistry) -> None:
    def run_query(spark: SparkSession, args: Namespace) -> None:
        """Run a named query over a folder of input tables."""
        result_df = get_named_queries()[args.query](spark, args.data_dir)
        (write_output(result_df, args.output) if args.output else result_df).show(
            args.rows
        )

    def run_show(spark: SparkSession, args: Namespace) -> None:
        """Print the first rows of a table that a job has written."""
        read_output(spark, args.table).show(args.rows, truncate=False)

    query_parser = commands.add("query", run_query, run_query)
    query_names = list(get_named_queries())
    query_parser.add_argument(
        "query", choices=query_names, metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="also store the whole result as a table here"
    )
    for parser in (query_parser, commands.add("show", run_show, run_show, "table")):
        parser.add_argument("--rows", type=int, default=20, help="rows to print")
