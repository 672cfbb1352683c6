"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
import time
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quillmesh.operators.dictionary import TermDictionary
from quillmesh.operators.lexicon import Lexicon
from quillmesh.operators.search import search as search_index
from quillmesh.operators.sentiment import score_posts
from quillmesh.plans.movies import read_plots
from quillmesh.sources import schemas
from quillmesh.streaming import (
    archive,
    kafka,
    messages,
    models,
    monitor,
    search,
    streams_sql,
)
from quillmesh.streaming.job import StreamJob, read_stream
from tests.odd_rows import EDGE_CASE_ROWS, at, encode_message_value
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    table,
    make_text_classifier,
    collect_sorted_rows,
)


class StreamHarness:
    """Manage a file source directory and create the streaming jobs that read it."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.name = name
        self.schema = schemas.TABLES[name]
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.inbox.mkdir()
        self._numbers = count()

    def deliver(self, rows):
        staging_path = self.inbox / ".arriving"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.inbox / f"{next(self._numbers)}.parquet")

    def job(self, interval=None):
        return StreamJob(self.spark, str(self.output), interval)

    def stream(self):
        return read_stream(self.spark, str(self.inbox), self.schema)

    def forget_last_commits(self):
        """Delete each stage's latest commit to simulate a crash just after writing that batch."""
        for commits_dir in self.output.glob("checkpoints/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def run_roughly(self, start_fn):
        """Process the reversed edge-case rows in two batches, simulating a crash between them."""
        rows = EDGE_CASE_ROWS[self.name][::-1]
        self.deliver(rows[::2])
        start_fn(self.job(), self.stream())
        self.forget_last_commits()
        self.deliver(rows[1::2])
        start_fn(self.job(), self.stream())
        return self.job()


@pytest.fixture
def feed(spark, tmp_path):
    return lambda name: StreamHarness(spark, tmp_path, name)


@pytest.fixture(scope="module")
def assert_matches(odd_tables):
    conn = connect_duckdb(odd_tables)
    return lambda df, sql: assert_same_rows(df.toArrow(), conn, sql)


def post(post_id, created, text="cricket", received=None):
    """Build a synthetic post row. `created` and `received` are offsets in minutes."""
    return (
        post_id,
        at(created),
        at(created if received is None else received),
        "en",
        text,
    )


def test_monitor_recovers_from_crash_in_every_stage(feed, lexicon, assert_matches):
    job = feed("live_posts").run_roughly(
        lambda job, posts_df: monitor.start_monitor(job, posts_df, "cricket", lexicon)
    )
    series_df = messages.read_sentiment_series(job).drop("sentiment_name")
    assert_matches(series_df, streams_sql.SENTIMENT_MONITOR)
    assert job.read(monitor.MESSAGES, monitor.MESSAGE).count() == 6
    assert job.read(monitor.RECORDS, monitor.RECORD).count() == 6
    records_df = job.read(monitor.RECORDS, monitor.RECORD)
    assert all("/post_date=2025-03-0" in file for file in records_df.inputFiles())


def test_lexicon_too_large_to_broadcast_is_joined_per_batch(
    feed, lexicon, assert_matches
):
    large_lexicon = Lexicon(lexicon.entries)
    large_lexicon.weights = TermDictionary(
        lexicon.entries.withColumnRenamed("weight", "value"), 0
    )
    job = feed("live_posts").run_roughly(
        lambda job, posts_df: monitor.start_sentence_scores(
            job, posts_df, large_lexicon
        )
    )
    scores_df = job.read(monitor.SENTENCES, monitor.SENTENCE)
    assert_matches(scores_df, streams_sql.STREAM_SENTENCE_SENTIMENT)


def test_words_hashtags_and_phrases_are_tracked_across_crashes(feed, lexicon):
    harness, topics = feed("live_posts"), [
        "Cup",
        "#cup",
        "world cup",
        "world #CUP",
        "Cup",
    ]
    for texts in (
        ["a cup", "#Cup of the WORLD", "#cups, world"],
        ["world_cup", "cup #world"],
    ):
        harness.deliver([post(1, 0, text) for text in texts])
        monitor.start_topic_tracking(harness.job(), harness.stream(), topics, lexicon)
        harness.forget_last_commits()
    counts_df = monitor.get_topic_counts(harness.job()).read().select("topic", "n")
    assert dict(collect_sorted_rows(counts_df)) == {
        "Cup": 3,
        "#cup": 1,
        "world cup": 2,
        "world #CUP": 1,
    }
    assert harness.job().read(monitor.MESSAGES, monitor.TOPIC_MESSAGE).count() == 7


def test_files_are_read_regardless_of_age(feed):
    harness = feed("live_posts")
    eight_days_ago = time.time() - 8 * 86_400
    for post_id, mtime in enumerate([time.time(), eight_days_ago]):
        harness.deliver([post(post_id, 0)])
        os.utime(harness.inbox / f"{post_id}.parquet", (mtime, mtime))
        archive.start_archive(harness.job(), harness.stream())
    assert archive.read_archive(harness.job()).count() == 2


def test_dashboard_counts_each_record_exactly_once(feed, assert_matches):
    job = feed("sentiment_messages").run_roughly(messages.start_dashboard)
    assert_matches(messages.read_records(job), streams_sql.STREAM_MESSAGE_INDEX)
    assert_matches(messages.read_sentiment_series(job), streams_sql.SENTIMENT_DASHBOARD)
    quarantined = [row.msg_value for row in messages.read_quarantine(job).collect()]
    assert len(quarantined) == 6 and {
        None,
        b"",
        b"\x00\x03",
        encode_message_value(-1),
    } <= set(quarantined)


def test_late_posts_update_hashtag_counts(feed, lexicon, assert_matches):
    job = feed("live_posts").run_roughly(
        lambda job, posts_df: monitor.start_hashtag_counts(job, posts_df, lexicon)
    )
    counts_df = (
        monitor.get_hashtag_counts(job)
        .read()
        .select("hashtag", "window_start", "sentiment", "n")
    )
    assert_matches(counts_df, streams_sql.STREAM_HASHTAG_SENTIMENT)


def test_archive_deduplicates_posts(feed, assert_matches):
    job = feed("live_posts").run_roughly(archive.start_archive)
    assert_matches(archive.read_archive(job), streams_sql.STREAM_POST_ARCHIVE)


def test_earlier_delivery_replaces_post_across_date_partitions(feed):
    harness = feed("live_posts")
    deliveries = [
        post(1, 70, "third"),
        post(1, 65, "second"),
        post(1, 50, "first"),
        post(1, 55),
    ]
    for delivery in deliveries:
        harness.deliver([delivery])
        archive.start_archive(harness.job(), harness.stream())
    archive_df = archive.read_archive(harness.job())
    assert [(row.text, str(row.post_date)) for row in archive_df.collect()] == [
        ("first", "2025-03-07")
    ]
    single_day_df = archive_df.filter("post_date = DATE '2025-03-07'")
    assert "PartitionFilters: [isnotnull(post_date" in get_executed_plan(single_day_df)


def test_archive_keeps_earliest_delivery_regardless_of_processing_order(feed):
    harness = feed("live_posts")
    for received in (300, 200, 400):
        harness.deliver([post(1, 0, f"at {received}", received), post(received, 70)])
        archive.start_archive(harness.job(), harness.stream())
    actual = collect_sorted_rows(
        archive.read_archive(harness.job()).select("post_id", "text")
    )
    assert actual == [
        (1, "at 200"),
        (200, "cricket"),
        (300, "cricket"),
        (400, "cricket"),
    ]


def test_closed_windows_emit_once_and_open_window_state_survives_restart(feed, lexicon):
    harness = feed("live_posts")

    def ingest_and_read_windows(*rows):
        harness.deliver(rows)
        monitor.start_closed_windows(
            harness.job(), harness.stream(), "cricket", lexicon
        )
        minutes = (F.unix_seconds("window_start") - int(at(0).timestamp())) / 60
        return collect_sorted_rows(
            monitor.read_closed_windows(harness.job()).select(minutes.cast("int"), "n")
        )

    assert (
        ingest_and_read_windows(
            post(1, 0), post(2, 30), post(3, 39.9), post(4, 500, "off topic")
        )
        == []
    )
    assert ingest_and_read_windows(post(5, 29.99), post(6, 40)) == [(0, 2)]
    assert ingest_and_read_windows(post(7, 5), post(8, 70)) == [(0, 2), (30, 3)]
    state_df = harness.spark.read.format("statestore").load(
        f"{harness.output}/checkpoints/closed_windows"
    )
    assert state_df.count() == 1
    assert state_df.rdd.getNumPartitions() == 4
    assert harness.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_index_upserts_movie_summaries(feed):
    harness = feed("plot_summaries")
    initial_rows = [(1, "old old kept"), (2, "kept"), (3, "gone")]
    for rows in (initial_rows, [(1, "kept kept new"), (3, None)]):
        harness.deliver(rows)
        search.start_index_updates(harness.job(), harness.stream(), [])
        harness.forget_last_commits()
    assert collect_sorted_rows(search.read_term_statistics(harness.job())) == [
        ("kept", 2, 3, pytest.approx(0.405465), pytest.approx(0.810930)),
        ("new", 1, 1, pytest.approx(1.098612), pytest.approx(1.098612)),
    ]
    queries_df = table(harness.spark, [("old",), ("new",)], "query_text string")
    results_df = search_index(search.read_live_index(harness.job(), []), queries_df)
    assert collect_sorted_rows(results_df) == [
        ("new", 1, "term", 1, pytest.approx(1.098612))
    ]


def test_queries_are_answered_once_from_one_index(
    spark, feed, lexicon, odd_tables, assert_matches
):
    harness = feed("search_queries")
    plots_df = read_plots(spark, odd_tables)
    job = harness.run_roughly(
        lambda job, queries_df: search.start_query_answers(
            job, queries_df, plots_df, lexicon.stop_words
        )
    )
    assert_matches(search.read_answers(job), streams_sql.STREAM_SEARCH_QUERIES)
    assert len(list((harness.output / "index").iterdir())) == 1


def test_restart_reuses_saved_model(spark, feed):
    harness = feed("live_posts")
    labels = iter(["first model", "second model"])

    def train():
        return make_text_classifier(spark, [("cricket", next(labels))])

    for post_id in (1, 2):
        harness.deliver([post(post_id, 0)])
        models.start_predictions(
            harness.job(),
            harness.stream(),
            models.load_or_train_model(harness.job(), train),
        )
        harness.forget_last_commits()
    predictions_df = models.read_predictions(harness.job()).select(
        "post_id", "prediction"
    )
    assert collect_sorted_rows(predictions_df) == [
        (1, "first model"),
        (2, "first model"),
    ]


@pytest.mark.parametrize("name", ["live_posts", "sentiment_messages"])
def test_stages_run_concurrently_with_trigger_interval(feed, lexicon, name):
    harness = feed(name)
    job = harness.job("100 milliseconds")
    if name == "live_posts":
        monitor.start_monitor(job, harness.stream(), "cricket", lexicon)
    else:
        messages.start_dashboard(job, harness.stream())
    try:
        for n in (1, 2):
            harness.deliver(
                [post(n, 0) if name == "live_posts" else (n, 0, at(0), "", bytes(4))]
            )
            job.process_available()
            assert [row.n for row in messages.read_sentiment_series(job).collect()] == [
                n
            ]
    finally:
        job.stop()


def test_stage_failure_stops_job(spark, feed):
    harness = feed("live_posts")
    job = harness.job("100 milliseconds")
    job.append(harness.stream(), "healthy")
    job.append(harness.stream().select(F.col("text").cast("int")), "failing")
    harness.deliver([post(1, 0)])
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert spark.streams.active == []


def test_messages_round_trip_through_kafka_records(spark, lexicon):
    posts_df = table(spark, [post(1, 0, "best cricket 🙂")], schemas.LIVE_POSTS)
    records_df = kafka.to_kafka_records(
        monitor.sentiment_messages(score_posts(posts_df, lexicon))
    )
    kafka_metadata = {
        "offset": F.lit(7),
        "partition": F.lit(1),
        "timestamp": F.lit(at(0)),
    }
    consumed_df = kafka.from_kafka_records(records_df.withColumns(kafka_metadata))
    assert consumed_df.drop("appended_at").first() == (
        7,
        1,
        "best cricket 🙂",
        encode_message_value(3),
    )
