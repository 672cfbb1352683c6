"""End-to-end CLI tests for jobs, from raw files to reports. All input data is synthetic."""

import random
from itertools import product

import pytest

from quillmesh.cli import main
from quillmesh.plans import routes
from quillmesh.sources import schemas
from quillmesh.sources.snapshots import write_snapshot
from tests.odd_rows import make_tweet
from tests.support import (
    to_csv_text,
    read_report_lines,
    table,
    collect_sorted_rows,
    write_file,
)

ROUTE_CSV = "ORIGIN,DEST,\nA,B,\nA,B,\nA,C,\nB,A,\nC,A,\nC,D,\nE,A,\n"


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["route-rank", "{here}", "{new}"],
        ["route-rank", "{here}", "ten", "{new}"],
        ["route-rank", "{here}", "-1", "{new}"],
        ["route-rank", "{new}", "1", "{new}"],
        ["route-rank", "{here}", "1", "{here}"],
        ["network-report", "{here}", "{new}", "extra"],
        ["topic-report", "{here}", ""],
        ["tweet-report", "{here}"],
        ["fake-review-report", "{here}", "{new}"],
        ["publish", "{here}", "{tables}", "{new}"],
        ["publish", "{here}", "no word!", "{tables}", "{new}"],
        ["track-topics", "{here}", "{tables}", "{new}"],
        ["fake-review-report", "{here}", "{here}", "{new}", "--features", "other"],
        ["query", "plans.routes.nothing", "{tables}"],
        ["query", "plans.routes.route_rank", "{tables}"],
    ],
    ids=" ".join,
)
def test_rejects_invalid_arguments(spark, odd_tables, tmp_path, arguments):
    paths = {"here": tmp_path, "new": tmp_path / "new", "tables": odd_tables}
    with pytest.raises(SystemExit) as exc_info:
        main([argument.format(**paths) for argument in arguments])
    assert exc_info.value.code == 2
    assert list(tmp_path.iterdir()) == []


def test_route_rank_report(spark, tmp_path):
    main(
        [
            "route-rank",
            write_file(tmp_path / "r.csv", ROUTE_CSV),
            "2",
            str(tmp_path / "out"),
        ]
    )
    lines = [line.split(" ") for line in read_report_lines(tmp_path / "out")]
    assert [airport for airport, _ in lines] == ["B", "A", "C", "E"]
    ranks = [float(rank) for _, rank in lines]
    assert ranks == pytest.approx([12.075238, 6.087798, 6.048333, 0.021429], abs=1e-6)


def test_route_rank_resumes_from_snapshot(spark, tmp_path):
    flights_df = table(spark, [("A", "B"), ("B", "A")], schemas.FLIGHT_ROUTES)
    ranks = [("A", 100, 7), ("B", 0, 7)]
    snapshot_df = table(
        spark, ranks, "airport string, route_rank double, iteration int"
    )
    write_snapshot(spark, str(tmp_path), 7, snapshot_df.write.parquet)
    (tmp_path / "0000000008-unfinished").mkdir()
    resumed_df = routes.run_resumable_route_rank(
        flights_df, 9, str(tmp_path), save_every=1
    )
    expected = [("A", pytest.approx(72.38875), 9), ("B", pytest.approx(0.13875), 9)]
    assert collect_sorted_rows(resumed_df) == expected
    assert (
        collect_sorted_rows(
            routes.run_resumable_route_rank(flights_df.limit(0), 9, str(tmp_path))
        )
        == expected
    )


def test_network_report(spark, tmp_path):
    edges_path = write_file(
        tmp_path / "edges.txt", "1 2\n2 1\n2 3\n3 1\n3 4\n3 4\n5 6\n7 7\nbad\n"
    )
    main(["network-report", edges_path, str(tmp_path / "out")])
    sections = []
    for line in read_report_lines(tmp_path / "out"):
        if line.endswith(":"):
            sections.append([])
        else:
            sections[-1].append(line)
    out_degrees, in_degrees, centrality, components, triangles = sections
    assert out_degrees == ["3 3", "2 2", "1 1", "5 1", "7 1"]
    assert in_degrees == ["1 2", "4 2", "2 1", "3 1", "6 1"]
    assert [line[:6] for line in centrality] == [
        "7 2.08",
        "2 1.25",
        "1 1.10",
        "3 0.85",
        "4 0.80",
    ]
    assert components == ["1 4", "5 2", "7 1"]
    assert triangles == ["1 1", "2 1", "3 1", "4 0", "5 0"]


def test_movie_search(spark, tmp_path):
    corpus_path = write_file(
        tmp_path / "plots.txt", "1\tfunny action\taction\n2\tfunny drama\n3\t\n"
    )
    queries_path = write_file(
        tmp_path / "queries.txt", "the action\n\nthe action\nunknown\n"
    )
    main(["movie-search", corpus_path, queries_path, "--output", str(tmp_path / "out")])
    results = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))
    assert results == [("the action", 1, "term", 1, pytest.approx(2.197225))]


def test_topic_report_for_single_book(spark, tmp_path):
    words = ["".join(letters) for letters in product("abc", repeat=4)]
    book_path = write_file(tmp_path / "book.txt", " ".join(words))
    main(["topic-report", book_path, str(tmp_path / "out")])
    lines = read_report_lines(tmp_path / "out")
    assert len(lines) == 55 and lines[::11] == ["TOPIC:"] * 5
    for start in range(1, 55, 11):
        terms, weights = zip(
            *(line.split("\t") for line in lines[start : start + 10]), strict=True
        )
        assert len(set(terms)) == 10 and set(terms) <= set(words[20:])
        assert list(weights) == sorted(weights, key=float, reverse=True)


def test_tweet_report(spark, tmp_path):
    rng = random.Random(9)
    keyword_by_label = {"negative": "awful", "neutral": "gate", "positive": "superb"}
    labels = ["negative"] * 60 + ["neutral"] * 40 + ["positive"] * 20
    rows = [
        make_tweet(n, f"{keyword_by_label[label]}\nx{rng.randrange(9)}", label)
        for n, label in enumerate(labels)
    ]
    invalid_rows = [make_tweet(-1, None), make_tweet(-2, "no label", None)]
    path = write_file(
        tmp_path / "tweets.csv", to_csv_text([range(15), *rows, *invalid_rows])
    )
    main(["tweet-report", path, str(tmp_path / "out")])
    lines = read_report_lines(tmp_path / "out" / "report")
    assert len(lines) == 17
    assert {"accuracy (all): 1.0", "false_positive_rate (neutral): 0.0"} <= set(lines)
    assert spark.read.parquet(f"{tmp_path}/out/predictions").count() == 120
    assert spark.read.parquet(f"{tmp_path}/out/tweets/status=set_aside").count() == 2


def test_query_command_runs_query_by_name(spark, odd_tables, capsys):
    main(["query", "plans.follows.follow_degrees", odd_tables])
    assert "out_degree" in capsys.readouterr().out


def test_streaming_job_runs_with_once_flag(spark, odd_tables, tmp_path, capsys):
    feed_path = f"{odd_tables}/live_posts.*"
    main(
        ["publish", feed_path, "cricket", odd_tables, str(tmp_path), "--once", "--echo"]
    )
    assert spark.read.parquet(str(tmp_path / "messages")).count() == 6
    assert "CRICKET! not good" in capsys.readouterr().out


def test_score_command_loads_model_saved_by_train_command(spark, odd_tables, tmp_path):
    main(["train-sentence-model", odd_tables, f"{tmp_path}/trained"])
    feed_path = f"{odd_tables}/live_posts.*"
    model_path = f"{tmp_path}/trained/model"
    main(
        [
            "score-with-model",
            feed_path,
            "cricket",
            model_path,
            f"{tmp_path}/out",
            "--once",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out/scores").count() == 6
