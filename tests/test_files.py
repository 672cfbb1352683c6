"""Test that raw files round-trip exactly and invalid records are quarantined."""

from itertools import product

import pytest

from quillmesh.plans import books, routes, tweets
from tests.odd_rows import EDGE_CASE_TEXTS, make_tweet
from tests.support import (
    to_csv_text,
    read_report_lines,
    collect_sorted_rows,
    write_file,
)


def set_aside(spark, output_dir):
    return spark.read.parquet(str(output_dir / "status=set_aside"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_tweet_csv_round_trip(spark, tmp_path, line_end):
    special_char_texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product('",\\\r\n a\0', repeat=n)
    ]
    rows = [
        make_tweet(n, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *special_char_texts, "null", "#x", "\\N"]
        )
    ]
    header = [f"column {n}" for n in range(15)]
    # Add two malformed rows: one truncated and one with a non-numeric ID.
    text = to_csv_text(
        [header, *rows, (1, "short"), make_tweet("none", "text")], line_end
    )
    path = write_file(tmp_path / "tweets.csv", text)
    tweets_df = tweets.load_tweets(spark, path, str(tmp_path / "out"))
    assert collect_sorted_rows(tweets_df) == rows[1:]
    assert set_aside(spark, tmp_path / "out").count() == 3


def test_strips_line_endings_from_unquoted_values_and_rejects_mixed_endings(
    spark, tmp_path
):
    lines = ["," * 14, "1" + "," * 14 + "Eastern", "2" + "," * 14, ""]
    write_file(tmp_path / "windows.csv", "\r\n".join(lines))
    timezones_df = tweets.read_tweet_csv(spark, str(tmp_path)).select(
        "tweet_id", "user_timezone"
    )
    assert collect_sorted_rows(timezones_df) == [(1, "Eastern"), (2, None)]
    write_file(tmp_path / "unix.csv", "\n".join(lines))
    with pytest.raises(ValueError, match="CR LF"):
        tweets.read_tweet_csv(spark, str(tmp_path))


def test_route_columns_are_resolved_by_name_per_file(shuffling_spark, tmp_path):
    write_file(tmp_path / "in" / "1.csv", "\ufeffORIGIN,DEST,\nA,B,\nA,A,\n,B,\n")
    write_file(
        tmp_path / "in" / "2 b.csv", '"Dest","A,B",ORIGIN\r\nB,"1,2",A\r\nC,,B\r\n'
    )
    report_df = routes.run_traffic_report(
        shuffling_spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert collect_sorted_rows(report_df) == [
        ("A", 3, 1, 2, 1),
        ("B", 1, 2, 1, 1),
        ("C", 0, 1, 0, 1),
    ]
    write_file(tmp_path / "in" / "3.csv", "ORIGIN,YEAR,\nA,2024,\n")
    with pytest.raises(ValueError, match="3.csv"):
        routes.read_route_csv(shuffling_spark, f"{tmp_path}/in")


def test_routes_are_aggregated_into_weighted_pairs(spark, tmp_path):
    write_file(tmp_path / "in" / "1.csv", "ORIGIN,DEST,\nA,B,\nA,B,\n,,\na, B ,\n")
    write_file(
        tmp_path / "in" / "2.csv",
        'ORIGIN,DEST,\r\nA,B,\r\n"",B,\r\nORIGIN,DEST,\r\n,,\r\n',
    )
    pairs_df = routes.load_route_pairs(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(pairs_df) == [
        ("A", "B", 3),
        ("ORIGIN", "DEST", 1),
        ("a", " B ", 1),
    ]
    assert collect_sorted_rows(set_aside(spark, tmp_path / "out")) == [
        (None, "B", 1),
        (None, None, 2),
    ]


def test_hidden_book_paths_are_reported_as_skipped(spark, tmp_path):
    hidden_paths = ["_drafts", "_preface.txt", "deep/er/.notes.txt"]
    for name in ("a.txt", "_drafts/b.txt", *hidden_paths[1:]):
        write_file(tmp_path / "in" / name, "text")
    write_file(tmp_path / "in" / "_SUCCESS", "")
    with pytest.warns(UserWarning, match="3 paths"):
        assert books.load_books(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 1
    skipped_paths = read_report_lines(tmp_path / "out" / "_set_aside")
    assert sorted(path.partition("/in/")[2] for path in skipped_paths) == hidden_paths
