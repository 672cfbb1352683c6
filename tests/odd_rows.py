"""Edge-case rows for every table. All data, including posts and reviews, is synthetic."""

from datetime import datetime, timedelta, timezone
from string import ascii_lowercase


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 23:00 UTC on an arbitrary fixed date."""
    return datetime(2025, 3, 7, 23, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def encode_message_value(value: int) -> bytes:
    return value.to_bytes(4, "big", signed=True)


def make_tweet(
    tweet_id,
    text,
    crowd_label="negative",
    gold_label=None,
    confidence=1.0,
    airline="Blue Air",
):
    return (
        *(
            tweet_id,
            crowd_label,
            confidence,
            "",
            None,
            airline,
            gold_label,
            " someone ",
            None,
            0,
            text,
        ),
        *("[1.5, -2.5]", "2025-02-10 00:01:25 -0600", None, 'a "zone"\\'),
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "?!...",
    "the of a",
    "Été, it's a_b! Don't end.Next",
    "Best match. Trash pitch.",
    "best best best! not\u00a0good\u200b cafe\u0301 ½ 石 🙂",
    'Saw leaves, better "quickly\\ \x0bleaves\r\nsaw\rleaves\n',
    "ДОМ дом\fdoors door, stood open",
]

EDGE_CASE_ROWS = {
    "lexicon": [
        *(
            (term, True, None, None)
            for term in ("the", "of", "a", "don't", "it's", "about")
        ),
        ("not", True, None, -1),
        ("best", False, "JJS", 1),
        ("good", False, "JJ", 1),
        ("trash", False, "NN", -2),
        ("saw", False, "VBD", 0),
        ("leaves", False, None, None),
        ("better", False, "RBR", 2),
        ("quickly", False, "", None),
        ("stood", False, "UH", None),
    ],
    "lemma_forms": [
        ("saw", "verb", "see"),
        ("leaves", "noun", "leaf"),
        ("leaves", "verb", "leave"),
        ("better", "adjective", "good"),
        ("best", "adjective", "better"),
        ("doors", "noun", "the"),
        ("stood", "verb", "stand"),
    ],
    "flight_routes": [
        *[
            ("A", "B"),
            ("A", "B"),
            ("A", "C"),
            ("B", "A"),
            ("C", "A"),
            ("C", "D"),
            ("E", "A"),
        ],
        *[
            ("a", "A "),
            ("A", None),
            (None, "B"),
            ("", ""),
            (None, None),
            ("F", ""),
            ("C", "C"),
        ],
    ],
    "follow_edges": [
        *[
            ("1", "2"),
            ("2", "1"),
            ("2", "3"),
            ("3", "1"),
            ("3", "4"),
            ("3", "4"),
            ("7", "7"),
        ],
        *[("9", "10"), ("01", "9"), ("5", None), (None, "6"), ("", "1"), (None, None)],
    ],
    "review_meta": [
        *(
            (f"u{n}", "p", "4.0", "1" if n % 3 else "-1", "2020-01-01")
            for n in range(9)
        ),
        ("u6", "p", "5.0", "1", "2020-01-01"),
        ("u6", "p", "5.0", "1", "2020-01-01"),
        ("u7", "p", "n/a", "n/a", "2020-01-01"),
        ("lost", "q", None, "-1", "2020-01-01"),
        ("", "p", "1.0", "-1", "2020-01-01"),
        (None, "", "", None, None),
    ],
    "review_content": [
        *((f"u{n}", "p", "2020-01-01", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        ("u6", "p", "2020-01-01", EDGE_CASE_TEXTS[6]),
        ("", "p", "2020-01-01", "trash trash trash"),
        (None, None, None, "unseen words"),
    ],
    "airline_tweets": [
        *(make_tweet(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        make_tweet(20, "@blue good, THE, the don't", "positive", "positive", 0.75),
        make_tweet(20, "@blue good, THE, the don't", "positive", "positive", 0.75),
        make_tweet(20, '""', "Positive", "positive", 0.75),
        make_tweet(21, "#late", "neutral", "negative", -0.0, airline=None),
        make_tweet(22, "null", "negative", "negative", 0.0),
        make_tweet(23, '"', "negative", "unsure", float("nan")),
        make_tweet(24, "\\N", None, "neutral", None),
    ],
    "book_files": [
        *(
            (f"shelf {n % 2}/{n}.txt", text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
            if text is not None
        ),
        (
            "long.txt",
            "".join(f"word{c} " * (1 + n % 4) for n, c in enumerate(ascii_lowercase)),
        ),
        ("marked+1%.txt", "\ufeffwordz wordy ABOUT\r\n"),
        ("copy.txt", "\ufeffwordz wordy ABOUT\r\n"),
    ],
    "plot_summaries": [
        *((50 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *((n, "funny drama") for n in range(-2, 10)),
        (60, "funny action action"),
    ],
    "documents": list(
        enumerate(["rewh orre", "Rewh, orre!", None, "thatin rewh rewh x", "x"])
    ),
    "search_queries": list(
        enumerate(
            [
                None,
                "",
                "the of",
                "funny",
                "funny",
                " Funny ",
                "funny funny",
                "zzz",
                "zzz action",
            ]
            + ["the action", '"best" drama']
        )
    ),
    "live_posts": [
        *((n, at(n), at(n + 1), "en", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (20, at(0), at(1), "en", "#Cricket is best! #cricket #a_b#c"),
        (20, at(0), at(1), "en", "#Cricket is best! #cricket #a_b#c"),
        (20, at(0), at(300), "en", "#Cricket is best! #cricket #a_b#c"),
        (21, at(29.999), at(29), "en", "cricket's\ntrash"),
        (22, at(30), at(31), "en", "CRICKET! not good"),
        (23, at(95), at(96), "en", "better cricket, better"),
        (24, at(61), at(70), "en", "an edited post"),
        (24, at(59), at(62), "fr", "the original post"),
        (25, at(40), at(41), "en", "cricketer cricket_fan"),
        (26, at(40), at(41), "EN", "cricket"),
        (27, at(40), at(41), None, "cricket"),
    ],
    "sentiment_messages": [
        *(
            (n, 0, at(15 * n), f"text {n % 2}", encode_message_value(n))
            for n in range(-1, 6)
        ),
        (0, 0, at(0), "text 0", encode_message_value(0)),
        (0, 1, at(0), None, encode_message_value(0)),
        (1, 1, at(1), "", encode_message_value(4)),
        (2, 1, at(2), "missing", None),
        (3, 1, at(3), "short", b"\x00\x03"),
        (4, 1, at(4), "long", b"\x00" + encode_message_value(3)),
        (5, 1, at(5), "empty", b""),
    ],
    "rated_sentences": [
        *((n, text, n % 5) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            (100 + n, "Best. Match!", rating)
            for n, rating in enumerate([4, 3, None, -1, 5])
        ),
    ],
}
