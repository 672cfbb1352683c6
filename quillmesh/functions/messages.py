"""The sentiment scale and its wire format, a 4-byte big-endian integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for sentiment scores 0 to 4.
SENTIMENT_NAMES = ("very negative", "negative", "neutral", "positive", "very positive")
VERY_NEGATIVE, NEUTRAL, VERY_POSITIVE = 0, 2, 4


def encode_sentiment(sentiment: Column | str) -> Column:
    """Encode a sentiment score as a 4-byte message value."""
    return F.unhex(F.lpad(F.hex(sentiment), 8, "0"))


def decode_sentiment(value: Column | str) -> Column:
    """Decode a sentiment score, returning null if the value is not 4 bytes or is out of range."""
    score = F.when(
        F.octet_length(value) == 4, F.conv(F.hex(value), 16, 10).cast("bigint")
    )
    return F.when(score.between(VERY_NEGATIVE, VERY_POSITIVE), score).cast("int")


def sentiment_name(sentiment: Column | str) -> Column:
    """Return the label for a sentiment score, or null if it is out of range."""
    return F.get(F.lit(list(SENTIMENT_NAMES)), sentiment)
