"""Secret scanning tests, with a Python regex reference for spans. All credentials here are fake."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from quillmesh.llm.markov import train_randomness_model
from tests.support import table

HEX_SECRET = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
RULES = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_spans(text):
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(spans))


def test_markov_chains_learn_from_labelled_samples(spark):
    rows = [("abababab", True), ("aabbaabb", False)] * 50
    rows += [(None, True), ("é", False), ("a", None)]
    model = train_randomness_model(
        table(spark, rows, "token string, is_random boolean")
    )
    ratios = [
        model.log_likelihood_ratio(F.lit(token)) for token in ("ababab", "aaabbb")
    ]
    alternating_ratio, repeated_ratio = spark.range(1).select(*ratios).first()
    assert alternating_ratio > 0 > repeated_ratio
