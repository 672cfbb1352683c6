"""Character-level Markov chains that distinguish random strings from ordinary identifiers.

Training and scoring use DataFrame functions only. The model is a fixed 68 by 68 table.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmesh.functions.text import let

_START_STATE = "^"
_CHAR_CLASSES = (
    _START_STATE,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/=",
    "_-",
)
_STATES = "".join(_CHAR_CLASSES)
_STATE_NUMBERS = "".join(chr(1 + i) for i in range(len(_STATES)))
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
TOKEN_CHARACTER = "[A-Za-z0-9+/=_-]"

# Interpolation weight of the character-class chain, which covers transitions unseen in training.
_CLASS_WEIGHT = 0.3


def _transition_indices(token: Column) -> Column:
    """Return each character's index in the flattened (previous, next) state transition matrix."""
    encoded = F.translate(F.concat(F.lit(_START_STATE), token), _STATES, _STATE_NUMBERS)

    def to_indices(states: Column) -> Column:
        indices = F.transform(
            states, lambda state, i: state * len(_STATES) + F.get(states, i + 1)
        )
        return F.array_compact(indices)

    return let(
        F.transform(F.split(encoded, ""), lambda state: F.ascii(state) - 1), to_indices
    )


def _log_probabilities(counts: Counter[str]) -> list[float]:
    """Return smoothed transition log-probabilities from bigram counts, in row-major order."""
    state_totals = Counter()
    class_transitions = Counter()
    class_totals = Counter()
    for (prev_char, next_char), count in counts.items():
        state_totals[prev_char] += count
        class_totals[_CHAR_TO_CLASS[prev_char]] += count
        class_transitions[_CHAR_TO_CLASS[prev_char], _CHAR_TO_CLASS[next_char]] += count

    def probability(prev_char: str, next_char: str) -> float:
        source = _CHAR_TO_CLASS[prev_char]
        target = _CHAR_TO_CLASS[next_char]
        class_prob = (class_transitions[source, target] + 1) / (
            class_totals[source] + len(_CHAR_CLASSES)
        )
        backoff_prob = class_prob / len(target)
        bigram_count = counts[prev_char + next_char]
        char_prob = (bigram_count + backoff_prob * len(_STATES)) / (
            state_totals[prev_char] + len(_STATES)
        )
        return _CLASS_WEIGHT * backoff_prob + (1 - _CLASS_WEIGHT) * char_prob

    return [math.log(probability(*pair)) for pair in product(_STATES, repeat=2)]


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of the random chain to the identifier chain, in nats."""

    log_ratios: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a string of token characters: positive if random-looking, negative if name-like."""
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transition_indices(token), F.lit(0.0), lambda acc, i: acc + F.get(table, i)
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a chain to the ``token`` values of each ``is_random`` class and compute their log ratios.

    Rows with a null, or with characters outside ``TOKEN_CHARACTER``, are ignored.
    """
    valid_samples = samples.filter(F.col("token").rlike(rf"\A{TOKEN_CHARACTER}+\z"))
    positions = valid_samples.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("token")))
    )
    pair = F.substring(F.concat(F.lit(_START_STATE), "token"), F.col("place"), 2)
    transitions = positions.select("is_random", pair.alias("pair"))
    counts = {True: Counter(), False: Counter()}
    for is_random, pair, count in (
        transitions.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][pair] = count
    log_probs = zip(_log_probabilities(counts[True]), _log_probabilities(counts[False]))
    return RandomnessModel(
        [round(random - ordinary, 3) for random, ordinary in log_probs]
    )
