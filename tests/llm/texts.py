"""Synthetic text generators and row comparison helpers for tests."""

import random
from collections import Counter

_SYLLABLES = "an be ció del er fü go ha in jo ku la mé no or pe qua ri so tu".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))
