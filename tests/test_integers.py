"""Segmented prime sieve against trial division."""

from __future__ import annotations

import pytest

from fathom.operators import integers


def _is_prime(n):
    return n >= 2 and all(n % k for k in range(2, int(n**0.5) + 1))


@pytest.mark.parametrize("limit,want", [(0, 0), (1, 0), (2, 1), (3, 2), (25, 9), (100_000, 9592), (200_000, 17984)])
def test_counts(spark, limit, want):
    assert integers.count_primes(spark, limit, segment_size=4096).collect()[0]["n_primes"] == want


@pytest.mark.parametrize("segment_size", [7, 64, 1 << 20])
def test_primes_equal_trial_division(spark, segment_size):
    got = sorted(r["prime"] for r in integers.primes(spark, 3000, segment_size).collect())
    assert got == [n for n in range(3001) if _is_prime(n)]
