"""The bitmap of keys that may be in a set."""

from __future__ import annotations

import numpy as np
import pytest

from eventloom.llm import filters


@pytest.mark.parametrize("bits", [20, 25])
def test_bitmap_holds_its_keys_and_few_others(spark, bits):
    rng = np.random.default_rng(bits)
    keys, others = rng.integers(0, 2**64, (2, 5000), dtype=np.uint64)
    keys[:2] = 0, 2**64 - 1
    stored = spark.createDataFrame([(k,) for k in keys.view(np.int64).tolist()], "k long")
    bitmap = filters.key_bitmap(stored, "k", bits)
    assert len(bitmap) == 2**bits // 8
    assert filters.may_hold(bitmap, keys).all() and filters.may_hold(bitmap, others).mean() < 0.02
    assert not filters.may_hold(filters.key_bitmap(stored.where("false"), "k", bits), keys).any()


def test_places_follow_the_text():
    assert [filters.place_bits(n) for n in (0, 500_000_000, 10**15)] == [20, 25, 30]
