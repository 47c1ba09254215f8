"""Serialized parcels give the same intersection sizes as Python sets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from metricloom.llm.parcels import Parcel, drop_singleton_shingles
from tests.support import make_df


def packed(shingle_sets):
    shingles = pa.array(
        [sorted(shingle_set) for shingle_set in shingle_sets], pa.list_(pa.int64())
    )
    columns = {
        "component": np.arange(len(shingle_sets)),
        "size": list(map(len, shingle_sets)),
        "shingles": shingles,
    }
    return Parcel.of(pa.table(columns)).pack()


@pytest.mark.parametrize("counts", [(1, 1), (3, 90), (150, 170)])
def test_pack_round_trip_preserves_overlaps(counts):
    rng = random.Random(sum(counts))

    def make_shingle_set():
        common = rng.sample(range(-30, 0), rng.randrange(30))
        rare = rng.sample(range(3000), 40)
        return {*common, *rare} if rng.random() < 0.9 else set()

    left, right = ([make_shingle_set() for _ in range(count)] for count in counts)
    actual = Parcel.unpack(packed(left)).overlaps(Parcel.unpack(packed(right)))
    assert actual.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


def test_common_shingles_pack_to_about_one_bit_per_text():
    rng = random.Random(0)
    shingle_sets = [set(rng.sample(range(200), 175)) for _ in range(1000)]
    assert packed(shingle_sets).nbytes < 1000 * (200 / 8 + 20)


def test_drop_singleton_shingles_keeps_only_shared_shingles(spark):
    rows = [(1, [1, 2, 3]), (2, [2, 3]), (3, [4]), (4, [])]
    result_df = drop_singleton_shingles(
        make_df(spark, "id long, shingles array<long>", rows)
    )
    assert dict(result_df.collect()) == {1: [2, 3], 2: [2, 3], 3: [], 4: []}
