import random

import numpy as np
import pyarrow as pa

from larder.llm.minhash import BINS, band_keys, near_duplicates, signatures
from larder.llm.similarity import shingle_sets
from tests.llm.test_similarity import SCHEMA, brute_force, near_copies


def groups(spark, rows, **options):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(5)
    return sorted(tuple(r) for r in near_duplicates(df, **options).collect())


def test_groups_equal_brute_force(spark):
    odd = [(900_001, None), (900_002, ""), (900_003, " \n"), (900_004, "one two"), (900_005, "ONE  two"), (900_006, "two one"), (900_007, "long " * 50_000)]
    rows = near_copies(11, 60, 7) + odd
    want = [(doc, n, root, doc == root) for doc, n, root in brute_force(rows, width=3, percent=85)]
    assert groups(spark, rows, width=3, percent=85) == want


def test_links_between_members_far_from_the_centre_are_found(spark):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(100)]
    rows = []
    for k in range(150):  # pairs that differ from all others about as much as the threshold allows
        own = list(base)
        for place in rng.sample(range(100), 4):
            own[place] = f"x{rng.randrange(10**6)}"
        rows += [(2 * k, " ".join(own)), (2 * k + 1, " ".join(own[:-1] + ["end"]))]
    assert [r[:3] for r in groups(spark, rows, width=3, percent=85)] == brute_force(rows, width=3, percent=85)


def test_a_link_that_no_bucket_shows_is_found(spark):
    own = [f"w14197x{k}" for k in range(20)]  # 17 of 20 words are shared, and yet no band agrees
    texts = [" ".join(own[:18]), " ".join(own[:17] + own[18:])]
    one, other = band_keys(signatures(list(shingle_sets(pa.array(texts), 1))))
    assert not (one == other).any()
    assert groups(spark, list(enumerate(texts)), width=1, percent=85) == [(0, 18, 0, True), (1, 19, 0, False)]


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    assert groups(spark, []) == []
    df = spark.createDataFrame([(None, "a b c d e", 1, ""), (7, "a b c d e", 1, ""), (7, "a b c d e", 1, ""), (None, "q", 1, "")], SCHEMA)
    found = sorted((tuple(r) for r in near_duplicates(df, width=3).collect()), key=str)
    assert found == [(7, 3, 7, True), (7, 3, 7, True), (None, 1, None, False), (None, 3, 7, False)]


def test_bins_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    for size in (7, 60, 2_000):  # fewer elements than bins, and more
        shares = []
        for _ in range(40):
            x = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64) << np.uint64(1)
            a, b = signatures([np.unique(x[:size + size // 2]), np.unique(x[size // 2:])])  # half of all elements are shared
            shares.append((a == b).mean())
        assert len(a) == BINS and abs(np.mean(shares) - 0.5) < 0.05 + 1 / size
