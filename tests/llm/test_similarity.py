import random
import re

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.components import component_roots
from larder.llm.similarity import PLACES, add_packed, element_counts, later_candidates, packed, shingle_sets, signatures, similarity_groups, sketch

SCHEMA = "doc_id long, text string, set long, bucket string"


def brute_force(rows, width=4, percent=85):
    sets, parent = [], {}
    for doc, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc, {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()))
        parent[doc] = doc

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((doc, len(s), root(doc)) for doc, s in sets)


def near_copies(seed, groups, copies):
    """Random texts of many lengths with copies that differ in a few words, around and below the threshold."""
    rng, rows = random.Random(seed), []
    for _ in range(groups):
        words = [f"W{rng.randrange(3000)}" for _ in range(int(3 * 1.25 ** rng.randrange(24)))]
        for _ in range(rng.randrange(1, copies)):
            own = list(words)
            for _ in range(rng.randrange(1 + max(1, len(own) // 25))):
                own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows) * 3 % 100_003, rng.choice([" ", "\n\t"]).join(own).swapcase() if rng.random() < 0.2 else " ".join(own)))
    return rows


def groups(spark, rows, **options):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(6)
    return sorted(tuple(r) for r in similarity_groups(df, **options).collect())


@pytest.mark.parametrize("percent", [85, 70])
def test_groups_equal_brute_force(spark, percent):
    rows = near_copies(percent, 60, 7) + [(900_001, None), (900_002, ""), (900_003, " \n"), (900_004, "one two"), (900_005, "ONE  two"), (900_006, "two one")]
    assert groups(spark, rows, percent=percent) == brute_force(rows, percent=percent)


def test_one_large_group_with_members_around_the_threshold(spark):
    rng = random.Random(4)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for k in range(160):
        own = list(base)
        for _ in range(rng.randrange(1, 5)):
            own[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        rows.append((k, " ".join(own)))
    assert groups(spark, rows) == brute_force(rows)


def test_few_signatures_and_similar_sets_share_one():
    rng, counts = np.random.default_rng(3), np.random.default_rng(4).integers(0, 50, PLACES).astype(np.uint32)
    for size in (1, 2, 5, 6, 50, 333):
        whole = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        one, other = (np.unique(np.delete(whole, slice(k, k + size // 10))) for k in (0, size // 2))
        names = [signatures(x, 80, counts) for x in (one, other)]
        assert np.intersect1d(*names).size and max(map(len, names)) <= size // 5 + 1


def test_every_text_is_counted(spark):
    texts = spark.range(9_000).selectExpr("id as doc_id", "concat('often w', id) as text")
    counts = element_counts(texts, 1)
    often = next(shingle_sets(pa.array(["often"]), 1))
    assert counts.sum() == 18_000 and counts[int(often[0]) % PLACES] >= 9_000


def test_members_of_a_crowded_bucket_first_meet_one_other_each():
    rng, base = np.random.default_rng(5), np.arange(1_000, dtype=np.uint64) << np.uint64(40)
    sketches = [sketch(np.delete(base, rng.integers(0, 1_000, 20))).tobytes() for _ in range(300)]
    rows = pa.RecordBatch.from_pydict({"bucket": [1] * 300, "member": list(range(300)), "group": list(range(300)), "n": [980] * 300, "sketch": sketches})
    first, rest = (sum(b.num_rows for b in later_candidates(0, 1_024, 85, nearest)(iter([rows]))) for nearest in (True, False))
    assert (first, rest) == (299, 300 * 299 // 2)


def test_rows_without_id_and_empty_table(spark):
    assert groups(spark, []) == []
    df = spark.createDataFrame([(None, "a b c d e", 1, ""), (7, "a b c d e", 1, ""), (None, "q", 1, "")], SCHEMA)
    assert sorted((tuple(r) for r in similarity_groups(df).collect()), key=str) == [(7, 2, 7), (None, 1, None), (None, 2, 7)]


def test_components_of_long_paths_and_stars(spark):
    path = [(k, k + 1) for k in range(100, 160)]
    star = [(5, k) for k in range(300, 400)]
    roots = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(path + star + [(9, 9)], "a long, b long")).collect()}
    assert roots == {k: 100 for k in range(101, 161)} | {k: 5 for k in range(300, 400)}


def test_counts_of_few_texts_take_little_room():
    rng = np.random.default_rng(6)
    counts, total = np.zeros(PLACES, np.uint32), np.ones(PLACES, np.uint32)
    counts[rng.integers(0, PLACES, 500)] = rng.integers(1, 1 << 32, 500)
    rows = packed(counts)
    assert sum(len(x.as_py()) for k in (1, 2) for x in rows.column(k)) < PLACES // 4
    for row in zip(*(c.to_pylist() for c in rows.columns)):
        add_packed(total, *row)
    assert (total == counts + np.uint32(1)).all() and packed(counts * 0).num_rows == 0
