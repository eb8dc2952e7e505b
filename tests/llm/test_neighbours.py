import numpy as np

from larder.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, queries, k):
    usable = {i: np.array(v, float) for i, v, _ in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    out = {}
    for q in queries:
        if q in usable:
            a = usable[q]
            scores = [(-(a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()), i) for i, b in usable.items() if i != q]
            out[q] = [i for _, i in sorted(scores)[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def made_up(n, size=8, seed=1):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.standard_normal(size).astype(np.float32).tolist(), 0) for i in range(n)]
    for i in range(0, n, 9):  # a common vector, so that ties decide
        rows[i] = (i, [1.0, 2.0] + [0.0] * (size - 2), 0)
    return rows


def test_many_shards_and_blocks_equal_brute_force(spark):
    rows = made_up(900) + [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [1.0] * 7 + [None], 0), (2003, [float("nan")] * 8, 0), (2004, [float("inf")] * 8, 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    queries = df.where("vec_id % 7 = 0")
    got = found(nearest(df, queries, k=5, shard_rows=100, block_queries=20))
    assert got == brute_force(rows, [r[0] for r in rows if r[0] % 7 == 0], 5)


def test_factor_below_one_keeps_most_neighbours(spark):
    rows = made_up(3000, size=6)
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_force(rows, range(0, 3000, 50), 5)
    got = found(nearest(df, df.where("vec_id % 50 = 0"), k=5, factor=0.7))
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= 0.9


def test_few_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (None, [1.0, 1.0], 1)], SCHEMA)
    assert found(nearest(df, df)) == {0: [1], 1: [0]}
    assert nearest(df.limit(0), df).count() == 0 == nearest(df, df.limit(0)).count()


def test_ties_of_any_number_go_to_the_smaller_id(spark):
    rng = np.random.default_rng(7)
    rows = [(0, [3.0, 1.0, 2.0], 0)] + [(k, [3.0 * f, f, 2.0 * f], 0) for k, f in ((k, float(rng.uniform(0.1, 9))) for k in range(1, 31))]  # one direction
    rows += [(100, [0.0, 0.0, 1.0], 0)] + [(200 + k, [float(np.cos(k)), float(np.sin(k)), -9.0], 0) for k in range(40)]  # a circle around the axis
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(7)
    got = found(nearest(df, df.where("vec_id in (0, 100)"), shard_rows=20))
    assert got == {0: [1, 2, 3, 4, 5], 100: [0, 1, 2, 3, 4]}
    circle = df.where("vec_id >= 100")
    assert found(nearest(circle, circle.where("vec_id = 100"), shard_rows=15)) == {100: [200, 201, 202, 203, 204]}


def test_rows_that_repeat_an_id_are_chosen_by_value(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (1, [5.0, 0.0], 1), (2, [1.0, 1.0], 1)], SCHEMA)
    for parts in (1, 4):
        assert found(nearest(df.repartition(parts), df.where("vec_id = 0"))) == {0: [2, 1]}
