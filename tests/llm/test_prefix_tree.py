import hashlib
import random
import re

import pytest

from larder.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words string"


def brute_force(conversations):
    """All beginnings of (conv_id, turns), each worked out from its own members."""
    members = {}
    for conv, turns in conversations:
        for k in range(len(turns) + 1):
            members.setdefault(tuple(turns[:k]), []).append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^ \t-\r]+", p[-1][1])) for p in below if p)
        ends = ",".join(map(str, sorted(c for c, turns in conversations if tuple(turns) == path)))
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, count):
    """Conversations of few different turns, so that many share their beginnings."""
    rng = random.Random(seed)
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "hi", "hi there", "a\tb  c", "日本 語")]
    return [(rng.randrange(-50, 50) * 1_000 + k, [turns[min(rng.randrange(10), rng.randrange(10))] for _ in range(rng.randrange(7))]) for k in range(count)]


def rows(conversations):
    return [(c, k - 1 if k else None, role, text, "d", "w") for c, turns in conversations for k, (role, text) in enumerate(turns)]


def found(spark, conversations, parts=4):
    df = spark.createDataFrame(rows(conversations), SCHEMA).repartition(parts)
    ids = spark.createDataFrame([(c,) for c, _ in conversations] + [(None,)], "conv_id long")
    return sorted((tuple(r) for r in tree.prefix_tree(df, ids).collect()), key=str)


def test_nodes_equal_brute_force(spark):
    conversations = made_up(1, 250)
    assert found(spark, conversations) == brute_force(conversations)


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_blocks_of_any_size_add_up(size):
    conversations = made_up(size, 120)
    keys = {}
    for conv, turns in conversations:
        path = b"".join(hashlib.md5(repr(t).encode()).digest() for t in turns)
        keys.setdefault(path, ([len(re.findall(r"[^ \t-\r]+", t[1])) for t in turns], []))[1].append(conv)
    items = [(path, words, len(convs), min(convs), hashlib.sha256(",".join(map(str, sorted(convs))).encode()).digest())
             for path, (words, convs) in sorted(keys.items())]
    blocks = [items[k:k + size] for k in range(0, len(items), size)]
    reach = [-1, *(tree.common_turns(a[-1][0], b[0][0]) for a, b in zip(blocks, blocks[1:])), -1]
    nodes = [n for k, b in enumerate(blocks) for n in tree.block_nodes(b, reach[k], reach[k + 1])]
    merged = {}
    for n in nodes:
        if n[8] is not None:
            m = merged.setdefault(n[8], [*n[:2], None, 0, 0, 0, 0, None, None, n[9]])
            m[0], m[7] = min(m[0], n[0]), m[7] or n[7]
            m[3:7] = [a + b for a, b in zip(m[3:7], n[3:7])]
    whole = [n for n in nodes if n[8] is None] + list(merged.values())
    nothing = hashlib.sha256(b"").digest()
    result = [(n[0], n[1], merged[n[9]][0] if n[9] else n[2], *n[3:7], (n[7] or nothing).hex()) for n in whole]
    assert sorted(result, key=str) == brute_force(conversations)


def test_odd_turns(spark):
    assert tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    df = spark.createDataFrame([(1, 1, "user", None, "", ""), (1, 1, "user", None, "", ""), (1, None, None, "x " * 50_000, "", ""), (None, 1, "user", "lost", "", "")], SCHEMA)
    nodes = sorted((r["depth"], r["n_convs"], r["n_leaves"], r["saved_tokens"]) for r in tree.prefix_tree(df).collect())
    assert nodes == [(0, 1, 1, 0), (1, 1, 1, 0), (2, 1, 1, 0), (3, 1, 1, 0)]


def test_long_lists_of_ids_are_hashed_whole(spark):
    conversations = [(k, [("user", "same")]) for k in range(9_000)]
    ends = hashlib.sha256(",".join(map(str, range(9_000))).encode()).hexdigest()
    assert [r[7] for r in found(spark, conversations) if r[1] == 1] == [ends]
