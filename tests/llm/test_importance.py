import hashlib
import math
import random
import re
import zlib

from larder.llm.importance import resample

SCHEMA = "doc_id long, text string, score string, rank string, n long"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def brute_force(rows, target, percent=25, min_words=20):
    own, wanted = [0] * 10_000, [0] * 10_000
    for texts, counts in (([t for _, t in rows], own), (target, wanted)):
        for text in texts:
            for f in features(text)[1]:
                counts[f] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(own) + 10_000) / ((s + 1) * (sum(wanted) + 10_000)))) for s, t in zip(own, wanted)]
    out = []
    for doc, text in rows:
        words, found = features(text)
        weight = sum(gains[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= min_words])
    ranked = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(ranked[:percent * len(ranked) // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in out)


def test_draw_equals_brute_force(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("Ab", "cd9", "é", "日本", "x") for b in ("", "q", "RS", "7")]
    line = lambda: rng.choice(["-", " ", ", "]).join(rng.choices(words, k=rng.randrange(9)))
    common = [line() for _ in range(6)] + ["", " . "]
    rows = [(k, "\n".join(rng.choice(common) if rng.random() < 0.6 else line() for _ in range(rng.randrange(1, 12)))) for k in range(300)]
    rows += [(1_000, None), (1_001, ""), (1_002, "\n\n"), (1_003, "x " * 100_000), (1_004, "one\r\ntwo\x00three\nfour")]
    target = ["Ab cd9 Abq\ncd9q AbRS", None, "", "日本 é x7\n\nx"]
    docs = spark.createDataFrame([(i, t, "s", "r", 1) for i, t in rows], SCHEMA).repartition(5)
    found = resample(docs, spark.createDataFrame([(t, 1) for t in target], "text string, n long"))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, target)


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a " * 30, "", "", 1)] * 4 + [(None, "b " * 30, "", "", 1)] * 4, SCHEMA)
    target = spark.createDataFrame([("a b",)], "text string")
    found = resample(docs, target).collect()
    assert len(found) == 8 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert resample(docs.limit(0), target).collect() == []
    assert resample(docs, target.limit(0)).count() == 8
