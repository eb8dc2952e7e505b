"""Small made-up tables with nulls, empty and very long texts, repeated rows and clashing column names."""

import math
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from larder.llm import leaks, main_text, mixing, personal_data, quality, token_files
from larder.llm.page_blocks import page_blocks
from larder.llm.page_layouts import made_up_page
from larder.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from larder.llm.token_counts import SPACE, count_tokens, read_vocabulary

SCHEMA = "doc_id long, text string, source string, score string, copy string, row string, n long, kind string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "s", "c", "r", 1, "k") for i, t, s in rows], SCHEMA)


ODD = [(1, None, None), (2, "", "a"), (3, " \n\t", "a"), (None, "no id here", "b"), (4, "same row", "b"), (4, "same row", "b"), (5, "long " * 40_000, "c"),
       (6, "日本語 🙂 café", None)]


@pytest.fixture(scope="module")
def definition():
    from larder.llm.queries import tokenizer_definition
    return tokenizer_definition()


def test_quality_tells_unseen_texts_apart(spark):
    rng = random.Random(1)
    words = [[f"{a}{b}" for a in "tra bel mon".split() for b in "den lor vis".split()], [f"{a}{b}$$" for a in "TRA BEL".split() for b in "XX ZZ".split()]]
    rows = [(k, " ".join(rng.choices(words[k % 5 == 0], k=30)), "a") for k in range(400)]
    docs = documents(spark, rows + [(None, None, None), (1000, "", None)])
    labels = spark.createDataFrame([(k, int(k % 5 > 0), 0) for k in range(200)] + [(3, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(scored) == 402 and all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] > 0.5) == (r["doc_id"] % 5 > 0) for r in scored if r["doc_id"] is not None and 200 <= r["doc_id"] < 400)
    one_class = quality.score_quality(docs, quality.fit_quality(docs, labels.where("quality = 1"))).select("score").distinct().count()
    assert one_class == 1 and quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).count() == 0


def edit_distance(a, b):
    """Fewest edits between ``a`` and any run of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_dynamic_programming():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randint(1, 12)) for _ in range(2))
        errors, begin, end = leaks.best_span(a, b)
        assert errors == edit_distance(a, b)
        assert 0 <= begin <= end <= len(b)


def test_leaks_within_the_budget_are_found_and_others_not(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(30)] for _ in range(6)]
    rows = []
    for k in range(40):
        item = list(items[k % 6])
        for place in rng.sample(range(30), k % 10):
            item[place] = word()
        text = [word() for _ in range(50)] + item + [word() for _ in range(20)]
        rows.append((k, " ".join(text).upper() + "!", "a"))
    benchmark = spark.createDataFrame([(k, " ".join(i) + ".") for k, i in enumerate(items)] + [(90, None), (91, ""), (92, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in leaks.find_leaks(documents(spark, rows + ODD), benchmark).collect()}
    want = {(k, j): edit_distance(i, leaks.words(t)) for k, t, _ in rows for j, i in enumerate(items)}
    assert {k: r["errors"] for k, r in found.items()} == {k: e for k, e in want.items() if e <= 6}
    exact = found[0, 0]
    assert rows[0][1][exact["start"]:exact["end"]] == " ".join(items[0]).upper()
    assert leaks.find_leaks(documents(spark, ODD), benchmark.limit(0)).count() == 0


def test_mixture_has_poisson_counts_and_target_shares(spark):
    rows = [(k, f"text number {k:05d}", "big" if k % 10 else "small") for k in range(6000)]
    docs = documents(spark, rows)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1})
    assert mixed.columns == ["doc_id", "text", "source", "score", "row", "n", "kind", "copy"]
    got = mixed.toPandas()
    share = got.groupby("source").size() / len(got)
    assert abs(share["small"] - 0.5) < 0.03 and len(got) == mixed.count()
    times = got[got.source == "small"].groupby("doc_id").size()
    assert abs((600 - len(times)) / 600 - math.exp(-5)) < 0.02 and abs(times.sum() / 600 - 5) < 0.4
    assert (got.groupby("doc_id")["copy"].max() == got.groupby("doc_id").size()).all()
    assert abs(np.corrcoef(np.arange(len(got)), got["doc_id"])[0, 1]) < 0.05
    assert mixing.mix_sources(documents(spark, ODD), {"a": 1}).where("source = 'b'").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert np.allclose(np.diff(mixing.poisson_table(3.0))[:5], [math.exp(-3) * 3**k / math.factorial(k) for k in range(1, 6)])


def test_token_counts_equal_the_unigram_tokenizer(spark):
    import os

    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    low = min(s for _, s in vocabulary)
    library = Tokenizer(models.Unigram([("<unk>", low)] + [(f"<0x{b:02X}>", low) for b in range(256)] + vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement=SPACE, prepend_scheme="always", split=True)
    rows = ODD + [(10, "  two  spaces ", ""), (11, "aaaaaaaaaa\nbbbb unbelievably", "")]
    got = sorted(tuple(r) for r in count_tokens(documents(spark, rows), vocabulary).collect() if r["doc_id"])
    assert got == sorted((i, len(library.encode(t or "").ids)) for i, t, _ in rows if i)


def test_short_items_and_items_without_blanks(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "床前明月光疑是地上霜举头望明月低头思故乡静夜思李白唐代诗人"), (3, "Yes, it is"), (4, "")], "item_id long, text string")
    rows = [(1, "Quiz: what IS the capital of France", "a"), (2, "What is the old capital of France?", "a"), (3, "诗:床前明月光,疑是地上霜。举头望明月,低头思故里。静夜思,李白,唐代诗人", "a"), (4, "yes it is 床前", "a")]
    found = leaks.find_leaks(documents(spark, rows), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["errors"]) for r in found) == [(1, 1, 0), (3, 2, 1)]


def test_personal_data_positions_and_contexts(spark):
    # Invented people and numbers.
    seeds = [(100 + k, f"Please call me on +1 (555) 010-{k:04d} today", "a") for k in range(12)]
    rows = seeds + ODD + [(7, "🙂 mail a.b@c.example.org_d@e.fr or 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112", "a"),
                          (8, "Now CALL me on 555 010 7788 please; order 555 010 7788 0", "a"), (9, "1 " * 30_000, "a")]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, rows), min_confidence=0.8).collect()}
    spans = lambda r, kind: [(s["start"], s["end"]) for s in r[kind]]
    text = rows[-3][1]
    assert [text[a:b] for a, b in spans(found[7], "email")] == ["a.b@c.example.org", "_d@e.fr"]
    assert [text[a:b] for a, b in spans(found[7], "ip")] == ["10.0.0.255"]
    assert spans(found[7], "card") == [] and spans(found[9], "card") == []
    assert [(m["kind"], rows[-2][1][m["start"]:m["end"]]) for m in found[8]["more"]] == [("phone", "555 010 7788")]
    assert all(len(spans(found[100 + k], "phone")) == 1 for k in range(12))
    assert len(found) == len({i for i, _, _ in rows})


def test_personal_data_equals_brute_force(spark):
    rng = random.Random(12)
    parts = ["a@b.c", "x.y+z@q-r.st.uv", "@", ".", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-456", "+1", "7", " ", "é🙂", "word"]
    rows = [(k, "".join(rng.choices(parts, k=rng.randrange(30))), "a") for k in range(400)]
    shapes = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
              "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, value):
        number = re.sub("[^0-9]", "", value)
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
                "card": 16 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, "phone": 8 <= len(number) <= 15}[kind]

    for r in personal_data.find_personal_data(documents(spark, rows)).collect():
        for kind, shape in shapes.items():
            want = [m.span() for m in re.finditer(shape, rows[r["doc_id"]][1]) if good(kind, m[0])]
            assert [(s["start"], s["end"]) for s in r[kind]] == want, (kind, rows[r["doc_id"]])


def test_personal_data_in_very_long_texts_and_empty_tables(spark):
    many = "10.0.0.1 ,, " * 100_000
    rows = [(1, many, "a"), (2, "7" * 1_000_000, "a"), (3, "w" * 1_000_000 + " a@b.cd", "a")]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert [(s["start"], s["end"]) for s in found[1]["ip"]] == [(12 * k, 12 * k + 8) for k in range(100_000)]
    assert not found[2]["ip"] and len(found[3]["email"]) == 1
    assert personal_data.find_personal_data(documents(spark, [])).collect() == []


def test_contact_blocks_teach_and_reveal(spark):
    # Invented people and numbers.
    rows = [(k, f"Mail: p{k}@example.org Tel: +49 30 12345{k:03d}", "a") for k in range(20)] + [(50, "Mail: q@example.org Tel: 030 1234567", "a")]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert [(m["kind"], rows[-1][1][m["start"]:m["end"]]) for m in found[50]["more"]] == [("phone", "030 1234567")]


@pytest.mark.parametrize("size", [0, 1, 7, BLOCK_IDS, 2 * BLOCK_IDS + 5])
def test_coded_blocks_round_trip(size):
    rng = np.random.default_rng(size)
    for ids in (rng.integers(0, 1 << 18, size), np.zeros(size, int), np.arange(size) % 50, rng.zipf(1.2, size) % 50_000):
        blocks = encode_blocks(ids.astype(np.int32))
        assert (decode_blocks(blocks) == ids).all()
    if size:
        blocks[0]["code"] = bytes([blocks[0]["code"][0] ^ 255]) + blocks[0]["code"][1:]
        with pytest.raises(ValueError):
            decode_blocks(blocks)


def test_coding_a_full_run_takes_bounded_memory():
    ids = np.random.default_rng(2).integers(0, 50_000, token_files.RUN_TOKENS).astype("<u4")
    tracemalloc.start()
    try:
        assert sum(block["n"] for block in encode_blocks(ids)) == len(ids)
        assert tracemalloc.get_traced_memory()[1] < 100e6  # one task of several on a machine
    finally:
        tracemalloc.stop()


def test_token_files_round_trip(spark, tmp_path, definition, monkeypatch):
    from tokenizers import Tokenizer
    rows = ODD + [(-3, "a  b\n\nc <|endoftext|> d ", ""), (12, "x\n y  z", ""), (11, "The end.\nNew line, it's 12345!", "")]
    token_files.write_token_files(documents(spark, rows).repartition(3), str(tmp_path / "files"), definition)
    got = token_files.read_token_files(spark, str(tmp_path / "files"), with_ids=True).orderBy("start").collect()
    library, at = Tokenizer.from_str(definition), 0
    want = {(i, tuple(library.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t, _ in rows}
    assert {(r["doc_id"], tuple(r["ids"])) for r in got} == want and len(got) == len(rows)
    assert [r["doc_id"] for r in got] == sorted((i for i, _, _ in rows), key=lambda i: (i is not None, i))
    for r in got:
        assert r["start"] == at and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        at += r["n_tokens"]


def test_blocks_of_broken_pages():
    html = '<p class="Lead x">a &lt;b&gt; &amp;<br>c<p>x <b>y</b>z<script>if(a<b){"</p>"}</script>!<!-- <p>q --><ul><li>1<li>2</ul> 3 < 4 <div title="a>b">end'
    assert [b.text for b in page_blocks(html)] == ["a <b> & c", "x yz!", "1", "2", "3 < 4", "end"]
    assert page_blocks(html)[0].path == ("<p>", "lead", "x") and page_blocks("") == []


def test_embedded_elements_hide_only_what_they_enclose():
    html = ('<nav><a href=1><svg class="i" d="a>b"/>Home</a></nav><p>one <iframe src="v" />two<p>three<video src=v>four'
            '<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding="t">x=2</annotation></math> holds<SVG><text>icon</text></SVG >!<p>five<script>six')
    assert [b.text for b in page_blocks(html)] == ["Home", "one two", "threefour", "so x=2 holds!", "five"]
    assert page_blocks(html)[1].path == ("<p>",)


def test_labeller_finds_articles_in_unseen_layouts(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("la mer est belle the sea is wide and calm".split(), k=rng.randint(3, 60))) for _ in range(200)]
    model = main_text.train_labeller(texts, pages=1_200)
    pages = [made_up_page(random.Random(k), texts) for k in range(200)]
    labels = model.label([main_text.block_features(blocks) for blocks, _ in pages])
    assert np.mean([a == b for found, (_, truth) in zip(labels, pages) for a, b in zip(found, truth)]) > 0.97
    html = f"<nav><ul><li><a href=1>Home</a></ul></nav><article><h1>{texts[0]}</h1><p>{texts[1]}<p>{texts[2]}</article><footer>Imprint</footer>"
    df = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(df, model).collect()}
    assert got == {1: "\n\n".join(texts[:3]), 2: "", 3: ""}
