"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import base64
import collections
import itertools
import math
import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickpulse.llm import decontamination, language, main_text, neighbours, packing, quality, shards, simhash, token_files, toxicity, words
from pickpulse.llm.tokens import Encoder

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
DOCS = "doc_id long, text string, score string, bucket string"
ODD = [None, "", " ", "\n\n", "!?", "word", "a  b   c \n d", "漢字 🙂 <|endoftext|>", "x" * 5000, "the end. " * 3000]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows, a null key, and columns named like those the operators use."""
    rows = [(i, t, "kept", "kept") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5], (None, "word", "kept", "kept")], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_slices_release_memory_after_the_last_one(monkeypatch):
    released = []
    monkeypatch.setattr(words, "release_memory", lambda: released.append(True))
    slices = words.in_slices(pa.array(["one", None, "three"]), 4)
    texts = []
    for part in slices:
        assert not released
        texts += part.to_pylist()
    assert texts == ["one", None, "three"] and released == [True]


def test_encoder_equals_the_library():
    texts = [t or "" for t in ODD] + ["a. b., c!?", "it's  'll", " \n a", "a \n b\x85 c  d", "é, 1. ².", "end ", "\t\tx"]
    texts += ["a <|endoftext|> b", "a<|endoftext|>, b <|endoftext|>", "<|endoftext|>", "<|endoftext |>"]
    found = Encoder(BPE, remembered=3).encode(pa.array(texts))
    plain = Tokenizer.from_file(BPE)
    for i, text in enumerate(texts):
        assert found.ids[found.bounds[i] : found.bounds[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert 50256 in found.ids


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_blocks_round_trip(bits):
    ids = np.random.default_rng(0).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    block = token_files.read_block(token_files.write_block(ids, np.array([0, 1000, 1001]), np.array([5, 6]), bits))
    assert block.keys.tolist() == [5, 6] and block.ids(0, 1001).tolist() == ids.tolist()
    assert block.ids(333, 777).tolist() == ids[333:777].tolist()


def test_token_files_list_all_documents(spark, odd, empty, tmp_path):
    token_files.write_tokens(odd, str(tmp_path / "t"), BPE, 2, block_ids=50)
    rows = sorted(map(tuple, token_files.read_documents(spark, str(tmp_path / "t")).collect()), key=lambda r: r[1])
    assert [r[0] for r in rows] == [None, 0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9]
    assert [r[1] for r in rows] == [0, *itertools.accumulate(r[2] for r in rows)][:-1]
    assert rows[1][2:] == (1, zlib.crc32(np.array([2], "<u4")))
    token_files.write_tokens(empty, str(tmp_path / "e"), BPE, 2)
    assert token_files.read_documents(spark, str(tmp_path / "e")).count() == 0


def test_packing_fills_sequences(odd, empty):
    rows = packing.pack(odd, BPE, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= 64
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) + 1
    assert (rows[rows.piece > 0].length == 64).all() and len(rows[rows.key == 5]) == 2
    assert packing.pack(empty, BPE).count() == 0


def test_plan_uses_exact_complements():
    plan = packing.plan({5: 2, 3: 2, 2: 3, 1: 4}, 10)  # 26 in all
    assert plan.sequence.max() + 1 <= 3


def test_index_of_sums_equals_enumeration():
    random = np.random.default_rng(5)
    for _ in range(20):
        sums = packing.Sums({int(n): int(random.integers(1, 4)) for n in random.integers(1, 40, 12)}, 60)
        while any(sums.left):
            pieces = sorted((n for n, count in enumerate(sums.left) for _ in range(count)), reverse=True)
            for gap in range(1, 61):
                fitting = [c for size in (1, 2, 3) for c in itertools.combinations(pieces, size) if sum(c) == gap]
                best = min(fitting, key=lambda c: (len(c), -c[0]), default=())
                found = sums.filling(gap)
                assert sum(found) == sum(best) and (len(found), found[:1]) == (len(best), list(best[:1]))
                assert all(found.count(n) <= sums.left[n] for n in found)
            for n in random.choice(pieces, min(4, len(pieces)), replace=False).tolist():
                sums.left[n] -= 1


def test_plan_places_every_piece_once():
    counts = {700: 5, 648: 9, 500: 3, 100: 40, 1: 7, 2048: 2}
    plan, filled = packing.plan(counts, 2048), {}
    for length, count in counts.items():
        for rank in range(count):
            slot = np.searchsorted(plan.code, (length << 44) + rank, side="right") - 1
            filled.setdefault(int(plan.sequence[slot] + rank - plan.rank[slot]), []).append((int(plan.offset[slot]), length))
    for pieces in filled.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) <= 2048
    assert len(filled) == -(-sum(n * count for n, count in counts.items()) // 2048)


def test_groups_equal_brute_force(spark, odd, empty):
    random = np.random.default_rng(3)
    base = [int(x) for x in random.integers(0, 1 << 62, 20)]
    prints = base + [b ^ (1 << int(random.integers(62))) ^ (1 << int(random.integers(62))) for b in base for _ in range(8)]
    rows = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    root = list(range(len(prints)))
    for _ in prints:
        for i, j in itertools.combinations(range(len(prints)), 2):
            if root[i] != root[j] and (prints[i] ^ prints[j]).bit_count() <= 2:
                root[i] = root[j] = min(root[i], root[j])
        if root == (again := [root[r] for r in root]):
            break
        root = again
    found = dict(simhash.groups(rows).select("doc_id", "component_id").collect())
    assert [found[i] for i in range(len(prints))] == root
    named = simhash.groups(simhash.fingerprints(odd)).collect()
    assert len(named) == 12 and {r.component_id for r in named if not (r.text or "").split()} == {0}
    assert simhash.groups(simhash.fingerprints(empty)).count() == 0


def test_covering_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(64))


def test_overlaps_equal_brute_force(spark, odd, empty):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words[:20])), (2, "Short ITEM"), (3, None), (4, "..."), (10, " ".join(words[:20]))], "item_id long, text string")
    texts = {
        1: " ".join(["x"] * 30 + words[2:16] + ["y"]), 2: " ".join(words[:12]), 3: "a short item, short item!", 4: "",
        5: "-".join(words[:20]).upper(), 6: " ".join(words[:13] + words[:13]), 7: "item short",
    }
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.overlaps(docs, items).collect()}
    assert found == {
        1: (45, 14, ["1", "10"]), 2: (12, 0, []), 3: (5, 4, ["2"]), 4: (0, 0, []), 5: (20, 20, ["1", "10"]), 6: (26, 26, ["1", "10"]), 7: (2, 0, []),
    }
    assert decontamination.overlaps(docs, items).count() == 8
    assert decontamination.overlaps(odd, items).where("n_hit > 0").count() == 0
    assert decontamination.overlaps(docs, items.limit(0)).where("n_hit = 0").count() == 8
    assert decontamination.overlaps(empty, items).count() == 0


def test_filter_grows_with_its_codes(spark):
    codes = spark.range(120_000).selectExpr("xxhash64(id div 2) AS code")
    table = decontamination.bloom_filter(codes)
    inside = codes.toPandas().code.to_numpy().view(np.uint64)
    others = np.random.default_rng(4).integers(0, 1 << 63, 100_000, dtype=np.uint64)
    assert len(table) == 3 and len(decontamination.passing(table, inside)) == len(inside)
    assert len(decontamination.passing(table, others)) < 200
    assert not len(decontamination.passing(decontamination.bloom_filter(codes.limit(0)), others))


def test_shards_are_even_and_keep_small_groups(spark, odd, empty):
    rows = spark.range(3000).selectExpr("id AS doc_id", "id % 7 + 20 AS size", "IF(id % 3 = 0, 0, id div 4) AS copy")
    found = shards.shard(rows, 8, F.col("size"), F.col("copy"), F.col("doc_id")).toPandas()
    total = found.groupby("shard")["size"].sum()
    assert len(total) == 8 and total.max() < 1.03 * total.mean() and total.min() > 0.97 * total.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert (found[found["copy"] != 0].groupby("copy").shard.nunique() > 1).sum() <= 7
    assert shards.shard(odd, 3, F.lit(1), F.col("text"), F.col("doc_id")).count() == 12
    assert shards.shard(empty, 3, F.lit(1), F.col("text"), F.col("doc_id")).count() == 0


def test_neighbours_find_nearly_all(spark):
    x = np.random.default_rng(1).normal(size=(1500, 24)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(i, x[7].tolist()) for i in range(2000, 2040)]
    rows += [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [None] * 24), (3004, [1.0, 2.0]), (None, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 7 AND vec_id < 1500 OR vec_id = 3004")).toPandas()
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    assert found[found.query_id == 7].sort_values("rank").vec_id.tolist() == [2000, 2001, 2002, 2003, 2004]
    for q in range(57, 1500, 50):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.argsort(-near)[:5]) & set(found[found.query_id == q].vec_id))
    assert hits >= 0.9 * 5 * 29 and 3004 not in set(found.query_id)


def test_neighbours_of_lone_vectors_are_exact(spark):
    x = np.random.default_rng(2).normal(size=(304, 64)) * 0.05
    x[:300, 0] += 1
    x[300] = -x[:300].mean(axis=0)  # opposite to all others
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)

    def found(ids, asked):
        rows = neighbours.nearest(vectors.where(F.col("vec_id").isin(ids)), vectors.where(F.col("vec_id").isin(asked))).collect()
        return {q: [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in asked}

    def exact(ids, q):
        return sorted((i for i in ids if i != q), key=lambda i: -(unit[i] @ unit[q]))[:5]

    cluster, four = list(range(301)), list(range(300, 304))
    assert found(cluster, [300])[300] == exact(cluster, 300)
    assert found(four, four) == {q: exact(four, q) for q in four}


def test_main_text_leaves_out_frames(spark, tmp_path):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav><div class='side-bar'>Side</div>"
        "<div id=cookieNotice>Cookies</div><article><header><h1>Title {n}</h1></header><p>One &amp;\n  <b>two</b> {n}<p>Three<br>four</p><div class=share>Tweet</div></article>"
        "<div class=box>All rights {{c}}</div><script>x='</p>'</script><section class='comments'><p>Nice!</p></section><form><p>Name</p></form><footer>Foot</footer>"
    )
    rows = [(n, f"http://a.example/{n}", page.replace("{n}", f"no {n * n}")) for n in range(60)]
    rows += [(100, None, None), (101, "x", ""), (102, "http://b.example", "<p>lone"), (102, "http://b.example", "<p>lone")]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "p")).select("page_id", "text").collect()
    texts = dict(found)
    assert len(found) == 64 and texts[5] == "Title no 25\nOne & two no 25\nThree four"
    assert texts[100] == texts[101] == "" and texts[102] == "lone"


def test_main_text_cuts_what_pages_share(spark, tmp_path):
    page = "<div class=box>All rights</div><div>We moved</div><div>Story {n}</div><div>More on {n}</div>"
    rows = [(f"http://h{size}.example/{n}", page.replace("{n}", str(n))) for size in (2, 5, 40, 41) for n in range(size)]
    found = dict(main_text.main_text(spark.createDataFrame(rows, "url string, html string"), str(tmp_path / "p")).collect())
    for size in (5, 40, 41):
        assert all(found[f"http://h{size}.example/{n}"] == f"Story {n}\nMore on {n}" for n in range(size))
    assert found["http://h2.example/1"] == "All rights\nWe moved\nStory 1\nMore on 1"


@pytest.mark.parametrize("html, text", [
    ("<form id=page><nav>Menu</nav><div><p>A long story<p>and its end</div><footer>Foot</footer></form>", "A long story\nand its end"),
    ("<div class='wide has-sidebar'><p>A long story</p><div class=sidebar>Side</div></div>", "A long story"),
    ("<div class=elementor-widget><article>A story</article></div><div class=elementor-widget><article>Two</article></div>", "A story\nTwo"),
    ("<div class=elementor-widget><p>A long story</div><div class=elementor-widget>Two</div><div class='widget menu'>Menu</div>", "A long story\nTwo"),
    ("<main><article>Story</article><section class=comments><article>Much longer than the story</article></section></main>", "Story"),
    ("<head><title>t</title><body><p>Story", "Story"),
    ("<nav>A long menu of many words</nav><article></article>", ""),
    ("<nav>" + "<li>Menu entry" * 20 + "</nav><p>One sentence.", "One sentence."),
    ("<div class=post>A post</div><div class=sidebar>A sidebar of many more words than that</div>", "A post"),
    ("<article>Story<div class=newsletter>Get our long, long letter every morning</div></article><div id=cookie-consent>We use cookies on all pages</div>", "Story"),
    ("<div class=post>A post</div><ol class=comments><li><article>So true, and so much longer than the post</article></ol>", "A post"),
    ("<div>A post</div><article class=comment id=comment-3>So true, and so much longer than the post</article>", "A post"),
    ("<div id=menu-wrap><header>Site</header><p>A story<footer>Foot</footer></div>", "A story"),
])
def test_wrappers_keep_the_main_text(html, text):
    assert "\n".join(block["text"] for block in main_text.page_blocks(html)["blocks"]) == text


def test_style_tree_equals_plain_entropies(spark):
    """Importance of each node, word by word and page by page."""
    random = np.random.default_rng(3)
    pages = [(f"h{n % 3}", [(int(node), int(node) // 2, " ".join(random.choice(list("abcdefg"), 3))) for node in random.integers(1, 5, 6)]) for n in range(25)]
    rows = [(host, {"blocks": [{"node": n, "parent": up, "text": t} for n, up, t in blocks], "shapes": [{"node": n, "n": c} for n, c in collections.Counter(n for n, _, _ in blocks).items()]}) for host, blocks in pages]
    found = main_text._weighed_nodes(spark.createDataFrame(rows, "host string, page struct<blocks: array<struct<node: long, parent: long, text: string>>, shapes: array<struct<node: long, n: int>>>"))
    for r in found.collect():
        mine = [[t for n, _, t in blocks if n == r["node"]] for host, blocks in pages if host == r["host"]]
        texts, shapes = [set(t.split()) for page in mine for t in page], collections.Counter(len(page) for page in mine if page)
        often = collections.Counter(w for text in texts for w in text)
        # a word's entropy over the texts that have it, against that of a word that all have
        content = 1 - sum(c * math.log(c) for c in often.values()) / often.total() / math.log(max(2, len(texts)))
        shape = -sum(c / shapes.total() * math.log(c / shapes.total()) for c in shapes.values()) / math.log(max(2, shapes.total()))
        assert r["own"] == pytest.approx((content + shape) / 2) and r["words"] == often.total() and r["parent"] == r["node"] // 2


def test_deeply_nested_pages():
    page = main_text.page_blocks("<div>x" * 120_000)
    assert len(page["blocks"]) == 120_000
    page = main_text.page_blocks("<div class=menu><nav>x" * 30_000 + "</div>" * 40_000 + "<p>y")
    assert [b["text"] for b in page["blocks"]] == ["y"]


def test_main_text_keeps_clashing_columns(spark, tmp_path):
    rows = spark.createDataFrame([("<p>a", "u", "old", "kept", "kept")], "html string, url string, text string, _text string, host string")
    assert main_text.main_text(rows, str(tmp_path / "p")).first().asDict() == {"url": "u", "_text": "kept", "host": "kept", "text": "a"}
    assert main_text.main_text(rows.limit(0), str(tmp_path / "q")).count() == 0


def _sentences(random, words, n):
    return [" ".join(random.choice(words, 30)) + "." for _ in range(n)]


def test_language_of_held_out_texts(spark, odd, empty):
    random = np.random.default_rng(0)
    words = {"en": "the of and that with house water reading".split(), "de": "der und nicht straße wasser haus lesen über".split()}
    rows = [(t, lang) for lang, w in words.items() for t in _sentences(random, w, 20)]
    model = language.fit(spark.createDataFrame([*rows, (None, "fr"), ("x", None)], "text string, lang string"), PIECES)
    found = language.detect(spark.createDataFrame([("the watering",), ("die straßen",)], "text string"), model).collect()
    assert [r.language.name for r in found] == ["en", "de"]
    named = {r.text: r.language for r in language.detect(odd, model, into="score").withColumnRenamed("score", "language").collect()}
    assert {t for t, l in named.items() if l.name == "und"} == {None, "", " ", "\n\n", "!?"} and all(0 <= l.score <= 1 for l in named.values())
    assert language.detect(empty, language.fit(empty.selectExpr("text", "text AS lang"), PIECES)).count() == 0


def _segmentations(word, probability):
    """Total probability of all ways to cut the word into known pieces, listed one by one."""
    if not word:
        return 1.0
    return sum(p * _segmentations(word[len(piece):], probability) for piece, p in probability.items() if word.startswith(piece))


def test_words_sum_all_segmentations(tmp_path):
    pieces = [b"a", b"ab", b"abab", b"ba", b"the longest".replace(b" ", b""), b"longest", b"est", b"babababababab", "\u0436\u0436\u0436\u0436\u0436".encode()]
    (tmp_path / "ranks").write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    known = language.read_pieces(str(tmp_path / "ranks"))
    singles = [bytes([b]) for b in np.flatnonzero(language.LETTERS)]
    names = sorted({*pieces, *singles})
    table = np.random.default_rng(0).uniform(0.01, 0.2, (len(names), 2))
    words = [b"a", b"abababa", b"thelongest", b"babababababababa", b"xthelongesty" + b"ab" * 3, "\u0436".encode() * 6, b"z" * 30]
    data, end = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    index = pd.Index(known.codes)
    found = language.log_likelihoods(data, end - [len(w) for w in words], end, index, known.number, table)
    for k in range(2):
        want = [math.log(_segmentations(w, dict(zip(names, table[:, k].tolist(), strict=True)))) for w in words]
        assert found[:, k].tolist() == pytest.approx(want)
    # a word of 3,000 bytes: cut where only single bytes fit, its parts' sums multiply
    long = (b"abababa" + b"z") * 375
    whole = language.log_likelihoods(np.frombuffer(long, np.uint8), np.array([0]), np.array([len(long)]), index, known.number, table)
    part = language.log_likelihoods(np.frombuffer(long[:8], np.uint8), np.array([0]), np.array([8]), index, known.number, table)
    assert whole[0].tolist() == pytest.approx((375 * part[0]).tolist())
    counts = language.piece_counts([b"abababa", b"est"], np.array([[2.0, 0], [0, 1.0]]), index, known.number, table)
    lengths = np.array([len(n) for n in names])
    assert (counts.T @ lengths).tolist() == pytest.approx([14.0, 3.0])


def test_toxicity_of_held_out_texts(spark, odd, empty):
    random = np.random.default_rng(0)
    words = [f"{a}{b}" for a in "bdfgk" for b in ("an", "or", "um", "el")]
    rows = [(i, t + (" you rotter" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t in enumerate(_sentences(random, words, 200))]
    data = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(data.where("doc_id < 150"))
    found = toxicity.score(data.where("doc_id >= 150"), model).collect()
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in found) and len(model.slots) < 2000
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model, into="score").collect())
    assert toxicity.score(empty, toxicity.fit(data.limit(0))).count() == 0


def test_quality_of_held_out_texts(spark, odd, empty):
    random = np.random.default_rng(0)
    words = [f"{a}{b}" for a in "bdfgk" for b in ("an", "or", "um", "el")]
    rows = [(i, re.sub(" ", " ## ", t).upper() if i % 5 == 0 else t) for i, t in enumerate(_sentences(random, words, 600))]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.fit(data.where("doc_id < 300 AND doc_id % 5 > 0"), data.where("doc_id < 400"), 0.8)
    found = quality.score(data.where("doc_id >= 400"), model).collect()
    assert sum((r.quality_score >= 0.3) == (r.doc_id % 5 > 0) for r in found) >= 195
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model, into="score").collect())
    assert quality.score(empty, quality.fit(empty, empty, 0.5)).count() == 0


@pytest.mark.parametrize("share", [0.1, 0.4, 0.85])
def test_prior_of_made_up_mixtures(share):
    random = np.random.default_rng(6)
    good, bad = (lambda n, at=at: random.normal(at, 1, (n, 5)) for at in (1.5, -0.5))
    mixed = random.permutation(np.vstack([good(int(3000 * share)), bad(3000 - int(3000 * share))]))
    assert quality.estimate_prior(good(2000), mixed) == pytest.approx(share, abs=0.05)
