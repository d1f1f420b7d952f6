"""The named corpus jobs on a small made-up folder: every column against plain Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from pickpulse.llm import jobs

WORDS = {"en": "the of and that with house water reading under green".split(), "de": "der und nicht straße wasser haus lesen über grün mit".split()}
PASSAGE = "q1 w2 e3 r4 t5 y6 u7 i8 o9 p0 a1 s2 d3 f4 g5"


def fold(key, folds: int) -> int:
    return zlib.crc32(str(key).encode()) % folds


def _documents() -> pd.DataFrame:
    random = np.random.default_rng(1)
    rows = []
    for i in range(160):
        lang = "de" if i % 3 == 0 else "en"
        text = " ".join(random.choice(WORDS[lang], 40)) + "."
        text += " you rotter, you lout" if i % 4 == 1 else ""
        rows.append([i, text.upper() + " ###" if i % 5 == 2 else text, lang])
    rows[7][1], rows[8][1], rows[9][1], rows[10][1] = None, "", " 12 !\n", rows[11][1]
    rows[20][1] = f"Before it {PASSAGE.upper()}, and after"
    rows[21][1] = "short item"
    rows[31][1] = " ".join(random.choice(WORDS["en"], 900_000))  # more than one slice of 4 MB
    return pd.DataFrame(rows, columns=["doc_id", "text", "lang"])


@pytest.fixture(scope="module")
def docs() -> pd.DataFrame:
    return _documents()


def _write(folder, name: str, frame: pd.DataFrame) -> None:
    frame.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)


def _labels(docs: pd.DataFrame, flipped=lambda key: False) -> pd.DataFrame:
    """Toxic and quality labels, wrong ones where `flipped`."""
    turn = docs.doc_id.map(lambda i: int(flipped(i)))
    return pd.DataFrame({"doc_id": docs.doc_id, "toxic": (docs.doc_id % 4 == 1).astype(int) ^ turn, "quality": (docs.doc_id % 5 != 2).astype(int) ^ turn})


@pytest.fixture(scope="module")
def folder(tmp_path_factory, docs) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    _write(path, "documents", docs)
    _write(path, "labels", _labels(docs))
    _write(path, "benchmark", pd.DataFrame([("b-long", PASSAGE), ("b-short", "Short item"), ("b-none", None), ("b-far", "no such words here")], columns=["item_id", "text"]))
    _write(path, "pages", pd.DataFrame([(1, "http://a.example/1", "<nav>Menu</nav><p>One &amp;\n two<p>Drei🙂"), (2, None, None)], columns=["page_id", "url", "html"]))
    random = np.random.default_rng(2)
    _write(path, "embeddings", pd.DataFrame({"vec_id": range(400), "embedding": [v.astype(np.float32) for v in random.normal(size=(400, 8))], "label": 1}))
    return path


def _rows(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_languages_are_learned_outside_the_held_out_fold(spark, folder, docs, tmp_path):
    found = _rows(jobs.document_languages(spark, folder))
    for i, text, lang in docs.itertuples(index=False):
        r = found[i]
        assert r["held_out"] == (fold(i, 4) == 2) and 0 <= r["score"] <= 1
        assert r["lang_pred"] == ("und" if not re.search("[a-zß-ÿ]", (text or "").lower()) else lang) or i in (20, 21)
    _write(str(tmp_path), "documents", docs.assign(lang=[lang if fold(i, 4) != 2 else "zz" for i, lang in zip(docs.doc_id, docs.lang, strict=True)]))
    assert {i: tuple(r) for i, r in _rows(jobs.document_languages(spark, str(tmp_path))).items()} == {i: tuple(r) for i, r in found.items()}


@pytest.mark.parametrize("job, folds, held, label", [("document_toxicity", 4, 2, "toxic"), ("document_quality", 5, 0, "quality")])
def test_labels_are_learned_outside_the_held_out_fold(spark, folder, docs, tmp_path, job, folds, held, label):
    found = _rows(getattr(jobs, job)(spark, folder))
    right = dict(zip(docs.doc_id, _labels(docs)[label], strict=True))
    assert set(found) == set(docs.doc_id)
    for i, r in found.items():
        assert r["held_out"] == (fold(i, folds) == held) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)
    plain = [i for i in found if i not in (7, 8, 9, 20, 21, 31)]
    assert sum(found[i]["predicted"] == right[i] for i in plain) >= 0.95 * len(plain)
    _write(str(tmp_path), "documents", docs)
    _write(str(tmp_path), "labels", _labels(docs, lambda i: fold(i, folds) == held))
    again = _rows(getattr(jobs, job)(spark, str(tmp_path)))
    assert all(again[i]["score"] == pytest.approx(r["score"], abs=1e-9) for i, r in found.items())


def test_page_texts(spark, folder):
    assert {tuple(r) for r in jobs.page_texts(spark, folder).collect()} == {(1, "http://a.example/1", "One & two\nDrei🙂", 15), (2, None, "", 0)}


def test_nearest_vectors(spark, folder):
    vectors = np.stack(pd.read_parquet(f"{folder}/embeddings.parquet").embedding).astype(float)
    near = vectors @ vectors.T / np.outer(*[np.sqrt((vectors * vectors).sum(axis=1))] * 2)
    found = jobs.nearest_vectors(spark, folder).collect()
    assert all(r["score"] == pytest.approx(near[r["query_id"], r["vec_id"]]) for r in found)
    want = {(q, int(v)) for q in range(0, 400, 50) for v in [v for v in np.argsort(-near[q]) if v != q][:5]}
    assert len(found) == 40 and len(want & {(r["query_id"], r["vec_id"]) for r in found}) >= 36


def _encoded(docs: pd.DataFrame, end: int) -> dict[int, list[int]]:
    plain = Tokenizer.from_file(jobs.vocabulary("byte_bpe_50k.json"))
    return {i: [*plain.encode(text or "", add_special_tokens=False).ids, end] for i, text, _ in docs.itertuples(index=False)}


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_token_shards(spark, folder, docs):
    found, start = _rows(jobs.token_shards(spark, folder)), 0
    for i, ids in sorted(_encoded(docs, 2).items()):
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), _crc(ids))
        start += len(ids)


def test_training_sequences(spark, folder, docs):
    ids, sequences, pieces = _encoded(docs, 0), defaultdict(list), defaultdict(list)
    for r in jobs.training_sequences(spark, folder).collect():
        assert 0 < r["length"] <= 2048 and r["ids_crc32"] == _crc(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
    for i, found in pieces.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(len(found))) and len(found) == -(-len(ids[i]) // 2048)
        assert all(a[1] + a[2] == b[1] for a, b in zip(found, found[1:], strict=False)) and found[0][1] == 0 and sum(p[2] for p in found) == len(ids[i])
    assert set(pieces) == set(ids)
    for found in sequences.values():
        found.sort()
        assert [at for at, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))] and sum(n for _, n in found) <= 2048
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 2048 + 1


def test_document_groups(spark, folder, docs):
    prints = {}
    for i, text, _ in docs.itertuples(index=False):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        codes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64)
        prints[i] = sum(int(2 * int(((codes >> np.uint64(b)) & np.uint64(1)).sum()) > len(codes)) << b for b in range(64))
    group = {i: i for i in prints}
    for a in prints:  # small enough to compare all pairs, until nothing changes
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = _rows(jobs.document_groups(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_document_shards(spark, folder, docs):
    found, slots, weight = _rows(jobs.document_shards(spark, folder)), defaultdict(list), defaultdict(int)
    for i, text, _ in docs.itertuples(index=False):
        r, data = found[i], (text or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None) and 0 <= r["shard"] < 40
        slots[r["shard"]].append(r["slot"])
        weight[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_benchmark_overlaps(spark, folder, docs):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {r.item_id: split(r.text) for r in pd.read_parquet(f"{folder}/benchmark.parquet").itertuples()}
    windows = defaultdict(set)
    for item, words in items.items():
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k : k + 13])].add(item)
    found = _rows(jobs.benchmark_overlaps(spark, folder))
    for i, text, _ in docs.itertuples(index=False):
        words, hit, seen = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    seen |= windows[tuple(words[k : k + size])]
        want = (len(words), len(hit), len(seen), hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
        assert tuple(found[i])[1:] == want
    assert found[20]["n_hit"] == 15 and found[21]["contaminated"]


def test_largest_products(spark, folder):
    vectors = np.floor(np.stack(pd.read_parquet(f"{folder}/embeddings.parquet").embedding).astype(float) * 256)
    want = [(q, rank, int(v), int(vectors[q] @ vectors[v])) for q in range(0, 400, 50)
            for rank, v in enumerate([v for v in np.lexsort([np.arange(400), -(vectors @ vectors[q])]) if v != q][:5], 1)]
    assert sorted(map(tuple, jobs.largest_products(spark, folder).collect())) == want
