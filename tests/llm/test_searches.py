"""Exact vector searches and periodic runs against brute force, on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickpulse.llm import hard_negatives, periodic, vectors, voronoi

SCHEMA = "vec_id long, embedding array<float>, label int, score string, length string"


def clustered(seed: int, n: int = 900, spread: float = 0.05) -> list[tuple]:
    """Vectors around a few centres, a third of them equal, with odd rows among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=6)).tolist() if i % 3 else [0.5, 0.0, 0.0, 1.0, 0.0, 0.0], int(i % 5)) for i in range(n)]
    rows += [(n, None, 1), (n + 1, [None] * 6, 1), (n + 2, [float("inf")] * 6, 1), (None, [1.0] * 6, 1), (n + 3, [1e30] * 6, None)]
    rows += [rows[50], rows[50], (n + 4, [0.0] * 6, 2), (n + 5, [1.0, 2.0], 3), (n + 6, [2.0, 2.0], 4), (n + 7, [], 4)]
    return [(*r, "kept", "kept") for r in rows]


def whole_numbers(rows: list[tuple]) -> dict[int, tuple[np.ndarray, int]]:
    usable = {r[0]: (r[1], r[2]) for r in rows if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])}
    return {i: (np.clip(np.floor(256 * np.array(v, np.float32).astype(float)), -3e7, 3e7), label) for i, (v, label) in usable.items()}


def ranked(name: int, numbers: dict) -> list[tuple[int, int, int]]:
    q = numbers[name][0]
    return sorted((-int(q @ v), i, label) for i, (v, label) in numbers.items() if i != name and len(v) == len(q))


@pytest.mark.parametrize("blocks", [(32_768, 8_192), (40, 7)])
def test_top_products_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(voronoi, "BLOCK_VECTORS", blocks[0])
    monkeypatch.setattr(voronoi, "BLOCK_QUERIES", blocks[1])
    rows = [r for r in clustered(1) if r[2] is not None]
    df, numbers = spark.createDataFrame(rows, SCHEMA), whole_numbers(rows)
    found = voronoi.top_products(df, df.where("vec_id % 10 = 0 or vec_id >= 900"), k=4, pivots=20)
    want = [(i, rank, other, -score) for i in numbers if i % 10 == 0 or i >= 900 for rank, (score, other, _) in enumerate(ranked(i, numbers)[:4], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_far_cells_are_not_sent(spark):
    rows = clustered(2, 3000, 0.001)[:3000]
    df = spark.createDataFrame(rows, SCHEMA).where("vec_id % 3 > 0")
    ready = df.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.size("embedding").alias("length"))
    chosen = voronoi.choose_pivots(ready, 200)
    placed, asked = voronoi.in_cells(ready, chosen), voronoi.in_cells(ready.where("id % 12 = 1"), chosen)
    needs = spark.createDataFrame([(n[0], n[4], n[5]) for n in voronoi.plan(placed, asked, chosen, 5)], "length int, cell int, least double")
    assert placed.join(needs, ["length", "cell"]).where("distance >= least").count() < 0.5 * df.count()


def test_searches_of_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert voronoi.top_products(df, df).count() == 0
    assert hard_negatives.hard_negatives(df, F.lit(True)).count() == 0


@pytest.mark.parametrize("blocks", [(16_384, 2_048), (60, 11)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks[1])
    rows = clustered(3, 500)
    numbers = {i: x for i, x in whole_numbers(rows).items() if x[1] is not None}
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 25 == 0, positives=3, negatives=4, least=20, most=95)
    want = []
    for anchor in (i for i in numbers if i % 25 == 0):
        order = ranked(anchor, numbers)
        for positive_score, positive, _ in [o for o in order if o[2] == numbers[anchor][1]][:3]:
            near = [(i, -s) for s, i, label in order if label != numbers[anchor][1] and 20 * -positive_score <= 100 * -s <= 95 * -positive_score][:4]
            want += [(anchor, positive, rank, i, -positive_score, s) for rank, (i, s) in enumerate(near, 1)]
    assert want and sorted(map(tuple, found.collect())) == sorted(want)


def test_scan_drops_candidates_early():
    rng = np.random.default_rng(4)
    anchor = np.sort(np.abs(rng.normal(size=64)) ** 4 * 100)
    columns = np.floor(rng.normal(size=(64, 3000)) * 50)
    (places, scores), = hard_negatives.scan(anchor, columns, np.ones(3000, bool), [(-np.inf, np.inf)], 7)
    assert places.tolist() == vectors.first(anchor @ columns, 7).tolist() and np.allclose(scores, (anchor @ columns)[places])


def all_runs(words: list, repeats: int = 4, shortest: int = 6) -> list[tuple]:
    """Periodic runs by comparing every word at every lag."""
    found = []
    for lag in range(1, len(words) // repeats + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            run = words[start : end + lag]
            if end > start and len(run) >= max(shortest, repeats * lag) and not any(run[p:] == run[:-p] for p in range(1, lag)):
                found.append((start, len(run), lag))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng, seen = random.Random(5), 0
    for _ in range(3000):
        words: list[int] = []
        while len(words) < rng.randint(0, 70):
            words += [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 7))] * rng.choice([1, 1, 3, 4, 6])
        found = periodic.runs(np.array(words, dtype=np.int64))
        assert [tuple(r) for r in found] == all_runs(words)
        seen += len(found)
    assert seen > 1000


def test_collapse_of_odd_and_very_long_texts(spark):
    long = "the cat sat . " * 500_000  # 7 MB
    texts = [None, "", " \t\n", "a", "b b b b b", "b b  b b\nb\tb c", "é é é é é é\xa0é", f"x {long}y", "one two " * 6 + "two " * 5]
    rows = [(i, t, "kept") for i, t in enumerate([*texts, "a"])]
    found = periodic.collapse(spark.createDataFrame(rows, "doc_id long, text string, repeats string")).orderBy("doc_id").select("doc_id", "repeats.*").collect()
    assert [[tuple(run) for run in r["runs"]] for r in found] == [
        [], [], [], [], [], [(0, 6, 1)], [], [(1, 2_000_000, 4)], [(0, 12, 2), (11, 6, 1)], []]
    assert [r["collapsed"] for r in found] == ["", "", "", "a", "b b b b b", "b c", "é é é é é é\xa0é", "x the cat sat . y", "one two", "a"]
    assert found[7]["n_words"] == 2_000_002
    assert periodic.collapse(spark.createDataFrame([], "text string")).count() == 0
