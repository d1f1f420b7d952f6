"""Benchmark passages in documents, found with a prefix-filtered set join.

Every benchmark item gives its windows of `WINDOW` consecutive words (a shorter item is one
window). Shingles of up to `SHINGLE` words are ordered by how rare they are in the documents.
As a document must hold a whole window, the window's rarest shingle is all the prefix
that the join needs. Document places with that shingle are kept if the window fits
between the document's ends there, and the window's words are then compared one by one.

Two Bloom filters tell the tasks which shingles matter. They grow with the benchmark, up to
`MOST_SLICES`; beyond that more places are looked at in the join, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpulse.llm.rows import row_key
from pickpulse.llm.words import ALPHANUMERIC, Words, in_slices, mix, split_words

WINDOW, SHINGLE = 13, 3
#: A filter is made of slices of 64 kB, each built by a task of its own from about `PER_SLICE` codes
#: (21 bits a code: one code in 2,000 passes by chance). The largest filter has 128 MB, for 50 million codes.
SLICE_BITS, PER_SLICE, MOST_SLICES, PROBES = 1 << 19, 25_000, 2048, 4


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, code) of all runs of `size` words within one text."""
    n = max(0, len(words.code) - size + 1)
    code = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        code = mix(code * np.uint64(0x9E3779B97F4A7C15) + words.code[k : k + n])
    at = np.flatnonzero(words.row[:n] == words.row[size - 1 : size - 1 + n])
    return at, code[at]


def _probe(code: np.ndarray, probe: int) -> np.ndarray:
    """The bit within its slice that a code's given probe looks at."""
    return mix(code * np.uint64(2 * probe + 1) + np.uint64(probe)) % np.uint64(SLICE_BITS)


def bloom_filter(codes: DataFrame, name: str = "code") -> np.ndarray:
    """The filter of all codes in a column, a row of bytes per slice; repeated codes count once."""
    distinct = codes.select(F.col(name).alias("code")).distinct()
    slices = min(MOST_SLICES, distinct.count() // PER_SLICE + 1)

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SLICE_BITS, dtype=bool)
        for probe in range(PROBES):
            bits[_probe(part["code"].to_numpy().view(np.uint64), probe)] = True
        return pd.DataFrame({"slice": [part["slice"].iloc[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    dealt = distinct.withColumn("slice", (F.shiftrightunsigned("code", 32) % slices).cast("int"))
    table = np.zeros((slices, SLICE_BITS // 8), dtype=np.uint8)
    for row in dealt.groupBy("slice").applyInPandas(fill, "slice int, bits binary").toLocalIterator():
        table[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table


def passing(table: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Places of the codes that pass the filter: all that it was made of, and few others."""
    at = np.arange(len(code))
    for probe in range(PROBES):  # most codes fail the first probe, so the others cost little
        some = code[at]
        bit = _probe(some, probe)
        part = (some >> np.uint64(32)) % np.uint64(len(table))
        at = at[(table[part, bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return at


def _text(words: Words, first: int, last: int) -> str:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.start[first:last], words.end[first:last], strict=True)).decode()


def _windows(items: DataFrame) -> DataFrame:
    """(item, window, size, offset, code): every window of every item with all its shingles."""
    def cut(batches):
        for batch in batches:
            words, names = split_words(batch["text"], ALPHANUMERIC), batch["item"].to_pylist()
            bounds, rows = np.searchsorted(words.row, np.arange(len(names) + 1)), []
            codes = {}
            for size in range(1, SHINGLE + 1):
                at, code = _shingles(words, size)
                codes[size] = dict(zip(at.tolist(), code.view(np.int64).tolist(), strict=True))
            for name, a, b in zip(names, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                size = min(WINDOW, b - a)
                part = min(SHINGLE, size)
                for start in range(a, b - size + 1) if size else ():
                    text = _text(words, start, start + size)
                    rows += [(name, text, size, k, codes[part][start + k]) for k in range(size - part + 1)]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64()), strict=True)],
                names=["item", "window", "size", "offset", "code"],
            )

    return items.mapInArrow(cut, "item string, window string, size int, offset int, code long")


def _frequencies(docs: DataFrame, text: str, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often the benchmark's shingles occur in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches):
        for batch in batches:
            for texts in in_slices(batch["text"]):
                words = split_words(texts, ALPHANUMERIC)
                codes = [code[passing(shared.value, code)] for size in sizes for _, code in (_shingles(words, size),)]
                code, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_pydict({"code": code.view(np.int64), "n": n.astype(np.int64)})

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, text: str, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """`docs` with `found`: the word count and, for every prefix shingle, its place and the words around it."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    place = pa.struct([("code", pa.int64()), ("at", pa.int32()), ("from", pa.int32()), ("words", pa.string())])
    kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(place))])

    def of_slice(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        bounds = np.searchsorted(words.row, np.arange(len(texts) + 1))
        places: list[list] = [[] for _ in range(len(texts))]
        for size in sizes:
            at, code = _shingles(words, size)
            hit = passing(shared.value, code)
            for i, c in zip(at[hit].tolist(), code[hit].view(np.int64).tolist(), strict=True):
                row = int(words.row[i])
                first, last = max(int(bounds[row]), i - WINDOW + 1), min(int(bounds[row + 1]), i + WINDOW)
                places[row].append({"code": c, "at": i - int(bounds[row]), "from": first - int(bounds[row]), "words": _text(words, first, last)})
        return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), pa.array(places, pa.list_(place))], fields=list(kind))

    @F.arrow_udf("n_words long, places array<struct<code: long, at: int, from: int, words: string>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [of_slice(part) for part in in_slices(texts)]
            yield pa.concat_arrays(found) if found else pa.array([], kind)

    return docs.withColumn("found", search(F.col(text)))


def overlaps(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per row of `docs`: `key`, row_key, n_words, n_hit, items.

    n_hit counts the words inside any occurrence of a benchmark window; items lists, as sorted
    texts, the ids of all items with an occurring window. Words are runs of ASCII letters,
    digits and non-ASCII characters, A-Z lower-cased. Null and empty texts have no
    words and hit nothing, on either side. Repeated rows get equal results each.
    """
    windows = _windows(items.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))).checkpoint()
    sizes = sorted({min(SHINGLE, r["size"]) for r in windows.select("size").distinct().collect()})
    named = docs.select(F.col(key), row_key(key, text).alias("row_key"), F.col(text).alias("text"))
    frequency = _frequencies(docs, text, bloom_filter(windows), sizes or [SHINGLE])
    prefixes = (
        windows.join(frequency, "code")  # a window with a shingle that no document has can't occur
        .groupBy("window", "size").agg(
            F.min_by(F.struct("code", "offset"), F.struct("n", "code", "offset")).alias("prefix"),
            F.countDistinct("offset").alias("seen"),
            F.collect_set("item").alias("items"),
        )
        .where(F.col("seen") == F.col("size") - F.least(F.lit(SHINGLE), F.col("size")) + 1)
        .select("window", "size", "prefix.*", "items").checkpoint()
    )
    scanned = _candidates(named, "text", bloom_filter(prefixes), sizes or [SHINGLE]).select(key, "row_key", "found").checkpoint()
    places = scanned.select("row_key", "found.n_words", F.explode("found.places").alias("place")).select("row_key", "n_words", "place.*")
    start = F.col("at") - F.col("offset")
    inside = F.slice(F.split("words", " "), start - F.col("from") + 1, F.col("size"))
    hits = (
        places.join(prefixes, "code")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))  # the window fits here
        .where(F.concat_ws(" ", inside) == F.col("window"))
        .groupBy("row_key").agg(
            F.array_sort(F.collect_set(F.struct(start.alias("start"), (start + F.col("size")).alias("end")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["n"] + F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    counted = hits.select("row_key", covered.alias("n_hit"), "items")
    return scanned.select(key, "row_key", "found.n_words").join(counted, "row_key", "left").select(
        key, "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated(share: float = 0.05):
    """Whether benchmark windows cover at least this share of a document's words, and any at all."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))
