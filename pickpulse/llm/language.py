"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of a fixed public vocabulary. A word's
likelihood is the sum over all ways of cutting it into pieces, found with the forward
algorithm; a text's is the product over its words. The piece probabilities are fitted by
expectation-maximisation over the words of labelled texts.

Words are runs of letters (ASCII ones lower-cased). All distinct words of a batch go through the
forward algorithm together, and follow the vocabulary's pieces byte by byte as far as one goes on, so that pieces of
any length count. Only runs of over `LONGEST` bytes without a break are cut there.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpulse.llm.words import LETTERS, in_slices, split_words

LONGEST = 4096
#: Words are learned from in stretches of so many bytes, whose probabilities are no smaller than a float can be.
LEARNED = 40
#: Positions between two rescalings of the sums, and bytes of a block of words.
_STEADY, _BLOCK = 16, 480_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"
#: Least probability of a piece, so that one odd letter decides nothing.
FLOOR = 1e-7


class Pieces(NamedTuple):
    """Sorted codes of all beginnings of pieces, and for each the number of the piece that it is, or -1."""

    codes: np.ndarray
    number: np.ndarray


class LanguageModel(NamedTuple):
    """`probability`: pieces x languages."""

    languages: list[str]
    pieces: Pieces
    probability: np.ndarray


def read_pieces(path: str) -> Pieces:
    """The pieces of letters in a byte-level rank file, and every single byte of letters."""
    with open(path, "rb") as lines:
        found = {base64.b64decode(line.split()[0]).strip() for line in lines if line.strip()}
    found = {p for p in found if p and LETTERS[list(p)].all()} | {bytes([b]) for b in np.flatnonzero(LETTERS)}
    numbers: dict[int, int] = {}
    for number, piece in enumerate(sorted(found)):
        code = 0
        for byte in piece:
            code = (code * int(_BASE) + byte + 1) % (1 << 64)
            numbers.setdefault(code, -1)
        numbers[code] = number
    codes = np.array(sorted(numbers), dtype=np.uint64)
    return Pieces(codes, np.array([numbers[c] for c in codes.tolist()], dtype=np.int32))


def _cut(start: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of at most `width` bytes, and the word that each belongs to."""
    parts = -(-(end - start) // width)
    word = np.repeat(np.arange(len(start)), parts)
    begin = start[word] + width * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    return begin, np.minimum(begin + width, end[word]), word


def _spans(letters: np.ndarray, index: pd.Index, number: np.ndarray) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    """For each position the pieces that start there: (position after it, words, pieces)."""
    width = letters.shape[1]
    for at in range(width):
        live, found = np.flatnonzero(letters[:, at]), []
        code = np.zeros(len(live), dtype=np.uint64)
        for end in range(at, width):
            code = code * _BASE + letters[live, end] + np.uint64(1)
            place = index.get_indexer(code)
            on = place >= 0
            live, code, piece = live[on], code[on], number[place[on]]
            if not len(live):
                break
            whole = piece >= 0
            found.append((end + 1, live[whole], piece[whole]))
        yield found


def _by_length(data: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Blocks of words of like length: their numbers, and their bytes as a matrix, filled up with zeros."""
    length = end - start
    width = np.where(length <= 32, length, 1 << np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64))
    order = np.argsort(width, kind="stable")
    edges = np.flatnonzero(np.diff(width[order], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        block = max(1, _BLOCK // int(width[order[a]]))
        for at in range(a, b, block):
            some = order[at : min(at + block, b)]
            places = start[some][:, None] + np.arange(length[some].max())
            inside = places < end[some][:, None]
            yield some, np.where(inside, data[np.where(inside, places, 0)], 0).astype(np.uint8)


def log_likelihoods(data, start, end, index: pd.Index, number: np.ndarray, table: np.ndarray) -> np.ndarray:
    """[word, language]: log of the summed probability of all segmentations of each word."""
    out = np.empty((len(start), table.shape[1]))
    for some, letters in _by_length(data, start, end):
        n, width = letters.shape
        sums, scale = np.zeros((width + 1, n, table.shape[1])), np.zeros((n, 1))
        sums[0], far = 1, 0
        for at, found in enumerate(_spans(letters, index, number)):
            if at and at % _STEADY == 0:  # the sums still to be used are kept near 1
                most = sums[at : far + 1].max(axis=(0, 2))
                most = np.where(most > 0, most, 1.0)[:, None]
                sums[at : far + 1] /= most
                scale += np.log(most)
            for after, words, piece in found:
                sums[after, words] += sums[at, words] * table[piece]
                far = max(far, after)
        last = sums[(end - start)[some], np.arange(n)]
        out[some] = np.log(np.maximum(last, 1e-300)) + scale
    return out


def piece_counts(words: list[bytes], weight: np.ndarray, index: pd.Index, number: np.ndarray, table: np.ndarray) -> np.ndarray:
    """[piece, language]: expected uses of each piece in the weighted words (one E-step)."""
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    length = np.array([len(w) for w in words])
    end = np.cumsum(length)
    out = np.zeros_like(table)
    for some, letters in _by_length(data, end - length, end):
        spans, rows = list(_spans(letters, index, number)), np.arange(len(some))
        before = np.zeros((letters.shape[1] + 1, len(some), table.shape[1]))
        before[0] = 1
        for at, found in enumerate(spans):
            for after, live, piece in found:
                before[after, live] += before[at, live] * table[piece]
        behind = np.zeros_like(before)
        behind[length[some], rows] = weight[some] / before[length[some], rows]
        for at, found in reversed(list(enumerate(spans))):
            for after, live, piece in found:
                flow = table[piece] * behind[after, live]
                behind[at, live] += flow
                np.add.at(out, piece, before[at, live] * flow)
    return out


def fit(labelled: DataFrame, vocabulary: str, text: str = "text", language: str = "lang", steps: int = 4) -> LanguageModel:
    """Fit piece probabilities to texts of known language.

    The words of `labelled` are counted by language; every step sends them through the
    forward-backward algorithm and sums the expected piece counts, at most vocabulary x
    languages rows. Rows with a null text or language teach nothing. Without any
    usable row the model has no language, and calls every text `und`.
    """
    pieces = read_pieces(vocabulary)
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()

    def count_words(batches):
        for batch in batches:
            names, first = batch["language"].to_pylist(), 0
            seen: dict = {}
            for texts in in_slices(batch["text"], 1 << 20):
                words = split_words(texts, LETTERS)
                start, end, word = _cut(words.start, words.end, LEARNED)
                whole = words.data.tobytes()
                for a, b, row in zip(start.tolist(), end.tolist(), words.row[word].tolist(), strict=True):
                    key = names[first + row], whole[a:b]
                    seen[key] = seen.get(key, 0) + 1
                first += len(texts)
            keys = list(seen)
            yield pa.RecordBatch.from_pydict({
                "language": pa.array([k[0] for k in keys], pa.string()),
                "word": pa.array([k[1] for k in keys], pa.binary()),
                "n": pa.array(list(seen.values()), pa.int64()),
            })

    counts = (
        rows.mapInArrow(count_words, "language string, word binary, n long")
        .groupBy("word", "language").agg(F.sum("n").alias("n")).persist()
    )
    languages = sorted(r[0] for r in counts.select("language").distinct().collect())
    known = int(pieces.number.max()) + 1
    table = np.full((known, len(languages)), 1 / known)
    place = {name: i for i, name in enumerate(languages)}

    def expect(batches):
        index = pd.Index(pieces.codes)
        for batch in batches:
            if not batch.num_rows:
                continue
            weight = np.zeros((batch.num_rows, len(languages)))
            weight[np.arange(batch.num_rows), [place[x] for x in batch["language"].to_pylist()]] = batch["n"].to_numpy()
            found = piece_counts(batch["word"].to_pylist(), weight, index, pieces.number, table)
            piece, which = np.nonzero(found)
            yield pa.RecordBatch.from_pydict({
                "piece": piece.astype(np.int32), "language": which.astype(np.int32), "n": found[piece, which],
            })

    for _ in range(steps if languages else 0):
        sums = (
            counts.mapInArrow(expect, "piece int, language int, n double")
            .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        )
        found = np.zeros_like(table)
        found[sums["piece"], sums["language"]] = sums["n"]
        table = np.maximum(found / np.maximum(found.sum(axis=0), 1e-300), FLOOR)
    counts.unpersist()
    return LanguageModel(languages, pieces, table)


def detect(df: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """`df` with the struct column `into` (name, score): each whole text's likeliest language.

    `score` is the language's posterior under equal priors. A text that is null or has
    no letter gets `und` and score 0. An existing column `into` is replaced; all
    other columns and repeated rows stay as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast((model.languages, tuple(model.pieces), model.probability))
    kind = pa.struct([("name", pa.string()), ("score", pa.float64())])

    def of_slice(texts: pa.Array, known: LanguageModel, index: pd.Index) -> pa.Array:
        words = split_words(texts, LETTERS)
        start, end, word = _cut(words.start, words.end, LONGEST)
        code = words.code[word] + ((start - words.start[word]) // LONGEST).astype(np.uint64)
        which, distinct = pd.factorize(code)
        first = np.empty(len(distinct), dtype=np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        logs = log_likelihoods(words.data, start[first], end[first], index, known.pieces.number, known.probability)
        row, total = words.row[word], np.zeros((len(texts), len(known.languages)))
        for k in range(len(known.languages)):
            total[:, k] = np.bincount(row, weights=logs[which, k], minlength=len(texts))
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = pa.array([known.languages[b] for b in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(score)], fields=list(kind))

    @F.arrow_udf("name string, score double")
    def likeliest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, pieces, probability = shared.value
        known = LanguageModel(languages, Pieces(*pieces), probability)
        index = pd.Index(known.pieces.codes)
        for texts in batches:
            found = [of_slice(part, known, index) for part in in_slices(texts)]
            yield pa.concat_arrays(found) if found else pa.array([], kind)

    none = F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score"))
    if not model.languages:
        return df.withColumn(into, none)
    letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return df.withColumn(into, F.when(letter, likeliest(F.col(text))).otherwise(none))
