"""Whole-number vectors in blocks of bounded size, shared by the exact vector searches.

Vectors are compared as whole numbers floor(256 x), so every score is an exact integer that doesn't
depend on the order of additions. Blocks come from hashes of the ids: no label, cluster or
vector, however common, makes a block larger than the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256.0


def usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """The rows with an id and a vector, neither null, all of whose components are finite numbers."""
    finite = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return df.where(F.col(key).isNotNull() & finite)


def whole(vectors: pa.Array, length: int) -> np.ndarray:
    """A row of floor(256 x) for each vector of `length` components.

    Components so large that sums of products would no longer be exact are held at the largest
    that keep them so (46,000 before scaling, for 64 components).
    """
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), length)
    most = float(int((2.0**53 / max(1, length)) ** 0.5))
    return np.clip(np.floor(flat * SCALE), -most, most)


def block(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The block's rows in order of id, exactly repeated ones once, and their whole-number vectors."""
    table = table.combine_chunks().sort_by("id")
    vectors = whole(table["vector"].combine_chunks(), table["length"][0].as_py())
    ids = table["id"].to_numpy()
    if len(ids) > 1 and (ids[1:] == ids[:-1]).any():
        repeated = pd.DataFrame(vectors).assign(id=ids, label=table["label"].to_numpy() if "label" in table.column_names else 0).duplicated().to_numpy()
        return table.filter(pa.array(~repeated)), vectors[~repeated]
    return table, vectors


def part(key: str, parts: int | Column) -> Column:
    """Which of `parts` equal parts a row belongs to, by a hash of its id."""
    return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts) if isinstance(parts, int) else parts).cast("int")


def first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, largest first, ties in order of place."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        keep = np.arange(len(scores))
    return keep[np.argsort(-scores[keep], kind="stable")[:k]]
