"""Bottom-k fingerprints of documents.

A fingerprint holds the k lowest shingle hashes of a text, as base64.  The
hashes are uniform, so the k lowest of two fingerprints together are a random
sample of both texts' shingles, and the share of it that stands in both
estimates how much the texts resemble each other.  The k lowest of several
parts together are the fingerprint of the whole.  A text with fewer than k
shingles is held exactly.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from switchboard.llm.shingles import shingle_set

K = 128
# Hashes are cut to their upper 48 bits: 6 bytes, 8 base64 characters.
HASH_BITS = 48


def encode(hashes: np.ndarray) -> str:
    """Sorted distinct 48-bit hashes as text."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode("ascii")


def decode(fingerprint: str | None) -> np.ndarray:
    """The hashes of a fingerprint; none for null."""
    cut = np.frombuffer(base64.b64decode(fingerprint or ""), dtype=np.uint8).reshape(-1, HASH_BITS // 8)
    return np.pad(cut, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def sketch(text: str | None, k: int = K) -> str:
    """Fingerprint of one text; equal texts have equal ones, and a text without words an empty one."""
    return encode(np.unique(shingle_set(text)[:k] >> np.uint64(64 - HASH_BITS)))


def merge(fingerprints: Iterable[str | None], k: int = K) -> str:
    """Fingerprint of all parts together."""
    return encode(np.unique(np.concatenate([decode(None), *map(decode, fingerprints)]))[:k])


def shingle_count(fingerprint: str | None, k: int = K) -> float:
    """Estimated number of distinct shingles: k - 1 hashes lie below the kth lowest."""
    hashes = decode(fingerprint)
    return float(len(hashes)) if len(hashes) < k else (k - 1) * 2.0**HASH_BITS / float(hashes[-1])


def resemblance(one: str | None, other: str | None, k: int = K) -> float:
    """Estimated share of both texts' shingles that they have in common, 0 to 1; two empty texts are alike."""
    if one == other:
        return 1.0
    a, b = decode(one), decode(other)
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    distinct = both[np.concatenate([[True], ~twice])][:k]
    return float(np.count_nonzero(both[1:][twice] <= distinct[-1])) / len(distinct)


def containment(one: str | None, other: str | None, k: int = K) -> float:
    """Estimated share of the first text's shingles that the other has too; an empty text is contained in any."""
    size = shingle_count(one, k)
    alike = resemblance(one, other, k)
    shared = alike / (1 + alike) * (size + shingle_count(other, k))
    return min(1.0, shared / size) if size else 1.0


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """``sketch`` of a text column."""
    return text.map(sketch)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """``resemblance`` of two fingerprint columns."""
    return pd.Series([resemblance(a, b) for a, b in zip(one, other)], dtype="float64")


@F.pandas_udf(DoubleType())
def contained(one: pd.Series, other: pd.Series) -> pd.Series:
    """``containment`` of the first fingerprint column in the second."""
    return pd.Series([containment(a, b) for a, b in zip(one, other)], dtype="float64")


@F.pandas_udf(DoubleType())
def distinct_shingles(one: pd.Series) -> pd.Series:
    """``shingle_count`` of a fingerprint column."""
    return one.map(shingle_count).astype("float64")


def merge_fingerprints(df: DataFrame, group: str) -> DataFrame:
    """One fingerprint for each value of the string column ``group`` over all rows' ``fingerprint``.

    Each task first merges its own rows, so a group of any size reaches the
    final merge as at most one fingerprint for each task.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str | None, str] = {}
        for rows in batches:
            for name, part in rows.groupby("of", dropna=False)["fingerprint"]:
                name = None if pd.isna(name) else name
                held[name] = merge([held.get(name), *part])
        yield pd.DataFrame({"of": list(held), "fingerprint": list(held.values())}, dtype=object)

    def final(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"of": rows["of"].iloc[:1], "fingerprint": [merge(rows["fingerprint"])]})

    parts = df.select(F.col(group).alias("of"), "fingerprint").mapInPandas(partial, "of string, fingerprint string")
    return parts.groupBy("of").applyInPandas(final, "of string, fingerprint string").withColumnRenamed("of", group)
