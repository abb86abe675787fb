"""Document fingerprints whose likeness estimates how many word shingles two texts share.

One-permutation MinHash: every shingle is hashed once, the hash picks one of 256 bins, and each bin keeps
its smallest hash. A bin without a shingle borrows from the first filled bin in an order of its own, so
two texts borrow alike as far as they are alike. Of each bin only four bits are stored, and the share of
bins that agree by chance is taken off the likeness.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 256
CODE_BITS = 4
SHINGLE_WORDS = 5

_EMPTY = np.uint64(2**64 - 1)
_random = np.random.default_rng(42)
_LENDERS = np.stack([_random.permutation(BINS) for _ in range(BINS)])  # the order in which a bin asks the others
_SALTS = _random.integers(0, 2**63, BINS, dtype=np.uint64)
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(data: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the runs of ``size`` words; a shorter text, even an empty one, is one run.

    Words are split at ASCII white space and A-Z lower-cased.
    """
    words = data.lower().split()
    joined = b" ".join(words)
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(joined)], np.uint64)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-size])).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b]) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], np.uint64)


def filled_bins(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin, borrowed where the bin has none of its own."""
    smallest = np.full(BINS, _EMPTY)
    np.minimum.at(smallest, (hashes % np.uint64(BINS)).astype(np.intp), hashes)
    filled = smallest != _EMPTY
    bins = smallest.copy()
    for asked in (16, BINS):  # nearly all bins find a lender among the first few
        lacking = np.flatnonzero(bins == _EMPTY)
        lenders = _LENDERS[lacking, :asked]
        bins[lacking] = smallest[lenders[np.arange(len(lacking)), filled[lenders].argmax(axis=1)]]
    return bins


def fingerprint(data: bytes | None) -> bytes:
    """128 bytes for a UTF-8 text; equal texts have equal fingerprints, and null counts as empty."""
    # Salting by bin keeps the stored bits of borrowed hashes independent of each other.
    codes = ((filled_bins(shingle_hashes(data or b"")) ^ _SALTS) * _MIXER >> np.uint64(64 - CODE_BITS)).astype(np.uint8)
    return (codes[::2] << CODE_BITS | codes[1::2]).tobytes()


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of the whole text, as a binary column."""

    @F.pandas_udf("binary")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return fingerprints.asNondeterministic()(text.cast("binary"))


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of common shingles, 0 to 1, for rows of stored bytes."""
    unequal = a ^ b
    agreeing = ((unequal >> CODE_BITS == 0).sum(axis=1) + (unequal % (1 << CODE_BITS) == 0).sum(axis=1)) / BINS
    chance = 0.5**CODE_BITS
    return ((agreeing - chance) / (1 - chance)).clip(0, 1)


def likeness_column(a: Column, b: Column) -> Column:
    """The estimated share of common shingles of two fingerprint columns; null if either is null."""

    @F.pandas_udf("double")
    def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
        found = pd.Series(np.nan, index=a.index)
        both = a.notna() & b.notna()
        if both.any():
            rows = (np.frombuffer(b"".join(side[both]), np.uint8).reshape(-1, BINS * CODE_BITS // 8) for side in (a, b))
            found[both] = estimate(*rows)
        return found

    return F.nanvl(likeness(a, b), F.lit(None).cast("double"))
