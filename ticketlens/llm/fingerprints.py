"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an insertion moves only the cuts
near it.  Up to the usual chunk size a strict condition applies and beyond it a loose one, which
keeps the lengths close together.  A fingerprint is the set of chunk digests with their lengths;
the share of common bytes tells how far one text is contained in the other.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

SHORTEST, USUAL, LONGEST = 16, 48, 256  # bytes of a chunk
STRICT_BITS, LOOSE_BITS = 8, 4
GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """End offsets of the chunks of ``data``; none for an empty text."""
    size = len(data)
    if not size:
        return []
    gear = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # sums over 1, 2, 4, ... bytes become sums over twice as many
        wider = gear.copy()
        wider[step:] += gear[:-step] << np.uint32(step)
        gear = wider
    loose_at = np.flatnonzero(gear < 1 << (32 - LOOSE_BITS))
    strict = (loose_at[gear[loose_at] < 1 << (32 - STRICT_BITS)] + 1).tolist() + [size]
    loose = (loose_at + 1).tolist() + [size]
    ends, start = [], 0
    while size - start > SHORTEST:
        end = strict[bisect_left(strict, start + SHORTEST)]
        if end > start + USUAL:
            end = min(loose[bisect_left(loose, min(start + USUAL, size))], start + LONGEST)
        ends.append(end)
        start = end
    if start < size:
        ends.append(size)
    return ends


def fingerprint(text: str | None) -> str:
    """Sorted hexadecimal chunk entries, 12 digits of digest and 4 of length each; '' for no text."""
    data = (text or "").encode()
    start, entries = 0, set()
    for end in chunk_ends(data):
        entries.add(xxhash.xxh3_64_intdigest(data[start:end]) >> 16 << 16 | end - start)
        start = end
    return np.array(sorted(entries), ">u8").tobytes().hex()


def containment(left: str, right: str) -> float:
    """Common bytes over the bytes of the shorter chunk set, 0 to 1; two empty texts count as equal."""
    if left == right:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u8").astype(np.uint64) for x in (left, right))
    least = min((a & np.uint64(0xFFFF)).sum(), (b & np.uint64(0xFFFF)).sum())
    common = (np.intersect1d(a, b, assume_unique=True) & np.uint64(0xFFFF)).sum()
    return float(common / least) if least else 0.0


@F.pandas_udf(StringType())
def text_fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each whole text; null counts as empty."""
    return texts.map(fingerprint, na_action=None)


@F.pandas_udf(DoubleType())
def fingerprint_containment(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([containment(a, b) for a, b in zip(left, right)], dtype="float64")
