"""Document fingerprinting with content-defined chunking.

A rolling gear hash determines chunk boundaries, so an insertion or deletion changes only nearby chunks.
Chunking is normalised as in FastCDC (Xia et al., 2016): a boundary is a quarter as likely before the
normal size and four times as likely after it, which reduces the variance in chunk size.

A fingerprint is the sorted set of a text's chunks, each packed as a digest (high 48 bits) and a length
(low 16 bits). All operations are row-wise and require no shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from hashlib import shake_128
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from assayline.llm.workers import prepare_workers, sanitize_text

_GEAR_TABLE = np.frombuffer(shake_128(b"gears").digest(256 * 4), "<u4")
_HASH_BITS = 32
_LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in UTF-8 bytes. Only a text's last chunk can be shorter than ``shortest``."""

    shortest: int = 16
    normal: int = 64
    longest: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.shortest <= self.normal <= self.longest <= _LENGTH_MASK:
            raise ValueError(f"chunk sizes must ascend within 1..{_LENGTH_MASK}")

    def boundaries(self, content: bytes) -> list[int]:
        """Return the chunk boundary offsets, including 0 and ``len(content)``."""
        hashes = _gear_hashes(content)
        base_threshold = (1 << _HASH_BITS) // self.normal
        strict_candidates, loose_candidates = (
            [*(np.flatnonzero(hashes < threshold) + 1).tolist(), len(content)]
            for threshold in (base_threshold // 4, base_threshold * 4)
        )
        offsets = [0]
        while (start := offsets[-1]) < len(content):
            end = strict_candidates[
                bisect_left(
                    strict_candidates,
                    start + self.shortest,
                    0,
                    len(strict_candidates) - 1,
                )
            ]
            if end > start + self.normal:
                end = min(
                    loose_candidates[
                        bisect_left(loose_candidates, start + self.normal)
                    ],
                    start + self.longest,
                )
            offsets.append(end)
        return offsets

    def chunk_set(self, content: bytes) -> np.ndarray:
        offsets = self.boundaries(content)
        digests = np.array(
            [xxh3_64_intdigest(content[start:end]) for start, end in pairwise(offsets)],
            np.uint64,
        )
        return np.unique(digests.view(np.int64) & ~_LENGTH_MASK | np.diff(offsets))


def fingerprint(
    text: Column | str, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the fingerprint of the full text as ``array<bigint>``. Null or empty text produces an empty array."""
    prepare_workers(SparkSession.active())

    @F.arrow_udf("array<bigint>")
    def chunk_sets(contents: pa.Array) -> pa.Array:
        return pa.array(
            [chunking.chunk_set(content.as_py()) for content in contents],
            pa.list_(pa.int64()),
        )

    return chunk_sets(sanitize_text(text).cast("binary"))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction (0 to 1) of the ``query`` fingerprint's bytes that are in chunks shared with ``reference``.

    Duplicate chunks count once. An empty ``query`` scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    shared_fraction = F.try_divide(
        _chunk_bytes(F.array_intersect(query, reference)), _chunk_bytes(query)
    )
    return F.coalesce(shared_fraction, (F.size(reference) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return F.array_join(
        F.transform(chunks, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
    )


def _chunk_bytes(chunks: Column | str) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("bigint"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )


def _gear_hashes(content: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, vectorised by doubling the window on each pass."""
    hashes = _GEAR_TABLE.take(np.frombuffer(content, np.uint8))
    window = 1
    while window < _HASH_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes
