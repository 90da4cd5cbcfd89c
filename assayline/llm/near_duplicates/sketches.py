"""Order MinHash sketches (Marcais et al., 2019) over word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import shake_128
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from assayline.llm.workers import map_texts

_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """LSH scheme with ``tables`` hash permutations, each selecting a text's ``samples`` smallest k-mers in text order.

    A k-mer is a shingle of ``shingle_words`` words, labelled with its occurrence index.
    Texts share a bucket in a table if they sample the same k-mers in the same order. At a similarity of
    0.8 the collision probability is about 0.8^3, so the default tables give a false negative rate below
    one in a million, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    samples: int = 3
    tables: int = 24
    seed: int = 0

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle sequence's 128-bit ``digest`` and its ``buckets``, one per table."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sequences = list(self.shingles(texts))
            digests = pa.array(
                [xxh3_128_digest(sequence.tobytes()) for sequence in sequences],
                pa.binary(),
            )
            buckets = pa.array(
                [self.buckets(sequence) for sequence in sequences], pa.list_(pa.int64())
            )
            return pa.StructArray.from_arrays([digests, buckets], ["digest", "buckets"])

        return map_texts(text, compute_sketches, "digest binary, buckets array<bigint>")

    def kmers(self, text: Column | str) -> Column:
        """Return a struct of all the text's k-mer hashes (``kmers``) and their :func:`parity_bitmap` (``parities``)."""

        def hash_kmers(texts: pa.Array) -> pa.Array:
            hashes = [
                hash_occurrences(sequence).view(np.int64)
                for sequence in self.shingles(texts)
            ]
            fields = [
                pa.array(values, pa.list_(pa.int64()))
                for values in (hashes, list(map(parity_bitmap, hashes)))
            ]
            return pa.StructArray.from_arrays(fields, ["kmers", "parities"])

        return map_texts(
            text, hash_kmers, "kmers array<bigint>, parities array<bigint>"
        )

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle hashes in order. A text that is empty or too short produces a single shingle.

        Words are split on whitespace, lowercased and stripped of surrounding punctuation.
        """
        words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
        encoded_words = words.flatten().dictionary_encode()
        stripped_words = pc.ascii_trim(encoded_words.dictionary, punctuation)
        vocabulary = pc.if_else(
            pc.equal(stripped_words, ""), encoded_words.dictionary, stripped_words
        ).cast(pa.binary())
        vocabulary_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
        )
        word_hashes = vocabulary_hashes[encoded_words.indices.to_numpy()]
        for start, end in pairwise(words.offsets.to_pylist()):
            width = min(self.shingle_words, end - start)
            sequence = np.zeros(end - start - width + 1, np.uint64)
            for position in range(start, start + width):
                sequence = (
                    sequence * _HASH_STEP
                    + word_hashes[position : position + len(sequence)]
                )
            yield sequence

    def buckets(self, sequence: np.ndarray) -> np.ndarray:
        kmers = hash_occurrences(sequence)
        sample_positions = np.empty(
            (self.tables, min(self.samples, len(kmers))), np.int64
        )
        tables_per_batch = max(_HASH_BATCH_SIZE // len(kmers), 1)
        for start in range(0, self.tables, tables_per_batch):
            permuted_hashes = (
                self._orders[start : start + tables_per_batch, None] * kmers
            )
            for sample in range(sample_positions.shape[1]):
                min_positions = sample_positions[
                    start : start + tables_per_batch, sample
                ] = permuted_hashes.argmin(axis=1)
                permuted_hashes[np.arange(len(permuted_hashes)), min_positions] = (
                    ~np.uint64(0)
                )
        bucket_keys = self._orders
        for sampled_kmers in kmers[np.sort(sample_positions, axis=1)].T:
            bucket_keys = bucket_keys * _HASH_STEP + sampled_kmers
        return bucket_keys.view(np.int64)

    @cached_property
    def _orders(self) -> np.ndarray:
        """One odd multiplier per table, which permutes the 64-bit hashes."""
        return np.frombuffer(
            shake_128(str(self.seed).encode()).digest(8 * self.tables), "<u8"
        ) | np.uint64(1)


def hash_occurrences(sequence: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so that repeated shingles become distinct k-mers."""
    sort_indices = np.argsort(sequence, kind="stable")
    sorted_shingles = sequence[sort_indices]
    occurrence_indices = np.empty(len(sequence), np.uint64)
    occurrence_indices[sort_indices] = np.arange(len(sequence)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    combined_hashes = sequence + occurrence_indices * _HASH_STEP
    return (combined_hashes ^ combined_hashes >> np.uint64(29)) * _HASH_STEP


def parity_bitmap(kmers: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each k-mer flips one bit (Sandes et al., 2020), packed into 64-bit words.

    The Hamming distance between two bitmaps is a lower bound on the number of differing k-mers. The width
    is a power of two that grows with the text, so a wider bitmap can be XOR-folded into a narrower one.
    """
    width = max(1 << len(kmers).bit_length(), 64)
    flip_counts = np.bincount((kmers >> 32) % width, minlength=width)
    return np.packbits(flip_counts & 1).view("<i8")
