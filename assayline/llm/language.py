"""Language identification using hyperdimensional computing.

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded by binding its letter
vectors: each is rotated by its position, and the results are multiplied element-wise. A text profile
bundles (sums) its n-gram vectors, and a language prototype bundles the profiles of its training
examples. A text is assigned the language whose prototype has the highest cosine similarity to its profile.

Training and inference each scan the texts once and never shuffle them. Training emits one vector per
task and language.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import shake_128

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.errors import AssaylineError
from assayline.llm.workers import map_texts, prepare_workers, iter_slices, sanitize_text

UNDETERMINED = "und"
# Prototypes are sent to every task, so reject label columns with more distinct values than this.
MAX_LANGUAGES = 8192

_SEPARATOR = ord(" ")
_NGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ProfileSpace:
    """Encodes n-grams of length ``order`` (at least 2) as vectors of length ``dimensions`` (a multiple of 8)."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def bundle(self, texts: list[str], group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles by zero-based group ID, returning one vector per group.

        Each n-gram is weighted by the rounded square root of its count in the text, so a repeated word
        does not dominate. Integer weights keep the sums independent of row order.
        """
        bundles = np.zeros((group_ids.max() + 1, self.dimensions), np.float32)
        ngrams, ngram_ids, text_ids, counts = self._count_grams(texts)
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        letter_vectors = np.array(
            [self._letter_bits(code_point) for code_point in alphabet.tolist()],
            np.uint8,
        )
        weights = np.rint(np.sqrt(counts))
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            ngram_vectors = self._bind(
                letter_vectors, letter_ids[start : start + _NGRAM_BATCH_SIZE]
            )
            batch_slice = slice(
                *np.searchsorted(ngram_ids, [start, start + len(ngram_vectors)])
            )
            flat_indices = (
                group_ids[text_ids[batch_slice]] * len(ngram_vectors)
                + ngram_ids[batch_slice]
                - start
            )
            group_weights = np.bincount(
                flat_indices, weights[batch_slice], len(bundles) * len(ngram_vectors)
            )
            bundles += (
                group_weights.reshape(len(bundles), -1).astype(np.float32)
                @ ngram_vectors
            )
        return bundles.astype(np.int64)

    def _letter_bits(self, code_point: int) -> np.ndarray:
        return np.frombuffer(
            shake_128(f"{self.seed}:{code_point}".encode()).digest(
                self.dimensions // 8
            ),
            np.uint8,
        )

    def _bind(self, letter_vectors: np.ndarray, letter_ids: np.ndarray) -> np.ndarray:
        """Encode each row of letter IDs as an n-gram vector. XOR on packed sign bits is multiplication."""
        rotated = [
            np.roll(letter_vectors[letter_ids[:, position]], position, axis=1)
            for position in range(self.order)
        ]
        sign_bits = np.unpackbits(np.bitwise_xor.reduce(rotated), axis=1).view(np.int8)
        return (1 - 2 * sign_bits).astype(np.float32)

    def _count_grams(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbols of each distinct n-gram, then n-gram ID, text ID and count arrays sorted by n-gram ID."""
        symbols, text_ids = self._symbols(texts)
        starts = np.flatnonzero(
            text_ids[: 1 - self.order] == text_ids[self.order - 1 :]
        )
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(self.order):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + symbols[position:][starts]
        ngram_ids, unique_hashes = pd.factorize(hashes)
        ngram_starts = np.empty(len(unique_hashes), np.int64)
        ngram_starts[ngram_ids] = starts
        flat_indices, counts = np.unique(
            ngram_ids * len(texts) + text_ids[starts], return_counts=True
        )
        return (
            symbols[ngram_starts[:, None] + np.arange(self.order)],
            *np.divmod(flat_indices, len(texts)),
            counts,
        )

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercase code points with one separator between words, and the text ID of each.

        The padding is one symbol shorter than an n-gram, so a text has n-grams if and only if it has a letter.
        """
        padded = "".join(f" {text}{' ' * (self.order - 1)}" for text in texts)
        symbols = _symbol_table()[np.frombuffer(padded.encode("utf-32-le"), np.uint32)]
        lengths = np.array([len(text) + self.order for text in texts])
        ends = np.cumsum(lengths)
        keep_mask = symbols != _SEPARATOR
        keep_mask[1:] |= symbols[:-1] != _SEPARATOR
        keep_mask[ends - lengths] = True
        keep_mask[ends[:, None] - np.arange(1, self.order - 1)] = True
        return (
            symbols[keep_mask],
            np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[keep_mask],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with one row of ``prototypes`` per entry in ``languages``."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Classify the full text, returning a struct of ``lang`` and ``score`` (cosine similarity clipped to 0..1).

        Ties are broken by language name in code point order. Returns ``und`` with score 0 if the text
        is null or has no letters, or if the model has no languages.
        """
        return map_texts(text, self._closest, "lang string, score double")

    def _closest(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = self.space.bundle(texts.to_pylist(), np.arange(len(texts)))
            has_letters = profiles.any(axis=1)
            similarities = _cosine_similarities(
                profiles[has_letters].astype(float), self.prototypes
            )
            labels[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def fit_languages(
    examples: DataFrame,
    text: str = "text",
    lang: str = "lang",
    space: ProfileSpace = ProfileSpace(),
) -> LanguageModel:
    """Fit one prototype per language by summing the profiles of its examples.

    Examples with a null language or no letters are ignored, and duplicates count once per
    occurrence. Empty input produces a model with no languages.
    """
    prepare_workers(examples.sparkSession)
    labelled_df = examples.select(
        F.col(lang).alias("lang"), sanitize_text(text).alias("text")
    ).dropna(subset="lang")
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise AssaylineError(
            f"column {lang} has over {MAX_LANGUAGES} values, so it does not hold languages"
        )

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        profile_sums = defaultdict(int)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                labels = batch["lang"][row_slice].dictionary_encode()
                bundles = space.bundle(
                    batch["text"][row_slice].to_pylist(), labels.indices.to_numpy()
                )
                for language, vector in zip(labels.dictionary.to_pylist(), bundles):
                    profile_sums[language] += vector
        for language, vector in profile_sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    prototypes_df = (
        labelled_df.mapInArrow(
            sum_profiles_by_language, "lang string, vector array<bigint>"
        )
        .select("lang", F.posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"])
    )
    prototypes = dict(sorted(prototypes_df.collect()))
    return LanguageModel(
        space, tuple(prototypes), np.array(list(prototypes.values()), float)
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@cache
def _symbol_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to the separator."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _SEPARATOR for char in characters),
        np.uint32,
    )
