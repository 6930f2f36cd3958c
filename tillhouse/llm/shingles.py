"""Build word shingle sets for a batch of texts.

ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than the shingle width produces
a single shingle of all its words, and a text with no words produces none.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64, start_offsets


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored as one flat array of members, plus the size of each set."""

    members: np.ndarray
    sizes: np.ndarray


def hash_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return shingles as 64-bit hashes that are stable across batches."""
    words, counts = _split_words(texts)
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    return _build_shingle_sets(
        hashes[words.indices.to_numpy()],
        counts,
        width,
        lambda prefix, word: mix64(prefix * GOLDEN_GAMMA + word),
    )


def dictionary_encode_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return shingles as collision-free dictionary codes, comparable only within this batch."""
    words, counts = _split_words(texts)

    def encode_pairs(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
        pairs = prefix.astype(np.int64) * (len(words.dictionary) + 1) + word
        return pa.array(pairs).dictionary_encode().indices.to_numpy()

    return _build_shingle_sets(
        words.indices.to_numpy() + 1, counts, width, encode_pairs
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, dictionary-encoded, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    # Splitting a text with no words yields a single empty string.
    has_words = pc.not_equal(pc.list_element(word_lists, 0), "")
    counts = (
        pc.if_else(has_words, pc.list_value_length(word_lists), 0)
        .to_numpy()
        .astype(np.int64)
    )
    return word_lists.filter(has_words).flatten().dictionary_encode(), counts


def _build_shingle_sets(
    words: np.ndarray,
    counts: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> ShingleSets:
    """Reduce each word window to one value and deduplicate per text. Short texts are padded with 0 (no word)."""
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    words = np.insert(words, np.repeat(np.cumsum(counts), padding), 0)
    counts = counts + padding
    windows = words
    for step in range(1, width):
        windows = combine(windows[:-1], words[step:])

    sets = []
    for start, count in zip(
        start_offsets(counts).tolist(),
        np.maximum(counts - width + 1, 0).tolist(),
        strict=True,
    ):
        shingles = np.sort(windows[start : start + count])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return ShingleSets(
        np.concatenate(sets), np.array([len(members) for members in sets])
    )
