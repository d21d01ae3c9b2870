"""Sets of hashed word shingles, computed for a batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text whose words are held at once.
SLICE_BYTES = 2 << 20


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser (splitmix64) of ``x``, one hash function per ``seed``."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int):
    """Yield (first text, shingles, bounds) for slices of ``texts``.

    Words are runs without ASCII white space, A-Z lower-cased. Text ``first + i`` has the sorted,
    distinct shingle hashes ``shingles[bounds[i]:bounds[i + 1]]``. A text of fewer than ``width``
    words is one shingle; NULL, or a text without words, has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        # A fresh copy: ascii_lower misplaces the offsets of slices.
        part = pa.concat_arrays([texts.slice(first, last - first), pa.array([""], pa.large_string())])
        lists = pc.ascii_split_whitespace(pc.ascii_lower(part)).slice(0, last - first)
        flat = lists.flatten()
        coded = flat.filter(pc.not_equal(flat, "")).dictionary_encode()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()),
                             np.uint64, len(coded.dictionary))
        words = hashes[coded.indices.to_numpy()]
        filled = np.concatenate([[0], np.cumsum(pc.not_equal(flat, "").to_numpy(zero_copy_only=False))])
        offsets = lists.offsets.to_numpy().astype(np.int64)
        ends = filled[offsets - offsets[0]]
        n_words = np.diff(ends)
        owner = np.repeat(np.arange(len(lists)), n_words)
        place = np.arange(len(words)) - ends[:-1][owner]
        n_shingles = np.where(n_words, np.maximum(1, n_words - width + 1), 0)
        starts = np.flatnonzero(place < n_shingles[owner])
        rolled = np.zeros(len(starts), np.uint64)
        for k in range(width):
            at = starts + k
            inside = at < ends[1:][owner[starts]]
            word = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0)) \
                if len(words) else rolled
            rolled = mixed(rolled ^ word, k)
        of = owner[starts]
        order = np.lexsort((rolled, of))
        rolled, of = rolled[order], of[order]
        new = np.ones(len(rolled), bool)
        new[1:] = (rolled[1:] != rolled[:-1]) | (of[1:] != of[:-1])
        rolled, of = rolled[new], of[new]
        yield first, rolled, np.searchsorted(of, np.arange(len(lists) + 1))
        first = last


def similarity_sketches(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Sketches of ``size`` coordinates, one row per set, by rounds of hashed bin placement.

    In each of the first ``size`` rounds every element of a set falls into one bin, with a value
    that is larger in later rounds; a bin keeps its smallest. In the next ``size`` rounds all
    elements go to one bin after the other. So each bin fills, and a set stops after
    the round that fills its last. Two sets agree in a coordinate with the probability of
    their Jaccard similarity. ``size`` is a power of two; empty sets keep the largest value.
    """
    count = np.diff(bounds)
    sketch = np.full((len(count), size), np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(count)), count)
    elements, shift = shingles, np.uint64(10)
    for turn in range(2 * size):
        if not len(elements):
            break
        hashed = mixed(elements, turn + 100)
        bins = (hashed & np.uint64(size - 1)).astype(np.int64) if turn < size \
            else np.full(len(elements), turn - size)
        value = (np.uint64(turn) << np.uint64(54)) | (hashed >> shift)
        np.minimum.at(sketch.reshape(-1), owner * size + bins, value)
        open_sets = (sketch == np.iinfo(np.uint64).max).any(axis=1)
        stay = open_sets[owner]
        elements, owner = elements[stay], owner[stay]
    return sketch
