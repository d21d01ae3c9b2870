"""Encode and decode texts with a SentencePiece BPE model, by suffix-array matching.

The distinct new words of a batch are joined into one text and its suffixes are sorted. A binary
search for every piece of the model finds all places where it occurs. These
places are edges from a start to an end; sorted by position, they are relaxed word by word: of the
edges that join two neighbouring symbols, the best piece is taken first, and the leftmost
among equals, which is the model's own merging order.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .common import text_or_empty
from .tokens import WordEncoder

SPACE, END = "▁", "\0"
#: Characters whose suffixes are sorted together.
BATCH_CHARACTERS = 1 << 19
#: Ids decoded at once.
DECODE_IDS = 1 << 20
#: Words with more characters are relaxed one by one.
LONG_WORD = 64
#: More than the longest piece of a model; an edge's key is its start times this, plus its length.
STRIDE = 1 << 10


def sorted_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``codes``, ordered by their first ``depth`` characters."""
    # Characters are numbered in their order, so that one number holds as many of them as fit.
    seen = np.zeros(int(codes.max()) + 1, bool)
    seen[codes] = True
    number = np.cumsum(seen)[codes]
    bits = int(number.max()).bit_length()
    step = min(depth, 63 // bits)
    key = np.zeros(len(codes), np.int64)
    for i in range(step):
        key <<= bits
        key[:max(0, len(codes) - i)] |= number[i:]
    while step < depth:
        rank = np.unique(key, return_inverse=True)[1].astype(np.int64)
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (len(codes) + 2) + after
        step *= 2
    return np.argsort(key)


def occurrences(codes: np.ndarray, suffixes: np.ndarray, pieces: np.ndarray,
                lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range of ``suffixes`` that starts with each piece (rows of ``pieces``, zero-filled)."""
    padded = np.concatenate([codes, np.zeros(pieces.shape[1], codes.dtype)])
    wanted = np.arange(pieces.shape[1]) < lengths[:, None]
    bounds = []
    for upper in (False, True):
        low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(suffixes))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(suffixes) - 1)
            there = padded[suffixes[middle][:, None] + np.arange(pieces.shape[1])]
            differ = (there != pieces) & wanted
            at = differ.argmax(axis=1)
            rows = np.arange(len(pieces))
            less = np.where(differ.any(axis=1), there[rows, at] < pieces[rows, at], upper)
            searching = low < high
            low = np.where(searching & less, middle + 1, low)
            high = np.where(searching & ~less, middle, high)
        bounds.append(low)
    return bounds[0], bounds[1]


class PieceEncoder(WordEncoder):
    """The pieces of a SentencePiece BPE model, and the words met so far."""

    def __init__(self, model: bytes):
        super().__init__()
        library = SentencePieceProcessor(model_proto=model)
        size = range(library.get_piece_size())
        plain = [i for i in size if not (library.is_control(i) or library.is_unknown(i)
                                         or library.is_byte(i) or library.is_unused(i))]
        texts = [library.id_to_piece(i) for i in plain]
        self.piece_ids = np.array(plain)
        self.scores = [library.get_score(i) for i in size]
        # Equal scores have equal ranks; the best is 0.
        self.ranks = np.unique(-np.array(self.scores), return_inverse=True)[1].astype(np.int64)
        self.lengths = np.array([len(t) for t in texts])
        self.pieces = np.zeros((len(texts), self.lengths.max()), np.uint32)
        for row, text in zip(self.pieces, texts):
            row[:len(text)] = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.bytes = {b: library.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
        self.byte_ids = np.array([self.bytes[b] for b in range(256)])
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        spellings = [values.get(i, library.id_to_piece(i).replace(SPACE, " ").encode()) for i in size]
        self.spelling = np.frombuffer(b"".join(spellings), np.uint8)
        self.spelling_starts = np.concatenate([[0], np.cumsum([len(x) for x in spellings])])
        self.joined = any(re.search(f"[^{SPACE}]{SPACE}", t) for t in texts)
        # Models of other kinds, and those that normalise texts, would get wrong ids.
        probes = [*("".join(texts[i::199]) for i in range(10)), "Ａ ﬁ ½  two  spaces ", "cafe\u0301\tİ"]
        for first, ids, bounds in self.encode(pa.array(probes)):
            for i, probe in enumerate(probes[first:first + len(bounds) - 1]):
                if ids[bounds[i]:bounds[i + 1]].tolist() != library.encode(probe):
                    raise ValueError("the model is not a BPE model that takes texts as they are")

    def words_of(self, texts: pa.Array) -> pa.Array:
        cut = pc.replace_substring(texts, " ", SPACE)
        led = pc.binary_join_element_wise(pa.scalar(SPACE, cut.type), cut,
                                          pa.scalar("", cut.type))
        cut = pc.if_else(pc.equal(cut, ""), cut, led)
        return pc.split_pattern(pc.replace_substring_regex(cut, f"([^{SPACE}]){SPACE}", rf"\1{END}{SPACE}"), END)

    def left_whole(self, texts: pa.Array) -> np.ndarray:
        if self.joined:
            return np.ones(len(texts), bool)
        return pc.match_substring(texts, END).to_numpy(zero_copy_only=False)

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.encode_words([SPACE + t.replace(" ", SPACE) if t else t for t in texts])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        sizes = np.cumsum([len(w) for w in words])
        while first < len(words):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + BATCH_CHARACTERS, "right")))
            for out, part in zip((ids, counts), self._match(words[first:last])):
                out.append(part)
            first = last
        return np.concatenate(ids), np.concatenate(counts)

    def _match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer((END.join(words) + END).encode("utf-32-le"), np.uint32)
        suffixes = sorted_suffixes(codes, self.pieces.shape[1])
        low, high = occurrences(codes, suffixes, self.pieces, self.lengths)
        found = high - low
        first = np.repeat(low - np.concatenate([[0], np.cumsum(found)[:-1]]), found)
        keys = suffixes[first + np.arange(found.sum())] * STRIDE + np.repeat(self.lengths, found)
        order = np.argsort(keys)
        keys, pieces = keys[order], np.repeat(self.piece_ids, found)[order]
        sizes = np.array([len(w) for w in words])
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        long = np.flatnonzero(sizes > LONG_WORD)
        ids, counts = self._relax(codes, starts, np.where(sizes > LONG_WORD, 0, sizes), keys, pieces)
        if not len(long):
            return ids, counts
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i in long:
            own = slice(*np.searchsorted(keys, starts[i:i + 2] * STRIDE))
            edges = dict(zip(keys[own].tolist(), pieces[own].tolist()))
            parts[i] = np.array(self._relax_long(words[i], int(starts[i]), edges))
        return np.concatenate(parts), np.array([len(x) for x in parts])

    def _relax(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray,
               pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join symbols along the edges, in each turn the best and leftmost pair of every word."""
        none = np.iinfo(np.int64).max

        def edge(at: np.ndarray, length: np.ndarray) -> np.ndarray:
            wanted = at * STRIDE + np.minimum(length, STRIDE - 1)
            near = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
            return np.where(keys[near] == wanted, pieces[near], -1) if len(keys) else np.full(len(at), -1)

        def cost(at: np.ndarray, length: np.ndarray) -> np.ndarray:
            piece = edge(at, length)
            return np.where(piece >= 0, self.ranks[piece] << 32 | at, none)

        place = np.arange(len(codes))
        word = np.repeat(np.arange(len(sizes)), np.diff(starts))
        limit = (starts[:-1] + sizes)[word]
        end, before = place + 1, place - 1
        end[place >= limit] = 0
        pair = np.full(len(codes), none)
        inner = np.flatnonzero(place + 1 < limit)
        pair[inner] = cost(inner, np.full(len(inner), 2))
        open_words = np.arange(len(sizes))
        while len(open_words):
            best = np.minimum.reduceat(pair, starts[:-1])[open_words]
            open_words, best = open_words[best < none], best[best < none]
            left = best & 0xFFFFFFFF
            right = end[left]
            stop = end[right]
            end[left], end[right], pair[right], pair[left] = stop, 0, none, none
            on = stop < limit[left]
            before[stop[on]] = left[on]
            pair[left[on]] = cost(left[on], end[stop[on]] - left[on])
            back = before[left]
            on = back >= starts[:-1][open_words]
            pair[back[on]] = cost(back[on], stop[on] - back[on])
        symbols = np.flatnonzero(end)
        piece = edge(symbols, end[symbols] - symbols)
        code = codes[symbols]
        spelt = piece < 0
        width = np.where(spelt, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
        ids = np.repeat(piece, width)
        if spelt.any():
            text = code[spelt].tobytes().decode("utf-32-le").encode()
            ids[np.repeat(spelt, width)] = self.byte_ids[np.frombuffer(text, np.uint8)]
        return ids, np.bincount(word[symbols], width, len(sizes)).astype(np.int64)

    def _relax_long(self, word: str, at: int, edges: dict[int, int]) -> list[int]:
        """As ``_relax`` for one word of any length, with the possible joins in a heap."""
        n, scores, longest = len(word), self.scores, self.pieces.shape[1]
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = []
        for i in range(n - 1):
            piece = edges.get((at + i) * STRIDE + 2)
            if piece is not None:
                waiting.append((-scores[piece], i, i + 2))
        heapq.heapify(waiting)
        while waiting:
            _, left, end = heapq.heappop(waiting)
            middle = ends[left]
            if middle == 0 or middle >= end or ends[middle] != end:
                continue  # one of the two has been joined otherwise
            ends[left], ends[middle] = end, 0
            if end < n:
                before[end] = left
            for a, b in ((before[left], end), (left, ends[end] if end < n else 0)):
                if a >= 0 and 0 < b - a <= longest:
                    piece = edges.get((at + a) * STRIDE + b - a)
                    if piece is not None:
                        heapq.heappush(waiting, (-scores[piece], a, b))
        ids, i = [], 0
        while i < n:
            piece = edges.get((at + i) * STRIDE + ends[i] - i)
            if piece is None:
                ids.extend(self.bytes[b] for b in word[i:ends[i]].encode())
            else:
                ids.append(piece)
            i = ends[i]
        return ids

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of ``ids[bounds[i]:bounds[i + 1]]``: pieces joined, without the first space."""
        sizes = np.diff(self.spelling_starts)[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.spelling[np.arange(ends[-1]) + np.repeat(self.spelling_starts[ids] - ends[:-1], sizes)]
        starts = ends[bounds]
        led = starts[:-1][starts[:-1] < starts[1:]]
        drop = np.zeros(len(flat) + 1, np.int64)
        drop[led[flat[led] == ord(" ")] + 1] = 1
        keep = np.ones(len(flat), bool)
        keep[np.flatnonzero(drop) - 1] = False
        starts = starts - np.cumsum(drop)[starts]
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(starts), pa.py_buffer(flat[keep])])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text encodes to may spell broken characters
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The process's own ``PieceEncoder`` of a model file's content."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ids (array of piece ids) of every text of ``docs`` (doc_id, text).

    NULL and empty texts have no ids. Repeated rows and NULL doc_ids stay as they are; other
    columns are ignored.
    """
    with open(model, "rb") as file:
        content = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(content)
        for batch in batches:
            for first, ids, bounds in encoder.encode(batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(lists)), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Every row of ``encoded`` (doc_id, ids) with its text; NULL ids give the empty text.

    A text's U+2581 characters come back as spaces, which the model cannot tell from them.
    """
    with open(model, "rb") as file:
        content = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(content)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            first = 0
            while first < batch.num_rows:
                done = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, done + DECODE_IDS, "right")))
                part = batch.slice(first, last - first)
                ids = part.column(1).flatten().to_numpy(zero_copy_only=False)
                bounds = np.concatenate([[0], sizes[first:last] - done]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, encoder.decode(ids, bounds)],
                                                 ["doc_id", "ids", "text"])
                first = last

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
