"""Token ids of whole texts from the ``tokenizers`` library, word by word.

Most of a corpus is words seen before. A text is cut where the tokenizer cuts it anyway, each
distinct word is encoded once by the library, and the text's ids are put together from its
words' ids. Texts with a cut that depends on its surroundings (runs of white space, special
tokens, rare white space) go to the library whole, so ids always equal the library's own.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words kept per Python process; beyond it the memory of words starts anew.
MAX_WORDS = 1_000_000
#: Bytes of text handled at once.
SLICE_BYTES = 8 << 20

_RARE_SPACE = r"\x00\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_MARK = "\x00"


def _space_led(texts: pa.Array) -> pa.Array:
    """Words with the space before them, and punctuation or a line end after a word apart."""
    cut = pc.replace_substring(texts, " ", _MARK + " ")
    cut = pc.replace_substring_regex(cut, r"([\pL\pN])([^ \x00\pL\pN\pM])", r"\1" + _MARK + r"\2")
    return pc.split_pattern(cut, _MARK)


def _bare(texts: pa.Array) -> pa.Array:
    """Lower-cased words without white space, punctuation after a word apart."""
    cut = pc.replace_substring_regex(texts, r"([0-9A-Za-z\x{e0}-\x{f6}])([^\s\pL\pN\pM])", r"\1 \2")
    return pc.ascii_split_whitespace(pc.ascii_lower(cut))


def _rule(spec: dict):
    """How to cut texts for this tokenizer, and which texts to leave whole; None: all."""
    before, normal = spec.get("pre_tokenizer") or {}, spec.get("normalizer") or {}
    if before.get("type") == "ByteLevel" and before.get("use_regex") \
            and not before.get("add_prefix_space") and not normal:
        return _space_led, rf"<\||[{_RARE_SPACE}]|\s (?:\s|\z)"
    parts = before.get("pretokenizers") or [{}]
    lowers = any(n.get("type") == "Lowercase" for n in normal.get("normalizers", []))
    if parts[0].get("type") == "Split" and parts[0].get("behavior") == "Removed" \
            and parts[0].get("invert") and lowers:
        return _bare, rf"<\||[{_RARE_SPACE}]"
    return None


class WordEncoder:
    """Ids of texts from the ids of their words, each distinct word encoded once."""

    def __init__(self):
        self._forget()

    def words_of(self, texts: pa.Array) -> pa.Array:
        """The words of each text, in order."""
        raise NotImplementedError

    def left_whole(self, texts: pa.Array) -> np.ndarray:
        """Whether each text must be encoded whole."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` in a row, and the number of ids of each."""
        raise NotImplementedError

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, for texts that are left whole."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        ids, counts = self.encode_words(words.to_pylist())
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.words = pa.concat_arrays([self.words, words])

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        lists = self.words_of(texts)
        words = lists.flatten().dictionary_encode()
        known = pc.index_in(words.dictionary, value_set=self.words)
        if known.null_count:
            if len(self.words) + known.null_count > MAX_WORDS:
                self._forget()
                self._learn(words.dictionary)
            else:
                self._learn(words.dictionary.filter(pc.is_null(known)))
            known = pc.index_in(words.dictionary, value_set=self.words)
        word = known.to_numpy()[words.indices.to_numpy()].astype(np.int64)
        sizes = self.starts[word + 1] - self.starts[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[word] - ends[:-1], sizes)]
        bounds = lists.offsets.to_numpy().astype(np.int64)
        return ids, ends[bounds - bounds[0]]

    def encode(self, texts: pa.Array):
        """Yield (first text, ids, bounds) for slices of ``texts``.

        Text ``first + i`` of the slice has ``ids[bounds[i]:bounds[i + 1]]``. NULL is empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(texts):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
            part = texts.slice(first, last - first)
            whole = self.left_whole(part)
            ids, bounds = self._cut(part.filter(pa.array(~whole)))
            if whole.any():
                more, counts = self.encode_texts(part.filter(pa.array(whole)).to_pylist())
                starts, sizes = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                starts[~whole], sizes[~whole] = bounds[:-1], np.diff(bounds)
                starts[whole], sizes[whole] = len(ids) + np.cumsum(counts) - counts, counts
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                ids = np.concatenate([ids, more.astype(np.uint32)])[
                    np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
            yield first, ids, bounds
            first = last


class WordTokenizer(WordEncoder):
    """A tokenizer of the ``tokenizers`` library that remembers the ids of words."""

    def __init__(self, spec: str):
        super().__init__()
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        parsed = json.loads(spec)
        self.rule = _rule(parsed)
        # A special token without the usual marks could hide inside a word.
        if any(not t["content"].startswith("<|") for t in parsed.get("added_tokens", [])):
            self.rule = None

    def words_of(self, texts: pa.Array) -> pa.Array:
        return self.rule[0](texts)

    def left_whole(self, texts: pa.Array) -> np.ndarray:
        if self.rule is None:
            return np.ones(len(texts), bool)
        return pc.match_substring_regex(texts, self.rule[1]).to_numpy(zero_copy_only=False)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.library.encode(words, is_pretokenized=True, add_special_tokens=False)
        of_word = np.fromiter(encoded.word_ids, np.int64, len(encoded))
        return np.array(encoded.ids, np.uint32), np.bincount(of_word, minlength=len(words))

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.library.encode_batch(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(x) for x in found])


@lru_cache(maxsize=2)
def word_tokenizer(spec: str) -> WordTokenizer:
    """The process's own ``WordTokenizer`` for a tokenizer's JSON text."""
    return WordTokenizer(spec)


def tokenizer_text(path: str) -> str:
    """A tokenizer file's JSON, read on Spark's driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
