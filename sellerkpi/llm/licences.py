"""Find licence names and licence texts in documents.

Names are found as phrases. Licence texts are found by an exact set-similarity join of text blocks
with templates. A block is any run of words, across line ends, that is at most 1 / ``THRESHOLD`` times as long
as the template; it matches if it holds at least ``THRESHOLD`` of the template's distinct words.
Words are ordered by how many documents of the corpus use them, rarest first. A matching
block must then hold a word of the template's short prefix, behind which enough words remain. So only
the surroundings of such words are looked at, and only those with enough of the template's words in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import SLICE_BYTES

#: Names to find as consecutive words, and the label that each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening or granting sentences of common licences, in their published wording.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice "
            "appear in all copies"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
               "except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under the Creative Commons Attribution 4.0 International License"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the "
             "GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU Affero General Public License as published by the Free Software Foundation"),
    ("cc0", "To the extent possible under law, the author(s) have dedicated all copyright and related and "
            "neighboring rights to this software to the public domain worldwide"),
]
#: Least share of a template's words that a block must hold.
THRESHOLD = 0.8

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_NAMES = re.compile("|".join(
    rf"(?<![^\x00-\x2F\x3A-\x60\x7B-\x7F])({(_GAP + '+').join(p.split())})(?![^\x00-\x2F\x3A-\x60\x7B-\x7F])" for p in PHRASES))

_MATCH = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("share", pa.float64())])
RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, matches array<struct<first: long, last: long, label: string, share: double>>")


def words_of(text: str) -> list[str]:
    """The words of a text: runs of 0-9, a-z and characters beyond ASCII, A-Z lower-cased."""
    return _WORD.findall(text.translate(_LOWER))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
    """Lower-cased texts with every gap between words as one space or, at a line end, a newline."""
    texts = pc.fill_null(batch.column(batch.num_columns - 1).cast(pa.large_string()), "")
    sizes, first = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        plain = pc.replace_substring_regex(texts.slice(first, last - first), r"[\x00-\x09\x0b-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
        yield first, pc.ascii_lower(plain)
        first = last


class Templates:
    """The prefix index of the templates under a global word order."""

    def __init__(self, templates: list[tuple[str, str]], frequency: dict[str, int], threshold: float):
        self.rows, self.prefix = [], {}
        for label, text in templates:
            counts = Counter(words_of(text))
            words = sorted(counts, key=lambda w: (frequency.get(w, 0), w))
            needed = math.ceil(threshold * len(words) - 1e-9)
            for word in words[:len(words) - needed + 1]:
                self.prefix.setdefault(word, []).append(len(self.rows))
            self.rows.append((label, counts, needed, math.ceil(counts.total() / threshold - 1e-9)))
        self.probe = "|".join(sorted(map(re.escape, self.prefix), key=len, reverse=True))

    def matches(self, words: list[str]) -> list[tuple[int, int, str, float]]:
        """The blocks of ``words`` that hold a template, in order.

        Each is (first word, word after the last, label, share of the template's words held). Blocks of
        one template do not overlap.
        """
        near, found = {}, []
        for at, word in enumerate(words):
            for row in self.prefix.get(word, ()):
                near.setdefault(row, []).append(at)
        for row, places in near.items():
            label, counts, needed, longest = self.rows[row]
            areas = []
            for at in places:
                low, high = max(0, at - longest + 1), min(len(words), at + longest)
                if high - low >= needed and len(counts.keys() & set(words[low:high])) >= needed:
                    if areas and low <= areas[-1][1]:
                        areas[-1][1] = high
                    else:
                        areas.append([low, high])
            for low, high in areas:
                found += [(first, last, label, held / len(counts))
                          for first, last, held in _blocks(words, low, high, counts, needed, longest)]
        return sorted(found)


def closest(matches: list[tuple[int, int, str, float]]) -> list[tuple[int, int, str, float]]:
    """Of ``matches`` that overlap, the one that holds the largest share of its template, then the longest."""
    kept = []
    for match in matches:
        if not kept or match[0] >= kept[-1][1]:
            kept.append(match)
        elif (match[3], match[1] - match[0]) > (kept[-1][3], kept[-1][1] - kept[-1][0]):
            kept[-1] = match
    return kept


def _blocks(words: list[str], low: int, high: int, counts: Counter, needed: int,
            longest: int) -> Iterator[tuple[int, int, int]]:
    """(first word, word after the last, distinct words held) of the matching blocks in ``words[low:high]``.

    Of overlapping blocks the one that holds most words stays, then the one closest to the template's length.
    """
    start, stop, best = low, high, None
    while start < stop:
        seen, held, covered = Counter(), 0, 0
        for at in range(start, min(start + longest, high) if words[start] in counts else start):
            word = words[at]
            if word in counts:
                seen[word] += 1
                held += seen[word] == 1
                covered += seen[word] <= counts[word]
                if held >= needed:
                    if best is None:
                        stop = min(stop, start + longest)
                    best = max(best or (0,), (held, covered, start - at, -start))
        start += 1
        if start == stop and best:
            held, _, length, first = best
            first, last = -first, -first - length + 1
            yield from _blocks(words, low, first, counts, needed, longest)
            yield first, last, held
            low = start = last
            stop, best = high, None


def word_frequencies(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many texts of ``docs`` each of ``words`` occurs; the result is as short as ``words``."""
    wanted = pa.array(sorted(words), pa.large_string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, texts in _slices(batch):
                lists = pc.ascii_split_whitespace(texts)
                at = pc.index_in(lists.flatten(), value_set=wanted)
                owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                known = at.is_valid().to_numpy(zero_copy_only=False)
                pairs = np.unique(owner[known].astype(np.int64) * len(wanted) + at.drop_null().to_numpy())
                total += np.bincount(pairs % len(wanted), minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([wanted.cast(pa.string()), pa.array(total)], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counted.collect()}


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Licence findings for every text of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of all ``PHRASES``), first_word and last_word (smallest and
    largest word number at which one starts, else NULL), base_labels, labels (also those of
    templates; sorted, joined by commas, empty if none), score (1 for a name, else the largest
    share of a template's words held by a block, 0 if none matches) and matches: the blocks, each with
    its first word, the word after its last, its label and that share. Licences share much of their wording, so
    of overlapping blocks the closest one counts. NULL counts as the
    empty text; repeated rows and NULL ids keep their rows; other columns are ignored.
    """
    frequency = word_frequencies(docs, {w for _, t in templates for w in words_of(t)})
    index = Templates(templates, frequency, threshold)
    labels = list(PHRASES.values())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, texts in _slices(batch):
                counts = pc.list_value_length(pc.ascii_split_whitespace(texts))
                # Empty strings at either end of a text are no words.
                edges = [pc.and_(pc.match_substring_regex(texts, e), pc.greater(pc.binary_length(texts), 0))
                         for e in (r"^\s", r"\s$")]
                blank = pc.match_substring_regex(texts, r"^\s*$")
                counts = np.where(blank.to_numpy(zero_copy_only=False), 0, counts.to_numpy()
                                  - sum(e.to_numpy(zero_copy_only=False).astype(int) for e in edges))
                named = pc.match_substring_regex(texts, r"license|cc\s+by").to_numpy(zero_copy_only=False)
                likely = pc.match_substring_regex(texts, index.probe).to_numpy(zero_copy_only=False) \
                    if index.probe else np.zeros(len(texts), bool)
                rows = []
                for i in range(len(texts)):
                    base, matches, places = set(), [], []
                    if named[i] or likely[i]:
                        text, before, done = texts[i].as_py(), 0, 0
                        for hit in _NAMES.finditer(text) if named[i] else ():
                            before, done = before + len(_WORD.findall(text, done, hit.start())), hit.start()
                            places.append(before)
                            base.add(labels[hit.lastindex - 1])
                        if likely[i]:
                            matches = closest(index.matches(_WORD.findall(text)))
                    rows.append((int(counts[i]), len(places), min(places, default=None), max(places, default=None),
                                 ",".join(sorted(base)), ",".join(sorted(base | {m[2] for m in matches})),
                                 1.0 if base else max((m[3] for m in matches), default=0.0),
                                 [dict(zip(("first", "last", "label", "share"), m)) for m in matches]))
                columns = list(zip(*rows))
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(_MATCH)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
                     "matches"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, RESULT)
