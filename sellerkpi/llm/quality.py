"""Text quality scores learnt from trusted positives and unlabelled text.

The classifier never sees a negative example. It minimises the non-negative unbiased risk: the loss of
the positives, plus the loss of the unlabelled texts as negatives less the share that the positives
among them cause, which is kept from falling below zero. The class prior, the share of positives among unlabelled
texts, is estimated from the same two samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Most rows of each kind, positive and unlabelled, that the classifier is fitted on.
SAMPLE_ROWS = 20_000
#: Bytes of text described at once. Longer texts are read in parts.
PART_BYTES = 1 << 19

#: Kinds of UTF-8 bytes: other, lower case, upper case, digit, space, line end, then marks.
_KINDS = np.zeros(256, np.uint8)
for _kind, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  b"0123456789", b" \t", b"\n\r", b".,;:", b"!?", b"'\"()-")):
    _KINDS[list(_members)] = _kind + 1
_KINDS[128:] = 9
KINDS = 10
#: Hashed groups of three neighbouring bytes beyond ASCII, which tell texts in other scripts apart.
GRAMS = 16
#: Pairs of neighbouring bytes by kind, groups, then length, word length, repeated words, distinct words.
FEATURES = KINDS * KINDS + GRAMS + 4

_SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_RANDOM = np.random.default_rng(11).integers(0, 2 ** 64, (16, 256), np.uint64)


def _count(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of pairs and groups for each text of a part, and its words as digests with their owners."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    kinds = _KINDS[data]
    inside = owner[1:] == owner[:-1]
    pairs = np.bincount((owner[1:] * (KINDS * KINDS) + kinds[:-1] * np.int32(KINDS) + kinds[1:])[inside],
                        minlength=n * KINDS * KINDS).reshape(n, -1)
    far = data >= 128
    at = np.flatnonzero(far[:-2] & far[1:-1] & far[2:] & (owner[2:] == owner[:-2]))
    group = (_RANDOM[0][data[at]] + _RANDOM[1][data[at + 1]] + _RANDOM[2][data[at + 2]]) % np.uint64(GRAMS)
    groups = np.bincount(owner[at] * GRAMS + group.astype(np.int32), minlength=n * GRAMS).reshape(n, -1)
    black = ~_SPACES[data]
    first = black.copy()
    first[1:] &= ~(black[:-1] & inside)
    starts = np.flatnonzero(first)
    at = np.arange(len(data), dtype=np.int32)
    place = at - np.maximum.accumulate(np.where(first, at, 0))
    digests = np.where(black, _RANDOM[place & 15, data] * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)), np.uint64(0))
    words = np.add.reduceat(digests, starts) if len(starts) else np.empty(0, np.uint64)
    return np.column_stack([pairs, groups]), owner[starts], words


def text_features(texts: pa.Array, part_bytes: int = PART_BYTES) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text; NULL counts as empty. Memory follows ``part_bytes``, not the texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return np.empty((0, FEATURES))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    counts = np.zeros((n, KINDS * KINDS + GRAMS))
    n_words, again, distinct = np.zeros(n), np.zeros(n), np.zeros(n)
    row = 0
    while row < n:
        last = int(np.searchsorted(offsets, offsets[row] + part_bytes, "right")) - 1
        if last > row:
            found, owner, words = _count(data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
            counts[row:last] = found
            n_words[row:last] = np.bincount(owner, minlength=last - row)
            again[row:last] = np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (words[1:] == words[:-1])], minlength=last - row)
            order = np.lexsort((words, owner))
            new = np.ones(len(words), bool)
            new[1:] = (owner[order][1:] != owner[order][:-1]) | (words[order][1:] != words[order][:-1])
            distinct[row:last] = np.bincount(owner[order][new], minlength=last - row)
            row = last
            continue
        # A long text: parts end at white space if there is any, and the next part begins with its last byte.
        start, end, known, before = offsets[row], offsets[row + 1], np.empty(0, np.uint64), None
        while start < end:
            stop = min(start + part_bytes, end)
            if stop < end:
                spaces = np.flatnonzero(_SPACES[data[start + 2:stop]])
                stop = start + 3 + spaces[-1] if len(spaces) else stop
            found, _, words = _count(data[start:stop], np.array([0, stop - start]))
            counts[row] += found[0]
            n_words[row] += len(words)
            again[row] += (words[1:] == words[:-1]).sum() + (len(words) > 0 and before == words[0])
            before = words[-1] if len(words) else before
            known = np.union1d(known, words)
            start = stop - 1 if stop < end else end
        distinct[row] = len(known)
        row += 1
    sizes, some = np.diff(offsets), np.maximum(1, n_words)
    return np.column_stack([np.sqrt(counts / np.maximum(1, sizes)[:, None]), np.log1p(sizes) / 10,
                            np.log1p(sizes / some), again / some, distinct / np.sqrt(some) / 10])


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray, turns: int = 3) -> float:
    """The share of positives among ``unlabelled``, from best bin estimation.

    A classifier learns from one half of the rows to tell the two samples apart. In the other half, the highest scores are nearly all
    positives. So the share sought is what part of the unlabelled rows scores so high, over the same part of the positives,
    at the threshold where this ratio, with its margin of error, is least. Each turn learns anew with the share found last.
    Without rows of both kinds it is 0.5.
    """
    if min(len(positive), len(unlabelled)) < 4:
        return 0.5
    prior = 0.5
    for _ in range(turns):
        weights = fit_positive_unlabelled(positive[::2], unlabelled[::2], prior)
        p, u = (np.sort(x[1::2] @ weights[:-1] + weights[-1]) for x in (positive, unlabelled))
        share_p = 1 - np.arange(len(p)) / len(p)
        share_u = 1 - np.searchsorted(u, p) / len(u)
        margin = np.sqrt(np.log(40) / 2 / len(p)) + np.sqrt(np.log(40) / 2 / len(u))
        best = np.argmin((share_u + margin) / share_p)
        prior = float(min(1.0, share_u[best] / share_p[best]))
    return prior


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 1500, rate: float = 0.02) -> np.ndarray:
    """Weights (the last is the intercept) of least non-negative unbiased risk.

    The loss of a score z is the logistic function of -z. Without rows of both kinds the
    weights are zero but for the intercept, which gives ``prior``.
    """
    width = positive.shape[1]
    weights = np.zeros(width + 1)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    weights[-1] = np.log(prior / (1 - prior))
    if not len(positive) or not len(unlabelled):
        return weights
    both = np.concatenate([positive, unlabelled])
    mean, spread = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = (np.column_stack([(x - mean) / spread, np.ones(len(x))]) for x in (positive, unlabelled))
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        at_p, at_u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (p, u))
        # d/dz of the loss as a negative is s(1-s); as a positive it is the opposite.
        of_p = p.T @ (at_p * (1 - at_p)) / len(p)
        of_u = u.T @ (at_u * (1 - at_u)) / len(u)
        negative_risk = at_u.mean() - prior * at_p.mean()
        gradient = of_u - 2 * prior * of_p if negative_risk >= 0 else prior * of_p - of_u
        gradient = gradient + 1e-4 * np.append(weights[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return np.append(weights[:-1] / spread, weights[-1] - (weights[:-1] * mean / spread).sum())


def quality_scores(docs: DataFrame, labels: DataFrame, training: str = "true",
                   sample_rows: int = SAMPLE_ROWS, key: str | None = None) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text): doc_id, score (0 to 1) and predicted (0 or 1).

    ``labels`` (doc_id, quality) names trusted positives by quality 1; its other rows are not used. ``training`` is an
    SQL condition on doc_id for the rows to learn from. The fit uses at most ``sample_rows`` positive and as many unlabelled
    rows, drawn by a hash of the id; every text is scored. NULL and empty texts are scored like
    any text; repeated rows and NULL ids keep their rows. ``key`` names a column of ``docs`` to return
    as well; other columns are ignored.
    """
    keys = [key] if key else []
    carried = "".join(f", `{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(1)).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary()), *batch.columns[2:]],
                ["doc_id", "features", *keys])

    rows = stored(docs.select(F.col("doc_id").cast("long"), "text", *keys).mapInArrow(
        describe, "doc_id long, features binary" + carried), "quality-features")
    known = labels.select(F.col("doc_id").cast("long"), "quality").where(training).where("quality = 1")

    def sample(some: DataFrame) -> np.ndarray:
        # Rows are drawn where they are, so little more than the sample travels.
        draw = F.pmod(F.xxhash64("doc_id", "features"), F.lit(1 << 30))
        share = min(1.0, 1.1 * sample_rows / max(1, some.count()))
        drawn = some.where(draw < int(share * (1 << 30))).orderBy(draw, "features").limit(sample_rows).select("features").collect()
        return np.frombuffer(b"".join(r[0] for r in drawn), np.float32).reshape(-1, FEATURES)

    positive = sample(rows.join(known.select("doc_id").distinct(), "doc_id", "left_semi"))
    unlabelled = sample(rows.where(training))
    weights = fit_positive_unlabelled(positive, unlabelled, estimated_prior(positive, unlabelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, FEATURES)
            z = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(z), pa.array((z >= 0.5).astype(np.int32)), *batch.columns[2:]],
                ["doc_id", "score", "predicted", *keys])

    return rows.mapInArrow(score, "doc_id long, score double, predicted int" + carried)
