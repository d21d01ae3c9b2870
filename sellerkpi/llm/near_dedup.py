"""Near-duplicate groups by similarity sketches, banding and exact verification.

Equal shingle sets fold into one class first. Classes that share a band of their sketches are
candidates. In a bucket each class is first compared with a single member, which joins most copies. The
pairs still in different groups then meet in memory, so no pair that a band brings together is
lost, while a bucket of many copies costs a few comparisons per member. Links are confirmed on the
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .components import connected_components
from .shingles import SLICE_BYTES, mixed, shingle_sets, similarity_sketches

#: Coordinates of a sketch, and of one band. A pair of similarity 0.8 shares none of the 42 bands
#: with a probability of 3e-6.
COORDINATES, BAND = 256, 6
#: Pairs whose sketches agree in fewer coordinates than this many standard deviations below the
#: threshold are not compared in full (probability of losing a link: 3e-6).
DEVIATIONS = 4.5
#: Bits that hold the parity of a set's elements. Two sets differ in at least as many elements as
#: their parities differ in bits, so this rules pairs out without ever losing a link.
PARITY = 2_048
#: Members of a bucket that meet in one task, and pairs per member from which on comparing all members with
#: another single one is worth its own pass.
MEET, MANY = 2_000, 1_000

#: Tasks that name the members of one large group.
PARTS = 16

SKETCH = "doc_id long, n_shingles long, content binary, bands array<long>, sketch binary, text_id binary"


def parities(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, whether an odd number of its elements falls on each of ``PARITY`` places, as packed bits."""
    rows = np.zeros((len(bounds) - 1, PARITY // 8), np.uint8)
    place = (mixed(shingles, 3) % np.uint64(PARITY)).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), np.diff(bounds))
    np.bitwise_xor.at(rows.reshape(-1), owner * rows.shape[1] + place // 8, (1 << place % 8).astype(np.uint8))
    return rows


def _text_id() -> Column:
    """A digest of a row's id and text together, by which its text is found again."""
    name = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat(name, F.lit(":"), F.col("text")).cast("binary")))


def sketched(docs: DataFrame, width: int, key: str | None = None) -> DataFrame:
    """Set size, set digest, band keys, and a byte per sketch coordinate with the parity bits, for each row."""
    keys = [key] if key else []

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in shingle_sets(batch.column(1), width):
                values = similarity_sketches(shingles, bounds, COORDINATES)
                bands = np.zeros((len(values), COORDINATES // BAND), np.uint64)
                for k in range(BAND):
                    bands = mixed(bands ^ values[:, k:bands.shape[1] * BAND:BAND], k)
                bands = mixed(bands + np.arange(bands.shape[1], dtype=np.uint64))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles, s))])
                        for s in (1, 2)]
                digest = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
                n = np.diff(bounds)
                filled = [b if n[i] else [] for i, b in enumerate(bands.view(np.int64).tolist())]
                low = np.hstack([mixed(values).astype(np.uint8), parities(shingles, bounds)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(n)), pa.array(n, pa.int64()),
                    pa.array([d.tobytes() for d in digest], pa.binary()),
                    pa.array(filled, pa.list_(pa.int64())),
                    pa.array([r.tobytes() for r in low], pa.binary()),
                    *(c.slice(first, len(n)) for c in batch.columns[2:]),
                ], ["doc_id", "n_shingles", "content", "bands", "sketch", "text_id", *keys])

    return docs.select(F.col("doc_id").cast("long"), "text", _text_id().alias("text_id"), *keys).mapInArrow(
        sketch, ", ".join([SKETCH, *(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)]))


def _unpacked(sketches: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, COORDINATES + PARITY // 8)


def _least_matches(percent: int) -> float:
    """Fewest equal bytes in the sketches of two sets that may be similar enough."""
    expected = percent / 100 + (1 - percent / 100) / 256
    return COORDINATES * expected - DEVIATIONS * np.sqrt(COORDINATES * expected * (1 - expected))


def _agreeing(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether each sketch of ``x`` has enough equal coordinates with the same row of ``y``."""
    return (x[:, :COORDINATES] == y[:, :COORDINATES]).sum(axis=1) >= _least_matches(percent)


def _promising(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose set sizes and sketches allow the wanted similarity."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (_unpacked(batch.column(c).to_pylist()) for c in (2, 3))
                differ = np.bitwise_count(x[:, COORDINATES:] ^ y[:, COORDINATES:]).sum(axis=1, dtype=np.int64)
                close = differ * (100 + percent) <= batch.column(4).to_numpy() * (100 - percent)
                yield batch.select([0, 1]).filter(pa.array(close & _agreeing(x, y, percent)))

    sides = [sketches.select(F.col("node").alias(k), F.col("n_shingles").alias(f"n_{k}"),
                             F.col("sketch").alias(f"sketch_{k}")) for k in ("a", "b")]
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            .select("a", "b", "sketch_a", "sketch_b", F.col("n_a") + F.col("n_b")).mapInArrow(near, "a long, b long"))


def _promising_within(apart: DataFrame, sizes: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """As ``_promising``, for all pairs of one band but different components.

    Members meet in memory, in blocks of about ``MEET`` each, so only promising pairs become rows.
    """

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        ids, component, n, block = (group[c].to_numpy() for c in ("node", "component", "n_shingles", "block"))
        sketch = _unpacked(group["sketch"])
        crossing = group["low"].iloc[0] != group["high"].iloc[0]
        bits = np.unpackbits(sketch[:, COORDINATES:], axis=1).astype(np.float32)
        odd, parts = bits.sum(axis=1), [np.zeros((0, 2), np.int64)]
        for start in range(0, len(ids), 256):
            rows = slice(start, start + 256)
            differ = odd[rows, None] + odd - 2 * (bits[rows] @ bits.T)
            close = (differ * (100 + percent) <= (n[rows, None] + n) * (100 - percent)) \
                & (component[rows, None] != component)
            if crossing:
                close &= block[rows, None] != block
            x, y = np.nonzero(close)
            x += start
            x, y = x[x < y], y[x < y]
            for at in range(0, len(x), 50_000):
                i, j = x[at:at + 50_000], y[at:at + 50_000]
                good = _agreeing(sketch[i], sketch[j], percent)
                parts.append(np.column_stack([np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])])[good])
        return pd.DataFrame(np.concatenate(parts), columns=["a", "b"])

    blocks = F.ceil(F.col("n") / MEET)
    own = F.pmod(F.xxhash64("node"), blocks)
    meeting = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("low"), F.greatest(other, F.col("block")).alias("high"))))
    rows = apart.join(sizes.select("band", "n"), "band").withColumn("block", own).withColumn("at", meeting)
    return rows.join(sketches, "node").select("band", "at.*", "block", "node", "component", "n_shingles", "sketch") \
        .groupBy("band", "low", "high").applyInPandas(meet, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The (a, b) pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = np.cumsum(sum(pc.binary_length(whole.column(c)).to_numpy(zero_copy_only=False) for c in (2, 3)))
            at = end = 0
            while end < whole.num_rows:
                at, end = end, max(end + 1, int(np.searchsorted(sizes, (sizes[end - 1] if end else 0) + SLICE_BYTES, "right")))
                batch = whole.slice(at, end - at)
                keep = np.zeros(batch.num_rows, bool)
                sets = [[s[b[i]:b[i + 1]] for _, s, b in shingle_sets(batch.column(c), width)
                         for i in range(len(b) - 1)] for c in (2, 3)]
                for i, (x, y) in enumerate(zip(*sets)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep[i] = 100 * common >= percent * (len(x) + len(y) - common)
                yield batch.select([0, 1]).filter(pa.array(keep))

    left, right = (texts.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}"))
                   for k in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b") \
        .mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str | None = None) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) that near-duplicate links join.

    Two texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent``/100 or more. Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, NULL if no row reached has one) and kept, one row per row. Of each group exactly one row is
    kept, one with the smallest doc_id. Texts without words, and NULL, are linked with nothing and
    kept. Rows may share an id or have none; each is linked by its own text. ``key`` names a column of
    ``docs`` to return as well; other columns are ignored.
    """
    rows = stored(sketched(docs, width, key).withColumn("node", F.monotonically_increasing_id()), "near-sketches")
    # Each set of shingles is compared once, by one of its rows.
    least = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id", "node")
    classes = rows.where("n_shingles > 0").groupBy("content", "n_shingles").agg(
        F.min("node").alias("class_id"), F.min(least).alias("least"))
    one_each = rows.join(classes.select("class_id"), F.col("node") == F.col("class_id"), "left_semi")
    banded = one_each.select("node", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(centres.drop("n"), "band"), "near-buckets")
    sketches = stored(one_each.select("node", "text_id", "n_shingles", "sketch").join(
        members.select("node").distinct(), "node", "left_semi"), "near-sketches")

    texts = stored(docs.select(_text_id().alias("text_id"), "text").join(
        sketches.select("text_id", "node"), "text_id").dropDuplicates(["text_id"]).select("node", "text"), "near-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(_confirmed(pairs.distinct(), texts, width, percent), "near-links")

    links = confirmed(_promising(members.where("node <> centre").select(
        F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), sketches, percent))
    groups, turn, before = connected_components(links), 0, None
    while True:
        labelled = members.select("band", "node").join(
            groups, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        sizes = stored(labelled.groupBy("band", "component").count().groupBy("band").agg(
            F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("inner"),
            F.count("*").alias("components")).where("components > 1"), "near-buckets")
        waiting, left = sizes.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("inner")) / 2)).first()
        if not waiting:
            break
        apart = stored(labelled.join(sizes.select("band"), "band", "left_semi"), "near-buckets")
        # Another pass with single members pays while there are many pairs and the last one halved them.
        again = left > MANY * waiting and (before is None or 2 * left <= before)
        if again:
            turn, before = turn + 1, left
            centre = apart.groupBy("band").agg(F.min_by(
                F.struct(F.col("node").alias("a"), F.col("component").alias("its")),
                F.xxhash64("node", F.lit(turn))).alias("centre")).select("band", "centre.*")
            pairs = _promising(apart.join(centre, "band").where("component <> its").select(
                F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct(), sketches, percent)
        else:
            pairs = _promising_within(apart, sizes, sketches, percent)
        found = confirmed(pairs)
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links)
        if not again:
            break

    named = classes.join(groups, F.col("class_id") == F.col("node"), "left").select(
        F.col("content").alias("_content"), F.col("n_shingles").alias("_n"), "class_id", "component", "least")
    # A large group's name is given out from several places at once.
    first = named.where("component is not null").groupBy("component").agg(F.min("least").alias("first")) \
        .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    named = named.withColumn("_part", F.pmod(F.xxhash64("class_id"), F.lit(PARTS))).join(
        first, ["component", "_part"], "left").select("_content", "_n", F.coalesce("first", "least").alias("_first"))
    joined = rows.join(named, (F.col("content") == F.col("_content")) & (F.col("n_shingles") == F.col("_n")), "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("_first").isNull(), F.col("doc_id")).otherwise(
        F.col("_first.doc_id")).alias("component_id"),
        F.coalesce(F.col("node") == F.col("_first.node"), F.lit(True)).alias("kept"), *([key] if key else []))
