"""Token ids in raw binary files, with keyed access through a minimal perfect hash.

Documents go to shards by ascending id. A shard is two files: ``.ids``, the ids of its documents one
after the other as little-endian unsigned 16- or 32-bit numbers, and ``.idx``, which maps a
document's key to its place in constant time. Files are written under a name of their
own and then renamed, so a task that runs twice leaves one whole file.

The folder is a URI that every executor can write to, such as a mounted share, HDFS or an object
store that ``pyarrow.fs`` knows.
"""

from __future__ import annotations

import io
import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shingles import mixed
from .tokens import tokenizer_text, word_tokenizer

SHARD = "shard int, file string, n_docs long, n_ids long"
#: Bytes of text whose ids one shard holds on average.
SHARD_BYTES = 64 << 20
#: Bytes of ids read at once when a whole shard is read.
READ_BYTES = 16 << 20


class KeyIndex:
    """A minimal perfect hash from distinct 64-bit keys to 0..n-1, with fingerprints.

    Each level hashes the keys left over into twice as many bits and keeps those that are alone;
    a key's number is the count of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray], prints: np.ndarray, places: np.ndarray):
        self.levels, self.prints, self.places = levels, prints, places
        self.before = [np.concatenate([[0], np.cumsum(bits)]) for bits in levels]
        self.base = np.cumsum([0, *(b[-1] for b in self.before)])

    @classmethod
    def build(cls, keys: np.ndarray, places: np.ndarray) -> KeyIndex:
        """Index distinct ``keys``; ``places`` is what a look-up returns for each."""
        rest, levels = keys.view(np.uint64), []
        while len(rest):
            bits = np.bincount((mixed(rest, len(levels)) % np.uint64(2 * len(rest))).astype(np.int64),
                               minlength=2 * len(rest)) == 1
            at = (mixed(rest, len(levels)) % np.uint64(len(bits))).astype(np.int64)
            levels.append(bits)
            rest = rest[~bits[at]]
        index = cls(levels, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64))
        number = index._number(keys)
        index.prints[number] = mixed(keys.view(np.uint64), 99).astype(np.uint32)
        index.places[number] = places
        return index

    def _number(self, keys: np.ndarray) -> np.ndarray:
        number = np.full(len(keys), -1)
        for level, bits in enumerate(self.levels):
            at = (mixed(keys.view(np.uint64), level) % np.uint64(len(bits))).astype(np.int64)
            here = (number < 0) & bits[at]
            number[here] = self.base[level] + self.before[level][at[here]]
        return number

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 where its fingerprint is not stored."""
        number = self._number(keys)
        known = number >= 0
        known[known] = self.prints[number[known]] == mixed(keys[known].view(np.uint64), 99).astype(np.uint32)
        places = np.full(len(keys), -1)
        places[known] = self.places[number[known]]
        return places


def _index_bytes(keys: np.ndarray, missing: np.ndarray, sizes: np.ndarray, width: int) -> bytes:
    first = np.flatnonzero(~missing)
    distinct, at = np.unique(keys[first], return_index=True)
    index = KeyIndex.build(distinct, first[at])
    buffer = io.BytesIO()
    np.savez(buffer, keys=keys, missing=missing, offsets=np.concatenate([[0], np.cumsum(sizes)]),
             width=width, prints=index.prints, places=index.places,
             sizes=np.array([len(b) for b in index.levels], np.int64),
             bits=np.packbits(np.concatenate([np.zeros(0, bool), *index.levels])))
    return buffer.getvalue()


class Shard:
    """One shard's files, opened for keyed access."""

    def __init__(self, folder: str, file: str):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.path = f"{root}/{file}"
        with self.store.open_input_file(f"{self.path}.idx") as stream:
            data = np.load(io.BytesIO(stream.read()))
        self.keys, self.missing, self.offsets = data["keys"], data["missing"], data["offsets"]
        self.type = np.dtype(f"<u{int(data['width'])}")
        ends = np.cumsum(data["sizes"])
        bits = np.unpackbits(data["bits"])[:ends[-1] if len(ends) else 0].astype(bool)
        self.index = KeyIndex(np.split(bits, ends[:-1]) if len(ends) else [], data["prints"], data["places"])
        self.payload = self.store.open_input_file(f"{self.path}.ids")

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` to before ``last`` of the payload."""
        width = self.type.itemsize
        return np.frombuffer(self.payload.read_at(int(last - first) * width, int(first) * width), self.type)

    def get(self, doc_id: int) -> np.ndarray | None:
        """The ids of one document, None if the shard lacks it; of repeated ids, the first row's."""
        at = int(self.index.find(np.array([doc_id], np.int64))[0])
        return None if at < 0 else self.read(self.offsets[at], self.offsets[at + 1])


def write_id_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text), each text's followed by ``end_id``, to ``folder``.

    Returns the list of shards, which is also kept in ``folder``. There are as many as give each about
    ``shard_bytes`` bytes of text. NULL counts as the empty text, whose only id is ``end_id``. Rows without an id
    come first and are reached by reading their shards through. Repeated ids are all kept; different texts of one id
    may lie in neighbouring shards. Other columns are ignored.
    """
    spec = tokenizer_text(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_tokenizer(spec), TaskContext.get().partitionId()
        width = 2 if max(end_id, encoder.library.get_vocab_size() - 1) < 1 << 16 else 4
        store, root = fs.FileSystem.from_uri(folder)
        name, own = f"{root}/shard-{number:05d}", uuid.uuid4().hex
        keys, missing, sizes = [np.zeros(0, np.int64)], [np.zeros(0, bool)], [np.zeros(0, np.int64)]
        with store.open_output_stream(f"{name}.{own}.ids") as stream:
            for batch in batches:
                column = batch.column(0)
                keys.append(column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
                missing.append(column.is_null().to_numpy(zero_copy_only=False))
                for _, ids, bounds in encoder.encode(batch.column(1)):
                    stream.write(np.insert(ids, bounds[1:], end_id).astype(f"<u{width}").tobytes())
                    sizes.append(np.diff(bounds) + 1)
        keys, missing, sizes = map(np.concatenate, (keys, missing, sizes))
        with store.open_output_stream(f"{name}.{own}.idx") as stream:
            stream.write(_index_bytes(keys, missing, sizes, width))
        for kind in ("ids", "idx"):
            store.move(f"{name}.{own}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"shard": pa.array([number], pa.int32()), "file": [name.rsplit("/", 1)[1]],
                                          "n_docs": [len(keys)], "n_ids": [int(sizes.sum())]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(max(1, math.ceil(size / shard_bytes)), *order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, SHARD).write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(SHARD).parquet(f"{folder}/shards")


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over its ids as little-endian
    unsigned 32-bit numbers. Each document is found through its shard's index.
    """
    shards = spark.read.schema(SHARD).parquet(f"{folder}/shards")
    # One row per file, so the running sum over all of them stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, start in zip(frame["file"], frame["start"]):
                shard = Shard(folder, file)
                at = np.arange(len(shard.keys))
                keyed = ~shard.missing
                found = shard.index.find(shard.keys[keyed])
                # Rows that repeat an id follow the one that the index names.
                first = np.searchsorted(shard.keys[keyed], shard.keys[keyed]) + shard.missing.sum()
                if not np.array_equal(found, first):
                    raise ValueError(f"{file}: the index does not match its documents")
                step = max(1, READ_BYTES // shard.type.itemsize)
                low = 0
                while low < len(at):
                    high = max(low + 1, int(np.searchsorted(shard.offsets, shard.offsets[low] + step, "right")) - 1)
                    ids = shard.read(shard.offsets[low], shard.offsets[high]).astype("<u4")
                    cuts = shard.offsets[low:high + 1] - shard.offsets[low]
                    yield pd.DataFrame({
                        "doc_id": pd.array(np.where(shard.missing[low:high], 0, shard.keys[low:high]), "Int64"),
                        "start": start + shard.offsets[low:high], "n_tokens": np.diff(cuts),
                        "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])],
                    }).assign(doc_id=lambda f, m=shard.missing[low:high]: f["doc_id"].mask(m))
                    low = high

    n = max(1, shards.count())
    return shards.repartition(n, "shard").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
