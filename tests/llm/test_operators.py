"""The corpus operators against brute force, the tokenizers' own libraries and exact round trips.

All texts are made up for the tests.
"""

import collections
import hashlib
import os
import re
import textwrap
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from sellerkpi.llm.common import stored
from sellerkpi.llm.exact_dedup import exact_duplicates
from sellerkpi.llm.id_files import KeyIndex, Shard, read_id_files, write_id_files
from sellerkpi.llm.licences import TEMPLATES, Templates, scan_licences, words_of
from sellerkpi.llm.near_dedup import near_duplicates, parities
from sellerkpi.llm.neighbours import nearest_neighbours
from sellerkpi.llm.packing import pack_documents, plan_packs
from sellerkpi.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from sellerkpi.llm.quality import quality_scores, text_features
from sellerkpi.llm.sharding import shard_documents, write_shards
from sellerkpi.llm.tokens import WordTokenizer, tokenizer_text
from sellerkpi.session import new_work_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE, WORD, PIECE = (os.path.join(FOLDER, n) for n in
                     ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
ODD = ["", " ", "  a  b ", "a\n\n  b", "It's.. 1,234 ²a", "é éx", "x<|endoftext|> y", "a\0b", "İ'", "漢字 🙂",
       "The the THE.", "word " * 3000, "q" * 5000, "　a\x1cb"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeinost"), rng.integers(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(words, rng.integers(20, 200))) for _ in range(60)]
    near = [t + " ending" for t in texts[:10]] + [t.upper() for t in texts[10:15]] + [t.replace(" ", "\n") for t in texts[15:20]]
    rows = [(i, t, "clash", 7) for i, t in enumerate([*texts, *near, *ODD, None, None, "same", "same"])]
    return spark.createDataFrame([*rows, (None, "no id", "x", 1)], "doc_id long, text string, score string, start int")


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_word_tokenizer_equals_the_library(path):
    library, own = Tokenizer.from_file(path), WordTokenizer(tokenizer_text(path))
    got = {}
    for first, ids, bounds in own.encode(pa.array(ODD)):
        got |= {first + i: ids[bounds[i]:bounds[i + 1]].tolist() for i in range(len(bounds) - 1)}
    assert [got[i] for i in range(len(ODD))] == [library.encode(t, add_special_tokens=False).ids for t in ODD]


def test_pieces_equal_the_library_and_decode(spark, docs):
    library, own = SentencePieceProcessor(model_file=PIECE), PieceEncoder(open(PIECE, "rb").read())
    for first, ids, bounds in own.encode(pa.array(ODD)):
        for i in range(len(bounds) - 1):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == library.encode(ODD[first + i])
    decoded = decode_pieces(encode_pieces(docs, PIECE), PIECE).select("doc_id", "text")
    assert sorted(_rows(decoded), key=str) == sorted(
        _rows(docs.select("doc_id", F.coalesce("text", F.lit("")))), key=str)


def test_pieces_refuse_other_kinds_of_models():
    model = open(PIECE, "rb").read()
    # Field 3 of the second message (the trainer's settings) is the kind of model: 2 is BPE, 1 unigram.
    at = model.rindex(b"\x18\x02")
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceEncoder(model[:at] + b"\x18\x01" + model[at + 2:])


def test_packing_places_every_id_once(docs):
    pieces = pack_documents(docs, BYTE, 128).withColumn("ids_crc32", F.crc32("ids")).collect()
    library = Tokenizer.from_file(BYTE)
    texts = {r["doc_id"]: np.array([*library.encode(r["text"] or "").ids, 0], "<u4") for r in docs.collect()}
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], p["length"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
        ids = texts[p["doc_id"]]
        assert p["doc_tokens"] == len(ids)
        assert np.frombuffer(p["ids"], "<u4").tolist() == ids[p["start"]:p["start"] + p["length"]].tolist()
        assert zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) == p["ids_crc32"]
    assert by_doc.keys() == texts.keys()
    for spans, size in [*((s, len(texts[d])) for d, s in by_doc.items()), *((s, None) for s in by_sequence.values())]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == size if size else end <= 128
    assert sorted(by_sequence) == list(range(len(by_sequence)))


@pytest.mark.parametrize("lengths", [
    [600] * 900, [513] * 7, range(500, 700), [700, 700, 700, 1], [341, 683, 513] * 200, [1024, 1], [1] * 5000, [1010] * 300,
    np.random.default_rng(2).lognormal(5, 1.5, 3000).clip(1, 1024).astype(int)])
def test_packing_plan_pads_little(lengths):
    plan = plan_packs(dict(collections.Counter(map(int, lengths))), 1024)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for length, first, last, start, part, sequence, offset in plan:
        for i in range(last - first):
            pieces[length, first + i].append((start, part))
            sequences[sequence + i].append((offset, part))
    assert len(pieces) == len(lengths) and sorted(sequences) == list(range(len(sequences)))
    for spans, size in [*((s, length) for (length, _), s in pieces.items()), *((s, None) for s in sequences.values())]:
        end = 0
        for start, part in sorted(spans):
            assert start == end
            end += part
        assert end == size if size else end <= 1024
    # Up to a sixty-fourth of each sequence stays empty, and the last one may be short.
    assert len(sequences) <= sum(lengths) / (1024 - 16) + 1


def test_exact_duplicates_ignore_white_space_only(docs):
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0d]", "", r["text"] or "")].append((-len(r["text"] or ""), r["doc_id"]))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, i in g}
    assert set(_rows(exact_duplicates(docs))) == want


def test_shards_are_level_and_slots_have_no_gaps(spark, docs):
    folder = new_work_dir(spark, "shards")
    rows = write_shards(shard_documents(docs, 7), folder).collect()
    assert collections.Counter((r["doc_id"], r["text"]) for r in rows) == \
        collections.Counter((r["doc_id"], r["text"]) for r in docs.collect())
    plan = shard_documents(docs, 7)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # the texts move once
    assert spark.read.parquet(f"{folder}/shard=3").count() == sum(r["shard"] == 3 for r in rows)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(docs, width):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), r["text"] or ""))
        sets[r["doc_id"]] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs, width).collect()}
    assert got.pop(None)[1:] == (None, True)
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_link_each_text_of_a_shared_id(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(5, one), (5, two), (3, one + " end"), (4, two + " end"), (None, three), (None, three + " end"), (7, two), (7, two)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").withColumn("copy", F.col("text")), key="copy")
    assert sorted(((r["copy"][0], r["doc_id"], r["component_id"]) for r in got.collect() if r["kept"]), key=str) == [
        ("a", 3, 3), ("b", 4, 4), ("c", None, None)]


def test_pipeline_tells_rows_apart_that_share_an_id(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, one), (1, one), (1, two), (None, three), (None, three), (None, two), (2, one + " end")]
    folder = new_work_dir(spark, "repeated-rows")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(folder)
    docs = stored(corpus_pipeline.without_copies(spark, spark.read.parquet(folder), ""), "repeated-rows")
    assert sorted(r["text"] for r in docs.collect()) == sorted([one, one + " end", two, three])
    left = corpus_pipeline.without_near_copies(spark, docs, "")
    assert left.columns == ["doc_id", "text"] and sorted(r["text"] for r in left.collect()) == [one, two, three]


def test_id_files_round_trip(spark, docs):
    folder = f"file://{new_work_dir(spark, 'id-files').removeprefix('file:')}"
    size = sum(len((r["text"] or "").encode()) for r in docs.collect())
    assert write_id_files(docs, WORD, folder, 1, size // 3 + 1).count() == 3
    library, start = Tokenizer.from_file(WORD), 0
    got = {r["doc_id"]: r for r in read_id_files(spark, folder).collect()}
    for r in sorted(docs.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"]):
        ids = np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(got[r["doc_id"]]) == (r["doc_id"], start, len(ids), zlib.crc32(ids))
        start += len(ids)
    shard = Shard(folder, "shard-00000")
    key = int(shard.keys[~shard.missing][0])
    assert len(shard.get(key)) == got[key]["n_tokens"] and shard.get(10**12) is None


def test_key_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).permutation(10**6)[:5000].astype(np.int64)
    index = KeyIndex.build(keys, np.arange(5000))
    assert sorted(index._number(keys)) == list(range(5000))
    assert (index.find(keys) == np.arange(5000)).all()


def test_licence_names_and_texts(spark):
    texts = ["", None, "Under the MIT-License and the mit license", "see\n" + TEMPLATES[2][1] + ".", "license to code"]
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["", "", "mit", "bsd", ""]
    assert tuple(rows[2])[1:6] == (8, 2, 2, 6, "mit") and rows[3]["score"] == 1 and rows[1]["n_words"] == 0


def test_licence_texts_are_found_across_line_ends(spark):
    texts = [f"# Copyright 2020 the authors\n#\n{textwrap.indent(textwrap.fill(t, 72), '# ')}\n\nimport this" for _, t in TEMPLATES]
    scattered = " ".join(w + " and so on" * 5 for w in TEMPLATES[0][1].split())
    frame = spark.createDataFrame(list(enumerate([*texts, scattered])), "doc_id long, text string")
    rows = scan_licences(frame).orderBy("doc_id").collect()
    assert [label in r["labels"].split(",") for r, (label, _) in zip(rows, TEMPLATES)] == [True] * len(TEMPLATES)
    assert rows[-1]["labels"] == ""


def test_licence_names_of_a_long_text_are_counted_once(spark):
    text = "é mit license, " * 100_000
    row = scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row)[1:6] == (300_000, 100_000, 1, 299_998, "mit")


def test_licence_texts_come_with_their_places(spark):
    texts = ["Some words. " + text for _, text in TEMPLATES]
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, (label, text) in zip(rows, TEMPLATES):
        # Only the closest of the licences that share their wording.
        assert [tuple(m) for m in row["matches"]] == [(2, 2 + len(words_of(text)), label, 1.0)]


def test_licence_blocks_are_told_apart():
    mit, bsd = words_of(TEMPLATES[0][1]), words_of(TEMPLATES[2][1])
    words = ["the", *mit, *mit[:-3], *mit, "of", *bsd, "x"]
    ends = np.cumsum([1, len(mit), len(mit) - 3, len(mit)]).tolist()
    found = Templates(TEMPLATES, {}, 0.8).matches(words)
    assert [f[:3] for f in found] == [*((a, b, "mit") for a, b in zip(ends, ends[1:])), (ends[-1] + 1, len(words) - 1, "bsd")]
    assert [f[3] == 1 for f in found] == [True, False, True, True]


def test_neighbours_find_nine_of_ten(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((40, 16))[rng.integers(0, 40, 1500)] + 0.5 * rng.standard_normal((1500, 16))
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [None] * 16), (9003, [float("nan")] * 16)]
    frame = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in nearest_neighbours(frame, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        assert len(got[q]) == 5
        hits += len(set(np.argsort(-cosine)[:5]) & set(got[q]))
    assert len(got) == 30 and hits >= 0.9 * 150


def test_quality_on_held_out_rows(spark):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdeinost"), 5)) for _ in range(200)]
    good = [rng.random() < 0.8 for _ in range(600)]
    texts = [(" " if g else "!! ").join(w if g else w.upper() for w in rng.choice(words, 60)) for g in good]
    frame = spark.createDataFrame([*enumerate(texts), (600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    rows = quality_scores(frame, labels, "doc_id % 3 <> 1").collect()
    right = [r["predicted"] == good[r["doc_id"]] for r in rows if r["doc_id"] % 3 == 1 and r["doc_id"] < 600]
    assert len(rows) == 601 and all(0 <= r["score"] <= 1 for r in rows) and np.mean(right) > 0.95


def test_quality_is_learnt_from_positives_alone(spark):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdeinost"), 5)) for _ in range(200)]
    good = [i % 3 > 0 for i in range(900)]
    texts = [" ".join(w if g else w.upper() + "!!" for w in rng.choice(words, 60)) for g in good]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = spark.createDataFrame([(i, 1) for i in range(0, 900, 2) if good[i]], "doc_id long, quality int")
    rows = quality_scores(frame, trusted).collect()
    assert np.mean([r["predicted"] == good[r["doc_id"]] for r in rows]) > 0.95


def test_text_features():
    texts = pa.array([*ODD, None, "春眠不覺曉處處聞啼鳥", "白日依山盡黃河入海流", "one two two " * 400])
    whole = text_features(texts)
    assert np.isfinite(whole).all() and (whole[-2] != whole[-3]).any()
    assert np.allclose(text_features(texts.slice(3), 700)[:, :-3], whole[3:, :-3], atol=0.05)
    assert np.allclose(text_features(texts.slice(len(texts) - 1), 700), whole[-1:])
    tracemalloc.start()
    text_features(pa.array(["a long text of words " * 2_000_000]))
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_pipeline_keeps_columns_named_like_its_key(spark):
    folder = new_work_dir(spark, "clash")
    spark.createDataFrame([(1, "a b", 5), (2, "a  b", 6)], "doc_id long, text string, _row long").write.parquet(folder)
    left = corpus_pipeline.without_copies(spark, spark.read.parquet(folder), "")
    assert left.columns == ["doc_id", "text", "_row"] and left.first()["_row"] == 6


def test_parities_never_differ_in_more_bits_than_the_sets_in_elements():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 2**63, 900).astype(np.uint64)
    for extra in (0, 1, 40, 3_000):
        other = np.concatenate([common, rng.integers(0, 2**63, extra).astype(np.uint64)])
        x, y, empty = parities(np.concatenate([common, other]), np.array([0, 900, 1_800 + extra, 1_800 + extra]))
        assert np.bitwise_count(x ^ y).sum() <= extra
        assert not empty.any()


def test_vector_windows_are_placed_for_all_queries_at_once(monkeypatch):
    """Searches in the sorted projections do not grow in number with the queries, and the nearest are right."""
    import numpy as np

    from sellerkpi.llm.neighbours import PROJECTIONS, search_block

    calls, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *args, **more: calls.append(1) or search(*args, **more))
    vectors, ids = np.random.default_rng(5).standard_normal((400, 16)), np.arange(400)
    found = list(search_block(ids, vectors, ids[:200], vectors[:200], 3))
    assert len(calls) < 100 * PROJECTIONS
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosines = unit[:200] @ unit.T
    cosines[ids[:200], ids[:200]] = -2
    hits = [len({*nearest} & {*np.argsort(-row)[:3]}) for (_, nearest, _), row in zip(found, cosines, strict=True)]
    assert sum(hits) >= 0.9 * 3 * 200
