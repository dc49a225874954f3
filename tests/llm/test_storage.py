"""Packing, archives and shards: exact round trips and balance."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from conftest import MEDIUM
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import packing, shards, warc


def test_packed_sequences_hold_every_token(spark):
    docs = spark.read.parquet(f"{MEDIUM}/documents.parquet").select("doc_id", "text").limit(300).collect()
    rows = [(r.doc_id, r.text, 5) for r in docs] + [(9001, None, 5), (9002, "", 5), (9003, "word " * 20_000, 5), (9004, "a<|endoftext|>b", 5)]
    got = packing.pack(spark, spark.createDataFrame(rows, "doc_id long, text string, length int")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, used = defaultdict(dict), defaultdict(list)
    for r in got:
        pieces[r.doc_id][r.start] = r
        used[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text, _ in rows:
        ids = [t for _, p in sorted(pieces[i].items()) for t in p.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p.doc_tokens == len(ids) for p in pieces[i].values())
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    assert len(used) * packing.SEQUENCE < 1.05 * sum(r.length for r in got)


def test_packing_no_documents_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert packing.pack(spark, spark.createDataFrame([], schema)).count() == 0
    got = packing.pack(spark, spark.createDataFrame([(1, "same")] * 50 + [(None, "same")], schema)).collect()
    assert len(got) == 51 and len({(r.sequence_id, r.offset) for r in got}) == 51


def test_first_fit_matches_a_plain_scan():
    lengths = np.random.default_rng(4).integers(1, 2049, 400)
    bins, offsets = packing.first_fit_decreasing(lengths)
    free = []
    for i in np.argsort(-lengths, kind="stable"):
        k = next((k for k, f in enumerate(free) if f >= lengths[i]), len(free))
        if k == len(free):
            free.append(packing.SEQUENCE)
        assert (bins[i], offsets[i]) == (k, packing.SEQUENCE - free[k])
        free[k] -= lengths[i]


def test_archive_round_trip(spark, tmp_path):
    big, small = "é" * 600, "tiny"
    rows = [(1, "http://a/", big), (2, "http://b/", big), (3, "http://c/", big), (4, None, small), (5, "x\r\nWARC-Type: revisit", small),
            (6, "u WARC-Refers-To: <urn:page:9>", None), (7, "u", ""), (None, "u", big), (8, "u", "y" * 999), (9, "u", "y" * 999), (1, "http://a/", big)]
    pages = spark.createDataFrame([(*r, b"x") for r in rows], "page_id long, url string, html string, payload binary")
    warc.write_archive(pages, f"{tmp_path}/archive")
    got = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    expected = [((html or "").encode(), page, "revisit" if html == big and page in (1, 2) else "response") for page, _, html in rows]
    key = str
    assert sorted(((bytes(r.payload), r.page_id, r.record_type) for r in got), key=key) == sorted(expected, key=key)
    for r in got:
        assert r.refers_to == (3 if r.record_type == "revisit" else None)
        assert (r.payload_bytes, r.payload_digest) == (len(r.payload), hashlib.sha1(r.payload).hexdigest())
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n")
        assert body == (b"" if r.record_type == "revisit" else bytes(r.payload)) + b"\r\n\r\n"
        assert f"Content-Length: {len(body) - 4}".encode() in head.split(b"\r\n")
        names = {line.split(b":")[0] for line in head.split(b"\r\n")[1:]}
        assert {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date"} <= names and (b"WARC-Profile" in names) == (r.record_type == "revisit")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4


def test_pages_are_described_by_whole_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "é" * 600), (2, "http://b/", "é" * 600), (3, None, None)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    warc.write_archive(pages, f"{tmp_path}/archive")
    records = {r.page_id: bytes(r.record) for r in warc.read_archive(spark, f"{tmp_path}/archive").collect()}
    got = {r.page_id: (r.record_bytes, r.record_digest) for r in warc.page_archive(spark, str(tmp_path)).collect()}
    assert got == {i: (len(r), hashlib.sha1(r).hexdigest()) for i, r in records.items()} and len(got) == 3


def test_damaged_payload_stops_the_read(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/a")
    spark.read.parquet(f"{tmp_path}/a/payloads").selectExpr("key", "cast('other' as binary) payload").write.parquet(f"{tmp_path}/b/payloads")
    spark.read.parquet(f"{tmp_path}/a/headers").write.parquet(f"{tmp_path}/b/headers")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{tmp_path}/b").collect()


def test_archive_of_no_pages(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archive")
    assert warc.read_archive(spark, f"{tmp_path}/archive").count() == 0


def test_shards_are_level_and_gapless(spark, tmp_path):
    rows = [(i, "t" * (i * 37 % 900)) for i in range(3000)] + [(i, "copy" * 100) for i in range(3000, 4500)]
    rows += [(5000, None), (5001, ""), (None, "é"), (5, rows[5][1])]
    spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, slot int").write.parquet(f"{tmp_path}/documents.parquet")
    got = shards.document_shards(spark, str(tmp_path)).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=str) == sorted(
        ((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows), key=str)
    assert all(r.next_shard in (r.shard, 8) for r in got) and 8 in {r.next_shard for r in got}
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_slots_do_not_depend_on_other_records(spark):
    one = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    many = one.unionByName(spark.createDataFrame([(i, "copy" * 500) for i in range(3, 300)], one.schema))
    few, all_ = ({r.doc_id: r.virtual_slot for r in shards.with_slots(shards.records(d)).collect()} for d in (one, many))
    assert few.items() <= all_.items() and len(set(all_.values())) > 250


def test_groups_are_bounded_by_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 50)
    docs = spark.createDataFrame([(i, "word " * 40_000) for i in range(30)], "doc_id long, text string")
    sizes = packing.pack(spark, docs, with_ids=False).groupBy((F.col("sequence_id") / (1 << 32)).cast("long")).count().collect()
    assert max(r["count"] for r in sizes) <= 60


def test_new_shard_takes_slots_only_into_itself(spark, tmp_path):
    weights = {s: 50 + s * 7919 % 100 for s in range(1000)}
    old = shards.rebalance([None] * 1000, weights, 8)
    new = shards.rebalance(old, weights, 9)
    assert {b for a, b in zip(old, new) if a != b} == {8}
    load = [sum(w for s, w in weights.items() if new[s] == k) for k in range(9)]
    assert max(load) - min(load) <= max(weights.values())
    shards.save_map(spark, old, f"{tmp_path}/map", 1)
    assert [r.shard for r in shards.save_map(spark, new, f"{tmp_path}/map", 2).orderBy("virtual_slot").collect()] == new
    with pytest.raises(Exception, match="already exists"):
        shards.save_map(spark, new, f"{tmp_path}/map", 1)


def test_no_documents_make_no_shards(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert shards.document_shards(spark, str(tmp_path)).count() == 0
