"""Archives give back the pages they were written from."""

import base64
import gzip
import hashlib
import random

from starling.llm import warc
from starling.session import scratch_path


def test_round_trip(spark):
    pages = [(i, f"http://site/{i} x\n", f"<p>{i % 7} é\r\n\r\nWARC/1.1</p>" * (i % 5)) for i in range(60)]
    pages += [(60, None, None), (61, "", ""), (62, "u", "only \0 one" * 9000)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    for least in (0, 40):
        folder = scratch_path(spark, "warc-test")
        manifest = warc.write_archives(frame, folder, least_revisit_bytes=least, shard_bytes=2000, file_bytes=700)
        rows = {r.page_id: r for r in warc.read_archives(manifest, folder).collect()}
        assert len(rows) == len(pages) and manifest.count() > 5
        payloads = {i: (html or "").encode() for i, _, html in pages}
        last = {p: i for i, p in sorted(payloads.items())}
        for i, payload in payloads.items():
            first = last[payload] if len(payload) >= least else i
            r = rows[i]
            assert (r.payload_bytes, r.payload_digest) == (
                len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
            assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
            assert r.payload == (payload if first == i else None)


def test_versions_of_a_page_keep_their_payloads(spark):
    rows = [(1, "u", "same"), (1, "u", "other"), (2, "u", "same"), (3, "u", "third"), (1, "u", "third")]
    folder = scratch_path(spark, "warc-test")
    manifest = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = [(r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archives(manifest, folder).collect()]
    assert sorted(got, key=repr) == [(1, 2, None), (1, 3, None), (1, None, b"other"), (2, None, b"same"), (3, None, b"third")]


def test_same_pages_give_the_same_files(spark):
    frame = spark.createDataFrame([(i, None, f"page {i % 50}" * 50) for i in range(300)], "page_id long, url string, html string")
    made = []
    for parts in (1, 7):
        folder = scratch_path(spark, "warc-test")
        manifest = warc.write_archives(frame.repartition(parts), folder, shard_bytes=20_000)
        made.append(sorted((r.file, r.sha256) for r in manifest.collect()))
        system, path = warc.fs.FileSystem.from_uri(folder)
        with system.open_input_stream(f"{path}/{made[-1][0][0]}", compression=None) as stream:
            assert gzip.decompress(stream.read()).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
    assert made[0] == made[1]


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    folder = scratch_path(spark, "warc-test")
    assert warc.read_archives(warc.write_archives(none, folder), folder).count() == 0


def test_pages_without_an_id(spark):
    big = (1 << 60) + 1
    rows = [(None, "u", "same"), (None, "u", "same"), (big, "u", "same"), (big + 2, None, "same"), (None, None, None)]
    folder = scratch_path(spark, "warc-test")
    pages = spark.createDataFrame(rows * 9, "page_id long, url string, html string")
    manifest = warc.write_archives(pages, folder, shard_bytes=30)
    got = [(r.page_id, r.refers_to, r.payload_bytes, r.record_type) for r in warc.read_archives(manifest, folder).collect()]
    assert sorted(got, key=repr) == sorted(9 * [(None, None, 4, "response"), (None, None, 4, "response"), (None, None, 0, "response"),
                                                (big, big + 2, 4, "revisit"), (big + 2, None, 4, "response")], key=repr)


def test_a_shard_rolls_into_files_by_compressed_size(spark):
    rng = random.Random(2)
    pages = [(i, None, "".join(rng.choices("abcdefgh", k=4000))) for i in range(100)]
    folder = scratch_path(spark, "warc-test")
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder,
                                   shard_bytes=1 << 30, file_bytes=30_000).collect()
    assert len({r.file.rsplit("-", 1)[0] for r in manifest}) == 1 and len(manifest) > 4
    assert all(30_000 <= r.bytes < 34_000 for r in sorted(manifest, key=lambda r: r.file)[:-1])
