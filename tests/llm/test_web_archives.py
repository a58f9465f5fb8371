"""Round trips through web archives, also through damaged ones; all pages are made up for the test."""

import gzip
import hashlib
import random
import time

from cuadra.llm import web_archives

PAGES = [(1, "http://a/ b", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://c", None), (4, "http://d", ""),
         (5, "http://e", "WARC/1.1\r\n\r\n\x1f" + "é" * 1000), (None, "http://f", "<p>one</p>")]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    web_archives.write_archives(pages, str(tmp_path / "w"), web_archives.ArchiveRule(records_per_file=2))
    rows = {r.page_id: r for r in web_archives.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    for i, _, html in PAGES:
        raw = (html or "").encode()
        assert rows[i].payload_bytes == len(raw) and rows[i].payload_digest == web_archives.digest(raw)
        assert rows[i].payload in (raw, None)


def test_salvage_goes_on_after_damage():
    members = [web_archives.record(i, "http://x", hashlib.sha256(bytes([i])).digest() * 20, None) for i in range(5)]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 0xFF
    data = members[0] + bytes(broken) + members[2] + b"junk" + members[3] + members[4][:40]
    found = list(web_archives.salvage(data))
    assert [f.fields["warc-record-id"] if f.fields else f.end - f.start for f in found] == [
        "<urn:page:0>", len(broken), "<urn:page:2>", 4, "<urn:page:3>", 40]
    plain = [gzip.decompress(m) for m in members]
    data = plain[0] + plain[1].replace(b"WARC-Block-Digest: sha1:", b"WARC-Block-Digest: sha1:X") + plain[2]
    assert [bool(f.fields) for f in web_archives.salvage(data)] == [True, False, True]
    assert list(web_archives.salvage(b"")) == []


def test_one_member_with_many_records():
    plain = [gzip.decompress(web_archives.record(i, "http://x", hashlib.sha256(bytes([i])).digest() * 20, None)) for i in range(50)]
    ids = [f"<urn:page:{i}>" for i in range(50)]
    data = gzip.compress(b"".join(plain))
    assert [f.fields["warc-record-id"] for f in web_archives.salvage(data)] == ids
    assert {(f.start, f.end) for f in web_archives.salvage(data)} == {(0, len(data))}
    spoilt = [*plain[:7], plain[7].replace(b"sha1:", b"sha1:X"), *plain[8:]]
    found = list(web_archives.salvage(gzip.compress(b"".join(spoilt))))
    assert [f.fields["warc-record-id"] if f.fields else None for f in found] == [*ids[:7], None, *ids[8:]]
    # Random payloads don't shrink, so a cut in the middle leaves the first half readable.
    noise = b"".join(gzip.decompress(web_archives.record(i, "http://x", random.Random(i).randbytes(9000), None)) for i in range(20))
    cut = gzip.compress(noise)
    found = list(web_archives.salvage(cut[:len(cut) // 2] + web_archives.record(99, "http://x", b"last", None)))
    got = [f.fields["warc-record-id"] for f in found if f.fields]
    assert 5 <= len(got) - 1 <= 10 and got == [*ids[:len(got) - 1], "<urn:page:99>"]
    assert sum(f.fields is None for f in found) == 1


def test_short_records_cost_no_more_in_a_long_archive():
    one = web_archives.record(1, "http://x", random.Random(1).randbytes(5000), None)

    def seconds(n):
        data, start = one * n, time.process_time()
        assert sum(1 for f in web_archives.salvage(data) if f.fields) == n
        return time.process_time() - start

    seconds(100)
    assert seconds(8000) < 30 * seconds(1000)  # eight times as many; a quadratic reader takes 64 times as long
