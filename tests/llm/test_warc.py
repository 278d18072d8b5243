"""Web archives: round trips and damaged records. All pages are made up."""

import gzip
import hashlib
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tranchebook.llm import warc


@given(st.binary(max_size=300), st.integers(1, 50))
def test_chunks_read_back(payload, size):
    assert warc.from_chunks(warc.to_chunks(payload, size)) == payload


@pytest.mark.parametrize("body", [b"", b"5\r\nabc\r\n0\r\n\r\n", b"x\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"3\r\nabc\r\n"])
def test_broken_framing(body):
    with pytest.raises(warc.BrokenRecord):
        warc.from_chunks(body)


def test_chunk_extensions_and_trailers():
    assert warc.from_chunks(b"3;a=b\r\nabc\r\n0\r\nX: y\r\n\r\n") == b"abc"


def test_records_follow_the_format():
    payload = b"<html>" + b"x" * 500
    data = b"".join(warc.page_records("urn:page:1", "http://a/é", payload, None, "d", "2025-01-01T00:00:00Z", 200))
    records = list(warc.read_records(io.BytesIO(gzip.decompress(data))))
    assert [f["warc-type"] for f, _ in records] == ["response"] + ["continuation"] * (len(records) - 1)
    assert [int(f["warc-segment-number"]) for f, _ in records] == list(range(1, len(records) + 1))
    assert int(records[-1][0]["warc-segment-total-length"]) == sum(len(b) for _, b in records)
    assert warc.payload_of(b"".join(b for _, b in records)) == payload


def test_pages_read_back(spark):
    long = "é<p>\r\n\r\n0\r\n\r\n" * 9000
    pages = {1: "a" * 1000, 2: "a" * 1000, 3: "a" * 1000, 4: "b" * 999, 5: "b" * 999, 6: None, 7: "", 8: long, 9: long + "x"}
    rows = [(i, f"http://x/{i}\n" if i == 4 else None, t, "clash") for i, t in pages.items()]
    rows += [(8, None, long, "repeated"), (None, "http://y", "a" * 1000, "no id")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(4)
    got = sorted((tuple(r) for r in warc.archive_pages(df).collect()), key=str)
    want = []
    for i, _, text, _ in rows:
        data = (text or "").encode()
        refers = 3 if text == "a" * 1000 and i != 3 else None
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers, None))
    assert got == sorted(want, key=str)
    assert warc.archive_pages(df.limit(0)).collect() == []


def test_segments_of_several_files(spark, tmp_path):
    def file(name, *records):
        (tmp_path / name).write_bytes(b"".join(records))
        return (str(tmp_path / name),)

    def records(name, payload, digest=None):
        return list(warc.page_records(name, None, payload, None, digest or hashlib.sha1(payload).hexdigest(), "d", 100))

    whole, lost, cut, wrong, late = (records(n, n.encode() * 100, d) for n, d in
                                     [("whole", None), ("lost", None), ("cut", None), ("wrong", "0"), ("late", None)])
    files = [file("1", *whole[3:], lost[0], *lost[2:], wrong[0]), file("2", *cut[:-1], whole[1], *wrong[1:]),
             file("3", *late[1:], whole[2], whole[0])]
    got = {r.record_id: r for r in warc.read_archives(spark.createDataFrame(files, "path string")).collect()}
    assert bytes(got["whole"].payload) == b"whole" * 100 and got["whole"].problem is None
    assert {k: r.problem for k, r in got.items() if r.payload is None} == {
        "lost": f"{warc_length(lost) - 100} of {warc_length(lost)} bytes", "cut": "last segment missing",
        "wrong": "payload differs from its digest", "late": "first segment missing"}


def warc_length(records):
    return sum(len(b) for _, b in warc.read_records(io.BytesIO(gzip.decompress(b"".join(records)))))
