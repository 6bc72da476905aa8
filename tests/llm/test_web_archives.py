import base64
import gzip
import hashlib

import pytest

from heliotrope.llm import web_archives as wa

V1 = ("1 0 Old", "URL IP-address Archive-date Content-type Archive-length")
V2 = ("2 0 Old", "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length")


def arc(version, records):
    about = "\n".join(version).encode() + b"\n"
    out = b"filedesc://x.arc 0.0.0.0 19970101000000 text/plain %d\n%s\n" % (len(about), about)
    for url, block in records:
        middle = " text/html" if version is V1 else " text/html 200 - - 0 x.arc"
        out += f"{url} 192.0.2.1 19970203040506{middle} {len(block)}\n".encode() + block + b"\n"
    return out


def page(number, payload):
    return b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\n\r\n" % number + payload


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "arc").mkdir()
    odd = "é\r\n\r\nWARC/1.1\r\n".encode()
    (tmp_path / "arc/a.txt").write_bytes(arc(V1, [
        ("http://a.example/x y", page(7, b"same")), ("http://a.example/2", page(3, b"same")), ("http://a.example/3", page(4, odd)),
        ("http://a.example/4", page(5, bytes(range(256)) * 40)), ("http://a.example/5", page(6, b""))]))
    (tmp_path / "arc/b.txt.gz").write_bytes(gzip.compress(arc(V2, [
        ("http://b.example/", page(9, b"same")), ("http://b.example/2", page(2, b"")), ("http://b.example/3", page(3, b"same"))])))
    (tmp_path / "arc/c.txt").write_bytes(b"")
    return tmp_path


def test_conversion_round_trip(spark, folder):
    rows = wa.archive_report(spark, str(folder / "arc"), str(folder / "warc")).collect()

    def digest(x):
        return base64.b32encode(hashlib.sha1(x).digest()).decode()

    odd, binary = "é\r\n\r\nWARC/1.1\r\n".encode(), bytes(range(256)) * 40
    assert sorted(tuple(r) for r in rows if r.record_type == "response") == sorted([
        (3, 4, digest(b"same"), "response", None), (4, len(odd), digest(odd), "response", None),
        (5, len(binary), digest(binary), "response", None), (2, 0, digest(b""), "response", None)])
    assert sorted(tuple(r) for r in rows if r.record_type == "revisit") == [
        (3, 4, digest(b"same"), "revisit", 3), (6, 0, digest(b""), "revisit", 2), (7, 4, digest(b"same"), "revisit", 3), (9, 4, digest(b"same"), "revisit", 3)]
    written = {bytes(r.payload) for r in wa.read_warc(spark, str(folder / "warc")).filter("warc_type = 'response'").collect()}
    assert written == {b"same", odd, binary, b""}
    one = wa.read_warc(spark, str(folder / "warc")).filter("url = 'http://a.example/x y'").first()
    assert one.date == "1997-02-03T04:05:06Z" and one.record_id.startswith("<urn:uuid:")


def test_declared_length_beyond_the_end():
    content = arc(V1, [("http://a.example/", page(1, b"text"))])
    with pytest.raises(ValueError, match="declares"):
        list(wa.arc_records(content[:-5], "a.arc"))
