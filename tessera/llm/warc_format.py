"""WARC/1.1 records and archives."""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

from pyarrow import fs

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(key: int, digest: str, nth: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{key} {digest} {nth}')}>"


def record(key: int, url: str, payload: bytes, refers_to: int | None, nth: int, date: str) -> bytes:
    """One WARC/1.1 record in its own gzip member."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", record_id(key, digest, nth)),
              ("WARC-Date", date),
              ("WARC-Target-URI", "".join(url.split())),
              ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("X-Page-ID", str(key))]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(refers_to, digest)),
                   ("X-Refers-To-Page-ID", str(refers_to))]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


class ArchiveWriter:
    """Writes one archive; ``close`` gives it its final name."""

    def __init__(self, folder: str, shard: int, nth: int):
        self.shard, self.nth, self.n_records, self.n_bytes = shard, nth, 0, 0
        self.uri = f"{folder}/pages-{shard:05d}-{nth:04d}.warc.gz"
        self.files, self.path = fs.FileSystem.from_uri(self.uri)
        self.temporary = f"{self.path}.{uuid.uuid4().hex}.tmp"
        self.out = self.files.open_output_stream(self.temporary, compression=None)

    def add(self, data: bytes) -> None:
        self.out.write(data)
        self.n_records += 1
        self.n_bytes += len(data)

    def close(self) -> tuple[str, int, int]:
        self.out.close()
        self.files.move(self.temporary, self.path)
        return self.uri, self.n_records, self.n_bytes


def read_archive(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an archive."""
    files, path = fs.FileSystem.from_uri(uri)
    with files.open_input_stream(path, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw)) as f:
        while line := f.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{uri}: no record where one should start")
            fields = {}
            while (line := f.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                fields[name] = value.strip()
            block = f.read(int(fields["Content-Length"]))
            f.read(4)
            yield fields, block
