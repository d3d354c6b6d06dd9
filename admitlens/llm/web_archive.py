"""Web pages as WARC archives with a two-level capture index.

Records are written in the order of their reversed-host keys, one gzip member
each, so neighbours in the index are neighbours in a file.  The index keeps
captures sorted in compressed blocks.  A sparse directory holds each block's
first capture, a second one each archive's.  A lookup searches the two by
bisection, opens one block, and reads its record's byte range only.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import stored, text_bytes
from admitlens.llm.url_rules import host_key, url_host

BLOCK_CAPTURES = 500
ARCHIVE_BYTES = 32_000_000
READ_BYTES = 8_000_000
LEAST_SHARED_BYTES = 1000


def capture_key(url: Column) -> Column:
    """Sort key of a URL: labels of its host from the top, then everything after the host."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))
    return F.concat(host_key(url_host(url)), F.lit(" "), rest)


def _folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path)


def warc_record(kind: str, url: str, date: str, name: str, digest: str, payload: bytes, refers_to: str | None, full_size: int) -> bytes:
    """One WARC/1.1 record of an HTTP response; a revisit keeps the headers and names the first capture."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {full_size}\r\n\r\n".encode()
    block = http + payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:capture:{name}>", f"WARC-Date: {date}"]
    lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:capture:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(member: bytes) -> dict:
    """Type, payload size and digest, payload, and the capture referred to, of one gzip member."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To", "").removeprefix("<urn:capture:").removesuffix(">")
    return {"record_type": fields["WARC-Type"], "payload_bytes": size, "payload_digest": digest, "payload": payload, "refers_to": int(refers_to) if refers_to else None}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``id`` long, ``url``, ``html``) as ``.warc.gz`` files below ``folder``; return their index.

    Payloads are the html in UTF-8, null as empty.  Of captures with equal
    payloads of at least 1000 bytes the largest id is a response and the others
    revisit it.  Every row gets a record of its own: rows may share an id or have
    none, and copies of the largest id, or captures that all lack an id, are all
    responses.  A file holds about ``ARCHIVE_BYTES`` of payload.  The index has a
    row per block: ``archive``, ``block``, ``key`` and ``id`` of its first capture,
    and ``captures`` (compressed).  Each attempt of a task writes a file of its own
    name, and only files of finished tasks are in the index.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(
        capture_key(F.col("url")).alias("key"), "id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")
    )
    large = keyed.where(F.col("size") >= LEAST_SHARED_BYTES).select("key", "id", "digest")
    repeated = large.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1 AND original IS NOT NULL").drop("n")
    # Revisits are notes that sort right before their capture, so pages are shuffled once, with no join.
    revisits = large.join(repeated, "digest").where("id IS NULL OR id < original").select("key", "id", "digest", F.col("original").alias("refers_to"))
    records = keyed.unionByName(revisits, allowMissingColumns=True)
    files, root = _folder(folder)
    files.create_dir(root, recursive=True)

    def write(batches):
        archive, offset, captures, note = f"{uuid.uuid4().hex}.warc.gz", 0, [], None
        place, top = _folder(folder)
        blocks: list[dict] = []

        def close_block():
            first = captures[0]
            blocks.append({"archive": archive, "block": len(blocks), "key": first[0], "id": first[1], "captures": zlib.compress(json.dumps(captures).encode())})
            captures.clear()

        first_batch = next(batches, None)
        if first_batch is None:
            return
        with place.open_output_stream(f"{top}/{archive}", compression=None) as out:
            for batch in (b for part in ([first_batch], batches) for b in part):
                for row in batch.to_pylist():
                    if row["refers_to"] is not None:
                        note = row
                        continue
                    again = note is not None and all(note[c] == row[c] for c in ("key", "id", "digest"))
                    body = b"" if again else (row["html"] or "").encode()
                    name = str(row["id"]) if row["id"] is not None else f"{archive}/{offset}"
                    record = warc_record("revisit" if again else "response", row["url"] or "", date, name, row["digest"], body, note["refers_to"] if again else None, row["size"])
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    captures.append([row["key"], row["id"], offset, len(member)])
                    offset += len(member)
                    if len(captures) == BLOCK_CAPTURES:
                        close_block()
        if captures:
            close_block()
        yield from pa.Table.from_pylist(blocks, schema=pa.schema([("archive", pa.string()), ("block", pa.int64()), ("key", pa.string()), ("id", pa.int64()), ("captures", pa.binary())])).to_batches()

    archives = max(1, -(-text_bytes(pages, "html") // ARCHIVE_BYTES))
    ordered = records.repartitionByRange(archives, "key", "id", "digest").sortWithinPartitions("key", "id", "digest", F.desc_nulls_last("refers_to"))
    return stored(ordered.mapInArrow(write, "archive string, block long, key string, id long, captures binary"), "capture_index")


def _place(key: str, number: int | None) -> tuple[bytes, int, int]:
    """The sort order of captures: by key, then id, a missing one first."""
    return key.encode(), number is not None, number or 0


def read_captures(lookups: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """The archived records of every different lookup (``id``, ``url``), read by their byte ranges.

    Returns ``id``, ``record_type``, ``payload_bytes``, ``payload_digest`` (SHA-1
    in hex), ``refers_to`` and ``payload`` (empty for revisits), one row per record.
    A lookup that was never captured returns no row; one without an id finds the
    captures of its URL that have none.  The directory of archives, one row per
    file, is held by the driver; payloads are read in batches of about ``READ_BYTES``.
    """
    archives = sorted((*_place(r["key"], r["id"]), r["archive"]) for r in index.where("block = 0").select("key", "id", "archive").collect())
    names, firsts = [a[3] for a in archives], [a[:3] for a in archives]

    def possible(starts: list[tuple], place: tuple) -> range:
        """Where captures of a place can be; several archives or blocks may begin with it."""
        return range(max(bisect_left(starts, place) - 1, 0), bisect_right(starts, place))

    def locate(batches):
        for batch in batches:
            found = [[names[k] for k in possible(firsts, _place(key, number))] for number, key in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.string()))], names=["id", "key", "archives"])

    def find(wanted: pa.Table, blocks: pa.Table) -> pa.Table:
        found, directory = [], sorted(blocks.to_pylist(), key=lambda b: b["block"])
        places = {_place(key, number) for key, number in zip(wanted["key"].to_pylist(), wanted["id"].to_pylist(), strict=True)}
        starts = [_place(b["key"], b["id"]) for b in directory]
        for at in sorted({k for place in places for k in possible(starts, place)}):
            captures = json.loads(zlib.decompress(directory[at]["captures"]))
            found += [{"archive": directory[at]["archive"], "id": n, "at": offset, "size": size} for k, n, offset, size in captures if _place(k, n) in places]
        return pa.Table.from_pylist(found, schema=pa.schema([("archive", pa.string()), ("id", pa.int64()), ("at", pa.int64()), ("size", pa.int64())]))

    def read(batches):
        schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        place, top = _folder(folder)
        name, archive, found, held = None, None, [], 0
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["archive"] != name:
                if archive:
                    archive.close()
                name, archive = row["archive"], place.open_input_file(f"{top}/{row['archive']}")
            found.append({"id": row["id"]} | read_record(archive.read_at(row["size"], row["at"])))
            held += len(found[-1]["payload"])
            if held > READ_BYTES or len(found) == 10 * BLOCK_CAPTURES:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
                found, held = [], 0
        if archive:
            archive.close()
        yield pa.RecordBatch.from_pylist(found, schema=schema)

    keyed = lookups.select("id", capture_key(F.col("url")).alias("key")).mapInArrow(locate, "id long, key string, archives array<string>")
    wanted = keyed.select("id", "key", F.explode("archives").alias("archive"))
    ranges = wanted.groupBy("archive").cogroup(index.groupBy("archive")).applyInArrow(find, "archive string, id long, at long, size long")
    # The ranges are few bytes but stand for whole payloads, so every archive keeps a task of its own.
    ranges = ranges.repartition(max(len(names), 1), "archive").sortWithinPartitions("archive", "at")
    return ranges.mapInArrow(read, "id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


__all__ = ["write_archives", "read_captures", "capture_key", "warc_record", "read_record"]
