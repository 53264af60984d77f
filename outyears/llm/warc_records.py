"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

CHUNK_BYTES = 2**14
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class WarcRecord:
    """A record at a byte ``offset`` in its archive. Header field names are lowercased."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def compute_labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, adding the block's digest and length to the header."""
    framing = {
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{k}: {v}" for k, v in {**fields, **framing}.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Read an archive sequentially, holding one record in memory at a time.

    A corrupt region yields one record with an ``error``, and reading resumes at the next member.
    """
    offset, pending, resyncing = 0, b"", False
    while pending or (pending := stream.read(CHUNK_BYTES)):
        try:
            member, pending = _inflate_member(stream, pending)
        except (zlib.error, EOFError) as exc:
            if not resyncing:
                yield WarcRecord(offset, error=f"unreadable gzip member: {exc}")
            pending, resyncing = _seek_next_member(stream, offset + 1), True
        else:
            resyncing = False
            yield _parse_record(offset, member)
        offset = stream.tell() - len(pending)


def _inflate_member(stream: BinaryIO, pending: bytes) -> tuple[bytes, bytes]:
    """Decompress the member starting in ``pending``. Return its content and any leftover bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = [decompressor.decompress(pending)]
    while not decompressor.eof:
        if not (chunk := stream.read(CHUNK_BYTES)):
            raise EOFError("the archive ends inside it")
        parts.append(decompressor.decompress(chunk))
    return b"".join(parts), decompressor.unused_data


def _seek_next_member(stream: BinaryIO, start: int) -> bytes:
    """Scan from ``start`` for the gzip magic number. Return the bytes read from the match onward."""
    stream.seek(start)
    buffer = b""
    while chunk := stream.read(CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (index := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[index:]
    return b""


def _parse_record(offset: int, member: bytes) -> WarcRecord:
    header, _, body = member.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        return WarcRecord(offset, error="no WARC version line")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}

    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or body[int(length) :] != _BLANK_LINE:
        return WarcRecord(
            offset, fields, error="Content-Length does not frame the block"
        )
    block = body[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block

    digest_inputs = {"warc-block-digest": block}
    # Revisit and segmented records lack the full payload, so their payload digest is not verified.
    if fields.get("warc-type") != "revisit" and "warc-segment-number" not in fields:
        digest_inputs["warc-payload-digest"] = payload
    mismatched = [
        name
        for name in digest_inputs.keys() & fields
        if not _digest_matches(fields[name], digest_inputs[name])
    ]
    return WarcRecord(
        offset,
        fields,
        payload,
        f"{min(mismatched)} does not match" if mismatched else None,
    )


def _digest_matches(labelled_digest: str, data: bytes) -> bool:
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return value.upper().rstrip("=") in encoded_digests
