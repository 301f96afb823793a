"""Build and parse WARC 1.1 records and archives in the "Zstandard Compression for WARC Files" format.

An archive starts with a skippable frame containing the dictionary. Each record is a separate frame, so it can be
read given only its offset and that dictionary.
"""

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import zstandard

# Skippable frame magic numbers differ only in their low four bits. One of them identifies the dictionary frame.
_SKIPPABLE, _DICTIONARY = 0x184D2A50, 0x184D2A5D
_FRAME_HEADER = "<II"
EMPTY_FRAME = struct.pack(_FRAME_HEADER, _SKIPPABLE, 0)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_READ_AHEAD = 16_384


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None,
) -> bytes:
    """Build a response record, or a revisit with no payload if given an ``original`` with ``page_id`` and ``url``."""
    digest = payload_digest(payload)
    block = _HTTP_HEADER % len(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the first frame of an archive, which contains the compressed dictionary."""
    compressed = zstandard.compress(dictionary, 19)
    return struct.pack(_FRAME_HEADER, _DICTIONARY, len(compressed)) + compressed


def iter_archive_records(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each record. Raises an error if the archive is corrupt."""
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(archive):
        magic, length = struct.unpack_from(_FRAME_HEADER, archive, offset)
        if magic & ~0xF == _SKIPPABLE:
            offset += struct.calcsize(_FRAME_HEADER) + length
            if magic == _DICTIONARY:
                frame_data = archive[offset - length : offset]
                dictionary = (
                    zstandard.decompress(frame_data)
                    if frame_data.startswith(zstandard.FRAME_HEADER)
                    else frame_data
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        decompressed_chunks = []
        end = offset
        while not frame_decoder.eof:
            chunk = archive[end : end + _READ_AHEAD]
            if not chunk:
                raise ValueError(f"The record at byte {offset} is cut off.")
            decompressed_chunks.append(frame_decoder.decompress(chunk))
            end += len(chunk) - len(frame_decoder.unused_data)
        yield offset, end - offset, b"".join(decompressed_chunks)
        offset = end


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(url)} {page_id} {digest} {date}').urn}>"
