"""Encode and parse WARC 1.1 records for web pages. Each record is a gzip member, so it can be read independently."""

import re
import uuid
import zlib
from base64 import b32decode, b32encode
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_GZIP = 16 + zlib.MAX_WBITS
# For records as small as web pages, higher levels are much slower and save little space.
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7F]")


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header."""
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url or NO_URL)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: wagescope\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Build a page's response or revisit record. A revisit keeps the HTTP header, which includes the payload size."""
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["payload_digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['payload_digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers)
    if page["record_type"] == RESPONSE:
        return _encode_record(fields, block + page["payload"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["refers_to"], page["payload_digest"]),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return _encode_record(fields | revisit_fields, block)


def parse_page(gzip_member: bytes | memoryview) -> dict:
    """Parse a record from ``build_page_record``, raising ``ValueError`` if it is corrupt. Revisits have no payload."""
    try:
        fields, body = _split_header(zlib.decompress(gzip_member, _GZIP))
    except zlib.error as error:
        raise ValueError("A WARC record is damaged.") from error
    if len(body) != int(fields["Content-Length"]) + len(_BLANK_LINE):
        raise ValueError("A WARC record is not as long as it says.")
    http_headers, payload = _split_header(body.removesuffix(_BLANK_LINE))
    return {
        "page_id": _parse_optional_int(fields.get("Page-ID")),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
        "payload_digest": b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload": payload if fields["WARC-Type"] == RESPONSE else None,
    }


def _record_id(*parts: object) -> str:
    """Return a deterministic id, so a revisit can reference a record without looking it up."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _encode_record(fields: dict, block: bytes) -> bytes:
    header = _encode_header("WARC/1.1", fields | {"Content-Length": len(block)})
    return zlib.compress(header + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
