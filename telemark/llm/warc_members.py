"""Read the WARC records whose gzip members start within a byte range of an archive."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

_READ_BYTES = 8192
# Deflate stores incompressible bytes verbatim, in blocks shorter than this. An archive nested in
# a payload can therefore expose valid gzip members, but never a contiguous chain this long.
_STORED_BLOCK_BYTES = 2**16


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record of `size` uncompressed bytes whose gzip member spans `[offset, end)`."""

    offset: int
    end: int
    size: int
    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[str | None, bytes]:
        """Return the HTTP headers and body, or `(None, block)` for a non-HTTP record."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        headers, _, body = self.block.partition(_HEADER_TERMINATOR)
        return headers.decode("latin-1"), body


def read_records_in_range(
    file: BinaryIO, file_name: str, file_size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records that start in `[start, end)`, even if they extend past `end`."""
    end = min(end, file_size)
    valid_offsets = (
        pos
        for pos in _find_gzip_magic_offsets(file, start, end)
        if _find_chain_break(file, pos, file_size) is None
    )
    offset = next(valid_offsets, None) if start else 0
    if offset is None:
        return
    while offset < end and (record := _read_record_at(file, offset)):
        yield record
        offset = record.end
    # The next range skips members that closely precede corrupt data, so check for it here.
    if (corrupt_offset := _find_chain_break(file, offset, file_size)) is not None:
        raise ValueError(
            f"{file_name} has no valid WARC record at byte {corrupt_offset}"
        )


def _find_gzip_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
        )


def _find_chain_break(file: BinaryIO, offset: int, file_size: int) -> int | None:
    """Return the first invalid member's offset within `_STORED_BLOCK_BYTES` of `offset`, if any."""
    scan_end = min(offset + _STORED_BLOCK_BYTES, file_size)
    while offset < scan_end:
        record = _read_record_at(file, offset)
        if record is None:
            return offset
        offset = record.end
    return None


def _read_record_at(file: BinaryIO, offset: int) -> WarcRecord | None:
    """Read the member at `offset`; return None unless it is one record with a valid checksum."""
    file.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    fields = None
    block_start = 0
    record_size = 0
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not _VERSION_PREFIX.startswith(
            content[: len(_VERSION_PREFIX)]
        ):
            return None
        if fields is None and (header_size := content.find(_HEADER_TERMINATOR)) >= 0:
            fields = _parse_header_fields(content[:header_size])
            block_start = header_size + len(_HEADER_TERMINATOR)
            if not fields.get("content-length", "").isdecimal():
                return None
            record_size = (
                block_start + int(fields["content-length"]) + len(_HEADER_TERMINATOR)
            )
        if fields is not None and len(content) > record_size:
            return None
    if fields is None or len(content) < record_size:
        return None
    end = file.tell() - len(decompressor.unused_data)
    return WarcRecord(
        offset,
        end,
        record_size,
        fields,
        bytes(content[block_start : -len(_HEADER_TERMINATOR)]),
    )


def _parse_header_fields(header: bytearray) -> dict[str, str]:
    """Parse the header fields after the version line, joining repeated fields with commas."""
    fields = {}
    for line in _HEADER_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
