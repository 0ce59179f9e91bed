"""Builds made-up JPEG bytes with an EXIF block for tests (no pixel data)."""

from __future__ import annotations

import struct

ASCII, SHORT, LONG, RATIONAL = 2, 3, 4, 5


def _entry_bytes(order, tag, typ, values, data_offset, blob):
    if typ == ASCII:
        raw = values.encode("latin-1") + b"\x00"
        count = len(raw)
    elif typ == SHORT:
        raw = struct.pack(order + "H" * len(values), *values)
        count = len(values)
    elif typ == LONG:
        raw = struct.pack(order + "L" * len(values), *values)
        count = len(values)
    else:
        flat = [x for pair in values for x in pair]
        raw = struct.pack(order + "L" * len(flat), *flat)
        count = len(values)
    if len(raw) <= 4:
        return struct.pack(order + "HHL", tag, typ, count) + raw.ljust(4, b"\x00"), blob
    offset = data_offset + len(blob)
    return struct.pack(order + "HHL", tag, typ, count) + struct.pack(order + "L", offset), blob + raw


def _ifd(order, entries, start):
    """Serialise one IFD placed at ``start``; returns its bytes (entries then value data)."""
    n = len(entries)
    data_offset = start + 2 + 12 * n + 4
    body, blob = b"", b""
    for tag, typ, values in entries:
        e, blob = _entry_bytes(order, tag, typ, values, data_offset, blob)
        body += e
    return struct.pack(order + "H", n) + body + struct.pack(order + "L", 0) + blob


def exif_jpeg(gps: list | None, make: str = "TestCam", big_endian: bool = False, shot: list | None = None) -> bytes:
    """JPEG bytes whose EXIF has Make and, when given, a GPS IFD and an Exif IFD of (tag, type, values)."""
    order = ">" if big_endian else "<"
    header = (b"MM" if big_endian else b"II") + struct.pack(order + "HL", 42, 8)
    directories = {tag: entries for tag, entries in ((0x8769, shot), (0x8825, gps)) if entries is not None}
    main = lambda at: _ifd(order, [(0x010F, ASCII, make), *[(tag, LONG, [at.get(tag, 0)]) for tag in directories]], 8)
    at, body = {}, b""
    for tag, entries in directories.items():
        at[tag] = 8 + len(main({})) + len(body)
        body += _ifd(order, entries, at[tag])
    tiff = header + main(at) + body
    app1 = b"Exif\x00\x00" + tiff
    jfif = b"\xff\xe0" + struct.pack(">H", 16) + b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    return b"\xff\xd8" + jfif + b"\xff\xe1" + struct.pack(">H", len(app1) + 2) + app1 + b"\xff\xd9"


def gps_block(lat, lat_ref, lon, lon_ref) -> list:
    entries = []
    if lat_ref is not None:
        entries.append((1, ASCII, lat_ref))
    if lat is not None:
        entries.append((2, RATIONAL, lat))
    if lon_ref is not None:
        entries.append((3, ASCII, lon_ref))
    if lon is not None:
        entries.append((4, RATIONAL, lon))
    return entries
