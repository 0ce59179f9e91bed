"""EXIF metadata from JPEG bytes, decoded inside Spark tasks with ``mapInArrow``.

The reader walks the JPEG segments to the first ``Exif`` APP1 block, then the
TIFF directories: IFD0, the Exif sub-directory (merged into the same tag map)
and the GPS sub-directory (kept apart). Every read is bounds-checked; a
truncated or malformed block yields whatever was readable, never an exception,
so one bad file cannot fail a task.

Photo bytes are mostly pixels. ``exif_segment_bytes`` walks the JPEG segment
headers in the JVM and hands Python only the Exif segment (at most 64 KB), or
nothing when there is none; the whole file goes to Python only when the walk
does not reach the Exif segment within ``MAX_SEGMENT_STEPS`` segments, so the
decoded result never depends on the shortcut. Digests, coordinates and joins
stay in the JVM.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tag names from the EXIF 2.3 / TIFF 6.0 standards for IFD0 and the Exif
# sub-directory; ids not listed keep their decimal id as the name.
EXIF_TAG_NAMES = {
    0x0100: "ImageWidth", 0x0101: "ImageLength", 0x0102: "BitsPerSample", 0x0103: "Compression",
    0x0106: "PhotometricInterpretation", 0x010E: "ImageDescription", 0x010F: "Make", 0x0110: "Model",
    0x0111: "StripOffsets", 0x0112: "Orientation", 0x0115: "SamplesPerPixel", 0x0116: "RowsPerStrip",
    0x0117: "StripByteCounts", 0x011A: "XResolution", 0x011B: "YResolution", 0x011C: "PlanarConfiguration",
    0x0128: "ResolutionUnit", 0x012D: "TransferFunction", 0x0131: "Software", 0x0132: "DateTime",
    0x013B: "Artist", 0x013E: "WhitePoint", 0x013F: "PrimaryChromaticities",
    0x0201: "JPEGInterchangeFormat", 0x0202: "JPEGInterchangeFormatLength", 0x0211: "YCbCrCoefficients",
    0x0212: "YCbCrSubSampling", 0x0213: "YCbCrPositioning", 0x0214: "ReferenceBlackWhite",
    0x8298: "Copyright", 0x829A: "ExposureTime", 0x829D: "FNumber", 0x8769: "ExifOffset",
    0x8822: "ExposureProgram", 0x8824: "SpectralSensitivity", 0x8825: "GPSInfo", 0x8827: "ISOSpeedRatings",
    0x8828: "OECF", 0x9000: "ExifVersion", 0x9003: "DateTimeOriginal", 0x9004: "DateTimeDigitized",
    0x9010: "OffsetTime", 0x9011: "OffsetTimeOriginal", 0x9012: "OffsetTimeDigitized",
    0x9101: "ComponentsConfiguration", 0x9102: "CompressedBitsPerPixel", 0x9201: "ShutterSpeedValue",
    0x9202: "ApertureValue", 0x9203: "BrightnessValue", 0x9204: "ExposureBiasValue",
    0x9205: "MaxApertureValue", 0x9206: "SubjectDistance", 0x9207: "MeteringMode", 0x9208: "LightSource",
    0x9209: "Flash", 0x920A: "FocalLength", 0x9214: "SubjectArea", 0x927C: "MakerNote",
    0x9286: "UserComment", 0x9290: "SubsecTime", 0x9291: "SubsecTimeOriginal",
    0x9292: "SubsecTimeDigitized", 0xA000: "FlashPixVersion", 0xA001: "ColorSpace",
    0xA002: "ExifImageWidth", 0xA003: "ExifImageHeight", 0xA004: "RelatedSoundFile",
    0xA005: "ExifInteroperabilityOffset", 0xA20E: "FocalPlaneXResolution", 0xA20F: "FocalPlaneYResolution",
    0xA210: "FocalPlaneResolutionUnit", 0xA215: "ExposureIndex", 0xA217: "SensingMethod",
    0xA300: "FileSource", 0xA301: "SceneType", 0xA302: "CFAPattern", 0xA401: "CustomRendered",
    0xA402: "ExposureMode", 0xA403: "WhiteBalance", 0xA404: "DigitalZoomRatio",
    0xA405: "FocalLengthIn35mmFilm", 0xA406: "SceneCaptureType", 0xA407: "GainControl",
    0xA408: "Contrast", 0xA409: "Saturation", 0xA40A: "Sharpness", 0xA40C: "SubjectDistanceRange",
    0xA420: "ImageUniqueID", 0xA430: "CameraOwnerName", 0xA431: "BodySerialNumber",
    0xA432: "LensSpecification", 0xA433: "LensMake", 0xA434: "LensModel", 0xA435: "LensSerialNumber",
}

# GPS tag names by id, 0 through 31, from the EXIF standard.
GPS_TAG_NAMES = dict(enumerate([
    "GPSVersionID", "GPSLatitudeRef", "GPSLatitude", "GPSLongitudeRef", "GPSLongitude",
    "GPSAltitudeRef", "GPSAltitude", "GPSTimeStamp", "GPSSatellites", "GPSStatus", "GPSMeasureMode",
    "GPSDOP", "GPSSpeedRef", "GPSSpeed", "GPSTrackRef", "GPSTrack", "GPSImgDirectionRef",
    "GPSImgDirection", "GPSMapDatum", "GPSDestLatitudeRef", "GPSDestLatitude", "GPSDestLongitudeRef",
    "GPSDestLongitude", "GPSDestBearingRef", "GPSDestBearing", "GPSDestDistanceRef", "GPSDestDistance",
    "GPSProcessingMethod", "GPSAreaInformation", "GPSDateStamp", "GPSDifferential",
    "GPSHPositioningError",
]))

EXIF_IFD_POINTER = 0x8769
GPS_IFD_POINTER = 0x8825

# TIFF field types: id -> (size in bytes, struct code); rationals are two codes.
_TYPES = {1: (1, "B"), 2: (1, "s"), 3: (2, "H"), 4: (4, "L"), 5: (8, "LL"), 6: (1, "b"), 7: (1, "s"),
          8: (2, "h"), 9: (4, "l"), 10: (8, "ll"), 11: (4, "f"), 12: (8, "d")}


class _Tiff:
    def __init__(self, data: bytes):
        self.data = data
        self.order = "<" if data[:2] == b"II" else ">"

    def unpack(self, fmt: str, offset: int):
        size = struct.calcsize(self.order + fmt)
        if offset < 0 or offset + size > len(self.data):
            return None
        return struct.unpack_from(self.order + fmt, self.data, offset)

    def value(self, typ: int, count: int, field_offset: int):
        size, code = _TYPES[typ]
        total = size * count
        if total <= 4:
            start = field_offset + 8
        else:
            pointer = self.unpack("L", field_offset + 8)
            if pointer is None:
                return None
            start = pointer[0]
        if start < 0 or start + total > len(self.data):
            return None
        raw = self.data[start:start + total]
        if typ == 2:
            return raw.removesuffix(b"\x00").decode("latin-1")
        if typ == 7:
            return raw
        if typ in (5, 10):
            nums = struct.unpack(self.order + code[0] * (2 * count), raw)
            return [(nums[2 * i], nums[2 * i + 1]) for i in range(count)]
        values = list(struct.unpack(self.order + code * count, raw))
        return values

    def ifd(self, offset: int) -> dict[int, object]:
        head = self.unpack("H", offset)
        if head is None:
            return {}
        entries: dict[int, object] = {}
        for i in range(head[0]):
            field = offset + 2 + 12 * i
            fixed = self.unpack("HHL", field)
            if fixed is None:
                break
            tag, typ, count = fixed
            if typ not in _TYPES or count > len(self.data):
                continue
            value = self.value(typ, count, field)
            if value is not None:
                entries[tag] = value
        return entries


def _exif_block(content: bytes) -> bytes | None:
    """The TIFF bytes of the first Exif APP1 segment of a JPEG, if any."""
    if not content or content[:3] != b"\xff\xd8\xff":
        return None
    i, n = 2, len(content)
    while i + 4 <= n:
        if content[i] != 0xFF:
            return None
        marker = content[i + 1]
        if marker == 0xFF:
            i += 1
            continue
        if marker in (0xD8, 0x01) or 0xD0 <= marker <= 0xD7:
            i += 2
            continue
        if marker in (0xD9, 0xDA):
            return None
        length = (content[i + 2] << 8) | content[i + 3]
        if length < 2:
            return None
        segment = content[i + 4:i + 2 + length]
        if marker == 0xE1 and segment[:6] == b"Exif\x00\x00":
            return segment[6:]
        i += 2 + length
    return None


def read_exif(content: bytes | None) -> tuple[dict[int, object], dict[int, object], dict[int, object]] | None:
    """Tags of the main image, of its Exif directory and of its GPS directory; None when there is no readable EXIF."""
    block = _exif_block(content or b"")
    if block is None or len(block) < 8 or block[:2] not in (b"II", b"MM"):
        return None
    tiff = _Tiff(block)
    header = tiff.unpack("HL", 2)
    if header is None or header[0] != 42:
        return None
    tags = tiff.ifd(header[1])
    def directory(pointer_tag: int) -> dict[int, object]:
        pointer = tags.get(pointer_tag)
        found = isinstance(pointer, list) and len(pointer) == 1 and isinstance(pointer[0], int)
        return tiff.ifd(pointer[0]) if found else {}

    return tags, directory(EXIF_IFD_POINTER), directory(GPS_IFD_POINTER)


# Segments the JVM-side walk steps over before giving up and sending the whole file.
MAX_SEGMENT_STEPS = 32

# 'Exif' followed by two zero bytes, the header of the Exif APP1 segment, as hex.
_EXIF_HEADER_HEX = "457869660000"
_STANDALONE_MARKERS = ["D8", "01", "D0", "D1", "D2", "D3", "D4", "D5", "D6", "D7"]


def exif_segment_bytes(content) -> Column:
    """The bytes ``read_exif`` needs: SOI plus the Exif segment, null, or the whole file.

    The same segment walk as the reader, written with built-in functions:
    null for non-JPEG bytes and for JPEGs whose walk ends without an Exif
    segment, ``FFD8`` + the Exif segment when found, and the unchanged bytes
    when ``MAX_SEGMENT_STEPS`` steps do not settle it.
    """
    c = F.col(content) if isinstance(content, str) else content
    size = F.length(c)

    def step(acc, _):
        off, status = acc["off"], acc["status"]
        marker = F.hex(F.substring(c, off + 1, 2))
        second = F.substring(marker, 3, 2)
        seg_len = F.conv(F.hex(F.substring(c, off + 3, 2)), 16, 10).cast("int")
        is_exif = (second == "E1") & (F.hex(F.substring(c, off + 5, 6)) == _EXIF_HEADER_HEX)
        new_status = (F.when(status != 0, status)
                      .when(off + 4 > size, F.lit(2))
                      .when(F.substring(marker, 1, 2) != "FF", F.lit(2))
                      .when(second == "FF", F.lit(0))
                      .when(second.isin(_STANDALONE_MARKERS), F.lit(0))
                      .when(second.isin("D9", "DA"), F.lit(2))
                      .when(seg_len < 2, F.lit(2))
                      .when(is_exif, F.lit(1))
                      .otherwise(F.lit(0)))
        new_off = (F.when(new_status != 0, off)
                   .when(second == "FF", off + 1)
                   .when(second.isin(_STANDALONE_MARKERS), off + 2)
                   .otherwise(off + 2 + seg_len))
        return F.struct(new_off.cast("int").alias("off"), new_status.cast("int").alias("status"))

    start = F.struct(F.lit(2).alias("off"), F.lit(0).alias("status"))
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_SEGMENT_STEPS)), start, step)
    seg_len = F.conv(F.hex(F.substring(c, walk["off"] + 3, 2)), 16, 10).cast("int")
    segment = F.concat(F.unhex(F.lit("FFD8")), F.substring(c, walk["off"] + 1, seg_len + 2))
    is_jpeg = F.hex(F.substring(c, 1, 3)) == "FFD8FF"
    return (F.when(c.isNull() | ~is_jpeg, F.lit(None).cast("binary"))
            .when(walk["status"] == 1, segment)
            .when(walk["status"] == 2, F.lit(None).cast("binary"))
            .otherwise(c))


def _as_text(value) -> str:
    if isinstance(value, str):
        return value
    if isinstance(value, bytes):
        return value.hex()
    if isinstance(value, list):
        return ",".join(f"{v[0]}/{v[1]}" if isinstance(v, tuple) else str(v) for v in value)
    return str(value)


def _named(entries: dict[int, object], names: dict[int, str]) -> list[tuple[str, str]]:
    return [(names.get(tag, str(tag)), _as_text(v)) for tag, v in sorted(entries.items())]


def _rationals(value) -> list[dict] | None:
    if isinstance(value, list) and all(isinstance(v, tuple) for v in value):
        return [{"num": int(a), "den": int(b)} for a, b in value]
    return None


def _ref(value) -> str | None:
    """A reference letter such as N, without what may fill up its field."""
    return value.split("\x00", 1)[0] if isinstance(value, str) else None


RATIONALS = T.ArrayType(T.StructType([T.StructField("num", T.LongType()), T.StructField("den", T.LongType())]))

GPS_FIELDS = T.StructType([
    T.StructField("lat_ref", T.StringType()),
    T.StructField("lat", RATIONALS),
    T.StructField("lon_ref", T.StringType()),
    T.StructField("lon", RATIONALS),
])

EXIF_FIELDS = T.StructType([
    T.StructField("has_exif", T.BooleanType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("exif", T.MapType(T.StringType(), T.StringType())),
    T.StructField("gps", T.MapType(T.StringType(), T.StringType())),
    *GPS_FIELDS.fields,
])


def _decode_batch(batch: pa.RecordBatch, passthrough: list[str], full: bool, out_schema: pa.Schema) -> pa.RecordBatch:
    contents = batch.column(batch.schema.get_field_index("content")).to_pylist()
    cols: dict[str, list] = {name: batch.column(batch.schema.get_field_index(name)).to_pylist()
                             for name in passthrough}
    extra: dict[str, list] = {f.name: [] for f in (EXIF_FIELDS if full else GPS_FIELDS).fields}
    for content in contents:
        decoded = read_exif(content)
        tags, exif, gps = decoded if decoded else ({}, {}, {})
        if full:
            extra["has_exif"].append(decoded is not None)
            extra["tags"].append(_named(tags, EXIF_TAG_NAMES))
            extra["exif"].append(_named(exif, EXIF_TAG_NAMES))
            extra["gps"].append(_named(gps, GPS_TAG_NAMES))
        extra["lat_ref"].append(_ref(gps.get(1)))
        extra["lat"].append(_rationals(gps.get(2)))
        extra["lon_ref"].append(_ref(gps.get(3)))
        extra["lon"].append(_rationals(gps.get(4)))
    cols.update(extra)
    return pa.RecordBatch.from_pydict(cols, schema=out_schema)


def _decode(df: DataFrame, full: bool) -> DataFrame:
    passthrough = [c for c in df.columns if c != "content"]
    extra = EXIF_FIELDS if full else GPS_FIELDS
    out = T.StructType([f for f in df.schema.fields if f.name != "content"] + list(extra.fields))
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _decode_batch(batch, passthrough, full, arrow_schema)
    return df.mapInArrow(run, out)


def with_gps_fields(df: DataFrame) -> DataFrame:
    """Replace ``content`` by the raw GPS fields: lat_ref, lat, lon_ref, lon (rationals)."""
    return _decode(df.withColumn("content", exif_segment_bytes("content")), full=False)


def with_exif(df: DataFrame) -> DataFrame:
    """Replace ``content`` by has_exif, three maps of tags by name and the raw GPS fields.

    ``tags`` are those of the main image, ``exif`` and ``gps`` those of its Exif and GPS directories.
    """
    return _decode(df.withColumn("content", exif_segment_bytes("content")), full=True)
