"""Column expressions for the photo jobs: name filter, sanitiser, digest, format,
recognizer output parsing, GPS coordinates and JSON replies.

All of it runs in the JVM except the Unicode compatibility folding of file
names, a vectorised pandas UDF applied to one string column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Extensions the upload step accepts, compared case-sensitively with the text
# after the last '.' of the raw name.
ALLOWED_EXTENSIONS = ["txt", "pdf", "png", "jpg", "jpeg", "gif"]

# Candidates at or above this confidence count as likely plates.
PLATE_CONFIDENCE_THRESHOLD = 85.0

# Leading magic bytes of the recognised image formats, as hex.
JPEG_MAGIC = "FFD8FF"
PNG_MAGIC = "89504E470D0A1A0A"
GIF_MAGICS = ["474946383761", "474946383961"]  # GIF87a, GIF89a

# The recognizer output fields the jobs read; everything else is ignored.
RECOGNITION_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("candidates", T.ArrayType(T.StructType([
            T.StructField("plate", T.StringType()),
            T.StructField("confidence", T.DoubleType()),
        ]))),
    ]))),
])

PLATE = T.StructType([T.StructField("plate", T.StringType()), T.StructField("confidence", T.DoubleType())])
PLATES = T.ArrayType(PLATE)

# Python's str.split() white space within ASCII: space, \t \n \v \f \r and \x1c-\x1f.
_ASCII_WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F ]"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- upload names ----------------------------------------------------------


def extension(filename) -> Column:
    """Text after the last '.', or null when the name has no '.'."""
    filename = _c(filename)
    return F.when(filename.contains("."), F.substring_index(filename, ".", -1))


def has_allowed_extension(filename) -> Column:
    return F.coalesce(extension(filename).isin(ALLOWED_EXTENSIONS), F.lit(False))


def rejection_reason(filename) -> Column:
    """'no_extension', 'extension', or null for an accepted name."""
    filename = _c(filename)
    return (F.when(~filename.contains("."), F.lit("no_extension"))
            .when(~has_allowed_extension(filename), F.lit("extension")))


@F.pandas_udf(T.StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """NFKD-decompose and drop every non-ASCII character (pure-ASCII text passes as is)."""
    def fold(s):
        if s is None or s.isascii():
            return s
        return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    return names.map(fold, na_action="ignore")


def sanitize_filename(filename) -> Column:
    """The safe stored name: fold to ASCII, '/' to space, white-space runs to '_',
    drop characters outside ``A-Za-z0-9_.-``, strip '.' and '_' at both ends."""
    s = ascii_fold(_c(filename))
    s = F.regexp_replace(s, "/", " ")
    s = F.regexp_replace(s, f"^{_ASCII_WHITESPACE}+|{_ASCII_WHITESPACE}+$", "")
    s = F.regexp_replace(s, f"{_ASCII_WHITESPACE}+", "_")
    s = F.regexp_replace(s, r"[^A-Za-z0-9_.\-]", "")
    return F.regexp_replace(s, r"^[._]+|[._]+$", "")


# -- content ---------------------------------------------------------------


def content_digest(content) -> Column:
    """Lower-case hex MD5 of the bytes."""
    return F.md5(_c(content))


def image_format(content) -> Column:
    """'JPEG', 'PNG' or 'GIF' from the leading bytes; null for anything else."""
    head = F.hex(F.substring(_c(content), 1, 8))
    return (F.when(head.startswith(JPEG_MAGIC), F.lit("JPEG"))
            .when(head == PNG_MAGIC, F.lit("PNG"))
            .when(head.startswith(GIF_MAGICS[0]) | head.startswith(GIF_MAGICS[1]), F.lit("GIF")))


# -- recognizer output -----------------------------------------------------


def likely_plates(payload, threshold: float = PLATE_CONFIDENCE_THRESHOLD) -> Column:
    """(plate, confidence) candidates of the first result at or above ``threshold``, in order.

    Empty when the payload is missing or not a JSON object, when there is no
    first result or it has no candidates, and when any kept candidate lacks a
    plate (such a candidate voids the photo's whole list).
    """
    payload, strict = _c(payload), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # The reader ignores text after a value. Wrapped in a list and in an object, such text
    # breaks one or the other, whichever bracket it begins with.
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(RECOGNITION_SCHEMA), strict)
    held = F.from_json(F.concat(F.lit('{"v": '), payload, F.lit("}")), T.StructType([T.StructField("v", RECOGNITION_SCHEMA)]), strict)
    parsed = F.when((F.size(listed) == 1) & held["v"].isNotNull(), F.get(listed, 0))
    candidates = F.get(parsed["results"], 0)["candidates"]
    kept = F.filter(candidates, lambda c: c["confidence"] >= F.lit(threshold))
    voided = F.exists(kept, lambda c: c["plate"].isNull())
    empty = F.array().cast(PLATES)
    return F.when(voided, empty).otherwise(F.coalesce(kept.cast(PLATES), empty))


# -- GPS -------------------------------------------------------------------


def dms_to_degrees(rationals) -> Column:
    """d + m/60 + s/3600 from three (num, den) rationals; null on a zero denominator."""
    r = _c(rationals)

    def part(i):
        x = F.get(r, i)
        return F.try_divide(x["num"].cast("double"), x["den"].cast("double"))
    return part(0) + part(1) / F.lit(60.0) + part(2) / F.lit(3600.0)


def signed_coordinates(lat, lat_ref, lon, lon_ref) -> tuple[Column, Column]:
    """Signed decimal (lat, lon); both null unless all four tags are present and usable.

    A coordinate is negated unless its reference is exactly 'N' (or 'E').
    """
    lat, lat_ref, lon, lon_ref = map(_c, (lat, lat_ref, lon, lon_ref))
    lat_v, lon_v = dms_to_degrees(lat), dms_to_degrees(lon)
    usable = (F.coalesce(F.size(lat), F.lit(0)) >= 3) & (F.coalesce(F.size(lon), F.lit(0)) >= 3) \
        & (F.coalesce(F.length(lat_ref), F.lit(0)) > 0) & (F.coalesce(F.length(lon_ref), F.lit(0)) > 0) \
        & lat_v.isNotNull() & lon_v.isNotNull()
    signed_lat = F.when(lat_ref == "N", lat_v).otherwise(-lat_v)
    signed_lon = F.when(lon_ref == "E", lon_v).otherwise(-lon_v)
    return F.when(usable, signed_lat), F.when(usable, signed_lon)


# -- JSON replies ----------------------------------------------------------


def json_object(**fields: Column) -> Column:
    """A JSON object text with every field, nulls written as JSON null."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields.items()]), {"ignoreNullFields": "false"})
