"""Secret scan: known patterns, and strings that a primed compressor has never seen.

Three patterns find assigned credentials, access keys and long hexadecimal
strings. Other long strings near a word like ``auth`` or ``secret`` are candidates.
A candidate is measured by the bytes it adds to the compressed text before it,
with a dictionary of the identifiers that surround sensitive words anywhere in
the corpus. Copies of a passage count once there, and strings that are random by
themselves stay out, so a key does not become known by being copied. Names and prose are put together from known pieces and add little;
a random key adds about as many bytes as it has characters and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.llm.textops import text_slices, with_text_facts

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "novel"]

SENSITIVE = re.compile(r"pass(?:word|wd|phrase)|secret|token|credential|api_?key|private_?key|auth|bearer|akia", re.I | re.A)
LEAST_LENGTH = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{3,}")
STRING = re.compile(r"[A-Za-z0-9+/_=-]+")

CONTEXT = 200
REACH = 64
DICTIONARY_NAMES = 4_000
# Bytes added per character; random base-64 text adds 0.75 at the very least.
NOVELTY = 0.75

Span = tuple[int, int, int]


def _known(text: str) -> list[Span]:
    """(start, kind, end) of the pattern matches, per kind leftmost first and not overlapping."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    return spans + [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]


def _candidates(text: str) -> Iterator[tuple[list[tuple[int, int]], tuple[int, int]]]:
    """Long strings at most ``REACH`` characters before or after a sensitive word.

    Each comes as its long parts between the sensitive words inside it, and as a whole.
    """
    words = [m.span() for m in SENSITIVE.finditer(text)]
    near = 0
    for m in CANDIDATE.finditer(text) if words else ():
        while near < len(words) and words[near][1] < m.start() - REACH:
            near += 1
        if near == len(words):
            return
        if words[near][0] > m.end() + REACH:
            continue
        parts, start = [], m.start()
        for k in range(near, len(words)):
            if words[k][0] >= m.end():
                break
            if words[k][0] >= start:
                parts.append((start, words[k][0]))
                start = words[k][1]
        parts.append((start, m.end()))
        yield [(s, e) for s, e in parts if e - s >= LEAST_LENGTH], m.span()


def _is_random(scanner: Scanner, text: str, string: re.Match) -> bool:
    """Whether the text on both sides, without other copies of the string, leaves it novel."""
    around = text[max(0, string.start() - CONTEXT):string.start()] + text[string.end():string.end() + CONTEXT]
    around = around.replace(string[0], "")
    if string[0].isupper():  # constants are words in capitals
        around = around.upper()
    return scanner.novelty(around, string[0]) >= NOVELTY


def _names(scanner: Scanner, text: str) -> Iterator[tuple[str, int, bool]]:
    """(identifier, hash of its passage, whether it belongs to a random string) around sensitive words."""
    end = 0
    for word in SENSITIVE.finditer(text):
        start, end = max(end, word.start() - CONTEXT), max(end, word.end() + CONTEXT)
        passage = int.from_bytes(blake2b(text[start:end].encode(), digest_size=8).digest(), "little", signed=True)
        for cut in STRING.finditer(text, start, end):
            if cut.start() == start and start and STRING.match(text, start - 1):
                continue  # the passage before has it, or it begins out of reach
            whole = STRING.match(text, cut.start())
            names = IDENTIFIER.findall(whole[0])
            if names:
                random = len(whole[0]) >= LEAST_LENGTH and _is_random(scanner, text, whole)
                yield from ((name, passage, random) for name in names)


def identifiers_near_secrets(docs: DataFrame, text: str = "text", most: int = DICTIONARY_NAMES) -> bytes:
    """The identifiers in the most different passages around sensitive words, the commonest last.

    Those that mostly occur in strings which are random without a dictionary are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(b"")
        for piece in text_slices(batches):
            found = {row for value in piece.column("text").to_pylist() for row in _names(scanner, value or "")}
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.bool_()), strict=True)],
                ["name", "passage", "random"])

    names = (docs.select(F.col(text).alias("text")).mapInArrow(run, "name string, passage long, random boolean")
             .distinct().groupBy("name").agg(F.count_if(~F.col("random")).alias("n"), F.count_if("random").alias("n_random"))
             .where("n > 1 and n > n_random"))
    # The dictionary has a fixed number of entries; every text took part in the counts.
    top = names.orderBy(F.desc("n"), "name").limit(most).collect()
    return " ".join(r["name"] for r in reversed(top)).encode()


class Scanner:
    """Finds secrets in single texts, with a compressor primed with ``dictionary``."""

    def __init__(self, dictionary: bytes):
        primed = None
        if len(dictionary) >= 8:
            primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._zstd = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)

    def novelty(self, before: str, candidate: str) -> float:
        """Compressed bytes that ``candidate`` adds to ``before``, per character."""
        prefix = before.encode()
        added = len(self._zstd.compress(prefix + candidate.encode())) - len(self._zstd.compress(prefix))
        return added / len(candidate)

    def scan(self, text: str | None) -> list[Span]:
        """(start, kind number, end) of all secrets, by start and then kind; offsets count code points."""
        if not text:
            return []
        spans = _known(text)
        taken = [(s, e) for s, _, e in spans]
        for parts, whole in _candidates(text):
            novel = [part for part in parts if self._is_secret(text, part, taken)]
            if not novel and parts != [whole] and self._is_secret(text, whole, taken):
                novel = [whole]
            spans += [(start, 3, end) for start, end in novel]
        return sorted(spans)

    def _is_secret(self, text: str, part: tuple[int, int], taken: list[tuple[int, int]]) -> bool:
        start, end = part
        if any(s < end and start < e for s, e in taken):
            return False
        return self.novelty(text[max(0, start - CONTEXT):start], text[start:end]) >= NOVELTY


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.StringType()),
                                  T.StructField("end", T.IntegerType())]))


def scan_texts(docs: DataFrame, keep: list[str], name: str = "spans", text: str = "text") -> DataFrame:
    """The ``keep`` columns and an array of ``(start, kind, end)`` for each whole text; null has none."""
    dictionary = docs.sparkSession.sparkContext.broadcast(identifiers_near_secrets(docs, text))

    def compute(texts: pa.Array) -> pa.Array:
        scanner = Scanner(dictionary.value)
        found = [[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in scanner.scan(t)] for t in texts.to_pylist()]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
        return pa.array(found, kind)

    return with_text_facts(docs, keep, name, SPANS, compute, text)
