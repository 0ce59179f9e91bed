"""Repeated lines, exact or within one edit, by a deletion-neighbourhood join.

Two lines are within one edit (a character inserted, deleted or exchanged) only
if they, or what is left after deleting one character of either, are equal. So
each line stands for itself and all its one-character deletions, equal variants
are joined, and the edit distance of the joined lines is verified.

Sending every variant of every line across the cluster would multiply the
corpus. One edit leaves either the first or the last half of a line as it was, so
lines are first grouped by the hashes of their halves; lines whose halves nobody
shares have no partner, and the variants of the others are made and joined
inside their group. Short lines share their halves with too many others, so they
are grouped by the hashes of their variants. Large groups are cut into blocks, and each pair of blocks is
a task of its own.

Lines keep their order: the earliest one by document id and line number stays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trellis.llm.near_dedup import in_blocks
from trellis.llm.textops import text_slices
from trellis.operators.components import connected_components
from trellis.session import join_path
from trellis.sources.sinks import stage_table

# In shorter lines one edit can change the meaning; unless asked for, only exact copies count there.
MIN_CHARACTERS = 16
# Lines up to this length are grouped by their variants, lines from this length on by their halves.
SHORT_LINE = 16
GROUP_LIMIT = 500


def _digests(values: list[str], size: int) -> np.ndarray:
    data = b"".join(blake2b(v.encode("utf-8", "surrogatepass"), digest_size=size).digest() for v in values)
    return np.frombuffer(data, np.int64).reshape(-1, size // 8)


def _halves(line: str) -> list[str]:
    """First and last halves; lines whose lengths differ by one share a length of half."""
    out = []
    for n in {len(line) // 2, (len(line) - 1) // 2}:
        out += [f"<{n}:{line[:n]}", f">{n}:{line[len(line) - n:]}"]
    return out


def _variants(line: str) -> set[str]:
    """The line and what is left of it after deleting one character."""
    return {line, *(line[:k] + line[k + 1:] for k in range(len(line)))}


def _group_keys(line: str) -> list[str]:
    """Lines within one edit of each other have a key in common."""
    keys = [f"={v}" for v in _variants(line)] if len(line) <= SHORT_LINE else []
    return keys + (_halves(line) if len(line) >= SHORT_LINE else [])


def _each_line(docs: DataFrame, key: str, text: str, columns: list[T.StructField], make) -> DataFrame:
    """Rows that ``make(ids, numbers, lines)`` builds from the non-blank lines of each text."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[key].dataType), *columns])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            ids, numbers, lines = [], [], []
            for i, value in enumerate(piece.column("text").to_pylist()):
                for n, line in enumerate((value or "").split("\n")):
                    if line.strip():
                        ids.append(i)
                        numbers.append(n)
                        lines.append(line)
            at, *rest = make(np.array(ids, np.int64), np.array(numbers, np.int32), lines)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(at)), *[pa.array(c, f.type) for c, f in zip(rest, list(arrow)[1:])]],
                schema=arrow)

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


_LINE = [T.StructField("line_no", T.IntegerType()), T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]


def _numbered(ids, numbers, lines):
    digest = _digests(lines, 16)
    return ids, numbers, digest[:, 0], digest[:, 1]


def _line_keys(ids, numbers, lines, min_characters):
    keys = [_group_keys(x) if len(x) >= min_characters else [] for x in lines]
    digest, count = _digests(lines, 16), [len(k) for k in keys]
    return (np.repeat(ids, count), np.repeat(digest[:, 0], count),
            _digests([h for k in keys for h in k], 8)[:, 0])


def _with_text(ids, numbers, lines):
    return *_numbered(ids, numbers, lines), lines


def within_one_edit(x: str, y: str) -> bool:
    if len(x) > len(y):
        x, y = y, x
    if len(y) - len(x) > 1:
        return False
    same = next((i for i, (p, q) in enumerate(zip(x, y, strict=False)) if p != q), len(x))
    return x[same:] == y[same + 1:] or x[same + 1:] == y[same + 1:]


def close_pairs(lines: list[str]) -> list[tuple[int, int]]:
    """Pairs of different lines within one edit, by joining equal deletion variants."""
    head = min(map(len, lines)) and next((i for i, c in enumerate(zip(*lines, strict=False)) if len(set(c)) > 1),
                                         min(map(len, lines)))
    variants = defaultdict(list)
    for i, line in enumerate(lines):
        # The common beginning of the group is the same in every variant.
        rest = line[max(head - 1, 0):]
        for variant in _variants(rest):
            variants[hash(variant)].append(i)
    pairs = {(i, j) for at in variants.values() if len(at) > 1 for n, i in enumerate(at) for j in at[n + 1:]}
    return [(i, j) for i, j in sorted(pairs) if lines[i] != lines[j] and within_one_edit(lines[i], lines[j])]


def _links(groups: DataFrame) -> DataFrame:
    """``(a, b)``: each earlier and later line within one edit, from rows of ``(task, doc_id, line_no, a, b, line)``."""
    line = T.StructType([groups.schema[c] for c in ("doc_id", "line_no", "a", "b")])
    schema = T.StructType([T.StructField("a", line), T.StructField("b", line)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: dict) -> pa.RecordBatch:
            rows = list(rows.values())
            pairs = close_pairs([r[4] for r in rows]) if len(rows) > 1 else []
            pairs = [sorted((rows[i][:4], rows[j][:4])) for i, j in pairs]
            ends = [[dict(zip(line.names, pair[k], strict=True)) for pair in pairs] for k in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(e, f.type) for e, f in zip(ends, arrow, strict=True)], schema=arrow)

        task, rows = None, {}
        for batch in batches:
            for t, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if t != task:
                    if len(rows) > 1:
                        yield linked(rows)
                    task, rows = t, {}
                rows[tuple(row[2:4])] = row
        yield linked(rows)

    return groups.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema).distinct()


def line_classes(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                 min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``(doc_id, line_no, copy, near_copy, links, class_doc, class_line)`` for every line that is not blank.

    ``copy`` marks lines equal to an earlier one, ``near_copy`` the first
    occurrence of a line within one edit of an earlier, different line, where both
    have at least ``min_characters``; 1 compares all lines. ``links`` counts the
    different lines within one edit of the line. Lines that are equal or linked,
    directly or through others, form a class, named by the document and number of its
    first line. Null texts have no
    lines; documents with a null id are left out. Intermediate tables go to the
    new ``folder``.
    """
    docs = docs.where(F.col(key).isNotNull())
    lines = stage_table(_each_line(docs, key, text, _LINE, _numbered), join_path(folder, "lines"))
    first = stage_table(lines.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line_no")).alias("first")),
                        join_path(folder, "first"))
    halves = _each_line(docs, key, text, [T.StructField("a", T.LongType()), T.StructField("half", T.LongType())],
                        partial(_line_keys, min_characters=min_characters))
    halves = stage_table(halves.select("a", "half").distinct(), join_path(folder, "halves"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    spread = in_blocks(halves.join(shared, "half"), "half", GROUP_LIMIT, "a")
    tasks = spread.groupBy("a").agg(F.collect_set("task").alias("tasks"))
    wanted = first.join(tasks, "a").select(F.col("first.doc_id").alias("doc_id"), F.col("first.line_no").alias("line_no"), "tasks")
    texts = _each_line(docs, key, text, [*_LINE, T.StructField("line", T.StringType())], _with_text)
    groups = texts.join(wanted.hint("shuffle_hash"), ["doc_id", "line_no"]).select(
        F.explode("tasks").alias("task"), "doc_id", "line_no", "a", "b", "line")
    links = stage_table(_links(groups), join_path(folder, "links"))
    ends = links.select(F.col("a").alias("id"), F.lit(False).alias("later")).union(links.select("b", F.lit(True)))
    linked = (ends.groupBy("id").agg(F.count(F.lit(1)).alias("links"), F.max("later").alias("later"))
              .join(connected_components(links, join_path(folder, "classes")), "id")
              .select("id.a", "id.b", "links", "later", "component"))
    is_first = F.struct("doc_id", "line_no") == F.col("first")
    return lines.join(first, ["a", "b"]).join(linked, ["a", "b"], "left").select(
        "doc_id", "line_no", (~is_first).alias("copy"), (is_first & F.coalesce("later", F.lit(False))).alias("near_copy"),
        F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component.doc_id", "first.doc_id").alias("class_doc"),
        F.coalesce("component.line_no", "first.line_no").alias("class_line"))


def repeated_lines(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text",
                   min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``(doc_id, line_no, copy, near_copy)`` of ``line_classes``."""
    return line_classes(docs, folder, key, text, min_characters).select("doc_id", "line_no", "copy", "near_copy")
