"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct five-word shingles; two are linked when
the Jaccard similarity of their sets reaches a threshold.

1. ``sketch`` reduces each set to 128 minwise tokens. Documents with equal sets
   form one class and go on as one representative.
2. ``branch`` sends each representative down 20 independent trees. A node picks
   one minwise token, and documents that agree on it stay together, so the more
   similar two documents are, the deeper they share a path. Six levels down, two
   documents at similarity 0.85 still share a node in at least one of the 20
   trees with probability above 0.9999. Nodes that are still large branch on.
3. ``compare_nodes`` compares the few documents left in a node exhaustively, by
   their sketches, with a margin below the threshold. Their connected components
   are candidate groups.
4. ``confirm`` gives each candidate group its full shingle sets and keeps exactly
   the links that reach the threshold.

Comparisons walk a group breadth first: a document that has been linked is not
compared with the ones found before it. That yields one link per document
instead of all pairs, and the same components. A group beyond a task's share is
cut into blocks, and each block meets a few members of the whole group, which
connects the blocks of near copies. Only members that are still apart from the
group's largest component then meet all the others (``link_groups``).
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trellis.llm.textops import Words, mix, text_slices, window_hashes
from trellis.operators.components import connected_components
from trellis.session import join_path
from trellis.sources.sinks import stage_table

SHINGLE_WORDS = 5
TOKENS = 128
TREES = 20
LEVELS = 6
EXTRA_LEVELS = 3
EXTRA_ROUNDS = 2
NODE_LIMIT = 2_000
SETS_PER_BLOCK = 400
# Four standard deviations of a 128-token estimate at similarity 0.85.
MARGIN = 0.13
# About how many members of a large group each of its blocks meets.
PIVOTS = 8
# Size of the bitmap that picks the documents worth moving: 4 MB, whatever their number.
FILTER_BITS = 1 << 25

_U = np.uint64
# Where a token whose own range is empty looks for another one, in order.
_DETOURS = np.random.default_rng(7).integers(0, TOKENS, (64, TOKENS))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z fold to lower case.

    A text of fewer than five words has its whole word sequence as one shingle,
    one without words an empty set.
    """
    words = Words(texts, lower=True)
    hashes, out = words.hashes, []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        size = min(SHINGLE_WORDS, b - a)
        out.append(np.unique(window_hashes(hashes[a:b], size)) if size else np.empty(0, np.uint64))
    return out


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The lowest hash in each of 128 equal ranges, 16 bits of it; empty ranges borrow from others."""
    edges = np.arange(TOKENS, dtype=np.uint64) << _U(57)
    at = np.searchsorted(shingles, edges)
    ends = np.append(at[1:], len(shingles))
    filled = at < ends
    source = np.arange(TOKENS)
    for detour in _DETOURS:
        if filled[source].all():
            break
        source = np.where(filled[source], source, detour)
    else:
        source = np.where(filled[source], source, np.flatnonzero(filled)[0])
    return (mix(shingles[at[source]]) >> _U(48)).astype("<u2")


def sketch(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, set_digest, tokens)``; digest and tokens are null for empty sets."""
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[key].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_digest", T.BinaryType()), T.StructField("tokens", T.BinaryType()),
    ])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            sets = shingle_sets(piece.column("text"))
            columns = [
                piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]),
                pa.array([minwise_tokens(s).tobytes() if len(s) else None for s in sets]),
            ]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def branch(rows: DataFrame, levels: int, copies: int, seed: int) -> DataFrame:
    """Send each ``(node, doc_id, tokens)`` row to ``copies`` nodes ``levels`` further down.

    Which token a node picks depends on the node alone, so all its documents
    branch on the same one.
    """
    schema = T.StructType([T.StructField("node", T.LongType()), rows.schema["doc_id"]])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), "<u2").reshape(-1, TOKENS)
            start = batch.column("node").to_numpy().view(np.uint64)
            every = np.arange(len(tokens))
            for copy in range(copies):
                node = mix(start + _U(seed * 1000 + copy + 1))
                for _ in range(levels):
                    picked = (node >> _U(40)).astype(np.int64) % TOKENS
                    node = mix(node ^ (tokens[every, picked].astype(np.uint64) + _U(1)))
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column("doc_id")], schema=arrow)

    return rows.select("node", "doc_id", "tokens").mapInArrow(run, schema)


def _nodes(sketches: DataFrame, folder: str) -> DataFrame:
    """``(node, doc_id, rows)`` for all nodes with company, ``rows`` being the node's size."""
    kept, frontier = None, branch(sketches.withColumn("node", F.lit(0).cast("long")), LEVELS, TREES, 1)
    for step in range(EXTRA_ROUNDS + 1):
        frontier = stage_table(frontier, join_path(folder, f"branched-{step}"))
        sizes = frontier.groupBy("node").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        shared = stage_table(frontier.join(sizes, "node"), join_path(folder, f"nodes-{step}"))
        large = shared.where(F.col("rows") > NODE_LIMIT)
        if step == EXTRA_ROUNDS or large.isEmpty():
            return shared if kept is None else kept.unionByName(shared)
        small = shared.where(F.col("rows") <= NODE_LIMIT)
        kept = small if kept is None else kept.unionByName(small)
        frontier = branch(large.join(sketches, "doc_id"), EXTRA_LEVELS, 3, step + 2)


def in_blocks(groups: DataFrame, group: str, limit: int, member: str = "doc_id") -> DataFrame:
    """Cut groups of more than ``limit`` ``rows`` into blocks and give every pair of blocks a task.

    Adds ``task``; each member of a group of n blocks goes to n tasks.
    """
    blocks = F.ceil(F.col("rows") / limit).cast("int")
    own = F.pmod(F.xxhash64(member), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(0))))
    spread = groups.select("*", own.alias("_own"), other.alias("_other"))
    return spread.withColumn("task", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
                             ).drop("_own", "_other", "rows", group)


def link_groups(groups: DataFrame, limit: int, compare: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Links ``(a, b)`` that connect the members of each group as comparing all pairs would.

    ``groups`` has one row ``(group, doc_id, rows)`` per member, ``rows`` being the
    group's size; ``compare`` turns ``(task, doc_id)`` rows into the links inside each
    task. Near copies of one text cost time in proportion to their number. A pair of
    members in one component needs no link of its own, so after the first comparison
    only pairs with a member outside the group's largest component are left.
    """
    blocks = F.ceil(F.col("rows") / limit).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pivot = (blocks > 1) & (F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.col("rows")) < PIVOTS)
    every = lambda n: F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    met = groups.select("group", "doc_id", F.explode(F.when(pivot, every(blocks)).otherwise(F.array(own))).alias("i"))
    links = stage_table(compare(met.select(F.xxhash64("group", "i").alias("task"), "doc_id")), join_path(folder, "links-0"))
    large = groups.where(blocks > 1)
    if large.isEmpty():
        return links
    found = connected_components(links, join_path(folder, "linked")).withColumnRenamed("id", "doc_id")
    large = large.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = large.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                      (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    apart = stage_table(large.join(main, "group"), join_path(folder, "apart"))
    if apart.isEmpty():
        return links
    shares = F.ceil(F.col("others") / limit).cast("int")
    other = F.pmod(F.xxhash64("doc_id", F.lit("other")), shares).cast("int")
    as_any = apart.select("group", "doc_id", own.alias("i"), F.explode(every(shares)).alias("j"))
    as_other = apart.where("component != main").select("group", "doc_id", F.explode(every(blocks)).alias("i"), other.alias("j"))
    met = as_any.union(as_other).select(F.xxhash64("group", "i", "j").alias("task"), "doc_id").distinct()
    return links.union(stage_table(compare(met), join_path(folder, "links-1")))


def forest(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect 0..count-1 like all similar pairs would, found breadth first."""
    links, left = [], np.arange(count)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = similar(at, left)
            found = left[near]
            links += [(at, x) for x in found]
            queue += list(found)
            left = left[~near]
    return links


def _link_tasks(rows: DataFrame, data: str, link: Callable[[list[bytes]], list[tuple[int, int]]]) -> DataFrame:
    """Apply ``link`` to the ``data`` of each ``task`` and return its links as ``(a, b)`` ids."""
    kind = rows.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    arrow = to_arrow_schema(schema)

    def edges(ids: list, values: list[bytes]) -> pa.RecordBatch:
        found = link(values) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[x[k]] for x in found], arrow.field(k).type) for k in (0, 1)],
                                          schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, values = None, [], []
        for batch in batches:
            for t, i, v in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if t != task:
                    if len(ids) > 1:
                        yield edges(ids, values)
                    task, ids, values = t, [], []
                ids.append(i)
                values.append(v)
        yield edges(ids, values)

    ordered = rows.select("task", "doc_id", data).repartition("task").sortWithinPartitions("task")
    return ordered.mapInArrow(run, schema)


def compare_nodes(nodes: DataFrame, sketches: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Links ``(a, b)`` between documents of a node whose tokens agree often enough."""
    least = (threshold - MARGIN) * TOKENS

    def link(values: list[bytes]) -> list[tuple[int, int]]:
        tokens = np.frombuffer(b"".join(values), "<u2").reshape(-1, TOKENS)
        return forest(len(tokens), lambda at, left: (tokens[left] == tokens[at]).sum(axis=1) >= least)

    def compare(members: DataFrame) -> DataFrame:
        return _link_tasks(members.join(sketches.select("doc_id", "tokens"), "doc_id"), "tokens", link).distinct()

    return link_groups(nodes.withColumnRenamed("node", "group"), NODE_LIMIT, compare, folder)


def likely_members(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``wanted``, and a few others.

    A bitmap of hashed ids goes to all tasks, so a join after it need not move the other rows.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = (wanted.select(bucket.alias("_bucket"), bit.alias("_bit")).repartition("_bucket")
             .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(marks), (bucket == F.col("_bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def confirm(docs: DataFrame, groups: DataFrame, percent: int, folder: str, key: str = "doc_id",
            text: str = "text") -> DataFrame:
    """Links ``(a, b)`` inside each ``(id, component)`` group that hold on the full shingle sets."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("rows"))
    members = groups.join(sizes, "component").select(F.col("component").alias("group"), F.col("id").alias("doc_id"), "rows")
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([texts.schema["doc_id"], T.StructField("tasks", T.ArrayType(T.LongType())),
                           T.StructField("shingles", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(piece.column("text"))], pa.binary())
            columns = [piece.column("doc_id"), piece.column("tasks"), sets]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def link(values: list[bytes]) -> list[tuple[int, int]]:
        sizes = np.array([len(v) // 8 for v in values])
        first = np.cumsum(sizes) - sizes
        distinct, number = np.unique(np.frombuffer(b"".join(values), np.uint64), return_inverse=True)

        def similar(at: int, left: np.ndarray) -> np.ndarray:
            mine = np.zeros(len(distinct), np.int32)
            mine[number[first[at]:first[at] + sizes[at]]] = 1
            common = np.add.reduceat(mine[number], first)[left]
            return 100 * common >= percent * (sizes[at] + sizes[left] - common)

        return forest(len(values), similar)

    calls = itertools.count()

    def compare(met: DataFrame) -> DataFrame:
        tasks = stage_table(met.groupBy("doc_id").agg(F.collect_set("task").alias("tasks")), join_path(folder, f"tasks-{next(calls)}"))
        # Hashing the short task lists spares sorting whole texts.
        sets = likely_members(texts, tasks).join(tasks.hint("shuffle_hash"), "doc_id").select("doc_id", "tasks", "text").mapInArrow(run, schema)
        return _link_tasks(sets.select("doc_id", F.explode("tasks").alias("task"), "shingles"), "shingles", link).distinct()

    return link_groups(members, SETS_PER_BLOCK, compare, folder)


def near_duplicates(docs: DataFrame, folder: str, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between documents
    whose shingle sets share at least ``percent`` in 100 of their union. Texts
    without words are linked with nothing. Ids should be unique: rows that repeat
    an id are taken for one document. Intermediate tables go to the new ``folder``.
    """
    sketches = stage_table(sketch(docs, key, text), join_path(folder, "sketches"))
    filled = sketches.where(F.col("set_digest").isNotNull() & F.col("doc_id").isNotNull())
    classes = stage_table(filled.groupBy("set_digest").agg(F.min("doc_id").alias("first_id")),
                          join_path(folder, "classes"))
    first = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    first = first.select("doc_id", "tokens")
    close = compare_nodes(_nodes(first, folder), first, percent / 100, join_path(folder, "near"))
    groups = stage_table(connected_components(close, join_path(folder, "candidates")), join_path(folder, "groups"))
    links = confirm(docs, groups, percent, join_path(folder, "full"), key, text)
    components = connected_components(links, join_path(folder, "confirmed"))
    named = classes.join(components, F.col("first_id") == F.col("id"), "left").select(
        "set_digest", F.coalesce("component", "first_id").alias("component_id"))
    return sketches.join(named, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
