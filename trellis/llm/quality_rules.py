"""Quality rules: a decision list learned from labelled text statistics.

``text_statistics`` measures every text. ``learn_rules`` covers the rejected
examples one rule at a time: it grows a conjunction of thresholds that is as
pure as possible on one half of the examples, prunes it on the other half, keeps
it if it is still precise there, removes what it covers and starts again. The
result is an ordered list that a person can read and that ``keep_expression``
turns into one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.llm.textops import WHITE_SPACE, Words, mix, per_text, window_hashes, with_text_facts

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words"]
STATISTICS = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Per class of the label, the most examples that learning reads.
EXAMPLES_PER_CLASS = 20_000


def _count_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    lines = Words(texts, separators=b"\n")
    n = len(texts)
    blank, symbol, head = np.zeros(256, bool), np.zeros(256, bool), np.ones(256, bool)
    blank[list(WHITE_SPACE)] = True
    symbol[list(SYMBOLS)] = True
    head[0x80:0xC0] = False
    n_words = np.diff(words.first)
    hashes = words.hashes
    document = np.repeat(np.arange(n), n_words)

    windows = window_hashes(hashes, 3)
    whole = document[:len(windows)] == document[2:2 + len(windows)]
    at = np.flatnonzero(whole)
    repeated = at[_in_groups(windows[at], document[at])]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[repeated + k] = True

    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    line_document = np.repeat(np.arange(n), np.diff(lines.first))[has_word]
    n_lines = np.bincount(line_document, minlength=n)
    distinct_lines = _distinct(lines.hashes[has_word], line_document, n)
    columns = [
        n_words,
        per_text(words.offsets, (head & ~blank)[words.data]),
        per_text(words.offsets, symbol[words.data]),
        n_lines - distinct_lines,
        per_text(words.first, covered),
        n_lines,
        _distinct(hashes, document, n),
    ]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def _keys(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    return mix(hashes + document.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _in_groups(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Where a hash occurs more than once in its document."""
    keys = _keys(hashes, document)
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _distinct(hashes: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of each document."""
    order = np.lexsort((hashes, document)) if len(hashes) < 2 else np.argsort(_keys(hashes, document))
    keys = _keys(hashes, document)[order]
    first = np.ones(len(keys), bool)
    first[1:] = np.diff(keys) != 0
    return np.bincount(document[order][first], minlength=n)


def text_statistics(docs: DataFrame, keep: list[str], name: str = "stats", text: str = "text") -> DataFrame:
    """The ``keep`` columns and a struct of counts over each whole text.

    Words are runs of anything but ASCII white space. ``word_chars`` counts their
    code points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    lines with a word that equal an earlier line of the text, ``n_repeat_words``
    the words inside three-word windows that occur twice or more in the text.
    A null text counts like an empty one: all zeros.
    """
    return with_text_facts(docs, keep, name, STATISTICS, _count_statistics, text)


def fails_base_rules(stats: Column) -> Column:
    """Too short to judge, or more than half of it repeats itself."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]))


def features(stats: Column) -> dict[str, Column]:
    """Length-free measures the rules may test, by name."""
    words, lines = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["n_lines"], F.lit(1))
    return {
        "words": stats["n_words"].cast("double"),
        "word_length": stats["word_chars"] / words,
        "symbols_per_word": stats["n_symbols"] / words,
        "duplicate_line_share": stats["n_dup_lines"] / lines,
        "repeated_word_share": stats["n_repeat_words"] / words,
        "words_per_line": stats["n_words"] / lines,
        "distinct_word_share": stats["n_distinct_words"] / words,
    }


@dataclass(frozen=True)
class Condition:
    """``feature <= threshold`` or ``feature > threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), bool)
    for c in rule:
        out &= (table[c.feature] > c.threshold) == c.above
    return out


def learn_rules(table: dict[str, np.ndarray], rejected: np.ndarray, min_precision: float = 0.9,
                min_covered: int = 5, max_conditions: int = 4, max_rules: int = 32,
                cuts: int = 64, weights: np.ndarray | None = None) -> list[Rule]:
    """Learn an ordered list of rules, each of which rejects what it covers.

    ``table`` maps feature names to equally long arrays. A rule enters the list
    only if at least ``min_precision`` of what it covers in the pruning half is
    rejected, so without such regularities, or without examples, the list is empty.
    ``weights`` says how many rows each example stands for, one unless given;
    gain and precision are those of the rows, ``min_covered`` counts examples.
    """
    rejected = np.asarray(rejected, bool)
    weights = np.ones(len(rejected)) if weights is None else np.asarray(weights, float)
    growing = np.arange(len(rejected)) % 3 != 2
    active, rules = np.ones(len(rejected), bool), []
    while len(rules) < max_rules:
        grow, prune = active & growing, active & ~growing
        if (rejected & grow).sum() < min_covered or not (rejected & prune).any():
            break
        rule = _grow({k: v[grow] for k, v in table.items()}, rejected[grow], weights[grow], max_conditions, cuts,
                     min_covered)
        rule = _prune(rule, {k: v[prune] for k, v in table.items()}, rejected[prune], weights[prune])
        covered = _holds(rule, table) & active
        held = covered & ~growing
        if not rule or covered.sum() < min_covered or not held.any():
            break
        if _share(rejected[held], weights[held]) < min_precision:
            break
        rules.append(rule)
        active &= ~covered
    return rules


def _share(rejected: np.ndarray, weights: np.ndarray) -> float:
    """Share of the weight that is rejected."""
    return weights[rejected].sum() / weights.sum()


def _grow(table: dict[str, np.ndarray], rejected: np.ndarray, weights: np.ndarray, max_conditions: int, cuts: int,
          min_covered: int) -> Rule:
    """Add the threshold with the largest information gain until only rejected rows are left."""
    rule, inside = [], np.ones(len(rejected), bool)
    while len(rule) < max_conditions and not rejected[inside].all():
        base, best = np.log2(_share(rejected[inside], weights[inside])), (1e-9, None)
        for name, values in table.items():
            values, bad, weight = values[inside], rejected[inside], weights[inside]
            for cut in _cuts(values, cuts):
                above = values > cut
                for side, part in ((True, above), (False, ~above)):
                    hits = bad & part
                    if hits.sum() >= min_covered:
                        gain = weight[hits].sum() * (np.log2(_share(bad[part], weight[part])) - base)
                        if gain > best[0]:
                            best = (gain, Condition(name, side, float(cut)))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= _holds((best[1],), table)
    return tuple(rule)


def _cuts(values: np.ndarray, cuts: int) -> np.ndarray:
    """Thresholds halfway between neighbouring values, at about ``cuts`` quantiles.

    Halfway leaves both sides of a clean gap the same room for unseen texts.
    """
    distinct = np.unique(values)
    at = np.searchsorted(distinct, np.quantile(values, np.linspace(0, 1, cuts + 2), method="lower"))
    at = np.unique(at[at < len(distinct) - 1])
    return (distinct[at] + distinct[at + 1]) / 2


def _prune(rule: Rule, table: dict[str, np.ndarray], rejected: np.ndarray, weights: np.ndarray) -> Rule:
    """The leading part of the rule with the best (hits - misses) / covered on held-back rows."""
    def worth(part: Rule) -> float:
        inside = _holds(part, table)
        return 2 * _share(rejected[inside], weights[inside]) - 1 if inside.any() else 0.0
    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def learn_from_labels(stats: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                      name: str = "stats", per_class: int = EXAMPLES_PER_CLASS) -> list[Rule]:
    """Learn rules from the labelled rows of ``stats``; label 0 means reject.

    At most about ``per_class`` examples of each class are read, chosen by a hash
    of the key, so the driver holds a bounded table of numbers. Each example weighs as
    many rows as it was chosen from, so a rule is as precise among all labelled rows as
    learning finds it. Null labels are ignored.
    """
    marks = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
             .groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_label")))
    counts = {r["_label"]: r["count"] for r in marks.groupBy("_label").count().collect()}
    if len(counts) < 2:
        return []
    shares = {value: min(1.0, per_class / count) for value, count in counts.items()}
    share = F.when(F.col("_label") == 0, F.lit(shares[0])).otherwise(F.lit(shares[1]))
    chosen = marks.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < share * (1 << 30))
    columns = features(F.col(name))
    rows = (stats.join(chosen, F.col(key) == F.col("_key")).where(~fails_base_rules(F.col(name)))
            .select("_key", "_label", *[c.alias(k) for k, c in columns.items()]).toPandas())
    rows = rows.sort_values([*rows.columns], ignore_index=True)
    rejected = rows["_label"].to_numpy() == 0
    return learn_rules({k: rows[k].to_numpy(float) for k in columns}, rejected,
                       weights=np.where(rejected, 1 / shares[0], 1 / shares[1]))


def keep_expression(rules: list[Rule], stats: Column) -> Column:
    """False for texts that fail the base rules or meet a learned rule, else true."""
    columns = features(stats)
    out = F.when(fails_base_rules(stats), F.lit(False))
    for rule in rules:
        test = F.lit(True)
        for c in rule:
            test = test & ((columns[c.feature] > c.threshold) if c.above else (columns[c.feature] <= c.threshold))
        out = out.when(test, F.lit(False))
    return out.otherwise(F.lit(True))
