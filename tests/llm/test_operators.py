"""Corpus operators on small tables with odd rows: nulls, empty and repeated texts, clashing columns."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from trellis.llm import (
    decontaminate, language_id, line_dedup, mixing, near_dedup, quality_rules, secret_scan, token_codec, token_counts,
    toxicity,
)
from trellis.operators.components import connected_components
from trellis.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, score string, node int, stats int"


def words(seed, n, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    return {1: base, 2: base, 3: base + " one more", 4: words(2, 200), 5: None, 6: "", 7: " \n\t ", 8: "short text",
            9: "SHORT  text", 10: words(3, 40_000), 11: "é ñ 漢字 " + words(4, 30)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "xx" if i % 2 else None, "s", "z", 1, 2) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(spark, docs, none):
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs, run_folder(spark, "t"), 85).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11}
    assert near_dedup.near_duplicates(none, run_folder(spark, "t")).count() == 0


def test_large_groups_are_branched_and_cut(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_LIMIT", 5)
    monkeypatch.setattr(near_dedup, "SETS_PER_BLOCK", 5)
    base = words(5, 200)
    rows = spark.createDataFrame([(i, f"{base} end{i}") for i in range(40)], "doc_id long, text string")
    found = near_dedup.near_duplicates(rows, run_folder(spark, "t"), 85)
    assert [r["component_id"] for r in found.select("component_id").distinct().collect()] == [0]


def test_families_apart_in_one_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SETS_PER_BLOCK", 6)
    # Each text shares 90 % with the next, so ends of a chain are linked only through all between them.
    chains = [words(seed, 400).split() for seed in (11, 12)]
    texts = {100 * c + i: " ".join(w[8 * i:8 * i + 200]) for c, w in enumerate(chains) for i in range(24)}
    docs = spark.createDataFrame([*texts.items(), (500, words(13, 200))], "doc_id long, text string")
    ids = [*texts, 500]
    together = spark.createDataFrame([(i, 0) for i in ids], "id long, component long")
    links = near_dedup.confirm(docs, together, 85, run_folder(spark, "t"))
    found = {r["id"]: r["component"] for r in connected_components(links, run_folder(spark, "t")).collect()}
    assert found == {i: i // 100 * 100 for i in texts}


def test_passages_exact_and_near(spark, docs, none, texts):
    own = texts[4].split()
    near = own[20:25] + ["inserted"] + own[25:30]
    items = spark.createDataFrame([("a", " ".join(own[5:17])), ("b", "Short, TEXT!"), ("c", None), ("d", " ".join(near))],
                                  "item_id string, text string")
    index = decontaminate.build_index(docs).cache()
    found = {tuple(r) for r in decontaminate.search_index(index, items).collect()}
    assert found == {(4, "a", 5, 17), (8, "b", 0, 2), (9, "b", 0, 2)}
    summary = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontaminate.summarize(
        index, decontaminate.search_index(index, items)).collect()}
    assert summary[4] == (12, ["a"]) and summary[5] == (0, []) and len(summary) == 11
    assert decontaminate.search_index(decontaminate.build_index(none), items).count() == 0
    assert decontaminate.search_index(index, items.limit(0)).count() == 0
    loose = items.where("item_id = 'd'").withColumn("text", F.lit(" ".join(own[20:24] + [own[25], own[24]] + own[26:30])))
    assert decontaminate.search_index(index, loose).count() == 0
    assert {r["doc_id"] for r in decontaminate.search_index(index, loose, slop=1).collect()} == {4}


def test_token_files_round_trip(spark):
    r = np.random.default_rng(1)
    rows = [(i, r.integers(0, 300, n).astype("<u2").tobytes()) for i, n in ((3, 5), (1, 0), (2, 200_000), (2, 7), (None, 1))]
    rows.append((9, None))
    folder = run_folder(spark, "t")
    token_codec.write_tokens(spark.createDataFrame(rows, "doc_id long, ids binary"), folder, 2)
    got = token_codec.read_tokens(spark, folder).orderBy("start").collect()
    assert sorted((x["doc_id"] or 0, bytes(x["ids"])) for x in got) == sorted(
        (i or 0, np.frombuffer(b or b"", "<u2").astype("<u4").tobytes()) for i, b in rows)
    ends = np.cumsum([x["n_tokens"] for x in got])
    assert [x["start"] for x in got if x["n_tokens"]] == [e - x["n_tokens"] for e, x in zip(ends, got) if x["n_tokens"]]


def test_ends_of_documents_across_files(spark, scratch):
    ids = np.array([5, 1, 6, 7, 8, 9, 1, 1, 256, 2, 1, 4], "<u2")  # 256 holds the byte 1, but is no end
    for n, (a, b) in enumerate([(0, 3), (3, 5), (5, 5), (5, 12)]):
        with open(f"{scratch}/part-{n}", "wb") as file:
            file.write(ids[a:b].tobytes())
    # Files larger than the last argument are cut into records.
    for whole in (1 << 20, 5):
        found = token_counts.document_lengths(spark, scratch, 1, 2, whole).orderBy("document").collect()
        assert [tuple(r)[:4] for r in found] == [(0, 0, 2, True), (1, 2, 5, True), (2, 7, 1, True), (3, 8, 3, True), (4, 11, 1, False)]
        assert [(r["file"][-1], r["place"]) for r in found[:4]] == [("0", 0), ("3", 0), ("3", 1), ("3", 2)]


def test_flat_files_name_their_documents(spark, scratch):
    tokenizer = Tokenizer(models.WordLevel({'"': 0, "a": 1, "b": 2, "?": 3}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{scratch}/words.json")
    texts = {7: 'a " b "', 3: None, 5: "", 9: "b " * 70_000, 1: '"'}
    rows = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    token_counts.write_flat(rows, "doc_id", f"{scratch}/words.json", f"{scratch}/flat", 65535, 2)
    found = (token_counts.document_lengths(spark, f"{scratch}/flat/kind=ids", 65535, 2).withColumn("task", token_counts.task_of("file"))
             .join(token_counts.read_keys(spark, f"{scratch}/flat", 65535, 2), ["task", "place"]))
    assert {int(r["key"]): r["n_tokens"] for r in found.collect()} == {i: len((t or "").split()) + 1 for i, t in texts.items()}


def test_secrets_by_pattern_and_by_novelty(docs):
    scanner = secret_scan.Scanner(b"configuration connection_string default_value service_account")
    text = 'é password = "hunter22x" auth: Zq8vK2xW9pLr4TbN7cYf and auth configuration_default_value'  # made up for the test
    assert scanner.scan(text) == [(2, 0, 23), (31, 3, 51)]
    assert scanner.scan(None) == scanner.scan("") == []
    assert secret_scan.scan_texts(docs, ["doc_id"]).where(F.size("spans") > 0).count() == 0


def test_copied_keys_stay_out_of_the_dictionary(spark):
    key = "Zq8vK2xW9pLr4TbN7cYf"  # made up for the test
    copies = [(i, f"{words(1, 60)} auth: {key} {words(2, 30)}") for i in range(50)]
    others = [(100 + i, f"{words(100 + i, 60)} auth: {key} or open_channel {words(200 + i, 30)}") for i in range(5)]
    docs = spark.createDataFrame(copies + others, "doc_id long, text string")
    names = secret_scan.identifiers_near_secrets(docs).decode().split()
    assert "open_channel" in names and key not in names
    found = secret_scan.scan_texts(docs, ["doc_id"]).select("spans.kind").collect()
    assert [r["kind"] for r in found] == [["novel"]] * 55


def test_secrets_on_both_sides_of_a_sensitive_word():
    scanner, key = secret_scan.Scanner(b""), "Zq8vK2xW9pLr4TbN7cYf"  # made up for the test
    assert scanner.scan(f'{{"value": "{key}", "type": "auth"}}') == [(11, 3, 31)]
    assert scanner.scan(f"{key} # auth key") == [(0, 3, 20)]
    assert scanner.scan(f"auth{' ' * 64}{key}") == [(68, 3, 88)]
    assert scanner.scan(f"auth{' ' * 65}{key}{' ' * 65}auth") == []


def test_languages(spark, none):
    rows = [(i, words(i, 40, "abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two") for i in range(200)]
    table = spark.createDataFrame(rows + [(900, None, "one"), (901, "123 !", "one"), (902, words(1, 9), None), (None, words(1, 40, "abcde"), "one")],
                                  "doc_id long, text string, lang string")
    model = language_id.learn(table, F.col("doc_id") < 150)
    found = {r["doc_id"]: r["language"]["lang"] for r in language_id.predict(table, model, ["doc_id"]).collect()}
    assert all(found[i] == lang for i, _, lang in rows if i >= 150) and found[900] == found[901] == "und"
    few = language_id.learn(table.union(table), F.lit(True), per_language=5)  # repeated rows don't swell the sample
    assert few.languages == ["one", "two"]
    assert language_id.learn(none, F.lit(True)).predict("text") == ("und", 0.0)


def test_toxicity(spark, none):
    r = random.Random(2)
    rows = []
    for i in range(600):
        text = words(i, 120).split()
        for _ in range(4 * (i % 5 == 0)):
            text.insert(r.randrange(len(text)), r.choice(["vile", "nasty", "rotten"]))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.learn(table.where("id < 400"))
    got = toxicity.score(table.where("id >= 400"), model, ["toxic"]).collect()
    assert np.mean([(x["score"] >= 0.5) == bool(x["toxic"]) for x in got]) > 0.9
    long = table.select(F.repeat("text", F.lit(10_000)).alias("text"))
    assert toxicity.table_bits(none) == toxicity.table_bits(table) == 20 < toxicity.table_bits(long)
    empty = toxicity.learn(none.select(F.col("doc_id").alias("id"), "text", F.lit(1).alias("toxic")))
    assert all(x["score"] < 0.5 for x in toxicity.score(table, empty, ["id"]).collect())


def test_repeated_lines(spark, none):
    line = "a line that is long enough to count"
    rows = [(2, f"{line}\n{line}\n\n  \nhi"), (1, f"{line[:-1]}\nho"), (3, line.replace("long", "wrong")), (4, None), (5, "hi")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), run_folder(spark, "t"))
    assert {tuple(r) for r in found.collect()} == {
        (1, 0, False, False), (1, 1, False, False), (2, 0, False, True), (2, 1, True, False), (2, 4, False, False),
        (3, 0, False, False), (5, 0, True, False)}
    assert line_dedup.repeated_lines(none, run_folder(spark, "t")).count() == 0


def test_short_lines_within_one_edit(spark):
    lines = ["Read more here.", "Read more here!", "Read more, here.", "a", "b", "Top", "Tops", "none like it"]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    found = line_dedup.repeated_lines(docs, run_folder(spark, "t"), min_characters=1).where("near_copy").collect()
    assert {r["doc_id"] for r in found} == {1, 2, 4, 6}


def test_lines_keep_their_links_and_classes(spark):
    docs = spark.createDataFrame([(1, "Tops\nalone"), (2, "Top\nTop"), (3, "To"), (4, "Tip")], "doc_id long, text string")
    found = line_dedup.line_classes(docs, run_folder(spark, "t"), min_characters=1)
    assert {tuple(r) for r in found.select("doc_id", "line_no", "links", "class_doc", "class_line").collect()} == {
        (1, 0, 1, 1, 0), (1, 1, 0, 1, 1), (2, 0, 3, 1, 0), (2, 1, 3, 1, 0), (3, 0, 1, 1, 0), (4, 0, 1, 1, 0)}


def test_only_likely_members_are_moved(spark):
    docs = spark.range(20000).withColumnRenamed("id", "doc_id")
    found = {r["doc_id"] for r in near_dedup.likely_members(docs, docs.where("doc_id % 40 = 0")).collect()}
    assert found >= set(range(0, 20000, 40)) and len(found) < 600


def test_mixing_meets_capped_targets(spark):
    groups = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), ("c", 0, 3), (None, 500, 2)], "g string, size long, w int")
    found = {r["g"]: round(r["target"], 6) for r in mixing.capped_targets(groups, "w", "size", 3).collect()}
    assert found == {"a": 30, "b": pytest.approx(1480 / 3), "c": 0, None: pytest.approx(2960 / 3)}
    docs = spark.createDataFrame([(i, None, i % 90, 1.7) for i in range(3000)], "id long, g string, size long, rate double")
    taken = mixing.whole_copies(docs, "id", "g", "size", "rate", 3).collect()
    assert max(r["copies"] for r in taken) <= 3
    assert sum(r["copies"] * r["size"] for r in taken) == pytest.approx(1.7 * sum(r["size"] for r in taken), rel=1e-3)


def _balanced(spark, rows, targets, shares):
    table = spark.createDataFrame(rows, "source string, kind string, size long")
    goals = spark.createDataFrame([*targets.items()], "source string, target double")
    rates = {(r["source"], r["kind"]): r["rate"] for r in mixing.balance(table, goals, shares, run_folder(spark, "t"), 3).collect()}
    total = lambda k, key: sum(rates[row[:2]] * row[2] for row in rows if row[k] == key)
    assert max(rates.values()) <= 3 and {s: pytest.approx(total(0, s)) for s in targets} == targets
    return rates, {k: total(1, k) / sum(targets.values()) for k in shares}


def test_two_sets_of_targets_are_met_at_once(spark):
    rows = [("a", "x", 100), ("a", "y", 300), ("b", "x", 500), ("b", "y", 100), ("c", "x", 50), ("c", None, 10), (None, "y", 40)]
    targets = {"a": 500.0, "b": 400.0, "c": 180.0, None: 20.0}  # c gives all it can
    fair = {"x": .5, "y": .5 - 30 / 1100, None: 30 / 1100}
    rates, found = _balanced(spark, rows, targets, fair)
    assert found == pytest.approx(fair, abs=1e-5)
    # Closest to the start in entropy: each kind is pulled equally in every source that is free to follow.
    assert rates["a", "x"] / rates["a", "y"] == pytest.approx(rates["b", "x"] / rates["b", "y"])
    _, near = _balanced(spark, rows, targets, {"x": .5, "y": .4, None: .1})  # more than there is of the last kind
    assert near[None] == pytest.approx(30 / 1100)
    _, most = _balanced(spark, rows, targets, {"x": .9, "y": .1, None: 0.0})
    assert most["x"] > 0.6


def test_quality_rules(docs, none):
    r = np.random.default_rng(0)
    table = {"symbols": np.where(np.arange(600) % 4 == 0, r.uniform(.5, 1, 600), 0), "noise": r.uniform(0, 1, 600)}
    rules = quality_rules.learn_rules(table, np.arange(600) % 4 == 0)
    assert [c.feature for rule in rules for c in rule] == ["symbols"] and 0.1 < rules[0][0].threshold < 0.5
    assert quality_rules.learn_rules(table, np.zeros(600)) == []
    stats = {r["doc_id"]: r["stats"] for r in quality_rules.text_statistics(docs, ["doc_id"]).collect()}
    assert stats[5]["n_words"] == stats[7]["n_words"] == 0 and stats[10]["n_words"] == 40_000
    assert stats[11]["word_chars"] == len(re.sub(r"\s", "", "é ñ 漢字 " + words(4, 30)))
    assert quality_rules.text_statistics(none, ["doc_id"]).count() == 0


def test_quality_rules_are_as_precise_on_all_rows_as_on_the_sample(spark):
    # Symbols mark 300 of 500 rejected texts and 200 of 5,000 good ones: 60 % of what a rule on them covers.
    rows = [(i, int(i >= 500), (100, 500, 90 if i < 300 or i >= 5300 else 0, 0, 0, 10, 80)) for i in range(5500)]
    kind = ", ".join(f"{c}: long" for c in quality_rules.COUNTS)
    table = spark.createDataFrame(rows, f"doc_id long, quality int, stats struct<{kind}>")
    assert quality_rules.learn_from_labels(table.drop("quality"), table.drop("stats"), per_class=500) == []
    clean = table.where("doc_id < 5300")
    assert len(quality_rules.learn_from_labels(clean.drop("quality"), clean.drop("stats"), per_class=500)) == 1
