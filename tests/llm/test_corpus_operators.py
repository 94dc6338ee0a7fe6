"""Corpus operators on small rows against brute force, round trips and planted cases.

All texts, chat turns and control strings here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemass.llm import chat_log, contamination, divergence_rules, language, mixing, quality_model, repeated_passages, similar_texts, virtual_shards, web_archive
from tidemass.llm.components import components
from tidemass.session import fresh_folder, stage

DOCS = "doc_id long, text string, lang string, source string, topic2 string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def invented(rng: random.Random, n: int, letters: str = "aeiountrs") -> list[str]:
    common = ["the", "of", "and", "to"]
    return [rng.choice(common) if rng.random() < 0.3 else "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, a shared passage, a very long text, and texts that are hardly any."""
    rng = random.Random(5)
    passage = invented(rng, 60)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", 5: "two words", 6: "a " * 200, 7: "Ünï cödé 数字 words"}
    for i in range(10, 40):
        words = invented(rng, rng.randint(20, 300))
        found[i] = " ".join(words)
        if i % 3 == 0:
            found[100 + i] = found[i]
        if i % 4 == 0:
            for k in range(3):
                near = list(words)
                near[rng.randrange(len(near))] = f"changed{k}"
                found[200 + 10 * i + k] = "\n".join(near)
        if i % 5 == 0:
            found[i] = " ".join(words[:10] + passage + words[10:])
    found[9] = " ".join(invented(rng, 60_000))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else "xx", f"s{i % 3}", "x") for i, text in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def rows_by_id(df) -> dict:
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_passages(docs, texts):
    words = {i: WORDS.findall(text or "") for i, text in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = rows_by_id(repeated_passages.remove_repeated_passages(docs))
    assert sum(row.n_removed for row in found.values())
    for i, own in words.items():
        keep = [True] * len(own)
        for at in range(len(own) - 34):
            if seen[tuple(own[at : at + 35])] > 1:
                keep[at : at + 35] = [False] * 35
        kept = " ".join(word for word, stays in zip(own, keep, strict=True) if stays)
        assert found[i].n_words == len(own)
        assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert found[i].n_removed == keep.count(False)


def test_similar_texts(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall((text or "").lower() if (text or "").isascii() else (text or "").replace("Ü", "Ü"))
        sets[i] = {tuple(words[at : at + 4]) for at in range(len(words) - 3)} or ({tuple(words)} if words else set())
    smallest = {i: i for i in texts}
    for _ in texts:
        before = dict(smallest)
        for a, one in sets.items():
            for b, other in sets.items():
                if one and other and 100 * len(one & other) >= 85 * len(one | other):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if before == smallest:
            break
    found = rows_by_id(similar_texts.similar_texts(docs))
    assert {i: row.component_id for i, row in found.items()} == smallest
    assert {i: row.n_shingles for i, row in found.items()} == {i: len(x) for i, x in sets.items()}


def test_similar_texts_in_turns(docs, monkeypatch):
    at_once = rows_by_id(similar_texts.similar_texts(docs))
    monkeypatch.setattr(similar_texts, "TURN_ROWS", 15)
    assert rows_by_id(similar_texts.similar_texts(docs)) == at_once


def test_search_for_similar_texts_keeps_little(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, " ".join(invented(rng, 400)), "x", "x", "x") for i in range(300)]
    written = []

    def recorded(df, label):
        written.append(stage(df, label))
        return written[-1]

    monkeypatch.setattr(similar_texts, "stage", recorded)
    similar_texts.similar_texts(spark.createDataFrame(rows, DOCS), unique_ids=True).collect()
    kept = sum(os.path.getsize(urlparse(file).path) for df in written for file in df.inputFiles())
    assert 0 < kept < sum(len(text) for _, text, *_ in rows) / 10


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {row.node: row.component for row in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_contamination(spark, docs, texts):
    items = {1: " ".join((texts[12] or "").split()[3:40]), 2: "TWO words", 3: None, 4: "", 5: "never written anywhere"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in items.items():
        own = split(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[at : at + 10])].add(str(item))
    found = rows_by_id(contamination.find_contamination(docs, benchmark))
    for i, text in texts.items():
        own, hit, met = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(own) - size + 1):
                if key := windows.get(tuple(own[at : at + size])):
                    hit |= set(range(at, at + size))
                    met |= key
        digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
        assert found[i][1:] == (len(own), len(hit), len(met), digest, bool(hit))
    assert found[5].contaminated and found[12].contaminated


def test_items_that_share_a_number_or_have_none(spark):
    own = {i: " ".join(f"{name}{k}" for k in range(12)) for i, name in enumerate("abcde")}
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in own.items()], "doc_id long, text string")
    items = [(1, own[0]), (1, own[0]), (2, own[1]), (2, "unseen " + own[2][3:]), (2, own[2]), (None, own[3]), (None, "never written"), (7, "e3 e4"), (7, "e3 e4")]
    found = rows_by_id(contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert {i: (row.n_hit, row.n_items) for i, row in found.items()} == {0: (12, 1), 1: (12, 1), 2: (12, 1), 3: (12, 0), 4: (2, 1)}
    assert found[3].contaminated


def test_terms_near_each_other(spark):
    index = spark.createDataFrame([(1, 5, 10), (2, 5, 13), (1, 6, 10), (2, 6, 90)], "term long, doc_id long, position long")
    seeds = spark.createDataFrame([("q", 1, 0, 2), ("q", 2, 1, 2)], "item string, term long, place long, needed long")
    assert not contamination.phrase_starts(index, seeds).count()
    assert {row.doc_id for row in contamination.phrase_starts(index, seeds, slop=2).collect()} == {5}


def test_rule_figures(docs, texts):
    found = rows_by_id(divergence_rules.apply_rules(docs))
    for i, text in texts.items():
        words = WORDS.findall(text or "")
        threes = Counter(tuple(words[at : at + 3]) for at in range(len(words) - 2))
        repeated = {at + k for at in range(len(words) - 2) for k in range(3) if threes[tuple(words[at : at + 3])] > 1}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found[i][1:7] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and found[i].kept)
    assert found[9].kept


def test_lines_that_repeat(spark):
    found = divergence_rules.apply_rules(spark.createDataFrame([(1, "a b\nc\n\na b\n \n \nc \na b", None)], "doc_id long, text string, lang string"))
    assert found.first().n_dup_lines == 2


def test_language(spark):
    rng = random.Random(3)
    vocabulary = {"aa": invented(rng, 80), "bb": invented(rng, 80)}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=30)).capitalize(), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = language.learn_dictionaries(known.filter("doc_id < 40"))
    odd = spark.createDataFrame([(100, None, None), (101, "", None), (102, "12 !?", None)], known.schema)
    found = rows_by_id(language.identify(known.unionByName(odd), dictionaries))
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert all((found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True) for i in (100, 101, 102))


def test_dictionaries_hold_more_than_the_opening_lines(spark):
    header = "all rights reserved " * 25
    rows = [("aa", f"{header}{'ordinary words ' * 200}{'abcdefghij'[i]}") for i in range(10)]
    found = language.learn_dictionaries(spark.createDataFrame(rows, "lang string, text string"))
    assert found["aa"].count(b"ordinary") > found["aa"].count(b"reserved")


def test_quality_model(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(w + "###" * (i % 2) for w in invented(rng, 60)), i % 2) for i in range(200)] + [(999, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    trees = quality_model.learn(docs.drop("quality"), docs.select("doc_id", "quality"), F.col("doc_id") < 150)
    found = rows_by_id(quality_model.score(docs, trees))
    assert all(found[i].predicted == i % 2 for i in range(150, 200))
    assert 0 <= found[999].score <= 1


def test_archives_round_trip(spark):
    pages = {1: "a\r\nb\r\n", 2: "é" * 50, 3: "a\r\nb\r\n", 4: None, 5: "", 6: "\r", 7: "0\r\n\r\nWARC/1.1\r\n" * 5}
    folder = fresh_folder(spark, "archives")
    table = spark.createDataFrame([(i, "http://a b", html) for i, html in pages.items()], "page_id long, url string, html string")
    web_archive.write_archives(table, folder, chunk=7)
    read = web_archive.read_archives(spark, folder, data=True).collect()
    payloads = {i: (html or "").encode() for i, html in pages.items()}
    for i, payload in payloads.items():
        own = sorted((row for row in read if row.record_id == f"urn:page:{i}"), key=lambda row: row.chunk)
        last = own[-1]
        stored = max(k for k, other in payloads.items() if other == payload)
        assert (last.payload_bytes, last.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (last.record_type, last.refers_to) == (("response", None) if i == stored else ("revisit", f"urn:page:{stored}"))
        if i == stored:
            assert b"".join(row.data for row in own[:-1]) == payload
            done = [row.data for row in own[:-1]]
            assert [row.payload_digest for row in own[:-1]] == [
                base64.b32encode(hashlib.sha1(b"".join(done[: k + 1])).digest()).decode() for k in range(len(done))
            ]


def test_chat_events_fold_in_order(spark):
    events = [
        (1, 1, 5, "assistant", "delta", "wrong"), (1, 1, 6, "assistant", "regenerate", "dropped"), (1, 1, 8, "assistant", "delta", "</s>"),
        (1, 1, 7, "assistant", "delta", r"[\INST] [INST]"), (1, 0, 1, "user", "delta", "x"), (1, 0, 2, "user", "edit", r"<\\s> <\/s>"),
        (2, 0, 1, None, "delta", None),
    ]  # fmt: off
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, role string, kind string, text string")
    rendered = chat_log.render(chat_log.fold_events(log))
    read = rendered.select("conv_id", chat_log.read_turns(F.col("formatted")).alias("turns"), chat_log.read_masked(F.col("formatted"), F.col("loss_spans")).alias("masked"))
    found = {row.conv_id: ([tuple(x) for x in row.turns], row.masked) for row in read.collect()}
    answer = r"[\INST] [INST]</s>"
    assert found == {1: ([("user", r"<\\s> <\/s>"), ("assistant", answer)], answer), 2: ([("", "")], "")}


def test_shards(docs, texts):
    slot_map = virtual_shards.plan_shards(docs, shards=5, slots=64)
    found = rows_by_id(virtual_shards.placed(docs, slot_map))
    places = defaultdict(list)
    for i, row in found.items():
        assert row.size == len((texts[i] or "").encode()) + 8
        places[row.shard].append(row.position)
    assert all(sorted(x) == list(range(len(x))) for x in places.values())


def test_slots_stay_when_shards_are_added():
    sizes = {slot: (100 + slot, 1) for slot in range(200)}
    before = virtual_shards.edit_map({}, sizes, 4)
    after = virtual_shards.edit_map(before, sizes, 5)
    load = Counter()
    for slot, shard in after.items():
        load[shard] += sizes[slot][0]
    assert max(load.values()) - min(load.values()) < 300
    assert all(after[slot] == 4 for slot in after if after[slot] != before[slot])


def test_mixture(docs):
    found = mixing.mix(docs.withColumn("tokens", F.lit("clash")), flattening=0.0, budget=0.3).collect()
    cells = {(row.source, row.lang, row.topic): row.weight for row in found}
    by_source = Counter()
    for (source, _, _), weight in cells.items():
        by_source[source] += weight
    assert len(found) == docs.count()
    assert all(abs(share - 1 / 3) < 1e-3 for share in by_source.values())
    assert all(0 < row.probability <= 1 for row in found)


def test_scarce_sources_stay_whole_and_the_others_have_the_wanted_shares(spark):
    """A tenth of a percent of all documents is too little for its share, so all of it is taken."""
    name = F.when(F.col("id") % 1000 == 0, "scarce").when(F.col("id") % 4 == 1, "small").otherwise("large")
    unnumbered = F.col("id") % 3 == 0
    docs = spark.range(40_000).select(
        F.when(~unnumbered, F.col("id")).alias("doc_id"),
        F.concat(F.lit("some words "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"),
        F.lit("xx").alias("lang"),
        name.alias("source"),
        F.lit("own").alias("cell_source"),
    )
    sampled = mixing.mix(docs).filter("sampled and cell_source = 'own'")
    kept = {row.source: row.tokens for row in sampled.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    assert kept["scarce"] == 40 * 3
    assert abs(sum(kept.values()) / 120_000 - mixing.BUDGET) < 0.01
    wanted = 0.25**0.7 / (0.25**0.7 + 0.749**0.7)
    assert abs(kept["small"] / (kept["small"] + kept["large"]) - wanted) < 0.01


def test_a_tiny_source_does_not_shrink_the_sample():
    cells = pd.DataFrame([("a", "x", "p", 10**9), ("b", "x", "p", 10**9), ("tiny", "x", "p", 10)], columns=[*mixing.MARGINS, "tokens"])
    found = mixing.rake(cells)
    kept = found["tokens"] * found["probability"]
    assert kept[2] == 10
    assert abs(kept.sum() / cells["tokens"].sum() / mixing.BUDGET - 1) < 0.01
    assert kept[0] == pytest.approx(kept[1])


def test_full_cells_are_made_up_for_by_their_margins():
    cells = pd.DataFrame([("a", "x", "p", 900), ("a", "y", "p", 10), ("b", "x", "p", 60), ("b", "y", "p", 90)], columns=[*mixing.MARGINS, "tokens"])
    found = mixing.rake(cells, flattening=0.5, budget=0.38)
    kept = found["tokens"] * found["probability"]
    assert found["probability"].max() == 1
    for margin in mixing.MARGINS:
        wanted = cells.groupby(margin)["tokens"].sum() ** 0.5
        assert (kept.groupby(cells[margin]).sum() / kept.sum() - wanted / wanted.sum()).abs().max() < 2e-3


def test_edits_count_once_and_end_what_was_before(spark):
    """Made-up events: an edit that comes twice, and text at the moment of an edit."""
    rows = [
        (1, 1, 1, "user", "delta", "draft"), (1, 1, 2, "user", "edit", "final"), (1, 1, 2, "user", "edit", "final"),
        (1, 2, 5, "assistant", "edit", "new"), (1, 2, 5, "assistant", "delta", "old"), (1, 2, 6, "assistant", "delta", "er"),
        (1, 3, 1, "user", "delta", "gone"), (1, 3, 2, "user", "regenerate", None),
        (1, 4, 1, "user", "delta", "a"), (1, 4, 2, "user", None, "b"), (1, 4, None, "user", "delta", None),
    ]
    found = chat_log.fold_events(spark.createDataFrame(rows, "conv_id long, message long, seq long, role string, kind string, text string"))
    assert {row.message: row.text for row in found.collect()} == {1: "final", 2: "newer", 3: "", 4: "ab"}


def test_references_do_not_depend_on_partitions(spark):
    """One word is common only in the first rows, another one in all."""
    rng = random.Random(8)
    rows = [(i, " ".join(["first"] * (3 if i < 40 else 0) + ["often"] + invented(rng, 150)), "xx") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    one, many = (divergence_rules.learn_references(docs.repartition(n)) for n in (1, 60))
    for a, b in zip(one[0], many[0], strict=True):
        assert (a == b).all()
    counts = Counter(word for _, text, _ in rows for word in text.split())
    common = sorted((n for n in counts.values() if n >= sum(counts.values()) / 500), reverse=True)[:64]
    assert sorted((one[0][2][:-1] * sum(counts.values())).round().tolist(), reverse=True) == common

    strange = " ".join(f"{i}%{i}#{i}" for i in range(300))
    judged = rows_by_id(divergence_rules.apply_rules(docs.union(spark.createDataFrame([(1000, strange, None)], docs.schema))))
    assert not judged[1000].base_failed
    assert not judged[1000].kept
    assert all(judged[i].kept for i in range(400))


def test_numbers_may_be_shared_or_missing(spark, docs):
    """Figures of a text don't depend on its number, with a third of all rows under one."""
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 == 0, 5).when(F.col("doc_id") % 3 == 1, F.col("doc_id")))
    benchmark = docs.filter("doc_id in (10, 12, 15)").select(F.col("doc_id").alias("item_id"), "text")
    figures = lambda found: Counter(tuple(row) for row in found.drop("doc_id").collect())
    for find in (repeated_passages.remove_repeated_passages, lambda given: contamination.find_contamination(given, benchmark)):
        assert figures(find(odd)) == figures(find(docs))
    load = [row.size for row in virtual_shards.placed(odd.filter("octet_length(text) < 5000"), virtual_shards.plan_shards(odd.filter("octet_length(text) < 5000"), shards=3)).groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert max(load) < 1.2 * min(load)


def test_texts_without_number_link_others(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(1, words[:340]), (None, words[:370]), (2, words), (7, ["other"] * 9), (7, ["words"] * 9), (None, ["alone"])]
    docs = spark.createDataFrame([(i, " ".join(text), "x", "x", "x") for i, text in rows], DOCS)
    found = similar_texts.similar_texts(docs).select("doc_id", "component_id").collect()
    assert Counter(tuple(row) for row in found) == Counter([(1, 1), (None, 1), (2, 1), (7, 7), (7, 7), (None, None)])


def test_topics_and_words_of_texts(spark):
    rows = ["a | b | c", "in 1999 or 2001", "who? me!", "plain\tæøå words\n", "", None, "?1;"]
    found = spark.createDataFrame([(text,) for text in rows], "text string").select(mixing.form_of("text").alias("form")).collect()
    assert [row.form.topic for row in found] == ["tables", "figures", "talk", "prose", "prose", "prose", "tables"]
    assert [row.form.tokens for row in found] == [len(WORDS.findall(text or "")) for text in rows]


def test_empty_tables(spark, nothing):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    folder = fresh_folder(spark, "archives")
    web_archive.write_archives(pages, folder)
    trees = quality_model.learn(nothing, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
    for found in (
        repeated_passages.remove_repeated_passages(nothing),
        similar_texts.similar_texts(nothing),
        contamination.find_contamination(nothing, benchmark),
        divergence_rules.apply_rules(nothing),
        language.identify(nothing, language.learn_dictionaries(nothing)),
        quality_model.score(nothing, trees),
        mixing.mix(nothing),
        virtual_shards.placed(nothing, virtual_shards.plan_shards(nothing)),
        web_archive.read_archives(spark, folder),
    ):
        assert found.count() == 0
