"""Text operators on small tables with odd rows: nulls, empty texts, copies, repeated and clashing columns."""

from __future__ import annotations

import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickflow.llm import decontaminate, imatch, language_id, licenses, line_dedup, packing, simhash, toxicity, url_filter, warc

# Made-up texts for the tests.
DICE = random.Random(9)
WORDS = ["".join(DICE.choice("bdfgklmnprst") + DICE.choice("aeiou") for _ in range(3)) for _ in range(400)]
LINES = [" ".join(DICE.choices(WORDS, k=60)) for _ in range(12)]
ITEM = " ".join(DICE.choices(WORDS, k=25))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, bits long, place string, words string"


def row(doc_id, text):
    return doc_id, text, "en", None, len(text or ""), "x", 1, "y", None


@pytest.fixture(scope="module")
def docs(spark):
    near = LINES[1].split()
    near[30] = "changed"
    rows = [
        row(1, f"{LINES[0]}\n{LINES[1]}"), row(2, f"{LINES[0]}\n{LINES[1]}"), row(3, f"{LINES[2]}\n{' '.join(near)}"),
        row(4, None), row(5, ""), row(6, f"{LINES[3]} {ITEM} {LINES[4]}"), row(7, LINES[5] + " scum moron " * 3),
        row(8, LINES[6]), row(8, LINES[6]), row(8, LINES[7]), row(None, LINES[8]), row(9, " ".join(LINES * 300)), row(10, "short line"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates(docs):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs, 3, 2).collect()}
    assert {(1, 1), (2, 1), (4, 4), (5, 4), (7, 7), (None, None)} <= found
    kept = simhash.drop_near_duplicates(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 3, 4, 6, 7, 8, 8, None, 9, 10], key=str)


def test_repeated_lines(docs):
    cleaned = line_dedup.dedup_lines(docs, radius=7)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[1] == f"{LINES[0]}\n{LINES[1]}" and texts[2] == "" and texts[3] == LINES[2]
    assert texts[4] is None and texts[5] == "" and texts[10] == "short line"


def test_large_line_groups_fall_apart_where_no_lines_are_similar(spark):
    # Invented lines that share a SimHash and, but for two, few words.
    lines = [" ".join(f"w{(i * 7919 + k * k) % 50021}" for k in range(30)) for i in range(line_dedup.PART + 10)]
    lines.append(lines[5].replace(lines[5].split()[3], "other"))
    rows = [(i, 1, 0, bytearray(line.encode())) for i, line in enumerate(lines)]
    texts = spark.createDataFrame(rows, "line long, component long, bits long, text binary")
    left = line_dedup._in_groups(texts, line_dedup.RADIUS, line_dedup.SIMILARITY).collect()
    assert sorted((r.line, r.parts) for r in left) == [(5, 1), (len(lines) - 1, 1)]


def test_short_lines_are_deduplicated(spark):
    rows = [(1, "Read more\n---\n今天天气很好我们去公园散步吧"), (2, "read more!\n---\nnew\n今天天气很好我们去公园散步吧"), (3, "Read less")]
    cleaned = line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"), count="n").collect()
    assert {r.doc_id: (r.text, r.n) for r in cleaned} == {1: (rows[0][1], 0), 2: ("---\nnew", 2), 3: ("Read less", 0)}


def test_test_passages_are_cut(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, None), (None, "")], "item_id long, text string")
    cleaned = decontaminate.remove_test_text(docs, items)
    assert cleaned.columns == docs.columns
    before, after = ({(r.doc_id, r.text) for r in x.collect()} for x in (docs, cleaned))
    assert after - before == {(6, f"{LINES[3]} {LINES[4]}")}


def test_items_with_changed_words_are_cut(spark):
    words = ITEM.split()
    words[8::9] = ["changed"] * len(words[8::9])
    rows = [(1, f"{LINES[3]} {' '.join(words)} {LINES[4]}"), (2, f"{LINES[3]} {' '.join(words[:8])} {LINES[4]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    cleaned = {r.doc_id: r.text for r in decontaminate.remove_test_text(docs, items).collect()}
    assert cleaned == {1: f"{LINES[3]} {LINES[4]}", 2: rows[1][1]}
    assert decontaminate.find_test_text(docs, items, "found").where("size(found.spans) > 0").isEmpty()


def test_items_are_searched_in_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 20)
    items = spark.createDataFrame([(1, ITEM), (2, LINES[0]), (3, LINES[1])], "item_id long, text string")
    found = {r.doc_id: r.found for r in decontaminate.find_test_text(docs, items, "found").collect()}
    assert found[1]["items"] == ["2", "3"] and [(s["first"], s["end"]) for s in found[1]["spans"]] == [(0, 120)]
    assert found[6]["items"] == ["1"] and found[4]["words"] == 0


def test_packing(docs):
    rows = sorted(packing.pack(docs).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r["length"]
        ends[r.sequence_id] = r.offset + r["length"]
    assert max(ends.values()) <= 2048
    assert {r.doc_id for r in rows if r["length"] == 1} == {4, 5} and max(r.piece for r in rows if r.doc_id == 9) > 5


def test_toxicity(spark):
    # Every third document has made-up insults.
    rows = [(i, " ".join(DICE.choices(WORDS, k=80) + ["scum", "moron"] * (i % 3 == 0))) for i in range(150)]
    docs = spark.createDataFrame(rows + [(None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(100)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    found = docs.select("doc_id", toxicity.toxicity(toxicity.fit(docs, labels), "text").alias("t")).collect()
    assert all((r.t.score >= toxicity.TOXIC) == (r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 3 == 0) for r in found)
    assert "scum" in rows[0][1][found[0].t.passages[0]["at"] : found[0].t.passages[0]["to"]]
    untaught = toxicity.fit(docs, labels.limit(0))
    assert docs.where(toxicity.toxicity(untaught, "text").score >= toxicity.TOXIC).count() == 0


def test_toxicity_reads_whole_words(spark):
    # Made-up documents: an insult in each second one, and words that begin like it in the others.
    insults, clean = ("moron", "дурак"), ("morocco", "дуракаваляние")
    rows = [(i, " ".join([*DICE.choices(WORDS, k=40), (clean if i % 2 else insults)[i // 2 % 2], *["calm"] * (i % 2)])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(docs, docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("toxic")))
    score = {text: model.judge(text.encode())["score"] for text in ("moron", "Morocco", "Дурак дурак", "дурак", "дуракаваляние", "")}
    assert min(score["moron"], score["дурак"]) >= toxicity.TOXIC > max(score["Morocco"], score["дуракаваляние"], score[""])
    spread = [max(total for *_, total in model.passages(f"moron {between} moron".encode())[1]) for between in ("some other words", "calm calm calm")]
    assert spread[0] > spread[1]


def test_languages(spark):
    def text(letters, n):
        return " ".join("".join(DICE.choices(letters, k=6)) for _ in range(n))

    rows = [(i, text("abcde" if i % 2 else "fghij", 40), "aa" if i % 2 else "ff") for i in range(60)]
    model = language_id.fit(spark.createDataFrame(rows + [(99, "x", None)], "doc_id long, text string, lang string"))
    first, second = text("abcde", 30), text("fghij", 20)
    tested = spark.createDataFrame([(1, f"{first} {second}"), (2, None), (3, "12 !"), (4, ""), (5, "²"), (6, "½ ①")], "doc_id long, text string")
    found = {r.doc_id: r.l for r in tested.select("doc_id", language_id.language(model, "text").alias("l")).collect()}
    assert [(s.lang, s["at"]) for s in found[1].spans] == [("aa", 0), ("ff", len(first) + 1)] and found[1].lang == "aa"
    assert all((found[k].lang, found[k].score) == ("und", 0.0) for k in (2, 3, 4, 5, 6))


def test_fingerprints_of_terms(docs):
    words = imatch.lexicon(docs, band=(0.0, 1.0))
    a, near, other = (words.fingerprint(t.encode()) for t in (LINES[0], LINES[0].rpartition(" ")[0], LINES[9]))
    assert words.fingerprint(" ".join(reversed(LINES[0].split())).encode()) == a
    assert imatch.likeness(a, a) == 1 > imatch.likeness(a, near) > imatch.likeness(a, other)
    assert words.fingerprint(None) == words.fingerprint(b"")


def test_licenses(spark):
    mit = dict(licenses.license_templates())
    rows = [(1, f"{LINES[0]}\n\n{licenses.license_templates()[0][1]}\n\n{LINES[1]}"), (2, "some line\nall RIGHTS reserved"), (3, None), (4, LINES[0])]
    found = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", licenses.find_licenses("text").alias("found")).collect()
    assert "MIT" in mit
    assert [[(m.license, m.first_line, m.last_line) for m in r.found] for r in found] == [
        [("MIT", 2, 4)], [("LicenseRef-All-Rights-Reserved", 1, 1)], [], []]


def test_licenses_within_other_text():
    known = licenses.Templates(licenses.license_templates(), licenses.SIMILARITY)
    apart = licenses.license_templates()[0][1].replace("\n", "\n\n")
    scan = lambda text: [(m["license"], m["first_line"], m["last_line"]) for m in known.scan(text.encode())]
    assert scan("\n\n".join([*LINES, apart, *LINES])) == [("MIT", 24, 28)]
    assert scan(f"{LINES[0]}\nCopyright (c) 2020 Acme Inc. All rights reserved. {LINES[1]}") == [("LicenseRef-All-Rights-Reserved", 1, 1)]
    assert scan(f"{apart}\n{LINES[0]}\n{apart}") == [("MIT", 0, 4), ("MIT", 6, 10)]


def test_each_license_has_its_own_name():
    templates = licenses.license_templates()
    known = licenses.Templates(templates, licenses.SIMILARITY)
    for name, text in templates:
        found = known.scan(f"{LINES[0]}\n\n{text}\n\n{LINES[1]}".encode())
        assert [m["license"] for m in found] == [name], text[:80]
    assert {"BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "AGPL-3.0", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in templates}


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.com", "", "block"), ("b.com", "", "allow")]
    urls = {
        "http://x.A.net/en/1?q": ("a.net/en/", "allow"), "http://a.net/e": ("net/", "block"), "https://net": (None, "allow"),
        "ftp://b.com#x": ("b.com", "block"), "http://bb.com/": (None, "allow"), "b.com/": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, rule string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.url: (r.rule, r.verdict) for r in found.collect()} == urls
    assert found.where("url is null").first().host == ""


def test_archives(spark, scratch):
    long = "<p>é</p>\r\n\r\n" * 40
    pages = [(1, "http://a/", "short"), (2, None, long), (3, "http://b/\nX: y", long), (4, "u", None), (5, "u", "short")]
    warc.write_archives(warc.with_first_copies(spark.createDataFrame(pages, "record_id long, url string, payload string").coalesce(1)), f"{scratch}/raw")
    warc.normalise_archives(spark, f"{scratch}/raw", f"{scratch}/apart")
    found = {int(r.record_id): r for r in warc.read_archives(spark, f"{scratch}/apart").collect()}
    assert {k: (r.type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", "2"), 4: ("response", None), 5: ("response", None)}
    assert bytes(found[2].payload).decode() == long and found[3].payload_digest == hashlib.sha256(long.encode()).hexdigest()
    index = [json.loads(x) for p in Path(f"{scratch}/apart").glob("*.json") for x in p.read_text().splitlines()]
    for entry in index:
        data = (Path(f"{scratch}/apart") / entry["archive"]).read_bytes()[entry["offset"] :][: entry["length"]]
        assert entry["record_id"].encode() in gzip.decompress(data)


def test_archives_with_dots_in_their_names_stay_apart(spark, scratch):
    raw = Path(f"{scratch}/dotted")
    raw.mkdir()
    for k in range(2):
        record = f"WARC/1.1\r\nWARC-Record-ID: <urn:page:{k}>\r\nContent-Length: 1\r\n\r\n{k}\r\n\r\n"
        (raw / f"example.com-0000{k}.warc.gz").write_bytes(gzip.compress(record.encode()))
    written = warc.normalise_archives(spark, str(raw), f"{scratch}/dotted-apart").collect()
    assert {(Path(r.archive).name, r.records) for r in written} == {(f"example.com-0000{k}.warc.gz", 1) for k in range(2)}
    (raw / "example.com-00000.gz").write_bytes(gzip.compress(b""))
    with pytest.raises(ValueError, match="would both become"):
        warc.normalise_archives(spark, str(raw), f"{scratch}/dotted-clash")


def test_pipeline_on_odd_and_empty_tables(spark, docs, scratch):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    labels = spark.createDataFrame([(7, 1), (1, 0)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    for name, rows in (("odd", docs.select(columns)), ("empty", docs.select(columns).limit(0))):
        folder = f"{scratch}/{name}"
        for table, frame in (("documents", rows), ("labels", labels), ("benchmark", items)):
            frame.write.parquet(f"{folder}/{table}.parquet")
        packed = corpus_pipeline.run(spark, folder)
        assert packed.where(F.col("length") > 2048).isEmpty()
        assert packed.isEmpty() == (name == "empty")
