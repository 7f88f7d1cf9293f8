"""Document operators against plain Python over small rows.  All texts are made up for the tests."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coolcrew.llm import decontamination, language, licenses, mixing, sharding, similarity, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string, found string, grade int"
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
PASSAGE = " ".join(f"item{k}" for k in range(20))


def make(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", None if (i or 0) % 4 == 0 else f"s{i % 4}", i, "x", "y", 9) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [f"w{k}" for k in range(60)]
    near = [*base[:30], "changed", *base[31:]]
    out = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near).upper()), (4, None), (5, ""), (6, " \t\n"), (7, "one"),
           (8, "One"), (9, "two words"), (10, "long " * 30_000), (11, PASSAGE + " tail"), (12, "x " * 500 + PASSAGE),
           (13, "Ünïcode ÄÖ straße 東京 text"), (14, "under the MIT license, Apache License, Version 2 and CC BY-NC"), (None, "one"),
           (7, "one"), (15, "This work is licensed under the GNU General Public License, version 3.")]
    return out + [(100 + k, " ".join(f"v{k}x{j}" for j in range(k % 17))) for k in range(120)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return make(spark, texts).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return make(spark, [])


def words(text):
    return ALNUM.findall((text or "").translate(LOWER))


def test_shards_are_near_equal_and_gapless(docs, nothing, texts):
    rows = sharding.shard_documents(docs, 6).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    assert sum(r["size"] for r in rows) == sum(len((t or "").encode()) + 8 for _, t in texts)
    for shard in range(6):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    small = [r for r in sharding.shard_documents(docs.filter("doc_id <> 10"), 6).collect()]
    filled = Counter()
    for r in small:
        filled[r.shard] += r["size"]
    largest = max(r["size"] for r in small)
    assert max(filled.values()) - min(filled.values()) <= 3 * largest
    assert sharding.shard_documents(nothing, 6).count() == 0
    assert sorted(sharding.assign_shards(docs, 6).columns) == sorted(docs.columns)
    assert sharding.assign_shards(docs, 6).count() == len(texts)


def test_small_groups_of_equal_texts_share_a_shard(spark):
    """A thousand texts with up to nine copies each, and one with so many that no shard could hold them."""
    docs = make(spark, [(k, f"text {k % 1000 * 7919 % 1000} " + "x" * (k % 1000)) for k in range(5_000)] + [(9_000 + k, "many " * 100) for k in range(2_000)])
    rows = sharding.shard_documents(docs, 7).collect()
    places, filled = {}, Counter()
    for r in rows:
        places.setdefault(r.text_crc32, set()).add(r.shard)
        filled[r.shard] += r["size"]
    assert sum(len(p) > 1 for p in places.values()) <= 1 and len(places) == 1001
    assert max(filled.values()) <= 1.05 * min(filled.values())


def test_shards_grow_in_number_not_in_bytes(spark):
    for n in (100, 400):
        docs = make(spark, [(k, f"{k:04d}" + "x" * 988) for k in range(n)])
        size = Counter(r.shard for r in sharding.assign_shards(docs, target_bytes=20_000).select("shard").collect())
        assert size == dict.fromkeys(range(n // 20), 20)
    assert {r.shard for r in sharding.assign_shards(docs).select("shard").collect()} == {0}


def test_mix_takes_the_wanted_words(spark, docs, nothing, texts):
    rows = mixing.mix_report(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    assert all(r.taken <= 3 * r["size"] for r in rows)
    assert rows == mixing.mix_report(docs).collect() or sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(docs).collect()))
    even = spark.range(4000).selectExpr("id AS doc_id", "repeat('w ', cast(1 + id % 50 AS int)) AS text", "if(id % 2 = 0, 'a', if(id % 3 = 0, 'b', null)) AS source")
    sums = mixing.mix_report(even).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in sums)
    assert abs(sum(r.target for r in sums) - sum(r.source_size for r in sums)) < 1e-3
    assert mixing.mix_documents(even).count() == mixing.mix_report(even).filter("size > 0").selectExpr("sum(taken / size)").first()[0]
    assert mixing.mix_report(nothing).count() == mixing.mix_documents(nothing).count() == 0
    assert mixing.mix_documents(docs).columns == docs.columns


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1), (None, 100), ("z", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 1, 2, 3, then 2 for null: all but b stop at three times their size.
    assert got == {"a": 30.0, "b": 778.0, "c": 3.0, None: 300.0, "z": 0.0}


def test_passages_equal_brute_force(spark, docs, nothing, texts):
    items = [(1, PASSAGE), (2, "two words"), (3, None), (10, PASSAGE), (None, "v5x0 v5x1 v5x2 v5x3 v5x4"), (4, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    known = {}
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - 12, 1) if w else 0):
            known.setdefault(tuple(w[k : k + 13]), set()).add(item)
    want = Counter()
    for i, text in texts:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in known}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in known:
                    hit |= set(range(k, k + n))
                    found |= known[tuple(w[k : k + n])]
        found = sorted(str(f) for f in found if f is not None)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        want[i, len(w), len(hit), len(found), digest, 20 * len(hit) >= len(w) > 0 and bool(hit)] += 1
    assert Counter(map(tuple, decontamination.contamination_report(docs, bench).collect())) == want
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == sum(n for row, n in want.items() if not row[-1])
    assert decontamination.contamination_report(nothing, bench).count() == 0
    assert not decontamination.contamination_report(docs, bench.limit(0)).filter("contaminated").count()


def test_passages_over_several_blocks(spark, docs, monkeypatch):
    bench = spark.createDataFrame([(1, PASSAGE), (2, PASSAGE + " tail")], "item_id long, text string")
    whole = Counter(map(tuple, decontamination.contamination_report(docs, bench).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 5)
    assert Counter(map(tuple, decontamination.contamination_report(docs, bench).collect())) == whole


def grams(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[k : k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set()


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 512), (5, 80, 4)])
def test_similar_documents_equal_brute_force(spark, texts, monkeypatch, n, percent, block):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", block)
    base = [f"b{k}" for k in range(200)]
    copies = [(1000 + k, " ".join([*base[:k * 5], f"edit{k}", *base[k * 5 + 1:]])) for k in range(30)]
    # A chain in which only neighbours are similar.
    chain = [(2000 + k, " ".join(f"c{j}" for j in range(k * 2, k * 2 + 100))) for k in range(12)]
    rows = [(i, t) for i, t in texts if i is not None] + copies + chain
    sets = [(i, grams(t, n)) for i, t in rows]
    least = {i: i for i, _ in sets}
    changed = True
    pairs = [(i, j) for a, (i, s) in enumerate(sets) for j, t in sets[:a]
             if s and t and 100 * len(s & t) >= percent * len(s | t)]
    while changed:
        changed = False
        for i, j in pairs:
            low = min(least[i], least[j])
            changed |= least[i] != low or least[j] != low
            least[i] = least[j] = low
    got = Counter(map(tuple, similarity.similar_documents(make(spark, rows), n, percent).collect()))
    assert got == Counter((i, len(s), least[i]) for i, s in sets)


def test_drop_similar_keeps_one_of_each_group(docs, nothing):
    kept = similarity.drop_similar(docs, 3, 80)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns and {1, 4, 5, 6, 7, 9} <= ids and not {2, 3, 8, None} & ids
    assert kept.filter("doc_id = 7").count() == 1
    assert similarity.similar_documents(nothing).count() == 0


def test_drop_similar_tells_rows_apart(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(20)) for x in "abc")
    rows = [(5, a), (3, a), (3, a), (5, b), (None, a), (None, c), (None, c), (None, b), (8, None), (8, None), (None, "")]
    kept = similarity.drop_similar(make(spark, rows), 3, 80).select("doc_id", "text").collect()
    assert Counter(map(tuple, kept)) == Counter([(3, a), (5, b), (None, c), (8, None), (8, None), (None, "")])


def test_rows_without_ids_stay_linear(spark, monkeypatch):
    """A thousand similar texts without ids: each text is read back once, not once for each other one."""
    linked = []
    plain = similarity._links
    monkeypatch.setattr(similarity, "_links", lambda members, *a: linked.append(members.count()) or plain(members, *a))
    base = [f"w{k}" for k in range(60)]
    rows = [(None if k else 7, " ".join([*base, f"own{k}"])) for k in range(1000)]
    got = similarity.similar_documents(make(spark, rows), 3, 90).collect()
    assert len(got) == 1000 and {r.component_id for r in got} == {7} and linked == [1000]


def test_only_sets_near_in_size_are_multiplied(spark, monkeypatch):
    multiplied, plain = [], similarity._linked
    monkeypatch.setattr(similarity, "_linked", lambda rows, test: multiplied.append({r.n_ngrams for r in rows.collect()}) or plain(rows, test))
    words = [f"w{k}" for k in range(202)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:102])), (3, " ".join(words[:101])), (4, " ".join(words[:22]))]
    found = similarity.similar_documents(make(spark, rows), 3, 50).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 1, 4: 4}
    assert multiplied[0] == {200, 100, 99}


def test_language_sample_is_bounded(spark):
    texts = [(1, f"the same id number {k}", "en") for k in range(300)] + [(k, f"der die das {k}", "de") for k in range(300)]
    languages, weights, _ = language.fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"), 50)
    assert languages == ["de", "en"] and weights.shape[1] == 2
    column = pa.array(["short text"] * 10_000)
    assert max(len(bounds) - 1 for _, _, bounds in language._slices(column)) <= 256


def test_license_phrases_equal_brute_force(docs, nothing, texts):
    rows = licenses.license_report(docs).collect()
    got = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows)
    want = Counter()
    for i, text in texts:
        w = words(text)
        at = [(k, label) for phrase, label in licenses.PHRASES for k in range(len(w)) if w[k : k + len(phrase.split())] == phrase.split()]
        want[i, len(w), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({b for _, b in at}))] += 1
    assert got == want
    labels = {r.doc_id: r.labels for r in rows}
    assert labels[14] == "apache-2,cc-by-nc,mit" and labels[15] == "gpl-3" and labels[1] == ""
    assert all(0 <= r.score <= 1 for r in rows) and licenses.license_report(nothing).count() == 0


def test_plain_license_phrases_are_found_by_the_index(spark, monkeypatch):
    """Words that are no anchors propose nothing, so without postings no phrase is found."""
    docs = spark.createDataFrame([(1, "cc by nc x under the MIT license, cc by nc"), (2, "cc by"), (3, "nc"), (4, "by nc")], "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.license_report(docs).collect()}
    assert got == {1: (3, 0, 8, "cc-by-nc,mit"), **dict.fromkeys((2, 3, 4), (0, None, None, ""))}
    templates, _ = licenses.build_index()
    monkeypatch.setattr(licenses, "build_index", lambda: (templates, {}))
    assert {r.n_base for r in licenses.license_report(docs).collect()} == {0}


def test_published_license_notices_in_longer_texts(spark):
    header = ("This program is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as "
              "published by\n * the Free Software Foundation{} version {}{}\n *\n * This program is distributed in the hope that it will be useful")
    later = " of the License, or\n * (at your option) any later version."
    notices = [
        ("gpl-3", header.format(":", "", ", either", 3, later)), ("gpl-2", header.format(";", "", "; either", 2, later)),
        ("gpl-3", header.format(":", "", ",", 3, ".")), ("gpl-2", header.format(";", "", ";", 2, " of the License.")),
        ("lgpl", header.format(";", "Lesser ", "; either", "2.1", later)), ("lgpl", header.format(";", "Library ", "; either", 2, later)),
        ("agpl-3", header.format(":", "Affero ", ", either", 3, later)),
        ("gpl-2", "it under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation."),
        ("gpl-3", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc."),
        ("gpl-2", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software Foundation, Inc."),
        ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
        ("cc0", "To the extent possible under law, the editor has waived all copyright and related or neighboring rights to this work."),
        ("", "13. Use with the GNU Affero General Public License. If this is what you want to do, use the GNU Lesser General\n"
             "Public License instead of this License."),
        ("", "This License refers to version 3 of the GNU General Public License."),
    ]
    filler = " ".join(f"line{k} of the program" for k in range(300))
    docs = spark.createDataFrame([(k, f"{filler}\n{text}\n{filler}") for k, (_, text) in enumerate(notices)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.license_report(docs).collect()}
    assert [got[k] for k in range(len(notices))] == [label for label, _ in notices]


def test_languages_are_told_apart(spark, nothing):
    parts = {"aa": "the and thing of sure", "bb": "der und schein ist für", "cc": "que les eau pour été"}
    rows = [(k, " ".join(v.split()[(k * 7 + j * (1 + k % 4)) % 5] for j in range(5 + k % 30)), lang) for k in range(300)
            for n, (lang, v) in enumerate(parts.items()) if k % 3 == n]
    rows += [(900, None, "aa"), (901, "12 34 !", "bb"), (902, "", None), (None, "the and of", "aa")]
    got = language.language_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    truth = {i: lang for i, _, lang in rows}
    tested = [r for r in got if r.held_out and r.doc_id < 900]
    assert len(tested) > 40 and sum(r.lang_pred == truth[r.doc_id] for r in tested) >= 0.95 * len(tested)
    assert {r.lang_pred for r in got if r.doc_id in (900, 901, 902)} == {"und"}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert language.language_report(nothing).count() == 0


def test_severity_orders_grades(spark, docs, nothing):
    def text(k, grade):
        return " ".join([f"plain{(k * j) % 97}" for j in range(1, 40)] + ["rude"] * (grade > 0) + ["awful"] * (grade > 1))

    graded = [(k, text(k, k % 3), k % 3) for k in range(600)]
    rows = spark.createDataFrame(graded, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_report(rows.select("doc_id", "text"), rows.filter("doc_id < 400").select("doc_id", "toxic")).collect()
    held = [r for r in scored if r.doc_id >= 400]
    assert sum(r.grade == r.doc_id % 3 for r in held) >= 0.95 * len(held)
    mean = [sum(r.severity for r in held if r.doc_id % 3 == g) for g in range(3)]
    assert mean == sorted(mean)
    labels = rows.select("doc_id", "toxic")
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.toxicity_report(nothing, labels).count() == 0


def test_sample_takes_the_first_of_each_grade_by_hash(spark):
    rows = spark.range(5_000).selectExpr("id AS doc_id", "'x' AS text", "IF(id % 10 = 0, 1, 0) AS grade")
    labels = rows.select("doc_id", "grade")
    sample = toxicity.labelled_sample(rows.select("doc_id", F.col("doc_id").cast("string").alias("text")), labels.union(labels), 300)
    ranked = labels.withColumn("n", F.row_number().over(Window.partitionBy("grade").orderBy(F.xxhash64("doc_id"))))
    assert {(r.grade, int(r.text)) for r in sample.collect()} == {(r.grade, r.doc_id) for r in ranked.filter("n <= 300").collect()}
    assert sample.count() == 600


def test_documents_are_chosen_by_row_without_a_shuffle(spark):
    docs = spark.range(0, 70_000, 1, 2).select(F.col("id").alias("doc_id"), F.monotonically_increasing_id().alias("row")).localCheckpoint()
    wanted = docs.filter("doc_id % 7 = 3 OR doc_id IN (0, 69999)").select("row")
    found = similarity._in_rows(docs, wanted)
    assert {r.row for r in found.collect()} == {r.row for r in wanted.collect()}
    assert found.rdd.getNumPartitions() == 2 and "SortMergeJoin" not in found._jdf.queryExecution().toString()
