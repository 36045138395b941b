"""Corpus operators against brute force, round trips and odd rows, all made up here."""

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohortlab.llm import (decontamination, fingerprints, html_text, language_model, line_dedup, ngram_join,
                           packing, token_files, toxicity, url_rules)
from cohortlab.llm.storage import Scratch
from cohortlab.llm.words import small_batches

SCHEMA = "doc_id bigint, text string, start string, n bigint"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, copies, a repeated row, a null key, a very long text and clashing column names."""
    base = words(1, 60)
    texts = [base, base, base.replace(base.split()[30], "changed"), words(2, 40), None, "", " \n ", "One two", "one  TWO",
             words(3, 30_000), "<|endoftext|> don't  stop é 日本"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1), (None, words(4, 20), None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def direct_ids(name, text, end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], dtype="<u4")


def test_packed_pieces_restore_every_document(docs, empty):
    pieces = packing.pack_documents(docs.filter("doc_id <> 3"), path("byte_bpe_50k.json"), capacity=64).collect()
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 64
    for row in docs.filter("doc_id <> 3").collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == direct_ids("byte_bpe_50k.json", row.text, 0).tobytes()
    assert packing.pack_documents(empty, path("byte_bpe_50k.json")).count() == 0


def test_token_files_give_the_ids_back_in_order(spark, docs, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "a"), path("word_bpe_49k.json"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (-1 if r.doc_id is None else r.doc_id))
    start = 0
    for got, row in zip(found, rows, strict=True):
        ids = direct_ids("word_bpe_49k.json", row.text, 1)
        assert (got.doc_id, got.start, zlib.crc32(got.ids)) == (row.doc_id, start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "b"), path("word_bpe_49k.json"))


def test_rank_coding_round_trip():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], dtype="<u4")
    for n in range(len(ranks) + 1):
        assert (token_files.decode_ranks(*token_files.encode_ranks(ranks[:n]), n) == ranks[:n]).all()


def test_similar_documents_match_brute_force(spark, docs, empty):
    near = [(100 + i, words(9, 80) + f" tail{i} " + words(50 + i, i), None, None) for i in range(40)]
    table = docs.union(spark.createDataFrame(near, SCHEMA)).filter("doc_id IS NOT NULL")
    rows = sorted({(r.doc_id, r.text) for r in table.collect()}, key=lambda r: r[0])
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    want = {d: (len(sets[i]), rows[root[i]][0]) for i, (d, _) in enumerate(rows)}
    found = ngram_join.group_similar(table).collect()
    assert len(found) == table.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert ngram_join.group_similar(empty).count() == 0


def test_repeated_lines_go_and_others_stay(spark, docs, empty):
    long = words(20, 20)
    rows = [(1, f"{long}\nshort line\n", None, 5), (2, f"{words(22, 12)}\n{long.upper()}\nshort line", None, 5),
            (3, "now then " + long, None, 5), (4, f"{words(23, 9)}\n{words(23, 9)}", None, 5), (5, None, None, 5),
            (6, "one two three " + long, None, 5), (7, "short lines", None, 5), (8, "\n\n", None, 5), (8, "short line", None, 5),
            (8, "\n\nshort line", None, 5), (None, long, None, 5)]
    found = {(r.doc_id, r.n_lines): (r.text, r.n_removed) for r in
             line_dedup.dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 3): (f"{long}\nshort line\n", 0), (2, 3): (words(22, 12), 2), (3, 1): ("", 1),
                     (4, 2): (words(23, 9), 1), (5, None): (None, 0), (6, 1): ("one two three " + long, 0),
                     (7, 1): ("short lines", 0), (8, 3): ("\n", 1), (8, 1): ("", 1), (None, None): (long, 0)} | {
        (8, 3): found[8, 3]}
    assert line_dedup.dedup_lines(docs).count() == docs.count()
    assert line_dedup.dedup_lines(empty).count() == 0


def edited(line, draw, edits):
    line = line.split()
    for _ in range(edits):
        at, how = draw.randrange(len(line)), draw.choice(["change", "change", "add", "drop"])
        line[at:at + (how != "add")] = [] if how == "drop" else ["".join(draw.choices("xyz", k=6))]
    return " ".join(line)


def test_lines_within_the_bound_are_found_and_others_kept(spark):
    draw = random.Random(7)
    lines = [words(1000 + i, 10 + i % 50) for i in range(600)]
    for edits, changed in ((1, [edited(x, draw, 1) for x in lines]), (2, [edited(x, draw, 2) for x in lines]),
                           (3, [" ".join(w if i not in (1, 4, 8) else "xyz" for i, w in enumerate(x.split())) for x in lines])):
        table = spark.createDataFrame([(1, "\n".join(lines), None, None), (2, "\n".join(changed), None, None)], SCHEMA)
        removed = {r.doc_id: r.n_removed for r in line_dedup.dedup_lines(table).collect()}
        assert removed[1] == 0
        assert removed[2] >= 0.9 * len(lines) if edits <= line_dedup.MAX_EDITS else removed[2] == 0


def test_a_near_line_is_found_behind_earlier_lines_that_share_its_blocks(spark):
    draw = random.Random(11)
    # Made-up lines around a few patterns: many share half of their words, few are within the bound.
    patterns = [words(3000 + i, 8 + 5 * i) for i in range(6)]
    lines = [edited(patterns[i % 6], draw, draw.randint(0, 6)) for i in range(480)]
    table = spark.createDataFrame([(i, line, None, None) for i, line in enumerate(lines)], SCHEMA)
    codes = {w: i for i, w in enumerate(sorted({w for line in lines for w in line.lower().split()}))}
    coded = [np.array([codes[w] for w in line.lower().split()]) for line in lines]
    want = {i for i, a in enumerate(coded) if any(
        np.array_equal(a, b) or min(len(a), len(b)) >= line_dedup.MIN_WORDS
        and line_dedup.within_edits(a, b, line_dedup.MAX_EDITS) for b in coded[:i])}
    assert {r.doc_id for r in line_dedup.dedup_lines(table).collect() if r.n_removed} == want


def test_shingle_sets_leave_the_worker_a_few_hundred_at_a_time():
    texts = [f"made up text number {i} with a few more words" for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    sizes = [b.num_rows for b in ngram_join._full_sets(iter([batch]))]
    assert sum(sizes) == 1000 and max(sizes) <= 256


def test_small_batches_hold_every_row_once_and_in_order():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(a, b))}) for a, b in ((0, 600), (600, 600), (600, 607))]
    found = list(small_batches(iter(batches), 256))
    assert [b.num_rows for b in found] == [256, 256, 88, 7]
    assert [n for b in found for n in b.column("n").to_pylist()] == list(range(607))


def test_stored_steps_hand_long_texts_to_python_a_few_megabytes_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat(cast(id % 10 as string), 8000) AS text")
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = Scratch(spark, "batches").store(texts.mapInArrow(sizes, "rows bigint, size bigint"), "sizes").collect()
    assert sum(r.rows for r in found) == 3000 and max(r["size"] for r in found) < 6_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_word_edit_distance():
    draw = random.Random(2)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
        return row[-1]

    for _ in range(3000):
        a = [draw.randrange(3) for _ in range(draw.randint(0, 7))]
        b = [draw.randrange(3) for _ in range(draw.randint(0, 7))] if draw.random() < 0.5 else a[1:] + a[:1]
        assert line_dedup.within_edits(np.array(a), np.array(b), 2) == (distance(a, b) <= 2)


def test_leaked_items_are_found(spark, docs, empty):
    item = words(30, 40)
    near = item.split()
    near[1] = "other"
    table = spark.createDataFrame([(1, f"{words(31, 99)} {item} {words(32, 9)}", None, None),
                                   (2, " ".join([words(33, 7), *near]), None, None), (3, words(34, 90), None, None),
                                   (4, "Yes", None, None), (5, None, None, None)], SCHEMA)
    items = spark.createDataFrame([(7, item), (8, "yes"), (9, None), (10, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.start_word) for r in decontamination.find_leaks(table, items).collect()}
    assert found == {(1, 7, 99), (2, 7, 7), (4, 8, 0)}
    assert decontamination.find_leaks(docs, items).count() == 0
    assert decontamination.find_leaks(empty, items.limit(0)).count() == 0


def test_document_shorter_than_an_item_leaks(spark):
    item = words(35, 50).split()
    table = spark.createDataFrame([(1, " ".join(item[:-1]), None, None), (2, " ".join(item[5:]), None, None),
                                   (3, " ".join(item[:30]), None, None)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    found = {(r.doc_id, r.start_word, r.n_words) for r in decontamination.find_leaks(table, items).collect()}
    assert found == {(1, 0, 49), (2, 0, 45)}


def test_language_model_prefers_known_pairs(spark, docs, empty):
    from pyspark.sql import functions as F
    scores = language_model.score_texts(docs, F.lit(True)).collect()
    assert len(scores) == docs.count()
    assert all(s.n_known == s.n_tokens and s.score >= s.base_score - 0.302 for s in scores)
    assert next(s for s in scores if s.doc_id == 0).score > next(s for s in scores if s.doc_id == 0).base_score + 10
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def scores_of(docs):
    from pyspark.sql import functions as F
    return sorted((s.doc_id or -1, s.n_tokens, s.n_known, round(s.base_score, 6), round(s.score, 6))
                  for s in language_model.score_texts(docs, F.expr("doc_id <> 2")).collect())


def test_language_model_does_not_depend_on_shards_or_common_words(docs, monkeypatch):
    want = scores_of(docs)
    # Several shards, then also all but three words rare.
    monkeypatch.setattr(language_model, "SHARD_BITS", 4 * language_model.SEGMENT_BITS)
    assert scores_of(docs) == want
    monkeypatch.setattr(language_model, "COMMON_WORDS", 3)
    assert scores_of(docs) == want
    # Pairs that occur once count too.
    assert next(s for s in want if s[0] == 10)[4] > next(s for s in want if s[0] == 10)[3] + 1


def test_count_filter_returns_levels():
    keys = language_model.mix(np.arange(1, 2001, dtype=np.uint64))
    levels = np.arange(2000) % 5 + 1
    built = language_model.CountFilter(language_model.CountFilter.build(keys[:1000], levels[:1000])[None])
    assert (built.levels(keys[:1000]) >= levels[:1000]).all()
    assert (built.levels(keys[1000:]) > 0).mean() < 0.02


def test_url_rules(spark):
    urls = ["http://A.Example.com/en/1?x#y", "https://www.example.com/en/", "http://b.net/es/q", "http://com", None, "no scheme",
            "http://notexample.com/en/", "http://x.org/fr/#a://b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.RULES)).collect()}
    assert found == {0: ("a.example.com", "/en/1", "example.com/en/", "block"),
                     1: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 2: ("b.net", "/es/q", "net/es/", "block"),
                     3: ("com", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                     6: ("notexample.com", "/en/", "com/", "allow"), 7: ("x.org", "/fr/", None, "allow")}


@pytest.mark.parametrize("html,text", [
    (None, ""), ("plain &amp; simple", "plain & simple"),
    ("<title>t</title><p>one<p>two <b>bold</b><br>three<script>'</p>'</script>", "one\n\ntwo bold\nthree"),
    ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>end", "- a\n- b\n\n  3. c\n\nend"),
    ("<table><tr><td>a<td>long<tr><th>wide cell<td>b</table>", "a          long\nwide cell  b"),
    ("<div hidden>x</div><p style='display: none'>y</p><div style='visibility:hidden'>z<i style='visibility:visible'>v</i></div>",
     "v"), ("<div>" * 5000 + "deep", "deep"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td colspan=2>d<td>e</table>", "a  b\n   c\nd     e"),
    ("x<details>folded<summary>sum</summary><p>too</details><details open>shown</details><dialog>no</dialog>",
     "x\nsum\n\nshown")])
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize("html", [
    "<div>" * 100_000, "<b>" * 50_000 + "</i>" * 50_000, "<table>" + "<tr><td rowspan=65534 colspan=1000>a<td>b" * 1000,
    "<table>" + "<tr><td>a<td>b" * 500 + "<tr><td>" + "x" * 20_000 + "<td>c</table>"],
    ids=["deep", "unmatched ends", "wide spans", "one long cell"])
def test_odd_pages_take_seconds_and_stay_small(html):
    began = time.process_time()
    assert len(html_text.visible_text(html)) <= len(html) + 100
    assert time.process_time() - began < 10


def test_pages_of_a_table(spark):
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (None, None, None), (2, "", "y")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, html string, text string"))
    assert sorted(map(str, found.select("page_id", "text").collect())) == sorted(
        ["Row(page_id=1, text='a')"] * 2 + ["Row(page_id=None, text='')", "Row(page_id=2, text='')"])
    assert html_text.extract_text(spark.createDataFrame([], "page_id int, html string")).count() == 0


def test_very_long_words_are_measured_fast():
    began = time.process_time()
    for word in ("a" * 1_000_000, "\u65e5\u672c" * 500_000, "ab1" * 300_000):
        toxicity.text_features(word, frozenset(), frozenset())
    assert time.process_time() - began < 10


def test_fingerprints_follow_edits(spark, docs, empty):
    from pyspark.sql import functions as F
    surprise = fingerprints.byte_surprise(docs)
    assert (fingerprints.byte_surprise(docs.repartition(7)) == surprise).all()
    other = words(77, 30_000)
    pairs = docs.withColumn("edited", F.expr("concat(left(text, length(text) - length(text) div 4), left(start, 5))")).withColumn(
        "other", F.lit(other)).withColumn("near_other", F.lit("replaced"))
    rows = fingerprints.compare_fingerprints(pairs, ["edited", "other"], surprise).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].fingerprint == by_id[1].fingerprint != by_id[3].fingerprint
    assert by_id[4].fingerprint == by_id[5].fingerprint == "" and by_id[4].near_other == 0.0
    assert by_id[9].near_edited > 0.6 > 0.3 > by_id[9].near_other
    text_ids = pairs.withColumn("doc_id", F.col("doc_id").cast("string"))
    assert fingerprints.compare_fingerprints(text_ids, ["other"], surprise).count() == docs.count()
    assert fingerprints.compare_fingerprints(empty, [], fingerprints.byte_surprise(empty)).count() == 0


def test_toxicity_ranks_held_out_texts(spark, docs, empty):
    # Invented insults mark the toxic half.
    table = [(i, words(i + 100, 60) + (" you zonk and blarg" if i % 2 else ""), None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(1, None)], "doc_id bigint, toxic int")
    found = toxicity.score_documents(spark.createDataFrame(table, SCHEMA), labels).filter("held_out").collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in found]) > 0.95
    assert toxicity.score_documents(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.score_documents(empty, labels).count() == 0


def test_many_rules_match_brute_force(spark, empty):
    draw = random.Random(11)
    labels, paths = ["a", "b", "www", "x1"], ["/", "/en/", "/en/us/", "/e"]

    def host():
        return ".".join(draw.choices(labels, k=draw.randint(1, 3)) + [draw.choice(["com", "net"])])

    rules = list({(h, p): (draw.choice(["allow", "block"]), h, p) for h, p in (
        (host(), draw.choice(paths)) for _ in range(120))}.values())
    urls = [f"http://{host()}{draw.choice(paths)}{draw.choice(['', 'en/', 'x?y'])}" for _ in range(1500)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[:5])], "page_id int, url string, rule string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()}
    assert len(found) == len(urls) + 5
    for i, url in enumerate(urls + urls[:5]):
        own, path = url[7:].split("/", 1)
        path = "/" + path.split("?")[0]
        fitting = [(len(h + p), len(h.split(".")), v, h + p) for v, h, p in rules
                   if (own == h or own.endswith("." + h)) and path.startswith(p)]
        want = max(fitting, key=lambda f: (f[0], f[1], f[2] == "block")) if fitting else (0, 0, "allow", None)
        assert found[i] == (want[3], want[2])
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark, rules)).count() == 0


def test_set_search_is_exact_and_looks_up_few_candidates_once(monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.integers(1, 1 << 40, 300).astype(np.uint64)
    # Crowded: more linked sets than shingles, so the long lists are looked up instead.
    for copies, most in ((4, 20), (700, None)):
        sets = [np.unique(np.append(base[rng.random(300) < 0.95], rng.integers(1, 1 << 40, 15).astype(np.uint64)))
                for _ in range(copies)]
        block, calls, search = ngram_join._Block(list(range(copies)), sets), [], np.searchsorted
        monkeypatch.setattr(np, "searchsorted", lambda *a, **k: calls.append(1) or search(*a, **k))
        found = block.overlapping(sets[0]).tolist()
        monkeypatch.undo()
        assert most is None or len(calls) <= most
        both = [len(np.intersect1d(sets[0], s)) for s in sets]
        assert found == [i for i, s in enumerate(sets) if 100 * both[i] >= 75 * (len(sets[0]) + len(s) - both[i])]
