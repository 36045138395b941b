"""Ranked search, sharding and run detection against brute force on texts made up here."""

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import ranked_search, slot_shards, word_runs

SCHEMA = "doc_id bigint, text string, rank string, shard bigint, size string"


def words(seed, n, letters="abcdefghij"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, null and empty texts, a repeated row, a null key, a long text and clashing column names."""
    texts = [words(1, 60), words(1, 60), words(2, 40), None, "", " \n ", "One-two", "one TWO é日", words(3, 30_000)]
    texts += [words(i, 5 + i % 90, "abcd") for i in range(100, 400)]
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)] + [(2, texts[2], "x", 1, "y"), (None, texts[0], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ranked_by_hand(docs, items):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counted = [(d, Counter(terms(t))) for d, t in docs]
    n = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for d, c in counted:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, d is not None, d))
        out += [(item, rank, d, -score) for rank, (score, _, d) in enumerate(heapq.nsmallest(10, scored), 1)]
    return out


def test_search_matches_scoring_every_document(spark, docs, empty, monkeypatch):
    items = [(1, words(1, 60)), (2, "ab cd AB, a"), (3, None), (4, ""), (5, "nowhere"), (6, "日 é日 one")]
    items += [(i, words(i, 12, "abcd")) for i in range(10, 40)]
    table = spark.createDataFrame(items, "item_id int, text string")
    want = sorted(ranked_by_hand([(r.doc_id, r.text) for r in docs.collect()], items), key=str)
    assert sorted(map(tuple, ranked_search.search_documents(docs, table).collect()), key=str) == want
    assert {r[0] for r in want} >= {1, 2, 6} and not {r[0] for r in want} & {3, 4, 5}
    # Several blocks of queries, and more terms than bound columns.
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 100)
    monkeypatch.setattr(ranked_search, "BOUND_COLUMNS", 16)
    assert sorted(map(tuple, ranked_search.search_documents(docs, table).collect()), key=str) == want
    assert ranked_search.search_documents(empty, table).count() == 0
    assert ranked_search.search_documents(docs, table.limit(0)).count() == 0


def test_search_leaves_branches_out():
    draw = np.random.default_rng(1)
    paths = [np.unique(draw.integers(0, 50, 6)) + 50 * (i % 20) for i in range(4000)]
    offsets = np.cumsum([0, *map(len, paths)])
    tree = ranked_search.TermTree(np.concatenate(paths), np.ones(offsets[-1], np.int64), offsets, np.full(4000, 100))
    seen = []

    class Watched(list):
        def __getitem__(self, node):
            seen.append(node)
            return list.__getitem__(self, node)

    tree.ranges = Watched(tree.ranges)
    best = tree.search(paths[7], np.full(len(paths[7]), 9), [], [(i,) for i in range(4000)], np.zeros(1000, np.int64))
    assert best[0][0] == -9 * len(paths[7]) * ranked_search.term_parts(1, 100)
    assert len(seen) < len(tree.ranges) / 4


def test_shards_hold_near_equal_bytes(spark, docs, empty, tmp_path):
    table = docs.filter("doc_id <> 8")
    found = slot_shards.shard_documents(table, str(tmp_path / "a"), 4).collect()
    assert len(found) == table.count()
    sizes = {(r.doc_id, r.text): len((r.text or "").encode()) + 16 for r in table.collect()}
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter(
        (r.doc_id, sizes[r.doc_id, r.text]) for r in table.collect())
    loads = Counter()
    for r in found:
        loads[r.shard] += r["size"]
    assert max(loads.values()) - min(loads.values()) <= 16 + min(sizes.values())
    for shard in range(4):
        assert sorted(r.position for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    texts = {r.doc_id: r.text for r in table.collect()}
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in found)
    assert slot_shards.shard_documents(empty, str(tmp_path / "b"), 4).count() == 0


def test_editing_a_slot_map_moves_few_slots(spark, tmp_path):
    draw = random.Random(5)
    sizes = [draw.randint(50, 150) for _ in range(2000)]
    slots = slot_shards.SlotMap(spark, str(tmp_path))
    slots.save(1, slot_shards.assign_slots(sizes, 10))
    grown = [s * (3 if i % 40 == 0 else 1) for i, s in enumerate(sizes)]
    previous = [r.shard for r in slots.read(1).orderBy("virtual_slot").collect()]
    for version, shards, moved in ((2, 10, 0.1), (3, 11, 0.15), (4, 10, 0.15)):
        assert slots.rebalance(version - 1, grown, shards) == version
        current = [r.shard for r in slots.read(version).orderBy("virtual_slot").collect()]
        loads = [sum(g for g, s in zip(grown, current) if s == shard) for shard in range(shards)]
        assert max(loads) < 1.03 * min(loads)
        assert sum(a != b for a, b in zip(previous, current)) <= moved * len(sizes)
        if version == 3:
            assert all(b in (a, 10) for a, b in zip(previous, current))
        previous = current
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        slots.save(4, previous)


def runs_by_hand(words):
    """(start, end, period) by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(12, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((start, period, end) for (start, end), period in found.items())


def periodic_sequences():
    draw = random.Random(3)
    for _ in range(300):
        n, letters = draw.randint(1, 150), draw.choice([1, 2, 2, 3, 6])
        sequence = [draw.randrange(letters) for _ in range(n)]
        first = draw.randrange(n)
        period = draw.randint(1, max(1, (n - first) // 2))
        sequence = [sequence[i if i < first else first + (i - first) % period] for i in range(n)]
        sequence[draw.randrange(n)] = 9
        yield sequence
    a, b = [0], [0, 1]
    while len(b) < 900:
        a, b = b, b + a
    yield b
    yield [bin(i).count("1") % 2 for i in range(1200)] * 2
    yield [0] * 400 + [1] + [0] * 400


def test_runs_match_direct_comparison():
    for sequence in periodic_sequences():
        found = [(int(s), int(p), int(e)) for s, e, p in word_runs.find_runs(np.array(sequence))]
        assert found == runs_by_hand(sequence)


def test_text_that_only_repeats_itself_is_searched_fast():
    assert word_runs.find_runs(np.zeros(1_000_000, dtype=np.int64)).tolist() == [[0, 1_000_000, 1]]


def test_word_runs_of_a_table(spark, docs, empty):
    # Made-up text with planted repeats.
    planted = [(1000, "x y " + "a  b\nc " * 8 + "d"), (1001, "A a " * 20), (1002, "z " * 11), (1003, words(9, 9000) * 3)]
    table = docs.union(spark.createDataFrame([(i, t, "", 0, "") for i, t in planted], SCHEMA))
    found = word_runs.find_word_runs(table)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == table.count()
    for row in table.collect():
        listed = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        if len(listed) > 5000:
            continue
        runs = runs_by_hand(listed)
        dropped = {i for s, p, e in runs for i in range(s + p, e)}
        got = rows[row.doc_id]
        assert got.n_words == len(listed)
        assert [(r.start, r.period, r.start + r.length) for r in got.runs] == runs
        assert got.collapsed == " ".join(w for i, w in enumerate(listed) if i not in dropped)
    assert rows[1000].collapsed == "x y a b c d" and len(rows[1002].runs) == 0
    assert rows[1003].collapsed.split()[:8999] == words(9, 9000).split()[:8999]
    flat = {r.doc_id: r for r in word_runs.digest_runs(found).collect()}
    assert (flat[1000].start, flat[1000].length, flat[1000].period, flat[1000].exponent_milli) == (2, 24, 3, 8000)
    assert flat[1000].runs_sha256 == hashlib.sha256(b"2,24,3\n").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(flat[3])[1:] == (0, None, None, None, None, nothing, nothing)
    assert word_runs.find_word_runs(empty).count() == 0
    assert word_runs.find_word_runs(docs.withColumn("doc_id", F.col("doc_id").cast("string"))).count() == docs.count()
