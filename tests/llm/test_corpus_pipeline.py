"""The pipeline's stages on null, repeated and clashing rows, all made up here."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, score double, `odd name` string, n_chars bigint, _earlier string"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    """A folder with invented insults among the labelled texts, and a benchmark of one item."""
    folder = tmp_path_factory.mktemp("corpus")
    insult = " you zonk and blarg you zonk"
    toxic = [(i, words(i, 40) + (insult if i % 2 else ""), 0.1, "x", 1, None) for i in range(400)]
    item = words(900, 30)
    copies = [(1000, words(901, 50)), (1000, words(901, 50)), (None, words(901, 50)), (1001, words(901, 50))]
    odd = [(1002, None), (1003, ""), (1004, words(902, 20) + " " + item), (None, words(903, 20) + " " + item), (1005, words(904, 30))]
    rows = toxic + [(i, t, None, None, None, "kept") for i, t in copies + odd]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def run(stage, spark, study, docs=None):
    docs = spark.read.parquet(f"{study}/documents.parquet") if docs is None else docs
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, study)
    return docs, found


def test_toxicity_drops_insults_only(spark, study):
    docs, found = run("toxicity", spark, study)
    assert found.schema == docs.schema
    ids = [r.doc_id for r in found.collect()]
    assert sum(i is not None and i < 400 and i % 2 == 1 for i in ids) <= 8
    assert sum(i is None or i >= 400 or i % 2 == 0 for i in ids) >= 200


def test_repeated_lines_leave_their_first_place(spark, study):
    docs, found = run("line dedup", spark, study)
    assert found.columns == docs.columns
    kept = [r.doc_id for r in found.filter("text = '" + words(901, 50) + "'").collect()]
    # Rows with one id do not remove each other's lines, and rows without an id stay as they are.
    assert sorted(kept, key=str) == [1000, 1000, None]


def test_one_row_of_each_group_of_copies_stays(spark, study):
    docs, found = run("n-gram Jaccard join", spark, study)
    assert found.schema == docs.schema
    assert found.filter("text = '" + words(901, 50) + "'").count() == 1
    assert docs.count() - found.count() == 3


def test_leaked_rows_go_whatever_their_id(spark, study):
    docs, found = run("benchmark decontamination", spark, study)
    assert found.schema == docs.schema and docs.count() - found.count() == 2


def test_stages_take_empty_tables(spark, study):
    nothing = spark.read.parquet(f"{study}/documents.parquet").limit(0)
    for name, _ in corpus_pipeline.STAGES:
        assert run(name, spark, study, nothing)[1].count() == 0


def test_the_whole_pipeline_packs_what_is_left(spark, study):
    packed = corpus_pipeline.run(spark, study)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 1005 in ids and not ids & {1001, 1004}
