"""The stages of the corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, spans int, key int, `a.b` int"
random.seed(5)
WORDS = ["".join(random.choices("abcdefghijklmnop", k=random.randint(3, 9))) for _ in range(900)]


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


ITEM, COPIED = prose(30), prose(200)
TEXTS = {1: COPIED, 2: COPIED, 3: None, 4: "", 5: f"{prose(40)} {ITEM}", 6: f"{prose(60)} write to someone@example.org {prose(60)}",
         **{i: prose(80) for i in range(7, 30)}}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    docs = [(i, text, None, "web", 0, "r", i, None, 1) for i, text in TEXTS.items()]
    docs += [docs[9], docs[9], (None, prose(50), "en", None, None, None, None, 3, None)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def stage(spark, base, name):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    out = dict(P.STAGES)[name](spark, docs, base)
    assert out.columns == docs.columns
    return sorted(out.collect(), key=lambda r: r.doc_id or 0)


def ids(rows):
    return [r.doc_id for r in rows]


def test_all_documents_stay_without_labels(spark, base):
    assert len(stage(spark, base, "quality")) == len(TEXTS) + 3


def test_poor_documents_go(spark, tmp_path):
    docs = [(i, prose(100) + "." if i % 2 else "$$ 1 !! " * 40 + str(i), "en", "web", 0, "r", 0, 0, 0) for i in range(400)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert ids(stage(spark, str(tmp_path), "quality")) == list(range(1, 400, 2))


def test_one_of_each_group_of_copies_stays(spark, base):
    assert ids(stage(spark, base, "near duplicates")) == [None, 1, 3, *range(5, 30)]


def test_documents_with_benchmark_passages_go(spark, base):
    assert set(ids(stage(spark, base, "decontamination"))) == {None, *TEXTS} - {5}


def test_personal_data_is_replaced(spark, base):
    for row in stage(spark, base, "personal data"):
        if row.doc_id == 6:
            assert row.text == TEXTS[6].replace("someone@example.org", "[EMAIL]") and row.n_chars == len(row.text)
        elif row.doc_id:
            assert row.text == TEXTS[row.doc_id]


def test_whole_pipeline(spark, base, tmp_path):
    packed = P.run(spark, base)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {None, 1, 3, *range(6, 30)}
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
