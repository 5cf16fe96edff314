"""Each stage of the corpus pipeline on a small folder with odd rows; all texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, prose

LINES = "\n".join(prose(900 + k, 12) for k in range(5))
ITEM = prose(990, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, toxic ones, copies, repeated lines, a benchmark passage and odd rows."""
    texts = {i: f"{prose(i, 60)}\n{prose(i + 5000, 40)}" for i in range(200)}
    toxic = {i: f"{prose(i, 30)} blurgh {prose(i + 5000, 30)} fnord" for i in range(300, 400)}
    lines = [prose(910 + k, 15) for k in range(12)]
    special = {
        500: "\n".join(lines), 501: "\n".join([*lines[:-1], prose(930, 4)]),
        502: f"{prose(502, 50)}\n{LINES}", 503: f"{prose(503, 50)}\n{LINES}",
        504: f"{prose(504, 50)} {ITEM} {prose(505, 50)}", 505: None, 506: "", 507: prose(3, 60).upper(),
    }
    rows = documents(spark, texts | toxic | special).unionByName(documents(spark, {7: texts[7], None: prose(998, 20)}))
    rows = rows.unionByName(documents(spark, {None: prose(999, 20)}))
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = rows.withColumns({"id": F.lit("x"), "digest": F.lit(1), "taken": F.lit("?"), "window": F.lit(2), "key": F.lit(3)})
    rows.write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i >= 300)) for i in [*texts, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def _stage(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert set(docs.columns) == set(out.columns)
    return docs, out, [r.doc_id for r in out.collect()]


def test_toxic_texts_go(spark, folder):
    docs, _out, kept = _stage(spark, folder, "toxicity")
    assert not [i for i in kept if i and 300 <= i < 400]
    assert len(kept) >= docs.count() - 100 - 3


def test_lines_seen_before_are_cut(spark, folder):
    docs, out, kept = _stage(spark, folder, "line_dedup")
    texts = {r.doc_id: r.text for r in out.collect()}
    assert LINES in texts[502] and LINES.split("\n")[1] not in texts[503] and prose(503, 50) in texts[503]
    assert texts[501].strip() == prose(930, 4)
    assert len(kept) == docs.count()


def test_one_of_near_copies_stays(spark, folder):
    _docs, _out, kept = _stage(spark, folder, "near_dedup")
    assert 500 in kept and 501 not in kept
    assert kept.count(7) == 2 and {502, 503, 505, 506} <= set(kept) and kept.count(None) == 2


def test_benchmark_passages_go(spark, folder):
    docs, _out, kept = _stage(spark, folder, "decontamination")
    assert 504 not in kept and len(kept) == docs.count() - 1


def test_every_row_is_mixed_once(spark, folder):
    docs, out, kept = _stage(spark, folder, "mixing")
    assert kept.count(7) == 2 and kept.count(None) == 2
    assert len(kept) == docs.where("text <> ''").count()
    assert out.where("taken <= 0 or taken is null").count() == 0


def test_stages_follow_one_another(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & {*range(300, 400), 504, 505, 506}
    assert len(kept & set(range(200))) >= 195
