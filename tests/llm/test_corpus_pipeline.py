from __future__ import annotations

import corpus_pipeline
from odd_texts import ODD, prose
from test_quality_classifier import poor

#: Made up for this test; it opens nothing.
KEY = "password = Zk3vQ9xLr7TbW2mN"


def write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, rate string, secrets string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    texts = {i: poor(i) if i % 4 == 0 else prose(i, 60 + i % 50) for i in range(400)}
    item = prose(5000, 20)
    texts[1] = texts[1] + " " + item
    texts[2] = texts[2] + " " + KEY
    texts |= {500: texts[3], 501: texts[5] + " more"}
    rows = [(i, t, "en", "own", "own") for i, t in texts.items()]
    # A poor text and one with the benchmark item lack an id; the clean text with a repeated id stays.
    rows += [(None, poor(900), None, None, None), (None, prose(901, 70) + " " + item, None, None, None), (1, prose(902, 70), None, None, None)]
    rows += [(600 + i, t, None, None, None) for i, t in enumerate(ODD)]
    write(spark, tmp_path, rows, [(i, int(i % 4 > 0), 0) for i in range(400)], [(1, item), (2, None)])
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "secrets", "rate"]
    kept = [r for r in out.collect() if r.doc_id is None or r.doc_id < 600]
    good = {i for i in range(400) if i % 4}
    assert len(kept) == len({r.doc_id for r in kept}) and None not in {r.doc_id for r in kept}
    assert {r.doc_id for r in kept} <= good and len(kept) >= 0.97 * len(good)
    found = {r.doc_id: r for r in kept}
    assert found[1].text == prose(902, 70)
    assert found[2].text.endswith("[secret]") and found[2].secrets == "own"
    assert all(r.rate > 0 for r in kept)


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
