"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_bad_documents_go_and_clean_ones_are_packed(spark, prose, tmp_path):
    # The insult is made up for the test.
    good = [prose(i, 120) for i in range(120)]
    poor = [" ".join(w + "###" for w in prose(i + 200, 80).split()) for i in range(60)]
    toxic = [" fopdoodle ".join(prose(i + k, 30) for k in (300, 400, 500, 600)) for i in range(60)]
    near = [" ".join(w if k != 50 else "changed" for k, w in enumerate(good[0].split(" "))), good[1]]
    passage = f"{prose(800, 60)} {' '.join(good[2].split()[:70])} {prose(801, 60)}"
    texts = [*good, *poor, *toxic, *near, passage, None, ""]
    rows = [(i, t, "en", "a", len(t or ""), 1) for i, t in enumerate(texts)]
    labels = [(i, int(not 120 <= i < 180), int(180 <= i < 240)) for i in range(240) if i % 5]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, cuts int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "cuts"]
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean = set(range(120))
    assert len(clean & set(kept[1])) >= 115
    assert len(set(kept[0]) & set(range(120, 180))) <= 3 and len(set(kept[1]) & set(range(180, 240))) <= 3
    assert not {240, 241} & set(kept[2]) and {0, 1} <= set(kept[2])
    assert len(kept[3][242].split()) <= 130 and kept[3][2] == good[2]

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(kept[3])
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
