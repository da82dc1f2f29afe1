"""Trained operators: accuracy on rows held out of training, and defined results for odd rows."""

from __future__ import annotations

import numpy as np

from feedkit.llm import neighbours, quality, toxicity, url_filter


def test_toxic_words_in_new_texts_are_found(odd_documents, prose):
    # The insults are made up for the test.
    insults = ["grumblesnout", "fopdoodle", "muckraker"]
    toxic = [prose(i, 60) + f" {insults[i % 3]} " + prose(i + 500, 60) for i in range(80)]
    clean = [prose(i + 1000, 120) for i in range(160)]
    texts = [t.encode() for t in toxic[:60] + clean[:120]]
    model = toxicity.train(texts, [1] * 60 + [0] * 120)
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(odd_documents(toxic[60:] + clean[120:]), model).collect()}
    assert all(found[i] >= 0.3 for i in range(10, 30))
    assert sum(found[i] >= 0.3 for i in range(30, 70)) <= 1
    assert all(found[i] < 0.3 for i in (1, 2, 3))
    assert toxicity.train([], []).scores([b"any", None]).max() <= 1


def test_toxic_word_parts_of_a_rarer_kind_are_found(prose):
    # The insults are made up for the test; those of the rarer kind are compounds that hardly ever recur whole.
    frequent = [prose(i, 60) + " fopdoodle " + prose(i + 500, 60) for i in range(120)]
    rare = [" ".join(w if j % 12 else "zwurbel" + w for j, w in enumerate(prose(i + 1000, 90).split())) for i in range(40)]
    clean = [prose(i + 2000, 120) for i in range(300)]
    texts = [t.encode() for t in frequent[:100] + rare[:25] + clean[:240]]
    model = toxicity.train(texts, [1] * 125 + [0] * 240)
    assert np.mean(model.scores([t.encode() for t in frequent[100:]]) >= 0.3) >= 0.9
    assert np.mean(model.scores([t.encode() for t in rare[25:]]) >= 0.3) >= 0.9
    assert np.mean(model.scores([t.encode() for t in clean[240:]]) >= 0.3) <= 0.1


def test_parts_shared_with_late_ordinary_texts_are_common(prose):
    # The insult is made up for the test.
    toxic = [f"{prose(i, 20)} fopdoodle {prose(i + 50, 20)}".encode() for i in range(40)]
    filler = prose(1, 2400)
    plain = [f"{i} {filler}".encode() for i in range(150)] + [b"a snapdoodle in the yard"]
    assert sum(map(len, plain)) > 1 << 21
    assert b"doodle " in toxicity.train(toxic + plain, [1] * len(toxic) + [0] * len(plain)).ordinary


def test_quality_tells_repetition_and_symbols_from_prose(odd_documents, prose):
    good = [prose(i, 100) for i in range(150)]
    poor = [" ".join(w + "###" for w in prose(i, 80).split()) for i in range(75)] + [(prose(i, 1).strip() + " ") * 90 for i in range(75)]
    train = [t.encode() for t in good[:110] + poor[:55] + poor[75:130]]
    model = quality.train(train, [1] * 110 + [0] * 110)
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(odd_documents(good[110:] + poor[55:75] + poor[130:]), model).collect()}
    right = [found[10 + i] >= 0.5 for i in range(40)] + [found[50 + i] < 0.5 for i in range(40)]
    assert np.mean(right) >= 0.9
    assert found[1] == found[2] == found[3] and 0 <= found[1] <= 1
    assert 0 <= quality.train([], []).scores([None])[0] <= 1


def test_neighbours_reach_recall_and_exact_distances(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(1500, 16)), np.repeat(rng.normal(size=(1, 16)), 300, axis=0)]).tolist()
    odd = [(None, points[0]), (5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, [None] + [1.0] * 15)]
    vectors = spark.createDataFrame([*enumerate(points), *odd], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    points, hits = np.array(points), 0
    assert set(found) == set(range(0, 1800, 100))
    for q, rows in found.items():
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(len(points)), distance))[:10]
        assert [r for r, _, _ in sorted(rows)] == list(range(1, 11))
        assert all(abs(distance[v] - s) < 1e-12 for _, v, s in rows)
        hits += len(set(best.tolist()) & {v for _, v, _ in rows})
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_neighbours_in_many_lists_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 12)
    points = np.random.default_rng(2).normal(size=(6000, 64))
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 200 = 0")).collect()}
    best = {(q, int(v)) for q in range(0, 6000, 200) for v in np.argsort(((points - points[q]) ** 2).sum(axis=1))[1:11]}
    assert len(found & best) >= 0.95 * len(best)


def test_rules_decide_before_the_model(spark):
    urls = ["http://A.com/x", "http://sub.example.com/en/1?q", "https://www.example.com/en/", "http://b.net/fr/2#t", "http://b.net", None, "no scheme", "http://com.org/\nx", "http://notexample.com/en/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r["page_id"]: r for r in url_filter.filter_urls(pages).collect()}
    assert [found[i]["rule"] for i in range(9)] == ["com/", "example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, None, "com/"]
    assert [found[i]["verdict"] for i in range(4)] == ["allow", "block", "allow", "block"]
    assert (found[0]["host"], found[1]["path"], found[6]["host"], found[7]["path"]) == ("a.com", "/en/1", "", "/\nx")
    shady = [f"casino-{i}.test/win" for i in range(50)]
    plain = [f"library-{i}.test/read" for i in range(50)]
    scores = url_filter.train(shady[:40] + plain[:40], [True] * 40 + [False] * 40).scores(shady[40:] + plain[40:])
    assert (scores[:10] > 0.5).all() and (scores[10:] < 0.5).all()
