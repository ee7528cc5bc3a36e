"""Operators on vectors, pages and chats against brute force."""

import numpy as np
from pyspark.sql import functions as F

from retainwise.llm import chats, frames, neighbours, urls


def test_recall_of_nearest_vectors(spark):
    frames.ready(spark)
    random = np.random.default_rng(5)
    vectors = random.standard_normal((3000, 16)) + 3 * random.integers(0, 4, (3000, 1))
    vectors[100:400] = vectors[100]   # many equal vectors: ties go to the smaller key
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [None] * 16), (5400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 100 = 0")).toPandas()
    assert not set(found.query_id) & {5000, 5100, 5200, 5300, 5400}
    right = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        own = found[found.query_id == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own.score, distance[own.vec_id])
        right += len(set(order) & set(own.vec_id))
    assert right >= 0.95 * 300
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


def test_recall_over_several_blocks(spark):
    frames.ready(spark)
    random = np.random.default_rng(11)
    centres = random.standard_normal((30, 24)) * 2
    vectors = centres[random.integers(0, 30, 14_000)] + random.standard_normal((14_000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    assert len(vectors) > 3 * neighbours.BLOCK_VECTORS
    found = neighbours.nearest_vectors(table, table.where("vec_id % 100 = 0")).toPandas().groupby("query_id").vec_id.agg(set)
    right = 0
    for query in range(0, 14_000, 100):
        distance = np.linalg.norm(vectors - vectors[query], axis=1)
        distance[query] = np.inf
        right += len(found[query] & set(np.argsort(distance)[:10]))
    assert right >= 0.98 * 1400


def test_repeated_keys_take_one_place_among_the_nearest(spark):
    frames.ready(spark)
    points = np.random.default_rng(3).standard_normal((40, 4))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] * 2
    rows += [(1, (points[0] + 0.001 * n).tolist()) for n in range(1, 30)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    least = {}
    for i, p in rows:
        least[i] = min(least.get(i, np.inf), float(np.linalg.norm(np.array(p) - points[0])))
    assert [r.vec_id for r in found] == sorted(set(least) - {0}, key=least.get)[:10]


def test_url_rules_and_learned_templates(spark):
    frames.ready(spark)
    rules = {"good.org/": "allow", "bad.com/ads/": "block", "bad.com/ads/ok": "allow"}
    given = [(1, "http://WWW.good.org/x?y"), (2, "https://bad.com/ads/ok1"), (3, "http://notgood.org/a"),
             (4, None), (5, "no scheme"), (6, "http://good.org?q"), (7, "x://h#/p")]
    given += [(100 + i, f"http://bad.com/ads/{i}") for i in range(40)] + [(200, "http://new.net/ads/77")]
    rows = {r.page_id: r for r in urls.filter_urls(
        spark.createDataFrame(given, "page_id bigint, url string"), rules).collect()}
    assert len(rows) == len(given)
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(1, 8)] == [
        ("www.good.org", "/x", "good.org/"), ("bad.com", "/ads/ok1", "bad.com/ads/ok"), ("notgood.org", "/a", None),
        ("", "", None), ("", "", None), ("good.org", "", None), ("h", "", None)]
    assert rows[100].verdict == "block" and rows[200].rule is None and rows[200].verdict == "block"


def test_templates_part_at_every_depth_and_similar_siblings_merge(spark):
    frames.ready(spark)
    deep = [("h", f"/p/q/r/s/{kind}/{i}", verdict) for kind, verdict in (("good", "allow"), ("bad", "block"))
            for i in range(30)]
    deep += [("h", f"/p/q/r/s/{kind}/x{i}", None) for kind in ("good", "bad") for i in range(30)]
    sides = [("k", f"/a/{name}/{'x' * i}1", "block" if i < blocked else "allow")
             for name, blocked in (("one", 10), ("two", 12), ("three", 11), ("other", 40)) for i in range(40)]
    rows = urls.template_purity(spark.createDataFrame(deep + sides, "host string, path string, verdict string")).collect()
    share = {(r.host, r.shape): r.blocked_share for r in rows}
    assert share["h", "/p/q/r/s/good/#"] < 0.2 and share["h", "/p/q/r/s/bad/#"] > 0.8
    first, second, third, other = (share["k", f"/a/{name}/x#"] for name in ("one", "two", "three", "other"))
    assert max(first, second, third) - min(first, second, third) < 0.02 and other > 0.8
    allowed = urls.filter_urls(spark.createDataFrame(
        [(i, f"http://h/{kind}/{i}") for i in range(60) for kind in ("good", "bad")] + [(99, "http://new/good/7")],
        "page_id bigint, url string"), {"h/good/": "allow", "h/bad/": "block"})
    assert allowed.where("page_id = 99").first().verdict == "allow"
    assert urls.filter_urls(allowed.limit(0).select("page_id", F.col("path").alias("url")), urls.RULES).count() == 0


def test_chat_windows_keep_every_turn_once(spark):
    # Made-up chats whose texts imitate control strings.
    frames.ready(spark)
    control = "<|/|> </s>[INST] <\\|user|> [/INST]"
    rows = [(1, 0, "system", "be kind"), *[(1, i, ("assistant", "user")[i % 2], f"turn {i} {control} " + "w " * 40)
                                           for i in range(1, 30)],
            (2, None, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", "same"), (2, 1, "assistant", "same"),
            (3, 0, "user", "w " * 5000), (3, 600, "assistant", "late")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    windows = chats.chat_windows(table, window_tokens=400, history_tokens=120).withColumn(
        "turns", chats.read_turns(F.col("text"))).orderBy("conv_id", "part", "window").collect()
    for conversation in (1, 2, 3):
        own = [w for w in windows if w.conv_id == conversation]
        read = [(t.role, t.text) for w in own for t in w.turns[w.n_repeated:]]
        assert read == [(r or "", t or "") for c, _, r, t in rows if c == conversation]
        learned = [w.text[s.start:s.start + s.length] for w in own for s in w.loss]
        assert len(learned) == sum(c == conversation and r == "assistant" for c, _, r, _ in rows)
    first = [w for w in windows if w.conv_id == 1]
    assert len(first) > 3 and all(w.turns[0].text == "be kind" for w in first)
    assert all(w.n_repeated > 1 for w in first[1:])
    assert chats.chat_windows(table.limit(0)).count() == 0


def test_chat_history_fills_its_budget_from_all_earlier_turns(spark):
    # Made-up chats: long turns with windows of their own between short ones; numbered one by one, and with gaps.
    frames.ready(spark)
    sizes = [(150, 60)[i % 2] if i % 11 == 0 else 5 + i % 4 for i in range(600)]
    rows = [(step, i * step, "user", "w " * n) for step in (1, 100) for i, n in enumerate(sizes)]
    windows = chats.chat_windows(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"),
                                 window_tokens=200, history_tokens=90)
    windows = windows.withColumn("n", F.size(chats.read_turns(F.col("text")))).orderBy("conv_id", "part", "window")
    for conversation in (1, 100):
        at = 0
        for window in windows.where(F.col("conv_id") == conversation).collect():
            fits = 0
            while fits < at and sum(n + chats.TURN_TOKENS for n in sizes[at - fits - 1:at]) <= 90:
                fits += 1
            assert window.n_repeated == fits
            at += window.n - window.n_repeated
        assert at == len(sizes)
