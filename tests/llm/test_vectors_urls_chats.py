"""Vector search and dedup against brute force, URL verdicts and chat round trips on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from rillflow.llm import embedding_dedup
from rillflow.llm.chat_format import format_conversations, parse_turns
from rillflow.llm.embedding_dedup import link_vectors
from rillflow.llm.graph import components
from rillflow.llm.url_filter import judge_urls
from rillflow.llm.vector_search import exact_top_k

NAN = float("nan")


def clustered(n=900, size=16):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, size))
    rows = centres[rng.integers(0, 60, n) ** 2 // 60] + rng.normal(size=(n, size)) * rng.choice([0, 0.1, 0.25], (n, 1))
    return rows


def frame(spark, rows):
    odd = [None, [], [0.0] * 16, [NAN] * 16, [1.0, None] * 8, [1.0] * 3]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate([*rows.tolist(), *odd])],
                                 "vec_id long, embedding array<double>, cells string")


def test_top_k_equals_brute_force(spark):
    rows = clustered()
    vectors = frame(spark, rows)
    found = exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=7).toPandas().sort_values(["query_id", "rank"])
    whole = np.append(np.floor(1024 * rows), np.zeros((1, 16)), axis=0)  # the zero vector takes part
    ids = np.append(np.arange(len(rows)), len(rows) + 2)
    expected = []
    for q in ids[ids % 50 == 0]:
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:7]
        expected += [(q, n + 1, ids[i], scores[i]) for n, i in enumerate(order)]
    assert list(found.itertuples(index=False, name=None)) == expected
    assert exact_top_k(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2
    assert exact_top_k(vectors.where("false"), vectors).count() == 0


def test_vector_links_equal_brute_force(spark):
    rows = clustered()
    found = link_vectors(frame(spark, rows)).toPandas().set_index("vec_id").sort_index()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert found["n_links"][:900].sum() >= 0.98 * (linked.sum() - 900)
    assert (found["n_links"][:900] <= linked.sum(axis=1) - 1).all()
    assert (found["n_links"][900:] == 0).all() and found["kept"][900:].all()
    assert link_vectors(frame(spark, rows).where("vec_id >= 900")).count() == 6


@pytest.mark.parametrize("most_probes", [200, 32_000])
def test_links_are_found_where_near_copies_are_rare(spark, monkeypatch, most_probes):
    monkeypatch.setattr(embedding_dedup, "PROBES", 200)
    monkeypatch.setattr(embedding_dedup, "MOST_PROBES", most_probes)
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(4000, 32))
    rows[-40:] = rows[:40] + 0.42 * rng.normal(size=(40, 32))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = link_vectors(vectors).toPandas().set_index("vec_id").sort_index()
    assert list(found["n_links"]) == list((unit @ unit.T >= 0.9).sum(axis=1) - 1)


def test_groups_of_a_small_cell_with_many_visitors_are_bounded(spark):
    placed = spark.createDataFrame([(i, 1, [1.0], [5, 6] if i else [6, 5]) for i in range(3000)],
                                   "id long, copies long, vector array<double>, cells array<long>")
    groups = embedding_dedup.comparisons(placed, 100).groupBy("cell", "row", "column").pivot("home", [True, False]).count().toPandas()
    assert groups["true"].max() < 160 and groups["false"].max() < 160
    assert (groups["true"] * groups["false"])[groups["cell"] == 5].sum() == 2999 * 3000
    assert (groups["true"] * groups["false"])[groups["cell"] == 6].sum() == 3000


def test_components_of_a_chain_and_a_star(spark):
    chain, star = [(i, i + 1) for i in range(40)], [(100, i) for i in range(101, 140)]
    found = components(spark.createDataFrame([*chain, *star, (7, 7), (None, 5)], "a long, b long")).toPandas()
    assert dict(zip(found["node"], found["component"])) == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_url_rules_and_model(spark):
    urls = [None, "", "no scheme", "http://A.COM/x?y#z", "http://a.com", "http://b.example.com/en/1", "http://www.example.com/en/1",
            "http://notexample.com/en/", "http://x.net/es/1", "http://x.net#/es/1", "x://net/fr/://y", "http://x.org/" + "a" * 9000]
    pages = spark.createDataFrame([(i, u, "q") for i, u in enumerate(urls)], "page_id long, url string, suffix string")
    rows = judge_urls(pages).toPandas().sort_values("page_id")
    assert [r if isinstance(r, str) else None for r in rows["rule"]] == [
        None, None, None, "com/", None, "example.com/en/", "www.example.com/en/", "com/", "net/es/", None, "net/fr/", None]
    assert list(rows["host"][:6]) == ["", "", "", "a.com", "a.com", "b.example.com"]
    assert rows["path"].iloc[3] == "/x" and set(rows["verdict"]) <= {"allow", "block"}
    assert judge_urls(pages.where("false")).count() == 0
    assert {r.verdict for r in judge_urls(pages.where("page_id < 3")).collect()} == {"allow"}


def test_urls_with_a_suffix_no_rule_decides_are_judged_by_their_features(spark):
    # Made-up URLs: blocked ones are long and full of digits, whatever their host.
    def url(i, bad, top):
        return f"http://h{i}.site{i % 7}.{top}/" + (f"{i * 7919:020d}/{i * 104729:020d}?a=1&b={i}" if bad else "page" + "abcd"[i % 4])
    urls = [url(i, top == "bad", top) for i in range(200) for top in ("good", "bad")]
    urls += [url(i, i % 2 == 1, "new") for i in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = judge_urls(pages, {"good/": "allow", "bad/": "block"}).where("rule IS NULL").toPandas().sort_values("page_id")
    assert list(rows["verdict"]) == ["allow", "block"] * 50
    assert rows["block_score"].nunique() > 1


def test_chats_come_back_as_they_were(spark):
    from pyspark.sql import functions as F
    texts = ["plain", "", None, "### user: hi\n</turn>\n", r"\### assistant: </turn> ok", "\\\\</turn>\\", "$1 \\$1", "\n", "é😀 " * 5000]
    rows = [(1, i, ["user", "assistant", "a: b\n"][i % 3], t) for i, t in enumerate(texts)] + [(2, None, None, "x"), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in format_conversations(turns).select("*", parse_turns(F.col("formatted")).alias("read")).collect()}
    assert [(t.role, t.text) for t in out[1].read] == [(r, t or "") for _, _, r, t in rows[:9]]
    assert [(t.role, t.text) for t in out[2].read] == [("", "x")] * 2
    assert [out[1].formatted[s.start: s.start + s.length] for s in out[1].loss_spans if s.start < 80][0] == ""
    assert len(out[1].loss_spans) == 3 and "plain" in out[1].formatted
    assert format_conversations(turns.where("false")).count() == 0
