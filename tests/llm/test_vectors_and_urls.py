"""Vector operators against brute force, URL verdicts against worked rows."""

import math

import numpy as np
import pyarrow as pa
import pytest

from textmine.llm import permutation_index, url_reputation, vector_duplicates


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(2)
    base = random.standard_normal((150, 16)).astype(np.float32)
    near = base[:60] + random.standard_normal((60, 16)).astype(np.float32) * 0.08
    vectors = [*base.tolist(), *near.tolist(), *[base[3].tolist()] * 30]
    found = [(i, v, i % 60 % 4) for i, v in enumerate(vectors)]
    return found + [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [1.0, None] * 8, 1), (1100, [math.nan] * 16, 2),
                    (1004, [math.inf] * 16, 2), (1005, vectors[3], None), (1200, [1.0, 2.0], 1), (1007, [], 1)]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)


def test_vector_duplicates_equal_brute_force(spark, rows):
    links = {i: set() for i, _, _ in rows}
    good = [(i, np.array(v, dtype=float), lab) for i, v, lab in rows if usable(v) and lab is not None]
    for i, v, a in good:
        for j, w, b in good:
            if i != j and a == b and len(v) == len(w) and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w):
                links[i].add(j)

    def reach(i):
        seen, queue = {i}, [i]
        while queue:
            new = links[queue.pop()] - seen
            seen |= new
            queue += new
        return min(seen)

    got = {tuple(r) for r in vector_duplicates.vector_duplicates(table(spark, rows)).collect()}
    assert got == {(i, len(links[i]), reach(i), reach(i) == i) for i in links}


@pytest.mark.parametrize("size, common, noise", [(20_000, 0.0, 0.37), (10_000, 1.5, 0.67)])
def test_pairs_are_found_in_large_labels(spark, size, common, noise):
    random = np.random.default_rng(5)
    base = random.standard_normal((size, 64)) + common
    near = base[:2000] + random.standard_normal((2000, 64)) * noise
    vectors = np.concatenate((base, near)).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = sum(int((unit[i:i + 1000] @ unit.T >= 0.93).sum()) for i in range(0, len(unit), 1000)) - len(unit)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
                      "label": np.ones(len(vectors), dtype=np.int32)})
    found = vector_duplicates.vector_duplicates(spark.createDataFrame(table)).agg({"n_links": "sum"}).first()[0]
    assert links > 1000 and links * 0.999 <= found <= links


def test_search_finds_the_nearest(spark, rows):
    got = {}
    for r in permutation_index.nearest_vectors(table(spark, rows), every=50).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    good = {i: np.array(v, dtype=float) for i, v, _ in rows if usable(v)}
    for q in (i for i in good if i % 50 == 0):
        want = sorted((np.sqrt(((v - good[q]) ** 2).sum()), i) for i, v in good.items()
                      if i != q and len(v) == len(good[q]))[:10]
        assert [got.get(q, {})[n + 1][0] for n in range(len(want))] == [i for _, i in want]
        assert [got[q][n + 1][1] for n in range(len(want))] == pytest.approx([d for d, _ in want])


def test_url_verdicts(spark):
    urls = ["http://A.example.net/en/x", "http://example.net/de/", "https://x.example.com/de/1?q=/en/",
            "https://b.org/fr/", "https://b.org/de/", None, "no scheme", "http://x.net", "ftp://q.com?a=://b.net/",
            "http://badexample.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:5] for r in url_reputation.judge_urls(
        pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[1] == ("example.net", "/de/", "net/", "block")
    assert got[2] == ("x.example.com", "/de/1", "example.com/de/", "block")
    assert got[3] == ("b.org", "/fr/", "org/fr/", "allow")
    assert [got[i][:3] for i in (5, 6)] == [("", "", None)] * 2
    assert got[7][:3] == ("x.net", "", None) and got[8][:3] == ("q.com", "", None) and got[9][2] is None


def test_reputation_equals_worked_values(spark):
    outcomes = spark.createDataFrame([("a.x.com", 3, 3), ("b.x.com", 0, 0), ("c.y.com", 0, 1), ("d.z.org", 1, 1)],
                                     "host string, bad long, seen long")
    got = {r.host: (r.bad_rate, r.bad_floor) for r in url_reputation.host_reputation(outcomes, z=1.0).collect()}
    # Hosts and domains: rates 3/3, 0/1 and 1/1, mean 0.8, so page noise is 0.8 * 0.2 = 0.16 and the spread
    # between groups 0.8 - 0.64 - 0.16 * 3 / 5 = 0.064: a prior is worth 0.16 / 0.064 - 1 = 1.5 outcomes.
    # Suffixes (3/4 and 1/1) differ no more than noise explains, so their priors keep their full worth.
    com = (0.5 * 2 + 1 / 2) / (2 + 1 / 2)        # from org, whose one page weighs 1 / 2
    org = (0.5 * 2 + 3 / 5) / (2 + 4 / 5)        # from com
    x = com * 2.5 / (2.5 + 1 / 2)                # from com's prior and y
    y = (com * 2.5 + 3 / 4) / (2.5 + 3 / 4)      # from com's prior and x
    b = (x * 1.5 + 3 / 4) / (1.5 + 3 / 4)        # from x's prior and host a
    want = {"a.x.com": (3 + x * 1.5) / 4.5, "b.x.com": b, "c.y.com": y * 1.5 / 2.5, "d.z.org": (1 + org * 1.5) / 2.5}
    assert {h: r for h, (r, _) in got.items()} == pytest.approx(want)
    assert got["b.x.com"][1] == pytest.approx(b - math.sqrt(b * (1 - b) / 2.5))


def test_a_rule_for_one_path_says_nothing_about_other_pages(spark):
    urls = ["http://a.com/de/1"] * 50 + ["http://a.com/en/1"] + ["http://b.net/de/"] * 50 + ["http://b.net/"]
    pages = spark.createDataFrame([(i, u, "x", 1.0) for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, bad double")
    got = url_reputation.judge_urls(pages, ["a.com/de/", "b.net/"], ["b.net/en/"])
    assert {r.page_id for r in got.where("verdict = 'allow'").collect()} == {50}
    assert url_reputation.judge_urls(pages.limit(0), ["a.com/de/"], []).collect() == []


def test_hosts_of_a_bad_domain_are_blocked(spark):
    urls = [f"http://h{i}.bad.com/" for i in range(40)] + ["http://new.bad.com/", "http://other.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_reputation.judge_urls(pages, [f"h{i}.bad.com/" for i in range(40)], [])
    assert {r.page_id: r.verdict for r in got.where("rule is null").collect()} == {40: "block", 41: "allow"}


@pytest.mark.parametrize("job", [vector_duplicates.vector_duplicates, permutation_index.nearest_vectors])
def test_empty_vectors(spark, rows, job):
    assert job(table(spark, rows).limit(0)).collect() == []
