import gzip

import numpy as np

from sensorframe.llm import archives, neighbours, urls


def test_neighbours_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=12).tolist() for _ in range(1500)]
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[0], "copy") for i in range(40)]
    rows += [(3000, None, ""), (3001, [0.0] * 12, ""), (3002, [float("nan")] * 12, ""), (3003, [], "")]
    rows += [(3004, [None] * 12, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    usable = neighbours.usable_vectors(table, "vec_id", "embedding")
    index = neighbours.build_index(usable, 10, shard_vectors=600)
    got = neighbours.nearest_neighbours(index, usable.where("vec_id % 100 = 0"), 10).toPandas()
    ids = np.array([r[0] for r in rows[:1540]])
    points = np.array([r[1] for r in rows[:1540]])
    hits = 0
    for query, found in got.groupby("query_id"):
        gaps = np.sqrt(((points - points[ids == query][0]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((ids, gaps)) if ids[k] != query][:10]
        hits += len(set(ids[order]) & set(found["vec_id"]))
        near = dict(zip(ids.tolist(), gaps))
        assert np.allclose(found["score"], [near[i] for i in found["vec_id"]])
        assert found.sort_values("rank")["score"].is_monotonic_increasing
    assert hits >= 0.9 * len(got) and len(got) == 10 * got["query_id"].nunique()
    assert got[got.query_id == 0].sort_values("rank")["vec_id"].tolist() == list(range(2000, 2010))
    none = neighbours.build_index(usable.limit(0), 10)
    assert neighbours.nearest_neighbours(none, usable.limit(0), 10).collect() == []


def test_repeated_queries_keep_all_neighbours(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    table = spark.createDataFrame(rows + [rows[0]] * 9, "vec_id long, embedding array<double>")
    usable = neighbours.usable_vectors(table, "vec_id", "embedding")
    got = neighbours.nearest_neighbours(neighbours.build_index(usable, 10), usable.where("vec_id = 0"), 10)
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == list(range(1, 11))


def test_url_parts_rules_and_models(spark):
    rows = [
        (1, "HTTPS://WWW.Example.ORG/en/1?x#y"),
        (2, "http://a.org/x"),
        (3, "http://notorg/fr/"),
        (4, None),
        (5, "no scheme"),
        (6, "http://shop.com/de/1"),
        (7, "http://shop.com?q=http://a.org/"),
        (8, "http://shop.com/fr/1"),
        (8, "http://shop.com/fr/1"),
    ]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:5] for r in urls.judge_urls(table).collect()}
    assert got[1] == ("www.example.org", "/en/1", "example.org/en/1", "block")
    assert got[2] == ("a.org", "/x", "org/", "allow")
    assert got[3][:3] == ("notorg", "/fr/", None)
    assert got[4][:3] == got[5][:3] == ("", "", None)
    assert got[6][2:] == ("com/de/", "block") and got[8][2:] == ("com/fr/", "allow")
    assert got[7][:3] == ("shop.com", "", None)
    assert urls.judge_urls(table.limit(0)).collect() == []


def test_url_models_tell_accepted_from_blocked(spark):
    rules = (("good.net", "/", "allow"), ("bad.net", "/", "block"))
    rows = [(i, f"http://s{i}.good.net/story/{i}") for i in range(60)]
    rows += [(100 + i, f"http://s{i}.bad.net/casino/{i}") for i in range(60)]
    rows += [(200, "http://new.net/story/7"), (201, "http://new.net/casino/7")]
    table = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(table, rules=rules).collect()}
    assert (got[200], got[201]) == ("allow", "block")


def arc(version, records):
    """A made-up archive of one of the two versions."""
    about = f"{version} 0 Test\nfields\n".encode()
    parts = [f"filedesc://t.arc 0.0.0.0 20040102030405 text/plain {len(about)}\n".encode() + about]
    for number, url, payload in records:
        block = f"HTTP/1.1 200 OK\r\nX-Capture-Number: {number}\r\n\r\n".encode() + payload
        more = "" if version == 1 else "200 - - 0 t.arc "
        parts.append(f"{url} 192.0.2.1 20040102030405 text/html {more}{len(block)}\n".encode() + block)
    return b"\n".join(parts) + b"\n"


def test_arc_versions_become_warc(spark, tmp_path):
    same = b"equal\r\n\r\nWARC/1.1\r\n payload"
    first = [(5, "http://a/ with space", same), (6, "http://b/", b""), (7, "http://c/", b"\xff\x00" * 9)]
    second = [(3, "http://d/", same), (9, "http://e/", b""), (10, "http://f/", b"x" * 100_000)]
    (tmp_path / "arc").mkdir()
    for version, records in ((1, first), (2, second)):
        (tmp_path / "arc" / f"{version}.arc.gz").write_bytes(gzip.compress(arc(version, records)))
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r["number"]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    refers = {n: r["refers_to"] for n, r in got.items()}
    assert refers == {3: None, 5: 3, 6: None, 7: None, 9: 6, 10: None}
    for number, url, payload in first + second:
        assert got[number]["url"] == url
        assert got[number]["payload_bytes"] == len(payload)
        assert got[number]["payload_digest"] == archives.payload_digest(payload)


def test_repeated_and_missing_capture_numbers(spark, tmp_path):
    records = [(8, "http://a/", b"same"), (8, "http://a/", b"same"), (9, "http://b/", b"same"), (2**60 + 1, "http://c/", b"x")]
    content = arc(1, records).replace(b"X-Capture-Number: 9\r\n", b"X-Capture-Nothing: \r\n")
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "1.arc.gz").write_bytes(gzip.compress(content))
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = archives.read_warc(spark, str(tmp_path / "warc")).select("number", "record_type", "refers_to").collect()
    want = [(8, "response", None), (8, "revisit", 8), (None, "revisit", 8), (2**60 + 1, "response", None)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
