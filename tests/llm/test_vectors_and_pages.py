"""Operators on vectors and web pages: small tables with odd rows, compared with plain versions."""

import base64
import gzip
import hashlib
import io
import random
import re
import zlib

import numpy as np
import pytest

from plantlog.llm import near_vectors, top_k, url_filter, warc
from plantlog.llm.components import connected_components

ODD = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string, size int")


def some_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    near = centres[rng.integers(0, 12, 600)] + rng.normal(size=(600, 8)) * 0.12
    near[100:200] = near[0]
    rows = [(i + 100, v.astype(np.float32).tolist(), int(i % 3) if i % 50 else None, "n", 1) for i, v in enumerate(near)]
    return rows + [(i, v, 1, "n", 1) for i, v in enumerate(ODD)]


def test_near_vectors_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 40)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 30)
    rows = some_vectors()
    usable = [r for r in rows if r[0] >= 100 and r[2] is not None]
    unit = np.array([r[1] for r in usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, label = np.array([r[0] for r in usable]), np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    least = ids.copy()
    for _ in range(len(ids)):
        new = np.where(near, least[None, :], 1 << 40).min(axis=1)
        if (new == least).all():
            break
        least = new
    want = {r[0]: (0, r[0]) for r in rows} | {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), least)}
    got = near_vectors.near_vectors(vectors(spark, rows)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want and len(got) == len(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert near_vectors.near_vectors(vectors(spark, [])).collect() == []


def test_top_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(top_k, "DATA_BLOCK", 150)
    monkeypatch.setattr(top_k, "CELL_ROWS", 100)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 20)
    monkeypatch.setattr(top_k, "LEAF", 16)
    rows = some_vectors()
    whole = {r[0]: np.floor(64 * np.array(r[1], float)) for r in rows if r[0] >= 100 or r[0] == 2}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_k.top_products(vectors(spark, rows)).collect())) == sorted(want)
    assert top_k.top_products(vectors(spark, [])).collect() == []


def test_cells_without_hope_are_not_searched(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CELL_ROWS", 50)
    monkeypatch.setattr(top_k, "DATA_BLOCK", 40)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(20, 16))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    rows = [(i, (centres[i * 7 % 20 if i % 3 else 0] + rng.normal(size=16) * 0.01).tolist(), 1, "n", 1) for i in range(1500)]
    asked, search_cells = [], top_k.search_cells
    monkeypatch.setattr(top_k, "search_cells", lambda queries, *rest: asked.append(queries.count()) or search_cells(queries, *rest))
    got = sorted(map(tuple, top_k.top_products(vectors(spark, rows)).collect()))
    whole = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 1500, 20):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:20]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
    assert asked[0] == 75 and asked[1] < 75 * 20 / 4


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (200, 200), (None, 3), (300, 300)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got.get(i, i) for i in range(1, 61)} == {1} and got[200] == 100 and 300 not in got


def test_url_rules(spark):
    sites = [url_filter.site_rule(*r) for r in (("allow", "com/"), ("block", "shop.com/en"), ("block", "net/es/"))]
    urls = ["http://WWW.Shop.com/english", "https://shop.com/de?q=1", "http://ashop.com/en", "x://a.net/es/1", "x://a.net/ES/1", "http://a.org/casino", "http://com", "no address", "", None]
    pages = spark.createDataFrame([(i, u, "old", "j") for i, u in enumerate(urls)], "page_id long, url string, host string, judged string")
    words = [url_filter.word_rule("block", "casino")]
    got = [tuple(r[c] for c in ("host", "path", "rule", "pattern", "verdict")) for r in url_filter.filter_urls(pages, sites, words).orderBy("page_id").collect()]
    assert got == [
        ("www.shop.com", "/english", "shop.com/en", None, "block"), ("shop.com", "/de", "com/", None, "allow"), ("ashop.com", "/en", "com/", None, "allow"),
        ("a.net", "/es/1", "net/es/", None, "block"), ("a.net", "/ES/1", None, None, "allow"), ("a.org", "/casino", None, "casino", "block"),
        ("com", "", None, None, "allow"), *[("", "", None, None, "allow")] * 3,
    ]
    assert url_filter.filter_urls(pages.limit(0), sites, words).collect() == []


def test_many_rules_from_a_table_equal_trying_each_one(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdef", k=3)) for _ in range(5000)]
    rules = [(f"{n}-{i}", rng.choice(["allow", "block"]), rf"(?ai){n}[/.-]+{names[i - 1]}", [n, names[i - 1]] if i % 50 else None, i % 7 or None) for i, n in enumerate(names)]
    table = spark.createDataFrame([*rules, rules[0], (None, "block", "a", None, 1)], "name string, verdict string, pattern string, words array<string>, weight int")
    read = url_filter.read_rules(table)
    assert len(read) == 5000
    urls = [f"http://{rng.choice(names).upper()}.com/{names[i]}/{names[i - 1]}/x" for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    compiled = [(re.compile(r.pattern), r) for r in read]
    want = []
    for url in urls:
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        # The words of a rule are whole ones.
        held = set(re.findall("[a-z0-9]+", (host + path).lower()))
        fits = [r for p, r in compiled if held.issuperset(r.words) and p.search(host.lower() + path)]
        want.append(min(fits, key=lambda r: (-r.weight, r.verdict == "allow", r.name)).name if fits else None)
    got = [r["pattern"] for r in url_filter.filter_urls(pages, [], read).orderBy("page_id").collect()]
    assert got == want and sum(w is not None for w in want) > 100


def test_archives_give_back_every_page(spark, scratch):
    html = {1: "a", 2: "b\r\n\r\nWARC/1.1\r\n", 3: "a", 4: None, 5: "", 6: "é" * 50_000, 7: "a"}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}\n", h, "p") for i, h in html.items()], "page_id long, url string, html string, payload string")
    last = {h or "": i for i, h in html.items()}
    want = []
    for i, h in html.items():
        data, first = (h or "").encode(), last[h or ""]
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first == i else "revisit", None if first == i else first))
    assert sorted(map(tuple, warc.archive_pages(pages, f"file:{scratch}/all").collect())) == want
    large = {r["page_id"]: r["record_type"] for r in warc.archive_pages(pages, f"{scratch}/large", min_bytes=2).collect()}
    assert set(large.values()) == {"response"}
    assert warc.archive_pages(pages.limit(0), f"{scratch}/none").collect() == []


def test_normalised_records_can_be_read_alone(scratch):
    record = b"WARC/1.1\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    with gzip.open(f"{scratch}/in.warc.gz", "wb") as f:
        f.write(b"".join(record % i for i in range(5)))
    index = warc.normalise_file(f"{scratch}/in.warc.gz", f"{scratch}/out.warc.gz")
    with open(f"{scratch}/out.warc.gz", "rb") as f:
        data = f.read()
    assert [zlib.decompress(data[at:at + size], 31) for _, at, size, _ in index] == [record % i for i in range(5)]
    assert gzip.decompress(data) == b"".join(record % i for i in range(5))


def test_a_stream_that_is_cut_short_is_refused():
    # Deliberately damaged: the last bytes of the stream are missing.
    data = gzip.compress(b"some text " * 100)[:-20]
    with pytest.raises(ValueError, match="cut short"):
        list(warc.inflate(io.BytesIO(data)))
