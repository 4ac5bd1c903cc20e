"""Token alignment, shared lines and whitening against plain versions on small odd tables."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from plantlog.llm import frequent, line_dedup, queries, token_alignment, whitening

DOCS = "doc_id long, text string, doc string, row int, lines int, key string, n_lines string"


def documents(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, "k", "z") for i, t in rows], DOCS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


ODD = [(1, None), (2, ""), (3, " \n"), (4, "one"), (4, "one"), (5, "x" * 30_000), (7, "é漢字😀 'll a▁b"), (8, "é漢字😀 'll <s></s><|endoftext|> \x00\r\n\t")]


def aligned_plainly(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letter = {b: c for c, b in token_alignment._byte_letters().items()}
    byte = {c: b for b, c in letter.items()}
    assert len(byte) == 256
    found, held = [], Counter()
    for i, text in rows:
        a, b, groups, links = [], [], [], Counter()
        if text:
            a = [(t, bytes(byte[c] for c in first.id_to_token(t))) for t in first.encode(" " + text, add_special_tokens=False).ids]
            pieces = [(t, second.id_to_piece(t)) for t in second.encode(text)]
            b = [(t, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for t, p in pieces]
            if {b"".join(x for _, x in a), b"".join(x for _, x in b)} != {(" " + text).encode()}:
                a, b = [], []
        ends = [np.cumsum([len(x) for _, x in side]).astype(int).tolist() for side in (a, b)]
        start = [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [side.index(end) + 1 for side in ends]
            group = [[t for t, _ in side[x:y]] for side, x, y in zip((a, b), start, stop)]
            groups.append("|".join(",".join(map(str, side)) for side in group))
            links.update(product(*group))
            start = stop
        held.update(links.keys())
        found.append((i, len(a), len(b), groups, links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return sorted(
        (i, a, b, len(groups), sum(links.values()), sum(n for p, n in links.items() if held[p] == most[p[0]]),
         sum(n * held[p] for p, n in links.items()), sha(";".join(groups)) if groups else "")
        for i, a, b, groups, links in found
    )


@pytest.mark.parametrize("bound", [200_000, 20])
def test_aligned_tokens(spark, scratch, monkeypatch, bound):
    monkeypatch.setattr(frequent, "FREQUENT_KEYS", bound)
    rng = random.Random(3)
    parts = ["the", "pump ", " running", "\n", "  ", "é", "漢", "1", "24", "'s", "http://a.b/c", "!?", "incomprehensible", "\t"]
    rows = [*ODD, *((100 + i, "".join(rng.choices(parts, k=rng.randint(1, 30)))) for i in range(200)), (400, " " * 60_000 + "end")]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, queries.aligned_tokens(spark, scratch).collect())) == aligned_plainly(rows)


def test_no_documents(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert queries.aligned_tokens(spark, scratch).collect() == []
    assert queries.without_common_lines(spark, scratch).collect() == []


def lines_plainly(rows, least_chars, least_docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    having = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            having[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(having[key(x)]) < least_docs or max(having[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("bound", [200_000, 3])
def test_common_lines(spark, monkeypatch, bound):
    monkeypatch.setattr(frequent, "FREQUENT_KEYS", bound)
    rng = random.Random(5)
    parts = ["", " ", "\x0b All Rights\x1cReserved \r", "all rights\x1creserved", "É É É É", "é é é é", "ÀBCDEFG", "Àbcdefg", "İstanbul", "short", "1234567", "12345678"]
    rows = [*ODD, *((100 + i // 2, "\n".join(rng.choices([*parts, f"own line {i}"], k=rng.randint(1, 9)))) for i in range(80))]
    got = line_dedup.drop_common_lines(documents(spark, rows), 7, 4)
    assert got.columns == ["doc_id", "text", "doc", "row", "lines", "key", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.select("doc_id", "n_lines", "n_dropped", "text").collect())) == lines_plainly(rows, 7, 4)


def test_common_lines_without_ids_and_python(spark):
    line = "a notice of more than forty characters on every page"
    rows = [(None, f"{line}\n{i}") for i in range(4)] + [(None, f"{line}\n0"), (9, line), (None, line)]
    got = line_dedup.drop_common_lines(documents(spark, rows))
    assert sorted(r["text"] for r in got.collect()) == ["", "0", "0", "1", "2", "3", line]
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()


def test_many_dropped_lines_in_one_text(spark):
    lines = [f"line number {i} of a notice that all the pages carry" for i in range(20_000)]
    rows = [(i, "\n".join(lines)) for i in range(5)]
    got = sorted(map(tuple, line_dedup.drop_common_lines(documents(spark, rows)).select("doc_id", "n_dropped").collect()))
    assert got == [(0, 20_000), (1, 20_000), (2, 20_000), (3, 20_000), (4, 0)]


VECTORS = "vec_id long, embedding array<float>, x int, copies int"


def test_whitened_embeddings(spark, scratch):
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) * 0.1).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(made[:, :20])]
    rows += [(1000 + i, rows[0][1]) for i in range(200)] + [(0, rows[1][1]), (None, rows[2][1])]
    odd = [(2000, None), (2001, []), (2002, [None] * 20), (2003, [float("nan")] * 20), (2004, [1.0, 2.0]), (2005, [float("inf")] * 20)]
    spark.createDataFrame([(*r, 1, 1) for r in [*rows, *odd]], VECTORS).write.parquet(f"{scratch}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, scratch).collect()
    assert len(got) == len(rows) * 16
    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov((distinct - 1_000_000).T.astype(float), bias=True))
    variances, components = variances[::-1], components[:, ::-1]
    want = (x - 1_000_000 - (distinct - 1_000_000).mean(axis=0)) @ components / np.sqrt(variances)
    deviation = {i: int(((n * v - total) ** 2).sum()) for (i, _), v in zip(rows, x)}
    by_id = defaultdict(list)
    for (i, _), w in zip(rows, want):
        by_id[i].append(w)
    for r in got:
        k = r["component"] - 1
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert abs(r["explained"] - variances[k] / variances.sum()) < 1e-9
        assert any(abs(abs(r["whitened"]) - abs(w[k])) < 1e-8 for w in by_id[r["vec_id"]])
        assert r["vec_id"] == 0 or r["deviation"] == deviation[r["vec_id"]]


def test_whitening_by_copies_and_without_variance(spark):
    rows = [(1, [0, 0]), (2, [0, 0]), (3, [0, 0]), (4, [4, 0]), (5, [4, 1 << 50])]
    table = spark.createDataFrame(rows, "vec_id long, v array<bigint>")
    got = {r["vec_id"]: r for r in whitening.whiten(table.where("vec_id < 5"), "v", by_copies=True).collect()}
    assert got[1]["n"] == 4 and abs(abs(got[4]["whitened"][0]) - 3**0.5) < 1e-12 and len(got[4]["whitened"]) == 1
    assert sum(r["whitened"][0] for r in got.values()) == pytest.approx(0)
    assert whitening.whiten(table, "v").where("vec_id = 5").first()["deviation"] == 4**2 + (2 << 50) ** 2
    assert whitening.whiten(table.where("vec_id < 4"), "v").collect() == []
    assert whitening.whiten(table.limit(0), "v").collect() == []
