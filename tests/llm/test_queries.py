"""The registered queries on training data: what they return for a small folder of odd rows, and the pipeline from start to end."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tiktoken import Encoding
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline
from plantlog.llm import queries

TOXIC = "zorgish"  # a made-up insult


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


COPIED, PASSAGE, SECRET = words(1, 200), words(2, 60), "AKIA" + "ABCDEFGH12345678"  # made up for the test
TEXTS = {
    1: None, 2: "", 3: " \n\t", 4: "One line\n\nanother", 10: COPIED, 11: COPIED, 12: COPIED.replace(" ", "  ", 1),
    20: f"{words(3, 80)} {PASSAGE} {words(4, 80)}", 21: f"{words(5, 80)} {PASSAGE} {words(6, 80)}", 30: f"{words(7, 50)} key {SECRET} {words(8, 50)}",
    40: words(9, 6000), **{100 + i: f"{words(100 + i, 40)} {TOXIC if i % 3 == 0 else ''}" for i in range(300)},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 7}", len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(TOXIC in TEXTS[i])) for i in TEXTS if i >= 100]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    urls = [None, "", "http://WWW.Example.com/en/a?b", "http://a.example.com/en/", "http://x.net/es/1#c", "http://x.org/casino", "http://x.org/prose"]
    spark.createDataFrame([(i, u, "<p>") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


def by_id(rows):
    got = rows.collect()
    assert len(got) == len({r[0] for r in got})
    return {r[0]: r for r in got}


def test_url_verdicts(spark, folder):
    got = by_id(queries.url_verdicts(spark, folder))
    assert [tuple(got[i])[1:5] for i in range(7)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("a.example.com", "/en/", "example.com/en/", "block"), ("x.net", "/es/1", "net/es/", "block"), ("x.org", "/casino", None, "block"), ("x.org", "/prose", None, "allow"),
    ]


def test_token_digests(spark, folder):
    got = by_id(queries.token_digests(spark, folder))
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for i, text in TEXTS.items():
        ids = library.encode_ordinary(text or "")
        digests = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i])[1:4] == (len(ids), *digests)


def test_secret_spans(spark, folder):
    got = by_id(queries.secret_spans(spark, folder))
    at = TEXTS[30].index(SECRET)
    listed = f"access:{at}:{at + len(SECRET)}"
    assert tuple(got[30])[1:6] == (0, 1, 0, hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert tuple(got[1])[1:6] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "") and len(got) == len(TEXTS)


def test_toxicity_scores(spark, folder):
    got = by_id(queries.toxicity_scores(spark, folder))
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.5) for i, r in got.items())
    assert all(got[i]["predicted"] == (TOXIC in TEXTS[i]) for i in TEXTS if i >= 100 and got[i]["held_out"]) and len(got) == len(TEXTS)


def test_common_lines_and_groups(spark, folder):
    lines, groups = by_id(queries.without_common_lines(spark, folder)), by_id(queries.document_groups(spark, folder))
    assert all(tuple(lines[i])[1:] == ((t or "").count("\n") + 1, 0, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in TEXTS.items())
    assert [groups[i]["component_id"] for i in (1, 2, 3, 10, 11, 12, 20)] == [1, 1, 1, 10, 10, 10, 20]
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in groups.values())


def test_pipeline_from_start_to_end(spark, folder):
    pieces = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(r["doc_id"], []).append((r["part"], r["text"] or ""))
    left = {i: "".join(t for _, t in sorted(p)) for i, p in pieces.items()}
    assert left.keys() == {i for i, t in TEXTS.items() if i not in (2, 3, 11, 12) and TOXIC not in (t or "")}
    assert left[20] == TEXTS[20] and left[40] == TEXTS[40] and len(pieces[40]) > 1
    assert left[30] == TEXTS[30].replace(SECRET, "[SECRET]")
    assert len(left[21]) < len(TEXTS[21]) - len(PASSAGE) * 0.7 and left[21].startswith(words(5, 80)[:400]) and left[21].endswith(words(6, 80)[-400:])
