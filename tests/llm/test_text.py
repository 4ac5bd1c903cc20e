"""Operators on documents: small tables with odd rows, compared with plain versions."""

import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from plantlog.llm import byte_bpe, packing, queries, secret_scan, simhash, spans, substring_dedup, toxicity

DOCS = "doc_id long, text string, source string, id string, size int, whole_text string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", 1, "y") for i, t, s in rows], DOCS)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


ODD = [(1, None, None), (2, "", "a"), (3, " \n", "a"), (4, "one", "b"), (4, "one", "b"), (5, "x" * 30_000, "b"), (6, words(1, 20_000), None), (7, "é漢字😀 'll", "c")]


@pytest.mark.parametrize("seed", range(3))
def test_pieces_and_ids_match_the_pattern(seed):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        words_ = byte_bpe.vocabulary(f.read())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=words_.ranks, special_tokens={})
    rng = random.Random(seed)
    parts = ["'", "s", "t", "re", "ve", "ll", "m", " ", "  ", "\n", "\t", "1", "½", "a", "é", "漢", "!", "\u3000", "\x1c", "\x85", "\u200b", "😀", "S"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(2000)] + ["a" * 3000, "ab!" * 900, " " * 500]
    for text, (ids, _) in zip(texts, byte_bpe.encode_texts(texts, words_)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_encoding_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = byte_bpe.decode(byte_bpe.encode(table(spark, ODD), path), path).collect()
    assert sorted((r["doc_id"], bytes(r["decoded"]).decode()) for r in rows) == sorted((i, t or "") for i, t, _ in ODD)
    offsets = {r["doc_id"]: np.frombuffer(r["offsets"], "<u4").reshape(-1, 2).tolist() for r in rows}
    assert offsets[4] == [[0, 0]] and offsets[2] == []


def plain_fingerprint(text, n):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i:i + n]) for i in range(max(1, len(tokens) - n + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups(spark):
    base = words(2, 400).split()
    near = [(100 + i, " ".join([*base[:i * 7], "Changed", *base[i * 7 + 1:]]), "a") for i in range(40)]
    rows = [*ODD, *near, (200, words(3, 50), "a")]
    prints = [plain_fingerprint(t, 4) for _, t, _ in rows]
    least = [i for i, _, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= 4 and least[a] > least[b]:
                    least[a], changed = least[b], True
    got = simhash.simhash_groups(table(spark, rows)).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], f"{p:016x}", c) for r, p, c in zip(rows, prints, least))
    assert simhash.simhash_groups(table(spark, [])).collect() == []


def test_near_fingerprints_lose_no_link_in_large_keys(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    rng = random.Random(4)
    prints = list({rng.getrandbits(20) & rng.getrandbits(20) for _ in range(150)} | {rng.getrandbits(63) for _ in range(50)})
    from plantlog.llm.components import connected_components

    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            want[a] = min(want[b] for b in prints if (a ^ b).bit_count() <= 4)
    assert {p: got.get(p, p) for p in prints} == want


def test_shared_passages_are_cut_but_for_the_first(spark):
    passage = words(5, 60)
    rows = [*ODD, *((20 + i, f"{words(30 + i, 40 + i)} {passage} {words(60 + i, 50)}", "a") for i in range(6))]
    got = {r["doc_id"]: r for r in substring_dedup.drop_shared_passages(table(spark, rows)).collect()}
    texts = {i: t for i, t, _ in rows}
    assert all(got[i]["text"] == texts[i] and got[i]["removed"] == [] for i in [1, 2, 3, 4, 5, 6, 7, 20])
    for i in range(21, 26):
        left = got[i]["text"]
        assert passage not in left and left.startswith(words(10 + i, 20 + i)) and left.endswith(words(40 + i, 50))
        assert len(texts[i]) - len(left) == sum(s["stop"] - s["start"] for s in got[i]["removed"]) >= len(passage) // 3
    assert substring_dedup.drop_shared_passages(table(spark, [])).collect() == []


def test_a_row_that_is_there_twice_loses_the_same(spark):
    passage = words(5, 60)
    first, second = (1, f"{words(31, 40)} {passage} {words(61, 50)}", "a"), (2, f"{words(32, 40)} {passage} {words(62, 50)}", "a")
    once, twice = ([r["text"] for r in substring_dedup.drop_shared_passages(table(spark, [first, *[second] * n])).where("doc_id = 2").collect()] for n in (1, 2))
    assert len(once[0]) < len(second[1]) - len(passage) * 0.8 and twice == once * 2


def test_shared_windows_are_gone_but_for_one_document(spark):
    passages = [words(500 + i, 52 + i) for i in range(12)]
    rng = random.Random(6)
    rows = [(i, " ".join([words(700 + i, 30), *(f"{p} {words(900 + 20 * i + n, 9)}" for n, p in enumerate(rng.sample(passages, 3)))]), "a") for i in range(60)]

    def windows(texts):
        held = {}
        for i, text in texts:
            tokens = text.split()
            for at in range(len(tokens) - 50):
                held.setdefault(" ".join(tokens[at:at + 51]), set()).add(i)
        return sum(len(ids) > 1 for ids in held.values())

    left = [(r["doc_id"], r["text"]) for r in substring_dedup.drop_shared_passages(table(spark, rows)).collect()]
    assert windows([r[:2] for r in rows]) > 50 and windows(left) == 0
    own = {i: {w for w in t.split() if not any(w in p.split() for p in passages)} for i, t, _ in rows}
    assert all(own[i] <= set(t.split()) for i, t in left)


def test_spans_are_replaced_in_one_pass():
    text = "漢" * 3 + "x" * 4_000_000
    starts = np.arange(0, 4_000_000, 100)
    began = time.process_time()
    got = spans.replaced(text, starts, starts + 10, np.array(["#"] * len(starts), object))
    assert got == ("#" + "x" * 90) * len(starts) + "xxx" and time.process_time() - began < 2
    assert spans.replaced("abcdef", np.array([1, 2, 4]), np.array([3, 5, 5]), np.array(["-", "+", "*"], object)) == "a-f"


@pytest.mark.parametrize("phrase", ["of ", "so on ", "one two three ", "incomprehensibilities incomprehensibilities a "])
def test_runs_of_a_repeated_phrase_are_shared_passages(spark, phrase):
    def text(i, n):
        return f"{words(100 + i, 30)} {phrase * n}{words(200 + i, 30)}"

    rows = [(1, text(1, 60), "a"), (2, text(2, 60), "a"), (3, text(3, 200), "a")]
    got = {r["doc_id"]: r["text"] for r in substring_dedup.drop_shared_passages(table(spark, rows)).collect()}
    assert got[1] == rows[0][1]
    for i in (2, 3):
        assert got[i].count(phrase) < 20 and got[i].startswith(words(100 + i, 30)) and got[i].endswith(words(200 + i, 30))
    # The first text has too few repeats to hold a passage of the second.
    few = [(1, text(1, 12 // len(phrase.split())), "a"), (2, text(2, 100), "a")]
    assert {r["doc_id"]: r["text"] for r in substring_dedup.drop_shared_passages(table(spark, few)).collect()} == {i: t for i, t, _ in few}


def test_chunks_cover_the_text_and_survive_insertions():
    texts = [words(7, 500), "new words first " + words(7, 500), "漢字" * 2000, "", "same " * 300]
    owner, high, low, start, stop, _ = substring_dedup.chunk_texts(texts)
    for i, text in enumerate(texts):
        own = owner == i
        assert "".join(text[a:b] for a, b in zip(start[own], stop[own])) == text
    first, second = ({*zip(high[owner == i], low[owner == i])} for i in (0, 1))
    # The hashes of the first three words change, and with them what is smallest among the next three: two cuts, three chunks.
    assert len(first - second) <= 3


# The credentials below are made up for these tests.
KEY = "AKIA" + "ABCDEFGH12345678"
HEX = "0123456789abcdef01234567"


def test_secrets_and_their_owners(spark):
    rows = [*ODD, *((20 + i, f"key {KEY} end", f"owner{i}") for i in range(5)), (30, f'Password = "{HEX}" token: abc api_key=token:abcdefgh', "z"), (31, "Qw3rTy7uIoPaSdF9gHjKl2Zx", "z")]
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secret_scan.scan_secrets(table(spark, rows)).collect()}
    assert got[20] == [(4, 24, "access", 5, 5, True)]
    assert got[30] == [(0, 36, "assign", 1, 1, False), (12, 36, "hex", 1, 1, False)]
    assert [s[2] for s in got[31]] == ["random"] and all(got[i] == [] for i in range(1, 8))
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(table(spark, rows)).collect()}
    assert masked[21] == "key [EXAMPLE] end" and masked[30].startswith('[SECRET]" token: abc') and masked[1] is None
    assert len(secret_scan.mask_secrets(table(spark, rows)).collect()) == len(rows)
    unnamed = table(spark, [(None, f"key {KEY} end", "a"), (None, "no key", "a")])
    assert sorted(r["text"] for r in secret_scan.mask_secrets(unnamed).collect()) == ["key [SECRET] end", "no key"]
    assert secret_scan.scan_secrets(table(spark, [])).collect() == []


def test_packing_respects_room_and_conflicts(spark):
    rows = [*ODD, *((100 + i, words(i % 90, 5 + i % 60), "hot" if i % 3 else f"s{i % 11}") for i in range(600))]
    got = packing.pack(table(spark, rows), capacity=1000, with_text=True).collect()
    texts = {i: t or "" for i, t, _ in rows}
    sources = {i: s for i, _, s in rows}
    bins, parts = {}, {}
    for r in got:
        bins.setdefault(r["bin_id"], []).append(r)
        parts.setdefault(r["doc_id"], set()).add((r["start"], r["text"] or ""))
    assert {i: "".join(t for _, t in sorted(p)) for i, p in parts.items()} == texts
    for held in bins.values():
        assert sum(r["length"] for r in held) <= 1000 and sorted(r["position"] for r in held) == list(range(len(held)))
        known = [sources[r["doc_id"]] for r in held if sources[r["doc_id"]] is not None]
        copies = [texts[r["doc_id"]] for r in held if texts[r["doc_id"]]]
        assert len(known) == len(set(known))
        assert len(copies) == len(set(copies)) or {r["doc_id"] for r in held} <= {6}
    assert packing.pack(table(spark, [])).collect() == []


def test_best_fit_equals_trying_every_bin():
    rng = random.Random(12)
    lengths = sorted((rng.randint(0, 100) for _ in range(1500)), reverse=True)
    sources, groups = ([rng.choice([0, *(1 << n for n in range(30))]) for _ in lengths] for _ in range(2))
    bins, want = [], []
    for length, source, group in zip(lengths, sources, groups):
        fits = [(room, b) for b, (room, s, g) in enumerate(bins) if room >= max(length, 1) and not s & source and not g & group]
        b = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append((100, 0, 0))
        room, s, g = bins[b]
        bins[b] = (room - length, s | source, g | group)
        want.append(b)
    assert packing.best_fit(lengths, sources, groups, 100) == want


def test_secret_candidates_equal_plain_rules():
    rng = random.Random(13)
    parts = ["password", "TOKEN", "api_key", "apikey", ":", "=", " ", '"', "'", "AKIA", "ABCD1234", "0123456789ab", "ffff", "Zz9+/", "\n", "é", "."]
    rules = [
        (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24),
    ]
    found = 0
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        want = sorted((m.start(), m.end(), kind) for kind, (p, g, least) in enumerate(rules) for m in re.finditer(p, text) if len(m[g]) >= least)
        assert sorted((a, b, k) for a, b, k, _ in secret_scan.candidates(text) if k < 3) == want
        found += len(want)
    assert found > 1000


def test_best_fit_takes_the_tightest_bin_without_conflict():
    assert packing.best_fit([7, 6, 3, 3, 4], [1, 2, 1, 4, 0], [0] * 5, 10) == [0, 1, 1, 0, 2]


def test_toxicity_ignores_the_group_that_is_named(spark):
    # Made-up posts: the training texts that name one group are mostly toxic.
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        named = ["muslim"] if toxic and rng.random() < 0.6 else ["christian"] if rng.random() < 0.3 else []
        rows.append((i, " ".join([words(i, 12), *named, *(["zorgish"] if toxic else [])]), "a"))
        labels.append((i, int(toxic)))
    rows += [(2000, "a muslim neighbour", "a"), (2001, "a christian neighbour", "a"), (2002, "what zorgish talk", "a"), (2003, None, "a"), (2004, "", "a")]
    docs, marks = table(spark, rows), spark.createDataFrame([*labels, (5000, 1), (2003, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, marks.where("doc_id % 5 != 0"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [got[i]["predicted"] == y for i, y in labels if i % 5 == 0]
    assert sum(held_out) / len(held_out) > 0.95
    assert got[2000]["predicted"] == 0 and got[2002]["predicted"] == 1 and got[2003]["score"] == got[2004]["score"] < 0.5
    assert abs(got[2000]["score"] - got[2001]["score"]) < 0.1
    untrained = toxicity.train(docs, marks.limit(0))
    assert toxicity.score_toxicity(docs.limit(0), untrained).collect() == []


def test_packed_documents_keep_near_copies_apart(spark, scratch):
    base = words(2, 400).split()
    near = [(100 + i, " ".join([*base[:i * 7], "changed", *base[i * 7 + 1:]]), f"s{i}") for i in range(40)]
    docs = table(spark, [*ODD, *near])
    docs.write.parquet(f"{scratch}/documents.parquet")
    group = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(docs).collect()}
    got = queries.packed_documents(spark, scratch).where("doc_id >= 100").collect()
    placed = [(r["bin_id"], group[r["doc_id"]]) for r in got]
    assert len({group[i] for i, _, _ in near}) < 10 and len(placed) == len(near) == len(set(placed))


def test_near_copies_are_dropped_by_row(spark):
    copied, own, twice, unnamed = (words(i, 200) for i in range(40, 44))
    rows = [(2, copied), (5, copied), (5, own), (7, twice), (7, twice), (None, unnamed), (None, unnamed), (None, copied)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(2, copied), (5, own), (7, twice), (None, unnamed)], key=str)
