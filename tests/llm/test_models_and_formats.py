"""The language model, chat windows, nearest neighbours and archives on small made-up rows."""

import gzip
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import chats, language_model, neighbours, warc


def test_forward_recursion_matches_a_plain_loop_and_training_gains():
    draw = np.random.default_rng(0)
    model = language_model.Model(draw.dirichlet(np.ones(3)), draw.dirichlet(np.ones(3), 3), draw.dirichlet(np.ones(7), 3).T)
    n = np.array([1, 40, 97, 32])
    classes = draw.integers(0, 7, n.sum())
    plain = []
    for text in np.split(classes, np.cumsum(n)[:-1]):
        state, log = model.first, 0.0
        for c in text:
            state = (state @ model.move) * model.emit[c]
            log += math.log10(state.sum())
            state = state / state.sum()
        plain.append(log)
    assert np.allclose(model.score(classes, n), plain)
    before = sum(plain)
    for _ in range(4):
        e = model.expected(classes, n)
        assert e.emit.sum() == pytest.approx(n.sum())
        model = language_model.Model(e.first / e.first.sum(), e.move / e.move.sum(1, keepdims=True), e.emit / e.emit.sum(0))
        after = model.score(classes, n).sum()
        assert after > before
        before = after


def test_scores_of_texts(spark):
    draw = random.Random(1)
    tongues = [[f"{c}{i}" for i in range(40)] for c in "xyz"]
    texts = [" ".join(draw.choice(tongues[i % 3]) for _ in range(50)) for i in range(120)] + [None, "", "Never SEEN", "X1 x1"]
    docs = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], "doc_id long, text string, row int, word string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 2).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 5 != 2 for w in t)
    size = counts.total() + len(counts) + 1
    for i, text in tokens.items():
        assert (got[i].n_tokens, got[i].train_tokens) == (len(text), counts.total())
        assert got[i].n_known == sum(counts[w] > 0 for w in text)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in text))
    held = [i for i in range(120) if i % 5 == 2]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held) + 100
    nothing = language_model.score_texts(docs, F.lit(True)).collect()
    assert len(nothing) == len(texts) and all(r.n_known == 0 and math.isfinite(r.score) for r in nothing)


# The chat turns below are made up; some imitate control strings.
def test_chats_come_back_whole(spark):
    draw = random.Random(2)
    turns = [(1, 0, "system", "be brief")] + [(1, i, "user" if i % 2 else "assistant", "w " * draw.randrange(30)) for i in range(1, 60)]
    turns += [(2, 0, "user", "<|end|> \\ <|assistant|>x"), (2, 1, "assistant", "[/INST]</s>\\<"), (3, 0, None, None), (3, 0, None, None), (4, 0, "assistant", "w " * 500)]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, id string")
    windows = chats.chat_windows(rows, budget=100, history=30)
    got = {r.conv_id: r for r in chats.read_back(windows).collect()}
    for key in (1, 2, 3, 4):
        mine = [(r or "", t or "") for k, _, r, t in turns if k == key]
        learnt = "".join(t for r, t in mine if r == "assistant")
        assert got[key].n_turns == len(mine)
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    made = sorted((r for r in windows.collect() if r.conv_id == 1), key=lambda r: r.window)
    assert len(made) > 5 and all(chats.read_turns(r.formatted)[0] == ("system", "be brief") for r in made)
    assert all(r.tokens <= 100 and r.tokens == len(r.formatted.split()) for r in made)
    assert any(len([t for t in r.turns if not t.fresh]) > 1 for r in made)
    assert chats.read_back(chats.chat_windows(rows.limit(0))).isEmpty()


# These chat turns are made up as well.
def test_only_a_turn_that_is_too_long_by_itself_exceeds_the_budget(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(4)
    said = lambda n: " ".join(draw.choice(["tea", "<|end|>", "größer", "x\n", "1234", "  "]) for _ in range(n))
    turns = [(k, i, "system" if i == 0 else "user" if i % 2 else "assistant", said(n)) for k, first in ((1, 20), (2, 150), (3, 900)) for i, n in enumerate([first] + [draw.choice([0, 3, 40, 120]) for _ in range(40)] + [700, 5])]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    count = chats.BpeCount(file)
    system_left_out = 0
    for r in chats.chat_windows(rows, budget=600, history=200, tokenizer_file=file).collect():
        assert r.tokens == count(r.formatted)
        assert r.tokens <= 600 or len(r.turns) == 1
        system_left_out += chats.read_turns(r.formatted)[0][0] != "system"
        assert r.turns[-1].fresh and len(r.loss) == sum(t.fresh and r.formatted[t.start :].startswith("<|assistant|>") for t in r.turns)
    assert system_left_out


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 8)) + 4 * draw.normal(size=(20, 8))[draw.integers(0, 20, 3000)]
    x[100:160] = x[100]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(5000, None, ""), (5050, [0.0] * 8, ""), (5100, [None] + [1.0] * 7, ""), (5150, [float("nan")] * 8, ""), (5200, [1.0], ""), (None, [1.0] * 8, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf string")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(range(0, 3000, 50))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, near in found.items():
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -9
        best = np.lexsort((np.arange(3000), -cosine))[:5].tolist()
        hits += len(set(best) & {r.vec_id for r in near})
        assert [r.rank for r in near] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(float(unit[q] @ unit[r.vec_id])) for r in near)
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in found[100]] == [101, 102, 103, 104, 105]
    few = neighbours.nearest_neighbours(table.filter("vec_id < 4"), F.lit(True)).collect()
    assert len(few) == 12
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()


def test_pages_come_back_from_archives(spark, scratch):
    big = "WARC/1.1\r\n\r\n é" * 200
    pages = [(1, "http://a", big), (2, None, big), (3, "http://b c", "small"), (4, "u", "small"), (5, "u", None), (6, "u", big)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    warc.write_archives(table, scratch)
    files = spark.read.format("binaryFile").load(scratch).collect()
    assert sum(gzip.decompress(bytes(f.content)).count(b"WARC-Record-ID") for f in files) == len(pages)
    got = {r.page_id: r for r in warc.archived_pages(warc.read_archives(spark, scratch)).collect()}
    for key, _, html in pages:
        data = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[key].record_type, got[key].refers_to) == (("revisit", 6) if key in (1, 2) else ("response", None))


def record(n, text):
    body = b"HTTP/1.1 200 OK\r\n\r\n" + text
    digest = hashlib.sha1(text).hexdigest()
    return b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, digest.encode(), len(body), body)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_salvage_of_deliberately_damaged_archives(pack):
    records = [record(i, b"text %d " % i * 50) for i in range(5)]
    parts = [pack(r) for r in records]
    seen = lambda data: [f.headers.get("warc-record-id") or f.problem for f in warc.salvage(data)]
    names = [f"<urn:page:{i}>" for i in range(5)]
    assert seen(b"".join(parts)) == names
    hurt = bytearray(parts[2])
    hurt[len(hurt) // 2] ^= 0xFF
    damaged = b"".join([*parts[:2], bytes(hurt), *parts[3:]])
    found = list(warc.salvage(damaged))
    assert [f.headers.get("warc-record-id") for f in found] == [*names[:2], None, *names[3:]]
    gap = found[2]
    assert (gap.start, gap.length) == (sum(map(len, parts[:2])), len(hurt)) and gap.problem
    cut = list(warc.salvage(b"".join(parts)[:-7]))
    assert [f.headers.get("warc-record-id") for f in cut] == [*names[:4], None]
    assert sum(f.length for f in cut) == len(b"".join(parts)) - 7
    assert list(warc.salvage(b"")) == []


def test_salvage_of_deliberately_damaged_members_of_many_records():
    draw = random.Random(8)
    records = [record(i, b"%x" % draw.getrandbits(40_000)) for i in range(6)]
    seen = lambda data: [f.headers.get("warc-record-id") for f in warc.salvage(data)]
    names = [f"<urn:page:{i}>" for i in range(6)]
    packed = gzip.compress(b"".join(records))
    assert seen(packed[: len(packed) * 3 // 4]) == [*names[:4], None]
    wrong_sum = packed[:-8] + bytes([packed[-8] ^ 0xFF]) + packed[-7:]
    assert seen(wrong_sum) == [*names, None]
    headless = gzip.compress(b"".join(records)[3:])
    assert seen(headless) == [None, *names[1:]]
    after = gzip.compress(record(9, b"after"))
    assert seen(packed[: len(packed) // 2] + headless + after) == [*names[:2], None, None, *names[1:], "<urn:page:9>"]
