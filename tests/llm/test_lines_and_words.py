"""Repeated lines, spelling variants and token alignment on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from orderlake.llm import alignment, repeated_lines, spellings

SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def kept_lines(rows, min_chars=10):
    """Brute force: (lines, dropped, text) per row."""
    none = 1 << 63
    holders = {}
    key = lambda line: ascii_lower(line.strip(SPACE))
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(none if doc is None else doc)
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < min_chars or (none if doc is None else doc) == min(holders[key(x)])]
        found.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return found


def line_rows():
    draw = random.Random(3)
    pool = [f"a line of text number {i}" for i in range(60)] + ["short", "ééééééééé", "éééééééééé", "  A LINE of text number 1\t", "É line of text", "é line of text", "", "\x0b\x0c\r"]
    rows = [(i, "\n".join(draw.choice(pool) for _ in range(draw.randrange(1, 9)))) for i in range(60)]
    common = "one line that every second document holds"
    rows += [(i, f"{common}\nown words of text {i}" if i % 2 else f"other words of text {i}") for i in range(60, 160)]
    return rows + [(500, None), (501, ""), (None, common), (None, "no id here at all\nno id here at all"), (None, "no id here at all"),
                   (7, "a second text of document seven\n" + common), (7, rows[7][1]), (502, "\n".join(["very long text " * 50] * 3000)), (503, "very long text " * 50)]


@pytest.mark.parametrize("max_bits", [1 << 29, 1 << 6])
def test_repeated_lines_match_brute_force(spark, max_bits):
    rows = line_rows()
    schema = "doc_id long, text string, key string, row int, n_lines int, keys string"
    docs = spark.createDataFrame([(*r, "k", 1, 2, "x") for r in rows], schema).repartition(5)
    got = repeated_lines.without_repeated_lines(docs, max_bits=max_bits)
    assert got.columns == ["doc_id", "text", "key", "row", "keys", "n_lines", "n_dropped"]
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()]
    assert sorted(found, key=repr) == sorted(kept_lines(rows), key=repr)


def test_few_lines_seen_once_are_suspected(spark):
    texts = [f"line {i} of this document\nline that all hold" for i in range(3000)]
    held = repeated_lines.seen_twice(spark.createDataFrame([(t,) for t in texts], "text string").repartition(7))
    keys = [f"line {i} of this document".encode() for i in range(3000)]
    assert held.holds(repeated_lines._hashes([b"line that all hold"])).all()
    assert held.holds(repeated_lines._hashes(keys)).mean() < 0.01


def test_no_documents_lose_no_lines(spark):
    assert repeated_lines.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_line_digests_of_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    expected = {(d, n, lost, hashlib.sha256(t.encode()).hexdigest()) for d, n, lost, t in kept_lines(rows)}
    assert {tuple(r) for r in repeated_lines.drop_repeated_lines(spark, folder).collect()} == expected


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts):
    """Brute force: word -> (form, root, n, n_near, form_n)."""
    n = Counter(w for t in texts for w in re.findall("[a-z\u00C0-\u00FF]+", ascii_lower(t or "")) if len(w) >= 6)
    n = {w: c for w, c in n.items() if c >= 5}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def word_texts():
    draw = random.Random(8)
    texts = [None, "", "no words", "Straße STRASSE stra\u00dfe " * 5, "Élèves élèves Élèves " * 9, "\u00d7\u00f7\u00e9\u00e9\u00e9\u00e9 " * 6]
    for base in ("letters", "aaaaaa", "abcabcabc", "wonderful", "étéétéé"):
        times = 2000
        while times >= 5:
            texts.append(" ".join([base] * times))
            at = draw.randrange(len(base))
            base = draw.choice([base[:at] + base[at + 1 :], base[:at] + draw.choice("abé") + base[at:], base[:at] + draw.choice("abé") + base[at + 1 :]])
            times //= draw.choice([2, 5, 6])
    stem = ["common" + "".join(draw.choice("abc") for _ in range(draw.randrange(4, 7))) for _ in range(300)]
    return texts + [" ".join(w for w in stem for _ in range(draw.randrange(4, 60)))]


@pytest.mark.parametrize("hot_words", [3, 1000])
def test_near_words_match_brute_force(spark, hot_words):
    n = {w: v[2] for w, v in variants(word_texts()).items()}
    found = spellings.near_words(spark.createDataFrame(list(n.items()), "word string, n long"), hot_words).collect()
    assert len(found) == len({frozenset(r[:2]) for r in found}) and all((r.n_a, r.n_b) == (n[r.a], n[r.b]) for r in found)
    assert {frozenset(r[:2]) for r in found} == {frozenset((v, w)) for v in n for w in n if one_edit(v, w)}


def test_spelling_variants_match_brute_force(spark):
    texts = word_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = spellings.spelling_variants(docs).collect()
    assert {r.word: tuple(r)[1:] for r in got} == variants(texts) and len(got) == len(variants(texts))
    assert spellings.spelling_variants(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return alignment.Tokenizers.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def aligned(texts, tokenizers):
    """Brute force over whole texts: per text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups)."""
    a, b = alignment.ByteLevel(tokenizers.a), alignment.Pieces(tokenizers.b)
    found = []
    for text in texts:
        tokens = []
        for of in (a, b):
            end, spans = 0, []
            for i in of.encode([text or ""])[0]:
                spans.append((i, end, end + len(of.bytes[i])))
                end += len(of.bytes[i])
            good = b"".join(of.bytes[i] for i, *_ in spans) == b" " + (text or "").encode()
            tokens.append(spans if good and text else None)
        if None in tokens:
            found.append(([], [], []))
            continue
        cuts = sorted({e for *_, e in tokens[0]} & {e for *_, e in tokens[1]})
        inside = lambda spans, low, high: ",".join(str(i) for i, s, e in spans if low <= s < high)
        group = [f"{inside(tokens[0], low, high)}|{inside(tokens[1], low, high)}" for low, high in zip([0, *cuts], cuts)]
        found.append((tokens, group, [(x, y) for x, s, e in tokens[0] for y, t, f in tokens[1] if s < f and t < e]))
    count = Counter(pair for *_, pairs in found for pair in pairs)
    best = {}
    for (_, y), n in count.items():
        best[y] = max(n, best.get(y, 0))
    size = lambda tokens: tuple(map(len, tokens)) if tokens else (0, 0)
    return [
        (*size(tokens), len(group), len(pairs), sum(count[p] == best[p[1]] for p in pairs), sum(count[p] for p in pairs), ";".join(group))
        for tokens, group, pairs in found
    ]


def token_texts():
    draw = random.Random(5)
    words = ["the", "aligned", "tokenization", "naïve", "日本語の文章", "🙂", "👩‍👩‍👧", "x" * 40, "1234567", "don't", "</s>", "<|endoftext|>", "<0x41>", "\u2581", "Ünïcödé"]
    gaps = [" "] * 9 + ["  ", "\n", " \n ", "\t", "\u00a0", "   "]
    texts = ["".join(draw.choice(words[: 13 if i % 4 else 15]) + draw.choice(gaps) for _ in range(draw.randrange(1, 30))) for i in range(80)]
    return texts + [None, "", " ", "\n", " lead", "trail ", "a\x00b", "same text", "same text", "long text " * 400]


@pytest.mark.parametrize("sent_pairs", [1 << 20, 12])
def test_alignment_matches_brute_force(spark, tokenizers, sent_pairs):
    texts = token_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, pair string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_statistics(docs, tokenizers, sent_pairs=sent_pairs).collect()}
    expected = aligned(texts, tokenizers)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest() if text else ""
    assert got == {i: (*rest, digest(text)) for i, (*rest, text) in enumerate(expected)}
    assert {r.doc_id: r.groups for r in alignment.token_groups(docs, tokenizers).collect()} == {i: e[-1] for i, e in enumerate(expected)}
    assert sum(e[0] == 0 for e in expected) < len(texts) / 2


def test_no_documents_have_no_alignment(spark, tokenizers):
    assert alignment.alignment_statistics(spark.createDataFrame([], "doc_id long, text string"), tokenizers).collect() == []
