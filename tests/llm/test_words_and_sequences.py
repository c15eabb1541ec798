"""Spelling variants, packed sequences and phrases against plain versions, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from pumpwatch.llm import packing, phrases, spelling

SCHEMA = "doc_id long, text string, lang string, word string, n long, ids string, rank int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n\t ", "Ünï 𝄞 code x", "a" * 20_000, "ÉCOLES écoles", "one", "one", "Ünï\x85code\x1cx it's 12 ... «né» <|endoftext|>"]


def docs_of(spark, texts, langs=("en",)):
    """Documents numbered from 1, with further columns named like ones the operators use inside."""
    rows = [(i, t, langs[i % len(langs)], "x", 1, "y", 2) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def misspelt(rng, word):
    at, letter = rng.randrange(len(word)), rng.choice("aeißé")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice(["the", "er", "éa", "on", "st", "ing"]) for _ in range(4)) for _ in range(30)]
    texts = [*ODD]
    for word in base:
        slip = misspelt(rng, word)
        texts += [f"{word.title()} " * 300, f"{slip} " * rng.choice([2, 25, 30]), f"{misspelt(rng, slip)}, " * 2, misspelt(rng, word)]
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(LOWER)] if len(w) >= 7)
    n = {w: k for w, k in n.items() if k >= 2}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: best[w] if best[w] and n[best[w]] >= 10 * n[w] else None for w in n}

    def root(word):
        return root(form[word]) if form[word] else word

    got = spelling.spelling_variants(docs_of(spark, texts)).collect()
    assert len(got) == len(n)
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert any(form[w] and root(w) != form[w] for w in n)
    assert spelling.spelling_variants(docs_of(spark, [])).count() == 0


def test_signatures_are_shared_by_words_one_edit_apart():
    rng = random.Random(4)
    for _ in range(3000):
        word = "".join(rng.choice("abeßé") for _ in range(rng.randrange(7, 12)))
        short, long = sorted([word, misspelt(rng, word)], key=len)
        assert set(spelling.signatures(short, len(short))) & set(spelling.signatures(long, len(short)))


def test_token_ids_equal_the_tokenizer(spark):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    known.encode_special_tokens = True
    texts = [*ODD, "ΟΔΟΣ ΟΔΟΣ, ΑΣ", "Cafés café's I'LL", "x1y2 ﬁne İstanbul", "日本語 テスト", "word. word; (word) 'word'!?"]
    got = packing.with_token_ids(docs_of(spark, texts), packing.read_tokenizer()).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        ids = [int.from_bytes(row.ids[i : i + 4], "little") for i in range(0, len(row.ids), 4)]
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 2]


def test_packed_sequences_hold_every_token_once(spark):
    rng = random.Random(6)
    sizes = [0, 1, 1, 63, 64, 65, 128, 129, 1000, *(rng.randrange(1, 90) for _ in range(400))]
    rows = [(i, b"".join((i * 10_000 + k).to_bytes(4, "little") for k in range(size)), "x") for i, size in enumerate(sizes)]
    docs = spark.createDataFrame([*rows, rows[5], (None, b"\1\0\0\0", "x"), (7, None, "x")], "doc_id long, ids binary, offset string").repartition(3)
    pieces = packing.packed(docs, length=64, open_sequences=8, spare=2).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        size = sum(p.length for p in own)
        assert 62 <= size <= 64 or size & (size - 1) == 0
    for i, ids, _ in rows:
        times = 2 if i == 5 else 1
        own = sorted(documents[i], key=lambda p: p.start)
        assert sum(p.length for p in own) == times * sizes[i] and {p.doc_tokens for p in own} <= {sizes[i]}
        if times == 1:
            assert b"".join(bytes(p.ids) for p in own) == ids
    assert len(documents[None]) == 1
    # laid end to end, documents would be cut at nearly every sequence's end
    assert sum(len(documents[i]) > 1 for i, size in enumerate(sizes) if 0 < size <= 64 and i != 5) < len(sequences) / 4
    assert packing.packed(docs.limit(0)).count() == 0


def plain_collocations(rows, least, part_of, top):
    found, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= part_of * candidates[q]}
        rows = []
        for p, a in candidates.items():
            if p not in held:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 2000)
    rng = random.Random(8)
    words = ["New", "york", "the", "of", "city", "éa", "𝄞", "a-b", "x"]
    texts = [*ODD, "a a a a " * 30, *("".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ", ", "\n"]) for _ in range(60)) for _ in range(200))]
    langs = ("en", "de", None)
    docs = docs_of(spark, texts, langs)
    rows = [(r.text, r.lang) for r in docs.collect()]
    for least, part_of, top in ((10, 50, 2000), (3, 20, 7)):
        got = phrases.collocations(docs, least, part_of, top).collect()
        assert sorted(map(tuple, got)) == plain_collocations(rows, least, part_of, top)
    assert phrases.collocations(docs_of(spark, [])).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 7 * 10**15 + 1, 8 * 10**15 + 3, 9 * 10**15
    counts = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert counts.select(phrases._score("a", "l", "r")).first()[0] == 1_000_000 * a * a // (left * right)
