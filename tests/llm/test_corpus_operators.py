"""Corpus operators against brute force, round trips and planted cases, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from pumpwatch.llm import (
    byte_bpe, exact_dedup, html_text, license_scan, line_dedup, mixing, near_dups, perplexity, pseudonyms, top_k,
)
from pumpwatch.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, doc string, name int, ids int, lines int, rate int"


def docs_of(spark, texts, langs=None):
    """Documents numbered from 1, with extra columns named like ones the operators use inside."""
    rows = [(i, t, langs[i - 1] if langs else "en", "x", 1, 2, 3, 4) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n):
    return " ".join(rng.choice(["lamp", "river", "stone", "the", "of", "green", "walks", "under", "a", "cloud"]) + rng.choice("aeiou") for _ in range(n))


ODD = [None, "", " \n\t ", "Ünï 𝄞 code x", "a" * 30_000, "one", "one", "One  two\nthree", "one two three"]


def test_tokens_equal_tiktoken_and_decode_back(spark):
    ranks = byte_bpe.read_ranks()
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "it's 1234 <|endoftext|>  \n\n x", "日本語 テスト"]
    got = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs_of(spark, texts), ranks), ranks).orderBy("doc_id").collect()
    assert [r.ids for r in got] == [known.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded) for r in got] == [(t or "").encode() for t in texts]
    assert byte_bpe.token_digests(docs_of(spark, []), ranks).count() == 0


def test_exact_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    long = [words(rng, 40) for _ in range(6)]
    texts = [*ODD, *long, *[t.replace(" ", "\n ") for t in long[:4]], long[0] + "x", "abcabcab", "abcabcabc"]
    docs = docs_of(spark, texts)
    docs = docs.unionByName(docs.filter("doc_id = 12"))  # a wholly repeated row
    plain = lambda t: re.sub(r"[\x20\x09-\x0d]", "", t or "")
    named = exact_dedup.name_texts(docs, block_bytes=7).collect()  # many blocks and levels
    by_name = {}
    for r in named:
        by_name.setdefault((r.level, r.name), set()).add(plain(texts[r.doc_id - 1]))
    assert all(len(same) == 1 for same in by_name.values()) and len(by_name) == len(set(map(plain, texts)))
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == len(texts) + 1 and sum(r.kept for r in got) == len(by_name)
    for r in got:
        same = [(-len(t or ""), i) for i, t in enumerate(texts, 1) if plain(t) == plain(texts[r.doc_id - 1])]
        assert r.keep_id == min(same)[1] and r.text_sha256 == hashlib.sha256(plain(texts[r.doc_id - 1]).encode()).hexdigest()
    assert exact_dedup.exact_duplicates(docs_of(spark, [])).count() == 0


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 60)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if any(n in e and e[0] != e[1] for e in edges)}


def simhash(text):
    found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [1, near_dups.BUCKET])
def test_near_links_join_what_all_pairs_would(spark, bucket):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:12]:
        for _ in range(6):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    signed = np.array(sorted(prints), dtype=np.uint64).astype(np.int64).tolist()
    pairs = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 2]
    frame = spark.createDataFrame([(p,) for p in signed], "simhash long")
    parts = lambda links: sorted(map(tuple, connected_components(links).collect()))
    assert parts(near_dups.near_links(frame, 2, bucket)) == parts(spark.createDataFrame(pairs, "a long, b long"))


def test_near_duplicates_and_the_one_that_stays(spark):
    rng = random.Random(1)
    base = words(rng, 400)
    texts = [*ODD, base, base.upper(), words(rng, 50)]
    got = {r.doc_id: r for r in near_dups.near_duplicates(docs_of(spark, texts)).collect()}
    assert [int(got[i].fingerprint, 16) for i in sorted(got)] == [simhash(t) for t in texts]
    assert got[11].component_id == got[10].component_id == 10 and got[2].component_id == 1
    docs = docs_of(spark, texts)
    stays = near_dups.without_near_duplicates(docs.unionByName(docs.filter("doc_id = 12")))
    assert sorted(r.doc_id for r in stays.collect()) == sorted({r.component_id for r in got.values()})
    assert stays.columns == docs.columns and near_dups.without_near_duplicates(docs_of(spark, [])).count() == 0


def test_repeated_lines_stay_where_they_come_first(spark):
    passage = "first line\n\nsecond line \nthird line\nfourth line"
    texts = [f"top\n{passage}\nend", f"{passage}", f"other\n{passage}\nlast", "first line\nsecond line", None, "", "x\n" * 5]
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs_of(spark, texts)).collect()}
    assert [got[i].text for i in range(1, 7)] == [texts[0], "", "other\nlast", texts[3], None, ""]
    assert got[3].removed_lines == 5 and got[7].text == texts[6] and got[1].rate == 4
    assert line_dedup.without_repeated_lines(docs_of(spark, [])).count() == 0


def test_lines_without_a_passage_stay(spark):
    code = "int main() {\n  if (x) {\n    while (y) {\n      go(%d);\n    }\n  }\n}\n"
    column = "Readings\n" + "0\n" * 5
    again = "the same long line comes again\n" * 5
    texts = [code % 1 + "}\n}\n}\n", code.replace("int main", "long other") % 2 + "}\n}\n}", column, column.lower(), again + "end"]
    got = [r.text for r in line_dedup.without_repeated_lines(docs_of(spark, texts)).orderBy("doc_id").collect()]
    # of a text that repeats itself, one whole window stays
    assert got == [*texts[:4], "the same long line comes again\n" * 3 + "end"]


def test_line_dedup_equals_plain_loops(spark):
    rng = random.Random(8)
    lines = [f"line number {i} of the common stock" for i in range(12)]
    texts = ["\n".join(rng.choice([rng.choice(lines), f"own line {rng.random()}", "", "}"]) for _ in range(rng.randrange(30))) for _ in range(60)]
    texts += ["\n".join(lines)] * 3 + ["\n".join(lines[2:9]), None, ""]
    cut = [(t or "").split("\n") for t in texts]
    found = []  # (window, document, places) in order
    for doc, own in enumerate(cut):
        full = [at for at, line in enumerate(own) if line]
        for at in zip(full, full[1:], full[2:]):
            if sum(len(own[i]) for i in at if own[i] != "}") >= line_dedup.LEAST_CHARS:
                found.append((tuple(own[i] for i in at), doc, at))
    first, gone = {}, [set() for _ in cut]
    for window, doc, at in found:
        home, last = first.setdefault(window, (doc, at[-1]))
        if (home, last) != (doc, at[-1]):
            gone[doc] |= set(range(max(at[0], last + 1) if home == doc else at[0], at[-1] + 1))
    got = line_dedup.without_repeated_lines(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.removed_lines for r in got] == [len(g) for g in gone] and sum(map(bool, gone)) > 10
    kept = [[line for at, line in enumerate(own) if at not in g] for own, g in zip(cut, gone)]
    assert [(r.text or "").rstrip("\n") for r in got] == ["\n".join(k).rstrip("\n") for k in kept]


def test_repeated_passages_go_from_mid_line_and_however_wrapped(spark):
    a, b, c = "The river runs under the old bridge.", "People walk along it (in the evening.)", "Who would not?"
    wrapped = f"{a} {b} {c}".replace("under the", "under\nthe").replace("along it", "along\nit")
    texts = [f"One start. {a} {b} {c} Its own end.", f"Another start. {a} {b} {c}\nNext line.", f"Third start.\n{wrapped}\nand its end", f"Fourth.  {a} {b} Nothing else."]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs_of(spark, texts)).collect()}
    assert [got[i] for i in range(1, 5)] == [texts[0], "Another start.\nNext line.", "Third start.\nand its end", texts[3]]


def test_pseudonyms_keep_format_links_and_other_text(spark):
    # made-up personal data
    texts = ["mail jo.doe7@mail.example.com or 10.0.0.1, card 4111 1111 1111 1111", "4111111111111111 on 1980-02-29, +1 (212) 555-0100",
             "order 4111111111111112, 31.02.1999, version 3.11", None, "", "jo.doe7@mail.example.com"]
    got = [r.text for r in pseudonyms.pseudonymised(docs_of(spark, texts), "key").orderBy("doc_id").collect()]
    assert got[2:5] == texts[2:5] and not re.search(r"jo\.doe7|10\.0\.0\.1,|4111 1111|1980-02-29|212\) 555-0100", "".join(map(str, got)))
    card = re.search(r"card ([\d ]+)", got[0])[1]
    assert card.replace(" ", "") in got[1] and got[5] in got[0]
    digits = [int(d) for d in card if d != " "]
    assert sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
    assert re.search(r"on \d{4}-\d\d-\d\d, \+1 \(\d{3}\) \d{3}-\d{4}$", got[1])


def test_phones_in_all_groupings_and_ibans_get_pseudonyms(spark):
    # made-up numbers; the IBANs are the published examples of their format
    phones = ["+15215556210", "+33 1 23 45 67 89", "+33123456789", "+49 30 1234567", "030 1234567", "+4915112345678", "01 23 45 67 89", "612 34 56 78"]
    ibans = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "FR1420041010050500013M02606", "DE88370400440532013000"]
    texts = [f"Call {v} OK" for v in phones + ibans]
    got = [r.text[5:-3] for r in pseudonyms.pseudonymised(docs_of(spark, texts), "key").orderBy("doc_id").collect()]
    layout = lambda v: re.sub("[A-Z]", "A", re.sub("[0-9]", "0", v))
    assert [layout(v) for v in got] == [layout(v) for v in phones + ibans]
    assert all(a != b for a, b in zip(got[:-1], phones + ibans)) and got[-1] == ibans[-1]
    assert got[1].replace(" ", "") == got[2] and got[2][:3] == "+33" and got[8].replace(" ", "") == got[9]
    assert all(int("".join(str(int(c, 36)) for c in v[4:] + v[:4])) % 97 == 1 for v in got[9:11])


def test_ordinary_numbers_are_no_phones(spark):
    texts = ["12.345.678 Einwohner", "10 000 000 euros", "Jahre 1990 2000 2010", "60 000 000 000 stars", "1 234 567 890"]
    got = [r.text for r in pseudonyms.pseudonymised(docs_of(spark, texts), "key").orderBy("doc_id").collect()]
    assert got == texts


def test_permutation_maps_no_two_values_to_one(spark):
    moved = spark.range(35).select(pseudonyms._permuted(F.col("id"), 5, 7, "key", "t").alias("n")).collect()
    assert sorted(r.n for r in moved) == list(range(35))


def test_main_text_leaves_furniture_out(spark):
    long = "The river runs under the bridge and the people of the town walk along it in the evening. " * 2
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
      <form><input><label>Search the site</label></form><article><h1>Caf&eacute; &amp; more</h1><script>var a="</p>";</script><p>{long}
      <p>Short.<br>Same <b>block</b><div class="share-buttons">Share this</div><section id="comments"><p>{long} says a reader</p></section></article>
      <div class="cookie-notice">{long}</div><aside>{long}</aside><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == f"Café & more\n\n{long.strip()}\n\nShort. Same block"
    bare = f"<div><a href=a>Home</a> <a href=b>News</a></div><h2>Title</h2><p>{long}</p><p>Yes.</p>"
    assert html_text.main_text(bare) == f"Title\n\n{long.strip()}\n\nYes."
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p")], "page_id long, text string, html string")
    assert [(r.text, r.n_chars) for r in html_text.extract_text(pages).collect()] == [("", 0)] * 3


def test_marked_wrappers_and_open_heads_keep_the_text():
    long = "The river runs under the bridge and the people of the town walk along it in the evening. " * 2
    side = '<div class="sidebar"><p>All of the news</p></div>'
    notice = f'<div class="cookie-notice">{long}</div>'
    for page in (
        f'<div class="layout with-sidebar"><article><p>{long}</p></article>{side}</div>{notice}',
        f'<div class="layout with-sidebar"><p>{long}</p>{side}</div>{notice}',
        f'<div class="elementor-widget" id="widget-1"><p>{long}</p></div>{side}{notice}',
        f"<html><head><title>T</title><meta charset=utf-8><body><p>{long}</p>",
        f"<head><title>T</title><p>{long}</p>",
    ):
        assert html_text.main_text(page) == long.strip(), page


def test_pages_in_any_language_and_lists_of_names_keep_their_text():
    for line in ("La barca lascia il porto prima che il sole tocchi i tetti delle case vicine, carica di reti nuove.",
                 "Лодка выходит из порта раньше, чем солнце коснётся крыш соседних домов, полная новых сетей.",
                 "太陽が隣の家の屋根に届く前に、新しい網をたくさん積んだ船が港を出ていきます。" * 2):
        page = f"<body><nav><a href='/'>Start</a></nav><h1>A. B.</h1><p>{line}</p><p>{line}</p><footer>{line}</footer></body>"
        assert html_text.main_text(page) == f"A. B.\n\n{line}\n\n{line}"
    prose = "The boat leaves the port before the sun is on the roofs of the houses, and it is full of new nets."
    names = "Anna Berg, Carl Dahl, Eva Falk, Gustav Holm, Ida Jansson, Karl Lind, Maria Nord, Oskar Palm"
    assert html_text.main_text(f"<body><p>{prose}</p><p>{names}</p><p>{prose}</p></body>") == f"{prose}\n\n{names}\n\n{prose}"


def test_restrictions_and_short_forms_of_licenses_are_kept():
    for notice, name in {
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0", "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0", "Lizenziert unter CC BY 4.0.": "CC-BY-4.0",
        "Licensed under GPLv3.": "GPL-3.0", "SPDX-License-Identifier: MIT": "MIT", "Released under the ISC License.": "ISC",
    }.items():
        assert [n[1] for n in license_scan.notices(f"A story.\n\n{notice}\n\nThe end.")] == [name], notice


def test_licenses_are_told_apart(spark):
    for name, notice in license_scan.TEMPLATES.items():
        assert license_scan.identify(notice)[0] == name
    texts = ["Fine text.\nLicensed under CC BY-NC 4.0. More of it.", "A fishing license, version 3, is needed.", None, ""]
    got = license_scan.license_notices(docs_of(spark, texts)).collect()
    assert [(r.doc_id, r.line, r.license) for r in got] == [(1, 2, "CC-BY-NC-4.0")]


def test_ordinary_license_notices_and_texts_are_found():
    texts = {name + " " * i: text for i, (name, text, _) in enumerate(license_scan.TEXTS, 1)} | {
        "CC-BY-4.0": "Except where otherwise noted, this article is licensed under CC BY 4.0.",
        "MIT": "This project is released under the MIT License; see the file LICENSE for details.",
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    }
    for name, text in texts.items():
        for wrapped in (text, re.sub(r"(.{50}\S*) ", r"\1\n", text)):
            assert [n[1] for n in license_scan.notices(f"A story.\n\n{wrapped}\n\nThe end.")] == [name.strip()], wrapped
    assert license_scan.notices("Software mit License Server. The lake has a public license office.") == []


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    odd = [(300, None), (350, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (400, [float("nan")] * 6), (450, [1.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, top_k.top_k(frame.filter("vec_id % 50 = 0"), frame, 5).collect()))
    grid = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(grid[q] @ grid[i]), i) for i in grid if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want
    assert top_k.top_k(frame.limit(0), frame, 5).count() == 0


def test_top_k_stops_early_without_losing_any():
    rng = np.random.default_rng(4)
    block = np.floor(256 * rng.normal(size=(4000, 2)) ** 3)
    got = top_k.block_top_k(block[:20], np.arange(20), block, np.arange(4000), 3)
    for q in range(20):
        scores = block @ block[q]
        scores[q] = -np.inf
        assert sorted((s for o, _, s in got if o == q), reverse=True) == sorted(scores, reverse=True)[:3]


def test_model_probabilities_sum_to_one_and_junk_is_rejected(spark):
    rng = random.Random(8)
    good = [words(rng, 60) for _ in range(300)]
    junk = ["$$ WIN!! 777 " * 20, "%%|##|@@|" * 40]
    docs = docs_of(spark, [*good, *junk, None, ""], ["en"] * 302 + [None, "en"])
    tables = perplexity._tables(perplexity.train(docs.limit(50)).toArrow())
    for context in (b"lamp", b"\x00\xff\x01\x02"):
        codes = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert abs(np.exp(perplexity.log_probabilities(tables, codes)).sum() - 1) < 1e-5
    kept = perplexity.good_documents(docs, docs.filter("doc_id <= 250"))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(1, 301), 303, 304] and kept.columns == docs.columns


def test_shards_of_the_model_add_up(spark, monkeypatch):
    docs = docs_of(spark, [words(random.Random(i), 30) for i in range(20)])
    model = perplexity.train(docs)
    whole = {r.doc: r.loss for r in perplexity.log_losses(docs, model).collect()}
    monkeypatch.setattr(perplexity, "SHARD_ROWS", 200)
    parts = {r.doc: r.loss for r in perplexity.log_losses(docs, model).collect()}
    assert whole.keys() == parts.keys() and all(abs(whole[d] - parts[d]) < 1e-6 for d in whole)


def test_targets_out_of_reach_are_reported(spark, caplog):
    soft = spark.createDataFrame([(10, 1, [0.5, 0.5])] * 4, "n_words int, rows int, posterior array<double>")
    rates = [r.rate for r in mixing.fit_rates(soft, np.array([40.0, 0.0])).collect()]
    assert np.allclose(rates, 1.0) and "[-20.0, 20.0]" in caplog.text
    caplog.clear()
    assert np.allclose([r.rate for r in mixing.fit_rates(soft, np.array([40.0, 40.0])).collect()], 2.0) and not caplog.text


def test_mix_meets_its_targets_and_drops_toxic_text(spark):
    rng = random.Random(6)
    english = [words(rng, 40) for _ in range(120)]
    german = [" ".join(rng.choice(["und", "der", "haus", "wald", "geht"]) for _ in range(40)) for _ in range(40)]
    toxic = [words(rng, 38) + " badword worseword" for _ in range(30)]
    docs = docs_of(spark, [*english, *german, *toxic], ["en"] * 120 + ["de"] * 40 + ["en"] * 30)
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") > 160).cast("int").alias("toxic"))
    mix = mixing.mixing_rates(docs, labels, {"en": 0.5, "de": 0.5}).selectExpr("doc.doc_id", "n_words * rate AS tokens", "copies").toPandas()
    tokens = [mix[(mix.doc_id > a) & (mix.doc_id <= b)].tokens.sum() for a, b in ((0, 120), (120, 160), (160, 190))]
    assert abs(tokens[0] / tokens[1] - 1) < 0.1 and tokens[2] < 0.05 * tokens[0]
    assert (mix[mix.doc_id <= 160].copies > 0).mean() > 0.97
    out = mixing.mixed(docs, labels, {"en": 0.5, "de": 0.5})
    assert out.columns == docs.columns and out.count() == mix.copies.sum()
    assert mixing.mixed(docs, labels.limit(0)).count() == docs.count()


def test_large_scores_are_exact(spark):
    rng = random.Random(12)
    rows = [(i, [float(rng.randrange(2**19, 2**20)) for _ in range(6)]) for i in range(60)]
    rows += [(60, [1e300] * 6), (61, [-1e307] * 6), (62, rows[5][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_k.top_k(vectors.filter("vec_id < 3"), vectors, 5).orderBy("query_id", "rank").collect()
    whole = {i: [int(np.nan_to_num(256 * x)) for x in own] for i, own in rows}
    for q in range(3):
        scores = sorted((-min(sum(a * b for a, b in zip(whole[q], own)), 2**63 - 1), i) for i, own in whole.items() if i != q)[:5]
        assert [(r.vec_id, r.score) for r in got if r.query_id == q] == [(i, -s) for s, i in scores]
