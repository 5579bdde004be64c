"""The corpus operators against brute force, round trips and known answers, on small
rows made up for the tests: nulls, empty and long texts, repeated rows, extra columns."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from hearth.llm import (byte_pairs, chains, exact_dups, html_text, language, licences, mixing,
                        near_dups, nearest, personal_data, queries, toxicity)

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "ve", "dra", "po") for b in
         ("ren", "ta", "lis", "mo", "", "dek", "ur", "sha", "gin", "bo")]


def text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def table(spark, rows, extra: bool = True):
    """Documents, with extra columns named like some that operators add."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({"score": F.lit("old"), "class_id": F.lit(7), "size": F.lit(1)}) \
        if extra else docs


ODD = [(1, None), (2, ""), (3, " \n"), (4, "!? 12"), (5, text(1)), (5, text(1)), (None, text(2)),
       (6, text(3, 30_000))]


def test_exact_groups_match_brute_force(spark):
    base = text(9, 5000)
    rows = ODD + [(10, base), (11, base.replace(" ", "\n")), (12, base + "\t"), (13, base + "x")]
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256)
             for r in exact_dups.exact_groups(table(spark, rows)).collect()}
    groups: dict[str, list] = {}
    for doc, body in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", body or ""), []).append((doc, body or ""))
    expected = set()
    for body, own in groups.items():
        keep = min(own, key=lambda r: (-len(r[1]), r[0] is None, r[0] or 0))[0]
        expected |= {(d, keep, len(own), d == keep, hashlib.sha256(body.encode()).hexdigest())
                     for d, _ in own}
    assert found == expected
    assert exact_dups.without_copies(table(spark, rows)).count() == len(groups)
    assert exact_dups.exact_groups(table(spark, [])).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for group in range(25):
        words = text(100 + group, rng.choice([8, 40, 200])).split()
        for _ in range(rng.randint(1, 4)):
            own = list(words)
            for _ in range(rng.randint(0, 2)):
                own[rng.randrange(len(own))] = "changed"
            rows.append((len(rows) + 50, " ".join(own)))
    rows += ODD

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {d: shingles(t) for d, t in rows if d is not None}
    parent = {d: d for d in sets}
    for a in sets:
        for b in sets:
            union = len(sets[a] | sets[b])
            if a < b and union and len(sets[a] & sets[b]) >= 0.8 * union:
                low, high = sorted((parent[a], parent[b]))
                parent = {d: low if p == high else p for d, p in parent.items()}
    found = near_dups.near_duplicates(table(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == parent
    assert near_dups.near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("share", [0.3, 0.8, 0.95])
def test_signatures_estimate_weighted_similarity(share):
    rng = np.random.default_rng(3)
    same = []
    for _ in range(40):
        elements = rng.integers(1, 2 ** 63, 120).astype(np.uint64)
        weights = rng.uniform(0.2, 4, 120)
        same.append(np.mean(near_dups.signature(elements, weights)
                            == near_dups.signature(elements, weights * share)))
    assert abs(np.mean(same) - share) < 0.03


def test_tokens_match_the_tokenizer_and_decode_back(spark):
    path = queries.rank_file()
    coder = tiktoken.Encoding("t", pat_str=byte_pairs.PATTERN, special_tokens={},
                              mergeable_ranks=byte_pairs.read_ranks(path))
    odd = "It's  1999\x00!\n\n 　été 漢字 \U0001f600﻿<|endoftext|> we'll\r\n"
    rows = ODD + [(7, odd), (8, odd * 50)]
    found = byte_pairs.encode(table(spark, rows), path).collect()
    assert sorted((r.doc_id or 0, r.ids, r.decoded) for r in found) == sorted(
        (d or 0, np.array(coder.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode())
        for d, t in rows)
    assert byte_pairs.encode(table(spark, []), path).count() == 0


def test_nearest_match_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(300)]
    rows += [(300, None), (350, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (400, [float("nan")] * 6),
             (450, [float("inf")] * 6), (500, [0.5, -0.5, 0.001, -0.001, 2.0, 0.0])]
    found = nearest.nearest_to_every_fiftieth(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows
             if v is not None and None not in v and np.isfinite(v).all()}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_blocks_of_vectors_are_never_broadcast(spark):
    rows = spark.range(200).selectExpr("id vec_id", "array(id % 7, id % 5) v")
    found = nearest.top_k(rows.where("vec_id % 50 = 0"), rows)
    assert len(found.collect()) == 20
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_copies_in_buckets_led_by_others(spark):
    """Pairs of near copies among many texts that share a long passage with them:
    classes equal those of comparing every text with every other."""
    shared = text(1, 60).split()
    rows = []
    for i in range(150):
        own = text(1000 + i, 30).split()
        rows += [(2 * i, " ".join(shared + own)), (2 * i + 1, " ".join(shared + own[:-2]))]
    words = near_dups._WordHashes()
    sets = {i: set(near_dups.shingles(t, words)[0].tolist()) for i, t in rows}
    want = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = {k: low if v == high else v for k, v in want.items()}
    assert len(set(want.values())) > 100
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dups.near_duplicates(docs).collect()}
    assert found == want


def test_near_copies_in_one_crowded_bucket_only(spark):
    """Near copies whose only common bucket is led by other texts."""
    rows = [(i, text(2000 + i, 40)) for i in range(40)]
    rows += [(100 + i, t + " more") for i, t in rows[10:30]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = near_dups.sketch(docs).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("class_id"),
        F.array(F.lit(1).cast("long"), F.col("doc_id") + 10).alias("bands"))
    rare = near_dups.rare_shingles(classes, docs, 0.8)
    found = near_dups.similar(near_dups.remaining_candidates(rare, classes, 0.8), docs, 0.8)
    assert {tuple(r) for r in found.collect()} == {(i, 100 + i) for i in range(10, 30)}


def test_near_copies_that_no_leader_shows(spark, monkeypatch):
    """Classes are whole even if no bucket's leaders are like the texts behind them."""
    whole = near_dups.candidates
    monkeypatch.setattr(near_dups, "candidates", lambda texts: whole(texts).limit(0))
    rows = [(i, text(i // 2, 50) + " more" * (i % 2)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dups.near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i, _ in rows}


def test_mix_keeps_quotas_and_limits(spark):
    rows = [(i, f"s{min(i % 10, 3)}", text(i, 20 + i % 7)) for i in range(900)]
    docs = spark.createDataFrame(rows + [(None, None, None), (901, "empty", "")],
                                 "doc_id long, source string, text string")
    size = {d: len(t.split()) for d, _, t in rows}
    total = sum(size.values())
    source = {d: s for d, s, _ in rows}
    found = mixing.mix(docs, most_epochs=1.5).collect()
    for name in ("s0", "s1", "s2", "s3"):
        own = [r for r in found if r.source == name]
        tokens = sum(size[r.doc_id] for r in own)
        quota = own[0].source_weight * total
        assert quota - 27 <= tokens <= quota + 1
        assert tokens <= 1.5 * sum(size[d] for d in size if source[d] == name) + 1
        assert len({(r.doc_id, r.epoch) for r in own}) == len(own)
    shares = mixing.source_totals(docs.select("source", mixing.tokens(F.col("text")).alias("_size")))
    for goal in (1.0, 1.2):
        exponent = mixing.find_exponent(shares, total, target_entropy=goal)
        assert abs(mixing.mixes(shares, exponent, 0.0, 1)[0][0] - goal) < 1e-5 or exponent == 1.0
    assert mixing.mix(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match=f"at most {2 * int(total)} can"):
        mixing.mix(docs, budget=2 * int(total) + 1, most_epochs=2.0)
    assert mixing.mix(docs, budget=2 * int(total), most_epochs=2.0).count() == 2 * docs.where(
        mixing.tokens(F.col("text")) > 0).count()


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    paths = np.stack(np.meshgrid(*[range(3)] * 5, indexing="ij"), -1).reshape(-1, 5)
    weight = np.exp(scores[np.arange(5), paths].sum(1) + moves[paths[:, :-1], paths[:, 1:]].sum(1))
    expected = np.array([[weight[paths[:, t] == k].sum() for k in range(3)] for t in range(5)])
    found, _ = chains.forward_backward(scores, np.array([0]), np.array([5]), moves)
    assert np.allclose(found, expected / weight.sum())


def test_language_on_held_out_texts(spark):
    other = [w[::-1] + "ö" for w in WORDS]
    rows = [(i, text(i) if i % 2 else " ".join(random.Random(i).choices(other, k=50)),
             "aa" if i % 2 else "bb") for i in range(200)]
    docs = spark.createDataFrame(rows + [(901, None, "aa"), (902, "12 !?", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.document_languages(docs).collect()}
    assert all(found[d].lang_pred == lang for d, _, lang in rows)
    assert [(found[d].lang_pred, found[d].score) for d in (901, 902)] == [("und", 0.0)] * 2
    assert language.document_languages(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # "grobz" and "fluxo" stand for insults; they are made up for the test.
    rows = []
    for i in range(300):
        words = text(i, 50).split()
        if i % 3 == 0:
            words.insert(i % 40, "grobz" if i % 2 else "Fluxo")
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame([(d, t) for d, t, _ in rows] + [(901, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(d, y) for d, _, y in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.document_toxicity(docs, labels).collect()}
    right = [found[d].predicted == y for d, _, y in rows if found[d].held_out]
    assert np.mean(right) > 0.95 and found[901].predicted == 0
    span = found[0].toxic_spans[0]
    assert rows[0][1][span.start:span.end] == "Fluxo"


def test_toxic_words_after_few_different_words():
    # "grobz" stands for an insult; the texts are made up for the test.
    texts = [f"{text(i, 20)} {('you', 'an', 'the')[i % 3]} grobz {text(500 + i, 20)}"
             for i in range(60)]
    clean = [f"{text(i, 20)} {('you', 'an', 'the')[i % 3]} {text(i, 9)}" for i in range(100, 200)]
    copied = [text(900, 10) + " unlucky " + text(901, 10)] * 30
    found = toxicity.toxic_words(texts + copied + clean, [1] * 90 + [0] * 100)
    assert found == {"grobz"}


def test_licence_rules():
    full = licences.SENTENCES["mit-grant"].replace(" copy ", " copy\n") + "\n\n" \
        + licences.SENTENCES["mit-notice"]
    assert licences.licences("Some Tool\n" + full) == [("MIT", 10, 10 + len(full))]
    line = "This work is licensed under the GNU General Public License, version 3."
    assert [x[0] for x in licences.licences(f"Text. {line} More\n{line}")] == ["GPL-3.0-only"] * 2
    assert licences.licences("We licensed a song.") == licences.licences(None) == []


@pytest.mark.parametrize("licence, rule", licences.TEXT_RULES)
def test_every_licence_rule_finds_its_own_text(licence, rule):
    own = " ".join(licences.SENTENCES[name] for name in rule)
    assert licences.licences(own) == [(licence, 0, len(own))]
    assert licences.licences(f"# A tool\n# {own}\nimport os") == [(licence, 11, 11 + len(own))]
    titled = f"{licences.CALLED.get(licence, ['My own terms'])[0]} License\n\n{own}"
    assert [x[0] for x in licences.licences(titled)] == [licence]


@pytest.mark.parametrize("licence", licences.CALLED)
def test_licences_are_found_by_each_of_their_names(licence):
    for name in licences.CALLED[licence]:
        name = name.replace("@", "version ")
        for notice in (f"Released under the {name}.", f"Licensed under the terms of the {name}\n",
                       f"License: {name}", f"It is distributed under {name}, see below."):
            assert [x[0] for x in licences.licences(notice)] == [licence], notice


@pytest.mark.parametrize("text, found", [
    ("// SPDX-License-Identifier: GPL-2.0-only OR MIT\nint x;", ["GPL-2.0-only OR MIT"]),
    ("   Apache License\n   Version 2.0, January 2004\n", ["Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n", ["GPL-3.0-only"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n", ["LGPL-2.1-only"]),
    ("The tool is licensed under the MIT License - see LICENSE.", ["MIT"]),
    ("This is not licensed under the MIT License.", []),
    ("MIT\nhas a licence to teach. Released under pressure.", []),
    ("Licensed under the GNU General Public License, version 2.5.", []),
    ("MIT License\n\nReleased under CC BY 4.0.", ["MIT", "CC-BY-4.0"]),
])
def test_licence_statements(text, found):
    assert [x[0] for x in licences.licences(text)] == found


def test_licence_sentences_leave_room_for_names():
    rule = dict(licences.TEXT_RULES[::-1])["BSD-3-Clause"]
    own = "\n".join(f"({i}) {licences.SENTENCES[name]}" for i, name in enumerate(rule))
    for holder in ("Google Inc.", "the University of California, Berkeley", "the copyright holder"):
        assert [x[0] for x in licences.licences(own.replace("<name>", holder))] == ["BSD-3-Clause"]


def test_gpl_notices_with_either_sign():
    for sign in ":;,":
        notice = f"This program is free software{sign} {licences.SENTENCES['GPL-2.0-or-later']}"
        assert [x[0] for x in licences.licences(notice)] == (
            ["GPL-2.0-or-later"] if sign != "," else []), sign


def test_licences_of_a_table(spark):
    """Null, empty, very long and repeated texts, and a column that is called licences."""
    line = "Released under the MIT License."
    texts = [None, "", line, line, "word " * 200_000 + "\n" + line, "No terms."]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, licences string")
    found = {r.doc_id: [tuple(x) for x in r.licences] for r in licences.scan(docs).collect()}
    long = 5 * 200_000 + 1
    assert found == {0: [], 1: [], 2: [("MIT", 0, 31)], 3: [("MIT", 0, 31)],
                     4: [("MIT", long, long + 31)], 5: []}
    assert licences.document_licences(docs.limit(0)).collect() == []


def test_licence_line_without_a_stop():
    line = "Licensed under the Apache License, Version 2.0"
    for more in ("\nimport os", "\r\n\r\nimport os. Then more", "", ".\nimport os"):
        found = licences.licences(f"A tool\n{line}{more}")
        assert [x[:2] for x in found] == [("Apache-2.0", 7)], more
    assert licences.licences(line + " is what others use.") == []


def test_personal_data_patterns_match_their_definition():
    patterns = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))
    rng = random.Random(1)
    for _ in range(3000):
        t = "".join(rng.choices(["a", "@", ".", "1", "4111", "25", " ", "-", "+", "(", "é", "x.y",
                                 "1.2.3.4", "4111 1111 1111 1111"], k=14))
        expected = []
        for kind, pattern in patterns:
            for m in re.finditer(pattern, t):
                digits = re.sub(r"\D", "", m[0])
                if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                        or kind == "card" and 16 <= len(digits) <= 19 and personal_data.luhn(digits)
                        or kind == "phone" and 8 <= len(digits) <= 15):
                    expected.append((kind, *m.span()))
        assert personal_data.regular_spans(t) == expected, t


def test_page_blocks():
    page = """<body><nav><a href="x>y">Menu</a></nav><script>"<p>no</p>"</script>
    <article><h1>A &amp; B</h1><p>One<br>two <b>three</b><p>Four</article><!-- <p>no</p> -->"""
    assert [b.text for b in html_text.blocks(page)] == ["Menu", "A & B", "One two three", "Four"]
    assert html_text.blocks(None) == html_text.blocks("") == []


def test_page_blocks_after_a_head_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><script>'<p>no'</script>"
    whole = html_text.blocks(head + "</head><body><article><p>One</article>")
    assert [b.text for b in whole] == ["One"]
    assert html_text.blocks(head + "<body><article><p>One</article>") == whole
    assert [b.text for b in html_text.blocks(head + "<article><p>One</article>")] == ["One"]


def test_page_blocks_keep_formulas():
    page = """<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow>
    <annotation encoding="application/x-tex">x=2</annotation></semantics></math> holds.</p>"""
    assert " ".join(b.text for b in html_text.blocks(page)) == "So x=2 holds."


def test_a_shared_passage_makes_few_pairs_to_compare(spark):
    """400 texts share two thirds of their words, and 20 of them have a near copy: the
    join on rare shingles finds these without pairing all others."""
    shared = text(1, 60).split()
    bodies = [" ".join(shared + text(3000 + i, 30).split()) for i in range(400)]
    bodies += [b.rsplit(" ", 2)[0] for b in bodies[:20]]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    classes = near_dups.sketch(docs).select("doc_id", "bands", F.col("doc_id").alias("class_id"))
    rare = near_dups.rare_shingles(classes, docs, 0.8)
    pairs = {tuple(r) for r in near_dups.remaining_candidates(rare, classes, 0.8).collect()}
    assert {(i, 400 + i) for i in range(20)} <= pairs
    assert len(pairs) < 100


def test_number_signs_are_not_letters(spark):
    model = chains.train([(["the", "cat"], [0, 0]), (["le", "chat"], [1, 1])], ["en", "fr"])
    assert language.predict(model, ["½ ²", None, "the ²"])[0] == ["und", "und", "en"]


@pytest.mark.parametrize("page", [
    "<script>for(i=0;i<n;i++)go()</script><article><p>One</article>",
    "<script>x = '<!--'</script><article><p>One</article>",
    "<style>a:before{content:'<b'}</style><TITLE>a <b</TITLE ><article><p>One</article>",
    "<textarea><article></textarea><p title=it's>One</p>",
    """<p class="a"">One</p>""",
    """<p title='a>b' data-x = "c>d" hidden=no>One</p>""",
    "<!--><p>One</p>",
    "<svg><style>p>a</style></svg><p>One</p><script>var unclosed = '<p>no</p>'",
])
def test_page_blocks_of_scripts_and_broken_tags(page):
    assert [b.text for b in html_text.blocks(page)] == ["One"]


def test_page_texts_without_pages_to_learn_from(spark):
    """Pages made up for the test; none has an article or main element."""
    def page(body: str) -> str:
        return (f"<nav class=menu><a href=/>Home</a></nav><div class=content>{body}</div>"
                "<div class=comments><p>Nice post</p></div><div class=footer>Copyright</div>")
    rows = [(1, "a", page("<p>The river rose again.</p><p>Two roads are closed &amp; wet.</p>")),
            (2, "b", None), (3, "c", ""), (4, "d", page("<p>" + "Rain fell. " * 5000 + "</p>"))]
    pages = spark.createDataFrame(rows * 2, "page_id long, url string, html string")
    found = html_text.page_texts(pages).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == 8
    assert texts == {1: "The river rose again.\n\nTwo roads are closed & wet.", 2: "", 3: "",
                     4: ("Rain fell. " * 5000).strip()}
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert html_text.page_texts(pages.limit(0)).count() == 0


def test_toxic_spans_stand_where_the_word_was_marked():
    """Only the second of two equal words is marked, and words of a later text."""
    class Marked:
        def tag(self, texts):
            tokens = [t for text in texts for t in [*chains.TOKEN.findall(text), "\n"]]
            ends = np.cumsum([len(chains.TOKEN.findall(text)) + 1 for text in texts])
            marginals = np.zeros((len(tokens), 2))
            marginals[[2, 6], 1] = 1
            return tokens, marginals, np.array([t != "\n" for t in tokens]), ends

    model = toxicity.ToxicityModel(Marked(), np.zeros(3))
    _, spans = toxicity.score_texts(model, ["bad x bad", None, "a bad\n"])
    assert spans == [[{"start": 6, "end": 9}], [], [{"start": 2, "end": 5}]]
