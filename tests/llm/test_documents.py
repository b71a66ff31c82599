"""Deduplication, quality, language and model scores against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_fixtures import make_docs
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from shoplens.llm import line_dedup
from shoplens.llm.components import connected_components
from shoplens.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from shoplens.llm.language import learn_languages, predict_language
from shoplens.llm.line_dedup import remove_repeated_passages
from shoplens.llm.lm_scoring import score_documents
from shoplens.llm.near_dedup import near_duplicates
from shoplens.llm.quality import judge_quality
from shoplens.llm.tables import documents


def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def test_golomb_round_trip():
    rng = np.random.default_rng(0)
    for n, top in ((0, 9), (1, 1), (5, 10), (1000, 2000), (1000, 1 << 47)):
        values = np.unique(rng.integers(0, top, n))
        rest, code = golomb_encode(values)
        assert golomb_decode(len(values), rest, code).tolist() == values.tolist()


def test_exact_duplicates(make_docs):
    texts = ODD_TEXTS + ["hot copy"] * 200 + ["Hot copy", "hot copy "]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    for row in exact_duplicates(make_docs(enumerate(texts))).collect():
        text = texts[row.doc_id] or ""
        last = max(groups[text])
        assert row[1:5] == (last, len(groups[text]), row.doc_id == last, hashlib.sha256(text.encode()).hexdigest())
    rows = exact_duplicates(make_docs([(7, "a"), (7, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, False), (0, True), (7, False), (7, True)]
    assert exact_duplicates(make_docs([])).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def shingles(text, n):
    found = words(lower(text))
    return {tuple(found[k : k + n]) for k in range(len(found) - n + 1)} or ({tuple(found)} if found else set())


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_compare_all_pairs(make_docs, n):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(12):  # groups of edited copies, also copies of copies
        group = [rng.choices([f"w{k}" for k in range(400)], k=rng.randint(20, 120))]
        for _ in range(15):
            copy = list(rng.choice(group))
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            group.append(copy)
        texts += [" ".join(g) for g in group]
    sets = [shingles(t, n) for t in texts]
    root = list(range(len(texts)))
    find = lambda k: k if root[k] == k else find(root[k])
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = {r.doc_id: r for r in near_duplicates(make_docs(enumerate(texts)), n, 80).collect()}
    assert [found[k][1:] for k in range(len(texts))] == [(len(sets[k]), find(k), find(k) == k) for k in range(len(texts))]
    assert near_duplicates(make_docs([])).count() == 0


def test_near_duplicates_within_a_template_family(make_docs):
    template = [f"t{k}" for k in range(84)]
    texts = []
    for pair in range(150):  # 89 of 111 words in common, but only 84 of 116 with the other pairs
        texts += [" ".join(template + [f"p{pair}x{k}" for k in range(5)] + [f"d{pair}x{side}x{k}" for k in range(11)]) for side in (0, 1)]
    found = {r.doc_id: r.component_id for r in near_duplicates(make_docs(enumerate(texts)), 1, 80).collect()}
    assert found == {k: k - k % 2 for k in range(300)}


def test_near_copy_without_an_id_links_its_group(make_docs):
    text = lambda first: " ".join(f"w{k}" for k in range(first, first + 60))
    rows = near_duplicates(make_docs([(1, text(0)), (None, text(5)), (9, text(10))]), 1, 80).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [(0, 1, False), (1, 1, True), (9, 1, False)]


def without_repeated_windows(docs, width):
    """The words of each document that lie in no window which also stands earlier, without an overlap."""
    first, kept = {}, {}
    for doc_id, text in docs:
        found = words(text)
        gone = set()
        for at in range(len(found) - width + 1):
            source, place = first.setdefault(tuple(found[at : at + width]), (doc_id, at))
            if source != doc_id or at - place >= width:
                gone |= set(range(at, at + width))
        kept[doc_id] = [word for k, word in enumerate(found) if k not in gone]
    return kept


@pytest.mark.parametrize("width", [1, 7, 10])
def test_repeated_passages(make_docs, width):
    rng = random.Random(width)
    parts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 25))) for _ in range(30)] + ["a a a a", "a b a b a b", "x " * 40]
    docs = [(k, "".join(rng.choice(parts) + rng.choice([" ", "\n", "\t\n "]) for _ in range(rng.randint(0, 8)))) for k in range(150)]
    docs += [(150 + k, docs[k % 3][1]) for k in range(30)]
    expected = without_repeated_windows(docs, width)
    rows = remove_repeated_passages(make_docs(docs), width).collect()
    assert {r.doc_id: words(r.text) for r in rows} == expected
    assert all(r.n_removed == len(words(docs[r.doc_id][1])) - len(expected[r.doc_id]) for r in rows)
    assert all(r.text == docs[r.doc_id][1] for r in rows if not r.n_removed)


def test_passage_inside_a_line(make_docs):
    some = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    docs = [(1, f"{some('a', 90)} {some('s', 200)} {some('b', 70)}"), (2, f"{some('c', 33)} {some('s', 200)} {some('d', 44)}"), (3, f"{some('e', 9)} {some('s', 49)}")]
    rows = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_passages(make_docs(docs)).collect()}
    assert rows == {1: (docs[0][1], 0), 2: (f"{some('c', 33)} {some('d', 44)}", 200), 3: (docs[2][1], 0)}


def test_passages_are_compared_in_compiled_code(make_docs, capsys):
    """Only hashing single words may use a function on arrays, which Spark interprets, and each text is cut into words once."""
    line_dedup._stretches(line_dedup._keyed(make_docs([(1, "a b")])), 50).explain()
    plan = capsys.readouterr().out
    assert (plan.count("transform("), plan.count("filter("), plan.count("split(")) == (1, 0, 1)


def test_repeated_passages_of_odd_rows(make_docs):
    rows = remove_repeated_passages(make_docs([*enumerate(ODD_TEXTS), (None, "word " * 3000), (None, "word " * 3000)])).collect()
    long = ODD_TEXTS.index("word " * 3000)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_removed) for r in rows if r.n_removed) == [(-1, 2950), (-1, 2950), (long, 3000)]
    assert all(r.text == (ODD_TEXTS[r.doc_id] or "") for r in rows if not r.n_removed)
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_quality_counts(make_docs):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choices(["a ", "b ", "é#", "\n", " ", "a b c d e ", "|", "\r\n"], k=rng.randint(0, 25))) for _ in range(500)]
    for row in judge_quality(make_docs(enumerate(texts))).collect():
        text = texts[row.doc_id] or ""
        found, lines = words(text), [line for line in text.split("\n") if words(line)]
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        covered = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(5)} if len(found) < 3000 else range(3000)
        failed = len(found) < 10 or 100 * len(covered) > 20 * len(found)
        counts = len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        assert row[1:7] == (*counts, failed), text[:80]
    assert judge_quality(make_docs([])).count() == 0


def test_boilerplate_of_one_source_empties_its_pages(make_docs):
    menu = "home shop cart help about terms press jobs blog log in register now"
    own = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    pages = [(k, f"{own(k, 4)}\n{menu}", None, "shop") for k in range(30)]
    rich = [(100 + k, f"{own(k, 40)}\n{menu}", None, "shop") for k in range(30)]
    other = [(200, f"{own(9, 4)}\n{menu}", None, "blog")]
    copies = [(300 + k, f"{own(500, 30)}\n{own(501, 30)}", None, "shop") for k in range(60)]
    kept = {r.doc_id: r.kept for r in judge_quality(make_docs(pages + rich + other + copies)).collect()}
    assert not any(kept[k] for k, *_ in pages)
    assert all(kept[k] for k, *_ in rich + other + copies)


def test_pages_that_are_almost_all_menu(make_docs):
    menu = "\n".join(" ".join(f"menu{line}x{k}" for k in range(10)) for line in range(6))
    kept = {r.doc_id: (r.kept, r.n_boilerplate_words) for r in judge_quality(make_docs([(k, f"{menu}\nown{k} text{k}", None, "shop") for k in range(200)])).collect()}
    assert kept == {k: (False, 60) for k in range(200)}


def test_boilerplate_verdicts_compare_with_plain_counts(make_docs):
    rng = random.Random(6)
    lines = [" ".join(f"w{k}x{j}" for j in range(rng.randint(1, 8))) for k in range(60)]
    texts = ["\n".join([*rng.choices(lines, weights=[1 / (k + 1) for k in range(60)], k=rng.randint(1, 6)), f"own{k % 900} words"]) for k in range(1000)]
    hosts = [rng.choice(["a", "b", None]) for _ in texts]
    found = {r.doc_id: r for r in judge_quality(make_docs([(k, t, None, h) for k, (t, h) in enumerate(zip(texts, hosts))]), max_pages=30).collect()}
    distinct = set(zip(hosts, texts))
    pages = Counter((h, line) for h, t in distinct for line in set(t.split("\n")))
    for k, (text, host) in enumerate(zip(texts, hosts)):
        lost = sum(len(line.split()) for line in text.split("\n") if pages[host, line] > 30)
        row = found[k]
        assert row.n_boilerplate_words == lost
        assert row.kept == (not row.base_failed and 100 * (row.n_words - lost) >= 30 * row.n_words)


def test_boilerplate_of_several_lines(make_docs):
    header = "home shop cart help about terms press jobs"
    footer = "blog log in register now\nall prices include tax and shipping"
    own = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    pages = [(k, f"{header}\n{own(k, 5)}\n{footer}", None, "shop") for k in range(30)]
    rich = [(100 + k, f"{header}\n{own(100 + k, 40)}\n{footer}", None, "shop") for k in range(30)]
    rows = {r.doc_id: r for r in judge_quality(make_docs(pages + rich)).collect()}
    assert {r.n_boilerplate_words for r in rows.values()} == {19}
    assert [k for k in sorted(rows) if rows[k].kept] == [k for k, *_ in rich]


def test_languages_of_held_out_documents(spark, make_docs):
    docs = documents(spark, small_tables())
    held_out = F.col("doc_id") % 5 == 0
    model = learn_languages(docs.where(~held_out))
    right = predict_language(docs.where(held_out), model).join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    rows = {r.doc_id: r for r in predict_language(make_docs(enumerate([*ODD_TEXTS, "ñ", "12 34"])), model).collect()}
    assert {k for k, r in rows.items() if r.lang_pred == "und"} == {0, 1, 2, 3, 14, 15, 17}
    assert all(0 <= r.score <= 1 for r in rows.values())
    unknown = predict_language(make_docs([(1, "text")]), learn_languages(make_docs([(1, "text")])))
    assert [tuple(r) for r in unknown.collect()] == [(1, "und", 0.0, True)]
    only = predict_language(make_docs([(1, "text")]), learn_languages(make_docs([(1, "text", "en")])))
    assert only.first().lang_pred == "en"


def test_model_scores_beat_word_counts(spark, make_docs):
    docs = documents(spark, small_tables()).select("doc_id", "text").union(make_docs([(-k - 1, t) for k, t in enumerate(ODD_TEXTS)]).select("doc_id", "text"))
    texts = {r.doc_id: words(lower(r.text)) for r in docs.collect()}
    held_out = lambda doc_id: doc_id % 7 == 2
    counts = Counter(w for doc_id, found in texts.items() if not held_out(doc_id) for w in [*found, "<end>"])
    total, kinds = sum(counts.values()), len(counts)
    rows = score_documents(docs, F.expr("pmod(doc_id, 7) = 2")).collect()
    for row in rows:
        found = [*texts[row.doc_id], "<end>"]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in found)
        assert row[1:5] == (held_out(row.doc_id), len(found), sum(counts[w] > 0 for w in found), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert score_documents(make_docs([]), F.lit(False)).count() == 0
    assert score_documents(make_docs([(1, "new words")]), F.lit(True)).first().n_known == 0
