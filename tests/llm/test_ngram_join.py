"""Groups of near-copies against all pairs, compared in plain Python."""

import random

import numpy as np
import pytest
from oddrows import DOCUMENTS, ODD, documents
from pyspark.sql import functions as F

from spotgrid.llm.ngram_join import ngram_components, one_of_each_group
from spotgrid.llm.shingles import rare_member_keys


def shingles(text, size):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size, percent):
    sets = [(i, shingles(text, size)) for i, text in rows]
    group = {i: i for i, _ in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, one) in enumerate(sets):
        for j, two in sets[:k]:
            if one and two and 100 * len(one & two) >= percent * len(one | two):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (len(one), top(i)) for i, one in sets}


def texts(count):
    """Texts with chains of ever more edited copies, around the threshold."""
    draw = random.Random(3)
    out = []
    for _ in range(count):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([3, 6, 20, 60, 200]))]
        out.append(" ".join(words))
        for _ in range(draw.randrange(5)):
            for _ in range(draw.randrange(1 + len(words) // 30 + 1)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(3000)}"
            out.append(" ".join(words).title() if draw.random() < 0.3 else " ".join(words))
    return out


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    rows = documents(spark, texts(60)).withColumns({"first": F.lit(1), "tile": F.lit("x"), "n_shingles": F.lit("x")})
    found = ngram_components(rows, words, percent).collect()
    known = {(r.doc_id, r.text) for r in rows.collect()}
    expected = components([(i, t) for i, t in known if i is not None], words, percent)
    assert len(found) == rows.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def filled_templates(count, own):
    """Texts that share 90 words and have ``own`` words of their own; every 50th also has a near-copy."""
    draw = random.Random(own)
    shared = [f"t{i}" for i in range(90)]
    out = []
    for i in range(count):
        words = shared + [f"d{i}x{draw.randrange(10**6)}" for _ in range(own)]
        out.append(" ".join(words))
        if i % 50 == 0:
            out.append(" ".join([*words[:-1], "changed"]))
    return out


@pytest.mark.parametrize("own", [9, 14])
def test_crowds_of_one_template_keep_their_links(spark, own):
    rows = documents(spark, filled_templates(700, own), odd=False)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(rows, 4, 85).collect()}
    assert found == components([(r.doc_id, r.text) for r in rows.collect()], 4, 85)
    assert len({c for _, c in found.values()}) == 700


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_rare_member(percent):
    draw = np.random.default_rng(5)
    counts = draw.integers(0, 9, 1 << 10)
    for _ in range(2000):
        pool = draw.integers(0, 1 << 63, draw.integers(1, 300), np.uint64)
        one, two = (np.unique(pool[draw.random(len(pool)) < 0.93]) for _ in range(2))
        shared = len(np.intersect1d(one, two))
        if len(one) and len(two) and 100 * shared >= percent * (len(one) + len(two) - shared):
            keys = [{(int(k) >> 2, int(k) & 3) for k in rare_member_keys(x, counts, percent)} for x in (one, two)]
            assert any((key, {0: 0, 1: 2, 2: 1}[role]) in keys[1] for key, role in keys[0])


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = documents(spark, [text, text, text + " more", "quite another text with seven words"])
    kept = one_of_each_group(rows)
    assert kept.columns == rows.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({0, 3} | {i for i, *_ in ODD if i is not None})
    assert ids.count(None) == 1


def test_rows_that_share_an_id_go_only_with_their_own_text(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(50)) for c in "vw")
    rows = [(1, one), (2, one + " more"), (2, two), (3, two), (4, "quite another text"), (4, "quite another text")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, one), (2, two), (4, "quite another text")]


def test_empty_table(spark):
    assert ngram_components(spark.createDataFrame([], DOCUMENTS)).collect() == []
