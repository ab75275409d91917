"""Repeated lines against a comparison of every line with all earlier ones."""

import random

from oddrows import DOCUMENTS, documents
from pyspark.sql import functions as F

from spotgrid.llm.line_dedup import remove_repeated_lines


def near(a, b):
    """At most one word replaced, added or left out."""
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def without_repeats(rows):
    firsts, out = {}, {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = tuple(w for w in line.lower().split(" ") if w)
            goes = words in firsts or any(near(words, x) for x in firsts)
            if "".join(words).strip():
                firsts[words] = True
            kept += [] if goes else [line]
        out[doc_id] = "\n".join(kept)
    return out


def test_lines_equal_those_of_all_comparisons(spark):
    draw = random.Random(4)
    lines = [" ".join(f"w{draw.randrange(40)}" for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 15]))) for _ in range(60)]
    texts = []
    for _ in range(80):
        own = []
        for _ in range(draw.randrange(1, 8)):
            words = draw.choice(lines).split(" ")
            for _ in range(draw.choice([0, 0, 1, 1, 2])):
                at = draw.randrange(len(words) + 1)
                words[at : at + draw.randrange(2)] = draw.choice([[], ["new"], [f"w{draw.randrange(40)}"]])
            own.append(draw.choice([" ", "  "]).join(words))
        texts.append("\n".join(own))
    rows = documents(spark, texts).withColumns({"line": F.lit(1), "hash": F.lit(2), "n_removed": F.lit("mine")})
    found = remove_repeated_lines(rows)
    assert sorted(found.columns) == sorted(rows.columns)
    found = found.collect()
    expected = without_repeats({(r.doc_id, r.text) for r in rows.collect() if r.doc_id is not None and r.text is not None})
    assert len(found) == rows.count()
    assert {r.doc_id: r.text for r in found if r.doc_id in expected} == expected
    assert [r.text for r in found if r.doc_id == 9001] == [None]
    assert all(r.n_removed > 0 or r.doc_id is None or r.text is None or r.text == texts[r.doc_id] for r in found if (r.doc_id or 0) < 9000)


def test_equal_lines_go_whatever_their_length_and_blank_lines_stay(spark):
    lines = ["Read more", "}", "\u4eca\u65e5\u306f\u3044\u3044\u5929\u6c17\u3067\u3059\u306d", "a\tb\tc\td", "https://example.com/a/long/path"]
    blank = ["", "  ", "\t", "\r", "\u3000"]
    texts = ["\n".join([*lines, *blank]), "\n".join([*blank, *lines, "own"])]
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(documents(spark, texts, odd=False)).collect()}
    assert found == {0: (texts[0], 0), 1: ("\n".join([*blank, "own"]), len(lines))}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], DOCUMENTS)).collect() == []
