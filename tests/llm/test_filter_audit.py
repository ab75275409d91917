"""The filter audit against a chain of filters that is run document by document."""

import random
import re
from itertools import permutations

from oddrows import documents
from pyspark.sql import functions as F

from spotgrid.llm.filter_audit import audit_filters, shapley_weights, text_filters

LABELS = "doc_id long, quality int, toxic int"


def failing(text):
    """Which of the filters A to D a text fails."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(
        letter
        for letter, failed in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text),
        }.items()
        if failed
    )


def audited(rows, labels, filters="ABCDE"):
    """``rows`` are (id, text, part). Runs every order on the documents themselves."""
    texts, judged = set(), []
    for doc_id, text, part in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        judged.append((part or "", failing(text or "") + "E" * ((text or "") in texts), *labels.get(doc_id, (False, False))))
        texts.add(text or "")
    out = {}
    for part in {r[0] for r in judged}:
        mine, total, steps = [r for r in judged if r[0] == part], dict.fromkeys(filters, 0), []
        for order in permutations(filters):
            left, gone = mine, []
            for step, letter in enumerate(order, 1):
                removed = [r for r in left if letter in r[1]]
                redundant = sum(letter in r[1] for r in gone)
                left, gone = [r for r in left if letter not in r[1]], gone + removed
                total[letter] += len(removed)
                counts = len(left), len(removed), redundant, sum(r[1] == letter for r in mine), sum(r[2] for r in removed), sum(r[3] for r in removed)
                steps.append(((part, "".join(order), step), counts, letter))
        out |= {key: (*counts, total[letter]) for key, counts, letter in steps}
    return out


def test_steps_and_shares_equal_those_of_running_every_order(spark):
    draw = random.Random(3)
    word = lambda: draw.choice(["a", "of", "Tree", "LOUD", "x#1", "näive", "𝒳"]) + draw.choice(["", str(draw.randrange(400))])
    texts = [" ".join(word() for _ in range(draw.choice([3, 199, 200, 260]))) for _ in range(60)]
    texts += ["\t".join(["calm words", "sea"] * n) for n in (99, 100, 150)] + draw.choices(texts, k=40)
    frame = documents(spark, texts).withColumn("part", F.lit("clashes"))
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 110, 2)]
    found = audit_filters(frame, spark.createDataFrame(labels, LABELS), text_filters(F.col("text"))).collect()
    rows = [(r.doc_id, r.text, r.source) for r in frame.collect()]
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == audited(rows, {i: (q == 1, t == 1) for i, q, t in labels})
    assert len(found) == 600 * len({r.part for r in found})


def test_one_text_everywhere_and_no_text_at_all(spark):
    nothing = spark.createDataFrame([], LABELS)
    frame = documents(spark, ["the same words"] * 500, odd=False)
    found = audit_filters(frame, nothing, {"A": F.length("text") < 3})
    assert {(r.part, r.kept) for r in found.where("step = 2").collect()} == {("src0", 1), ("src1", 0), ("src2", 0)}
    assert audit_filters(frame.limit(0), nothing, text_filters(F.col("text"))).collect() == []


def test_shares_weigh_a_member_by_its_place_in_all_orders():
    """Two filters: half of what one removes first, and half of what it adds to the other."""
    assert shapley_weights(2) == ((0, 1, -1, 1), (0, -1, 1, 1))
    assert shapley_weights(1) == ((0, 1),)
