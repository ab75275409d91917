"""Token files and token counts against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pytest
from oddrows import DOCUMENTS, documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spotgrid.llm.encoder import TextEncoder
from spotgrid.llm.token_counts import EDITS, count_after_edits, count_tokens
from spotgrid.llm.token_files import read_token_files, token_file_digest, write_token_files
from spotgrid.sources.scratch import scratch_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def made_up(count, seed=6):
    draw = random.Random(seed)
    signs = ["a", "b", "the", "It's", "x1", "12", ",", ".", "ü", "𝒳", " ", " ", " ", "\n", "\t", "\r", "\xa0", "\x1c", "\u2028", "\u3000", "<|endoftext|>"]
    return ["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(count)]


def test_pieces_give_the_ids_of_whole_texts(encode):
    texts = made_up(3000)
    own = TextEncoder(FILE)
    assert [np.frombuffer(x, own.dtype).tolist() for x in own.encode(texts)] == [encode(x) for x in texts]


def test_token_files_round_trip(spark, encode):
    rows = documents(spark, made_up(200)).withColumns({"start": F.lit("x"), "shard": F.lit(1)})
    folder = scratch_dir(spark, "tokens")
    write_token_files(rows, folder, FILE, end_id=2, shards=5)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    lengths = [len(r.token_ids) // 4 for r in found]
    assert [r.start for r in found] == [sum(lengths[:i]) for i in range(len(found))]
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in rows.collect()), key=lambda i: -1 if i is None else i)
    ids = sorted((str(r.doc_id), np.frombuffer(r.token_ids, "<u4").tolist()) for r in found)
    assert ids == sorted((str(r.doc_id), [*encode(r.text), 2]) for r in rows.collect())


def test_digest_of_each_document(spark, encode):
    found = token_file_digest(documents(spark, ["one two", ""], odd=False), FILE).orderBy("doc_id").collect()
    ids = [[*encode("one two"), 2], [2]]
    assert [tuple(r) for r in found] == [
        (i, len(ids[0]) * i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)
    ]
    assert token_file_digest(spark.createDataFrame([], DOCUMENTS), FILE).collect() == []


def test_counts_after_edits(spark, encode):
    draw = random.Random(9)
    texts = [" ".join(made_up(draw.choice([1, 5, 40]), seed)) for seed in range(60)]
    edits = [[(draw.randrange(-1, 900), draw.randrange(0, 600), draw.choice(["", "new", " two words ", "\n"])) for _ in range(4)] for _ in texts]
    rows = documents(spark, texts).withColumn("tree", F.lit("mine"))
    given = spark.createDataFrame([*enumerate(edits), (9001, [(0, 5, "from null")]), (9002, [None, (5, 5, "from nothing")])], f"id long, edits {EDITS}")
    counted = count_tokens(rows.join(given, F.col("doc_id") == F.col("id"), "left").drop("id"), FILE)
    assert all(r.n_tokens == len(encode(r.text)) for r in counted.select("text", "n_tokens").collect())
    found = count_after_edits(counted, FILE).select("doc_id", "text", "n_tokens", "n_encoded").collect()
    assert len(found) == rows.count()
    assert all(r.n_tokens == len(encode(r.text)) for r in found)
    for r in found:
        if r.doc_id is not None and r.doc_id < len(texts):
            text = texts[r.doc_id]
            for at, removed, inserted in edits[r.doc_id]:
                at = min(max(at, 0), len(text))
                text = text[:at] + inserted + text[at + removed :]
            assert r.text == text
    assert {r.doc_id: r.text for r in found if r.doc_id in (9001, 9002)} == {9001: "from null", 9002: "from nothing"}
