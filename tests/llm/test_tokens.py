"""The encoder against the tokenizers library, on texts made up for the test."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfold.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return tokens.Vocabulary(file.read())


def texts():
    rng = random.Random(4)
    letters = "abcdefgh'st rel \t\n.!<|>0123éÉß😀漢字İ́\x1c\x85 "
    return ["", " \n", "Hello <|endoftext|>x don't stop", "ÅÅ ½² ﬁ ΑΣ", "the" * 9000, "é=" * 3000,
            *["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(300)]]


def test_equals_library(library, vocabulary):
    for text in texts():
        want = library.encode(text, add_special_tokens=False).ids
        packed = vocabulary.encode(text.encode())
        assert np.frombuffer(packed, "<u4").tolist() == want, text[:80]
        assert "".join(vocabulary.decode(packed)) == library.decode(want, skip_special_tokens=False)


def test_lookahead_is_enough_for_pieces_of_any_length(vocabulary):
    rng, encoder = random.Random(5), vocabulary.encoder
    window, encoder.window = encoder.window, encoder.lookahead + 40
    try:
        for letters in ("etaoin", "in", "a", "therand", "abcdefghijklmnopqrstuvwxyz"):
            word = "".join(rng.choice(letters) for _ in range(4000))
            parts = [t for at in range(0, 4000, 333) for t in encoder.feed(word[at:at + 333])]
            assert parts and len(encoder.open) <= encoder.window + 333
            assert parts + encoder.finish() == encoder.merge([encoder.symbols[c] for c in word[:-1]] + [encoder.last_symbols[word[-1]]])
    finally:
        encoder.window = window


def test_small_memory_changes_nothing(vocabulary, monkeypatch):
    want = [vocabulary.encode(t.encode()) for t in texts()]
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    monkeypatch.setattr(tokens, "SLICE", 50)
    assert [vocabulary.encode(t.encode()) for t in texts()] == want


def test_columns(spark, library):
    made = tokens.Tokens(spark, PATH)
    rows = spark.createDataFrame([(t,) for t in [*texts()[:40], None]], "text string")
    for row in rows.select("text", made.encode(F.col("text")).alias("n")).select("*", made.decode(F.col("n")).alias("back"), made.round_trip(F.col("text")).alias("both")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.n, "<u4").tolist() == ids and row.back == library.decode(ids, skip_special_tokens=False)
        assert (row.both.numbers, row.both.decoded) == (row.n, row.back)


def test_documents(spark, sf0001, library, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(None, "null id"), (-1, None), (-1, None)], docs.schema))
    docs.withColumn("numbers", F.lit("an extra column")).write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want.append((row.doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False).encode())))
    got = [tuple(r) for r in tokens.encoded_documents(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
