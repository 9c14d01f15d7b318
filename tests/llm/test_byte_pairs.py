"""Token encoding against the tiktoken library, and the round trip."""

import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from eventlens.llm.byte_pairs import SHORT_WORD, SPLIT_PATTERN, decoded, encode_texts, merge_bytes, read_ranks

TEXTS = [None, "", "a" * 3000, " " * 900 + "x", "it's \x1c a\x85b　   don't\r\n\r\n  12³ ½", "😀😀 日本語 \x00 ", "xy" * 700 + "\x1c\x1f  " * 90, "plain words, plain words. Plain"]


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_tiktoken_and_decode_back(spark, ranks):
    model = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(7, TEXTS[7], 0)], "doc_id long, text string, ids int").repartition(2)
    rows = encode_texts(docs, ranks).withColumn("back", decoded(F.col("ids"), ranks)).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.ids == model.encode_ordinary(TEXTS[row.doc_id] or "")
        assert bytes(row.back) == (TEXTS[row.doc_id] or "").encode()
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_short_and_long_words_merge_by_the_same_rule(ranks):
    model = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = "thonlyingereatndaaaa" * 10  # made up for the test
    for size in [1, 2, 3, 7, 20, SHORT_WORD - 1, SHORT_WORD, SHORT_WORD + 1, 150]:
        for start in range(20):
            word = letters[start : start + size]
            assert merge_bytes(word.encode(), ranks) == model.encode_ordinary(word)


def test_plan_texts_do_not_grow_with_the_vocabulary(spark):
    tokens = [bytes([i]) for i in range(256)] + [b"%05d" % i for i in range(20_000)]  # made up for the test
    docs = spark.createDataFrame([(1, "some plain words")], "doc_id long, text string")
    encode_texts(docs, {token: rank for rank, token in enumerate(tokens)})
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList(0, 1 << 20)
    assert max(len(runs.apply(i).physicalPlanDescription()) for i in range(max(0, runs.size() - 3), runs.size())) < 100_000
