"""Texts cut for filling in the middle, against plain slicing."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from warehouse_kit.llm import middles


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in middles.MARKERS) or draws[2] % 100 >= 90:
        return key, n, "plain", None, None, text, text
    low, high = sorted(d % (n + 1) for d in draws[:2])
    prefix, middle, suffix = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    form, output = ("spm", suffix + prefix + middle) if draws[3] % 100 < 20 else ("psm", prefix + suffix + middle)
    return key, n, form, low, high - low, output, text


def test_cuts_and_rebuilt_texts_equal_slices(spark):
    rng = random.Random(1)
    texts = [None, "", "a", "<P>x", "é", "<", "a<", "日本語" * 20_000, "x" * 100_000, "a" * 3000 + "日" * 3000 + "é" * 3000, "same", "same"]
    texts += ["".join(rng.choices("aé日𝄞 <SPM>\n", k=rng.randint(0, 400))) for _ in range(1000)]
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, form string, output string")
    moved = middles.move_middles(rows, "doc_id", "text", {"doc_id": F.col("doc_id")})
    found = moved.withColumn("back", middles.original_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [expected(i, t) for i, t in enumerate(texts)]


def test_rows_without_a_key_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id bigint, text string")
    moved = middles.move_middles(rows, "doc_id", "text", {}).collect()
    assert moved[0] == moved[1] and moved[0].n == 9
    assert middles.move_middles(rows.limit(0), "doc_id", "text", {"t": F.col("text")}).count() == 0


def test_markers_that_could_overlap_are_refused(spark):
    with pytest.raises(ValueError):
        middles.move_middles(spark.range(1).withColumn("text", F.lit("a")), "id", "text", {}, markers=("<P>", "><S", "<M>"))


def test_index_is_exact_and_short_where_characters_are_alike():
    text = "plain " * 4000 + "日本" * 4000 + "é a" * 50 + "𝄞" * 500
    index = middles.RankIndex(np.frombuffer(text.encode(), np.uint8))
    places = np.cumsum([0] + [len(c.encode()) for c in text])
    assert (index.offsets(np.arange(len(text) + 1)) == places).all()
    assert len(index.first) < 40
