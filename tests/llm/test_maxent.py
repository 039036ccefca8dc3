"""The language model against plain counts, its own sum of probabilities, and texts it never saw."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from warehouse_kit.llm import maxent


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w] + [""]


def scores(df, trained):
    model = maxent.learn_language_model(df.where(trained), "text")
    return maxent.score_texts(df, "text", model, {"doc_id": F.col("doc_id")}).collect()


def test_count_scores_equal_plain_counts_on_odd_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "ONE one", "\xa0x", "y" * 5000, "Y" * 5000, "é\x0bÉ é", "tail ", " head"]
    texts += [" ".join(rng.choices(["the", "of", "And", "x1", "x2.", "zé"], k=rng.randint(1, 60))) for _ in range(150)]
    rows = [(i, t, 1, "k") for i, t in enumerate(texts + texts[:5])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, n bigint, word string").repartition(4)
    found = {r.doc_id: r for r in scores(df, "doc_id % 3 > 0")}
    seen = Counter(w for i, t, *_ in rows if i % 3 for w in words(t))
    total, types = sum(seen.values()), len(seen)
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words(text))
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words(text)), sum(w in seen for w in words(text)), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}{c}" for a in "abcdefgh" for b in "stuvwxyz" for c in "aeiou"]
    texts = [(i, " ".join(rng.choices(vocabulary, k=40))) for i in range(60)]
    df = spark.createDataFrame(texts, "doc_id bigint, text string")
    model = maxent.learn_language_model(df, "text")
    known = [r.word for r in model.counts.collect()]
    counts = {bytes(r.word): r.n for r in model.counts.collect()}
    classes = maxent._class_finder(model)(pa.array([bytes(w) for w in known], pa.binary()))
    context = maxent.features(np.array([3, 50, 7]), np.array([0, 3]))[:, 2:]
    shares = np.exp(maxent.log_shares(model.weights, context)[0].astype(float))
    within = np.array([counts[bytes(w)] + 0.5 for w in known]) / 10 ** model.class_sizes[classes]
    unseen = 0.5 / 10**model.class_sizes
    assert math.isclose((shares[classes] * within).sum() + (shares * unseen).sum(), 1, rel_tol=1e-5)


def test_context_helps_on_texts_that_were_not_learned(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").repartition(4)
    held = [r for r in scores(df, "doc_id % 5 <> 1") if r.doc_id % 5 == 1]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.2


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    assert [(r.n_known, r.train_tokens, r.base_score) for r in scores(df, "false")] == [(0, 0, 0.0)] * 2
    assert scores(df.limit(0), "true") == []
