"""The corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from warehouse_kit.llm import exactdedup, jobs, langid, linking, lines, mixing, neardup, packing, quotes, sharding, shingles, topk, warc
from warehouse_kit.llm.tokens import WordEncoder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, kept string, _key string"
WORDS = "the of and a to in is it that was for on are with as his they at be this".split()


def docs(spark, texts, langs=itertools.repeat("en")):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, l, f"s{i % 3}", len(t or ""), "x", "y", "z") for i, (t, l) in enumerate(zip(texts, langs))], DOCS)


@pytest.fixture(scope="module")
def prose():
    """Random texts with exact copies, near copies, empty and NULL texts, and a long one."""
    rng = random.Random(7)
    texts = ["\n".join(" ".join(rng.choices(WORDS, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    for t in texts[:20]:
        words = t.split(" ")
        words[len(words) // 2] = "changed"
        texts += [t, " ".join(words), t.upper() + " "]
    return texts + [None, "", " \n ", None, "one", "ONE", "x" * 50_000, " ".join(rng.choices(WORDS, k=20_000))]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def components(n, links):
    root = list(range(n))
    for _ in range(n):
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            return root
    return root


def test_every_operator_takes_an_empty_table(spark, tokenizer):
    none = docs(spark, []).drop("_key")
    model = langid.learn_languages(none, "text", "lang")
    results = [
        sharding.assign_shards(none, "doc_id", "text", [1.0, 2.0]),
        exactdedup.exact_duplicates(none, "doc_id", "text"),
        neardup.near_duplicates(none, "doc_id", "text"),
        lines.repeated_lines(none, "doc_id", "text"),
        lines.drop_repeated_lines(none, "doc_id", "text"),
        packing.pack_documents(none, "doc_id", "text", tokenizer),
        mixing.mix_to_targets(none, "doc_id", "text", {"source": F.col("source")}),
        langid.identify_languages(none, "text", model, {"doc_id": F.col("doc_id")}),
        quotes.rebuild_conversations(none, "doc_id", "source", "n_chars", "lang", "text"),
        topk.top_inner_products(none.withColumn("v", F.array(F.lit(1.0))), "doc_id", "v", "id % 2 = 0", 3),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_shards_are_weighted_gapless_and_stable_under_growth(spark, prose):
    rows = sharding.assign_shards(spark.range(4000).withColumn("text", F.lit("é")), "id", "text", [1.0, 1.0, 2.0]).collect()
    sizes = [sum(r.shard == s for r in rows) for s in range(3)]
    assert abs(sizes[2] - 2000) < 200 and abs(sizes[0] - 1000) < 150
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s])) for s in range(3))
    assert all(r.grown_shard in (r.shard, 3) for r in rows) and any(r.grown_shard == 3 for r in rows)
    for r in sharding.assign_shards(docs(spark, prose), "doc_id", "text", [1.0] * 4).collect():
        data = (prose[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    hot = spark.createDataFrame([(None, "a")] * 50, "k string, text string")
    placed = sharding.assign_shards(hot, "k", "text", [1.0] * 4).collect()
    assert len({r.shard for r in placed}) == 1 and sorted(r.slot for r in placed) == list(range(50))


def test_exact_copies_match_grouping_by_text(spark, prose):
    texts = prose + ["same text"] * 300 + ["sametext  "]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append(i)
    expected = set()
    for plain, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        expected |= {(i, keep, len(ids), i == keep, hashlib.sha256(plain.encode()).hexdigest()) for i in ids}
    # Many ranges, so that the large group lies across several.
    found = exactdedup.exact_duplicates(docs(spark, texts).repartition(7), "doc_id", "text")
    assert {tuple(r) for r in found.collect()} == expected


def test_exact_copies_with_repeated_and_missing_keys_keep_one_row(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "k bigint, text string")
    found = exactdedup.exact_duplicates(rows, "k", "text").collect()
    assert sorted((r.group_size, r.kept, r.keep_id) for r in found if r.group_size == 3) == [(3, False, 1), (3, False, 1), (3, True, 1)]
    assert [r.kept for r in found if r.group_size == 1] == [True]


def shingle_set(text, width=5):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_near_copies_match_all_pairs(spark, prose):
    sets = [shingle_set(t) for t in prose]
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = components(len(sets), links)
    found = neardup.near_duplicates(docs(spark, prose), "doc_id", "text").collect()
    assert {tuple(r) for r in found} == {(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert any(root[i] != i for i in range(len(sets)))


def test_near_copies_are_found_across_the_blocks_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 4)
    base = [f"w{i}" for i in range(80)]
    texts = [" ".join([*base[:k], f"n{k}", *base[k + 1 :]]) for k in range(0, 80, 3)]
    sets = [shingle_set(t) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = neardup.near_duplicates(docs(spark, texts), "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(components(len(sets), links)))


def test_signatures_estimate_similarity_and_merge(spark):
    rng = np.random.default_rng(3)
    common, a, b = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (600, 200, 200))
    x, y = np.r_[common, a], np.r_[common, b]
    ranks = shingles.signatures([x, y, x[::-1].copy(), x[:3]], 200)
    assert abs((ranks[0] == ranks[1]).mean() - 0.6) < 0.12 and (ranks[0] == ranks[2]).all() and np.isfinite(ranks[3]).all()


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_edit_distance_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(2))
        for edits in range(4):
            assert lines.within_edits(a, b, edits) == (edit_distance(a, b) <= edits), (a, b, edits)


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdefgh é", k=rng.randint(18, 40))) for _ in range(40)]
    changed = []
    for line in base:
        for edits in (1, 2, 3):
            new = list(line)
            for _ in range(edits):
                at = rng.randrange(len(new))
                new[at : at + 1] = rng.choice([[], ["x"], [new[at], "y"]])
            changed.append("".join(new))
    texts = ["\n".join(rng.choices(base + changed + ["short", ""], k=6)) for _ in range(60)] + [None, "", "\n"]
    seen = [(i, n, line) for i, t in enumerate(texts) if t is not None for n, line in enumerate(t.split("\n"))]
    long = [k for k, (_, _, line) in enumerate(seen) if len(line) >= 20]
    links = [(a, b) for a, b in itertools.combinations(long, 2) if abs(len(seen[a][2]) - len(seen[b][2])) <= 2 and edit_distance(seen[a][2], seen[b][2]) <= 2]
    first = {}
    links += [(first.setdefault(line, k), k) for k, (_, _, line) in enumerate(seen) if len(line) < 20]
    root = components(len(seen), links)
    expected = {(i, n, *seen[root[k]][:2], root[k] == k) for k, (i, n, _) in enumerate(seen)}
    table = docs(spark, texts)
    assert {tuple(r) for r in lines.repeated_lines(table, "doc_id", "text").collect()} == expected

    kept = {}
    for i, n, _, _, stays in sorted(expected):
        line = texts[i].split("\n")[n]
        # Short repeats are reported, but stay in the texts.
        kept.setdefault(i, []).extend([line] * (stays or len(line) < 20))
    dropped = {i for i, n, _, _, stays in expected if not stays and len(texts[i].split("\n")[n]) >= 20}
    want = {i: "\n".join(x) for i, x in kept.items() if i not in dropped or "".join(x).strip()}
    result = lines.drop_repeated_lines(table, "doc_id", "text")
    assert result.columns == table.columns
    assert {r.doc_id: r.text for r in result.collect()} == want | {60: None}


def test_a_line_has_few_segment_keys():
    rng = random.Random(12)
    texts = ["".join(rng.choices("abcdefgh ", k=n)) for n in range(20, 320)]
    keys, probes, owners = lines.segment_keys(texts, 2)
    assert len(keys) == len(probes) == len(owners) <= 7 * len(texts)
    assert set(owners.tolist()) == set(range(len(texts)))


def test_rows_are_sifted_without_a_shuffle(spark):
    rows, ids = spark.range(5000), spark.range(0, 5000, 50)
    some, rest = linking.sift(rows, F.col("id"), ids)
    some, rest = [r.id for r in some.collect()], [r.id for r in rest.collect()]
    assert sorted(some + rest) == list(range(5000))
    assert set(range(0, 5000, 50)) <= set(some) and len(some) < 1000
    some, rest = linking.sift(rows, F.col("id"), ids.where("id < 0"), F.col("id") < 3)
    assert sorted(r.id for r in some.collect()) == [0, 1, 2] and rest.count() == 4997


def test_texts_without_repeated_lines_stay_where_they_are(spark, capsys):
    table = docs(spark, [f"line {i} of a text that nobody repeats {i * 7919}" for i in range(50)])
    lines.drop_repeated_lines(table, "doc_id", "text").explain()
    assert "LeftAnti" in capsys.readouterr().out


def test_languages_are_told_apart_and_mixtures_seen(spark):
    rng = random.Random(4)
    words = {"xx": ["kato", "miru", "sano", "teki", "hoshi"], "yy": ["brünn", "schalt", "gruft", "kelch", "zwirn"]}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(say(lang, 30), lang) for lang in ("xx", "yy") for _ in range(40)]
    table = docs(spark, [t for t, _ in rows] + ["lost", None], [*(l for _, l in rows), None, "xx"])
    model = langid.learn_languages(table, "text", "lang")
    asked = docs(spark, [say("xx", 9), say("yy", 9).upper(), say("xx", 60) + " " + say("yy", 40), None, "", "12 !?"])
    found = {r.doc_id: r for r in langid.identify_languages(asked, "text", model, {"doc_id": F.col("doc_id")}).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["xx", "yy", "xx", "und", "und", "und"]
    assert found[2].shares["yy"] == pytest.approx(0.4, abs=0.05) and len(found[0].shares) == 1
    assert all(0 <= r.score <= 1 for r in found.values())


def test_top_products_match_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_NUMBERS", 64)
    monkeypatch.setattr(topk, "QUERIES", 3)
    rng = random.Random(5)
    vectors = [[rng.choice([-1.0, 0.0, 0.5, 1.0, 2.0]) * (1 + i % 4) for _ in range(8)] for i in range(90)] + [[0.0] * 8, [1.0] * 3]
    odd = [None, [], [1.0, None], [float("nan")] * 8, [float("inf")] * 8]
    table = spark.createDataFrame(list(enumerate(vectors + odd)) + [(None, [1.0] * 8)], "vec_id bigint, v array<float>")
    whole = [np.pad(np.floor(64 * np.array(v)), (0, 8 - len(v))) for v in vectors]
    expected = set()
    for q in range(0, len(vectors), 5):
        best = sorted((-int(whole[q] @ x), i) for i, x in enumerate(whole) if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in topk.top_inner_products(table, "vec_id", "v", "id % 5 = 0", 7).collect()} == expected


def test_archives_return_every_page_byte_for_byte(spark, tmp_path):
    tricky = ["", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "\r\n\r\n", "ends\r\n", "\r\r\n\r\n\r", "é" * 700, "x" * 999]
    pages = [(i, f"http://h/{i}", t) for i, t in enumerate([*tricky, "é" * 700, "é" * 700, None])] + [(50, None, "no address"), (51, "a b\r\nX: 1", "odd address")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_captures(table, "page_id", "url", "html", str(tmp_path / "w"), "2025-01-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).collect()
    found = {int(dict(c.metadata.fields)["capture"]): c for c in captures}
    assert len(captures) == len(pages) and all(c.request.record_type == "request" for c in captures)
    for i, _, html in pages:
        data, response = (html or "").encode(), found[i].response
        assert (response.payload_bytes, response.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        if response.record_type == "response":
            assert bytes(response.payload) == data
    assert {i for i, c in found.items() if c.response.record_type == "revisit"} == {5, 7}
    assert found[5].response.refers_to == found[8].response.record_id


def test_archived_pages_may_lack_an_id(spark, tmp_path):
    pages = [(1, "u", "x" * 2000), (None, "u", "x" * 2000), (None, "u", "y" * 2000), (3, "u", None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    assert found == {(1, 2000, "response", None), (None, 2000, "revisit", 1), (None, 2000, "response", None), (3, 0, "response", None)}


def test_word_encoder_equals_the_tokenizer(tokenizer):
    rng, encoder = random.Random(6), WordEncoder(tokenizer)
    texts = ["", " ", "Don't. a.b, ,, İ, ΣΑΣ ΟΔΟΣ. 漢字。 x\x1cy <|endoftext|>"]
    texts += ["".join(rng.choices("aAb.,' \n\tÉéΣσİ1２́漢ß\x1c　", k=rng.randrange(50))) for _ in range(500)]
    ids, lengths = encoder.encode(pa.array(texts))
    parts = np.split(ids, np.cumsum(lengths)[:-1])
    assert [p.tolist() for p in parts] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_pieces_cover_every_token_once(spark, prose, tokenizer):
    encode = WordEncoder(tokenizer).tokenizer.encode
    ids = [np.array([*encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in prose]
    rows = packing.pack_documents(docs(spark, prose), "doc_id", "text", tokenizer, room=256).collect()
    for i, own in enumerate(ids):
        pieces = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows if r.doc_id == i)
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces])[:-1].tolist() and sum(p[1] for p in pieces) == len(own)
        assert all(zlib.crc32(own[s : s + n].tobytes()) == c and total == len(own) for s, n, c, total in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sorted(sequences) == list(range(len(sequences))) and max(sequences.values()) <= 256


def test_cutting_patterns_come_close_to_the_least_number():
    # Pieces cut from 3000 full sequences fit into 3000 again.
    rng = np.random.default_rng(8)
    cuts = [np.diff([0, *np.sort(rng.choice(np.arange(1, 64), rng.integers(1, 6), replace=False)), 64]) for _ in range(3000)]
    sizes, demand = np.unique(np.concatenate(cuts), return_counts=True)
    plan = packing.cutting_patterns(sizes, demand.astype(float), 64)
    assert (sum(p * n for p, n in plan) == demand).all() and all(p @ sizes <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 3020


def test_raking_meets_all_marginals(spark):
    rng = random.Random(9)
    cells = spark.createDataFrame([(a, b, rng.randint(1, 1000)) for a in ("x", "y", None) for b in ("p", "q", "r")], "a string, b string, tokens bigint")
    raked = mixing.rake(mixing.smoothed_shares(cells, ["a", "b"], 0.5), ["a", "b"]).toPandas()
    for name in ("a", "b"):
        for _, rows in raked.groupby(name, dropna=False):
            assert rows.raked.sum() / raked.raked.sum() == pytest.approx(rows[f"_target_{name}"].iloc[0], rel=2e-3)


def test_mixture_draws_by_chance_and_returns_rows_whole(spark, prose):
    table = docs(spark, prose * 5)
    drawn = mixing.mix_to_targets(table, "doc_id", "text", {"source": F.col("source"), "lang": F.col("lang")}).collect()
    assert len(drawn) == 5 * len(prose) and all(r.row.text == (prose * 5)[r.row.doc_id] for r in drawn)
    assert max(r.probability for r in drawn) <= 1
    assert sum(r.probability * r.tokens for r in drawn) == pytest.approx(0.8 * sum(r.tokens for r in drawn), rel=2e-3)
    assert sum(r.kept for r in drawn) == pytest.approx(sum(r.probability for r in drawn), rel=0.15)


def test_a_tiny_cell_does_not_shrink_the_mixture(spark):
    rows = [(i, "some words of text " * 20, "en" if i % 4 else "de", f"s{i % 3}") for i in range(600)] + [(600, "three rare words", "xx", "new"), (601, "", "yy", "none")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    drawn = {r.row.doc_id: r for r in mixing.mix_to_targets(table, "doc_id", "text", {"source": F.col("source"), "lang": F.col("lang")}).collect()}
    assert drawn[600].probability == pytest.approx(1, abs=2e-3)
    assert sum(r.probability for r in drawn.values()) == pytest.approx(0.8 * 601, rel=5e-3)
    assert drawn[0].probability > drawn[1].probability


def test_conversations_are_rebuilt_from_quotes(spark):
    # Made-up mail: a question, an answer, a reply that quotes both, and one whose parent is lost.
    mail = [
        ("m1", "c", 1, "user", "How are\nyou?"),
        ("m2", "c", 2, "assistant", "Fine.\n> How are\n> you?"),
        ("m3", "c", 3, "user", "Good to hear.\n> FINE.\n>> How are you?"),
        ("m4", "c", 4, "user", "Me too.\n> never sent\n>> Fine."),
        ("m5", "c", 5, "user", None),
        ("m6", "d", 6, "user", "Elsewhere\n> Fine."),
        (None, "c", 7, "user", "No id\n> Fine."),
    ]
    found = quotes.rebuild_conversations(spark.createDataFrame(mail, "id string, box string, at int, role string, text string"), "id", "box", "at", "role", "text")
    rows = {r.message_id: (r.thread_id, r.position, r.reply_to, r.depth, r.text) for r in found.collect()}
    assert rows["m1"] == ("m1", 0, None, 0, "How are\nyou?")
    assert rows["m2"] == ("m1", 1, "m1", 1, "Fine.")
    assert rows["m3"] == ("m1", 2, "m2", 2, "Good to hear.")
    assert rows["m4"] == ("m1", 3, "m2", 2, "Me too.\n> never sent")
    assert rows["m5"][:4] == ("m5", 0, None, 0) and rows["m6"][:4] == ("m6", 0, None, 0) and rows[None][0] is None


def test_messages_sent_again_under_their_id_end_in_no_loop(spark):
    # Made-up mail: "a" quotes its own first version later on, and "b" and "c" answer each other.
    mail = [
        ("a", 1, "First words"), ("a", 4, "Second words\n> First words"),
        ("b", 2, "Asking\n> First words"), ("c", 3, "Answering\n> Asking"), ("b", 5, "Asking again\n> Answering"),
    ]
    table = spark.createDataFrame(mail, "id string, at int, text string").withColumn("box", F.lit(1))
    found = quotes.rebuild_conversations(table, "id", "box", "at", "id", "text").orderBy("position").collect()
    assert [(r.thread_id, r.message_id, r.depth, r.text) for r in found] == [
        ("a", "a", 0, "First words"), ("a", "b", 1, "Asking"), ("a", "c", 2, "Answering"), ("a", "a", 0, "Second words"), ("a", "b", 1, "Asking again")
    ]


def test_parts_of_messages_are_found_and_other_marked_lines_stay(spark):
    # Made-up mail: trimmed quotes, greetings that others used first, and code behind marks.
    mail = [
        ("a", 1, "Hi,\n\nthe red one\n\nBye"),
        ("b", 2, "Hi,\n\nthe blue one\nis better\n\nso I say\n\nBye"),
        ("c", 3, "> Hi,\n>\n> the blue one is better\nWhy?\n> Bye"),
        ("d", 4, "Run this:\n>>> print(1)\n> so I say\nand\n\nsee"),
    ]
    table = spark.createDataFrame(mail, "id string, at int, text string").withColumn("box", F.lit(1))
    found = {r.message_id: (r.reply_to, r.text) for r in quotes.rebuild_conversations(table, "id", "box", "at", "id", "text").collect()}
    assert found == {"a": (None, mail[0][2]), "b": (None, mail[1][2]), "c": ("b", "Why?"), "d": ("b", "Run this:\n>>> print(1)\nand\n\nsee")}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    assert dict(linking.connected_components(links).collect()) == dict.fromkeys(range(61), 0) | {100: 100, 101: 100}


def test_components_of_long_chains_and_text_ids(spark, monkeypatch):
    monkeypatch.setattr(linking, "CHUNK_LINKS", 7)
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 120) if i != 60] + [("n005", "n005"), ("n003", "n002")]
    found = dict(linking.connected_components(spark.createDataFrame(chain, "a string, b string").repartition(5)).collect())
    assert found == {f"n{i:03d}": "n000" if i <= 60 else "n061" for i in range(121)}
    assert linking.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
