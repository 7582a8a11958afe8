"""Text operators on small made-up documents, against direct restatements.

The documents hold the odd cases too: NULL ids and texts, empty and blank texts,
repeated rows, a long text, and extra columns named like the operators' own.
"""

import os
import random
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vellum.llm import (common, fingerprints, language_model, licenses, near_duplicates, packing, pieces,
                        quality, repeated_lines, token_files, tokens, vector_search)
from vellum.session import new_run_dir

RND = random.Random(3)
WORDS = ["".join(RND.choice("abcdeéß") for _ in range(RND.randint(1, 7))) for _ in range(300)]


def prose(n):
    return " ".join(RND.choice(WORDS) for _ in range(n))


BASE = [prose(RND.randint(30, 200)) for _ in range(40)]
TEXTS = [*BASE, BASE[0], BASE[0] + " end", BASE[1].upper(), "", None, " \n\t ", "one", "Two words",
         prose(20_000), "It's  <|endoftext|>\n\n x1 ▁ \U0001f600 ΣΣ \x1c.", "a" * 3000,
         "x<|endoftext|>y <|ENDOFTEXT|> z", "<|startoftext|> a", "<|EndOfText|>"]
ROWS = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1), (None, "no id", "x", 1)]
SCHEMA = "doc_id long, text string, fingerprint string, row int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_simhash(text):
    w = (text or "").encode().lower().split()
    runs = [w[i:i + 3] for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, docs, none):
    near = [(100 + i, t) for i, t in enumerate(w + " x" for w in BASE)]
    every = [(r[0], r[1]) for r in ROWS] + near
    prints = [plain_simhash(t) for _, t in every]
    group = list(range(len(every)))
    for _ in every:  # spread the smallest position over links until nothing changes
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        new = [min(a, b) for a, b in zip(group, new)]
        if new == group:
            break
        group = new
    ids = {g: min((i for (i, _), h in zip(every, group) if h == g and i is not None), default=None)
           for g in group}
    want = sorted((str(i), p, str(ids[g])) for (i, _), p, g in zip(every, prints, group))
    df = spark.createDataFrame(every, "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(df).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in rows) == want
    kept = near_duplicates.drop_near_duplicates(df).collect()
    assert len(kept) == len(set(group))
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_groups(none).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_find_exactly_the_close_pairs(radius):
    rng = np.random.default_rng(radius)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5)))
                      for _ in range(200)], dtype=np.uint64)
    prints, bucket = rng.choice(seeds, 200) ^ flips, np.sort(rng.integers(0, 5, 200))
    want = {(i, j) for i in range(200) for j in range(i + 1, 200) if bucket[i] == bucket[j]
            and int(prints[i] ^ prints[j]).bit_count() <= radius}
    assert set(near_duplicates.close_pairs(prints, bucket, radius)) == want


def test_quality_on_held_out_texts(spark, docs, none):
    rows = [(i, prose(60) if i % 2 else " ".join(w + "$$" for w in prose(60).split()), i % 2)
            for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(df, df.filter("doc_id < 400"))
    scored = quality.score_quality(df.filter("doc_id >= 400"), model).collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.keep_good(df, model).columns == df.columns
    untrained = quality.fit_quality(none, df.limit(0))
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}


def test_piece_ids_equal_the_library(docs, none):
    import sentencepiece
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.encode_pieces(docs.withColumn("copy", F.col("text")), path).collect()
    assert len(rows) == len(ROWS)
    assert all(r.ids == library.encode(r.copy or "") for r in rows)
    assert pieces.round_trip_digest(none, path).collect() == []


def test_token_files_round_trip(spark, docs, none):
    from tokenizers import Tokenizer
    path, file = new_run_dir(spark, "tokens"), tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    token_files.write_token_files(docs, path, file, end_id=1)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i))
    at, texts = 0, {r[0]: r[1] or "" for r in ROWS}
    for r in rows:
        ids = plain.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.ids_crc32 == crc32(r.ids)
        assert (r.start, r.n_tokens) == (at, len(ids))
        at += len(ids)
    assert len(token_files.read_document(spark, path, 3)) == 2
    empty = new_run_dir(spark, "tokens")
    token_files.write_token_files(none, empty, file, end_id=1)
    assert token_files.read_token_files(spark, empty).collect() == []


def test_new_words_cost_no_more_than_known_ones():
    from time import process_time
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokens.encoder_for(f.read())
    text = " ".join("".join(RND.choices("aeinorstlé", k=9)) + RND.choice(["", ",", "!?", "'s", "-1"])
                    for _ in range(30_000))
    took = []
    for _ in range(4):
        start = process_time()
        ids = encoder.encode(text)
        took.append(process_time() - start)
    assert took[0] < 4 * min(took)
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_vocabularies_in_another_order_give_the_same_tokens():
    """Ids that do not rank the merges, and letters newer than Python's own tables."""
    import json

    from tokenizers import Tokenizer
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as f:
        parts = json.load(f)
    texts = [t or "" for t in TEXTS[:5] + TEXTS[-5:]] + ["x\u1c89b \ua7cb1, it's 12!?", "don't--stop ..."]
    for turned in (False, True):
        if turned:
            last = len(parts["model"]["vocab"]) - 1
            parts["model"]["vocab"] = {p: last - i for p, i in parts["model"]["vocab"].items()}
        definition = json.dumps(parts)
        encoder, plain = tokens.WordEncoder(definition), Tokenizer.from_str(definition)
        for text in texts:
            ids = plain.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_packing_places_every_token_once(docs, none):
    from tokenizers import Tokenizer
    file = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs, file, capacity=256).collect()
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t, *_ in ROWS}
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(piece) == r.length and crc32(piece.tobytes()) == r.ids_crc32
    lengths = sum(len(ids[i]) for i, *_ in ROWS)
    assert sum(r.length for r in rows) == lengths
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.02 * lengths / 256 + 1
    assert packing.pack_documents(none, file).collect() == []


def test_local_search_empties_bins():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # 30 in all: three full bins of ten
    start = [[0, 5], [1, 3], [2, 4], [6]]
    assert len(packing.local_search(start, lengths, 10)) == 3


def test_licences_at_every_place(spark, none):
    texts = ["Released Under the MIT-License. under the mit license!", "mit mit license", None,
             "Licensed under the Apache License, Version 2.0.", "CC BY-NC 4.0",
             "This work is licensed under the GNU General Public License, version 3."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(df).collect()}
    assert [[(p.label, p.first_word) for p in rows[i].phrases] for i in range(6)] == [
        [("mit", 1), ("mit", 5)], [], [], [("apache-2", 3)], [("cc-by-nc", 0)], []]
    assert [p.label for p in rows[5].notices] == ["gpl-3"] and rows[0].n_words == 9
    assert licenses.scan_licenses(none).collect() == []


def test_repeated_lines_go_but_the_first(spark, docs, none):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb\nz"), (4, "p\np\np\np"), (5, None),
            (6, "\n\n\n\n"), (7, "\n\n\n\nq"), (8, "a\nb\nc"), (8, "a\nb\nc"), (9, "")]
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumn("row", F.lit(1))
    got = repeated_lines.drop_repeated_lines(df, removed="gone").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.gone) for r in got] == [
        (1, "a\nb\nc\nd", 0), (2, "x\ny", 4), (3, "a\nb\nz", 0), (4, "p", 3), (5, None, 0), (6, "\n\n\n\n", 0), (7, "\n\n\n\nq", 0),
        (8, "", 3), (8, "", 3), (9, "", 0)]
    assert repeated_lines.drop_repeated_lines(none).collect() == []
    assert repeated_lines.drop_repeated_lines(docs).count() == len(ROWS)


def test_fingerprints_estimate_common_shingles(spark, docs, none):
    def shingles(t):
        w = t.lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}

    pairs = [(a, " ".join(a.split()[:len(a.split()) * k // 40] + prose(30).split()))
             for k, a in enumerate(BASE)] + [("", ""), ("one", "one"), ("one", "two"), (None, "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = fingerprints.add_fingerprint(fingerprints.add_fingerprint(df, "a", "fa"), "b", "fb")
    for r in df.withColumn("near", fingerprints.similarity("fa", "fb")).collect():
        a, b = shingles(r.a or ""), shingles(r.b)
        assert abs(r.near - len(a & b) / len(a | b)) < 0.16
        assert r.a != r.b or r.near == 1
    following = fingerprints.with_next(docs, "doc_id", {"next_id": "doc_id"}).collect()
    ids = sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i))
    assert sorted(map(str, ((r.doc_id, r.next_id) for r in following))) == sorted(
        map(str, zip(ids, ids[1:] + ids[:1])))
    assert fingerprints.with_next(none, "doc_id", {"n": "text"}).collect() == []


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8)) / 3
    x[50:90] = x[50]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(300, None), (320, [float("nan")] * 8), (340, [None] * 8), (360, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest(df, F.col("vec_id") % 20 == 0, k=20).collect()
    whole = np.floor(64 * x).astype(int)
    want = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:20]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == want
    assert vector_search.nearest(df.limit(0), F.lit(True)).collect() == []


def test_lists_are_read_only_as_far_as_needed():
    rng = np.random.default_rng(6)
    centres = rng.integers(-40, 41, (64, 16))
    x = (centres[np.arange(2048) % 64] + rng.integers(-2, 3, (2048, 16))).astype(np.float32)
    lists, queries = vector_search.Lists(x), x[:20]
    parts = vector_search._read_block(lists, queries, np.full(20, -np.inf), 11)
    assert lists.entries_read < 0.7 * queries.size * len(x)  # clustered: far from the ends
    q, c, s = (np.concatenate(p) for p in zip(*parts))
    for i in range(20):
        want = np.sort(x @ queries[i])[::-1][:11]
        assert np.sort(s[q == i])[::-1][:11].tolist() == want.tolist()


def test_blocks_and_groups_of_queries_give_the_same_neighbours(monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS", 90)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    x = np.random.default_rng(8).integers(-9, 10, (700, 12))
    x[100:400:3] = x[100]
    ids = np.arange(700)[::-1].copy()
    q, c, s = vector_search.best_matches(x[:30], x, np.arange(30), np.arange(700), ids, 15)
    want = [(i, *min_id) for i in range(30) for min_id in sorted(
        (-int(x[i] @ x[j]), int(ids[j])) for j in range(700) if j != i)[:15]]
    assert [(int(a), -int(b), int(ids[j])) for a, j, b in zip(q, c, s)] == want


def test_new_columns_never_hide_old_ones(docs):
    with pytest.raises(ValueError, match="ids"):
        pieces.encode_pieces(docs.withColumn("ids", F.lit(1)), tokenizer("piece_bpe_32k.model"))


def test_language_model_counts_and_held_out_gain(spark, docs, none):
    from collections import Counter
    rows = language_model.score_texts(docs, F.coalesce(F.col("doc_id") % 4 != 1, F.lit(False))).collect()
    words = {i: (t or "").encode().lower().split() + [b" "] for i, t, *_ in ROWS}
    counts = Counter(w for i, *_ in ROWS if i is not None and i % 4 != 1 for w in words[i])
    total = sum(counts.values())
    assert len(rows) == len(ROWS)
    for r in rows:
        own = words[r.doc_id]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert r.train_tokens == total and r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_texts(none, F.lit(True)).collect() == []
    assert language_model.score_texts(docs, F.lit(False)).count() == len(ROWS)


def test_rows_are_split_by_keys_without_losing_any(spark):
    rows = spark.range(20_000).selectExpr("id bucket", "xxhash64(id) map", "'x' `a b`")
    for n in (0, 1, 500, 20_000):
        keys = spark.range(n).select(F.xxhash64("id"))
        possible, others = common.split_by_keys(rows, F.col("map"), keys)
        found, rest = ({r.bucket for r in x.collect()} for x in (possible, others))
        assert set(range(n)) <= found and found | rest == set(range(20_000)) and not found & rest
        assert possible.columns == others.columns == rows.columns and len(found) <= 1.1 * n
