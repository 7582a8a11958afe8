"""Ranked search, token alignment and sharding of small made-up documents, against plain restatements."""

import json
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.llm import jobs, sharding, text_search
from vellum.session import new_run_dir

RND = random.Random(5)
WORDS = ["".join(RND.choice("abcdeéß") for _ in range(RND.randint(1, 4))) for _ in range(150)]


def prose(n):
    return " ".join(RND.choice(WORDS) for _ in range(n)).capitalize() + "."


TEXTS = [*(prose(RND.randint(5, 120)) for _ in range(60)), "", None, " \n\t ", "--", "one", prose(9000),
         "It's  <|endoftext|>\n\n x1 <s> \U0001f600 ΣΣ \x1c.", "a ▁ piece mark", "<0x41> é́", "b" * 3000]
TEXTS += [TEXTS[3]] * 30  # copies, whose scores are equal
DOCS = list(enumerate(TEXTS)) + [(3, TEXTS[3]), (None, TEXTS[4])]
ITEMS = [(1, prose(40)), (2, TEXTS[3]), (3, "nothing-like-this"), (4, None), (5, "a A a b"), (6, ""),
         (7, TEXTS[5] + TEXTS[6]), (7, TEXTS[5] + TEXTS[6])]


@pytest.fixture(scope="module")
def root(spark):
    path = new_run_dir(spark, "tables")
    extra = F.lit(1).alias("score"), F.lit("x").alias("slot")
    for name, rows, schema in (("documents", DOCS, "doc_id long, text string"),
                               ("benchmark", ITEMS, "item_id long, text string")):
        df = spark.createDataFrame(rows, schema)
        df.select("*", *extra).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def no_rows(spark):
    path = new_run_dir(spark, "tables")
    for name, schema in (("documents", "doc_id long, text string"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


def plain_search(k):
    def terms(text):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)

    docs = [(i, Counter(terms(t))) for i, t in DOCS]
    n_docs, total = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    holders = Counter(w for _, c in docs for w in c)
    out = []
    for item, text in dict.fromkeys(ITEMS):
        scores = []
        for doc_id, held in docs:
            m = 75 + 25 * sum(held.values()) * n_docs // total
            score = sum(int(1000 * log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (10**9 * held[w] // (1000 * held[w] + 12 * m)) for w in terms(text))
            if score:
                scores.append((-score, -1 if doc_id is None else doc_id))
        out += [(item, rank, None if i < 0 else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("documents_a_block", [7, 16_384])
def test_search_equals_scoring_every_document(spark, root, monkeypatch, documents_a_block):
    monkeypatch.setattr(text_search, "BLOCK_DOCUMENTS", documents_a_block)
    monkeypatch.setattr(text_search, "QUERY_BYTES", 300)  # several passes
    rows = [tuple(r) for r in jobs.ranked_documents(spark, root).collect()]
    assert sorted(map(str, rows)) == sorted(map(str, plain_search(20)))


def test_accumulators_stop_and_scores_stay_exact():
    rng = np.random.default_rng(1)
    size, words = 500, 30
    held = rng.random((words, size)) < np.linspace(0.01, 0.9, words)[:, None]
    gains = rng.integers(1, 1000, (words, size)) * held
    block = text_search.Postings.__new__(text_search.Postings)
    block.size = size
    block.of = {w: (np.flatnonzero(held[w]).astype(np.int32), gains[w][held[w]]) for w in range(words)}
    block.highest = {w: int(gains[w].max()) for w in range(words)}
    query = [(w, 3000 // (w + 1)) for w in range(words)]
    want = sum(weight * gains[w] for w, weight in query)
    for k, least in ((1, 0), (20, 0), (499, 0), (1000, 0), (20, int(np.sort(want)[-3]))):
        found, scores = text_search.search_block(block, query, k, least)
        bar = max(1, least, int(np.sort(want)[-k]) if k < size else 0)
        assert found.tolist() == np.flatnonzero(want >= bar).tolist()
        assert scores.tolist() == want[found].tolist()


def test_text_ids_are_refused_clearly(spark):
    df = spark.createDataFrame([("a", "b")], "doc_id string, text string")
    with pytest.raises(TypeError, match="whole number"):
        text_search.search(df, df, item="doc_id")


def plain_alignment():
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    vocabulary = json.load(open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8"))["model"]["vocab"]
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in shown} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    a_bytes = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if "<|" not in t}

    def b_bytes(i):
        piece = two.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(parts):
        return np.cumsum([len(p) for p in parts]).tolist()

    documents = []
    for doc_id, text in DOCS:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        if b"".join(map(b_bytes, b)) != (" " + text).encode() if text else True:
            a = b = []
        ends_a, ends_b = ends([a_bytes[i] for i in a]), ends([b_bytes(i) for i in b])
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        documents.append((doc_id, a, b, groups))
    counts = Counter((x[-1], y[-1]) for *_, groups in documents for x, y in groups)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for doc_id, a, b, groups in documents:
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (doc_id, len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links),
               sum(counts[p] for p in links), sha256(text.encode()).hexdigest() if groups else "")


def test_alignment_equals_comparing_all_ends(spark, root):
    rows = [tuple(r) for r in jobs.token_alignment(spark, root).collect()]
    want = list(plain_alignment())
    assert sum(n == 0 for _, n, *_ in want) == 3  # empty, NULL, and the text with SentencePiece's own mark
    assert sorted(map(str, rows)) == sorted(map(str, want))


def test_shards_hold_equal_bytes_and_number_their_documents(spark, root):
    rows = jobs.document_shards(spark, root, shards=5).collect()
    texts = defaultdict(set)
    for doc_id, text in DOCS:
        texts[doc_id].add(((text or "").encode()))
    assert len(rows) == len(DOCS)
    loads, places = Counter(), defaultdict(list)
    for r in rows:
        assert (r.size - 8, r.text_crc32) in {(len(t), crc32(t)) for t in texts[r.doc_id]}
        loads[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    largest = max(r.size for r in rows)  # one document fills a shard of its own
    rest = [n for n in loads.values() if n != largest]
    assert len(loads) == 5 and len(rest) == 4 and max(rest) - min(rest) < 0.02 * max(rest)


def test_rebalancing_moves_little(spark):
    records = spark.range(40_000).select(
        sharding.slot_of(F.xxhash64("id")).alias("slot"), (F.col("id") % 1000 + 1).alias("size"))
    path = new_run_dir(spark, "shard-map")
    old = sharding.store_map(sharding.balance(sharding.slot_sizes(records), 10), path, 1).collect()
    new = sharding.rebalance(records, path, 11).collect()
    assert {r.version for r in new} == {2} and len(new) == len(old) == sharding.SLOTS
    loads, before = Counter(), {r.slot: r.shard for r in old}
    for r in new:
        loads[r.shard] += r.bytes
    moved = sum(r.bytes for r in new if r.shard != before[r.slot])
    assert max(loads.values()) - min(loads.values()) < 0.001 * max(loads.values())
    assert moved < 1.1 * sum(loads.values()) / 11
    fewer = sharding.rebalance(records, path, 4).collect()
    assert {r.shard for r in fewer} == {0, 1, 2, 3}


def test_empty_tables_give_no_rows(spark, no_rows):
    for job in (jobs.ranked_documents, jobs.token_alignment, jobs.document_shards):
        assert job(spark, no_rows).collect() == []
