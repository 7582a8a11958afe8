"""Licence statements planted in made-up texts, whole, edited and side by side."""

import random
import re

from vellum.llm import jobs, licenses
from vellum.llm.common import folded_words

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def filler(rnd, n):
    """Made-up prose from the words of all licences, so that rare words alone prove nothing."""
    vocabulary = sorted({w.decode() for s in licenses.whole_texts() for w in folded_words(s.text)})
    return [rnd.choice(vocabulary) for _ in range(n)]


def edited(rnd, words, keys, share):
    """The words with a share of them replaced, removed or followed by another, key phrases kept."""
    text = " ".join(words)
    kept = {i for k in keys for m in re.finditer(rf"\b{k}\b", text)
            for i in range(text[:m.start()].count(" "), text[:m.end()].count(" ") + 1)}
    out = []
    for i, w in enumerate(words):
        edit = rnd.random() < share and i not in kept
        out += [w] if not edit else rnd.choice([[], ["other"], [w, "more"]])
    return out


def test_each_whole_text_is_found_as_itself(spark):
    texts = licenses.whole_texts()
    df = spark.createDataFrame([(i, s.text) for i, s in enumerate(texts)], "doc_id int, text string")
    for r in licenses.scan_licenses(df).collect():
        assert [(p.label, p.first_word, p.share) for p in r.texts] == [(texts[r.doc_id].label, 0, 1.0)]


def test_edited_statements_are_found_and_prose_is_not(spark):
    rnd = random.Random(5)
    planted = []
    for s in (*licenses.NOTICES, *licenses.whole_texts()):
        for _ in range(8 if s.cover < 1 else 0):
            words, before = [w.decode() for w in folded_words(s.text)], filler(rnd, rnd.randint(0, 300))
            planted.append((s.label, len(before), len(words), " ".join(
                before + edited(rnd, words, s.keys, 0.06) + filler(rnd, 50))))
    prose = [(None, 0, 0, " ".join(filler(rnd, 2000))) for _ in range(40)]
    df = spark.createDataFrame([(i, *x) for i, x in enumerate(planted + prose)],
                               "doc_id int, label string, begin int, size int, text string")
    hits = wrong = 0
    for r in licenses.scan_licenses(df).collect():
        found = [*r.notices, *r.texts]
        near = [p for p in found if p.label == r.label and abs(p.first_word - r.begin) <= 4 + r.size // 20]
        hits += bool(near)
        # Notices may well stand inside whole texts; nothing may be found in prose.
        wrong += r.label is None and bool(found)
    assert hits >= 0.95 * len(planted) and wrong == 0


def test_licences_side_by_side_and_repeated(spark):
    by_label = {s.label: s.text for s in licenses.whole_texts()}
    order = ["mit", "bsd-3", "mit", "bsd-2", "isc", "zlib", "mit"]
    df = spark.createDataFrame([(1, "\n\n".join(by_label[x] for x in order))] * 2, "doc_id int, text string")
    for r in licenses.scan_licenses(df).collect():
        assert [p.label for p in r.texts] == order
        begins = [sum(len(folded_words(by_label[x])) for x in order[:i]) for i in range(len(order))]
        assert [p.first_word for p in r.texts] == begins


def test_report_of_phrases_equals_a_plain_search(spark, tmp_path):
    rnd = random.Random(8)
    parts = [*PHRASES.values(), "CC-BY-NC", "Apache License,\nVersion 2.0", "mit", "under", "cc by", "é", "nc"]
    texts = [" ".join(rnd.choice(parts) for _ in range(rnd.randint(0, 30))) for _ in range(200)]
    texts += [None, "", "license version " * 30_000, "cc by nc " * 20_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.license_scan(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
            "[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        places = [(i, label) for label, p in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
