"""Properties of attribute rewriting on random tags, and decoding of random bytes.

Tags and bytes are made up for the test.
"""

import random

from vellum.operators import configs as ops

#: Byte-order marks, their names, and Python's codecs; the longer marks come first.
BOMS = [(b"\x00\x00\xfe\xff", "UTF32BE", "utf-32-be"), (b"\xff\xfe\x00\x00", "UTF32LE", "utf-32-le"),
        (b"\xef\xbb\xbf", "UTF8BOM", "utf-8"), (b"\xff\xfe", "UTF16LE", "utf-16-le"),
        (b"\xfe\xff", "UTF16BE", "utf-16-be")]
ATTRS = ["AutoTempTableListSize", "LongCommandTimeout", "UsePerformanceCounters",
         "UseAutoParameters", "ConnectionTimeout", "CommandTimeout", "checkVersion", "Other"]
VALUES = ["200", "1800", "true", "True", "600", "30", "", "x y"]


def _tags(n, seed=5):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        attrs = []
        for _ in range(rnd.randint(0, 8)):
            name = rnd.choice(ATTRS)
            name = name.lower() if rnd.random() < 0.2 else name
            q = rnd.choice(["'", '"'])
            sp = rnd.choice(["", " ", "  "])
            attrs.append(f"{rnd.choice([' ', chr(10) + '    '])}{name}{sp}={sp}{q}{rnd.choice(VALUES)}{q}")
        close = rnd.choice([">", "/>", " >", " />", "\n  >"])
        out.append("<dataSettings" + "".join(attrs) + close)
    return out


def attributes(tag):
    """Names in lower case and values, in order; these tags hold no '=' or quotes in values."""
    parts = [p.split("=") for p in tag.replace("'", '"').split('"')[:-1:2]]
    values = tag.replace("'", '"').split('"')[1::2]
    return [(p[0].split()[-1].lower(), v) for p, v in zip(parts, values)]


def test_rewritten_tags_hold_the_wanted_values_and_keep_the_rest(spark):
    tags = _tags(600)
    df = spark.createDataFrame([("h", str(i), t) for i, t in enumerate(tags)],
                               "host string, Path string, tag_text string")
    enforced = {int(r.Path): r for r in ops.enforce_settings(df).collect()}
    wanted = {k.lower(): v for k, v in ops.DESIRED_SETTINGS.items()}
    for i, t in enumerate(tags):
        old, new, e = attributes(t), attributes(enforced[i].new_tag), enforced[i]
        first = dict(reversed(old))
        assert e.changed == any(first.get(k, "").lower() != v for k, v in wanted.items()), t
        assert {k: v for k, v in dict(reversed(new)).items() if k in wanted} == wanted, t
        assert [x for x in new if x[0] not in wanted] == [x for x in old if x[0] not in wanted], t
        assert [k for k, _ in new][:len(old)] == [k for k, _ in old], t  # new ones come last


def test_decoding_matches_rules_on_random_bytes(spark):
    from pyspark.sql import functions as F
    from vellum.functions import codecs
    rnd = random.Random(3)
    # Made-up byte fragments: valid characters, truncated and invalid sequences.
    pool = [b"a", b"\xc3\xa9", b"\xe2\x82\xac", b"\xf0\x9f\x98\x80", b"\xff", b"\xc3", b"\xe2\x82",
            b"\xf0\x9f", b"\x80", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80\x80", b"<", b"\n"]
    marks = [b"", b"\xff\xfe", b"\xfe\xff", b"\x00\x00\xfe\xff", b"\xff\xfe\x00\x00", b"\xef\xbb\xbf"]
    data = [rnd.choice(marks) + b"".join(rnd.choice(pool) for _ in range(rnd.randint(0, 12)))
            for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(data)), "i int, content binary")
    bom = codecs.bom_type(F.col("content"))
    got = {r.i: (r.b, r.t) for r in df.select(
        "i", bom.alias("b"), codecs.decode_text(F.col("content"), bom).alias("t")).collect()}
    for i, d in enumerate(data):
        mark, name, codec = next((m for m in BOMS if d.startswith(m[0])), (b"", None, "utf-8"))
        assert got[i] == (name, d[len(mark):].decode(codec, "replace")), d
