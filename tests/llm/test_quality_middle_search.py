"""Text quality, fill-in-the-middle forms and ranked search against brute-force versions, round
trips and held-out labels. All texts are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from feedguard.llm import fill_in_middle, quality
from feedguard.llm.search import ranked_documents
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string"
PARTS = ["abc", "é", "😀", " ", "<", "P", ">", "S", "M", "<S", "x1", "\n", "ÄÖ", "0"]


def test_chain_states_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    good, pairs, ends = rng.normal(size=9) * 3, rng.normal(size=4), np.array([0, 1, 5, 9])
    found, both = quality.chain_states(good, pairs, ends)
    for start, end in itertools.pairwise(ends):
        total, state, pair = 0, np.zeros(end - start), np.zeros((end - start, 2, 2))
        for y in itertools.product([0, 1], repeat=end - start):
            weight = math.exp(sum(good[start + i] * v for i, v in enumerate(y)) + sum(pairs[2 * a + b] for a, b in itertools.pairwise(y)))
            total += weight
            state += weight * np.array(y)
            for i in range(1, len(y)):
                pair[i, y[i - 1], y[i]] += weight
        assert np.allclose(state / total, found[start:end]) and np.allclose(pair / total, both[start:end])


def test_quality_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs.where(~held), labels)
    scored = docs.where(held).join(labels, "doc_id").select("quality", quality.quality_score(docs, model).alias("score")).toPandas()
    assert scored["score"].between(0, 1).all() and ((scored["score"] >= 0.5) == scored["quality"]).mean() > 0.93


def test_quality_of_odd_texts(spark):
    good, bad = "A plain line with some words.\nAnother one follows it.", "### $$$ ###\n$$$ ### $$$"
    rows = [(i, f"{t} {i}") for i, t in enumerate([good, bad] * 30)] + [(60, None), (None, good)]
    docs = spark.createDataFrame(rows + rows[:4], DOCUMENTS).withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(60, 1), (61, None), (None, 0)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    odd = [None, "", "\n\n", good, bad, bad + "\n" + good * 3000, "x" * 300_000]
    table = spark.createDataFrame(list(enumerate(odd)) * 2, DOCUMENTS).repartition(1)
    found = {r.doc_id: r.score for r in table.select("doc_id", quality.quality_score(table, model).alias("score")).collect()}
    assert len(found) == 7 and all(0 <= s <= 1 for s in found.values())
    assert found[3] > 0.8 and found[4] < 0.2 and found[0] == found[1]
    assert quality.train(docs, labels.limit(0)) is None and quality.train(docs.limit(0), labels) is None
    assert {r[0] for r in table.select(quality.quality_score(table, None)).collect()} == {0.5}
    assert table.limit(0).select(quality.quality_score(table, model)).count() == 0
    assert quality.train(docs, labels, documents=10, size=200) is not None


def test_huge_texts_leave_room_for_others_in_training(spark):
    texts = ["x" * 5000 + str(i) for i in range(8)] + [f"A line {i}." for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(16)], "doc_id long, quality int")
    assert quality.train(docs, labels, size=4000) is not None
    assert quality.train(docs.where("doc_id < 8"), labels, size=4000) is None


def cut(key, text):
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(tokens), form, len(prefix), len(middle), output, text


def test_middles_move_and_come_back(spark):
    rng = random.Random(4)
    texts = [None, "", "<", "a<P>b", "one" * 100_000 + " é"] + ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(3000)]
    rows = [*enumerate(texts), (None, "no key here"), (7, texts[7])]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumns({"form": F.lit("clash"), "lang": F.lit("kept")})
    found = fill_in_middle.restore(fill_in_middle.rearrange(docs)).collect()
    values = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in found]
    assert Counter(values) == Counter((i, *cut(i, t or "")) for i, t in rows) and {r.lang for r in found} == {"kept"}
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore(fill_in_middle.rearrange(docs.limit(0))).count() == 0


def terms(text):
    return Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))


def brute_ranks(docs, queries, top):
    held = [(i, terms(t)) for i, t in docs]
    size = [sum(c.values()) for _, c in held]
    n, words, df = sum(s > 0 for s in size), sum(size), Counter(t for _, c in held for t in c)
    out = Counter()
    for name, query in queries:
        scores = []
        for (i, own), length in zip(held, size):
            share = 25 + 75 * length * n // words
            score = sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * share))
                        for t, r in terms(query).items() if t in own)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out.update((name, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1))
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = ["the", "of", "A"] * 30 + [f"w{i}" for i in range(40)] * 2 + [f"rare{i}" for i in range(300)] + ["É", "é", "two_parts"]
    text = lambda n: " ,".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randrange(60))) for i in range(800)] + [(800, None), (801, ""), (802, "!!"), (None, "rare1 the"), (None, "zebra"), (5, "the rare1")]
    docs += [(900 + i, "rare1 rare2 the of") for i in range(30)] + [(950, "the " * 30_000)]
    queries = [(f"q{i}", text(rng.randrange(1, 25))) for i in range(40)]
    return docs, queries + [("none", None), ("empty", ""), ("unknown", "nowhere"), ("nameless", "zebra"), ("twice", "rare1 rare1 THE rare2"), ("twice", "rare1 rare1 THE rare2"), (None, "of")]


@pytest.mark.parametrize("options", [{}, {"most_terms": 100}, {"short": 0.0}, {"short": 1.0}, {"top": 3}])
def test_ranks_equal_brute_force(spark, corpus, options):
    docs, queries = corpus
    table = spark.createDataFrame(docs, DOCUMENTS).withColumn("score", F.lit("clash")).repartition(5)
    found = ranked_documents(table, spark.createDataFrame(queries, "item_id string, text string"), **options).collect()
    assert Counter(tuple(r) for r in found) == brute_ranks(docs, queries, options.get("top", 10))


def test_search_in_empty_tables(spark, corpus):
    docs, queries = spark.createDataFrame(corpus[0], DOCUMENTS), spark.createDataFrame(corpus[1], "item_id string, text string")
    assert ranked_documents(docs.limit(0), queries).count() == 0 and ranked_documents(docs, queries.limit(0)).count() == 0
