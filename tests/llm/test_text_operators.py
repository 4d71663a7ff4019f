"""The text operators against brute-force versions, libraries and round trips, on small
tables with nulls, empty and long texts, repeated rows and clashing column names. All texts,
keys and passwords are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from feedguard.llm import bpe, contamination, language, secrets, sharding, url_filter, warc
from feedguard.llm.near_duplicates import REGISTERS, near_duplicate_groups, similar_links
from feedguard.llm.token_counts import token_counts
from feedguard.llm.top_matches import quantised, top_matches, usable
from pyspark.sql import functions as F

WORDS = "sun moon river stone tree cloud fire wind sand leaf rain snow hill lake bird fish wolf bear deer frog".split()
EMPTY = "doc_id long, text string"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \t "), (3, "two words"), (4, "Two  WORDS"), (5, "two words more")]
    for base in range(12):
        words = sentence(rng, 60 + 5 * base).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(1000)}"
            rows.append((len(rows), " ".join(copy)))
    rows.append((len(rows), sentence(rng, 30_000)))
    docs = spark.createDataFrame(rows + rows[:9], EMPTY).withColumn("component_id", F.lit("clash"))
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(docs).collect()}
    assert found == brute_groups(rows)


def test_similar_sets_are_linked_whatever_their_sketches_estimate():
    sets = [np.arange(100, dtype=np.uint64) + np.uint64(k) for k in (0, 0, 5, 5)]
    registers = np.repeat(np.arange(2 * REGISTERS).reshape(2, REGISTERS), 2, axis=0)
    assert len(similar_links([1, 2, 3, 4], sets, registers, 75)) == 3


def test_contaminated_words_equal_brute_force(spark):
    rng = random.Random(6)
    items = [("a", sentence(rng, 40)), ("b", sentence(rng, 13)), ("c", "Rare short item"), ("d", None), ("e", "!?"), ("f", "x " * 20)]
    passage = items[0][1].split()[5:25]
    rows = [(0, None), (1, ""), (2, sentence(rng, 50)), (3, f"{sentence(rng, 30)} {' '.join(passage).upper()}, {sentence(rng, 9)}"),
            (4, "a rare, SHORT item here"), (5, items[1][1]), (6, " ".join(passage[:12])), (7, "x " * 500), (8, sentence(rng, 20_000) + " rare short item")]
    docs = spark.createDataFrame(rows + rows[3:5], EMPTY).withColumn("n_hit", F.lit("clash"))
    found = {r.doc_id: tuple(r)[1:] for r in contamination.contaminated_words(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    windows = {(i, tuple(w[k:k + n])) for i, t in items if (w := words(t)) for n in [min(13, len(w))] for k in range(len(w) - n + 1)}
    for i, text in rows:
        own, hit, names = words(text), set(), set()
        for name, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names.add(name)
        assert found[i] == (len(own), len(hit), sorted(names)), i


def test_language_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    judged = language.identify(docs.where(held), language.train(docs.where(~held)))
    assert judged.where("score < 0 or score > 1").count() == 0
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    rows = [("the house and the tree", "en"), ("das haus und der baum", "de"), (None, "en"), ("unlabelled", None)]
    model = language.train(spark.createDataFrame(rows * 3, "text string, lang string"))
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 !?", "x"), ("der baum", "x"), ("der baum", "x"), ("漢字", "x")], "text string, lang_pred string")
    found = language.identify(odd, model).collect()
    assert [r.lang_pred for r in found[:5]] == ["und", "und", "und", "de", "de"] and found[5].lang_pred in ("de", "en")
    assert {r.lang_pred for r in language.identify(odd, language.train(odd.select("text", F.lit(None).cast("string").alias("lang")))).collect()} == {"und"}


def test_language_model_knows_all_languages_of_a_table_of_copies(spark):
    rows = [(f"{word} {i}", lang) for word, lang in (("house", "en"), ("haus", "de"), ("maison", "fr")) for i in range(4)]
    copies = spark.createDataFrame(rows, "text string, lang string").crossJoin(spark.range(2000)).drop("id")
    rare = spark.createDataFrame([("casa", "es")], "text string, lang string")
    assert language.train(copies.union(rare), documents=8).languages == ["de", "en", "es", "fr"]
    assert language.text_shares({"a": 1, "b": 100, "c": 50}, 21) == {"a": 1, "c": 10, "b": 10}


def test_language_model_keeps_a_units_counts_in_all_languages(spark):
    rows = [("one one two", "a"), ("two two one", "b")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), units=1)
    assert model.scores[model.places["0two"]].tolist() == pytest.approx([math.log(1 / 3), math.log(2 / 3)])


def odd_texts():
    rng = random.Random(7)
    parts = list("'' \n\tstrevlmd19.,é中́½") + ["😀", "<|endoftext|>", "<|endof", "    ", "the", "ing", " ing", "----", "aaaa", "'ll"]
    return [None, "", "a" * 20_000, "-" * 3000 + " x"] + ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    from tokenizers import Tokenizer

    content = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_buffer(content)
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), EMPTY).withColumn("token_ids", F.lit("clash"))
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, content), content).collect()}
    for i, t in enumerate(texts):
        assert found[i].token_ids == library.encode(t or "", add_special_tokens=False).ids
        assert found[i].decoded == (t or "")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library_and_are_counted_once(spark, scratch, name):
    kind, content = name.rpartition(".")[2], bpe.tokenizer_file(name)
    if kind == "model":
        import sentencepiece

        encode = sentencepiece.SentencePieceProcessor(model_proto=content).encode
    else:
        from tokenizers import Tokenizer

        library = Tokenizer.from_buffer(content)
        encode = lambda t: library.encode(t, add_special_tokens=False).ids
    texts = [t for t in odd_texts()[:400] if t is None or len(t) < 5000]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:50])), EMPTY)
    cache = os.path.join(scratch, "counts")
    for _ in range(2):
        found = {r.doc_id: r.n_tokens for r in token_counts(docs, content, cache, kind).collect()}
        assert found == {i: len(encode(t or "")) for i, t in enumerate(texts + texts[:50])}
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_secrets_are_found_masked_and_scanned_once(spark, scratch):
    key = "AKIA" + "Q7" * 9
    texts = [None, "", f'é Password = "hunter-2-hunter" and {key}!', "token=token:abcdef", "secret: ab, " + "0f" * 12 + "x", "api_key:" + "ab" * 14, "no secret here"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), EMPTY).withColumn("spans", F.lit("clash"))
    ledger = os.path.join(scratch, "ledger")
    for _ in range(2):
        scanned = secrets.scan(docs, ledger)
        found = {r.doc_id: r for r in scanned.select("*", secrets.span_list(F.col("spans")).alias("list"), secrets.masked(F.col("text"), F.col("spans")).alias("masked")).collect()}
        assert [found[i].list for i in range(7)] == ["", "", f"assign:2:29,access:35:{35 + len(key)}", "", "hex:12:36", "assign:0:36,hex:8:36", ""]
        assert found[10].list == "" and len(found) == 14
        assert found[2].masked == 'é [SECRET]" and [SECRET]!' and found[5].masked == "[SECRET]" and found[6].masked == texts[6]
        assert spark.read.parquet(ledger).count() == 6


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/no", "block"), ("org", "/abcdefgh", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {None: (None, "block"), "": (None, "block"), "no scheme": (None, "block"), "http://WWW.Example.ORG/none?x": ("example.org/no", "block"),
             "http://example.org": (None, "block"), "https://a.example.org/yes#/no": ("org/", "allow"), "x://notexample.org/no": ("org/", "allow"),
             "x://example.org.net/no": (None, "block"), "x://b.org/abcdefghi": ("org/abcdefgh", "block"), "x://org/": ("org/", "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, *cases]], "url string, host string")
    found = url_filter.judge(pages, rules, otherwise="block").collect()
    assert len(found) == 2 * len(cases) and all((r.rule, r.verdict) == cases[r.url] for r in found)


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [None] * 30 + [f"t{i}" for i in range(300)] + [f"copy{i % 25}" for i in range(200)] + ["hot"] * 260
    docs = spark.createDataFrame(list(enumerate(texts)), EMPTY).withColumn("shard", F.lit("clash"))
    rows = sharding.balanced_shards(docs, shards=12).collect()
    sizes = Counter(r.shard for r in rows)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 12
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    spread = {f"copy{i}": len({r.shard for r in rows if texts[r.doc_id] == f"copy{i}"}) for i in range(25)}
    assert sum(n == 1 for n in spread.values()) >= 20


def shards_of_texts(spark, texts, shards):
    docs = spark.createDataFrame(list(enumerate(texts)), EMPTY)
    found = {}
    for r in sharding.balanced_shards(docs, shards).collect():
        found.setdefault(texts[r.doc_id], Counter())[r.shard] += 1
    return found


def test_shards_hold_whole_groups_where_most_rows_have_copies(spark):
    texts = [f"copy{i % 864}" for i in range(4320)] + [f"t{i}" for i in range(480)]
    assert all(len(s) == 1 for s in shards_of_texts(spark, texts, 24).values())


def test_shards_divide_only_groups_larger_than_a_shard(spark):
    texts = ["third"] * 800 + ["most"] * 90 + ["whole"] * 100 + ["half"] * 55 + [f"t{i}" for i in range(1355)]
    found = shards_of_texts(spark, texts, 24)
    assert [len(found[t]) for t in ("third", "most", "whole", "half")] == [8, 1, 1, 1]


def test_few_rows_move_when_a_sharded_corpus_grows(spark):
    texts = [f"copy{i % 100}" for i in range(400)] + ["hot"] * 60 + [f"t{i}" for i in range(740)]
    docs = spark.createDataFrame(list(enumerate(texts)), EMPTY)
    before = {r.doc_id: r.shard for r in sharding.balanced_shards(docs, 12).collect()}
    grown = [(i, t, before.get(i, 99 if i % 2 else None)) for i, t in enumerate(texts + [f"copy{i}" for i in range(60)])]
    rows = sharding.balanced_shards(spark.createDataFrame(grown, EMPTY + ", shard int"), 12, start="shard").collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [105] * 12
    assert all(len({r.shard for r in rows if grown[r.doc_id][1] == t}) == 1 for t in {*texts[:460]})
    assert sum(r.shard != before[r.doc_id] for r in rows if r.doc_id in before) < 120


def test_texts_that_no_shard_has_room_for_are_divided(spark):
    found = shards_of_texts(spark, [f"copy{i // 5}" for i in range(240)], 20)
    sizes = sum(found.values(), Counter())
    assert set(sizes.values()) == {12} and len(sizes) == 20 and sum(len(s) == 1 for s in found.values()) >= 38


def test_top_matches_equal_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(300)] + [(300 + i, [0.5] * 6) for i in range(60)]
    rows += [(400, None), (401, [1.0, None, 2.0, 3.0, 4.0, 5.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, []), (405, [1e7] * 6)]
    table = spark.createDataFrame(rows, "id long, v array<double>").where(usable(F.col("v"))).select("id", quantised(F.col("v")).alias("vector"))
    own = {r.id: r.vector for r in table.collect()}
    assert set(own) == {i for i, _ in rows} - {400, 401, 402, 403}
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_matches(table, table.where("id % 20 = 0"), k=7).collect()}
    for q in (i for i in own if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(own[q], v)), i) for i, v in own.items() if i != q)[:7]
        assert [found[q, k + 1] for k in range(7)] == [(i, -s) for s, i in best]


def test_archives_round_trip(spark, scratch):
    long = "<p>" + "änother " * 300
    pages = [(1, "http://a/\r\nx", long), (2, "http://b/", long), (3, None, None), (4, "http://c/", "short"), (5, "http://d/", "short"), (None, "http://e/", long), (6, "http://f/", "y" * 300_000), (2, "http://b/", long)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    rows = warc.read_archives(archives, scratch).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in rows) == Counter(
        [(1, "revisit", 2), (2, "response", None), (2, "response", None), (3, "response", None), (4, "response", None), (5, "response", None), (None, "revisit", 2), (6, "response", None)])
    text = {p[0]: p[2] or "" for p in pages}
    for r in rows:
        payload = text[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload is None or bytes(r.payload) == payload


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], EMPTY)
    content = bpe.tokenizer_file("byte_bpe_50k.json")
    assert near_duplicate_groups(none).count() == 0
    assert contamination.contaminated_words(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert language.identify(none, language.train(none.withColumn("lang", F.lit("en")))).count() == 0
    assert token_counts(none, content, f"{scratch}/counts").count() == 0
    assert bpe.decode(bpe.encode(none, content), content).count() == 0
    assert secrets.scan(none, f"{scratch}/ledger").count() == 0
    assert sharding.balanced_shards(none).count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert top_matches(vectors, vectors).count() == 0
    archives = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert warc.read_archives(archives, f"{scratch}/warc").count() == 0
