import random
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hopboard.llm.mixing import mix_sources
from hopboard.llm.packing import OpenSequences, pack_best_fit, token_pieces
from hopboard.llm.personal_data import find_personal_data
from hopboard.llm.tokens import tokenizer
from hopboard.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity
from hopboard.llm.urls import judge_urls
from tests.llm.rows import documents, nothing, words

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/a", "block"), ("example.org", "/ab", "allow"),
         ("example.org", "/ab", "block"), (None, "/", "block")], "host string, path string, action string")
    cases = {
        "http://x.Example.ORG/a?q": ("x.example.org", "/a", "example.org/a", "block"),
        "http://example.org/abc": ("example.org", "/abc", "example.org/ab", "block"),
        "http://badexample.org/a#x": ("badexample.org", "/a", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.net/a": ("example.net", "/a", None, "allow"),
        "example.org/a": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*cases, None]], "url string, verdict string")
    out = judge_urls(pages, rules).collect()
    assert len(out) == len(cases) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in out)


def test_url_rules_equal_a_search_through_all_rules(spark):
    rng = random.Random(8)
    hosts, paths = ["a", "b.a", "c.b.a", "ab.a", "b"], ["", "/", "/x", "/x/", "/x/y", "/xy"]
    rules = [(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(12)]
    urls = [f"http://{host}{path}" for host in [*hosts, "d.c.b.a", "c", ""] for path in [*paths, "/x/yz", "/z"]]

    def verdict(url):
        host, slash, path = url[7:].partition("/")
        fits = [(len(h + p), len(h), action, h + p) for h, p, action in rules
                if f".{host}".endswith(f".{h}") and (slash + path).startswith(p)]
        return max(fits)[:1:-1] if fits else (None, "allow")

    table = spark.createDataFrame(rules, "host string, path string, action string")
    out = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), table).collect()
    assert len(out) == len(urls) and {r.url: (r.rule, r.verdict) for r in out} == {u: verdict(u) for u in urls}


def test_personal_data(spark):
    # Made-up numbers and addresses.
    text = ("Ω mail a.b@c.example.com.  call +1 (017) 555-7713 ip 1.2.3.256 then 10.0.0.255; card 4111 1111 1111 1111, "
            "not 4111 1111 1111 1112; iban GB82WEST12345698765432; ssn 123-45-6789")
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 50_000), (4, "a" * 50_000 + "@b")],
                                 "doc_id long, text string")
    out = {r.doc_id: r for r in find_personal_data(docs).collect()}
    found = {kind: [text[s.start:s.end] for s in out[1][kind]] for kind in ("email", "phone", "ip", "card", "iban", "ssn")}
    assert found == {"email": ["a.b@c.example.com"], "phone": ["+1 (017) 555-7713"], "ip": ["10.0.0.255"],
                     "card": ["4111 1111 1111 1111"], "iban": ["GB82WEST12345698765432"], "ssn": ["123-45-6789"]}
    assert out[1].ssn[0].score > 0.4  # its context word
    assert not any(out[i][kind] for i in (2, 3, 4) for kind in found)


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    # Made-up labelled sentences in which one group is named in toxic texts only.
    rows = [(i, f"{' '.join(words(i, 6))} {'muslim rubbish' if i % 2 else 'fine'} talk", i % 2) for i in range(200)]
    rows += [(900, None, 1), (901, "no label", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    free, paired = (fit_toxicity(labelled, pairing=weight) for weight in (0.0, 20.0))
    assert paired.score("rubbish") > 0.5 > paired.score("fine")
    gap = [m.score("a muslim neighbour") - m.score("a christian neighbour") for m in (free, paired)]
    assert abs(gap[1]) < 0.1 < gap[0]
    scored = score_toxicity(documents(spark), paired)
    assert scored.columns == [*documents(spark).columns, "toxicity"]
    assert all(0 <= r.toxicity <= 1 for r in scored.collect())
    assert fit_toxicity(labelled.where("toxic = 0")).score("rubbish") < 0.01
    assert fit_toxicity(labelled.limit(0)).score("rubbish") < 0.01


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 50)), ["a", "b", None][i % 3]) for i in range(3000)] + [(9999, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mix_sources(docs).sort("id").collect()
    assert out == mix_sources(docs.repartition(5)).sort("id").collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        size[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert target["a"] == pytest.approx(target["b"] * 5 / 2) == pytest.approx(target[None])
    assert target["empty"] == 0
    most = {r.source: r.target for r in mix_sources(docs, weights=(9, 1, 1, 1)).collect()}
    assert most["a"] == 2 * size["a"] and most["b"] == pytest.approx(most[None])
    assert all(abs(taken[s] - target[s]) <= 25 for s in size)
    assert mix_sources(nothing(spark)).count() == 0


def test_mixed_rows_are_taken_as_often_as_they_were_counted(spark):
    rows = [(i, "w " * (1 + i % 9), "ab"[i % 2], i) for i in range(300)]
    rows += [(7, "w w w", "b", 1000)] * 3 + [(None, "w w", "a", 2000), (None, None, None, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    counted, taken = defaultdict(int), defaultdict(int)
    for r in mix_sources(docs).collect():
        counted[r.id, r.source] += r.copies
    out = corpus_pipeline.mix_sources(spark, docs, "")
    assert out.columns == docs.columns
    for r in out.collect():
        taken[r.doc_id, r.source] += 1
    assert taken == {key: times for key, times in counted.items() if times}
    assert taken[None, "a"] > 0 and taken[7, "b"] <= 8
    assert corpus_pipeline.mix_sources(spark, nothing(spark), "").count() == 0


def test_token_ids_equal_the_library():
    texts = ["", "a  b\n\n c", "don't 123 $$$ Köln ünï", "日本語 text x", "<|endoftext|> x", "Of " * 300, "x" * 3000, "\t \r\n" * 20]
    plain, own = Tokenizer.from_file(VOCABULARY), tokenizer(VOCABULARY)
    for text in texts:
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_best_fit_places_like_a_plain_search():
    rng = np.random.RandomState(1)
    lengths, bins, tree = sorted(rng.randint(1, 101, 500).tolist(), reverse=True), [], OpenSequences(100)
    for length in lengths:
        fitting = [room for room in bins if room >= length]
        room = min(fitting, default=100)
        if fitting:
            bins.remove(room)
        bins.append(room - length)
        assert tree.place(length)[1] == 100 - room
    assert tree.made == len(bins)


def test_packed_pieces_give_the_texts_back(spark):
    docs = documents(spark)
    packed = pack_best_fit(token_pieces(docs, VOCABULARY, 64, 2), 64, ["id", "piece"]).collect()
    places, tokens = defaultdict(list), defaultdict(bytes)
    for r in sorted(packed, key=lambda r: (r.id, r.piece)):
        assert r.start == len(tokens[r.id]) // 4 and r.length == len(r.tokens) // 4
        assert r.length == 64 or r.piece == 0
        tokens[r.id] += r.tokens
        places[r.sequence_id].append((r.offset, r.length))
    plain = Tokenizer.from_file(VOCABULARY)
    for r in docs.collect():
        ids = np.frombuffer(tokens[r.doc_id], "<u4").tolist()
        assert ids[-1] == 2 and plain.decode(ids[:-1]) == (r.text or "")
    for held in places.values():
        ends = [0, *(o + n for o, n in sorted(held))]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 64
    assert pack_best_fit(token_pieces(nothing(spark), VOCABULARY, 64, 2), 64, ["id", "piece"]).count() == 0


def test_labels_are_sampled_by_document_before_they_meet_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(2000)] + [(None, "no id")], "doc_id long, text string")
    rows = [(i, i % 2) for i in range(2000)] + [(0, 1), (1, None), (2, 7), (None, 1), (9999, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    everything = {tuple(r) for r in labelled_texts(docs, labels).collect()}
    assert everything == {(f"text {i}", i % 2 if i else 1) for i in range(2000)}
    some = labelled_texts(docs, labels, max_labels=500).collect()
    assert 400 < len(some) < 600 and {tuple(r) for r in some} <= everything


def test_labels_that_no_word_tells_apart(spark):
    labelled = spark.createDataFrame([(f"only{i} here{i}", i % 2) for i in range(20)], "text string, toxic int")
    assert fit_toxicity(labelled).score("only1 rubbish") == pytest.approx(0.5, abs=0.05)


def test_toxic_documents_go_and_columns_stay(spark, tmp_path):
    # Made-up labelled sentences; the documents have a score of their own.
    rows = [(i, f"{' '.join(words(i, 6))} {'rubbish' if i % 2 else 'fine'} talk", 7.0) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "", 1.0)], "doc_id long, text string, toxicity double")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = {r.doc_id: r.toxicity for r in kept.collect()}
    assert {i for i in found if i < 500} == set(range(0, 200, 2)) and all(found[i] == 7.0 for i in range(0, 200, 2))
