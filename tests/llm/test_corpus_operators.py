"""The corpus operators against brute force, round trips and odd rows."""

from __future__ import annotations

import gc
import hashlib
import math
import os
import random
import re
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from admitlens.llm import piece_transducer, queries
from admitlens.llm.near_duplicates import near_duplicates
from admitlens.llm.nearest_vectors import top_k
from admitlens.llm.piece_transducer import Transducer, decode_texts, encode_texts
from admitlens.llm.quality_model import isotonic, quality_scores
from admitlens.llm.repeated_spans import remove_repeated_spans
from admitlens.llm.repetition import repetition_rules
from admitlens.llm.source_mix import mix_sources
from admitlens.llm.token_counts import token_counts
from admitlens.llm.url_rules import judge_urls
from admitlens.llm.web_archive import read_captures, write_archives
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ta", "re", "no", "li", "ku", "é", "so", "mi", "ra", "ve"]


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def odd_texts():
    """Made-up texts: copies, near copies, shared passages, repeats, empty and very long ones."""
    rng = random.Random(5)
    base = words(rng, 120)
    texts = [None, "", "  \n", "one", "One", "a b", " ".join(base), " ".join(base), "x " * 40]
    for _ in range(40):
        near = list(base)
        for _ in range(rng.randint(1, 8)):
            near[rng.randrange(len(near))] = rng.choice(SYLLABLES)
        texts.append(" ".join(near))
    texts += [" ".join(words(rng, 60) + base[20:50] + words(rng, 9)) for _ in range(10)]
    texts += [" ".join(words(rng, 30)) for _ in range(20)] + [" ".join(words(rng, 30_000))]
    return list(enumerate(texts))


def frame(spark, rows=None):
    return spark.createDataFrame(odd_texts() if rows is None else rows, "id long, text string").repartition(5)


def test_near_duplicates_equal_full_comparison(spark):
    rows = odd_texts()
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark), 3, 85).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates(frame(spark, []), 3, 85).count() == 0


def test_dense_regions_are_compared_by_neighbours(spark, monkeypatch):
    from admitlens.llm import near_duplicates as module

    whole = {(r.id, r.component_id) for r in near_duplicates(frame(spark), 3, 85).collect()}
    monkeypatch.setattr(module, "REGION_DOCS", 16)
    assert {(r.id, r.component_id) for r in near_duplicates(frame(spark), 3, 85).collect()} == whole


def test_single_links_in_a_dense_region_are_found(spark, monkeypatch):
    """Made-up texts about 75 % alike, some with one partner that is more than 85 % alike."""
    from admitlens.llm import near_duplicates as module

    rng = random.Random(8)
    base, rows = [f"w{k}" for k in range(200)], []
    for i in range(400):
        text = list(base)
        for k in rng.sample(range(0, 200, 4), 5):
            text[k] = f"own{i}"
        rows.append((i, " ".join(text)))
        if i % 10 == 0:
            for k in rng.sample(range(2, 200, 4), 4):
                text[k] = "other"
            rows.append((1000 + i, " ".join(text)))
    sets = {i: {tuple(t.split()[k : k + 3]) for k in range(198)} for i, t in rows}
    links = {(i, j) for i in sets for j in sets if i < j and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    assert links == {(i, 1000 + i) for i in range(0, 400, 10)}
    monkeypatch.setattr(module, "REGION_DOCS", 16)
    got = {(r.component_id, r.id) for r in near_duplicates(frame(spark, rows), 3, 85).collect() if r.id != r.component_id}
    assert got == links


def test_repeated_spans_equal_brute_force(spark):
    rows = [(i, (t or "").encode()) for i, t in odd_texts()]
    first = {}
    for i, data in rows:
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
    want = {}
    for i, data in rows:
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = b"\x01" * 50
        want[i] = (len(data), sum(gone), (b"\x00" + gone).count(b"\x00\x01"), bytes(x for x, g in zip(data, gone, strict=True) if not g))
    cut = remove_repeated_spans(frame(spark).selectExpr("id", "text", "id AS pack", "'x' AS bucket"))
    assert {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.remaining)) for r in cut.collect()} == want
    assert cut.where("pack = id AND bucket = 'x'").count() == len(rows)
    for r in remove_repeated_spans(frame(spark), whole_characters=True).collect():
        r.remaining.decode()
    assert remove_repeated_spans(frame(spark, [])).count() == 0


def test_a_frequent_phrase_is_spread_over_buckets(spark, monkeypatch):
    """Made-up texts that share a phrase of 40 bytes, with other text around it each time; the last ten are copies."""
    from admitlens.llm import repeated_spans as module

    rng, whole = random.Random(6), module._piece_owners

    def bounded(rows, length):
        sent = sum(len(x) for x in rows["bytes"].to_pylist())
        if sent > 300_000:
            raise ValueError(f"{sent} bytes in one bucket")
        return whole(rows, length)

    monkeypatch.setattr(module, "_piece_owners", bounded)
    texts = [f"{rng.getrandbits(160):040x} all rights reserved by their owners 2020 {rng.getrandbits(160):040x}" for _ in range(8000)]
    rows = list(enumerate(texts + texts[:10]))
    got = {r.id: (r.n_removed, r.n_spans) for r in remove_repeated_spans(frame(spark, rows)).collect()}
    assert got == {i: (len(t), 1) if i >= 8000 else (0, 0) for i, t in rows}


def test_lists_that_differ_in_the_middle_are_told_apart(spark):
    """Made-up lists of one phrase, which is the anchor of every window, with a single other byte in the middle."""
    from admitlens.llm.repeated_spans import run_hashes

    rng = random.Random(9)
    phrase = min(("".join(rng.choices("abcdefgh", k=24)) for _ in range(20_000)), key=lambda x: run_hashes(np.frombuffer(x.encode(), np.uint8), 24)[0])
    rows = [(i, f"{phrase}0" * 3 + phrase + mark + f"{phrase}0" * 3) for i, mark in enumerate("ABCDEFGHIJKLMNOPQRSTUVWXYZ")]
    got = {r.id: bytes(r.remaining).decode() for r in remove_repeated_spans(frame(spark, rows)).collect()}
    assert got == {i: text[99] if i else text for i, text in rows}


def test_pieces_and_counts_equal_the_tokenizer(spark):
    model = queries.piece_model_file()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = odd_texts() + [(1000, "  two  spaces \t日本語 🙂\n"), (1001, "aaaaaaaaaaaaaaa"), (1002, "<s> <0x0A>"), (1003, "abcde1" * 5000)]
    want = {i: reference.encode(t or "") for i, t in rows}
    got = decode_texts(encode_texts(frame(spark, rows), model), model).collect()
    assert {r.id: r.token_ids for r in got} == want
    assert {r.id: r.decoded for r in got} == {i: t or "" for i, t in rows}
    assert {r.id: r.n_tokens for r in token_counts(frame(spark, rows), model).collect()} == {i: len(x) for i, x in want.items()}


def test_a_batch_of_long_texts_is_encoded_in_bounded_parts():
    model, documents = queries.piece_model_file(), MagicMock()
    documents.select.return_value.mapInArrow.side_effect = lambda encode, kind: encode
    rng = random.Random(8)
    texts = [None, *(" ".join(words(rng, 12_000)) for _ in range(24)), ""]  # made up for the test
    parts = list(encode_texts(documents, model)(iter([pa.record_batch({"id": range(len(texts)), "text": texts})])))
    assert gc.isenabled()
    longest = max(len(t or "") for t in texts)
    assert all(sum(len(texts[i] or "") for i in part["id"].to_pylist()) < 500_000 + longest for part in parts)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = [(row["id"], row["token_ids"]) for part in parts for row in part.to_pylist()]
    assert got == [(i, reference.encode(t or "")) for i, t in enumerate(texts)]


def test_words_met_again_are_composed_once(monkeypatch):
    monkeypatch.setattr(piece_transducer, "KNOWN_WORDS", 3)
    machine, composed = Transducer(queries.piece_model_file()), []
    paths = machine.shortest_paths
    monkeypatch.setattr(machine, "shortest_paths", lambda words: composed.extend(words) or paths(words))
    for text in ("often one", "often two", "three four", "six seven", "often five"):
        machine.encode([text])
    assert composed.count("▁often") == 1


def test_words_are_remembered_without_their_punctuation():
    machine = Transducer(queries.piece_model_file())
    machine.encode(["house, house. house"])
    assert set(machine.known) == {"▁house", ",", "."}


def test_missing_token_ids_decode_to_an_empty_text(spark):
    encoded = spark.createDataFrame([(1, None), (2, [])], "id long, token_ids array<int>")
    assert [r.decoded for r in decode_texts(encoded, queries.piece_model_file()).collect()] == ["", ""]


def test_url_rules_equal_testing_every_rule(spark):
    rng = random.Random(3)
    hosts = [".".join(rng.choices(["a", "b", "a-b", "org", "com", ""], k=rng.randint(1, 4))) for _ in range(60)]
    rules = [(h.lower(), "/" + rng.choice(["", "x/", "x/y", "z"]), rng.choice(["allow", "block"])) for h in hosts[:25]]
    rules = list({r[:2]: r for r in rules}.values())
    urls = [(i, f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/x/', '/x/yz?q', '/z#f', '?x/'])}") for i in range(500)] + [(900, None), (901, "nothing"), (902, "http://ORG/x")]
    got = judge_urls(spark.createDataFrame(urls, "id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    found = {r.id: r for r in got.collect()}
    assert len(found) == len(urls)
    for i, url in urls:
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fitting, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_quality_scores_separate_held_out_rows(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, 80)) if i % 3 else " | ".join(w.upper() for w in words(rng, 80))) for i in range(600)] + [(601, ""), (602, None)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(1, None)], "id long, label int")
    scores = {r.id: r.score for r in quality_scores(frame(spark, rows), labels).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.95
    assert {r.score for r in quality_scores(frame(spark, rows[:3]), labels.where("id < 0")).collect()} == {0.5}
    assert isotonic(np.array([1, 1, 2]), np.array([1, 0, 2])).tolist() == [0.5, 0.5, 1.0]


def test_mix_nears_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "b", None]), rng.randint(0, 500)) for i in range(3000)] + [(9999, "tiny", 5)]
    table = spark.createDataFrame(rows, "id long, source string, size long")
    mixed = mix_sources(table).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 0.02 * own[0].target + 5
    assert math.isclose(sum({r.source: r.target for r in mixed}.values()), sum(r[2] for r in rows))
    assert sorted(map(str, mix_sources(table.repartition(7)).collect())) == sorted(map(str, mixed))
    assert mix_sources(table.where("id < 0")).count() == 0


def repeated_words(found, size):
    """Positions of words in windows of ``size`` words that occur twice or more."""
    places = {}
    for k in range(len(found) - size + 1):
        places.setdefault(tuple(found[k : k + size]), []).append(k)
    return {k + j for at in places.values() if len(at) > 1 for k in at for j in range(size)}


def test_coverage_alone_rejects_a_text(spark):
    """Made-up text: the same three words between ever new ones."""
    text = " ".join(f"buy it now n{k} m{k}" for k in range(30))
    row = repetition_rules(frame(spark, [(1, text), (2, None)])).where("id = 1").first()
    assert (row.base_failed, row.kept, row.repeat_coverage, row.longest_repeat) == (False, False, 60.0, 3)


def test_repetition_equals_plain_counting(spark):
    rows = odd_texts() + [(500, "p q r s t u\np q r s t u\nv"), (501, "é # é\r\n\n| a")]
    got = {r.id: r for r in repetition_rules(frame(spark, rows)).collect()}
    for i, text in rows:
        found, seen, again = WORD.findall(text or ""), set(), 0
        for line in filter(WORD.search, (text or "").split("\n")):
            again += line in seen
            seen.add(line)
        covered, covered_by_3 = (repeated_words(found, size) for size in (5, 3))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(found), sum(map(len, found)), again, len(covered))
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
        if found:
            assert math.isclose(r.repeat_coverage, 100 * len(covered_by_3) / len(found))
    assert got[500].longest_repeat == 6 and got[8].longest_repeat == 39


def test_archives_give_back_every_page(spark, scratch):
    long_ = "é" * 600
    pages = [(1, "http://b.org/x", long_), (2, "http://a.b.org/", long_), (3, None, None), (4, "nothing\nhere", "short"), (5, "http://b.org/x", "short"), (6, "http://c.org", long_)]
    table = spark.createDataFrame(pages, "id long, url string, html string")
    folder = f"file://{scratch}/archives"
    got = {r.id: r for r in read_captures(table, write_archives(table, folder), folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 6), 2: ("revisit", 6), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    assert {i: r.payload_bytes for i, r in got.items()} == {i: len((h or "").encode()) for i, _, h in pages}
    assert bytes(got[6].payload).decode() == long_ and bytes(got[4].payload) == b"short"
    assert read_captures(table.limit(0), write_archives(table.limit(0), folder), folder).count() == 0


def test_archives_keep_pages_that_share_or_lack_an_id(spark, scratch):
    long_ = "é" * 600
    pages = [(1, "http://a.org", "one"), (1, "http://a.org", "two"), (1, "http://a.org", "two"), (None, "http://a.org", "no id"), (None, None, long_), (1, "http://a.org", long_), (8, "http://z.org", long_)]
    pages += [(None, "http://n.org", f"{k}" * 1100) for k in (3, 4)] + [(None, "http://n.org", "3" * 1100)]
    table = spark.createDataFrame(pages, "id long, url string, html string")
    folder = f"file://{scratch}/archives"
    found = [(r.id, r.record_type, r.refers_to, r.payload_digest) for r in read_captures(table, write_archives(table, folder), folder).collect()]
    digest = {h: hashlib.sha1(h.encode()).hexdigest() for _, _, h in pages}
    again = [(None, "revisit", 8, digest[long_]), (1, "revisit", 8, digest[long_])]
    assert sorted(found, key=repr) == sorted(again + [(i, "response", None, digest[h]) for i, _, h in pages if h != long_ or i == 8], key=repr)


@pytest.mark.parametrize("k", [1, 7, 400])
def test_top_k_equals_all_products(spark, k):
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in rng.integers(-9, 9, 6)]) for i in rng.permutation(300)]
    table = spark.createDataFrame([*rows, (900, None), (None, [1.0] * 6)], "id long, vector array<double>")
    got = {tuple(r) for r in top_k(table, table.where("id % 20 = 0"), k).collect()}
    want = set()
    for query, vector in rows:
        if query % 20 == 0:
            scores = sorted((-float(np.dot(vector, other)), i) for i, other in rows if i != query)[:k]
            want |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)}
    assert got == want


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """The tables with further columns named like those that the operators make themselves."""
    names = ["id", "copies", "copy", "component_id", "region", "size", "score", "label", "key", "n_bytes", "remaining", "others", "token_ids", "host", "payload", "rank", "kept"]
    folder = str(tmp_path_factory.mktemp("crowded"))
    for name in ("documents", "pages", "embeddings", "labels"):
        table = spark.read.parquet(os.path.join(sf_dir("odd"), f"{name}.parquet"))
        table.select("*", *[F.lit("x").alias(c) for c in names if c not in table.columns]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "document_token_counts", "repeated_span_report", "near_duplicate_report", "page_url_verdicts", "document_quality",
    "document_mix", "document_pieces", "document_repetition", "archived_pages", "similar_embeddings",
])
def test_clashing_column_names_change_nothing(spark, crowded, name):
    query = getattr(queries, name)
    got, want = query(spark, crowded), query(spark, sf_dir("odd"))
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_pipeline_keeps_columns_and_encodes_what_is_left(spark, crowded):
    docs = spark.read.parquet(f"{crowded}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, crowded).persist()
        assert docs.columns == columns and docs.where("copy = 'x' AND id = 'x'").count() == docs.count()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    plain = corpus_pipeline.run(spark, sf_dir("odd"))
    encoded = corpus_pipeline.encode_pieces(spark, docs, crowded)
    assert sorted(map(str, encoded.collect())) == sorted(map(str, plain.collect()))


def test_mix_takes_rows_without_an_id_and_with_equal_ids_by_their_own_copies(spark):
    """Made-up documents of two sources: half have no id, the others share ids in pairs."""
    rows = [(None if i % 2 else i // 4, "ab"[i % 3 == 0], f"{i} " + "word " * (i % 7)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = corpus_pipeline.mix_sources(docs.selectExpr("doc_id AS id", "source", "size(split(trim(text), ' ')) AS size").withColumn("size", F.col("size").cast("long")))
    want = sorted(str((r.id, r.source, r["size"])) for r in mixed.collect() for _ in range(r.copies))
    taken = corpus_pipeline.mix_to_source_weights(spark, docs, "").collect()
    assert sorted(str((r.doc_id, r.source, len(r.text.split()))) for r in taken) == want
    assert any(r.doc_id is None for r in taken)


def test_queries_return_every_row_of_their_tables(spark):
    folder = sf_dir("sf0.001")
    count = spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    for query in (queries.document_mix, queries.document_quality, queries.near_duplicate_report, queries.repeated_span_report):
        assert query(spark, folder).count() == count
