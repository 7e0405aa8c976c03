"""Operators with exact results, against plain versions on small made-up rows and on the small tables."""

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from agripanel.llm import decontamination, encoding, near_duplicates, packing, sharding, token_files, url_filter, vector_search

DOCS = "doc_id long, text string, start string, bands int"  # the last two clash with names used inside the operators
WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Made-up rows: null, empty, blank and repeated texts, odd white space and one long text.
    texts = [None, "", " \n ", "a b c", "A B  c", "tab\there \n\nnext", "café, naïve!", "word " * 30_000, " ".join(WORDS * 9), " ".join(WORDS * 9), " ".join([*WORDS * 9, "end"])]
    return spark.createDataFrame([(i, t, None, i) for i, t in enumerate(texts)], DOCS)


def test_special_tokens_in_texts(tokenizer_path):
    # Made-up texts that name a control token.
    texts = ["a<|endoftext|>b c", "plain words", "x <|endoftext|> y\n<|endoftext|>", "<|endoftext|>"]
    for as_text in (False, True):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.encode_special_tokens = as_text
        ids, lengths = encoding.TextEncoder(tokenizer_path, special_as_text=as_text).encode(pa.array(texts))
        assert ids.tolist() == [i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids]
        assert len(lengths) == 4


def encoded(path, docs, end):
    tokenizer = Tokenizer.from_file(path)
    return {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, end], "<u4") for r in docs.collect()}


def test_packing_places_every_id_once(odd_docs, tokenizer_path):
    ids, sequences, pieces = encoded(tokenizer_path, odd_docs, 1), defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(odd_docs, tokenizer_path, window=256).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) == zlib.crc32(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for parts in [*sequences.values(), *pieces.values()]:
        assert [a for a, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
    assert {k: sum(n for _, n in v) for k, v in pieces.items()} == {k: len(v) for k, v in ids.items()}
    assert max(sum(n for _, n in v) for v in sequences.values()) <= 256


def test_non_negative_least_squares_meets_its_conditions():
    draw = np.random.default_rng(1)
    a, b = draw.random((20, 60)), draw.random(20) * 5
    x = packing.non_negative_least_squares(a, b)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -1e-6).all() and np.abs(slope[x > 0]).max() < 1e-6


def test_token_files_read_back(odd_docs, tokenizer_path, scratch):
    ids, at = encoded(tokenizer_path, odd_docs, 0), 0
    found = {r.doc_id: r for r in token_files.read_token_files(token_files.write_token_files(odd_docs, scratch, tokenizer_path)).collect()}
    for k in sorted(ids):
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (at, len(ids[k]), zlib.crc32(ids[k]))
        at += len(ids[k])


def test_near_duplicates_on_odd_rows(odd_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(odd_docs).collect()}
    assert [found[i][0] for i in range(6)] == [0, 0, 0, 1, 1, 1]
    assert [found[i][1] for i in range(11)] == [0, 1, 2, 3, 3, 5, 6, 7, 8, 8, 8]


def test_near_duplicates_at_a_lower_share(spark):
    # Made-up pairs of texts that share 26 of their 50 words.
    words = [[f"w{pair}x{k}" for k in range(50)] for pair in range(40)]
    docs = [(2 * pair + half, " ".join(w[:38] if half else w[12:])) for pair, w in enumerate(words) for half in (0, 1)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), size=1, percent=50).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i, _ in docs}
    assert (near_duplicates.band_count(80), near_duplicates.most_different(80)) == (60, 275)


def test_decontamination_equals_plain_search(spark):
    benchmark = spark.createDataFrame([(1, " ".join(WORDS)), (2, "short item"), (3, None), (None, "nameless words")], "item_id long, text string")
    docs = spark.createDataFrame([(0, "x " + " ".join(WORDS[:11]) + " y"), (1, "A Short, ITEM"), (2, " ".join(WORDS[:9])), (3, None), (4, "nameless words")], "doc_id long, text string")
    for block in (500_000, 3):  # the benchmark in one block and in several
        rows = {r.doc_id: r.found for r in decontamination.find_passages(docs, benchmark, "found", most_words=block).collect()}
        assert [(rows[i].n_words, rows[i].n_hit, rows[i]["items"]) for i in range(5)] == [(13, 11, ["1"]), (3, 2, ["2"]), (9, 0, []), (0, 0, []), (2, 2, [])]


def test_url_rules(spark):
    urls = [("http://a.NET/x?q", "net/", "block"), ("http://b.example.net/en/1", "example.net/en/", "allow"), ("http://planet/", None, "allow"), (None, None, "allow"), ("no host", None, "allow"), ("http://x.org/fr", None, "allow")]
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = url_filter.judge_urls(spark.createDataFrame([(u, "clash", 1) for u, _, _ in urls], "url string, path string, best int"), rules).collect()
    assert {(r.url, r.rule, r.verdict) for r in found} == set(urls)


def plain_child(key, weights, path):
    def time(i):
        drawn = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42)
        for part in (len(path), *path, i):
            drawn = xxhash.xxh64_intdigest(part.to_bytes(4, "little"), drawn)
        return -math.log(((drawn >> 11) + 0.5) / (1 << 53)) / weights[i]

    return min(range(len(weights)), key=time)


def test_shards_equal_a_plain_descent(spark):
    weights = [1.0 + i % 3 for i in range(40)]
    tree = sharding.tree_of(weights)
    assert [len(racks) for racks in tree] == [4, 4]
    moved = 0
    for r in sharding.place_documents(spark.range(2000).selectExpr("id AS doc_id", "'x' AS text"), weights).collect():
        region = plain_child(r.doc_id, [sum(map(sum, racks)) for racks in tree], ())
        rack = plain_child(r.doc_id, list(map(sum, tree[region])), (region,))
        assert r.shard == region * 20 + rack * 5 + plain_child(r.doc_id, tree[region][rack], (region, rack))
        assert r.grown_shard in (r.shard, 40)
        moved += r.grown_shard == 40
    assert 5 < moved < 60


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "CAST(NULL AS STRING) AS text")
    rows = sharding.place_documents(docs, [1.0] * 7 + [3.0]).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    sizes = defaultdict(list)
    for r in rows:
        sizes[r.shard].append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in sizes.values())
    assert 750 < len(sizes[7]) < 1050  # three tenths of 3,000


@pytest.mark.parametrize("slab_rows", [100, 10_000])
def test_vector_search_equals_brute_force(spark, slab_rows):
    draw = np.random.default_rng(3)
    vectors = {i: draw.integers(-4, 5, 8).tolist() for i in range(400)}  # many equal scores
    rows = [(i, v, 0, "") for i, v in vectors.items()] + [(400, None, 0, ""), (401, [9] * 3, 0, ""), (402, [], 0, "")]  # the last take no part
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, slab int, floor string")
    asking = table.where("vec_id < 30 OR vec_id >= 400")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_scores(asking, table, slab_rows=slab_rows).collect()}
    for q in range(30):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(found) == 150
    assert vector_search.top_scores(table, table.where("vec_id > 999")).isEmpty()


def test_blocks_of_clustered_vectors_are_skipped():
    draw = np.random.default_rng(5)
    centres = draw.integers(-200, 200, (50, 16))
    vectors = centres[draw.integers(0, 50, 6400)] + draw.integers(-5, 6, (6400, 16))
    index = vector_search.BlockIndex(np.arange(6400), vectors)
    row, ids, scores = index.search(np.arange(100), vectors[:100], 5)
    every = vectors[:100] @ vectors.T
    every[np.arange(100), np.arange(100)] = np.iinfo(np.int64).min
    assert scores.reshape(100, 5).tolist() == np.sort(every, axis=1)[:, :-6:-1].tolist()
    assert index.scored < 0.2 * 100 * 100  # of 100 blocks for each of 100 queries


def test_empty_tables(spark, tokenizer_path, scratch):
    docs = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_documents(docs, tokenizer_path).isEmpty()
    assert token_files.read_token_files(token_files.write_token_files(docs, scratch, tokenizer_path)).isEmpty()
    assert near_duplicates.group_near_duplicates(docs).isEmpty()
    assert decontamination.find_passages(docs, benchmark, "found").isEmpty()
    assert sharding.place_documents(docs, [1.0] * 3).isEmpty()
