"""Exact and near deduplication against brute-force versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from chatpulse.llm import grace_dedup, odd_sketches

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def order(key):
    return key is None, key or 0


@pytest.mark.parametrize("table_bytes", [48 << 20, 20_000])  # in memory, and through spill files
def test_exact_copies_match_whole_texts(spark, docs, table_bytes):
    rows, groups = docs.collect(), defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    found = grace_dedup.exact_copies(spark, docs, table_bytes=table_bytes).collect()
    expected = [(i, min(ids, key=order), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(expected)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({e[3] for e in expected})
    left = grace_dedup.without_exact_copies(spark, docs, table_bytes=table_bytes)
    assert left.schema.names == docs.schema.names
    assert sorted((r.doc_id for r in left.collect()), key=order) == sorted((min(g, key=order) for g in groups.values()), key=order)


def shingles(text, n):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n", [2, 5])
def test_near_copies_match_all_pairs(spark, docs, n):
    rows = docs.collect()
    sets, leader = [shingles(r.text, n) for r in rows], list(range(len(rows)))

    def root(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                leader[root(i)] = root(j)
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[root(i)].append(r.doc_id)
    found = odd_sketches.near_copies(spark, docs, words=n).select("row.doc_id", "n_shingles", "component_id", "stays").collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter(
        (r.doc_id, len(s), min(groups[root(i)], key=order)) for i, (r, s) in enumerate(zip(rows, sets)))
    assert sum(r.stays for r in found) == len(groups)


def test_leftover_components_are_joined(spark):
    """A chain in which neighbours are alike, but the ends are not."""
    words = [f"w{i}" for i in range(130)]
    chain = spark.createDataFrame([(i, " ".join(words[i * 3:i * 3 + 70])) for i in range(20)], "doc_id long, text string")
    found = odd_sketches.near_copies(spark, chain, words=2).select("row.doc_id", "component_id").collect()
    assert {r.component_id for r in found} == {0}


def test_near_copies_behind_unlike_texts(spark):
    """Two near copies that meet only in buckets whose first texts are like neither."""
    chance, common = random.Random(3), [f"c{i}" for i in range(40)]
    rows = [" ".join(chance.sample(common, 22) + [f"w{n}_{i}" for i in range(18)]) for n in range(3000)]
    rows += [" ".join([*common, "one", "two"]), " ".join([*common, "three", "four"])]
    texts = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
    found = odd_sketches.near_copies(spark, texts, words=1).select("row.doc_id", "component_id").collect()
    assert {r.doc_id: r.component_id for r in found} == {i: min(i, 3000) for i in range(3002)}


def test_empty_tables(spark, no_docs):
    assert grace_dedup.exact_copies(spark, no_docs).isEmpty()
    assert grace_dedup.without_exact_copies(spark, no_docs).isEmpty()
    assert odd_sketches.near_copies(spark, no_docs).isEmpty()
