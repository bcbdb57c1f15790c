"""Near-duplicate groups against a brute-force comparison of all pairs (texts are made up)."""

import random
import re

from bullpen.llm import similarity_join
from bullpen.llm.similarity_join import similar_documents

SCHEMA = "doc_id long, text string, component_id string, band int"


def made_up_texts():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "one two", "ONE  two", "one two three"]
    for size in (12, 60, 300):
        base = [pick.choice(words) for _ in range(size)]
        for changes in (0, 0, 1, 2, size // 40, size // 20):
            copy = list(base)
            for _ in range(changes):
                copy[pick.randrange(size)] = pick.choice(words)
            texts.append(" ".join(copy))
    return texts


def brute_force(texts, length=5, percent=75):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        n = min(length, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    roots, links = list(range(len(sets))), [0] * len(sets)
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
                roots = [new if r == old else r for r in roots]
    return {i: (len(sets[i]), roots[i], links[i]) for i in range(len(sets))}


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs).collect()}
    assert found == brute_force(texts)
    assert max(links for *_, links in found.values()) >= 3


def test_rows_of_common_sets_get_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "COMMON_SETS", 4)
    texts = made_up_texts()
    texts += [texts[0]] * len(texts)  # over half of all rows have one set
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs).collect()}
    assert found == brute_force(texts)


def test_a_group_of_many_blocks_broadcasts_each_set_once(spark, monkeypatch):
    texts, sizes = made_up_texts(), []
    monkeypatch.setattr(similarity_join, "BLOCK_WEIGHT", 150)
    monkeypatch.setattr(similarity_join.F, "broadcast", lambda rows: sizes.append(rows.count()) or rows)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs).collect()}
    assert found == brute_force(texts)
    # The members of groups, and the sets that many rows have.
    assert len(sizes) == 2 and all(0 < size <= len(texts) for size in sizes)


def test_finds_all_pairs_at_a_low_threshold(spark):
    texts = []
    for pair in range(100):  # 20 of 40 runs of five words are shared
        shared = [f"p{pair}s{i}" for i in range(24)]
        texts += [" ".join(shared + [f"p{pair}{side}{i}" for i in range(10)]) for side in "ab"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(docs, percent=50).collect()}
    assert found == brute_force(texts, percent=50)
    assert all(links == 1 for *_, links in found.values())


def test_empty_table_and_rows_without_id(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f", "", 1), (4, "a b c d e f", "", 1)], SCHEMA)
    assert {tuple(r) for r in similar_documents(docs).collect()} == {(None, 2, 4, 1), (4, 2, 4, 1)}
