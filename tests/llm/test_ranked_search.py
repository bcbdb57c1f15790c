"""Ranked search on made-up texts against scores of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np

from bullpen.llm.item_parts import item_parts
from bullpen.llm.ranked_search import Postings, Query, best_of_shard, search_ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    found = {}
    for item, text in queries:
        scores = []
        for i, own in counts:
            score = 0
            for term in terms(text):
                holding = sum(term in c for _, c in counts)
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                    norm = 75 + 25 * own.total() * n_docs // n_terms
                    score += weight * (10**9 * own[term] // (1000 * own[term] + 12 * norm))
            if score:
                scores.append((-score, i is None, i or 0))
        found[item] = [(n, None if unknown else i, -score) for n, (score, unknown, i) in enumerate(sorted(scores)[:k], 1)]
    return {item: rows for item, rows in found.items() if rows}


def ranked(frame):
    found = {}
    for row in frame.collect():
        found.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    return {item: sorted(rows) for item, rows in found.items()}


def test_search_equals_scores_of_all_documents(spark, scratch):
    pick = random.Random(8)
    words = ["the", "THE", "of", "a1", "Éa", "stone", "river", "x", "walks"] + [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(pick.choices(words, weights=range(len(words), 0, -1), k=pick.randint(1, 60)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "--"), (403, docs[5][1]), (5, docs[5][1]), (None, docs[5][1]), (404, "river, " * 90_000)]
    queries = [(i, " ".join(pick.choices(words, k=12))) for i in range(8)] + [(8, None), (9, "unseen"), (10, "river River stone")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    expected = plain(docs, queries, 5)
    assert ranked(search_ranked(frame, asked, f"{scratch}/a", k=5)) == expected
    small = search_ranked(frame, asked, f"{scratch}/b", k=5, part_chars=100, shard_bytes=3000, chunk_bytes=500)
    assert ranked(small) == expected
    assert search_ranked(frame.limit(0), asked, f"{scratch}/c").count() == 0
    assert search_ranked(frame, asked.limit(0), f"{scratch}/d").columns == ["item_id", "rank", "doc_id", "score"]


def test_no_accumulators_once_the_rest_cannot_reach_the_best():
    # Term 0 is rare and heavy, term 1 is everywhere: only the two documents with term 0 are scored.
    docs = np.concatenate([[3, 7], np.arange(10)])
    postings = Postings(np.array([0, 1]), np.array([0, 2, 12]), docs, np.full(12, 10), np.array([10, 10]))
    found, scores = best_of_shard(postings, Query([0, 1], [100, 1]), 2, 0)
    assert found.tolist() == [3, 7] and scores.tolist() == [1010, 1010]


def test_item_parts_keep_ids_together(spark):
    rows = [(1, "aaaa"), (1, "bbbb"), (1, "aaaa"), (2, None), (3, "cccccc"), (None, "d")]
    parts = list(item_parts(spark.createDataFrame(rows, "item_id long, text string"), most_chars=8))
    assert parts == [[(None, ["d"])], [(1, ["aaaa", "bbbb"])], [(2, [""]), (3, ["cccccc"])]]
