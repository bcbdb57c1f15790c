"""Quality scores and benchmark hits on made-up texts."""

import random
import re

from bullpen.llm.decontamination import find_benchmark
from bullpen.llm.quality import score_quality, train_quality_model


def test_quality_separates_unseen_texts(spark):
    pick = random.Random(1)
    words = ["river", "stone", "walks", "under", "bright", "morning", "table"]
    good = [" ".join(pick.choices(words, k=30)).capitalize() + "." for _ in range(60)]
    bad = ["!! ".join(pick.choices(words, k=30)).upper() for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(good + bad), (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(7, None), (999, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i < 60) for i in range(120))
    assert scores[500] == scores[501] and 0 <= scores[500] <= 1
    alone = train_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, alone).collect()} == {0.5}


def brute_force(text, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        n = min(window, len(own))
        for start in range(len(own) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == own[start:start + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_benchmark_hits_equal_brute_force(spark):
    pick = random.Random(4)
    words = ["ab", "cd", "Éf", "gh1"]
    items = [(i, " ".join(pick.choices(words, k=n))) for i, n in enumerate([2, 5, 6, 9])] + [(10, None), (11, "...")]
    texts = [", ".join(pick.choices([*words, "zz"], k=n)).replace("ab", "AB") for n in (0, 3, 40, 200, 200)] + [None, items[3][1]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in find_benchmark(docs, benchmark, window=5).collect():
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force(row.text, items, 5)
        cut = [(row.text or "").encode()[s.start:s.end].decode() for s in row.spans]
        assert sum(len(re.findall(r"\w+", c)) for c in cut) == row.n_hit
    assert find_benchmark(docs, benchmark.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0
