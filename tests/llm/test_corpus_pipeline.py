"""Stages of the corpus pipeline on small made-up tables."""

import random
from collections import Counter

from tokenizers import Tokenizer

from bullpen.llm.tokenizing import tokenizer_file
from corpus_pipeline import keep_one_of_similar, run


def test_only_near_copies_are_removed(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(None, one), (None, two), (None, None), (5, three), (5, four), (3, four + " end"), (9, three), (None, three), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(tuple(r) for r in keep_one_of_similar(spark, docs, "").collect())
    assert found == Counter([(None, one), (None, two), (None, None), (5, three), (3, four + " end"), (5, "")])


def write_corpus(spark, folder, documents, benchmark, labels):
    for name, rows, schema in (
        ("documents", documents, "doc_id long, text string, lang string, source string, n_chars long"),
        ("benchmark", benchmark, "item_id long, text string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_run_removes_only_what_its_stages_reject(spark, scratch):
    pick = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("riv", "sto", "wal", "mor", "tab", "gre") for b in ("er", "ne", "king", "ning", "le", "en")]

    def prose(n):
        return " ".join(pick.choices(vocabulary, k=n)).capitalize() + "."

    good = [prose(60) for _ in range(90)]
    bad = [prose(60).upper().replace(" ", "!! ") for _ in range(60)]
    item = prose(20)
    texts = [*good, *bad]
    near, tainted, long = len(texts), len(texts) + 1, len(texts) + 2
    texts += [good[4] + " End.", prose(30) + " " + item, " ".join(prose(50) for _ in range(4000))]
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(texts)] + [(None, prose(70), None, None, None)]
    labels = [(i, int(i < 90), 0) for i in range(150)]
    write_corpus(spark, scratch, rows, [(1, item), (2, None)], labels)
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    kept = [row for row in rows if row[0] not in (near, tainted) and not 90 <= (row[0] or 0) < 150]
    found = run(spark, scratch).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter(
        (row[0], len(library.encode(row[1], add_special_tokens=False).ids) + 1) for row in kept)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    assert long in {r.doc_id for r in found}


def test_run_on_empty_tables_and_missing_texts(spark, scratch):
    write_corpus(spark, f"{scratch}/none", [], [], [])
    assert run(spark, f"{scratch}/none").count() == 0
    # Without labels every document scores one half, which keeps it.
    write_corpus(spark, f"{scratch}/odd", [(1, None, None, None, None), (2, "", "en", "a", 0), (2, "", "en", "a", 0)], [], [])
    assert Counter((r.doc_id, r.n_tokens) for r in run(spark, f"{scratch}/odd").collect()) == Counter({(1, 1): 1, (2, 1): 2})
