"""The ready-to-run corpus jobs on whole tables with odd rows, against plain Python over the same rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bullpen.llm import queries as jobs
from bullpen.llm.tokenizing import tokenizer_file

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def table(folder, name, *columns):
    """Rows of a table as tuples of the given columns."""
    read = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(read[c].to_pylist() for c in columns), strict=True))


def found_rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(pattern, text):
    return re.findall(pattern, (text or "").translate(LOWER))


def test_near_duplicates(spark, folder):
    sets = {}
    for doc_id, text in table(folder, "documents", "doc_id", "text"):
        own = words(r"[^\x20\x09-\x0D]+", text)
        sets[doc_id] = {tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()
    root = {doc_id: doc_id for doc_id in sets}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    by_size = sorted((len(s), doc_id) for doc_id, s in sets.items() if s)
    for at, (size, one) in enumerate(by_size):
        for larger, other in by_size[at + 1:]:
            if 100 * size < 75 * larger:
                break
            shared = len(sets[one] & sets[other])
            if 100 * shared >= 75 * (size + larger - shared):
                low, high = sorted((top(one), top(other)))
                root[high] = low
    expected = sorted((doc_id, len(s), top(doc_id)) for doc_id, s in sets.items())
    assert found_rows(jobs.near_duplicates(spark, folder), "doc_id", "n_shingles", "component_id") == expected
    assert any(doc_id != component for doc_id, _, component in expected)


def test_token_counts_and_records(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file(jobs.TOKENIZER))
    counts, records, start = [], [], 0
    for doc_id, text in sorted(table(folder, "documents", "doc_id", "text")):
        ids = library.encode(text or "", add_special_tokens=False).ids
        counts.append((doc_id, len((text or "").encode()), len(ids), len(ids) > 512))
        records.append((doc_id, start, len(ids) + 1, crc32(np.array([*ids, 0], "<u4").tobytes())))
        start += len(ids) + 1
    assert found_rows(jobs.token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit") == counts
    assert found_rows(jobs.token_record_digests(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == records


def test_chat_digests(spark, folder):
    rows = spark.read.parquet(f"{folder}/conversations.parquet")
    said = defaultdict(list)
    for conv_id, turn, role, text in table(folder, "conversations", "conv_id", "turn", "role", "text"):
        said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in said.items():
        turns.sort()
        loss = "".join(text for *_, role, text in turns if role == "assistant")
        expected.append((conv_id, len(turns), sha256("".join(f"{role}\n{text}\n" for *_, role, text in turns)),
                         len(loss), sha256(loss)))
    found = jobs.chat_digests(rows)
    assert found_rows(found, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256") == sorted(expected)
    assert found.where("formatted_chars < loss_chars").count() == 0


def test_resharded_documents(spark, folder):
    rows = jobs.resharded_documents(spark, folder).collect()
    texts = table(folder, "documents", "doc_id", "text")
    expected = sorted((doc_id, len((text or "").encode()) + 1, crc32((text or "").encode())) for doc_id, text in texts)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert sorted(sizes) == list(range(jobs.SHARDS))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    for shard in sizes:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_quality_scores(spark, folder):
    rows = jobs.quality_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, in table(folder, "documents", "doc_id"))
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    marked = defaultdict(set)
    for doc_id, quality in table(folder, "labels", "doc_id", "quality"):
        marked[doc_id].add(quality)
    judged = [r.predicted in marked[r.doc_id] for r in rows if r.held_out and marked[r.doc_id] in ({0}, {1})]
    assert len(judged) > 50 and sum(judged) >= 0.8 * len(judged)


def test_benchmark_hits(spark, folder):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item_id, text in table(folder, "benchmark", "item_id", "text"):
        own = words(pattern, text)
        length = min(13, len(own))
        for i in range(len(own) - length + 1 if length else 0):
            windows[tuple(own[i:i + length])].add(str(item_id))
    expected = []
    for doc_id, text in table(folder, "documents", "doc_id", "text"):
        own, hit, items = words(pattern, text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(own) - length + 1):
                if found := windows.get(tuple(own[i:i + length])):
                    hit.update(range(i, i + length))
                    items |= found
        expected.append((doc_id, len(own), len(hit), len(items), sha256(",".join(sorted(items))),
                         len(hit) > 0 and 20 * len(hit) >= len(own)))
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found_rows(jobs.benchmark_hits(spark, folder), *columns) == sorted(expected)
    assert any(row[-1] for row in expected)


def kept_vectors(folder):
    """Ids and vectors of the 64 finite components that nearly all rows have."""
    rows = [(i, v) for i, v in table(folder, "embeddings", "vec_id", "embedding")
            if v and len(v) == 64 and None not in v and np.isfinite(v).all()]
    rows.sort()
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)


def test_nearest_vectors(spark, folder):
    ids, vectors = kept_vectors(folder)
    ids, vectors = ids[vectors.any(axis=1)], vectors[vectors.any(axis=1)]
    expected = []
    for at in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
        distance[at] = np.inf
        expected += [(ids[at], rank, ids[i], distance[i])
                     for rank, i in enumerate(np.lexsort((ids, distance))[:10], 1)]
    found = found_rows(jobs.nearest_vectors(spark, folder), "query_id", "rank", "vec_id", "score")
    assert [r[:3] for r in found] == [tuple(map(int, r[:3])) for r in expected]
    assert np.allclose([r[3] for r in found], [r[3] for r in expected], rtol=1e-12)


def test_clustered_vectors(spark, folder):
    ids, vectors = kept_vectors(folder)
    whole = np.floor(vectors * 64).astype(np.int64)
    centroids = whole[sorted(range(len(ids)), key=lambda i: sha256(f"1:{ids[i]}"))[:16]]
    for step in range(4):
        distance = ((whole[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for own in set(cluster) if step < 3 else ():
            members = whole[cluster == own]
            centroids[own] = members.sum(axis=0) // len(members)
    nearest = distance.min(axis=1)
    names = [sha256(",".join(map(str, c))) for c in centroids.tolist()]
    expected = [(int(i), int(c), int(d), int(nearest[cluster == c].sum()), int(nearest.sum()), names[c])
                for i, c, d in zip(ids, cluster, nearest, strict=True)]
    columns = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    assert found_rows(jobs.clustered_vectors(spark, folder), *columns) == expected


def test_ranked_documents(spark, folder):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    docs = {i: Counter(words(pattern, text)) for i, text in table(folder, "documents", "doc_id", "text")}
    docs = {i: terms for i, terms in docs.items() if terms}
    total, length = len(docs), sum(terms.total() for terms in docs.values())
    held = Counter(term for terms in docs.values() for term in terms)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for t, df in held.items()}
    expected = []
    for item_id, text in table(folder, "benchmark", "item_id", "text"):
        query, scores = Counter(words(pattern, text)), []
        for doc_id, terms in docs.items():
            m = 75 + 25 * terms.total() * total // length
            score = sum(n * weight[t] * (1000000000 * terms[t] // (1000 * terms[t] + 12 * m))
                        for t, n in query.items() if t in terms)
            if score > 0:
                scores.append((-score, doc_id))
        expected += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:20], 1)]
    assert found_rows(jobs.ranked_documents(spark, folder), "item_id", "rank", "doc_id", "score") == sorted(expected)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def test_personal_data(spark, folder):
    rows = {r.doc_id: r for r in jobs.personal_data(spark, folder).collect()}
    texts = table(folder, "documents", "doc_id", "text")
    assert len(rows) == len(texts)
    for doc_id, text in texts:
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if holds(m[0])]
                 for kind, (pattern, holds) in BASE.items()}
        row, base = rows[doc_id], [s for own in spans.values() for s in own]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, spans.values()))
        assert row.base_sha256 == sha256(",".join(base))
        assert set(base) <= set(row.spans.split(","))


def test_mixed_documents(spark, folder):
    rows = jobs.mixed_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.source) for r in rows) == Counter(table(folder, "documents", "doc_id", "source"))
    assert len({(r.mix_slot, r.mix_row) for r in rows}) == len(rows)


def test_page_captures(spark, folder, scratch):
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    # Every third page is captured again, so that there are payloads to refer to.
    again = pages.where("page_id % 3 = 0").withColumn("page_id", F.col("page_id") + 1_000_000)
    pages.union(again).write.parquet(f"{scratch}/pages.parquet")
    first, expected = {}, []
    for page_id, html in sorted(table(scratch, "pages", "page_id", "html")):
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        kind = ("response", None) if original == page_id else ("revisit", original)
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), *kind))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert found_rows(jobs.page_captures(spark, scratch), *columns) == expected
    assert sum(row[3] == "revisit" for row in expected) > 50
