"""Benchmarks in several parts, and tables whose column names the operators use themselves."""

from collections import Counter

from pyspark.sql import functions as F

from bullpen.llm.components import connected_components
from bullpen.llm.decontamination import find_benchmark
from bullpen.llm.mixing import mix_sources
from bullpen.llm.resharding import reshard
from bullpen.llm.token_records import _encoder
from bullpen.llm.tokenizing import tokenizer_file


def test_a_benchmark_in_parts_gives_the_same_hits(spark):
    items = [(i, " ".join(f"w{(i * 3 + k) % 40}" for k in range(9))) for i in range(12)] + [(3, "w1 w2"), (None, "w7")]
    texts = [" ".join(f"w{(i * k) % 41}" for k in range(120)) for i in range(9)] + [" ".join(f"w{k % 40}" for k in range(200)), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (sorted(find_benchmark(docs, benchmark, window=5, part_chars=n).collect()) for n in (1 << 20, 40))
    assert whole == parts and max(r.n_hit for r in whole) > 100


def test_clashing_names_keep_their_rows(spark, scratch):
    names = ["mix_slot", "_source", "_place", "_number", "number", "block", "place", "_first", "first", "old", "row", "key0", "shard"]
    rows = [(i, "ab"[i % 2], *[i] * len(names)) for i in range(60)]
    frame = spark.createDataFrame(rows, "id long, source string, " + ", ".join(f"`{n}` long" for n in names))
    mixed = mix_sources(frame, ["id"], block_rows=4)
    kept = [c for c in frame.columns if c != "mix_slot"]
    assert mixed.columns == [*kept, "mix_slot", "mix_row"]
    assert Counter(map(tuple, mixed.select(kept).collect())) == Counter(map(tuple, frame.select(kept).collect()))
    moved = reshard(frame, f"{scratch}/shards", F.col("shard") % 2, 3, F.lit(5).cast("long"), ["id"])
    kept = [c for c in frame.columns if c != "shard"]
    assert Counter(map(tuple, moved.select(kept).collect())) == Counter(map(tuple, frame.select(kept).collect()))


def test_components_of_a_hub_and_a_chain(spark):
    links = [(0, i) for i in range(1, 300)] + [(1000 + i, 1001 + i) for i in range(40)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(300), 0), **dict.fromkeys(range(1000, 1041), 1000)}


def test_pieces_encode_as_the_library_does():
    tokenizer, cache, dtype = _encoder(tokenizer_file("byte_bpe_50k.json"))
    for text in ["Don't. it's,  'tis naïve!? a.b Ünï's œuvre... x×y÷z ǅ ɏɐ", " straße,straße;  \n\n\tA1 b2, .5", "<|endoftext|>a,", "", "日本語. é!"]:
        own = b"".join(map(cache.__getitem__, tokenizer.pieces(text)))
        assert list(memoryview(own).cast("H" if dtype.itemsize == 2 else "I")) == tokenizer.ids(text)
