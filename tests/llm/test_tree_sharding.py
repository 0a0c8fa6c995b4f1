from __future__ import annotations

import zlib

from flightlake.llm.tree_sharding import shard_documents
from tests.conftest import data_dir
from tests.llm.conftest import prose


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = shard_documents(docs).toPandas()
    assert sorted(found["doc_id"]) == sorted(texts)
    assert all(size == len(texts[i].encode()) + 16 and crc == zlib.crc32(texts[i].encode())
               for i, size, crc in zip(found["doc_id"], found["size"], found["text_crc32"]))
    held = found.groupby("shard")
    assert sorted(held.groups) == list(range(40))
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in held)
    sizes = held["size"].sum()
    assert sizes.max() / sizes.mean() < 1.1 and sizes.min() / sizes.mean() > 0.9


def test_equal_texts_stay_in_one_shard_unless_they_exceed_it(spark):
    # A shard has room for 100 rows; the groups are a third, nine tenths and three times as large.
    texts = [("x" * 984, 30), ("y" * 984, 90), ("z" * 984, 300)]
    rows = [text for text, times in texts for _ in range(times)] + [prose(i, 200)[:984].ljust(984, "-") for i in range(1580)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = shard_documents(docs, shards=20).toPandas()
    assert len(found) == len(rows) == 2000
    shards = found.groupby("text_crc32")["shard"].nunique()
    most = {text: shards[zlib.crc32(text.encode())] for text, _ in texts}
    assert most == {"x" * 984: 1, "y" * 984: 1, "z" * 984: 3}
    assert (shards.drop([zlib.crc32(t.encode()) for t, _ in texts]) == 1).all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 20 and sizes.max() < 1.25 * sizes.mean() and sizes.min() > 0.8 * sizes.mean()
