"""Repeated 200-byte strings against brute force."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries, substring_dedup

from .conftest import pairs, sorted_rows


def brute_force(rows):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(data[i:i + 200] for _, data in texts for i in range(len(data) - 199))
    out = []
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if seen[data[i:i + 200]] > 1:
                gone[i:i + 200] = b"\x01" * 200
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((doc_id, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.fixture(scope="session")
def quoting_docs(spark):
    """Made up: texts that quote passages around the limit, repeat themselves or are periodic."""
    draw = random.Random(3)
    noise = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    passage = noise(700)
    texts = [noise(300) + passage[a:a + n] + noise(90) for a, n in
             [(0, 700), (10, 199), (10, 190), (200, 260), (350, 350), (499, 201), (0, 700), (3, 697)]]
    texts += ["a" * 199, "b" * 200, "c" * 201, "de" * 150, "f" * 5000, "f" * 260, passage, passage]
    once = noise(230)
    texts += [once + noise(40) + once, noise(1000), "", None]
    texts += [noise(20) + passage[100:420] + noise(20) for _ in range(30)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


@pytest.mark.parametrize("gathered", [substring_dedup.GATHERED_BYTES, 1])
@pytest.mark.parametrize("name", ["quoting_docs", "odd_docs", "stored_docs", "empty_docs"])
def test_repeated_strings_leave_every_text(spark, request, name, gathered):
    docs = request.getfixturevalue(name)
    if gathered == 1 and name == "stored_docs":
        docs = docs.filter(F.length("text") < 2000)
    found = substring_dedup.drop_repeated_strings(spark, docs, gathered)
    rows = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert sorted_rows(rows) == sorted_rows(brute_force(pairs(docs)))


def test_stored_documents_without_repeated_strings(spark, stored_dir, stored_docs):
    found = queries.repeated_strings(spark, stored_dir)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted_rows(found.collect()) == sorted_rows(
        (*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in brute_force(pairs(stored_docs)))


def test_windows_across_blocks(monkeypatch):
    """A text longer than a block gives the same windows, none twice."""
    data = random.Random(1).randbytes(5000)
    monkeypatch.setattr(substring_dedup, "_BLOCK", 700)
    windows = sorted(start + i for _, _, start, n in substring_dedup.text_segments(data) for i in range(n))
    assert windows == list(range(len(data) - 199))


@pytest.mark.parametrize("n_shards", [1, 2, 5])
def test_merged_shards_find_every_repeated_window(n_shards):
    """Made-up segments of few letters, periodic ones, zero bytes and copies, dealt over shards."""
    draw = random.Random(n_shards)
    core = bytes(draw.choices(b"ab\0", k=450))
    segments = [core[a:a + n] for a, n in [(0, 450), (1, 300), (0, 200), (249, 201), (3, 447), (250, 200)]]
    segments += [b"\0" * 200, b"\0" * 230, b"ab" * 130, b"ba" * 101, bytes(draw.choices(b"ab", k=900)), core]
    segments += [draw.randbytes(7) + core[at:at + 260] + draw.randbytes(5) for at in range(0, 190, 9)]
    draw.shuffle(segments)
    seen = Counter(s[i:i + 200] for s in segments for i in range(len(s) - 199))
    parts = [segments[k::n_shards] for k in range(n_shards)]
    shards = [substring_dedup.Shard.of(part) for part in parts]
    substring_dedup.mark_shared_windows(shards)
    for part, shard in zip(parts, shards):
        assert [w.tolist() for w in shard.windows()] == [
            [i for i in range(len(s) - 199) if seen[s[i:i + 200]] > 1] for s in part]


@pytest.mark.parametrize("shard_bytes", [1, 900, 1 << 20])
def test_anchors_that_go_on_in_further_shards(spark, shard_bytes):
    """Made-up segments of three anchors; the size of a shard doesn't change what is found."""
    draw = random.Random(5)
    cores = [draw.randbytes(400) for _ in range(3)]
    rows = [(i % 3, i, cores[i % 3][at:at + n]) for i, (at, n) in enumerate(
        [(0, 400), (0, 210), (5, 200), (150, 250), (200, 200), (0, 201), (9, 205), (1, 200), (180, 220), (7, 350)])]
    rows.append((7, 99, draw.randbytes(260)))
    seen = Counter(data[i:i + 200] for _, _, data in rows for i in range(len(data) - 199))
    segments = spark.createDataFrame(rows, "anchor long, digest long, data binary")
    found = {row.digest: [i for r in row.ranges for i in range(r.first, r.last)]
             for row in substring_dedup.compare_segments(segments, shard_bytes).collect()}
    assert found == {digest: [i for i in range(len(data) - 199) if seen[data[i:i + 200]] > 1]
                     for _, digest, data in rows}
