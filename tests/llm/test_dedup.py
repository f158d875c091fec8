"""Line, exact and near duplicates against brute force."""

import hashlib
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import exact_dedup, line_dedup, queries, simhash
from orderlake.llm.components import component_labels
from .conftest import pairs, sorted_rows

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["odd_docs", "stored_docs", "empty_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


def kept_lines(rows, least, keep_first=False):
    documents, first = defaultdict(set), {}
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for doc_id, text in rows:
        for i, line in enumerate((text or "").split("\n")):
            documents[key(line)].add((doc_id, text))
    shared = {k for k, found in documents.items() if k and len(found) >= least}
    out = []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            if key(line) not in shared or keep_first and key(line) not in first:
                kept.append(line)
            first.setdefault(key(line), doc_id)
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("least", [2, 10])
@pytest.mark.parametrize("frequent", [1, 1000])
def test_shared_lines_leave_every_document(spark, docs, least, frequent, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT_LINES", frequent)
    found = line_dedup.drop_repeated_lines(spark, docs, min_documents=least)
    assert sorted_rows(found.select("doc_id", "n_lines", "n_dropped", "kept_text").collect()) == (
        sorted_rows(kept_lines(pairs(docs), least)))


@pytest.mark.parametrize("frequent", [1, 1000])
def test_first_of_the_shared_lines_can_stay(spark, stored_docs, frequent, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT_LINES", frequent)
    found = line_dedup.drop_repeated_lines(spark, stored_docs, min_documents=2, keep_first=True)
    assert sorted_rows(found.select("doc_id", "n_lines", "n_dropped", "kept_text").collect()) == (
        sorted_rows(kept_lines(pairs(stored_docs), 2, keep_first=True)))


def test_lines_beyond_one_bitmap_word(spark):
    """Made up: 200 lines, of which two documents share every third."""
    text = lambda own: "\n".join(f"shared {i}" if i % 3 == 0 else f"{own} {i}" for i in range(200))
    docs = spark.createDataFrame([(1, text("a")), (2, text("b"))], "doc_id long, text string")
    rows = line_dedup.drop_repeated_lines(spark, docs, min_documents=2).collect()
    assert [r.n_dropped for r in rows] == [67, 67]
    assert all("shared" not in r.kept_text and r.kept_text.count("\n") == 132 for r in rows)


def test_exact_copies(spark, docs):
    groups = defaultdict(list)
    squeeze = lambda text: re.sub("[ \t-\r]", "", text or "")
    rows = pairs(docs)
    for doc_id, text in rows:
        groups[squeeze(text)].append((-len(text or ""), doc_id is None, doc_id))
    expected, done = [], set()
    for doc_id, text in rows:
        body = squeeze(text)
        best = min(groups[body])
        kept = (-len(text or ""), doc_id is None, doc_id) == best and body not in done
        if kept:
            done.add(body)
        expected.append((doc_id, best[2], len(groups[body]), kept, hashlib.sha256(body.encode()).hexdigest()))
    assert sorted_rows(exact_dedup.find_copies(spark, docs).collect()) == sorted_rows(expected)


def test_one_of_equal_rows_stays(spark):
    """Made up: a row three times, and a longer text of the same id."""
    docs = spark.createDataFrame([(1, "a b")] * 3 + [(1, "a  b"), (2, None), (2, None)],
                                 "doc_id long, text string").repartition(3)
    kept = exact_dedup.find_copies(spark, docs).filter("kept").collect()
    assert sorted((r.keep_id, r.group_size) for r in kept) == [(1, 4), (2, 2)]


def brute_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42)
              for i in range(max(1, len(words) - width + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(marks, distance):
    label = {m: m for m in marks}

    def root(m):
        while label[m] != m:
            m = label[m]
        return m

    for a in marks:
        for b in marks:
            if a < b and bin(a ^ b).count("1") <= distance:
                label[root(a)] = root(b)
    return {m: root(m) for m in marks}


def test_near_copies(spark, docs):
    rows = [(doc_id, brute_fingerprint(text)) for doc_id, text in pairs(docs)]
    roots = brute_components({m for _, m in rows}, 2)
    least = {}
    for doc_id, mark in rows:
        if doc_id is not None:
            least[roots[mark]] = min(doc_id, least.get(roots[mark], doc_id))
    expected = [(doc_id, mark, least.get(roots[mark])) for doc_id, mark in rows]
    found = simhash.near_duplicates(spark, docs).collect()
    assert sorted_rows((r.doc_id, r.simhash % (1 << 64), r.component_id) for r in found) == (
        sorted_rows(expected))


@pytest.mark.parametrize("distance", [0, 2])
def test_links_join_all_near_fingerprints(spark, distance):
    """Made-up fingerprints around a few centres, so that chains and dense groups occur."""
    import random
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(4)]
    marks = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4)))
             for c in centres for _ in range(60)} | {draw.getrandbits(64) for _ in range(100)}
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    values = spark.createDataFrame([(signed(m),) for m in marks], "simhash long")
    labels = {r.node: r.label for r in component_labels(spark, simhash.near_links(values, distance)).collect()}
    expected = brute_components(marks, distance)
    groups = lambda label: sorted(sorted(g) for g in _grouped(marks, label).values())
    assert groups(lambda m: labels.get(signed(m), signed(m))) == groups(expected.get)


def _grouped(marks, label):
    groups = defaultdict(list)
    for m in marks:
        groups[label(m)].append(m)
    return groups


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(300)] + [(7, 7)]
    found = component_labels(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.label for r in found} == (
        {i: 0 for i in range(1, 301)} | {1001 + i: 1000 for i in range(300)})


def test_queries_keep_every_document(spark, stored_dir, stored_docs):
    ids = sorted_rows(stored_docs.select("doc_id").collect())
    for query in (queries.shared_lines, queries.exact_copies, queries.near_copies):
        assert sorted_rows(query(spark, stored_dir).select("doc_id").collect()) == ids
    lines = queries.shared_lines(spark, stored_dir).select("doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert sorted_rows(lines.collect()) == sorted_rows(
        (i, n, dropped, hashlib.sha256(text.encode()).hexdigest())
        for i, n, dropped, text in kept_lines(pairs(stored_docs), 10))
    marks = queries.near_copies(spark, stored_dir).filter(F.length("fingerprint") != 16)
    assert marks.count() == 0
