r"""Long byte strings that occur more than once anywhere in a corpus.

Every 200-byte window of a text has an anchor: the smallest hash of the 32-byte
strings in it.  Equal windows have equal anchors, so only windows whose anchor
occurs elsewhere can repeat.  Neighbouring windows with one anchor form a
segment, and a segment that stands elsewhere as a whole is repeated throughout.

The other segments are compared, in the order of their anchors, by the
Burrows-Wheeler transforms of shards of about a megabyte.  Neighbours in a shard's
order that agree for 200 bytes are repeated.  Where an anchor goes on in further
shards, their transforms are merged without sorting suffixes again: all suffixes
start out in one block, and each round moves from every suffix to the one two bytes
earlier and refines the interleave by these two bytes, which the transforms hold.
Suffixes in one block then share a prefix two bytes longer.  A block with suffixes of
one shard only has nothing to add to that shard's order and drops out; what is left
after 100 rounds repeats across shards.

An anchor with very much different text, such as the edge of a passage that a
third of all documents quote, isn't gathered: its windows are counted by 128-bit
hashes instead.

A NULL text counts as empty.  Rows with the same id and text are two texts, and
so repeat each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import staged

WINDOW = 200
GRAM = 32
#: Bytes of different segments of one anchor that are compared in one task.
GATHERED_BYTES = 8 << 20
#: Bytes of segments that are sorted together.
SHARD_BYTES = 1 << 20
_BLOCK = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)

DOCUMENT = ["doc_id", "body"]
SEGMENT = ["anchor", "digest"]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on."""
    hashes, power, width = (data.astype(np.uint64) + np.uint64(1)) * _MIX, int(_MIX), 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        power, width = power * power % (1 << 64), width * 2
    return hashes * _MIX


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each position on."""
    n = len(values) - width + 1
    rows = np.pad(values, (0, -len(values) % width), constant_values=~np.uint64(0)).reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def text_segments(data: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Anchor, digest, start and number of windows of each segment of a text.

    A segment in which its anchor stands twice may repeat itself.  A second row
    without windows sees to it that the segment is looked at.
    """
    grams = WINDOW - GRAM + 1
    for at in range(0, len(data) - WINDOW + 1, _BLOCK):
        hashes = gram_hashes(np.frombuffer(data[at:at + _BLOCK + WINDOW - 1], np.uint8))
        anchors = sliding_minimum(hashes, grams)
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        for anchor, start, end in zip(anchors[starts], starts.tolist(), [*starts[1:].tolist(), len(anchors)]):
            digest = xxhash.xxh64_intdigest(data[at + start:at + end + WINDOW - 1])
            yield int(anchor), digest, at + start, end - start
            if np.count_nonzero(hashes[start:end + grams - 1] == anchor) > 1:
                yield int(anchor), digest ^ 1, at + start, 0


def find_segments(docs: DataFrame) -> DataFrame:
    """The segments of every text: anchor, digest, document, start and number of windows."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                owners, found = [], []
                for i, data in enumerate(part["data"]):
                    rows = list(text_segments(data.as_py()))
                    found += rows
                    owners += [i] * len(rows)
                anchors, digests, starts, windows = zip(*found) if found else [()] * 4
                owners = pa.array(owners, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(anchors, np.uint64).view(np.int64)),
                     pa.array(np.array(digests, np.uint64).view(np.int64)),
                     part["doc_id"].take(owners), part["body"].take(owners),
                     pa.array(starts, pa.int32()), pa.array(windows, pa.int32())],
                    [*SEGMENT, *DOCUMENT, "start", "windows"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*DOCUMENT, "data").mapInArrow(
        find, f"anchor long, digest long, doc_id {id_type}, body int, start int, windows int")


@dataclass
class Shard:
    """The Burrows-Wheeler transform of some segments; a place is a suffix's rank."""

    #: Where each segment starts in the joined text, in which a free byte follows each segment.
    starts: np.ndarray
    #: The position in the joined text, by place.
    suffixes: np.ndarray
    #: The two bytes before the suffix, by place.
    before: np.ndarray
    #: The place of the suffix two bytes earlier, or -1 at a segment's start.
    earlier: np.ndarray
    #: Whether the suffix agrees with a neighbour for a whole window, by place.
    repeated: np.ndarray

    @classmethod
    def of(cls, segments: list[bytes]) -> "Shard":
        lengths = np.array([len(s) + 1 for s in segments])
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"\0".join([*segments, b""]), np.uint8)
        room = np.repeat(ends, lengths) - np.arange(1, len(data) + 1)
        suffixes, fresh = _sorted_suffixes(data, room)

        place = np.empty(len(data), np.int32)
        place[suffixes] = np.arange(len(data), dtype=np.int32)
        earlier = np.full(len(data), -1, np.int32)
        inside = np.arange(len(data)) - np.repeat(ends - lengths, lengths) >= 2
        earlier[place[inside]] = place[np.flatnonzero(inside) - 2]
        pairs = np.roll(data, 2).astype(np.uint16) << 8 | np.roll(data, 1)
        repeated = ~(fresh & np.append(fresh[1:], True)) & (room[suffixes] >= WINDOW)
        return cls(ends - lengths, suffixes, pairs[suffixes], earlier, repeated)

    def windows(self) -> list[np.ndarray]:
        """The positions of repeated windows in each segment."""
        found = np.sort(self.suffixes[self.repeated])
        return [part - start for part, start in
                zip(np.split(found, np.searchsorted(found, self.starts[1:])), self.starts)]


def _sorted_suffixes(data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes by their first ``WINDOW`` bytes, and whether each differs from the one before.

    ``room`` is the number of bytes up to the segment's end, which sorts before any byte.
    """
    depth, key = 7, np.zeros(len(data), np.int64)
    for k in range(depth):
        following = np.zeros(len(data), np.int64)
        following[:len(data) - k] = data[k:]
        key = key << 9 | np.where(room > k, following + 1, 0)
    while True:
        suffixes = np.argsort(key)
        fresh = np.diff(key[suffixes], prepend=-1) != 0
        if depth == WINDOW or fresh.all():
            return suffixes.astype(np.int32), fresh
        rank = np.empty(len(data), np.int64)
        rank[suffixes] = np.cumsum(fresh)
        further = min(depth, WINDOW - depth)
        key = rank << 32
        reaching = np.flatnonzero(room >= further)
        key[reaching] |= rank[reaching + further]
        depth += further


def mark_shared_windows(shards: list[Shard]) -> None:
    """Merge the shards' transforms and mark as repeated what stands in several of them."""
    sizes = [len(shard.suffixes) for shard in shards]
    first = np.cumsum([0, *sizes[:-1]])
    owner = np.repeat(np.arange(len(shards), dtype=np.int32), sizes)
    before = np.concatenate([shard.before for shard in shards])
    earlier = np.concatenate([np.where(shard.earlier < 0, -1, shard.earlier + np.int32(at))
                              for shard, at in zip(shards, first)])
    places, block = np.arange(len(owner)), np.zeros(len(owner), np.int32)
    for _ in range(WINDOW // 2):
        inside = earlier[places] >= 0
        places, block = places[inside], block[inside]
        symbols = before[places]
        order = np.argsort(symbols, kind="stable")
        places, block, symbols = earlier[places[order]], block[order], symbols[order]
        same = (symbols[1:] == symbols[:-1]) & (block[1:] == block[:-1])
        block = np.cumsum(np.append(False, ~same)[:len(places)], dtype=np.int32)
        owners = owner[places]
        mixed = np.zeros(len(places), bool)
        mixed[block[1:][same & (owners[1:] != owners[:-1])]] = True
        shared = mixed[block]
        places, block = places[shared], block[shared]
    for k, (shard, at) in enumerate(zip(shards, first)):
        shard.repeated[places[owner[places] == k] - at] = True


def _ranges(positions: np.ndarray) -> list[dict]:
    """Runs of neighbouring positions, the end exclusive."""
    if not len(positions):
        return []
    cuts = np.flatnonzero(np.diff(positions) > 1)
    return [{"first": int(a), "last": int(b)} for a, b in
            zip(positions[np.append(0, cuts + 1)], positions[np.append(cuts, -1)] + 1)]


_RANGES = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def compare_segments(segments: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per different segment (anchor, digest, data), the ``ranges`` of its repeated windows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            if len(shards) > 1:
                mark_shared_windows(shards)
            ranges = [_ranges(windows) for shard in shards for windows in shard.windows()]
            return pa.RecordBatch.from_arrays(
                [*(pa.array(ids, pa.int64()) for ids in zip(*keys)), pa.array(ranges, _RANGES)],
                [*SEGMENT, "ranges"])

        # Segments not yet in a shard, the shards before them, and the keys of both.
        held, size, shards, keys = [], 0, [], []
        for batch in batches:
            for row in (row for at in range(0, len(batch), 1000) for row in batch.slice(at, 1000).to_pylist()):
                if size >= shard_bytes:
                    shards.append(Shard.of(held))
                    held, size = [], 0
                if shards and row["anchor"] != keys[-1][0]:
                    if held:
                        shards.append(Shard.of(held))
                    yield found()
                    held, size, shards, keys = [], 0, [], []
                held.append(row["data"])
                size += len(row["data"])
                keys.append((row["anchor"], row["digest"]))
        if held:
            shards.append(Shard.of(held))
        if shards:
            yield found()

    return (segments.select(*SEGMENT, "data").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "anchor long, digest long, ranges array<struct<first:int,last:int>>"))


def count_windows(segments: DataFrame) -> DataFrame:
    """The same as ``compare_segments``, by counting the hashes of all windows."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (row for at in range(0, len(batch), 100) for row in batch.slice(at, 100).to_pylist()):
                data, n = row["data"], len(row["data"]) - WINDOW + 1
                hashes = [xxhash.xxh3_128_intdigest(data[i:i + WINDOW]) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["anchor"]] * n), pa.array([row["digest"]] * n),
                     pa.array(range(n), pa.int32()),
                     pa.array([h.to_bytes(16, "little") for h in hashes], pa.binary())],
                    [*SEGMENT, "first", "content"])

    rows = segments.select(*SEGMENT, "data").mapInArrow(
        windows, "anchor long, digest long, first int, content binary")
    repeated = rows.groupBy("content").count().filter("count > 1").select("content")
    return rows.join(repeated, "content", "left_semi").select(
        *SEGMENT, F.array(F.struct("first", (F.col("first") + 1).alias("last"))).alias("ranges"))


def repeated_spans(spark: SparkSession, docs: DataFrame, gathered: int = GATHERED_BYTES) -> DataFrame:
    """Document and byte ``span`` (first, last exclusive) of repeated windows; spans can overlap."""
    segments = staged(spark, find_segments(docs), "segments")
    anchors = (segments.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("low"),
                                              F.max("digest").alias("high"))
               .filter("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    crowded = staged(spark, segments.join(anchors, "anchor"), "crowded-segments")

    different = (crowded.filter("mixed AND windows > 0").groupBy(*SEGMENT)
                 .agg(F.count("*").alias("copies"), F.min(F.struct(*DOCUMENT, "start", "windows")).alias("at")))
    wanted = different.select(*SEGMENT, "copies", F.col("at.doc_id").alias("at_id"),
                              F.col("at.body").alias("at_body"), "at.start", "at.windows")
    data = (docs.join(wanted.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("at_id"))
                      & (F.col("body") == F.col("at_body")))
            .select(*SEGMENT, "copies", F.expr(f"substring(data, start + 1, windows + {WINDOW - 1})")
                    .alias("data")).dropDuplicates(SEGMENT))
    data = staged(spark, data, "segment-texts")
    many = (data.groupBy("anchor").agg(F.sum(F.length("data")).alias("size"))
            .filter(F.col("size") > gathered).select("anchor"))
    ranges = (compare_segments(data.join(many, "anchor", "left_anti"))
              .unionByName(count_windows(data.join(many, "anchor", "left_semi"))))
    ranges = staged(spark, ranges.filter(F.size("ranges") > 0), "repeated-ranges")

    whole = F.struct(F.col("start").alias("first"),
                     (F.col("start") + F.col("windows") + WINDOW - 1).alias("last"))
    copied = (different.filter("copies > 1").select(*SEGMENT, F.lit(True).alias("copied")))
    mixed = crowded.filter("mixed AND windows > 0")
    return (crowded.filter("NOT mixed").select(*DOCUMENT, whole.alias("span"))
            .unionByName(mixed.join(copied, SEGMENT).select(*DOCUMENT, whole.alias("span")))
            .unionByName(mixed.join(ranges, SEGMENT)
                         .select(*DOCUMENT, "start", F.explode("ranges").alias("range"))
                         .select(*DOCUMENT, F.struct(
                             (F.col("start") + F.col("range.first")).alias("first"),
                             (F.col("start") + F.col("range.last") + WINDOW - 1).alias("last")).alias("span"))))


def _cut(data: bytes, spans: list | None) -> tuple[bytes, int, int]:
    """What is left of a text without the spans, the number of bytes removed, and of runs."""
    if spans is None or not len(spans):
        return data, 0, 0
    kept, at, runs = [], 0, 0
    reached = -1
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if first > reached:
            kept.append(data[at:first])
            runs += 1
        at = reached = max(reached, last)
    kept.append(data[at:])
    left = b"".join(kept)
    return left, len(data) - len(left), runs


def drop_repeated_strings(spark: SparkSession, docs: DataFrame,
                          gathered: int = GATHERED_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every row."""
    docs = docs.select("doc_id", F.hash("text").alias("body"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    spans = (repeated_spans(spark, docs, gathered).groupBy(*DOCUMENT)
             .agg(F.collect_list("span").alias("spans"))
             .select(F.col("doc_id").alias("span_id"), F.col("body").alias("span_body"), "spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                data = part["data"].to_pylist()
                kept, removed, runs = zip(*map(_cut, data, part["spans"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(map(len, data), pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.join(spans.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("span_id"))
                      & (F.col("body") == F.col("span_body")), "left")
            .select("doc_id", "data", "spans")
            .mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))
