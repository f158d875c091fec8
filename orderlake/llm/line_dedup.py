r"""Lines that many documents share, found without moving any text.

Every line becomes two 64-bit hashes of its key, with its document and position.
These rows are range-partitioned by hash and sorted by document and position, so
that a pass over each hash sees its first occurrence, the documents after it and
their number.  What comes back per document is a compressed bitmap of the lines
that stay, which is then applied to the text.

The few lines that occur most would make uneven ranges.  They are found with a
frequency sketch of fixed size and counted with partial sums instead.

A line's key is the line without white space at its ends, A-Z in lower case.
Blank lines always stay.  A NULL text is one empty line.  Rows with the same id
and text are one document; a NULL id is an id like any other.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import UPPER, WHITE_SPACE, staged

#: Lines that are counted apart; any other line is less than this part of all lines.
FREQUENT_LINES = 1000
DOCUMENT = ["doc_id", "body"]
LINE = ["line_hash", "check_hash"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """The line without outer white space, A-Z in lower case and nothing else changed.

    ``lower`` also changes other letters, so it serves only lines without such
    capitals; ``translate`` is exact but slow.
    """
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"),
                  F.translate(trimmed, UPPER, UPPER.lower())).otherwise(F.lower(trimmed))


def line_rows(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank: its hashes, document and position."""
    key = F.col("line_key")
    return (docs.select("doc_id", F.xxhash64("text").alias("body"),
                        F.posexplode(_lines(F.col("text"))).alias("position", "line"))
            .select(*DOCUMENT, "position", _key(F.col("line")).alias("line_key"))
            .filter(key != "")
            .select(F.xxhash64(key).alias("line_hash"), F.xxhash64(F.lit(1), key).alias("check_hash"),
                    *DOCUMENT, "position"))


def repeated_lines(lines: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """Document and position of every line to drop."""
    sketch = lines.agg(F.expr(f"approx_top_k(line_hash, {FREQUENT_LINES}, {10 * FREQUENT_LINES})"))
    frequent = F.col("line_hash").isin([row["item"] for row in sketch.head()[0]])

    in_document = Window.partitionBy(*LINE).orderBy(*DOCUMENT, "position")
    rest = (lines.filter(~frequent).repartitionByRange(*LINE)
            .withColumn("nth_document", F.dense_rank().over(
                Window.partitionBy(*LINE).orderBy(*DOCUMENT)))
            .withColumn("nth_line", F.row_number().over(in_document))
            .withColumn("documents", F.max("nth_document").over(Window.partitionBy(*LINE)))
            .filter(F.col("documents") >= min_documents)
            .select(*DOCUMENT, "position", (F.col("nth_line") == 1).alias("first")))

    top = lines.filter(frequent)
    place = F.struct(*DOCUMENT, "position")
    counted = (top.groupBy(*LINE, *DOCUMENT).agg(F.min("position").alias("position"))
               .groupBy(*LINE).agg(F.count("*").alias("documents"), F.min(place).alias("first_place"))
               .filter(F.col("documents") >= min_documents))
    # At most FREQUENT_LINES rows, but for clashing hashes.
    top = (top.join(F.broadcast(counted), LINE)
           .select(*DOCUMENT, "position", place.eqNullSafe(F.col("first_place")).alias("first")))

    dropped = rest.unionByName(top)
    return (dropped.filter(~F.col("first")) if keep_first else dropped).drop("first")


def bitmaps(dropped: DataFrame) -> DataFrame:
    """Per document, the 64-line words of its bitmap that have a line to drop, as a map.

    A set bit drops the line; words that are missing keep all their lines.
    """
    bit = F.expr("shiftleft(1L, position % 64)")
    return (dropped.groupBy(*DOCUMENT, F.expr("position div 64").cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy(*DOCUMENT).agg(F.map_from_entries(
                F.collect_list(F.struct("word", "bits"))).alias("bitmap")))


def apply_bitmaps(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``n_lines``, ``n_dropped`` and the ``kept_text``."""
    found = found.select(F.col("doc_id").alias("found_id"), F.col("body").alias("found_body"),
                         "bitmap").hint("shuffle_hash")
    joined = (docs.withColumn("body", F.xxhash64("text"))
              .join(found, F.col("doc_id").eqNullSafe(F.col("found_id"))
                    & (F.col("body") == F.col("found_body")), "left"))
    lines = _lines(F.col("text"))
    words = F.transform(F.sequence(F.lit(0), F.expr("size(all_lines) div 64").cast("int")),
                        lambda word: F.coalesce(F.try_element_at("bitmap", word), F.lit(0).cast("long")))
    kept = F.expr("filter(all_lines, (line, i) -> "
                  "(shiftright(words[cast(i div 64 AS int)], cast(i % 64 AS int)) & 1L) = 0)")
    return (joined.withColumn("all_lines", lines)
            .withColumn("words", F.when(F.col("bitmap").isNotNull(), words))
            .withColumn("kept_lines", F.when(F.col("bitmap").isNull(), F.col("all_lines")).otherwise(kept))
            .select(*docs.columns, F.size("all_lines").cast("long").alias("n_lines"),
                    (F.size("all_lines") - F.size("kept_lines")).cast("long").alias("n_dropped"),
                    F.concat_ws("\n", "kept_lines").alias("kept_text")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_documents: int = 10,
                        keep_first: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``text``, ``n_lines``, ``n_dropped`` and ``kept_text`` of every row.

    Drops the lines whose key is in at least ``min_documents`` documents; with
    ``keep_first``, the first of them by document and position stays.  Other
    columns of ``docs`` come along if named in ``carry``.
    """
    # In one column, so that their names can't meet those of the steps below.
    carried = [F.struct(*carry).alias("carried")] if carry else []
    docs = docs.select("doc_id", "text", *carried)
    lines = staged(spark, line_rows(docs), "line-hashes")
    found = apply_bitmaps(docs, bitmaps(repeated_lines(lines, min_documents, keep_first)))
    return found.select("*", "carried.*").drop("carried") if carry else found
