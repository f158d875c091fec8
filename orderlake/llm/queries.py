"""The corpus operators applied to a stored corpus, with production parameters.

Each function takes ``(spark, base_dir)`` and returns one row per document of
``documents`` (or per finding), with digests in place of whole texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (bpe, decontamination, exact_dedup, language_id, lexical_search, license_scan,
                           line_dedup, page_text, secret_scan, simhash, substring_dedup, token_alignment,
                           token_counts)
from orderlake.llm.common import tokenizer_file
from orderlake.session import read_table


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _listed(values: Column) -> Column:
    return F.array_join(values, ",")


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document without the lines that ten documents or more share."""
    found = line_dedup.drop_repeated_lines(spark, _documents(spark, base_dir), min_documents=10)
    return found.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("kept_text")).alias("kept_sha256"))


def unigram_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens each document has under a 32,000-piece unigram vocabulary."""
    return token_counts.count_tokens(_documents(spark, base_dir), tokenizer_file("piece_bpe_32k.model"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of texts that differ in white space at most."""
    return exact_dedup.find_copies(spark, _documents(spark, base_dir))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and random strings."""
    ranks = [tokenizer_file(name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")]
    found = secret_scan.find_secrets(_documents(spark, base_dir), ranks)
    base = F.filter("secrets", lambda s: s["kind"] != "random")

    def span(s: Column) -> Column:
        return F.concat_ws(":", s["kind"], s["start"], s["end"])

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[number(kind) for kind in secret_scan.KINDS],
        _sha256(_listed(F.transform(base, span))).alias("base_sha256"),
        _listed(F.transform("secrets", span)).alias("spans"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out of training."""
    docs = _documents(spark, base_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                    "score", "accepted")


def licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = license_scan.find_licenses(_documents(spark, base_dir))
    base, starts = F.col("phrases.label"), F.col("phrases.start")
    # An exact phrase counts in full.
    best = F.greatest(F.when(F.size("phrases") > 0, 1.0).otherwise(0.0),
                      F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        _listed(F.array_sort(F.array_distinct(base))).alias("base_labels"),
        _listed(F.array_sort(F.array_union(base, F.col("notices.label")))).alias("labels"),
        best.alias("score"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_benchmark_items(_documents(spark, base_dir),
                                                read_table(spark, base_dir, "benchmark"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints are linked by two differing bits at most."""
    found = simhash.near_duplicates(spark, _documents(spark, base_dir), width=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
                        "component_id")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text they decode to."""
    found = bpe.encode_decode(_documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _sha256(_listed(F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                        _sha256(F.col("decoded")).alias("decoded_sha256"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document without 200-byte strings that occur more than once."""
    found = substring_dedup.drop_repeated_strings(spark, _documents(spark, base_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by their words."""
    return lexical_search.rank_documents(spark, _documents(spark, base_dir),
                                         read_table(spark, base_dir, "benchmark"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return (page_text.extract_text(read_table(spark, base_dir, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two vocabularies' tokens group in each document, and how common its links are in the corpus."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = token_alignment.align_tokens(_documents(spark, base_dir), tokenizer_file("byte_bpe_50k.tiktoken"), model)
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256(F.col("groups")))
    return (token_alignment.weigh_links(spark, found.withColumn("groups_sha256", digest).drop("groups"), model)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
