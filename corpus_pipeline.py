"""From raw documents to token ids: the corpus operators one after another.

Documents in no known language go, lines that many documents share stay only
where they come first, one document of each group of near copies stays, documents
that hold benchmark items go, and the rest is encoded.

Each stage takes ``(spark, docs, base_dir)`` with the columns of ``documents``
and gives the next one's input.  NULL and empty texts have no language and leave
at the first stage; every stage accepts them all the same.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, decontamination, language_id, line_dedup, simhash
from orderlake.llm.common import staged, tokenizer_file
from orderlake.session import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language a model trained on the labelled ones recognises."""
    predict = language_id.prediction(language_id.train(docs))
    return (docs.select(*COLUMNS, predict("text").alias("language"))
            .filter("language.accepted").select(*COLUMNS))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines of ten documents or more that an earlier one has."""
    found = line_dedup.drop_repeated_lines(spark, docs, min_documents=10, keep_first=True,
                                           carry=("lang", "source"))
    return found.select("doc_id", F.col("kept_text").alias("text"), "lang", "source",
                        F.char_length("kept_text").cast("long").alias("n_chars"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of 3-word shingles are 2 bits apart or less."""
    return simhash.one_of_each_group(spark, docs.select(*COLUMNS), width=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = docs.select(*COLUMNS)
    for search in decontamination.item_searches(read_table(spark, base_dir, "benchmark")):
        docs = staged(spark, docs.filter(F.size(search("text")["items"]) == 0), "without-items")
    return docs


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    code = bpe.coding(tokenizer_file("byte_bpe_50k.json"))
    return (docs.select("doc_id", "lang", "source", code("text").alias("code"))
            .select("doc_id", F.col("code.decoded").alias("text"), "lang", "source",
                    F.char_length("code.decoded").cast("long").alias("n_chars"),
                    F.size("code.ids").alias("n_tokens"), "code.ids"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result of all stages over ``documents``; each is written before the next one starts."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, base_dir), name.lower().replace(" ", "-"))
    return docs
