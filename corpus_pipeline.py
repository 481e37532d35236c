"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on, with the same
columns; the last returns packed sequences. `run` writes every stage's result to the shared folder
and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.decontamination import drop_contaminated
from sparkmine.llm.jaccard_join import near_duplicates
from sparkmine.llm.language_id import fit_language_model, keep_identified
from sparkmine.llm.membership import mark_possible
from sparkmine.llm.packing import pack
from sparkmine.llm.secret_scan import redact_secrets
from sparkmine.plans.io import persist_result
from sparkmine.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language the identifier rejects, such as texts without letters."""
    return keep_identified(docs, fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word n-grams.

    Documents go by a code of id and text, so repeated ids and nulls are kept apart and a
    repeated row is a copy like any other.
    """
    code = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(code.alias("doc_id"), "text"), percent=80, shingle_words=5)
    found = persist_result(found.withColumnRenamed("doc_id", "_code"), "near-duplicates")
    kept = found.where("_code = component_id").select("_code").distinct()
    copies = found.groupBy("_code").agg(F.count("*").alias("n"), F.min("component_id").alias("first")).where("n > 1 or _code <> first")
    # Most documents are no copies of others, and stay where they are.
    marked = mark_possible(docs.withColumn("_code", code), copies, "_code")
    chosen = marked.where("possible").join(kept, "_code", "left_semi").dropDuplicates(["_code"])
    return marked.where("not possible").select(*docs.columns).unionByName(chosen.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences that need no padding."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = persist_result(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
