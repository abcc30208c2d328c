"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written and read again
before the next one starts, so a failed run that has a name can go on from its last finished stage. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import language_id, queries, subword
from barcast.llm.line_dedup import drop_boilerplate
from barcast.llm.mixing import mix_sources
from barcast.llm.near_dedup import near_duplicates
from barcast.session import checkpoint_root, read_table
from barcast.sources.store import path_exists


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter. The others get the language found, where they have none: ``und`` if no document has a label to learn from."""
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(lettered, language_id.train(docs), lang_col="__lang", score_col="__score")
    lang = F.coalesce("lang", "__lang").alias("lang")
    return found.select(*[lang if c == "lang" else F.col(f"`{c}`") for c in docs.columns])


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out that more than a tenth of a source's documents repeat."""
    cleaned = drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest identifier."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents until every domain, language and source fills its share; scarce ones repeat up to four times."""
    return mix_sources(docs, queries.category_levels(), weights=queries.MIX_WEIGHTS)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token identifiers of each drawn document."""
    return subword.encode(docs.select("doc_id", "lang", "source", "text"), queries.piece_model_path()).drop("text")


STAGES = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table; the stages' results stay in the shared folder.

    A run with a ``name`` skips the stages that an earlier run of that name finished.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{name or uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (stage_name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{stage_name}.parquet"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
