"""The corpus operators over whole tables, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import byte_bpe, language_id, pivot_search, subword, token_alignment, warc
from barcast.llm.common import TableFolder
from barcast.llm.exact_dedup import exact_dedup
from barcast.llm.line_dedup import drop_boilerplate
from barcast.llm.merkle import merkle_proofs
from barcast.llm.mixing import mix_sources
from barcast.llm.near_dedup import near_duplicates
from barcast.llm.suffix_dedup import remove_repeats
from barcast.session import checkpoint_root, read_table

#: Files of the public vocabularies, in the folder that TOKENIZER_DIR names.
PIECE_MODEL, BPE_MODEL, BPE_RANKS = "piece_bpe_32k.model", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group with the same text, apart from white space."""
    return exact_dedup(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere too."""
    cut = remove_repeats(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def boilerplate_free(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that more than a tenth of their site's documents repeat."""
    return drop_boilerplate(read_table(spark, sf_dir, "documents"), dropped_col="n_dropped")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group linked by a shingle similarity of 0.75 or more."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def category_levels() -> dict:
    """Domain, language and source of a document; sources are dealt to four domains by a hash of their name."""
    return {"domain": F.concat(F.lit("domain-"), F.pmod(F.crc32(F.col("source").cast("binary")), F.lit(4))),
            "lang": F.col("lang"), "source": F.col("source")}


#: Target weights of the mix: the first domain counts twice as much as others, the last one half, and English twice within each of the two.
MIX_WEIGHTS = {("domain-0",): 2.0, ("domain-3",): 0.5, ("domain-0", "en"): 2.0, ("domain-3", "en"): 2.0}


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A training mix as large as the corpus, weighted by ``MIX_WEIGHTS``, no document more than four times."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, category_levels(), weights=MIX_WEIGHTS, epoch_col="epoch")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw a quarter of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~language_id.held_out("doc_id")))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding against all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return pivot_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0).select("vec_id"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, read them back and report each record."""
    folder = f"{checkpoint_root(spark)}/web-archives-{uuid.uuid4().hex}"
    index = warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    records = warc.read_archives(index, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_model_path(folder: str | None = None) -> str:
    return vocabulary(PIECE_MODEL, folder)


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token identifiers of every document, and whether decoding them gives the text back."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = piece_model_path()
    decoded = subword.decode(subword.encode(docs, model), model, text_col="decoded")
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The proof of every document in a hash tree of the corpus, and whether a copy with some texts in lower case passes it."""
    docs = read_table(spark, sf_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(altered, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    return merkle_proofs(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"text": text})


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how common their linked tokens are in the corpus."""
    aligned = token_alignment.align_tokens(read_table(spark, sf_dir, "documents"), vocabulary(BPE_MODEL), vocabulary(PIECE_MODEL))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = token_alignment.rate_links(aligned.withColumn("groups", groups), TableFolder(spark))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level tokens of every document and what they decode to, as digests."""
    ranks = vocabulary(BPE_RANKS)
    tokens = byte_bpe.encode(read_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    decoded = byte_bpe.decode(tokens, ranks).withColumn("decoded", F.sha2("decoded", 256))
    return byte_bpe.ids_digest(decoded.withColumn("n_tokens", F.size("token_ids").cast("long"))).select(
        "doc_id", "n_tokens", "ids_sha256", F.col("decoded").alias("decoded_sha256"))
