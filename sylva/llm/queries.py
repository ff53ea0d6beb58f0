"""Jobs of the corpus operators over the tables of a data folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm import (
    alignment,
    decontamination,
    licenses,
    manifest,
    piece_bpe,
    quality,
    secrets,
    shingle_join,
    superminhash,
    token_records,
    toxicity,
    vantage_trees,
    warc,
)
from sylva.session import fresh_folder, job, stored
from sylva.sources.tables import read_table


@job
def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shingle count and the smallest document it reaches through near-duplicate links."""
    return shingle_join.similar_document_groups(read_table(spark, folder, "documents"))


def _fold(folds: int) -> Column:
    """The fold of a labelled document, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


@job
def document_toxicity(spark: SparkSession, folder: str, fold: int = 1) -> DataFrame:
    """Toxicity score of every document, its decision at 0.7 and its worst sentence.

    Documents of one of three folds are held out from training.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(3) != fold)
    scored = toxicity.score_toxicity(docs, labels)
    return scored.select(
        "doc_id",
        (_fold(3) == fold).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "sentence_score",
        "sentence",
    )


def _page_of(column: str) -> Column:
    return F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).cast("long")


@job
def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, storing equal payloads once, and describe every page from the archives.

    Length and digest come from the payloads as read back; a revisit has those of
    the response that it refers to.
    """
    archive = fresh_folder(spark, "warc")
    warc.write_warc(read_table(spark, folder, "pages"), archive)
    responses = warc.read_warc(spark, archive).where("record_type = 'response'")
    facts = stored(warc.payload_facts(responses).withColumnRenamed("record_id", "response"), "payloads")
    records = warc.read_warc(spark, archive, payload=False).select(
        "record_id", "record_type", "refers_to", F.coalesce("refers_to", "record_id").alias("response")
    )
    return records.join(facts, "response").select(
        _page_of("record_id").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), _page_of("refers_to")).alias("refers_to"),
    )


@job
def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.find_licences(read_table(spark, folder, "documents"))


def _place(finding: Column) -> Column:
    return F.concat_ws(":", finding["kind"], finding["start"].cast("string"), finding["end"].cast("string"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda finding: finding["kind"] == kind)).cast("long")


@job
def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, and a digest of those with a pattern of their own."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        _count_of("assign").alias("n_assign"),
        _count_of("access").alias("n_access"),
        _count_of("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(base, _place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", _place), ",").alias("spans"),
    )


@job
def document_token_records(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's token ids to binary record files, and describe each record as read back.

    ``tokenizers`` is the folder of vocabulary files, by default that in TOKENIZER_DIR.
    """
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    files = fresh_folder(spark, "tokens")
    manifest = token_records.write_token_records(read_table(spark, folder, "documents"), files, path, end_id)
    records = token_records.read_token_records(spark, files, manifest)
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


@job
def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth vector, by inner product."""
    return vantage_trees.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


@job
def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text decoded from them.

    ``tokenizers`` is the folder of vocabulary files, by default that in TOKENIZER_DIR.
    """
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encoded = piece_bpe.encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast(T.ArrayType(T.StringType())), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def document_quality(spark: SparkSession, folder: str, fold: int = 0) -> DataFrame:
    """Quality score of every document and its decision; one of five folds is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_fold(5) != fold)
    return quality.score_quality(docs, labels).select(
        "doc_id",
        (_fold(5) == fold).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.THRESHOLD_SCORE).cast("int").alias("predicted"),
    )


@job
def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or with a few edits."""
    return decontamination.find_benchmark_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


@job
def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with counts over all documents.

    ``tokenizers`` is the folder of vocabulary files, by default that in TOKENIZER_DIR.
    """
    path = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents")
    return alignment.describe_alignment(docs, f"{path}/byte_bpe_50k.json", f"{path}/piece_bpe_32k.model")


@job
def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle roots per language and of all documents, with a digest of each document's proof.

    A third of the documents, by the checksum of their ids, is checked with its
    text in lower case instead, which its proof must refuse if that changes it.
    """
    docs = read_table(spark, folder, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    before = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select(
        "doc_id", "lang", manifest.row_digest(*before, F.col("text")).alias("leaf"),
        manifest.row_digest(*before, F.when(tampered, lower).otherwise(F.col("text"))).alias("found"),
    )
    proven = manifest.folded_roots(manifest.merkle_manifest(leaves, "lang", "doc_id", "found"), "found")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


@job
def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shingle count and near-duplicate group; the smallest document of a group is kept."""
    groups = superminhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
