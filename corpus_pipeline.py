"""From raw documents to training data, in five stages.

Each stage is a function of ``(spark, docs, folder)`` that works on all
documents its predecessor kept.  All but the last return the columns of the
``documents`` table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.decontamination import find_benchmark_items
from sylva.llm.piece_bpe import encode_and_decode
from sylva.llm.quality import THRESHOLD_SCORE, score_quality
from sylva.llm.secrets import redact_secrets
from sylva.llm.shingle_join import similar_document_groups
from sylva.llm.storage import stored
from sylva.session import ensure_checkpoint_dir
from sylva.sources.tables import read_table

#: Ids up to this number (8 bytes each) are broadcast; more are joined by shuffle.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among ``ids``; those without an id stay."""
    ids = stored(ids.select("doc_id").distinct(), "dropped")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality ranking puts below its threshold."""
    ensure_checkpoint_dir(spark)
    scored = score_quality(docs, read_table(spark, folder, "labels"))
    return scored.where(F.col("quality_score") >= THRESHOLD_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near duplicates keep the document with the smallest id."""
    ensure_checkpoint_dir(spark)
    return _without(docs, similar_document_groups(docs).where("doc_id != component_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of a benchmark."""
    ensure_checkpoint_dir(spark)
    return _without(docs, find_benchmark_items(docs, read_table(spark, folder, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in the texts; ``n_chars`` follows the new text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts with the SentencePiece vocabulary in the folder TOKENIZER_DIR."""
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encoded = encode_and_decode(docs, path)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_tokens"), "piece_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the stored result of the one before."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
