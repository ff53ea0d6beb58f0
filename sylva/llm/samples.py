"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``limit`` labelled documents, the same ones on every run.

    The documents are those with the lowest hashes of their ids, so they are
    spread over the corpus.  Labels other than 0 and 1 are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    sample = rows.toArrow().sort_by("doc_id").slice(0, limit).combine_chunks()
    return pa.concat_arrays([pa.array([], pa.string()), *sample["text"].cast(pa.string()).chunks]), np.array(sample["label"], int)
