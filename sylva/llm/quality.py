"""Document quality by pairwise ranking.

Labels say only which documents are good and which are not, so the model learns
from preferences: in every pair of a good and a poor document the good one
should score higher (the Bradley-Terry model, fitted by logistic loss on the
difference of the two documents' features).  The decision threshold is a
quantile of the scores: as many of the sample fall below it as are poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.samples import labelled_sample
from sylva.llm.storage import extended
from sylva.llm.words import WHITE_SPACE, text_slices, word_hashes, word_starts

LINE_ENDS = np.isin(np.arange(256), [ord("\n")])
#: Rates are taken as if a text had so many more plain characters, words and lines; this calms short texts.
CALM_CHARACTERS, CALM_WORDS, CALM_LINES = 100, 15, 3
#: Score of a document right at the threshold.
THRESHOLD_SCORE = 0.3


def features(column: pa.Array) -> np.ndarray:
    """One row per text: rates of every ASCII character, of word kinds and of repetition, and its length.

    Null and empty texts give a row of zeros.
    """
    parts = [np.zeros((0, 128 + 10))]
    for data, offsets in text_slices(column):
        rows, length = len(offsets) - 1, np.diff(offsets)
        text = np.repeat(np.arange(rows), length)
        counts = np.bincount(text * 256 + data, minlength=rows * 256).reshape(rows, 256)
        hashes, word_offsets = word_hashes(data, offsets)
        starts, _ = word_starts(data, offsets)
        words = np.diff(word_offsets)
        owner = np.repeat(np.arange(rows), words)
        first = data[starts]
        capital = (first >= ord("A")) & (first <= ord("Z"))
        following = data[np.minimum(starts + 1, max(len(data) - 1, 0))]
        shouted = capital & (following >= ord("A")) & (following <= ord("Z"))
        lone = WHITE_SPACE[following]
        lines, line_offsets = word_starts(data, offsets, LINE_ENDS)
        line_hashes, _ = word_hashes(data, offsets, LINE_ENDS)
        line_owner = np.repeat(np.arange(rows), np.diff(line_offsets))
        again = np.append(False, hashes[1:] == hashes[:-1])
        distinct_words, distinct_lines = (
            np.bincount(np.unique(np.stack([o.astype(np.uint64), h]), axis=1)[0].astype(np.int64), minlength=rows)
            for o, h in ((owner, hashes), (line_owner, line_hashes))
        )
        of_characters = 1 / (length + CALM_CHARACTERS)
        of_words = 1 / (words + CALM_WORDS)
        parts.append(
            np.column_stack(
                [
                    np.sqrt(counts[:, :128] * of_characters[:, None]),
                    counts[:, 128:].sum(axis=1) * of_characters,
                    *(np.bincount(owner, kind, minlength=rows) * of_words for kind in (capital, shouted, lone, again)),
                    (words - distinct_words) * of_words,
                    (np.diff(line_offsets) - distinct_lines) / (np.diff(line_offsets) + CALM_LINES),
                    np.log1p(words),
                    np.log1p(words) ** 2 / 10,
                    length * of_words / 10,
                ]
            )
        )
    return np.concatenate(parts)


@dataclass
class Ranking:
    """Linear scores of standardised features, and the score of a document at the threshold."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -8, 8) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; ``THRESHOLD_SCORE`` or more for documents at or above the threshold."""
        odds = self.strengths(rows) - self.threshold + np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))
        return np.exp(-np.logaddexp(0, -odds))


def fit(texts: pa.Array, good: np.ndarray, pairs: int = 40_000, steps: int = 300, decay: float = 1e-3) -> Ranking:
    """Learn from random pairs of a good (1) and a poor (0) document of the sample.

    A sample that lacks either kind has no preferences; every document then
    scores ``THRESHOLD_SCORE``.
    """
    rows, good = features(texts), good.astype(bool)
    if good.all() or not good.any():
        return Ranking(np.zeros(rows.shape[1]), np.ones(rows.shape[1]), np.zeros(rows.shape[1]))
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    standard = np.clip((rows - centre) / scale, -8, 8)
    random = np.random.default_rng(0)
    better = random.choice(np.flatnonzero(good), pairs)
    worse = random.choice(np.flatnonzero(~good), pairs)
    difference = standard[better] - standard[worse]
    weights = np.zeros(rows.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        surprise = np.exp(-np.logaddexp(0, difference @ weights))
        gradient = decay * weights - surprise @ difference / pairs
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights = weights - 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    ranking = Ranking(centre, scale, weights)
    ranking.threshold = float(np.quantile(ranking.strengths(rows), 1 - good.mean()))
    return ranking


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> DataFrame:
    """Score every document from 0 to 1; good ones reach ``THRESHOLD_SCORE``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 poor) of the documents
    to learn from.  At most ``sample`` of them fit the weights; the threshold is
    the score quantile at the share of poor ones, over all of them.  Only texts
    enter the scores.  Returns the columns of ``docs`` and ``quality_score``; a column of
    that name in ``docs`` is replaced.  Null and empty texts score alike.
    """
    ranking = fit(*labelled_sample(docs, labels, "quality", sample))
    marked = labels.where("quality in (0, 1)").select("doc_id", "quality")

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(ranking.strengths(features(batch["text"])), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "strength"])

    poor = docs.select("doc_id").join(marked, "doc_id").agg(F.avg(1 - F.col("quality"))).first()[0]
    if poor is not None:
        quantile = F.percentile_approx("strength", poor, 100_000)
        # Texts are scored where they are; only ids and scores move to their labels.
        rows = docs.select("doc_id", "text")
        ranked = rows.mapInArrow(strengths, extended(rows.select("doc_id"), "strength double"))
        ranking.threshold = ranked.join(marked, "doc_id").agg(quantile).first()[0]
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(ranking.scores(features(batch["text"])), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(run, extended(docs, "quality_score double"))
