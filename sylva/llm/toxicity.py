"""Toxicity of documents by multiple-instance learning.

Only documents are labelled, but a document is toxic because of some of its
sentences.  Each sentence gets a probability from its words; the document is
toxic unless none of its sentences is (a noisy-or).  Fitting the documents'
labels through that formula teaches the sentence model which sentences are to
blame, so it can point at them afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sylva.llm.samples import labelled_sample
from sylva.llm.words import PUNCTUATION, text_slices, word_hashes, word_starts

#: Bits of the hashed feature space: one weight for each hashed word and word beginning.
FEATURE_BITS = 20
#: A word counts as a whole and by its first bytes, which inflected forms share.
PREFIXES = (None, 4, 5, 7)
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
#: A feature takes part if so many toxic documents of the sample have it, and it raises the odds of a toxic one so many times.
FEWEST_DOCUMENTS = 4
LEAST_LIFT = 2.0


def sentence_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of each word, each word's sentence, and the start and first number of the sentences of each text."""
    starts, sentence_offsets = word_starts(data, offsets, SENTENCE_ENDS)
    word_begins, _ = word_starts(data, offsets, PUNCTUATION)
    sentence = np.searchsorted(starts, word_begins, side="right") - 1
    hashes, _ = word_hashes(data, offsets, PUNCTUATION, PREFIXES)
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), sentence, starts, sentence_offsets


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


class SentenceModel:
    """Weights of hashed words and word beginnings; a sentence's logit is their sum plus the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def logits(self, features: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        return self.bias + np.bincount(sentence, self.weights[features].sum(axis=0), minlength=count)


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 2e-4) -> SentenceModel:
    """Fit the sentence model to document labels (1 toxic, 0 not) by gradient steps on the noisy-or likelihood.

    A sample without toxic documents gives a model that blames nothing.
    """
    if not labels.any():
        return SentenceModel(np.zeros(1 << FEATURE_BITS), -50.0)
    parts, documents, sentences, rows = [], [], 0, 0
    words = []
    for data, offsets in text_slices(texts):
        features, sentence, starts, sentence_offsets = sentence_features(data, offsets)
        parts.append(features)
        words.append(sentence + sentences)
        documents.append(np.repeat(np.arange(rows, rows + len(offsets) - 1), np.diff(sentence_offsets)))
        sentences += len(starts)
        rows += len(offsets) - 1
    features, sentence, document = np.concatenate(parts, axis=1), np.concatenate(words), np.concatenate(documents)
    toxic = labels.astype(bool)
    pairs = np.unique(features.ravel() * rows + np.tile(document[sentence], len(PREFIXES)))
    held, held_toxic = (np.bincount(pairs[keep] // rows, minlength=1 << FEATURE_BITS) for keep in (..., toxic[pairs % rows]))
    lifted = held_toxic * (~toxic).sum() > LEAST_LIFT * toxic.sum() * (held - held_toxic)
    known = (held_toxic >= FEWEST_DOCUMENTS) & lifted
    flat, owner = features.ravel(), np.tile(sentence, len(PREFIXES))
    keep = known[flat]
    flat, owner = flat[keep], owner[keep]
    names, flat = np.unique(flat, return_inverse=True)
    theta, bias = np.zeros(len(names)), -4.0
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(owner, theta[flat], minlength=sentences)
        total = np.bincount(document, _softplus(z), minlength=rows)
        blame = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
        slope = blame[document] * _sigmoid(z)
        gradient = np.append(np.bincount(flat, slope[owner], minlength=len(names)), slope.sum()) / rows
        gradient[:-1] += decay
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        # Words can only add to the blame of a sentence.
        theta, bias = np.maximum(theta - move[:-1], 0), bias - move[-1]
    weights = np.zeros(1 << FEATURE_BITS)
    weights[names] = theta
    return SentenceModel(weights, float(bias))


def document_scores(model: SentenceModel, column: pa.Array) -> Iterator[tuple[float, float, int, int]]:
    """For each text its noisy-or score, its worst sentence's score and that sentence's byte range."""
    for data, offsets in text_slices(column):
        features, sentence, starts, sentence_offsets = sentence_features(data, offsets)
        z = model.logits(features, sentence, len(starts))
        ends = np.append(starts[1:], len(data))
        for begin, end, text_start, text_end in zip(
            sentence_offsets[:-1], sentence_offsets[1:], offsets[:-1], offsets[1:], strict=True
        ):
            if begin == end:
                yield 0.0, 0.0, 0, 0
                continue
            worst = begin + int(np.argmax(z[begin:end]))
            score = -np.expm1(-_softplus(z[begin:end]).sum())
            yield score, _sigmoid(z[worst]), starts[worst] - text_start, min(ends[worst], text_end) - text_start


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> DataFrame:
    """Score every document and point at its worst sentence.

    ``labels`` holds ``doc_id`` and ``toxic`` (1 or 0) of the documents to learn
    from; at most ``sample`` of them are used.  Only texts enter the scores.
    Returns, for each row of ``docs``, ``doc_id``, ``score`` (0 to 1),
    ``sentence_score`` and ``sentence``, the sentence most to blame.  A text
    without words, an empty text and null score 0 and have no such sentence.
    """
    model = fit(*labelled_sample(docs, labels, "toxic", sample))
    model.weights = model.weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, worst, sentences = [], [], []
            for text, (score, highest, begin, end) in zip(
                batch["text"], document_scores(model, batch["text"]), strict=True
            ):
                scores.append(score)
                worst.append(highest)
                raw = text.as_buffer().to_pybytes()[begin:end] if end else None
                sentences.append(raw.decode("utf-8", "replace").strip() if raw else None)
            columns = [pa.array(scores, pa.float64()), pa.array(worst, pa.float64()), pa.array(sentences, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns], ["doc_id", "score", "sentence_score", "sentence"]
            )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {ids}, score double, sentence_score double, sentence string"
    )
