"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines beside it speak for one or the
other, and so does the label of the line before. The probability that a line is good, given the
whole document, comes from the forward-backward algorithm; a document's quality is the mean over
its lines, weighted by their length.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stages import stored
from orderlake.llm.tables import read_table

#: Labelled documents that the model is fitted on, at most: those with the least hashes.
SAMPLE_DOCS = 4000

#: Lines that the model is fitted on, at most. Documents are taken whole, those with the fewest lines first.
SAMPLE_LINES = 200_000

SYMBOLS = b"#*$%&|<>"
THRESHOLD = 0.3

#: Strength of the pull of all weights to zero, per line.
PENALTY = 1e-4

OWN_FEATURES = 10


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and length of every line with a word, in order.

    Features are of three kinds: the shape of words (long, short, with symbols, digits or
    capitals), what the line repeats (an earlier line, three words seen before, a word within
    the line), and its size. Earlier lines and words are remembered by their hashes.
    """
    rows, lengths, lines, triples = array("d"), array("d"), set(), set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, chars = len(words), sum(map(len, words))
        sure = min(1.0, (n / 20) ** 0.5)
        mean = len(b"".join(words).decode("utf-8", "replace")) / n
        runs = [hash(run) for run in zip(words, words[1:], words[2:])]
        same = hash(line)
        old = sum(run in triples for run in runs)
        triples.update(runs)
        rows.extend((
            sure * max(0.0, mean - 5.5),
            sure * max(0.0, 4.5 - mean),
            min(3.0, (len(line) - len(line.translate(None, SYMBOLS))) / n),
            min(3.0, (len(line) - len(line.translate(None, b"0123456789"))) / n),
            sum(w.isupper() for w in words) / n,
            float(same in lines),
            (old + len(runs) - len(set(runs))) / max(1, len(runs)),
            sure * (1 - len(set(words)) / n),
            np.log1p(n) / 5,
            1.0,
        ))
        lines.add(same)
        lengths.append(chars)
    return np.frombuffer(rows).reshape(-1, OWN_FEATURES), np.frombuffer(lengths)


def _odds(potentials: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Odds of good to bad for each line, given the lines from its document's first one up to it."""
    (bad_bad, bad_good), (good_bad, good_good) = np.exp(steps).tolist()
    found, odds = array("d"), 1.0
    for potential, begins in zip(potentials.tolist(), first.tolist()):
        if begins:
            odds = potential
        else:
            odds = potential * (bad_good + odds * good_good) / (bad_bad + odds * good_bad)
        found.append(odds)
    return np.frombuffer(found)


class LineChain:
    """Weights of the field, and one value for each pair of labels of successive lines.

    The weights speak for "good": those of a line's own features, then those of the features of
    the line before and the line after. Documents are given as one table of lines, with ``first``
    marking where each begins, so memory grows with the number of lines alone.
    """

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def marginals(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of every line, and the expected number of each pair of labels."""
        own, before, after = self.weights.reshape(3, -1)
        inner = ~first[1:]
        speaks = rows @ own
        speaks[1:] += inner * (rows[:-1] @ before)
        speaks[:-1] += inner * (rows[1:] @ after)
        potentials = np.exp(np.clip(speaks, -200, 200))
        last = np.append(first[1:], True)[:len(first)]
        forward = _odds(potentials, first, self.steps)
        backward = _odds(potentials[::-1], last[::-1], self.steps.T)[::-1]
        odds = forward * (backward / potentials)
        left, right = forward[:-1][inner], backward[1:][inner]
        both = np.exp(self.steps)[:, :, None] * np.array([[np.ones_like(left), right], [left, left * right]])
        return odds / (1 + odds), (both / both.sum((0, 1))).sum(2)


def fit_chain(rows: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 150) -> LineChain:
    """Fit the field to lines, ``good`` (0 or 1) being the label of each one's document."""
    model = LineChain(np.zeros(3 * OWN_FEATURES), np.zeros((2, 2)))
    if not len(rows):
        return model
    inner = ~first[1:]
    seen = np.diag(np.bincount(good[1:][inner], minlength=2)).astype(np.float64)
    mean, square = np.zeros(3 * OWN_FEATURES + 4), np.zeros(3 * OWN_FEATURES + 4)
    for t in range(1, rounds + 1):
        found, pairs = model.marginals(rows, first)
        missed = good - found
        slope = np.concatenate([missed @ rows, (inner * missed[1:]) @ rows[:-1], (inner * missed[:-1]) @ rows[1:],
                                (seen - pairs).ravel()]) / len(rows)
        slope -= PENALTY * np.append(model.weights, model.steps.ravel())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        move = 0.15 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
        model = LineChain(model.weights + move[:-4], model.steps + move[-4:].reshape(2, 2))
    return model


def _first_of(n_lines: int) -> np.ndarray:
    return np.arange(n_lines) == 0


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = SAMPLE_DOCS, max_lines: int = SAMPLE_LINES) -> LineChain:
    """Fit the field to documents (doc_id, text) with labels (doc_id, quality).

    ``max_docs`` labels are used at most, those with the least hashes of their doc_id, so that
    only they need to be sent to the documents. If these have more than ``max_lines`` lines together,
    the longest are left out. If a doc_id repeats, its least label and its least text count.
    """
    place = F.xxhash64("doc_id")
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(place, "doc_id").limit(max_docs)
    sample = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    sample = stored(sample.withColumn("n_lines", F.regexp_count("text", F.lit("\n")) + 1), "labelled-texts")
    so_far = F.sum("n_lines").over(Window.orderBy("n_lines", place, "doc_id"))
    fitting = sample.select("doc_id", so_far.alias("so_far")).where(F.col("so_far") <= max_lines).select("doc_id")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [line_features(t.as_py().encode())[0].tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)], ["place", "rows", "quality"])

    texts = sample.join(F.broadcast(fitting), "doc_id").select(place.alias("place"), "text", "quality")
    found = texts.mapInArrow(compute, "place long, rows binary, quality int").orderBy("place", "rows").collect()
    chains = [np.frombuffer(f.rows).reshape(-1, OWN_FEATURES) for f in found]
    sizes = [len(c) for c in chains]
    first = np.concatenate([np.zeros(0, bool), *map(_first_of, sizes)])
    return fit_chain(np.vstack([np.zeros((0, OWN_FEATURES)), *chains]), first, np.repeat(np.array([f.quality for f in found], np.int64), sizes))


def text_quality(text: str | None, model: LineChain) -> float:
    """Mean probability of a text's lines to be good, weighted by their length; 0 without words."""
    rows, lengths = line_features((text or "").encode())
    return float(np.average(model.marginals(rows, _first_of(len(rows)))[0], weights=lengths)) if len(rows) else 0.0


def score_quality(docs: DataFrame, model: LineChain) -> DataFrame:
    """Add ``score`` (replacing one of that name) to documents with a ``text``: 0 bad, 1 good.

    A null text, or one without words, has nothing good in it and scores 0. Repeated rows all get
    the same score.
    """
    docs = docs.withColumn("score", F.lit(0.0))
    text_at, score_at = docs.columns.index("text"), docs.columns.index("score")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[score_at] = pa.array([text_quality(t.as_py(), model) for t in batch.column(text_at)], pa.float64())
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(compute, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one in five is held out from the labels that are learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = train_quality(docs, labels)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
