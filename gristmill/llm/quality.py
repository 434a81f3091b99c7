"""Quality classifier trained by two views that teach each other.

One model sees the words and marks of a text, the other only what is known
about the page: language, source and length.  Both start from the labelled
documents.  In each round each model labels all unlabelled documents it is
sure of, for the other to learn from: tasks count the features of these
documents by label, so what the driver gets doesn't grow with the corpus.
What a model learned from labels and from the other is weighed, and the scores
of both are joined in one probability, on labelled documents held back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.storage import stored
from gristmill.llm.words import Texts, byte_class, mixed, prefix_hashes, span_hashes, text_blocks, texts_of, words_of
from gristmill.sources.tables import table_path

#: Documents whose labels the models learn from; all others are in the pool that the views label for each other.
LABELLED = 12_000
FEATURES = 1 << 18
#: Bytes of a word's beginning, which words of one stem share.
STEM = 4
#: A feature that fewer training documents have is left out.
SEEN = 5
ROUNDS = 2
#: A model teaches a label when its calibrated probability is at least this.
SURE = 0.98

_LETTERS = byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_MARKS = ~byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_UPPER = ~byte_class((0x41, 0x5A))


class Rows(NamedTuple):
    """Features of documents: row ``i`` has the numbers ``index[bounds[i]:bounds[i + 1]]``."""

    index: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        n = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(n)])
        return Rows(self.index[np.arange(bounds[-1]) + np.repeat(self.bounds[:-1][rows] - bounds[:-1], n)], bounds)


class Model(NamedTuple):
    """Weights of both views, whose margins are log odds, and the weights that join them."""

    text: np.ndarray
    page: np.ndarray
    joint: np.ndarray


def text_features(texts: Texts) -> Rows:
    """Which words, word beginnings and runs of marks a text has, and in tenths
    its shares of marks, of capitals and of words that repeat the one before.

    Feature 0 is in every row.
    """
    n = len(texts.offsets) - 1
    words, marks = words_of(texts, _LETTERS), words_of(texts, _MARKS)
    stems = span_hashes(prefix_hashes(texts.data, lower=True), words.starts, np.minimum(words.ends, words.starts + STEM))
    hashes = np.concatenate([words.hashes, stems + np.uint64(1), marks.hashes + np.uint64(2)])
    owner = np.concatenate([words.text, words.text, marks.text])
    numbers = owner * FEATURES + (mixed(hashes) % np.uint64(FEATURES - 40)).astype(np.int64) + 40
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    repeats = np.bincount(words.text[1:][again], minlength=n) * 10 // np.maximum(np.bincount(words.text, minlength=n), 1)
    size = np.maximum(np.diff(texts.offsets), 1)
    share = lambda inside: np.diff(np.concatenate([[0], np.cumsum(inside[texts.data])])[texts.offsets]) * 10 // size
    base = np.arange(n) * FEATURES
    numbers = np.unique(np.concatenate([numbers, base, base + 1 + share(_MARKS), base + 12 + share(_UPPER), base + 23 + repeats]))
    return Rows((numbers % FEATURES).astype(np.int32), np.searchsorted(numbers, np.arange(n + 1) * FEATURES))


def page_features(rows: pa.RecordBatch, n_bytes: np.ndarray) -> Rows:
    """Language, source and length class, alone and language with length; feature 0 is in every row."""
    n = rows.num_rows
    names = [words_of(texts_of(rows.column(c)), np.ones(256, bool), lower=False) for c in ("lang", "source")]
    values = np.zeros((2, n), np.uint64)
    for v, name in zip(values, names):
        v[name.text] = name.hashes
    length = np.log2(n_bytes + 1).astype(np.uint64)
    crossed = np.stack([values[0] + np.uint64(1), values[1] + np.uint64(2), length + np.uint64(3), mixed(values[0] + length)])
    numbers = np.concatenate([np.zeros((1, n), np.int64), (mixed(crossed) % np.uint64(FEATURES - 1)).astype(np.int64) + 1])
    return Rows(numbers.T.reshape(-1).astype(np.int32), np.arange(n + 1) * len(numbers))


def margins(rows: Rows, weights: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(weights[rows.index], dtype=np.float64)])
    return np.diff(sums[rows.bounds])


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(rows: Rows, good: np.ndarray, steps: int = 120, rate: float = 0.15, decay: float = 1e-6) -> np.ndarray:
    """Logistic regression by Adam over all rows at once."""
    used, index = np.unique(rows.index, return_inverse=True)
    often = np.bincount(index) >= SEEN
    index = np.where(often, np.cumsum(often), 0)[index]  # 0 takes the rare ones, whose weight stays 0
    used = np.append(0, used[often])
    rows, w = Rows(index, rows.bounds), np.zeros(len(used))
    m, v, n = np.zeros_like(w), np.zeros_like(w), np.diff(rows.bounds)
    for t in range(1, steps + 1):
        error = (_chance(margins(rows, w)) - good) / len(good)
        slope = np.bincount(index, np.repeat(error, n), len(w)) + decay * w
        slope[0] = 0
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    out = np.zeros(FEATURES, np.float32)
    out[used[1:]] = w[1:]
    return out


def _line(columns: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression on a few columns (and 1), by Newton's method with a slight pull to 0."""
    x = np.column_stack([np.ones(len(good)), columns])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _chance(x @ w)
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(len(w)), x.T @ (p - good) + 0.01 * w)
    return w


def _having(rows: Rows, which: np.ndarray) -> np.ndarray:
    """How many of the chosen rows have each feature."""
    return np.bincount(rows.take(np.flatnonzero(which)).index, minlength=FEATURES)


def evidence(counts: np.ndarray) -> np.ndarray:
    """Log odds that each feature adds, from the numbers of bad and good documents that have it.

    Feature 0, which all have, tells the totals.  A rare feature is drawn to 0.
    """
    if not counts[:, 0].all():
        return np.zeros(FEATURES)
    usual = SEEN * counts[:, :1] / counts[:, 0].sum()
    bad, good = np.log((counts + usual) / usual)
    return good - bad


def co_train(views: tuple[Rows, Rows], good: np.ndarray, teach: Callable[[list[np.ndarray]], np.ndarray]) -> Model:
    """Learn from labelled documents in two views, ``good`` being 1 or 0, and from what the views teach each other.

    ``teach`` gets the weights of both views and returns what ``taught`` counts in all unlabelled documents.
    """
    held = np.arange(len(good)) % 5 == 0
    own = [fit(view.take(np.flatnonzero(~held)), good[~held]) for view in views]
    labelled = [np.array([_having(view, ~held & (good == label)) for label in (0, 1)]) for view in views]
    views, good = [view.take(np.flatnonzero(held)) for view in views], good[held]
    counts = np.zeros((2, 2, FEATURES))
    for turn in range(ROUNDS + 1):
        weights = []
        for view, w, known, n in zip(views, own, labelled, counts):
            # Where the other is sure of one kind only, labelled documents stand for both.
            other = evidence(n + known if n[:, 0].any() and not n[:, 0].all() else n)
            w = np.where(w == 0, other, w)  # what labelled documents don't have is learned from the other alone
            other /= max(1.0, margins(view, other).std())
            both = np.column_stack([margins(view, w), margins(view, other)])
            line = _line(both, good)
            if line[2] < 0:  # what the other taught is never turned round
                line = np.append(_line(both[:, :1], good), 0)
            weights.append((line[1] * w + line[2] * other).astype(np.float32))
            weights[-1][0] += line[0]
        if turn < ROUNDS:
            counts = teach(weights)
    return Model(*weights, _line(np.column_stack([margins(v, w) for v, w in zip(views, weights)]), good))


def taught(views: tuple[Rows, Rows], weights: list[np.ndarray]) -> np.ndarray:
    """For each view, how many documents that the other is sure are bad, and good, have each feature."""
    counts = np.zeros((2, 2, FEATURES), np.int64)
    for k in (0, 1):
        p = _chance(margins(views[1 - k], weights[1 - k]))
        for label, sure in enumerate((1 - p >= SURE, p >= SURE)):
            counts[k, label] = _having(views[k], sure)
    return counts


_FEATURES = "good binary, text binary, n_text binary, page binary, n_page binary"


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of documents: their labels, features, and numbers of features."""
    for rows, texts in text_blocks(batches):
        columns = [rows.column("good").to_numpy(zero_copy_only=False)]
        for view in (text_features(texts), page_features(rows, np.diff(texts.offsets))):
            columns += [view.index, np.diff(view.bounds).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["good", "text", "n_text", "page", "n_page"])


def _views(blocks: pa.RecordBatch | pa.Table) -> tuple[Rows, Rows]:
    joined = lambda name: np.frombuffer(b"".join(blocks.column(name).to_pylist()), np.int32)
    text, page = (Rows(joined(c), np.concatenate([[0], np.cumsum(joined(f"n_{c}"), dtype=np.int64)])) for c in ("text", "page"))
    return text, page


def _teacher(pool: DataFrame) -> Callable[[list[np.ndarray]], np.ndarray]:
    """Sums ``taught`` over the features of all unlabelled documents."""
    def teach(weights: list[np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, 2, FEATURES), np.int64)
            for batch in batches:
                for k in range(batch.num_rows):
                    counts += taught(_views(batch.slice(k, 1)), weights)
            place = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts.reshape(-1)[place])], ["place", "n"])

        # At most four counts for each feature.
        sums = pool.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(4 * FEATURES)
        counts[sums.column("place").to_numpy()] = sums.column("n").to_numpy()
        return counts.reshape(2, 2, FEATURES)
    return teach


def train(docs: DataFrame, labels: DataFrame, labelled_limit: int = LABELLED) -> Model | None:
    """Train on up to ``labelled_limit`` labelled documents and, without labels, on all others.

    A document is good when its quality is 1 and it isn't toxic, by all its labels.  Which labelled
    ones are taken follows from a hash of the id, so reruns agree.  Returns None
    if the labels don't have both kinds.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    labelled = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min(good).alias("good"))
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_limit)
    docs = docs.select("doc_id", "text", "lang", "source")
    # At most ``labelled_limit`` ids, and their features on the driver.
    rows = docs.join(F.broadcast(sample), "doc_id").drop("doc_id").mapInArrow(_features, _FEATURES).toArrow()
    known = np.frombuffer(b"".join(rows.column("good").to_pylist()), np.float64)
    if len(np.unique(known)) < 2:
        return None
    pool = docs.join(F.broadcast(sample), "doc_id", "left_anti").withColumn("good", F.lit(None).cast("double")).drop("doc_id")
    return co_train(_views(rows), known, _teacher(stored(pool.mapInArrow(_features, _FEATURES), "unlabelled-features")))


def _probabilities(model: Model, rows: pa.RecordBatch, texts: Texts) -> np.ndarray:
    """Three rows: by text, by page, and both together."""
    views = text_features(texts), page_features(rows, np.diff(texts.offsets))
    own = [margins(v, w) for v, w in zip(views, (model.text, model.page))]
    return _chance(np.stack([*own, model.joint[0] + model.joint[1] * own[0] + model.joint[2] * own[1]]))


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Probability that each document is good: ``doc_id, text_score, page_score, score, kept``.

    One row per row of ``docs``; NULLs count as empty values.  ``kept`` is
    ``score >= least``.  Without labels of both kinds nothing can be learned:
    scores are NULL and everything is kept.
    """
    model = train(docs, labels)
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), *[F.lit(None).cast("double").alias(c) for c in ("text_score", "page_score", "score")], F.lit(True).alias("kept"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            p = _probabilities(model, rows, texts)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *map(pa.array, p), pa.array(p[2] >= least)],
                                             ["doc_id", "text_score", "page_score", "score", "kept"])

    return docs.select("doc_id", "text", "lang", "source").mapInArrow(
        run, "doc_id long, text_score double, page_score double, score double, kept boolean")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    model = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            yield rows.filter(pa.array(_probabilities(model, rows, texts)[2] >= least))

    return docs if model is None else docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from the ``labels`` table."""
    return quality_scores(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels")))
