"""How much more a document resembles a target domain than the corpus at large.

Two word-bigram models with the same vocabulary and the same smoothing are
counted, one from the target documents and one from all.  The counts of the
second are scaled to the size of the target, so that smoothing weighs the same
in both.  A document's score is the difference of its losses per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.blocks import answers_of, ask, bucket_bits, pack, questions, unpack
from gristmill.llm.words import mixed, texts_of, words_of
from gristmill.sources.tables import table_path

#: Weight of the single-word model within the model of pairs, in occurrences.
PRIOR = 5.0
#: The bits of a hash, without the lowest, and the mark of pairs.
_HASH, _PAIR = np.uint64(0xFFFFFFFFFFFFFE00), np.uint64(0x100)


def _events(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash of the word, and hash of the word with the one before (0 for a text's first word).

    Hashes have 55 bits and a mark that is set in those of pairs.
    """
    words = words_of(texts_of(rows.column("text")))
    pair = np.zeros(len(words.hashes), np.uint64)
    pair[1:] = mixed(words.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[1:]) & _HASH | _PAIR
    pair[1:][words.text[1:] != words.text[:-1]] = 0
    return words.text, words.hashes & _HASH, pair


def _in_target(rows: pa.RecordBatch, target_ids: pa.Scalar) -> np.ndarray:
    ids = target_ids.values.to_numpy() if target_ids.is_valid else np.zeros(0, np.int64)
    return np.isin(rows.column("doc_id").fill_null(-1).to_numpy(), ids) & rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)


def _counts(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed, ids in zip(*(batch.column(c) for c in ("block", "rows", "target_ids"))):
                rows = unpack(packed)
                text, word, pair = _events(rows)
                keys, which = np.unique(np.concatenate([word, pair[pair > 0]]), return_inverse=True)
                target = _in_target(rows, ids)[np.concatenate([text, text[pair > 0]])]
                yield questions(block.as_py(), keys, [np.bincount(which, target, len(keys)).astype(np.uint32),
                                                      np.bincount(which, minlength=len(keys)).astype(np.uint32)], bits)
    return run


def _totals(keys: np.ndarray, _: np.ndarray, target: np.ndarray, everything: np.ndarray) -> list[np.ndarray]:
    """Counts over all blocks, and at one place of each word a mark, to count the vocabulary by."""
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    mark = np.zeros(len(keys), np.uint8)
    mark[first] = keys[first] & _PAIR == 0
    return [np.bincount(which, target)[which], np.bincount(which, everything)[which], mark]


_TYPES = [np.uint32, np.uint32, np.uint8]


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words in the target, in all documents, and different words."""
    total = np.zeros(3, np.int64)
    for batch in batches:
        for answers in batch.column("answers"):
            target, everything, mark = answers_of(answers, _TYPES)
            total += [target[mark > 0].sum(dtype=np.int64), everything[mark > 0].sum(dtype=np.int64), mark.sum(dtype=np.int64)]
    yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in total], ["target", "everything", "vocabulary"])


def _own(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often each event's text has the same event."""
    _, which, counts = np.unique(text * (int(at.max(initial=0)) + 1) + at, return_inverse=True, return_counts=True)
    return counts[which]


def _loss(word: np.ndarray, before: np.ndarray, pair: np.ndarray, has_pair: np.ndarray, words: np.ndarray, vocabulary: int) -> np.ndarray:
    """Loss of each word given counts of it, of the word before, of the pair and of all words."""
    single = (word + 1) / (words + vocabulary)
    return -np.log(np.where(has_pair, (pair + PRIOR * single) / (before + PRIOR), single))


def _scores(sizes: tuple[int, int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, ids, answers in zip(*(batch.column(c) for c in ("rows", "target_ids", "answers"))):
                rows = unpack(packed)
                text, word, pair = _events(rows)
                n, has_pair = np.bincount(text, minlength=rows.num_rows), pair > 0
                keys = np.unique(np.concatenate([word, pair[has_pair]]))
                at, at_pair = np.searchsorted(keys, word), np.searchsorted(keys, pair)
                own, own_pair = _own(text, at), _own(text, np.where(has_pair, at_pair, len(keys)))
                counts, losses = answers_of(answers, _TYPES), []
                inside = _in_target(rows, ids)[text]
                # Without this document, the corpus counts as if it had as many words as the target.
                size = sizes[0] - n[text] * inside
                matched = size / np.maximum(sizes[1] - n[text], 1)
                for count, counted, scale in zip(counts, (inside, True), (1.0, matched)):
                    count = np.append(count, 0).astype(np.float64)
                    others = lambda found, mine: (found - mine * counted) * scale
                    seen = others(count[at], own)
                    loss = _loss(seen, np.append(0, seen[:-1]), others(count[at_pair], own_pair), has_pair, size, sizes[2])
                    losses.append(np.bincount(text, loss, rows.num_rows) / np.maximum(n, 1))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n), *map(pa.array, losses), pa.array(losses[1] - losses[0])],
                                                 ["doc_id", "n_words", "target_loss", "corpus_loss", "score"])
    return run


def domain_scores(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score every document against the domain of the documents whose ``doc_id`` is in ``target``.

    Returns ``doc_id, n_words, target_loss, corpus_loss, score``: losses in
    nats per word, and their difference, which is higher the more a text is
    like the target.  A document never counts as evidence for itself: its words
    are taken off all counts before it is scored.  Texts
    without words, NULL among them, have losses and score 0.  An empty target
    leaves the bare vocabulary for both models, so all scores are 0.
    """
    blocks, parts = pack(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    inside = (blocks.select("block", F.explode("doc_ids").alias("doc_id")).join(target.select("doc_id").distinct(), "doc_id")
              .groupBy("block").agg(F.collect_list("doc_id").alias("target_ids")))  # at most the ids of one block
    marked = blocks.join(inside, "block", "left").select("block", "rows", "target_ids")
    bits = bucket_bits(blocks)
    answers = ask(marked, _counts(bits), _totals, [np.uint32, np.uint32], _TYPES, parts)
    sizes = answers.select("answers").mapInArrow(_sizes, "target long, everything long, vocabulary long").groupBy().sum().first()
    return (marked.join(answers, "block", "left").select("rows", "target_ids", "answers")
            .mapInArrow(_scores(tuple(x or 0 for x in sizes)), "doc_id long, n_words long, target_loss double, corpus_loss double, score double"))


def good_document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeness of the ``documents`` table's texts to those that ``labels`` calls good and not toxic."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return domain_scores(docs, labels.filter("quality = 1 AND coalesce(toxic, 0) = 0"))
