"""Licence statements in documents, by an exact set-similarity join.

Texts are cut into overlapping blocks of words.  A block matches a template
when it holds at least a given share of the template's different words.  Words
are put in order of their frequency in the whole corpus, rarest first.  A block
that matches must then share a word with the short rare beginning of the
template (prefix filter), hold enough template words at all (length filter),
and have enough words left on both sides after the first shared one
(positional filter).  So only few blocks are compared, and none is missed.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.sources.tables import table_path

#: What stands between words: runs of ASCII characters that are neither letters nor digits.
#: Cutting texts there takes far less time than matching each word.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose every place is counted, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual opening words of licence notices, with their labels.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 the license": "apache-2",
    "this work is licensed under a creative commons attribution noncommercial license": "cc-by-nc",
    "licensed under the gnu general public license version 3": "gpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
}


def _lower(word: Column) -> Column:
    """A-Z as a-z; ``lower`` would change letters outside ASCII too, so those words stay as they are."""
    return F.when(word.rlike(r"^[\x00-\x7F]*$"), F.lower(word)).otherwise(
        F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def license_matches(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                    threshold: float = 0.8) -> DataFrame:
    """Licence labels of each document, and where the phrases stand.

    ``n_words`` is the text's number of words, ``n_base`` the number of places
    where the words of a phrase follow one another, ``first_word`` and
    ``last_word`` the smallest and largest place (words count from 0; NULL
    without a place).  ``base_labels`` are the labels of those phrases,
    ``labels`` also has those of templates found to ``threshold`` or more; both
    are sorted and joined by commas.  ``score`` is the largest share of a
    template's or phrase's words that matched, 0 without a match.

    NULL texts count as empty.  Rows equal in id and text give one row.
    """
    wanted = [(p.split(), label, True) for p, label in phrases.items()]
    wanted += [(t.split(), label, False) for t, label in templates.items()]
    longest = max(len(words) for words, _, _ in wanted)
    vocabulary = sorted({w for words, _, _ in wanted for w in words})

    text = F.coalesce("text", F.lit(""))
    # A text that begins or ends between words gives an empty piece there.
    words = docs.select("doc_id", F.xxhash64(text).alias("_text"), F.array_remove(F.split(text, BETWEEN), "").alias("words"))
    known = lambda w: F.lower(w).isin(vocabulary)

    # How often each template word occurs in the corpus; as many rows as the templates have words.
    counts = dict(words.select(F.explode(F.filter("words", known)).alias("w")).groupBy(F.lower("w").alias("w"))
                  .count().collect())
    rank = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}

    # Postings: the words of each template's prefix, with their position in frequency order.
    postings = []
    for words_, label, is_phrase in wanted:
        ordered = sorted(set(words_), key=rank.get)
        need = len(ordered) if is_phrase else math.ceil(threshold * len(ordered))
        for at, w in enumerate(ordered[: len(ordered) - need + 1]):
            postings.append((w, at, len(ordered), need, label, is_phrase, ordered, words_))
    literal = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(at).alias("at"), F.lit(n).alias("size"), F.lit(need).alias("need"),
                                 F.lit(label).alias("label"), F.lit(p).alias("is_phrase"), F.array(*map(F.lit, o)).alias("set"),
                                 F.array(*map(F.lit, ws)).alias("phrase")) for w, at, n, need, label, p, o, ws in postings])
    index = docs.sparkSession.range(1).select(F.inline(literal))

    # Blocks overlap by half, so a template's stretch of words lies whole in one of them.
    rare = sorted({p[0] for p in postings})
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(longest))
    held = F.filter(F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, F.lit(2 * longest)).alias("block"))),
                    lambda b: F.exists(b["block"], lambda w: F.lower(w).isin(rare)))
    blocks = words.select("doc_id", "_text", F.size("words").alias("n_words"), F.explode_outer(held).alias("b"))
    blocks = blocks.select("doc_id", "_text", "n_words", F.col("b.start").alias("start"), F.transform("b.block", _lower).alias("block"))
    order = F.array(*[F.lit(w) for w in sorted(rank, key=rank.get)])
    blocks = blocks.withColumn("set", F.array_intersect(order, "block"))  # rarest first
    probes = blocks.select("*", F.posexplode_outer("set").alias("j", "word"))
    met = probes.join(index.select(*[F.col(c).alias(f"t_{c}") for c in index.columns]),
                      (F.col("word") == F.col("t_word")) & (F.size("set") >= F.col("t_need"))
                      & (1 + F.least(F.size("set") - F.col("j") - 1, F.col("t_size") - F.col("t_at") - 1) >= F.col("t_need")), "left")

    # The exact check, once for each block and template: at their first shared word.
    shared = F.array_intersect("set", "t_set")
    matched = (F.size(shared) >= F.col("t_need")) & (shared[0] == F.col("word"))
    n = F.size("t_phrase")
    own = F.sequence(F.lit(1), F.least(F.lit(longest), F.size("block")))  # a place belongs to the block in whose first half it starts
    places = F.filter(own, lambda k: F.slice("block", k, n) == F.col("t_phrase"))
    places = F.when(matched & F.col("t_is_phrase"), F.transform(places, lambda k: F.struct((F.col("start") + k - 1).alias("at"), F.col("t_label").alias("label"))))
    found = met.select("doc_id", "_text", "n_words", places.alias("places"),
                       F.when(matched & ~F.col("t_is_phrase"), F.col("t_label")).alias("label"),
                       F.when(matched & ~F.col("t_is_phrase"), F.size(shared) / F.col("t_size")).alias("share"))
    per_doc = found.groupBy("doc_id", "_text", "n_words").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.collect_set("label").alias("more"), F.max("share").alias("share"))
    base = F.array_distinct(F.col("places.label"))
    return per_doc.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"), F.array_max("places.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "more")), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document of the ``documents`` table."""
    return license_matches(spark.read.parquet(table_path(data_dir, "documents")))
