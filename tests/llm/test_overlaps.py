"""Fingerprint groups, token alignment and the filter audit against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import xxhash

from gristmill.llm import alignment, fingerprints
from gristmill.llm.filter_audit import failure_counts, filter_steps, text_filters
from gristmill.llm.perfect_hash import PerfectHash
from pyspark.sql import functions as F

#: ``bits``, ``row`` and ``n`` are columns that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, bits string, row long, n long"
WORD = r"[^\x20\x09-\x0D]+"


def made_up(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), rng.integers(1, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, blanks, odd characters, repeated words, a long one."""
    base = made_up(1, 300)
    near = [" ".join([*base[:k], "other", *base[k + 1:]]) for k in range(0, 300, 20)]
    texts = [" ".join(base), *near, " ".join(base), "", None, " \n", "one", "One", "one two", "A B\tc", "a  b ", " a", "SHOUT " * 250,
             "word " * 300, "price: 5$ " * 210, "é ñandú x 　y z", "Привет, мир! 你好 世界 😀", "a▁b", "<|endoftext|> and </s>", "don't  stop\r\n\n  now",
             "x\x00y", " ".join(made_up(2, 4000)), " ".join(base), None]
    return [(k, t, [None, "en", "de"][k % 3], "x", 7, 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs, rows, none):
    prints = {k: plain_fingerprint(t) for k, t, *_ in rows}
    component = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a] = min(component[a], component[b])
    assert len(set(component.values())) < len(rows) - 6
    want = {(k, f"{p:016x}", component[k]) for k, p in prints.items()}
    assert {tuple(r) for r in fingerprints.similar_fingerprints(docs).collect()} == want
    assert fingerprints.similar_fingerprints(none).count() == 0
    odd = docs.limit(20).select(F.lit(None).cast("long").alias("doc_id"), "text").union(docs.select("doc_id", "text")).union(docs.select("doc_id", "text"))
    assert fingerprints.similar_fingerprints(odd).distinct().filter("doc_id IS NOT NULL").count() == len(rows)


def test_words_are_read_in_portions(monkeypatch):
    text = " ".join(made_up(3, 900)) + "\n Two"
    whole = fingerprints.fingerprint(text.encode())
    monkeypatch.setattr(fingerprints, "PORTION", 7)
    assert fingerprints.fingerprint(text.encode()) == whole == plain_fingerprint(text)
    assert [fingerprints.fingerprint(t.encode()) for t in ("", "  ", "a longer-word")] == [0, 0, plain_fingerprint("a longer-word")]


def test_crowded_lists_keep_their_links(spark, monkeypatch):
    # Invented fingerprints around three centres, more than a list takes here before it is dealt out.
    monkeypatch.setattr(fingerprints, "CROWD", 50)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 3)
    values = np.unique([int(centres[k % 3]) ^ int(np.bitwise_or.reduce(1 << rng.integers(0, 63, 3))) for k in range(3000)])
    rows = spark.createDataFrame([(int(v), k) for k, v in enumerate(values)], "bits long, id long")
    lists = fingerprints._indexed(rows)
    assert lists.filter(F.expr(f"bit_count(mask) = {8 * fingerprints.SHARED}")).count() > 0
    links = lists.repartition("mask", "shared").sortWithinPartitions("mask", "shared").mapInArrow(fingerprints._links, "a long, b long").collect()
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    a, b = np.nonzero(near)
    first = lambda pairs: fingerprints._groups(len(values), *np.array(pairs).T)
    same = lambda g: {frozenset(np.flatnonzero(g == x)) for x in np.unique(g)}
    assert all(near[r.a].any() for r in links) and same(first([tuple(r) for r in links])) == same(first(list(zip(a, b))))


@pytest.mark.parametrize("n", [0, 1, 2, 50_000])
def test_perfect_hash(n):
    keys = np.random.default_rng(n).permutation(3 * n).astype(np.uint64)
    table = PerfectHash(keys[:n])
    assert sorted(table.find(keys[:n])) == list(range(n)) and (table.find(keys[n:]) == -1).all()


def plain_links(text: str | None, first, second) -> tuple[list, list]:
    """Groups and links of a text, token by token."""
    if not text:
        return [], []
    whole = (" " + text).encode()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    letters = alignment._byte_letters()
    spans = []
    for ids, spell in ((a, lambda i: bytes(letters[c] for c in first.id_to_token(i))),
                       (b, lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())):
        parts = [spell(i) for i in ids]
        if b"".join(parts) != whole:
            return [], []
        ends = np.cumsum([len(p) for p in parts]).tolist()
        spans.append(list(zip(ids, [0, *ends], ends)))
    links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if max(s, t) < min(e, f)]
    common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = [[[i for i, s, e in side if lo < e <= hi] for side in spans] for lo, hi in zip([0, *common], common)]
    return groups, links


@pytest.mark.parametrize("at_a_time", [alignment.PAIRS, 500])
def test_token_links(docs, rows, none, monkeypatch, at_a_time):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "PAIRS", at_a_time)
    folder = os.environ["TOKENIZER_DIR"]
    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    first.encode_special_tokens = True
    found = {k: plain_links(t, first, second) for k, t, *_ in rows}
    count = Counter(pair for _, links in found.values() for pair in set(links))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    want = set()
    for k, (groups, links) in found.items():
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want.add((k, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), sum(count[p] == best[p[0]] for p in links),
                  sum(count[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    assert sum(1 for w in want if w[1]) == len(rows) - 4  # two NULLs, an empty text and one with a character that becomes a space
    assert {tuple(r) for r in alignment.token_links(docs).collect()} == want
    assert alignment.token_links(none).count() == 0


def test_filter_steps(spark, docs, rows, none):
    labels = spark.createDataFrame([(k, k % 2, int(k % 5 == 0)) for k in range(0, len(rows), 2)] + [(3, 1, None), (999, 1, 1)], "doc_id long, quality int, toxic int")
    label = {r.doc_id: r for r in labels.collect()}
    fails, seen = {}, set()
    for k, t, *_ in rows:
        t = t or ""
        w = re.findall(WORD, t)
        fails[k] = {f for f, bad in zip("ABCDE", (len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                                                  bool(re.search("[#$%&*|]", t)), t in seen)) if bad}
        seen.add(t)
    want, total = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        own = [k for k, _, lang, *_ in rows if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if f in fails[k]}
                left -= gone
                marked = lambda name: sum(1 for k in gone if k in label and label[k][name] == 1)
                want[part, order, step] = (len(left), len(gone), sum(f in fails[k] for k in own) - len(gone), sum(fails[k] == {f} for k in own), marked("quality"), marked("toxic"))
                total[part, f] += len(gone)
    got = filter_steps(failure_counts(docs, labels, text_filters(F.col("text"))), "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in got} == want and len(got) == len(want)
    assert all(r.shapley == total[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_steps(failure_counts(none, labels, text_filters(F.col("text"))), "ABCDE").count() == 0


def test_copies_without_or_with_repeated_ids(spark):
    # Invented: the first text of all stands in two rows with one id, and in rows without an id.
    docs = spark.createDataFrame([(1, "t", "en"), (1, "t", "en"), (2, "t", "en"), (None, "t", "en"), (None, "u", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = failure_counts(docs, labels, {"D": F.col("text").contains("#")})
    assert {r.fails: r.n for r in counts.filter("n > 0").collect()} == {0: 3, 2: 2}
