"""Corpus operators against plain versions of what they promise, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gristmill.llm import blocks, huffman, near_duplicates as near_duplicates_module
from gristmill.llm.components import connected_components
from gristmill.llm.contamination import contaminated, without_items
from gristmill.llm.digest_index import append_new, decisions, open_index, text_digest
from gristmill.llm.domain_scores import domain_scores
from gristmill.llm.licenses import license_matches
from gristmill.llm.mixing import mix, sampling_plan
from gristmill.llm.near_duplicates import near_duplicates, without_near_duplicates
from gristmill.llm.quality import good_documents, quality_scores
from gristmill.llm.quotations import link_quotations, parse_quotes
from gristmill.llm.repeated_passages import remove_repeats
from gristmill.llm.token_files import round_trip

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def passage(seed: int, n: int = 60) -> str:
    """Made-up words."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, shared passages, blanks, NULLs and a long one."""
    long = " ".join(passage(k) for k in range(200, 260))
    texts = [passage(1), passage(1), passage(1) + " more", passage(2), "", None, "  \n ", "one two", "One  two",
             passage(3) + "\n" + passage(4), passage(5) + "\n" + passage(4), "é" * 80, "é" * 80 + "x", "ab" * 90, long,
             "Under the MIT\nLicense; CC-BY-NC. Apache License, Version 2.0", long + " end"]
    return [(k, t, None if k % 5 == 0 else "en", None if k % 4 == 0 else f"s{k % 3}", None) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(5, 3), (3, 5), (7, 7), (99, 10)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 10 for k in [*range(10, 41), 99]}, 3: 3, 5: 3}


def test_near_duplicates(docs, rows, none):
    sets = {}
    for k, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {k: (len(s), component[k], component[k] == k) for k, s in sets.items()}
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == set(component.values())
    assert near_duplicates(none).count() == 0


def test_large_families_of_near_duplicates(spark):
    """Made-up versions of one page: most differ a little, some by so much that they stand apart or in small groups."""
    rng = np.random.default_rng(7)
    page, texts = passage(900, 120).split(), []
    for k in range(2000):
        words = list(page)
        changed = rng.choice(120, 1 if k % 10 else 5, replace=False)
        for at in changed:
            words[at] = f"w{rng.integers(1 << 40)}"
        texts.append(" ".join(words + [f"x{j}" for j in range(k % 7 * 4)]))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    columns = {s: i for i, s in enumerate(set().union(*sets))}
    has = np.zeros((len(sets), len(columns)), np.float32)
    for k, s in enumerate(sets):
        has[k, [columns[x] for x in s]] = 1
    common, n = has @ has.T, has.sum(axis=1)
    near = 100 * common >= 80 * (n[:, None] + n[None, :] - common)
    component = np.arange(len(sets))
    while True:
        least = np.where(near, component[None, :], len(sets)).min(axis=1)
        if (least == component).all():
            break
        component = least
    assert 1 < len(set(component)) < len(sets)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(component.tolist()))


def test_digest_index_keeps_what_it_knows(spark, docs, rows, tmp_path):
    digests = docs.select("doc_id", text_digest(docs.text).alias("digest"))
    table = open_index(spark, "digests_under_test", 4, str(tmp_path / "index"))
    for part in ("doc_id >= 8", "doc_id < 8", "doc_id < 8"):
        append_new(spark, table, digests.filter(part))
    last = {t or "": k for k, t, *_ in rows}
    size = Counter(t or "" for _, t, *_ in rows)
    got = {tuple(r) for r in decisions(spark, table, digests).collect()}
    assert got == {(k, last[t or ""], size[t or ""], last[t or ""] == k, hashlib.sha256((t or "").encode()).hexdigest()) for k, t, *_ in rows}


def test_repeated_passages(docs, rows, none):
    seen, want = set(), {}
    for k, t, *_ in rows:
        data = (t or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, x in enumerate(own):
            gone[i : i + 50] |= x in seen
        seen.update(own)
        spans = int(np.sum(gone & ~np.concatenate([[False], gone[:-1]])))
        want[k] = (len(data), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in remove_repeats(docs).collect()} == want
    assert remove_repeats(none).count() == 0


def test_parts_grow_in_number_not_in_size(docs, rows, monkeypatch):
    want = sorted(remove_repeats(docs).collect())
    monkeypatch.setattr(blocks, "PART_BYTES", 2_000)
    _, parts = blocks.pack(docs.select("doc_id", "text"))
    assert parts == -(-sum(len((t or "").encode()) for _, t, *_ in rows) // 2_000) > 8
    assert sorted(remove_repeats(docs).collect()) == want


def test_token_files(spark, rows, none):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Invented texts that name an added token.
    named = ["end <|endoftext|> new", "<|endoftext|>", "a<|endoftext|>b\n<|endoftext|><|endoftext|>\nc", "half <|endoftext", "|> of one"]
    rows = [*rows, *((len(rows) + k, t, None, None, None) for k, t in enumerate(named))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    start, want = 0, []
    for k, t, *_ in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, round_trip(docs).collect())) == want
    assert round_trip(none).count() == 0


@pytest.mark.parametrize("counts", [[5], [0, 3, 0, 1], [1 << k for k in range(30)], [1] * 300])
def test_huffman_round_trip(counts):
    lengths = huffman.code_lengths(np.array(counts), 9)
    assert lengths.max() <= 9 and sum(2.0 ** -int(n) for n in lengths if n) <= 1
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 1000)
    book = huffman.codebook(lengths)
    assert (huffman.decode(*huffman.encode(ids, book), len(ids), book) == ids).all()


def test_license_places(docs, none):
    got = {r.doc_id: r for r in license_matches(docs).collect()}
    r = got[15]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (12, 3, 0, 7, "apache-2,cc-by-nc,mit")
    assert all(r.n_base == 0 and r.labels == "" and r.score == 0 for k, r in got.items() if k != 15)
    assert license_matches(none).count() == 0


def test_license_words_in_odd_texts(spark):
    # Invented texts: empty ones, some that begin or end between words, and signs in and outside ASCII.
    notice = "under the MIT license"
    texts = [None, "", " ", "...", notice, f"  {notice}", f"{notice}.\n", f"({notice})", "a\x00b\x7fc", "straße_größe", "\u212a k\u00a0k",
             "under\u2003the mit license", "\U0001f600 x{y}z", "under--the\tmit\r\nlicense `~` under the mit license", "UNDER THE MİT LICENSE"]
    docs = spark.createDataFrame([*enumerate(texts), (4, notice)], "doc_id long, text string")
    got = license_matches(docs)
    assert "regexp_extract_all" not in got._jdf.queryExecution().optimizedPlan().toString()
    want = []
    for k, text in enumerate(texts):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")]
        at = [n for n in range(len(words)) if words[n : n + 4] == notice.lower().split()]
        want.append((k, len(words), len(at), min(at, default=None), max(at, default=None), "mit" if at else ""))
    assert sorted(tuple(r)[:6] for r in got.collect()) == want


def test_benchmark_items(spark, docs, none):
    items = spark.createDataFrame([("a", passage(230, 30)), ("b", passage(999, 30)), ("c", None), ("d", "")], "item_id string, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(14, "a"), (16, "a")}
    assert without_items(docs, items).count() == docs.count() - 2
    known = passage(230, 20).split()
    odd = spark.createDataFrame([("x", " ".join(known)), ("y", "yes"), ("z", " ".join(known[:8] + ["other"] + known[8:]))], "item_id string, text string")
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
    runs = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    want = {(k, r.item_id) for r in odd.collect() for k, w in texts.items()
            if (own := runs(words(r.text))) and len(own & runs(w)) >= 0.8 * len(own)}
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, odd).collect()} == want == {(14, "x"), (16, "x")}
    yes = spark.createDataFrame([(1, "Yes indeed", None, None, None)], SCHEMA)
    assert contaminated(yes, odd).count() == 1 and without_items(yes, odd).count() == 1
    short = spark.createDataFrame([("e", "version 2.0"), ("f", "ONE two"), ("g", "two one"), ("h", "MIT")], "item_id string, text string")
    assert {tuple(r) for r in contaminated(docs, short).collect()} == {(15, "e", 1.0), (7, "f", 1.0), (8, "f", 1.0), (15, "h", 1.0)}
    assert contaminated(none, items).count() == contaminated(docs, items.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, none):
    many = spark.createDataFrame([(k, "w " * (k % 90), None, [None, "a", "b", "c"][k % 4], None) for k in range(4000)], SCHEMA)
    plan = sampling_plan(many).toPandas()
    assert len(plan) == 4000 and plan["copies"].max() <= 2
    taken = (plan["size"] * plan["copies"]).groupby(plan["source"].fillna("")).sum()
    target = plan.groupby(plan["source"].fillna(""))["target"].first()
    assert (abs(taken - target) <= 91).all() and abs(target.sum() - 1.5 * plan["size"].sum()) < 1
    # ``copies`` and ``row`` are names that the sampling uses inside.
    named = many.withColumns({"copies": many.doc_id, "row": many.text, "_copy": many.doc_id})
    rows = mix(named).toPandas()
    assert list(rows.columns) == named.columns and (rows["copies"] == rows["doc_id"]).all() and (rows["row"] == rows["text"]).all()
    assert (rows.groupby("doc_id").size() == plan[plan["copies"] > 0].set_index("doc_id")["copies"].sort_index()).all()
    assert sampling_plan(none).count() == 0


def test_quality_learns_from_labels(spark, docs, none):
    junk = spark.createDataFrame([(k, passage(k) if k % 3 else "### buy ### " * 9, "en", "s", 1) for k in range(900)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(600)], "doc_id long, quality int, toxic int")
    unseen = quality_scores(junk, labels).filter("doc_id >= 600").collect()
    assert np.mean([r.kept == (r.doc_id % 3 > 0) for r in unseen]) > 0.98
    assert good_documents(docs, labels.limit(0)).count() == docs.count()
    assert quality_scores(none, labels).count() == 0


def test_quality_learns_from_every_unlabelled_document(spark):
    # Invented: the few documents of source "rare" are all poor, and none of them has a label.
    poor = lambda k: k % 3 == 0 or k >= 24_000
    source = lambda k: "rare" if 24_000 <= k < 24_012 else "new" if k >= 24_012 else "ab"[(k % 3 == 0) != (k % 7 == 0)]
    docs = spark.createDataFrame([(k, "$$ ## $$ 00 11 ## $$" if poor(k) else "plain words of a text", "en", source(k), None) for k in range(24_013)], SCHEMA)
    labels = spark.createDataFrame([(k, int(not poor(k)), 0) for k in range(600)], "doc_id long, quality int, toxic int")
    page = {r.source: r.page_score for r in quality_scores(docs, labels).join(docs.select("doc_id", "source"), "doc_id").filter("doc_id >= 24000").collect()}
    assert page["rare"] < page["new"] - 0.01


def test_domain_scores_tell_the_domain(spark, none):
    texts = [(k, " ".join(np.random.default_rng(k).choice([f"{'xy'[k % 2]}{i}" for i in range(30)], 80)), None, None, None) for k in range(200)]
    scores = domain_scores(spark.createDataFrame([*texts, (500, None, None, None, None)], SCHEMA), spark.range(0, 100, 2).withColumnRenamed("id", "doc_id"))
    got = {r.doc_id: r.score for r in scores.collect()}
    assert min(got[k] for k in range(100, 200, 2)) > max(got[k] for k in range(1, 200, 2)) and got[500] == 0
    assert domain_scores(none, spark.range(0).withColumnRenamed("id", "doc_id")).count() == 0


def test_domain_scores_leave_a_document_out_of_its_own_models(spark):
    rng = np.random.default_rng(8)
    texts = {k: list(rng.choice([f"w{i}" for i in range(12)], int(rng.integers(1, 30)))) for k in range(40)} | {50: ["bar"] * 100, 52: ["baz"] * 100}
    target = {k for k in texts if k % 3 == 0 or k == 50}
    vocabulary = len({w for t in texts.values() for w in t})
    size = lambda among, k: sum(len(texts[j]) for j in among if j != k)

    def loss(k, among):
        scale = size(target, k) / size(among, k)
        others = [t for j, t in texts.items() if j in among and j != k]
        single, pairs = Counter(w for t in others for w in t), Counter(p for t in others for p in zip(t, t[1:]))
        total, before = 0.0, None
        for w in texts[k]:
            p = (single[w] * scale + 1) / (sum(single.values()) * scale + vocabulary)
            if before is not None:
                p = (pairs[before, w] * scale + 5 * p) / (single[before] * scale + 5)
            total, before = total - np.log(p), w
        return total / len(texts[k])

    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in domain_scores(docs, spark.createDataFrame([(k,) for k in target], "doc_id long")).collect()}
    for k in texts:
        assert got[k].target_loss == pytest.approx(loss(k, target)) and got[k].corpus_loss == pytest.approx(loss(k, set(texts)))
    # Words found nowhere else surprise both models alike, inside the target and outside.
    assert abs(got[50].score) < 0.001 and abs(got[52].score) < 0.001


def test_quotations(spark):
    # Chat turns made up for the test.
    assert parse_quotes("Al wrote:\n> Bo wrote:\n> > Deep\n>  A  b\nyes") == ("yes", ["yes"], [(2, "deep"), (1, "a b")])
    talk = [(1, "user", "How so?"), (2, "bot", "> How so?\nLike this."), (3, "user", "> > How so?\n> Like this.\nThanks"),
            (4, "user", "Thanks"), (5, "bot", None), (5, "bot", None), (None, "bot", "lost")]
    got = {(r.message_id, r.conversation_id, r.turn, r.reply_to, r.text) for r in link_quotations(spark.createDataFrame(talk, "message_id long, role string, text string")).collect()}
    assert got == {(1, 1, 0, None, "How so?"), (2, 1, 1, 1, "Like this."), (3, 1, 2, 2, "Thanks"), (4, 4, 0, None, "Thanks"), (5, 5, 0, None, "")}


def test_quotations_tell_equal_answers_apart(spark):
    # Chat turns made up for the test: both talks have the answer "No."
    talk = [(1, "Tea?"), (2, "> Tea?\nNo."), (3, "Milk?"), (4, "> Milk?\nNo."), (5, "> > Milk?\n> No.\nPity"), (6, "> No.\nWhy?"), (7, "> tea?\n> And?\nYes.")]
    rows = spark.createDataFrame([(k, None, t) for k, t in talk], "message_id long, role string, text string")
    assert {r.message_id: (r.reply_to, r.conversation_id, r.turn) for r in link_quotations(rows).collect()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (None, 3, 0), 4: (3, 3, 1), 5: (4, 3, 2), 6: (2, 1, 2), 7: (1, 1, 1)}
    assert link_quotations(rows.limit(0)).count() == 0


def test_only_texts_with_a_family_are_compared(spark, monkeypatch):
    kept, store = {}, near_duplicates_module.stored

    def spy(df, name):
        kept[name] = store(df, name)
        return kept[name]

    monkeypatch.setattr(near_duplicates_module, "stored", spy)
    texts = [passage(1), passage(1) + " more", *[passage(k) for k in range(2, 9)]]
    groups = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {0: 0, 1: 0, **{k: k for k in range(2, 9)}}
    assert {r.doc_id for r in kept["family-texts"].collect()} == {0, 1}
