import random
import re

from tickscope.llm.chunks import chunk_borders, remove_shared_passages
from tickscope.llm.components import components
from tickscope.llm.ngram_join import possible_pairs, similar_groups, sketch
from tickscope.llm.words import hash_words, split_words, text_blocks

import numpy as np
import pyarrow as pa

from tests.llm.helpers import ODD_TEXTS, documents, prose


def edited(text, places, word="changed"):
    words = text.split(" ")
    for k in places:
        words[k] = word + str(k)
    return " ".join(words)


def brute_groups(rows, size, percent):
    """Shingle counts and groups by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
        grams = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[i] = grams
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups_match_all_pairs(spark):
    base, other = prose(5, 120), prose(6, 120)
    texts = [base, base.upper(), *[edited(base, range(k, 100, 100 // k)) for k in range(1, 9)],
             other, edited(other, [3]), edited(other, [90]), *ODD_TEXTS]
    rows = list(enumerate(texts))
    for size, percent in ((5, 80), (4, 85)):
        found = similar_groups(documents(spark, texts).withColumnRenamed("source", "component_id"), size, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_groups(rows, size, percent)


def test_similar_groups_of_repeated_missing_and_no_ids(spark):
    text = prose(7, 60)
    rows = similar_groups(documents(spark, [text, text, text, "alone here"], [4, 4, None, None])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (-1, 4), (4, 4), (4, 4)]
    assert similar_groups(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 12)] + [(20, k) for k in range(21, 40)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 1 for k in range(1, 13)} | {k: 20 for k in range(20, 40)}


def test_words_match_a_regular_expression():
    texts = ["a b\tc\n\nd", None, "", " x ", "é\x0bß z" * 3, "same same"]
    for _, data, offsets in text_blocks(pa.array(texts)):
        starts, ends, owner = split_words(data, offsets)
        got = [(int(o), bytes(data[a:b]).decode()) for a, b, o in zip(starts, ends, owner)]
        assert got == [(k, w) for k, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        hashes = hash_words(data, starts, ends)
        assert len(set(hashes.tolist())) == len({w for _, w in got})


def test_shared_passages_stay_in_one_document(spark):
    passage = prose(50, 60).replace("\n", " ")
    texts = [f"{prose(k, 70)}\n{passage}\n{prose(k + 100, 40)}" for k in range(6)] + [prose(400, 90), *ODD_TEXTS]
    rows = {r.doc_id: r for r in remove_shared_passages(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[6].text == texts[6]
    for k in range(1, 6):
        assert 30 <= rows[k].removed_words <= 62 and rows[k].removed_passages == 1
        own = prose(k, 70)[:-60]
        assert rows[k].text.startswith(own) and rows[k].text.endswith(prose(k + 100, 40)[60:])
    assert rows[7].text is None and rows[8].text == "" and rows[11].text == "é" * 3000
    assert rows[14].text == "" and rows[13].text == texts[13]        # a whole copy


def test_chunks_do_not_depend_on_the_text_before(spark):
    copies = [" ".join(prose(k, 22).split()) for k in range(60)]
    texts = copies + [x for k, copy in enumerate(copies) for x in (prose(k + 500, 3), "ab"[:k % 3], copy)]
    (_, data, offsets), = text_blocks(pa.array(texts))
    borders = chunk_borders(data, offsets)
    for a, b in zip(offsets[:-1], offsets[1:]):
        alone = chunk_borders(data[a:b], np.array([0, b - a]))
        assert (borders[(borders >= a) & (borders < b)] - a).tolist() == alone.tolist()
    rows = {r.doc_id: r.text for r in remove_shared_passages(documents(spark, texts).coalesce(1)).collect()}
    assert [rows[k] for k in range(60)] == copies and {rows[k] for k in range(62, len(texts), 3)} == {""}


def test_shared_passages_without_spaces_are_cut(spark):
    def signs(seed, n):      # made-up strings of ideographs
        return "".join(chr(0x4E00 + random.Random(seed * 1000 + k).randrange(3000)) for k in range(n))
    passage = signs(1, 200)
    texts = [signs(k, 80) + "\u3002" + passage + "\u3002" + signs(k + 50, 80) for k in range(2, 5)]
    rows = {r.doc_id: r for r in remove_shared_passages(documents(spark, texts)).collect()}
    assert rows[0].text == texts[0]
    for k in (1, 2):
        assert 150 <= rows[k].removed_words <= 202 and rows[k].text.startswith(texts[k][:80]) and rows[k].text.endswith(texts[k][-80:])


def test_passages_of_the_same_id_or_none_are_left(spark):
    text = prose(9, 60)
    rows = remove_shared_passages(documents(spark, [text, text, text], [1, 1, None])).collect()
    assert all(r.text == text for r in rows) and remove_shared_passages(documents(spark, [])).count() == 0


def test_common_phrases_are_no_passage(spark):
    """Other documents hold every eight words of a text, but none holds more of them in a row."""
    text = prose(700, 120).split()
    others = [" ".join([*prose(800 + k, 30).split(), *text[k:k + 8], *prose(950 + k, 30).split()]) for k in range(113)]
    rows = {r.doc_id: r for r in remove_shared_passages(documents(spark, [*others, " ".join(text)])).collect()}
    assert rows[113].text == " ".join(text) and all(r.removed_words == 0 for r in rows.values())


def test_passages_match_a_plain_search(spark):
    """Exactly the words are cut whose run of chunks an earlier text holds word for word."""
    draw = random.Random(6)
    parts = [prose(k, draw.randrange(12, 60)).replace("\n", " ") for k in range(12)]
    texts = [" ".join([prose(100 + k, 30), *draw.sample(parts, 3), prose(200 + k, 20)]) for k in range(25)]
    for row in remove_shared_passages(documents(spark, texts)).collect():
        text, earlier, lost = texts[row.doc_id], texts[:row.doc_id], []
        words = text.split()
        shared = [False] * len(words)
        for k in range(len(words) - 19):
            if any(" ".join(words[k:k + 20]) in " ".join(t.split()) for t in earlier):
                shared[k:k + 20] = [True] * 20
        assert row.removed_words <= sum(shared) and len(row.text.split()) == len(words) - row.removed_words
        assert row.removed_words >= sum(shared) - 24 * (sum(shared) // 20)


def test_clashing_columns_stay(spark):
    from tickscope.llm.mixing import mix_sources
    from tickscope.llm.quality import keep_good
    docs = documents(spark, [prose(1, 60), prose(1, 60), prose(2, 70)])
    for name in ("_id", "_flagged", "whole", "number", "limit", "draw", "_key", "digest"):
        docs = docs.withColumn(name, docs["doc_id"] + 7)
    labels = spark.createDataFrame([(0, 1)], "doc_id bigint, quality int")
    for kept in (remove_shared_passages(docs), mix_sources(docs, keep_text=True), keep_good(docs, labels)):
        assert kept.columns[:len(docs.columns)] == docs.columns
        assert all(r["_id"] == r["whole"] == r["limit"] == r["_key"] == r["doc_id"] + 7 for r in kept.collect())


def test_sketches_rule_out_pairs_that_only_share_a_passage(spark):
    rng = np.random.default_rng(3)
    base = [rng.integers(0, 2**64, 300, np.uint64) for _ in range(4)]
    near = [np.concatenate([x[:270], rng.integers(0, 2**64, 30, np.uint64)]) for x in base]             # 270 of 330 in common
    apart = [np.concatenate([x[:60], rng.integers(0, 2**64, 240, np.uint64)]) for x in base]            # 60 of 540
    sets = [*base, *near, *apart, base[0][:1], base[1][:1]]
    profiles = spark.createDataFrame([(k, len(x), [int(v) for v in sketch(x)]) for k, x in enumerate(sets)],
                                     "doc_id bigint, n bigint, sketch array<bigint>")
    pairs = spark.createDataFrame([(k, k + step) for k in range(4) for step in (4, 8)] + [(12, 13)], "a bigint, b bigint")
    assert sorted(map(tuple, possible_pairs(pairs, profiles, 80).collect())) == [(k, k + 4) for k in range(4)]
