import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tickscope.llm.mixing import fit_budget, mix_sources
from tickscope.llm.packing import pack_documents, pack_lengths
from tickscope.llm.quality import judge_quality, keep_good, text_statistics

from tests.llm.helpers import ODD_TEXTS, documents, prose


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_counts(spark):
    texts = ODD_TEXTS + ["a b c a b c a b c", "x | y\nx | y\n\nx | y", "# $ one two three four one two three", "s s s s"]
    rows = text_statistics(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {k: statistics(t) for k, t in enumerate(texts)}


def test_rules_separate_labelled_junk(spark):
    junk = [" | ".join(prose(k, 80).split()) for k in range(60)]
    good = [prose(k + 1000, 80) for k in range(120)]
    docs = documents(spark, junk + good)
    labels = spark.createDataFrame([(k, int(k >= 60)) for k in range(0, 180, 2)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in judge_quality(docs, labels).where("kept").collect()}
    assert kept == set(range(60, 180))
    none = judge_quality(docs, labels.where("quality = 1"))
    assert none.where("kept").count() == 180 and none.where("rule IS NOT NULL").count() == 0


def test_budget_is_met_to_the_word():
    draw = np.random.default_rng(3)
    for _ in range(20):
        lengths = np.unique(draw.integers(1, 9000, 200))
        counts = draw.integers(1, 30, len(lengths))
        budget = int(draw.integers(1, (lengths * counts).sum()))
        taken = fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert abs(int((taken * lengths).sum()) - budget) <= max(1, int(lengths.min()))


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = [prose(k, 20 + k % 37) for k in range(200)] + [None, ""]
    sources = [("a", "b", "c", None)[min(3, k % 7)] for k in range(202)]
    docs = documents(spark, texts, sources=sources).withColumn("times", F.lit("old"))
    rows = mix_sources(docs).collect()
    taken, targets, sizes = defaultdict(int), {}, {}
    for r in rows:
        taken[r.source] += r.size * r.times
        targets[r.source], sizes[r.source] = r.target, r.source_size
        assert 0 <= r.times <= 3
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets) and all(targets[s] <= 3 * sizes[s] + 1e-9 for s in targets)
    assert sorted((r.doc_id, r.times) for r in rows) == sorted((r.doc_id, r.times) for r in mix_sources(docs).collect())
    assert mix_sources(documents(spark, [])).count() == 0 and mix_sources(documents(spark, ["", None])).count() == 2


def test_lengths_pack_without_gaps_or_overflow():
    draw = np.random.default_rng(5)
    lengths = draw.integers(1, 2048, 5000)
    sequence, offset = pack_lengths(lengths, 2048)
    for n in np.unique(sequence):
        at = np.flatnonzero(sequence == n)
        at = at[np.argsort(offset[at])]
        assert (offset[at] == np.concatenate([[0], np.cumsum(lengths[at])[:-1]])).all() and lengths[at].sum() <= 2048
    assert sequence.max() + 1 <= -(-lengths.sum() // 2048) * 1.01 + 1


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD_TEXTS, "it's 12,5 <|endoftext|> x", "a" * 5000, "   x\r\n\r\n  y"]
    rows = pack_documents(documents(spark, texts), length=256).collect()
    found = {(r.doc_id, r.piece): r for r in rows}
    assert len(found) == len(rows)
    for k, text in enumerate(texts):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = [found[k, n] for n in range(-(-len(ids) // 256))]
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 256 for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length]) for r in pieces)
    assert pack_documents(documents(spark, [])).count() == 0


def test_rejected_texts_leave_the_documents(spark):
    docs = documents(spark, [prose(k, 80) for k in range(20)] + ["too short", None, prose(3, 80)])
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    kept = keep_good(docs.withColumn("n_words", F.lit(0)), labels)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 22] and "n_words" in kept.columns


def test_long_white_space_is_encoded():
    import os
    from tokenizers import Tokenizer
    from tickscope.llm.packing import encoder
    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 1_000_000, " \n" * 12_000 + "x", "a " * 15_000):
        assert list(encoder(folder)(text)) == own.encode(text, add_special_tokens=False).ids
