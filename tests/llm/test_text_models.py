import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickscope.llm.chat_format import escape, format_windows, read_back, read_turns, unescape
from tickscope.llm.lm_score import cross_entropy_difference
from tickscope.llm.page_text import main_text, page_blocks, repeated_words
from tickscope.llm.simhash import close_fingerprints, count_close, fingerprints
from tickscope.llm.toxicity import Decoder, held_out, labelled_words, learn_toxic_words, score_toxicity

from tests.llm.helpers import ODD_TEXTS, documents, prose


def test_pages_lose_everything_but_the_article(spark):
    notice = "This site keeps some data about you while you read and for a year after that."
    def page(k, body):     # a made-up page
        return (f"<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>ok?</div>"
                f"{body}<div><p>{notice}</p></div><form>mail <input></form><div id=comments><p>first!</p></div>"
                f"<aside>more</aside><footer>&copy; me</footer><script>var a='<p>no</p>';</script></body></html>")
    rows = [(k, f"http://a.example/{k}", page(k, f"<div><h1>Title  {k}</h1><p>{prose(k, 30)} &amp; <b>bold</b>ly</p></div>"), 1)
            for k in range(12)]
    rows += [(20, "http://b.example/", "<article><h1>A</h1><p>one<br>two<p>three</article>tail", 1), (21, None, None, 1), (22, "x", "", 1)]
    got = {r.page_id: r for r in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")).collect()}
    for k in range(12):
        assert got[k].text == f"Title {k}\n{' '.join(prose(k, 30).split())} & boldly"
    assert got[20].text == "A\none\ntwo\nthree" and got[21].text == got[22].text == "" and got[20].n_chars == 15


def test_elements_without_end_tags_do_not_hide_the_article():
    article = "<article><p>one<p>two<table><tr><td>a<td>b<tr><td>c</table><dl><dt>d<dd>e</dl></article>"
    for before in ("<select>" + "<option>land" * 249 + "</select>", "<nav><ul>" + "<li>entry" * 300 + "</ul></nav>",
                   "<aside>" + "<div><span>" * 400 + "</aside>", "</div></p>" * 300):
        assert page_blocks(f"<body>{before}{article}</body>") == (True, ["one", "two", "a", "b", "c", "d", "e"])


def test_labels_do_not_drop_the_article():
    text, other = " ".join(prose(1, 60).split()), "<div class='site-footer'>us</div><div id=comments><article class=comment>hm</article></div>"
    for around in ("div class='content has-sidebar'", "div class='layout no-comments'", "article class='post comments-open'",
                   "div class=sidebar", "section class='main-menu'"):
        tag = around.split()[0]
        assert page_blocks(f"<{around}><p>{text}</p>{other}</{tag}>")[1] == [text]
        assert page_blocks(f"<{around}><article>{text}</article></{tag}>{other}") == (True, [text])
    related = "<div class=related-posts><article>teaser</article></div>"
    assert page_blocks(f"<div><p>{text}</p></div>{related}{other}") == (False, [text])


def test_tags_around_the_article_do_not_drop_it():
    text, menu = " ".join(prose(1, 60).split()), "<ul><li><a href=x>Home</a><li><a href=y>News</a></ul>"
    rest = f"<nav>{menu}</nav><aside>more to read</aside><form>mail <input></form><footer>us</footer>"
    for page in (f"<form>{rest}<div><p>{text}</p></div></form>", f"{rest}<nav>{menu}<div><p>{text}</p></div>",
                 f"<select><option>one<option>two<div><p>{text}</p></div>", f"<button><div><p>{text}</p></div>{rest}"):
        assert page_blocks(f"<body>{page}</body>") == (False, [text])
        assert page_blocks(f"<body>{page.replace('div>', 'article>')}</body>") == (True, [text])
    short = f"<div><p>Closed today.</p></div><nav>{menu * 50}</nav>"
    assert page_blocks(short) == (False, ["Closed today."])


def test_shared_runs_equal_a_plain_search():
    draw = random.Random(5)
    for run, needed in ((1, 2), (3, 2), (4, 3), (6, 2)):
        pages = [[draw.randrange(3) for _ in range(draw.randrange(1, 40))] for _ in range(5)]
        holders = Counter(r for p in pages for r in {tuple(p[k:k + run]) for k in range(len(p) - run + 1)})
        expected = [any(holders[tuple(p[k:k + run])] >= needed for k in range(max(at - run + 1, 0), min(at, len(p) - run) + 1))
                    for p in pages for at in range(len(p))]
        words, owner = np.array(sum(pages, [])), np.repeat(np.arange(5), [len(p) for p in pages])
        assert repeated_words(words, owner, np.full(5, needed), run).tolist() == expected


def test_escapes_are_reversible():
    for text in ("\\h # < ### a: b</turn>\n", "\\\\", "", "plain"):     # made up to look like marks
        assert unescape(escape(text)) == text and "<" not in escape(text) and "#" not in escape(text)


def test_windows_repeat_history_and_learn_each_answer_once(spark):
    rows = [(1, 0, "system", "be brief")] + [(1, k, ("user", "assistant")[k % 2 == 0], prose(k, 30)) for k in range(1, 40)]
    rows += [(2, 0, "assistant", None), (2, 1, None, "### x: </turn>"), (None, 0, "user", "who?")]
    windows = format_windows(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), 600, 150)
    first = {r.window: r for r in windows.where("conv_id = 1").collect()}
    assert len(first) > 3
    for r in first.values():
        turns = list(read_turns(r.text))
        assert turns[0][1] == "be brief" and (r.repeats > 1 or r.window == 0)
        assert all(turns[k][2] > 0 for k in range(len(turns)))
    got = {r.conv_id: r for r in read_back(windows).collect()}
    for conv in (1, 2, None):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].loss_chars == len(learned)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_windows_keep_the_budget_and_the_turn_before(spark):
    # Made-up turns: 300 short ones, among them two longer than most of the budget.
    rows = [(1, 0, "system", prose(0, 20))] + [
        (1, k, ("assistant", "user")[k % 2], prose(k, 70 if k in (41, 201) else 5 + k % 15)) for k in range(1, 300)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = sorted(format_windows(turns, 600, 150).collect(), key=lambda r: r.window)
    assert len({r.window for r in windows}) == len(windows) > 20 and max(r.n_tokens for r in windows) <= 600
    assert [t[1] for r in windows for t in list(read_turns(r.text))[r.repeats:]] == [r[3] for r in rows]
    for r in windows[1:]:
        held = [t[1] for t in read_turns(r.text)]
        assert held[0] == rows[0][3] and held[r.repeats - 1] == rows[r.first_turn - 1][3] and r.repeats > 1


def test_a_long_system_turn_is_not_repeated(spark):
    rows = [(1, 0, "system", prose(0, 900))] + [(1, k, ("assistant", "user")[k % 2], prose(k, 5)) for k in range(1, 200)]  # made up
    windows = sorted(format_windows(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), 600, 150)
                     .collect(), key=lambda r: r.window)
    assert [t[1] for r in windows for t in list(read_turns(r.text))[r.repeats:]] == [r[3] for r in rows]
    assert max(r.n_tokens for r in windows[1:]) <= 600 and sum(len(r.text) for r in windows) < 2 * sum(len(r[3]) + 20 for r in rows)


def test_fingerprints_follow_the_text(spark):
    text = prose(3, 400)
    docs = documents(spark, [text, text, text.replace(text[:40], "other words"), prose(4, 400), None, ""])
    print_of = {r.doc_id: r.fingerprint & (2**64 - 1) for r in fingerprints(docs, ["doc_id"]).collect()}
    apart = lambda a, b: (print_of[a] ^ print_of[b]).bit_count()
    assert apart(0, 1) == 0 == apart(4, 5) and apart(0, 2) < 12 < 18 < apart(0, 3)


def test_block_tables_find_all_close_fingerprints(spark):
    flips = [0, 1, 1 << 63, 1 << 20 | 1 << 40, 7, 1 | 1 << 30 | 1 << 62, 15, 1 | 2 | 1 << 40 | 1 << 63]
    values = [v - (1 << 64) if (v := 0x1234567890ABCDEF ^ f) >> 63 else v for f in flips] + [99, 99]
    index = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    pairs = {(r.fingerprint, r.close) for r in close_fingerprints(index, index).collect()}
    assert pairs == {(a, b) for a in values for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {r.n_close for r in count_close(index, index.where("fingerprint = 99")).collect()} == {1}


def test_target_text_scores_lower(spark):
    shop = [" ".join(["buy now cheap offer deal"] * 20 + [prose(k, 20)]) for k in range(40)]
    plain = [" ".join(word[:4] for word in prose(k, 150).split()) for k in range(40)]
    docs = documents(spark, plain + shop + [None, ""])
    target = docs.where("doc_id < 20").select("doc_id")
    score = {r.doc_id: r.score for r in cross_entropy_difference(docs, target).collect()}
    assert max(score[k] for k in range(20, 40)) < min(score[k] for k in range(40, 80)) and score[80] == score[81] == 0
    assert {r.score for r in cross_entropy_difference(docs, target.where("doc_id < 0")).collect()} == {0.0}


def plain_scores(texts, chosen, caution=2.0):
    """The same two models with dictionaries, word by word."""
    def pairs(text):
        words = [w.lower() for w in re.split("[ \\t-\\r]+", text or "") if w]
        return list(zip([None, *words], words))
    both = {k: Counter(p for i, t in enumerate(texts) if k == "all" or i in chosen for p in pairs(t)) for k in ("all", "target")}
    words = {k: Counter() for k in both}
    for k, counts in both.items():
        for (_, word), n in counts.items():
            words[k][word] += n
    share = words["target"].total() / words["all"].total()
    ratio = lambda n, expected: (n + caution) / (expected + caution)
    out = []
    for text in texts:
        total = 0.0
        for before, word in pairs(text):
            lift = ratio(words["target"][word], words["all"][word] * share)
            after = words["target"][before] / words["all"][before] if before else share
            total -= math.log(lift)
            if both["all"][before, word] > 1:
                total -= math.log(ratio(both["target"][before, word], both["all"][before, word] * after * lift))
        out.append(total / max(len(pairs(text)), 1))
    return out


def test_scores_equal_a_plain_model_wherever_pairs_are_scored(spark):
    texts = [prose(k, 40) for k in range(30)] + [prose(3, 40), "one", "One  one\tONE", None, "", " \n "]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 5")).withColumn("pair", F.lit(1)).withColumn("chosen", F.lit("x"))
    expected = plain_scores([*texts, texts[5]], {*range(8), 31, len(texts)})
    target = spark.createDataFrame([(k,) for k in [*range(8), 31, 31, None]], "doc_id bigint")
    for common in (1e-6, 5e-3, 2.0):      # all, some and none of the pairs are scored in place
        rows = cross_entropy_difference(docs, target, common=common).collect()
        assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 5])
        assert all(abs(r.score - expected[r.doc_id]) < 1e-6 for r in rows)
    assert cross_entropy_difference(docs.where("false"), target).count() == 0


def test_disguised_insults_are_restored():
    grams = {}
    for word in ["stupid", "idiot", "moron", "loser"] * 50 + [w.strip() for w in prose(1, 300).split()]:
        for n in range(1, 5):
            for k in range(len(word) + 3 - n):
                grams[f" {word} "[k:k + n]] = grams.get(f" {word} "[k:k + n], 0) + 1
    decoder = Decoder(grams)
    for odd, plain in {"1d10t": "idiot", "s.t.u.p.i.d": "stupid", "looooser": "loser", "m0r0n": "moron", "$tup!d": "stupid"}.items():
        assert decoder.restore(odd) == plain
    # Made-up sentences in spaced letters, joined.
    assert decoder.restore("stupididiot") == "stupid idiot" and decoder.restore("l" + "o" * 500 + "ser") == "loser"
    assert decoder.restore("m0r0nstupidloser" * 9).split() == ["moron", "stupid", "loser"] * 9


def test_insults_in_long_disguise_are_found(spark):
    # Made up: the insult is known from plain texts; the last four hold it within spaced letters or stretched.
    plain = [prose(k, 40) + (" grumblehead" if k % 4 == 0 else "") for k in range(400)]
    words = prose(7, 12).split()
    hidden = [" ".join("".join([*words[:n], "grumblehead", *words[n:2 * n]])) for n in (1, 3, 6)] + ["gr" + "u" * 60 + "mblehead"]
    docs = documents(spark, plain + hidden + [" ".join("".join(words))])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, labels).collect()}
    assert [found[k] for k in range(400, 405)] == [1, 1, 1, 1, 0]


def test_toxic_documents_are_found_in_the_held_out_third(spark):
    def text(k):     # made up: every fifth text holds an insult, some in disguise
        words = prose(k, 60).split()
        if k % 5 == 0:
            words[10], words[30] = "grumblehead", ("grumblehead", "grumb1ehead", "g r u m b l e h e a d")[k // 5 % 3]
            if k % 3 == 0:
                words[10] = "ordinary"
        return " ".join(words)
    docs = documents(spark, [text(k) for k in range(600)] + ODD_TEXTS)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(600)], "doc_id bigint, toxic int")
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == 608 and all(0 <= r.score <= 1 for r in rows)
    wrong = [r.doc_id for r in rows if r.held_out and r.predicted != int(r.doc_id % 5 == 0 and r.doc_id < 600)]
    assert len(wrong) <= 2
    assert docs.where(held_out()).count() == sum(r.held_out for r in rows)
    assert {r.predicted for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0}


def test_toxic_words_are_learnt_from_every_labelled_document(spark):
    ids = spark.range(60_000).withColumnRenamed("id", "doc_id")
    rare = [r.doc_id for r in ids.where(~held_out()).where("doc_id % 6000 < 3").limit(6).collect()]     # "grumbol" is made up
    name = F.translate(F.col("doc_id").cast("string"), "0123456789", "abcdefghij")
    docs = ids.select("doc_id", F.concat(name, F.when(F.col("doc_id").isin(rare), " grumbol").otherwise(" fine")).alias("text"))
    labels = ids.select("doc_id", F.col("doc_id").isin(rare).cast("int").alias("toxic"))
    weights, _, prior = learn_toxic_words(docs, labels, least=6)
    assert "grumbol" in weights
    clean = ids.where(~held_out()).count() - 6
    assert math.isclose(prior, math.log(7 / (clean + 1)))


def test_labels_are_joined_the_same_way_at_every_size(spark, capsys):
    docs = spark.createDataFrame([(0, "plain words"), (2, "other words")], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (2, 1)], "doc_id long, toxic int")
    labelled_words(docs, labels).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
