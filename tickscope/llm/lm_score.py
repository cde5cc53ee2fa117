"""Scoring documents by the cross-entropy difference of two word models.

A background model learns from all documents, a target model from chosen ones. Both
are bigram models over one hashed vocabulary. The target model starts from the
background's and departs from it as far as its own counts give reason to. A document's
score is the mean over its words of the target's loss less the background's: low
scores mark text like the target's.

Every word counts, and every word pair that occurs twice, however large the corpus is.
The commonest words and pairs, a bounded number, are scored where a text is read; all
others are looked up in the stored model. So the lookup has no hot key, and where the
border lies does not change a score. Both counting and lookup move words and pairs in
packed lists, for a fraction of the disk that a row for each would need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tickscope.llm.key_lists import BLOCK_KEYS, PART_BITS, by_part, deal, keys_of, lists, original, pack, unpack
from tickscope.llm.scratch import Scratch
from tickscope.llm.words import hash_words, split_words, text_blocks

_WORD, _START = 0xFFFFFFFF, 1


def _pair_blocks(texts: pa.Array):
    """(index of the first text, number of texts, pairs, text of each pair) of blocks of texts.

    A pair holds the 32-bit hashes of the word before and of the word; before a text's first word stands a start mark.
    """
    for first, data, offsets in text_blocks(texts):
        starts, ends, owner = split_words(data, offsets)
        words = np.maximum(hash_words(data, starts, ends, lower=True) >> np.uint64(32), np.uint64(_START + 1))
        before = np.roll(words, 1)
        before[np.flatnonzero(np.diff(owner, prepend=-1))] = _START
        yield first, len(offsets) - 1, (before << np.uint64(32) | words).view(np.int64), owner


def _gram_lists(batches):
    """The words and word pairs of all texts with how often they occur, in lists; chosen texts apart from others."""
    def listed(held, chosen):
        pairs, times = np.unique(np.concatenate(held), return_counts=True)
        words, at = np.unique(pairs & _WORD, return_inverse=True)
        times = np.concatenate([times, np.bincount(at, times, len(words)).astype(np.int64)])
        order, keys = deal(np.concatenate([pairs, words]))
        rows = [(part, chosen, packed, pack(times[order[place]])) for part, place, packed in lists(keys)]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["part", "chosen", "keys", "times"])

    held = {False: [], True: []}
    for batch in batches:
        chosen = batch.column(1).to_numpy(zero_copy_only=False)
        for first, _, pairs, owner in _pair_blocks(batch.column(0)):
            for flag, blocks in held.items():
                blocks.append(pairs[chosen[first + owner] == flag])
                if sum(map(len, blocks)) >= BLOCK_KEYS:
                    yield listed(blocks, flag)
                    blocks.clear()
    for flag, blocks in held.items():
        if sum(map(len, blocks)):
            yield listed(blocks, flag)


def _add_lists(batches):
    """(gram, target, background) of every word and of every pair that occurs twice, from lists in order of part."""
    for part, rows in by_part(batches):
        keys = [keys_of(x.as_buffer()) for x in rows["keys"]]
        times = np.concatenate([unpack(x.as_buffer()) for x in rows["times"]])
        chosen = np.repeat(rows["chosen"].to_numpy(), [len(k) for k in keys])
        keys, at = np.unique(np.concatenate(keys), return_inverse=True)
        grams, background = original(part, keys), np.bincount(at, times).astype(np.int64)
        target = np.bincount(at, times * chosen).astype(np.int64)
        kept = (background > 1) | (grams >> 32 == 0)
        yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (grams, target, background)], ["gram", "target", "background"])


def _more_than_expected(count: Column, expected: Column, caution: float) -> Column:
    """How many times more often something occurs than expected; near 1 while little is expected or seen."""
    return (count + caution) / (expected + caution)


def _word_losses(grams: DataFrame, share: float, caution: float) -> DataFrame:
    """(gram, background, loss, part) of every word: loss is the target's less the background's, part the target's share."""
    lift = _more_than_expected(F.col("target"), F.col("background") * share, caution)
    return grams.where(f"gram BETWEEN 0 AND {_WORD}").select(
        "gram", "background", (-F.log(lift)).alias("loss"), (F.col("target") / F.col("background")).alias("part"))


def _pair_losses(grams: DataFrame, words: DataFrame, share: float, caution: float) -> DataFrame:
    """(gram, background, loss) of every pair that occurs twice: what it adds to the loss of its second word."""
    split = grams.where(f"gram NOT BETWEEN 0 AND {_WORD}").withColumns(
        {"word": F.col("gram").bitwiseAND(_WORD), "before": F.shiftrightunsigned("gram", 32)})
    second = words.select(F.col("gram").alias("word"), F.exp(-F.col("loss")).alias("lift"))
    first = words.select(F.col("gram").alias("before"), "part")
    known = split.join(second.hint("merge"), "word").join(first.hint("merge"), "before", "left")
    expected = F.col("background") * F.coalesce("part", F.lit(share)) * F.col("lift")
    return known.select("gram", "background", (-F.log(_more_than_expected(F.col("target"), expected, caution))).alias("loss"))


def _loss_lists(batches):
    """The model's (gram, loss) in lists."""
    def listed(held):
        order, keys = deal(np.concatenate([batch.column(0).to_numpy() for batch in held]))
        losses = np.concatenate([batch.column(1).to_numpy() for batch in held])[order]
        rows = [(part, packed, losses[place].tobytes()) for part, place, packed in lists(keys)]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["part", "keys", "losses"])

    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_KEYS:
            yield listed(held)
            held = []
    if sum(map(len, held)):
        yield listed(held)


def _look_up(batches):
    """Rows of texts as they are, and for each text that lists name a row with the loss of each gram that the model knows."""
    for _, rows in by_part(batches):
        yield from rows.filter(pc.is_null(rows["keys"])).select(["row", "doc_id", "n_words", "sum"]).to_batches()
        model, asked = rows.filter(pc.is_valid(rows["losses"])), rows.filter(pc.is_valid(rows["owners"]))
        if not len(model) or not len(asked):
            continue
        known = np.concatenate([keys_of(x.as_buffer()) for x in model["keys"]])
        order = np.argsort(known)
        known, loss = known[order], np.concatenate([np.frombuffer(x.as_buffer()) for x in model["losses"]])[order]
        keys = [keys_of(x.as_buffer()) for x in asked["keys"]]
        texts = np.repeat(asked["row"].to_numpy(), [len(k) for k in keys])
        texts += np.concatenate([unpack(x.as_buffer()) for x in asked["owners"]]).view(np.int64)
        keys = np.concatenate(keys)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        found = known[at] == keys
        empty = pa.nulls(int(found.sum()), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(texts[found]), empty, empty, pa.array(loss[at[found]])],
                                         ["row", "doc_id", "n_words", "sum"])


def _in_parts(lists_: DataFrame) -> DataFrame:
    """All rows of a part in one task, one part after the other."""
    return lists_.repartition("part").sortWithinPartitions("part")


def cross_entropy_difference(docs: DataFrame, target: DataFrame, caution: float = 2.0, common: float = 1e-6) -> DataFrame:
    """(doc_id, n_words, score) for every row of ``docs``; ``target`` holds the doc_id of the documents to resemble.

    The target model multiplies the background's probability of a word by how much more often than expected the target
    holds the word, and the word after the one before it. ``caution`` is the number of expected occurrences that such
    evidence must outweigh. A pair that occurs once tells only about the text that holds it and adds nothing. Words and
    pairs that make up ``common`` of all words, 2 / ``common`` at most, are scored in place.
    A text without words scores 0; with an empty target every score is 0. Repeated doc_ids keep a row each. Other
    columns are ignored. ``docs`` is read twice: once to learn, once to score.
    """
    scratch = Scratch(docs.sparkSession, free_shuffles=True)
    chosen = target.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("chosen", F.lit(True))
    marked = docs.select("doc_id", "text").join(chosen.hint("merge"), "doc_id", "left").select("text", F.coalesce("chosen", F.lit(False)))
    listed = marked.mapInArrow(_gram_lists, "part bigint, chosen boolean, keys binary, times binary")
    grams = scratch.store(_in_parts(listed).mapInArrow(_add_lists, "gram bigint, target bigint, background bigint"), "gram-counts")
    total, learned = (x or 0 for x in grams.where(f"gram BETWEEN 0 AND {_WORD}").agg(F.sum("background"), F.sum("target")).first())
    share = learned / max(total, 1)
    words = _word_losses(grams, share, caution)
    losses = scratch.store(words.drop("part").union(_pair_losses(grams, words, share, caution)), "losses")
    frequent = losses.where(F.col("background") >= common * total).select("gram", "loss").toArrow().sort_by("gram")
    model = docs.sparkSession.sparkContext.broadcast([frequent.column(k).to_numpy() for k in ("gram", "loss")])

    def score(batches):
        """One row for each text with the sum of its common words and pairs, and lists of every other word and pair."""
        known, loss = model.value
        for batch in batches:
            rows, held = batch.column(0).to_numpy(), []
            for first, n, pairs, owner in _pair_blocks(batch.column(2)):
                here, sums = rows[first:first + n], np.zeros(n)
                for grams in (pairs & _WORD, pairs):
                    at = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
                    found = known[at] == grams if len(known) else np.zeros(len(grams), bool)
                    sums += np.bincount(owner[found], loss[at[found]], n)
                    held.append((grams[~found], here[owner[~found]]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(here % (1 << PART_BITS)), pa.array(here), batch.column(1).slice(first, n),
                     pa.array(np.bincount(owner, minlength=n)), pa.array(sums), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())],
                    schema=parts)
                if sum(len(grams) for grams, _ in held) >= BLOCK_KEYS:
                    yield from listed_texts(held)
                    held = []
            yield from listed_texts(held)

    def listed_texts(held):
        if not sum(len(grams) for grams, _ in held):
            return
        order, keys = deal(np.concatenate([grams for grams, _ in held]))
        owners = np.concatenate([owners for _, owners in held])[order]
        first = int(owners.min())
        rows = [(part, first, None, None, None, packed, pack(owners[place] - first)) for part, place, packed in lists(keys)]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows), parts)], schema=parts)

    parts = pa.schema([("part", pa.int64()), ("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("sum", pa.float64()),
                       ("keys", pa.binary()), ("owners", pa.binary())])
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "part bigint, row bigint, doc_id bigint, n_words bigint, sum double, keys binary, owners binary")
    rare = losses.where(F.col("background") < common * total).select("gram", "loss").mapInArrow(
        _loss_lists, "part bigint, keys binary, losses binary")
    summed = _in_parts(read.unionByName(rare, allowMissingColumns=True)).mapInArrow(
        _look_up, "row bigint, doc_id bigint, n_words bigint, sum double").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("sum").alias("sum"))
    value = F.round(F.col("sum") / F.greatest("n_words", F.lit(1)), 9) if learned else F.lit(0.0)
    return scratch.finish(summed.select("doc_id", "n_words", value.alias("score")), "target-likeness")
