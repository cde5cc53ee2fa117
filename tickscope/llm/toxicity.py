"""Toxicity scores that see through disguised spelling.

Insults are often written as ``1d10t``, ``s t u p i d`` or ``looooser``. A disguised
word is read as the noisy form of a plain one: its characters span a lattice of the
letters they may stand for, repeats may collapse, separators vanish and words end
anywhere, and a Viterbi search finds the likeliest plain words under a character model. A document's score then
comes from the words, plain or restored, that labelled documents show to be toxic.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tickscope.llm.words import hash_spans, split_words, text_blocks

# What a character may stand for besides itself.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
SEPARATORS = ".-_*"
PREFIXES = (4, 5)
STRONGEST = 3     # so many different words of a text make up its score
ORDER = 4
CACHED = 40       # longer words are too rare to keep
_SWAP, _REPEAT, _BREAK = math.log(0.5), math.log(0.5), math.log(0.5)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True
_STAND_IN = np.zeros(256, bool)
_STAND_IN[[ord(x) for x in STANDS_FOR]] = True
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[ord(x) for x in SEPARATORS]] = True


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


class Decoder:
    """Restores disguised words under counts of the character runs of plain words."""

    def __init__(self, grams: dict[str, int]):
        self.grams = grams
        self.total = max(1, sum(n for gram, n in grams.items() if len(gram) == 1))
        self.restore = functools.lru_cache(maxsize=200_000)(self.search)

    @functools.lru_cache(maxsize=500_000)
    def _loss(self, context: str, letter: str) -> float:
        penalty = 0.0
        while context:
            if n := self.grams.get(context + letter):
                return penalty + math.log(n / max(n, self.grams.get(context, n)))
            context, penalty = context[1:], penalty - 0.9
        return penalty + math.log((self.grams.get(letter, 0) + 0.1) / (self.total + 10))

    def search(self, word: str) -> str:
        """The likeliest plain words, with spaces between them; ``word`` is in lower case."""
        best = {" ": (0.0, None, "")}         # last letters -> (score, letters so far as a chain, last character read)
        for char in word:
            options = [(char, 0.0)] if char.isalpha() else []
            options += [(letter, _SWAP) for letter in STANDS_FOR.get(char, "")]
            if not options:
                if char in SEPARATORS:
                    continue
                options = [(char, 0.0)]
            score, text = max(((score + self._loss(context, " "), text) for context, (score, text, _) in best.items()
                               if context != " "), key=lambda x: x[0], default=(-math.inf, None))
            if " " not in best and score > -math.inf:
                best[" "] = (score + _BREAK, (text, " "), "")
            new: dict[str, tuple[float, tuple | None, str]] = {}
            for context, (score, text, last) in best.items():
                moves = [(context, score + _REPEAT, text)] if char == last else []
                for letter, cost in options:
                    moves.append(((context + letter)[1 - ORDER:], score + cost + self._loss(context, letter), (text, letter)))
                for state, value, out in moves:
                    if state not in new or value > new[state][0]:
                        new[state] = (value, out, char)
            best = new
        text = max(((score + self._loss(context, " "), text) for context, (score, text, _) in best.items()), key=lambda x: x[0])[1]
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))


def _disguised(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str]]:
    """(text, word) for all words that look disguised, runs of single characters joined to one."""
    starts, ends, owner = split_words(data, offsets)
    if not len(starts):
        return []
    letter, stand_in = _LETTER[data], _STAND_IN[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = letter[:-1], letter[1:]
    digit = (data >= 48) & (data <= 57)
    odd = stand_in & (after | digit & before)
    odd |= _SEPARATOR[data] & before & after
    odd[2:] |= (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & letter[2:] & (data[2:] < 128)
    sums = np.concatenate([[0], np.cumsum(odd)])
    length = ends - starts
    flagged = np.flatnonzero((sums[ends] > sums[starts]) & (length >= 3))
    found = [(int(owner[k]), data[starts[k]:ends[k]].tobytes().decode(errors="ignore")) for k in flagged]
    single = (length == 1) & (letter | stand_in)[starts]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], single, [False]]).astype(np.int8))).reshape(-1, 2)
    for a, b in edges[edges[:, 1] - edges[:, 0] >= 4]:
        text = owner[a:b]
        for k in np.split(np.arange(a, b), np.flatnonzero(np.diff(text)) + 1):
            if len(k) >= 4:
                found.append((int(owner[k[0]]), data[starts[k]].tobytes().decode(errors="ignore")))
    return found


def _known_words(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, values: np.ndarray
                 ) -> list[tuple[int, int, float]]:
    """(text, word hash, weight) of every letter run that is, or begins with, a weighted entry."""
    plain = np.where(_LETTER[data], data, 32).astype(np.uint8)
    starts, ends, owner = split_words(plain, offsets)
    if not len(starts):
        return []
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    place = np.searchsorted(heads, starts)
    words = hash_spans(data, starts, ends)
    best = np.zeros(len(starts))
    for size in (None, *PREFIXES):
        stop = ends if size is None else np.append(heads, np.full(size, len(data)))[place + size]
        longer = np.flatnonzero(stop < ends) if size else np.arange(len(starts))
        marks = ~hash_spans(data, starts[longer], stop[longer]) if size else words
        at = np.minimum(np.searchsorted(keys, marks), len(keys) - 1)
        hit = keys[at] == marks
        best[longer[hit]] = np.maximum(best[longer[hit]], values[at[hit]])
    found = np.flatnonzero(best)
    return list(zip(owner[found].tolist(), words[found].tolist(), best[found].tolist()))


def _words(text: str = "text") -> Column:
    """Distinct words of a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"\p{L}+"), F.lit(0)))


def _with_heads(words: str) -> Column:
    """Distinct words and their distinct beginnings, which are marked by a star."""
    heads = [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*")))
             for n in PREFIXES]
    return F.array_distinct(F.concat(words, *heads))


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, word) for every word and beginning of each training document, and an empty word for the document itself.

    Copies would make the rare words of one text look common, so of documents that share their two least-hashed long words
    one counts, that with the smallest id: the same rows give the same words. Labels grow with the documents, so they
    are never sent whole to every task.
    """
    train = labels.where("toxic IN (0, 1)").where(~held_out()).select("doc_id", "toxic")
    rare = F.filter("words", lambda w: F.length(w) >= 8)
    return (docs.select("doc_id", "text").join(train.hint("merge"), "doc_id")
            .select("toxic", "doc_id", F.coalesce(_words(), F.array().cast("array<string>")).alias("words"))
            .withColumn("least", F.slice(F.array_sort(F.transform(rare, lambda w: F.xxhash64(w))), 1, 2))
            .groupBy("toxic", F.when(F.size("least") == 2, F.xxhash64("least")).otherwise(F.xxhash64("words")).alias("family"))
            .agg(F.min_by("words", F.struct("doc_id", F.xxhash64("words"))).alias("words"))
            .select("toxic", F.explode(F.concat(F.array(F.lit("")), _with_heads("words"))).alias("word")))


def learn_toxic_words(docs: DataFrame, labels: DataFrame, least: int = 5) -> tuple[dict[str, float], dict[str, int], float]:
    """Weights of toxic words and beginnings, character-run counts, and the log-odds of a toxic document.

    Learns from every labelled document outside the held-out third. Only clearly toxic words and runs of up to
    four characters leave Spark, so the results grow with the vocabulary, not with the documents. A weight is the log
    ratio of the shares of toxic and clean documents that hold the word, each moved by a standard error towards no
    evidence; words of fewer than ``least`` toxic documents are left out.
    """
    counts = labelled_words(docs, labels).groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    counts = counts.where("toxic + clean > 1 OR word = ''").persist()
    whole = counts.where("word = ''").first()
    toxic, clean = (whole["toxic"] or 0, whole["clean"] or 0) if whole else (0, 0)
    weights = {}
    for row in counts.where(F.col("toxic") >= least).where("word <> ''").toLocalIterator():
        low, high = row["toxic"] - math.sqrt(row["toxic"]), row["clean"] + math.sqrt(row["clean"]) + 1
        weight = math.log(low / max(1, toxic)) - math.log(high / max(1, clean))
        if weight > 1:
            weights[row["word"]] = weight
    plain = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    grams = F.flatten(F.array(*[F.transform(F.sequence(F.lit(1), F.length(plain) - n + 1), lambda i, n=n: F.substr(plain, i, F.lit(n)))
                                for n in range(1, ORDER + 1)]))
    runs = (counts.where("word <> '' AND NOT endswith(word, '*') AND length(word) > 2")
            .select(F.explode(grams).alias("gram"), F.log2(F.col("toxic") + F.col("clean")).alias("n"))
            .groupBy("gram").agg(F.ceil(F.sum("n")).alias("n")).where("n > 2"))
    model = {row["gram"]: row["n"] for row in runs.toLocalIterator()}
    counts.unpersist()
    return weights, model, math.log((toxic + 1) / (clean + 1))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; only the text decides the score.

    The weights of the three strongest toxic words of a text add up to its score, on top of the share of toxic documents. Null and empty
    texts get that share. Without toxic labels every score is close to 0.
    """
    weights, grams, prior = learn_toxic_words(docs, labels)

    def hashed(word: str) -> np.uint64:
        data = np.frombuffer(word.rstrip("*").encode(), np.uint8)
        value = hash_spans(data, np.zeros(1, np.int64), np.array([len(data)]))[0]
        return ~value if word.endswith("*") else value

    table = sorted((int(hashed(word)), weight) for word, weight in weights.items())
    keys = np.array([x for x, _ in table], np.uint64)
    values = np.array([x for _, x in table])
    model = docs.sparkSession.sparkContext.broadcast((weights, grams, keys, values))

    def score(batches):
        weights, grams, keys, values = model.value
        decoder = Decoder(grams)

        def weigh(word: str) -> dict[str, float]:
            """The toxic words among the plain ones that ``word`` stands for."""
            word = word.strip(SEPARATORS + ",;:?()")
            found = {}
            for plain in (decoder.restore if len(word) <= CACHED else decoder.search)(word).split(" "):
                heads = [plain[:n] + "*" for n in PREFIXES if len(plain) > n]
                if weight := max(weights.get(x, 0.0) for x in (plain, *heads)):
                    found[plain] = weight
            return found

        for batch in batches:
            evidence = np.zeros(len(batch))
            for first, data, offsets in text_blocks(batch.column(1)):
                if not len(keys) or not len(data):
                    continue
                found: dict[int, dict] = {}
                for text, word, weight in _known_words(data, offsets, keys, values):
                    found.setdefault(text, {})[word] = weight
                for text, word in _disguised(data, offsets):
                    if weighed := weigh(word):
                        found.setdefault(text, {}).update(weighed)
                for text, words in found.items():
                    evidence[first + text] = sum(sorted(words.values())[-STRONGEST:])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-prior - evidence)))],
                                             ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint"), F.lower("text")).mapInArrow(score, "doc_id bigint, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
