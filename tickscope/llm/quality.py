"""Quality rules learned from labelled documents, as an ordered list of conditions.

Every document gets plain statistics of its text. Sequential covering then learns
a decision list from the labelled ones: a rule starts empty and grows by the
threshold condition that separates low from high quality best, is pruned on
labelled documents held back from growing, and the documents it covers leave the
training rows before the next rule is grown. The list is short, readable, and
applied as one Spark conditional expression.

Everything runs as DataFrame operations; the program only sees the counts of each
candidate condition, a few hundred small rows whatever the input size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tickscope.session import fresh_dir

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
FEATURES = ("n_words", "word_length", "symbol_share", "exclaim_share", "upper_share", "repeat_share",
            "dup_line_share", "line_words")


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and further shares of its ``text``.

    A null text counts as empty; all its statistics are 0. Clashing columns of ``docs`` are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    bare = F.btrim(text, F.lit(SPACES))
    df = docs.withColumns({
        "_words": F.when(F.length(bare) == 0, F.array().cast("array<string>")).otherwise(
            F.split(bare, r"[\x20\x09-\x0D]+")),
        "_lines": lines,
        "word_chars": _removed(text, SPACES).cast("bigint") * -1 + F.length(text).cast("bigint"),
        "n_symbols": _removed(text, SYMBOLS).cast("bigint"),
        "n_exclaims": (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("bigint"),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint"),
    })
    df = df.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_low": F.expr("shiftleft(1L, CAST(ceil(log2(size(_words) + 1)) AS INT)) - 1"),
    })
    df = df.withColumn("_runs", F.sort_array(F.transform(
        F.expr("IF(size(_words) > 2, sequence(0, size(_words) - 3), CAST(array() AS ARRAY<INT>))"),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
        .bitwiseAND(F.bitwise_not(F.col("_low"))).bitwiseOR(i.cast("bigint")))))
    same = lambda x, y: F.coalesce(x.bitwiseXOR(y) <= F.col("_low"), F.lit(False)) & (x.bitwiseXOR(y) >= 0)
    df = df.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_runs", lambda x, j: same(x, F.get("_runs", j + 1)) | same(x, F.get("_runs", j - 1))),
        lambda x: x.bitwiseAND(F.col("_low")))))
    gaps = F.transform("_starts", lambda x, j: F.least(F.lit(3).cast("bigint"),
                                                       F.coalesce(F.get("_starts", j + 1) - x, F.lit(3))))
    df = df.withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0).cast("bigint"), lambda a, b: a + b))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return df.withColumns({
        "word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"),
        "exclaim_share": share("n_exclaims", "word_chars"), "upper_share": share("n_upper", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "line_words": share("n_words", "n_lines"),
    }).drop("_words", "_lines", "_low", "_runs", "_starts", "n_exclaims", "n_upper", "n_lines")


@dataclass(frozen=True)
class Condition:
    """``feature`` at or above ``threshold``, or below it."""
    feature: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _all_of(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _gain(low: int, high: int, low0: int, high0: int) -> float:
    """Information gained about low quality by narrowing (low0, high0) rows to (low, high)."""
    return low * (math.log2(low / (low + high)) - math.log2(low0 / (low0 + high0))) if low else 0.0


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    """The condition that gains most on ``rows``, and the low and high rows it keeps."""
    bins = [F.struct(F.lit(name).alias("name"),
                     sum((F.when(F.col(name) >= cut, 1).otherwise(0) for cut in edges), F.lit(0)).alias("bin"))
            for name, edges in cuts.items() if edges]
    if not bins:
        return None
    counts = (rows.select(F.explode(F.array(*bins)).alias("x"), "low").groupBy("x.name", "x.bin")
              .agg(F.sum("low").alias("low"), F.sum(1 - F.col("low")).alias("high")).collect())
    best = None
    for name, edges in cuts.items():
        table = {r["bin"]: (r["low"], r["high"]) for r in counts if r["name"] == name}
        low0, high0 = (sum(x[k] for x in table.values()) for k in (0, 1))
        if not low0:
            return None
        for k, cut in enumerate(edges):
            low, high = (sum(x[i] for b, x in table.items() if b > k) for i in (0, 1))
            for above, l, h in ((True, low, high), (False, low0 - low, high0 - high)):
                gain = _gain(l, h, low0, high0)
                if best is None or gain > best[0]:
                    best = gain, Condition(name, cut, above), l, h
    return best[1:] if best and best[0] > 0 else None


def learn_rules(statistics: DataFrame, labels: DataFrame, max_rules: int = 12, max_conditions: int = 3,
                min_precision: float = 0.95, min_share: float = 0.005, steps: int = 24) -> list[Rule]:
    """Learn rules that recognise low quality (``labels.quality`` = 0) from all labelled documents.

    Two thirds of the labelled rows grow each rule, one third prunes and accepts it: a rule must
    be right for ``min_precision`` of the rows it covers there, and the list ends with the first
    rule that is not, or that finds less than ``min_share`` of the low-quality rows. Candidate
    thresholds are ``steps`` quantiles of the low-quality rows. Without labels of both kinds the
    list is empty. A document labelled twice counts twice; null labels are left out.
    """
    spark = statistics.sparkSession
    path = fresh_dir(spark, "labelled")
    marks = labels.where("quality IN (0, 1)").select("doc_id", (1 - F.col("quality")).cast("bigint").alias("low"))
    (statistics.select("doc_id", *FEATURES).join(marks, "doc_id")
     .withColumn("grow", F.pmod(F.xxhash64("doc_id", F.lit("grow")), F.lit(3)) > 0).drop("doc_id").write.parquet(path))
    rows = spark.read.parquet(path)
    quantiles = rows.where("low = 1").agg(*[F.percentile_approx(name, [k / steps for k in range(1, steps)], 10_000).alias(name)
                                            for name in FEATURES]).first()
    cuts = {name: sorted(set(quantiles[name] or [])) for name in FEATURES}
    total = rows.where("low = 1").count()
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            found = _best_condition(rows.where("grow").where(_all_of(rule)), cuts)
            if found is None or found[0] in rule:
                break
            rule += (found[0],)
            if not found[2]:
                break
        if not rule:
            break
        held = rows.where("NOT grow").agg(*[F.sum(F.when(_all_of(rule[:k]), value)).alias(f"{name}{k}")
                                            for k in range(1, len(rule) + 1)
                                            for name, value in (("low", F.col("low")), ("high", 1 - F.col("low")))]).first()
        worth = [((held[f"low{k}"] or 0) - (held[f"high{k}"] or 0)) / max(1, (held[f"low{k}"] or 0) + (held[f"high{k}"] or 0))
                 for k in range(1, len(rule) + 1)]
        length = worth.index(max(worth)) + 1
        low, high = held[f"low{length}"] or 0, held[f"high{length}"] or 0
        if low < min_precision * (low + high) or low + high == 0 or 3 * low < min_share * total:
            break
        rules.append(rule[:length])
        rows = rows.where(~_all_of(rule[:length]))
    return rules


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed, rule (the number of the first rule that matches, from 1; null if none) and kept."""
    rule = F.lit(None).cast("int")
    for number, conditions in reversed(list(enumerate(rules, 1))):
        rule = F.when(_all_of(conditions), number).otherwise(rule)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.withColumns({"base_failed": failed, "rule": rule}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's columns but ``text``, with its statistics, base_failed, rule and kept.

    The statistics are computed once and stored in the shared work folder: the learner reads the
    labelled rows of that table, and the list it learns is applied to all of them. text_key
    identifies the text.
    """
    statistics = text_statistics(docs).withColumn("text_key", text_key()).drop("text")
    path = fresh_dir(docs.sparkSession, "text-statistics")
    statistics.write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    return apply_rules(stored, learn_rules(stored, labels))


def text_key() -> Column:
    """A 128-bit key of ``text``; null and empty texts share one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` rejects. The verdict depends on the text alone."""
    judged = judge_quality(docs.select("doc_id", "text"), labels)
    rejected = judged.where("NOT kept").select(F.col("text_key").alias("_key")).distinct()
    return docs.join(rejected, text_key() == rejected["_key"], "left_anti")
