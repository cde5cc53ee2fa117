"""SimHash fingerprints of documents, and the search for close ones.

A document's terms are its runs of ``size`` words. Each occurrence of a term votes on
every bit of a 64-bit number, for the bit where the term's hash has a one and against
it elsewhere; the majority is the fingerprint, so documents that share most terms
differ in few bits. Everything is a DataFrame expression.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

SPACES = " \t\n\x0b\f\r"
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))


def _terms(text: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; a shorter text is one term."""
    bare = F.btrim(text, F.lit(SPACES))
    words = F.split(bare, r"[\x20\x09-\x0D]+")
    return F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])))[0]


def fingerprints(rows: DataFrame, keys: list[str], text: str = "text", size: int = 5) -> DataFrame:
    """(keys, fingerprint): one 64-bit fingerprint per combination of ``keys``.

    Votes are counted by partial sums, so a text's terms never leave the task that reads it. Two bits share one
    64-bit sum, which leaves room for four billion terms. A null or blank text is one empty term.
    """
    votes = rows.select(*keys, F.explode(_terms(F.coalesce(F.col(text), F.lit("")), size)).alias("_term"))
    pair = F.lit(0x100000001)
    sums = votes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.shiftrightunsigned("_term", k).bitwiseAND(pair)).alias(f"_v{k}") for k in range(32)])
    bits = F.lit(0).cast("bigint")
    for k in range(32):
        for place, count in ((k, F.col(f"_v{k}").bitwiseAND(F.lit(0xFFFFFFFF))), (k + 32, F.shiftrightunsigned(f"_v{k}", 32))):
            bit = F.shiftleft(F.lit(1).cast("bigint"), place)
            bits = bits.bitwiseOR(F.when(2 * count > F.col("_n"), bit).otherwise(F.lit(0).cast("bigint")))
    return sums.select(*keys, bits.alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(64.0)


def _tables(fingerprint: str) -> Column:
    """The fingerprint's entries in the permuted tables: for each choice of three blocks, their bits."""
    masks = [sum(((1 << width) - 1) << start for start, width in chosen) for chosen in combinations(BLOCKS, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.explode(F.array(*[F.struct(F.lit(n).alias("table"), F.col(fingerprint).bitwiseAND(F.lit(m).cast("bigint")).alias("bits"))
                               for n, m in enumerate(signed)])).alias("entry")


def close_fingerprints(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (fingerprint, close) of a query and an indexed fingerprint at most ``radius`` (up to 3) bits apart.

    The 64 bits form six blocks. Three differing bits touch at most three of them, so the two numbers agree in
    the other three, and one of the twenty tables keyed by three blocks brings them together. Both inputs are
    taken as sets, so copies cost nothing.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the block tables find fingerprints up to 3 bits apart")
    a = queries.select("fingerprint").distinct().select("fingerprint", _tables("fingerprint"))
    b = index.select(F.col("fingerprint").alias("close")).distinct().select("close", _tables("close"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("close"))) <= radius
    return a.join(b.withColumnRenamed("entry", "other"), (F.col("entry") == F.col("other")) & near).select(
        "fingerprint", "close").distinct()


def count_close(prints: DataFrame, asked: DataFrame, radius: int = 3) -> DataFrame:
    """(fingerprint, n_close): for each fingerprint asked for, how many other rows of ``prints`` are within ``radius``."""
    sizes = prints.groupBy(F.col("fingerprint").alias("close")).agg(F.count(F.lit(1)).alias("n"))
    return (close_fingerprints(asked, prints, radius).join(sizes, "close").groupBy("fingerprint")
            .agg((F.sum("n") - 1).alias("n_close")))
