"""Small document tables for the corpus tests. All texts are made up for the tests."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so", "tu", "ve", "zo") for b in
         ("", "ban", "der", "fin", "gor", "hal", "jun", "kel", "lam", "mor")]
SHAPE = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int) -> str:
    """``n`` made-up words in lines of ten."""
    draw = random.Random(seed)
    words = [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n)]
    return "\n".join(" ".join(words[k:k + 10]) for k in range(0, n, 10))


def documents(spark, texts, ids=None, sources=None):
    ids = ids or range(len(texts))
    rows = [(i, t, "en", sources[k] if sources else "a", None if t is None else len(t))
            for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SHAPE)


ODD_TEXTS = [None, "", " \n\t ", "one", "é" * 3000, prose(90001, 9000), prose(90002, 80), prose(90002, 80)]
