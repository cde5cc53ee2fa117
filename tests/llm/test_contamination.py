import random
import re

import pytest

from tickscope.llm.contamination import find_passages
from tests.llm.helpers import ODD_TEXTS, documents, prose


def words_of(text):
    lower = (text or "").translate({k: k + 32 for k in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(docs, items, size=10):
    """Every window of every item held against every place of every text."""
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            for k in range(max(len(own) - size, 0) + 1 if own else 0):
                window = own[k:k + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add("" if item_id is None else str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found), bool(hit)))
    return out


def result(spark, docs, items, **options):
    found = find_passages(documents(spark, [t for _, t in docs], [i for i, _ in docs]),
                          spark.createDataFrame(items, "item_id bigint, text string"), **options)
    return [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()]


def key(row):
    return str(row)


@pytest.mark.parametrize("per_pass", [500_000, 40])
def test_passages_match_a_plain_search(spark, per_pass):
    draw = random.Random(3)
    items = [(k, prose(100 + k, draw.choice([3, 9, 10, 11, 30]))) for k in range(12)]
    items += [(4, "Other Text, same id: " + prose(7, 12)), (None, prose(8, 14)), (20, None), (21, " .,;\n"), (22, items[0][1])]
    docs = []
    for k in range(40):
        words = prose(k, 80).split()
        part = words_of(draw.choice(items)[1])
        first = draw.randrange(max(len(part) - 8, 1))
        words[draw.randrange(80)] = ", ".join(w.upper() for w in part[first:first + draw.choice([9, 10, 25])])
        docs.append((k, " ".join(words)))
    docs += [(100 + k, text) for k, text in enumerate(ODD_TEXTS)]
    docs += [(3, docs[3][1]), (200, items[5][1]), (201, items[5][1].replace(" ", " é "))]
    expected = brute(docs, items)
    assert any(row[4] for row in expected) and not all(row[4] for row in expected)
    assert sorted(result(spark, docs, items, patterns_per_pass=per_pass), key=key) == sorted(expected, key=key)


def test_long_texts_and_repeated_words(spark):
    items = [(1, "a " * 10), (2, "b"), (3, " ".join(f"w{k}" for k in range(400)))]
    docs = [(1, "a " * 3000), (2, "x " * 200_000 + "b"), (3, "a " * 9), (4, " ".join(f"w{k}" for k in range(390, 1000)))]
    assert sorted(result(spark, docs, items)) == [
        (1, 3000, 3000, ["1"], True), (2, 200_001, 1, ["2"], True), (3, 9, 0, [], False), (4, 610, 10, ["3"], True)]


def test_empty_tables(spark):
    assert result(spark, [], [(1, "some words")]) == []
    assert result(spark, [(1, "some words")], []) == [(1, 2, 0, [], False)]
