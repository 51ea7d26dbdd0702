import math
import random
import re
from collections import Counter

import pytest

from tidewater.llm import lexical_search
from tidewater.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ranking(docs, items, most):
    """Every document scored for every item, term by term."""
    found = [(i, Counter(TERM.findall((text or "").translate(SMALL)))) for i, text in docs]
    found = [(i, c, c.total()) for i, c in found if c]
    n, words = len(found), sum(size for *_, size in found)
    out = []
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in TERM.findall((text or "").translate(SMALL))}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c, _ in found) + 1))) for t in terms}
        scores = []
        for i, c, size in found:
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * size * n // words))) for t in terms if t in c)
            scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(s for s in scores if s[0])[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("pass_terms", [20_000, 5])
def test_documents_rank_as_scored_one_by_one(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    rng = random.Random(5)
    words = ["a", "B", "b", "ab", "é", "É", "x1", "1", "longer", "ab-a", "ß", "中文"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .-\n"), (303, "word a " * 20_000), (None, "é é longer"), *docs[:2], *[(i, "x1 twin") for i in range(400, 430)]]
    items = [(0, "a é longer"), (1, "AB-ab, ab!"), (2, "twin"), (3, None), (4, "absent"), (5, "twin x1\tß"), (5, "b"), (6, "1")]
    table = spark.createDataFrame([(*d, 7, "z") for d in docs], "doc_id long, text string, length int, terms string").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, search(table, queries, 7).collect()), key=str) == ranking(docs, items, 7)
    assert search(table.limit(0), queries).count() == search(table, queries.limit(0)).count() == 0
