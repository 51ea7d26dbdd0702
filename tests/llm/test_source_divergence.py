import re
from collections import Counter, defaultdict

from tidewater.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def divergence(rows, least, most):
    """All values term by term, without bitsets."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = TERM.findall((text or "").translate(SMALL))
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    differ = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]

        def shares(count):
            every = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // every for t in kept}
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        whole = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            own = shares(count)
            pairs = [(-sum(differ(own[t], q) for t, q in shares(c).items()), s.encode()) for s, c in sources.items() if s != source]
            terms = [(-differ(own[t], whole[t]), t.encode()) for t in kept if count[t] and own[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_sources_differ_as_counted_term_by_term(spark):
    words = [f"w{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(200)]  # more than one slice
    texts = [" ".join(w for k, w in enumerate(words) for _ in range((i * k) % 5)) for i in range(12)]
    rows = [("en", f"s{i % 4}", t) for i, t in enumerate(texts)]
    rows += [("en", None, "Éa ÉA éa a1b A B b"), ("en", "none", None), ("en", "none", ""), (None, "s0", "a a-b"), (None, None, "a " * 3000), ("fr", "x", "seul")]
    rows += rows[-3:]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, terms int, occurrences string")
    for least, most in ((2, 3), (1, 10)):
        assert sorted(map(tuple, source_divergence(docs, least, most).collect())) == divergence(rows, least, most)
    assert source_divergence(docs.limit(0)).count() == 0
