import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tidewater.llm.components import components
from tidewater.llm.embedding_dedup import link_embeddings
from tidewater.llm.simhash_dedup import drop_near_copies, fingerprint, simhash_groups
from tidewater.llm.substring_dedup import corpus_without_repeats, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(n, seed=1, words=80):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(words)) for _ in range(n)]


def groups_of(ids, linked):
    """Smallest id reachable, by repeated comparison of all pairs."""
    label = {i: i for i in ids}
    while True:
        new = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if new == label:
            return label
        label = new


def test_components_of_a_long_chain_and_a_hub(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(i, 7) for i in range(1000, 1300)]
    rows = chain + hub + [(5, 5), (None, 3), (160, 101)]
    rng.shuffle(rows)
    got = {r.node: r.component for r in components(spark.createDataFrame(rows, "x long, y long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(1000, 1300)]}}


def test_components_without_links(spark):
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_fingerprint_matches_its_definition():
    for text in [None, "", " \n", "One", "a B  c\td e É", *texts(5)]:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    base = texts(60, words=300)
    near = [t.replace(t.split()[150], "changed", 1) for t in base[:30]] + [base[0] + f" more{i}" for i in range(40)]
    rows = [(i, t, "x", 1) for i, t in enumerate([*base, *near, None, "", "  ", base[3], base[3]])]
    got = {r.doc_id: r for r in simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, bits string, bucket int")).collect()}
    bits = {r[0]: fingerprint(r[1]) for r in rows}
    want = groups_of(list(bits), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.bits % 2**64 == bits[i] for i, r in got.items())
    assert len(set(want.values())) < len(rows) - 40


def test_crowded_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("tidewater.llm.simhash_dedup.BUCKET_ROWS", 5)
    base = texts(1, words=400)[0]
    rows = [(i, base + f" tail{i}") for i in range(60)]
    bits = {i: fingerprint(t) for i, t in rows}
    want = groups_of(list(bits), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4)
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == want


def test_near_copies_leave_one_document_each(spark):
    one, two = texts(2)
    rows = [(3, one, "a"), (1, one, "b"), (2, two, "c"), (None, one, "d")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert sorted(tuple(r) for r in kept.where("doc_id is not null").collect()) == [(1, one, "b"), (2, two, "c")]


def test_near_copies_leave_one_row_whatever_the_ids(spark):
    one, two, three, four = texts(4)
    rows = [(1, one), (1, one), (5, one), (5, two), (None, three), (None, three), (7, four), (None, four)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (5, two), (None, three), (7, four)])


def without_repeats(rows, length):
    split = [[w.encode() for w in WORD.findall(t or "")] for t in rows]
    seen = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for words in split:
        keep = [True] * len(words)
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i:i + length])] > 1:
                keep[i:i + length] = [False] * length
        out.append((len(words), len(words) - sum(keep), b" ".join(w for w, k in zip(words, keep) if k).decode()))
    return out


@pytest.mark.parametrize("group_rows", [10_000, 8, 1])
@pytest.mark.parametrize("length, prefix", [(35, 12), (8, 3), (5, 5), (1, 1)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, length, prefix, group_rows):
    monkeypatch.setattr("tidewater.llm.substring_dedup.GROUP_ROWS", group_rows)
    rng = random.Random(3)
    base = texts(30)
    passage = " ".join(texts(1, seed=9)[0].split()[:40])
    rows = [*base, *(f"{t[:rng.randrange(len(t))]} {passage}\n{t[:50]}" for t in base[:10]), base[0], None, "", "a b c", "la " * 100,
            base[5] + " " + base[5]]
    table = spark.createDataFrame([(i % 40, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, node int")
    got = sorted(tuple(r)[1:] for r in remove_repeated_passages(table, length, prefix).collect())
    assert got == sorted(without_repeats(rows, length))


def test_thousands_of_texts_without_an_id_are_told_apart(spark):
    rng = random.Random(10)
    rows = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(5, 15))) for _ in range(4000)]
    rows = [f"{t} one two three four five" if i % 2 else t for i, t in enumerate(rows)]
    got = remove_repeated_passages(spark.createDataFrame([(None, t) for t in rows], "doc_id long, text string"), 5, 3)
    assert sorted(tuple(r)[1:] for r in got.collect()) == sorted(without_repeats(rows, 5))


def test_repeated_passages_of_an_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corpus_without_repeats(spark, data_root, folder):
    got = {r.doc_id: tuple(r)[1:] for r in corpus_without_repeats(spark, f"{data_root}/{folder}").collect()}
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()
    for r, (words, removed, kept) in zip(docs, without_repeats([r.text for r in docs], 35)):
        assert got[r.doc_id] == (words, removed, hashlib.sha256(kept.encode()).hexdigest())


def test_embedding_links_match_exact_cosines(spark, monkeypatch):
    monkeypatch.setattr("tidewater.llm.embedding_dedup.LIST_ROWS", 20)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(120, 20))
    near = base[:60] + rng.normal(size=(60, 20)) * rng.uniform(0.02, 0.3, (60, 1))
    crowd = base[0] + rng.normal(size=(50, 20)) * 0.05
    vectors = np.concatenate([base, near, crowd, base[:5], base[:3] * 2]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i < 60 else 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 20, 0), (902, [None] + [1.0] * 19, 0), (903, [float("nan")] * 20, 0), (904, rows[0][1], None),
           (905, rows[0][1][:7], 0), (906, [], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in
           link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    want = groups_of(range(len(rows)), lambda i, j: linked[i, j])
    assert {i: got[i] for i in range(len(rows))} == {i: (int(linked[i].sum()), want[i]) for i in range(len(rows))}
    assert all(got[r[0]] == (0, r[0]) for r in odd)


def test_long_embeddings_that_vary_in_few_directions_keep_their_links(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(500, 4)) @ rng.normal(size=(4, 800))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = {r.vec_id: r.n_links for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert want.sum() > 200 and [got[i] for i in range(len(rows))] == want.tolist()


def test_embeddings_without_usable_vectors(spark):
    got = link_embeddings(spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")).collect()
    assert [tuple(r) for r in got] == [(1, 0, 1)]
