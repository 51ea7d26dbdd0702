import os
import random

from corpus_pipeline import packed_pieces, run
from tidewater.llm.packing import default_tokenizer, token_ids
from tidewater.session import checkpoint_root


def test_the_packed_corpus_holds_the_texts(spark):
    texts = {1: "One text.", 2: "word " * 3000, 3: ""}
    pieces = packed_pieces(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "").collect()
    ids = {i: b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i) for i in texts}
    decoder = token_ids(default_tokenizer())
    assert {i: decoder.text(b[:-4]) for i, b in ids.items()} == texts


def test_the_pipeline_filters_masks_mixes_and_packs(spark, workdir):
    rng = random.Random(3)
    words = ["the", "of", "and", "river", "stone", "night", "garden", "letter", "winter", "bread", "sea", "road", "house", "light"]
    new = lambda: " ".join(rng.choices(words, k=120)) + "."
    texts = [new() for _ in range(40)]
    secret = "password = Sw0rdfishSw0rdfish"  # made up
    texts[5] += f" {secret} and more"
    rows = [(i, t, "en", "a" if i % 2 else "b", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "b", 1), rows[1], rows[1], (None, texts[2], None, None, None), (101, None, "en", "a", 0), (102, "#### " * 80, "en", "a", 400)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    pieces = run(spark, workdir).collect()
    assert len(set(os.listdir(folder)) - before) == 1  # the packed pieces
    decoder = token_ids(default_tokenizer())
    ids = {p.doc_id for p in pieces}
    assert ids <= set(range(40)) and len(ids) > 20
    found = [decoder.text(bytes(p.ids)) for p in pieces]
    assert not any(secret in text for text in found)
    assert all(any(text.startswith(t[:60]) for t in texts) for text in found)

    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/none/documents.parquet")
    assert run(spark, f"{workdir}/none").count() == 0
