"""Compare the sources of each language by the words they use.

The divergence of two sources adds up a value over all terms of their
language. It depends only on how often each source has a term, so terms with
equal counts are handled together: for each source and count, a bitset tells
which terms have that count there. The AND of two sources' bitsets and its
number of ones say how many terms fall into one cell of their joint counts, and
the cell's value is computed once. Terms that a source lacks are never listed;
they follow from the totals.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, stored

#: Small letters for capitals and a space for every ASCII character that isn't a letter.
_PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Shares of a term are whole numbers of this part.
UNIT = 1_000_000_000
#: Terms of a language that are numbered together.
PART_TERMS = 50_000
#: Different terms that a task holds before it passes on their counts.
HELD_TERMS = 500_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    occurrences: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def counts() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in occurrences.items():
            size = len(found)
            yield pa.record_batch({"lang": pa.repeat(lang, size), "source": pa.repeat(source, size), "term": pa.array(found, pa.binary()),
                                   "documents": pa.array(map(documents[lang, source].__getitem__, found), pa.int64()),
                                   "occurrences": pa.array(found.values(), pa.int64())})
        occurrences.clear()
        documents.clear()
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            words = text.translate(_PLAIN).split()
            occurrences[lang, source].update(words)
            documents[lang, source].update(set(words))
        if sum(map(len, occurrences.values())) > HELD_TERMS:
            yield from counts()
    yield from counts()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, documents, occurrences`` of texts, A-Z in lower
    case. A null language, source or text counts as an empty one."""
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    return docs.select(text("lang"), text("source"), text("text").cast("binary").alias("text")) \
        .mapInArrow(_counted, "lang string, source string, term binary, documents long, occurrences long") \
        .groupBy("lang", "source", F.col("term").cast("string").alias("term")) \
        .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def _whole_quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count: Column | str, total: str = "total") -> Column:
    """The smoothed share of a term that occurs ``count`` times in a group of
    ``total`` occurrences of ``terms`` different terms."""
    count = F.col(count) if isinstance(count, str) else count
    scaled = (count + 2).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    every = (F.col(total) + 2 * F.col("terms")).cast("decimal(20,0)")
    return 1 + F.when(every > 0, _whole_quotient(scaled, every)).otherwise(0)


def _distance(p: Column, q: Column) -> Column:
    return _whole_quotient((p - q) * (p - q), p + q)


def _joint_cells(key: tuple, rows: pa.Table) -> pa.Table:
    """For each two sources, what the terms that both have add to their
    divergence, beyond what it would be if each had none of them."""
    source = rows.column("source").combine_chunks().dictionary_encode()
    names, group = source.dictionary, source.indices.to_numpy()
    bits, share, none = (rows.column(c).to_numpy() for c in ("bits", "share", "none"))
    bits = bits.view(np.uint64)
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    sums = np.zeros((len(names), len(names)), np.int64)
    for at in range(0, len(bits), 512):
        i, j = np.nonzero(bits[at:at + 512, None] & bits)
        i += at
        i, j = i[before := group[i] < group[j]], j[before]
        terms = np.bitwise_count(bits[i] & bits[j]).astype(np.int64)
        beyond = distance(share[i], share[j]) - distance(none[i], share[j]) - distance(share[i], none[j]) + distance(none[i], none[j])
        np.add.at(sums, (group[i], group[j]), terms * beyond)
    a, b = np.nonzero(sums)
    return pa.table({"lang": pa.repeat(key[0], len(a)), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "beyond": sums[a, b]})


def _pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of each two sources of a language."""
    bitsets = cells.groupBy("lang", "part", "slice", "source", "occurrences") \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    both = bitsets.join(groups, ["lang", "source"]) \
        .select("lang", "part", "slice", "source", "bits", _share("occurrences").alias("share"), "none") \
        .groupBy("lang", "part", "slice").applyInArrow(_joint_cells, "lang string, a string, b string, beyond long") \
        .groupBy("lang", "a", "b").agg(F.sum("beyond").alias("beyond"))
    # If the other source had none of the terms that this one has:
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    levels = cells.groupBy("lang", "source", "occurrences").count().join(groups, ["lang", "source"]) \
        .select("lang", "source", "none", "count", _share("occurrences").alias("share"))
    alone = levels.join(other, "lang").where("source <> item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("count") * (_distance(F.col("share"), F.col("other_none")) - _distance(F.col("none"), F.col("other_none")))).alias("alone"))
    # And if neither had any:
    pairs = groups.join(other, "lang").where("source <> item") \
        .select("lang", "source", "item", (F.col("terms") * _distance(F.col("none"), F.col("other_none"))).alias("neither"))
    parts = pairs.select("lang", "source", "item", F.col("neither").alias("value")).unionAll(alone) \
        .unionAll(alone.select("lang", "item", "source", "alone")).unionAll(both).unionAll(both.select("lang", "b", "a", "beyond"))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Rank, for each source of a language, the other sources by how far their
    words differ, and the terms that set it apart from the whole language.

    ``docs`` has ``lang, source`` and ``text``, nulls counting as empty; other
    columns are ignored. Each language is judged by its terms found in at least
    ``least_documents`` texts. A term's share in a group is
    ``1 + floor(UNIT * (count + 2) / (all occurrences + 2 * terms))``, and two
    shares ``p, q`` differ by ``floor((p - q)^2 / (p + q))``.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has each
    other source of the language, with the differences summed over all terms.
    Part ``term`` has the ``top_terms`` terms of greatest difference among those
    more frequent here than in the language. Equal values rank by item. Repeated
    rows count each; an empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("everywhere")) \
        .where(F.col("documents") >= least_documents)
    # One row for each language, and below for each group: stored, so that Spark knows that they are small.
    langs = stored(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("all_total")), "languages")
    # Terms are numbered in order of frequency, so that a slice of 64 has few different counts.
    part = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / PART_TERMS)).alias("part")
    number = F.row_number().over(Window.partitionBy("lang", "part").orderBy("everywhere", "term")) - 1
    terms = terms.join(langs.select("lang", "terms"), "lang").select("lang", "term", "everywhere", part) \
        .select("*", number.alias("number"))
    cells = stored(counts.select("lang", "source", "term", "occurrences").join(terms, ["lang", "term"])
                   .select("*", F.floor(F.col("number") / 64).alias("slice"), (F.col("number") % 64).alias("bit")), "term-cells")

    found = cells.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct() \
        .join(found, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "all_total"])
    groups = stored(groups.withColumn("none", _share(F.lit(0))), "groups")

    ours = cells.join(groups, ["lang", "source"]) \
        .select("*", _share("occurrences").alias("p"), _share("everywhere", "all_total").alias("q")).where("p > q") \
        .select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    return ranked(_pairs(cells, groups), "pair").unionAll(ranked(ours, "term").where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words, by language."""
    return source_divergence(documents(spark, tables_dir))
