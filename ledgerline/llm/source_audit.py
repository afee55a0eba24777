"""How far the sources of a language differ in the words they use.

A source's probability of a term depends on the term's count there alone.  So terms are kept as bitsets, one
per source and count: the terms that two sources hold c and d times are the AND of two bitsets, their number is a
popcount, and one difference of probabilities holds for all of them.  The terms that a source lacks are those in
none of its bitsets.

Terms are dealt into small groups of like frequency, where sources have few distinct counts, and sources into blocks;
a task compares two blocks of sources over one group of terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.llm.text import byte_texts
from ledgerline.workspace import saved
from ledgerline.operators.joins import bounded_broadcast

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SCALE = 10**9
PRIOR = 5
GROUP_TERMS = 256
GROUP_CELLS = 1 << 18
SOURCE_BLOCK = 64
# Counted terms that a task holds before it passes them on.
HELD_TERMS = 400_000
# ASCII signs other than letters become spaces, capitals small letters; all other bytes stay.
_letters = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
_group = ["lang", "band", "part"]


def terms_of(text: bytes) -> list[bytes]:
    """The runs of letters and non-ASCII characters in a UTF-8 text, A-Z in lower case."""
    return text.translate(_letters).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of terms per language and source, and documents that hold them, in partial counts."""
    schema = "lang string, source string, term string, n long, docs long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush():
            for (lang, source), (n, held) in found.items():
                size = len(n)
                terms = pa.array(list(n), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, size), pa.repeat(source, size), terms, pa.array(n.values(), pa.int64()),
                     pa.array(map(held.__getitem__, n), pa.int64())], schema=arrow)
            found.clear()

        for batch in batches:
            for text, lang, source in zip(byte_texts(batch["text"]), batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True):
                terms = terms_of(text)
                n, held = found[lang, source]
                n.update(terms)
                held.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                yield from flush()
        yield from flush()

    return docs.mapInArrow(run, schema)


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count ``n`` of each term per source, and ``total`` in its language, for terms in enough of its documents."""
    term = Window.partitionBy("lang", "term")
    return (count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .select("lang", "term", "source", "n", F.sum("n").over(term).alias("total"), F.sum("docs").over(term).alias("in_docs"))
            .where(F.col("in_docs") >= min_documents).drop("in_docs"))


def probability(n: str, size: str):
    """1 + floor(SCALE * (n + PRIOR) / (size + PRIOR * V)), in exact decimals."""
    return F.expr(f"1 + (cast({SCALE} AS decimal(10, 0)) * cast({n} + {PRIOR} AS decimal(19, 0))) "
                  f"div cast({size} + {PRIOR} * terms AS decimal(19, 0))")


def count_bitmaps(counts: DataFrame) -> DataFrame:
    """The bitset of terms for each source and count, per group of terms."""
    bands = counts.withColumn("band", F.floor(F.log2("total")).cast("int"))
    sizes = bands.groupBy("lang", "band").agg(
        F.greatest(F.ceil(F.approx_count_distinct("term") / GROUP_TERMS), F.ceil(F.count("*") / GROUP_CELLS)).alias("parts"))
    # A join that shuffles would leave a whole band in one task.
    rows = bands.join(bounded_broadcast(sizes), ["lang", "band"]).withColumn("part", F.pmod(F.xxhash64("term"), "parts"))
    schema = "lang string, band int, part long, size int, source string, n long, bits binary"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        terms, sources = (rows[c].combine_chunks().dictionary_encode() for c in ("term", "source"))
        width = -(-len(terms.dictionary) // 64) * 64
        cells = np.stack([sources.indices.to_numpy(), rows["n"].to_numpy()], axis=1)
        levels, level = np.unique(cells, axis=0, return_inverse=True)
        held = np.zeros((len(levels), width), bool)
        held[level.ravel(), terms.indices.to_numpy()] = True
        k = len(levels)
        return pa.Table.from_arrays(
            [*(pa.repeat(x, k) for x in key), pa.repeat(pa.scalar(len(terms.dictionary), pa.int32()), k),
             sources.dictionary.take(pa.array(levels[:, 0])), pa.array(levels[:, 1]),
             pa.array([row.tobytes() for row in np.packbits(held, axis=1, bitorder="little")], pa.binary())], schema=arrow)

    return rows.select(*_group, "term", "source", "n").groupBy(*_group).applyInArrow(build, schema)


def pair_differences(bitmaps: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences of probabilities for each two sources of a language, in partial sums.

    ``groups`` has every source with its ``size``, its language's number of ``terms`` and of ``blocks``.
    """
    # A row without bits stands for each source in each group of terms, also where it has none of them.
    every = bitmaps.select(*_group, "size").distinct().withColumnRenamed("size", "width").join(groups, "lang")
    blocks = groups.select("lang", "blocks").distinct()
    rows = (every.select(*_group, "width", "source", F.lit(0).cast("long").alias("n"), F.lit(None).cast("binary").alias("bits"), "size", "terms", "blocks")
            .unionByName(bitmaps.withColumnRenamed("size", "width").join(blocks, "lang"), allowMissingColumns=True)
            .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other"))
    schema = "lang string, a string, b string, value long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        lang, low, high = key[0].as_py(), key[3].as_py(), key[4].as_py()
        width = rows["width"][0].as_py()
        full = np.packbits(np.arange(-(-width // 64) * 64) < width, bitorder="little").view("<u8")
        sources, levels = {}, defaultdict(list)
        for row in rows.drop_columns([*_group, "width", "low", "high"]).to_pylist():
            if row["bits"] is None:
                sources[row["source"]] = row
            else:
                levels[row["source"]].append((row["n"], row["bits"]))
        ready = []
        for name, own in sources.items():
            held = levels[name]
            bits = np.frombuffer(b"".join(b for _, b in held), "<u8").reshape(len(held), len(full))
            lacking = full & ~np.bitwise_or.reduce(bits, axis=0, initial=0)
            over = own["size"] + PRIOR * own["terms"]
            p = np.array([1 + SCALE * (n + PRIOR) // over for n in (0, *(n for n, _ in held))], np.int64)
            ready.append((name, own["block"], np.vstack([lacking, bits]), p))
        found = []
        for k, (a, block, bits, p) in enumerate(ready):
            for b, other, other_bits, q in ready[k + 1 :]:
                if low == high or block != other:
                    joint = np.bitwise_count(bits[:, None] & other_bits).sum(axis=2, dtype=np.int64)
                    found.append((a, b, int((joint * np.abs(p[:, None] - q)).sum())))
        a, b, value = zip(*found, strict=True) if found else ((), (), ())
        return pa.Table.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a, pa.string()), pa.array(b, pa.string()), pa.array(value, pa.int64())], schema=arrow)

    return rows.groupBy(*_group, "low", "high").applyInArrow(compare, schema)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its distance from each other source, and the terms it uses more than its language does.

    ``part`` is ``pair`` (``item`` is another source, ``value`` the summed difference of the terms'
    probabilities in parts per 10^9) or ``term`` (``value`` is the term's own difference; the first ``top_terms``).
    ``rank`` starts at 1 in each part, the largest value first, equal ones by item.

    A NULL text, language or source is an empty one.  A source without text counts as one that
    lacks every term.  A language without kept terms has distances of 0.  Repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = saved(kept_terms(docs, min_documents), "term-counts")
    langs = (counts.groupBy("lang", "term").agg(F.first("total").alias("total"))
             .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size")))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = saved(groups.fillna(0).withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("lang")) / SOURCE_BLOCK)), "sources")

    sums = pair_differences(saved(count_bitmaps(counts), "count-bitmaps"), groups.drop("lang_size"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    none = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
            .where("source != item").withColumn("value", F.lit(0).cast("long")))
    pairs = (sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", both.alias("p"), "value")
             .select("lang", "p.*", "value").unionByName(none)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    above = (counts.join(groups, ["lang", "source"])
             .withColumn("value", probability("n", "size") - probability("total", "lang_size"))
             .where("value > 0").select("lang", "source", F.col("term").alias("item"), "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [rows.withColumn("rank", rank).withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", above))]
    return parts[0].unionByName(parts[1].where(F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")
