"""Mixing sources to target weights.

The words of each source are packed into blocks of fixed length.  Every output shard draws how many
blocks it takes from each source, with the quotas that are left as odds, so the shards vary like
random draws and all of them together meet each quota exactly.  The blocks drawn are numbered per source;
a pseudorandom permutation of the source's block numbers says which block each number stands for, and
a join on the block number brings in the words.  A source that is wanted more than once is
permuted anew for each pass, so no block is taken twice before all have been taken once.  A source's
last, shorter block comes last in each pass, and the last block drawn is cut, so every target is met to the word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import doc_id, keyed, map_batches
from ledgerline.workspace import saved

BLOCK_WORDS = 256
SHARD_BLOCKS = 16_384
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
_slices = 1024


def target_sizes(sizes: dict[str | None, int], total: float | None = None) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources by code point, a missing one last, weigh 1, 2, 3 and again.  No target exceeds
    MAX_REPEATS times its source; what is above goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    target: dict[str | None, float] = {}
    left = float(sum(sizes.values()) if total is None else total)
    while open_ := [s for s in names if s not in target]:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * share > MAX_REPEATS * sizes[s]]
        for s in full or open_:
            target[s] = float(MAX_REPEATS * sizes[s]) if full else weight[s] * share
            left -= target[s]
    return target


def draw_shards(quotas: np.ndarray, shard_blocks: int, seed: int) -> pd.DataFrame:
    """Blocks that each shard takes from each source, with the first of their numbers (one row per draw)."""
    rng, left, taken = np.random.default_rng(seed), quotas.copy(), np.zeros_like(quotas)
    rows, shard = [], 0
    while (open_ := int(left.sum())) > 0:
        size = min(shard_blocks, open_)
        draw = np.minimum(rng.multinomial(size, left / open_), left)
        for s in np.argsort(draw - left, kind="stable"):  # a draw over a source's quota falls to those with most left
            draw[s] += (more := min(size - int(draw.sum()), int(left[s] - draw[s])))
        place = np.cumsum(draw) - draw
        rows += [(shard, size, s, taken[s], draw[s], place[s]) for s in np.flatnonzero(draw)]
        taken, left, shard = taken + draw, left - draw, shard + 1
    return pd.DataFrame(rows, columns=["shard", "shard_size", "source_no", "first", "drawn", "place"]).astype("int64")


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of range(size), chosen by ``key``, sends each index."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():  # a Feistel network on the next power of four; values outside go through it again
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 8 + turn) % 2**63)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[todo] = left << half | right
        todo = out >= np.uint64(size)
    return out.astype(np.int64)


def packed_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Each document's size in words and where its words start in the stream of its source.

    The stream's order comes from a hash.  Running sums are taken within slices of the hash range and
    over the slices' totals, so a source of any size is summed by many tasks.  Rows equal in id, text and
    source are numbered by ``copy``.
    """
    rows = keyed(docs, "source").withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    rows = saved(rows.groupBy("doc", "row", "source").agg(F.max("size").alias("size"), F.count("*").alias("copies"))
                 .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")
                 .withColumn("order", F.xxhash64("row", "doc", "copy", F.lit(seed)))
                 .withColumn("slice", F.pmod("order", F.lit(_slices))), "document-sizes")
    ahead = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    slices = slices.select(F.col("source").alias("s"), F.col("slice").alias("k"),
                           ahead(Window.partitionBy("source").orderBy("slice")).alias("base"))
    inner = rows.withColumn("ahead", ahead(Window.partitionBy("source", "slice").orderBy("order", "doc", "row", "copy")))
    return (inner.join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
            .select("doc", "row", "copy", "source", "size", (F.col("base") + F.col("ahead")).alias("start")))


def mix_sources(docs: DataFrame, seed: int = 17, block_words: int = BLOCK_WORDS,
                shard_blocks: int = SHARD_BLOCKS) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the mix.

    The mix has one row per part of a document in a block drawn: shard, slot in the shard, pass over the
    source, document, its first word there and the number of words.  Documents without words are
    in no block.  Repeated rows are documents of their own.  The driver keeps a few numbers per
    source, and per shard and source.
    """
    spark = docs.sparkSession
    packed = saved(packed_documents(docs, seed), "packed-documents")
    sizes = {r.source: r.size for r in packed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    target = target_sizes(sizes)
    names = list(target)
    blocks = np.array([-(-sizes[s] // block_words) for s in names], np.int64)
    passes = [int(target[s] // max(sizes[s], 1)) for s in names]
    full = np.array([sizes[s] // block_words for s in names], np.int64)
    # Words wanted beyond the whole passes, in blocks of which the last is cut.
    rest = np.array([round(target[s] - p * sizes[s]) for s, p in zip(names, passes, strict=True)], np.int64)
    quotas = blocks * passes + -(-rest // block_words)
    last_words = np.where(rest > 0, (rest - 1) % block_words + 1, block_words)
    sources = spark.createDataFrame([(k, s, sizes[s], target[s]) for k, s in enumerate(names)],
                                    "source_no long, s string, source_size long, target double")
    documents = (packed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("s"))).drop("s"))

    draws = spark.createDataFrame(draw_shards(quotas, shard_blocks, seed),
                                  "shard long, shard_size long, source_no long, first long, drawn long, place long")
    numbers = draws.repartition("shard", "source_no").select(
        "shard", "shard_size", "source_no", "first", "place", F.explode(F.sequence(F.lit(0), F.col("drawn") - 1)).alias("k"))

    def place(batch):
        c = {n: batch[n].to_numpy() for n in batch.schema.names}
        block, slot, turn = (np.zeros(len(batch), np.int64) for _ in range(3))
        number = c["first"] + c["k"]
        turn[:] = number // blocks[c["source_no"]] if len(number) else 0
        for s, p in {*zip(c["source_no"].tolist(), turn.tolist(), strict=True)}:
            own = (c["source_no"] == s) & (turn == p)
            block[own] = number[own] % blocks[s]
            own &= block < full[s]
            if own.any():
                block[own] = permuted(block[own], int(full[s]), hash((seed, s, p)) % 2**40)
        for shard in set(c["shard"].tolist()):
            own = c["shard"] == shard
            slot[own] = permuted((c["place"] + c["k"])[own], int(c["shard_size"][own][0]), hash((seed, -7, shard)) % 2**40)
        words = np.where(number == quotas[c["source_no"]] - 1, last_words[c["source_no"]], block_words)
        yield [c["shard"], slot, turn, c["source_no"], block, words]

    slots = map_batches(numbers, place, "shard long, slot long, pass long, source_no long, block long, words long")
    begin, stop = F.greatest("start", F.col("block") * block_words), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    parts = (documents.where("size > 0").select("source_no", "source", "doc", "row", "copy", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
        .select("source_no", "source", "block", "doc", "row", "copy", (begin - F.col("start")).alias("first_word"),
                (stop - begin).alias("n_words"), (begin - F.col("block") * block_words).alias("ahead")))
    mix = slots.join(parts, ["source_no", "block"]).withColumn("n_words", F.least("n_words", F.col("words") - F.col("ahead")))
    return documents, mix.where("n_words > 0").drop("words", "ahead")


def words_taken(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    taken = mix.groupBy("doc", "row", "copy", "source_no").agg(F.sum("n_words").alias("taken"))
    return (documents.join(taken, ["doc", "row", "copy", "source_no"], "left")
            .select(doc_id(), "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix as documents: per pass, what it takes of a document, in the document's order.

    The columns are those of ``docs``; ``n_chars``, where there is one, counts the text taken.  White space
    stays with the word before it.
    """
    spans = (mix.groupBy("doc", "row", "copy", F.col("source").alias("own_source"), "pass")
             .agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("spans"))
             .withColumnsRenamed({"doc": "own_doc", "row": "own_row"}))
    rows = keyed(docs, *(F.col(c).alias(f"_{c}") for c in docs.columns if c != "text")).dropDuplicates(["doc", "row", "_source"])
    taken = rows.join(spans, (F.col("doc") == F.col("own_doc")) & (F.col("row") == F.col("own_row")) & F.col("_source").eqNullSafe(F.col("own_source")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, [(s["first_word"], s["n_words"]) for s in own]) for t, own in zip(texts, spans, strict=True)])

    taken = taken.withColumn("text", cut("text", "spans"))
    return taken.select(*(F.col("text") if c == "text" else F.char_length("text").cast(docs.schema[c].dataType).alias(c)
                          if c == "n_chars" else F.col(f"_{c}").alias(c) for c in docs.columns))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The words of ``text`` at the given (first, number), each with the white space after it."""
    import re

    starts = [m.start() for m in re.finditer(WORD, text)]
    if sum(n for _, n in spans) == len(starts):
        return text
    ends = [*starts[1:], len(text)]
    return "".join(text[starts[a] : ends[a + n - 1]] for a, n in spans)
