"""Near-duplicate join of documents on the Jaccard similarity of their 5-word shingle sets.

The join is size-aware.  Small sets are linked through subsets: two sets of given sizes are similar
exactly if they share a subset of a size that follows from theirs, so no two of them are ever compared.  The number of subsets soon outgrows the cost of a comparison; beyond that
boundary, large sets scan the inverted lists of their shingles and count what they share.

Most documents resemble no other and leave early: a similar document lacks at most a known number of
a document's shingles, so one that has more shingles found nowhere else cannot have a partner.
This test uses the half of all shingles whose hash is even.  The rest are grouped by their rarest
shingles, of which similar sets must share one, and compared within groups, in tiles of bounded size.
Only the links that connect documents leave a tile, not all pairs; links of a group of copies thus
grow with its size.
"""

from __future__ import annotations

from itertools import chain, combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.text import NO_ID, byte_texts, doc_id, keyed, map_batches, slices, window_hashes, word_hashes
from ledgerline.workspace import saved

SHINGLE = 5
SIMILARITY = 75  # per cent
# Comparing a set costs about this many subset keys for each of its shingles.
SCAN_COST = 8
TILE_SHINGLES = 800_000
RANGE_BYTES = 24 << 20
# The most text whose shingles are counted together before they are sent.
DEALT_BYTES = 32 << 20
# Shingles of at least so many documents have their counts known, the most common ones first.
COMMON = 8
MAX_COMMON = 500_000
# Bits of the filter of possible documents.  Others that share a bit are looked at in vain.
FILTER_BITS = 27
_low = np.uint64((1 << 48) - 1)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a text of 1 to 4 words is one shingle."""
    words = word_hashes(text.lower().split())
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def shared_at_least(n, m):
    """Shingles that sets of sizes n and m must share to be similar."""
    return -(-SIMILARITY * (n + m) // (100 + SIMILARITY))


def may_lack(n):
    """Shingles of a set of size n that a similar set can be without."""
    return n - -(-SIMILARITY * n // 100)


def partner_sizes(n: int) -> range:
    return range(-(-SIMILARITY * n // 100), 100 * n // SIMILARITY + 1)


def subset_boundary() -> int:
    """The largest size at which enumerating subsets costs no more than comparing."""
    n = 1
    while sum(comb(n + 1, shared_at_least(n + 1, m)) for m in partner_sizes(n + 1)) <= SCAN_COST * (n + 1):
        n += 1
    return n


def subset_keys(shingles: np.ndarray) -> dict[bytes, bool]:
    """A key for each partner size and subset, and whether the partner is no smaller.

    Two small sets of different sizes are similar exactly if they share a key.  Sets that share one
    are all similar to the smaller of the key's sizes, but the larger need not be to each other.
    """
    n, keys = len(shingles), {}
    for m in partner_sizes(n):
        head = bytes((min(n, m), max(n, m)))
        for c in combinations(shingles.tolist(), shared_at_least(n, m)):
            keys[xxhash.xxh3_128_digest(head + np.array(c, np.uint64).tobytes())] = n <= m
    return keys


def possible_documents(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per ``row``: its number of shingles and whether it may have a partner; and the common shingles.

    Even shingle hashes are dealt to ranges, where a shingle of two documents counts as shared.  What
    several documents of one batch share is counted there and sent on once, so a shingle that a third
    of all documents hold stays small.  48 bits of a hash travel; a chance hit only keeps a
    document longer.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(16, -(-size // RANGE_BYTES))
    first_hash = np.array([-(-(k << 32) // ranges) << 32 for k in range(ranges)], np.uint64)

    def short(hashes: np.ndarray) -> bytes:
        return hashes.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()

    def deal(batch):
        n, held, halves = [], [], [np.zeros(0, np.uint64)]
        for some in slices(batch):
            sets = [shingle_set(t) for t in byte_texts(some["text"])]
            n += map(len, sets)
            sets = [s[s & np.uint64(1) == 0] for s in sets]
            held += map(len, sets)
            halves += [np.concatenate(sets)] if sets else []
        n, held, hashes = np.array(n, np.int64), np.array(held, np.int64), np.concatenate(halves)
        del halves  # the arrays of a batch are large, so none stays longer than it is used
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], np.repeat(np.arange(len(n), dtype=np.int32), held)[order]
        del order
        start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]).astype(np.int32)
        count = np.diff(np.append(start, np.int32(len(hashes))))
        alone = np.repeat(count == 1, count)
        live = np.bincount(owner[~alone], minlength=len(n))
        several, count = hashes[start[count > 1]], count[count > 1]
        single, owner = hashes[alone], owner[alone]
        del hashes, start, alone
        rows, there = batch["row"].to_numpy(), n > 0
        yield [[int(rows[0]) % ranges if len(rows) else 0], [rows[there]], [n[there]], [(held - may_lack(n))[there]],
               [live[there]], [b""], [b""], [[]]]
        section = lambda h: np.append(np.searchsorted(h, first_hash), len(h))
        for k, (a, b, c, d) in enumerate(zip(*(x[i:] for x in (section(single), section(several)) for i in (0, 1)), strict=False)):
            by_owner = np.argsort(owner[a:b], kind="stable")
            docs, times = np.unique(owner[a:b], return_counts=True)
            yield [[k], [rows[docs]], [[]], [[]], [times], [short(single[a:b][by_owner])], [short(several[c:d])], [count[c:d]]]

    def wide(blobs: pa.ChunkedArray) -> np.ndarray:
        six = np.frombuffer(b"".join(blobs.to_pylist()), np.uint8).reshape(-1, 6)
        return np.pad(six, ((0, 0), (0, 2))).reshape(-1).view(np.uint64)

    def count(table: pa.Table) -> pa.Table:
        sent = np.array([len(x) > 0 for x in table["n"].to_pylist()], bool)
        own, table = table.filter(pa.array(sent)), table.filter(pa.array(~sent))
        flat = lambda t, c: np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in t[c])])
        single, several = wide(table["single"]), wide(table["several"])
        hashes, which = np.unique(np.concatenate([single, several]), return_inverse=True)
        seen = np.bincount(which, np.concatenate([np.ones(len(single)), flat(table, "seen")]), len(hashes)).astype(np.int64)
        docs = np.repeat(flat(table, "row"), flat(table, "live"))
        docs, live = np.unique(docs[seen[which[: len(single)]] > 1], return_counts=True)
        common = seen >= COMMON
        out = [flat(own, "row"), flat(own, "n"), flat(own, "need"), flat(own, "live")]
        zero = np.zeros(len(docs), np.int64)
        out = [np.concatenate(x) for x in zip(out, (docs, zero, zero - 2**31, live), strict=True)]
        return pa.table({"row": [out[0]], "n": [out[1]], "need": [out[2]], "live": [out[3]],
                         "shingle": [hashes[common].astype(np.int64)], "seen": [seen[common]]})

    lists = "row array<long>, n array<long>, need array<long>, live array<long>"
    dealt = map_batches(rows.select("row", "text"), lambda b: chain.from_iterable(map(deal, slices(b, DEALT_BYTES))), f"range long, {lists}, single binary, several binary, seen array<long>")
    counted = saved(dealt.groupBy("range").applyInArrow(count, f"{lists}, shingle array<long>, seen array<long>"), "shingle-counts")
    found = (counted.select(F.explode(F.arrays_zip("row", "n", "need", "live")).alias("d")).select("d.*").groupBy("row")
             .agg(F.max("n").alias("n"), (F.sum("live") >= F.max("need")).alias("possible")))
    common = counted.select(F.explode(F.arrays_zip("shingle", "seen")).alias("d")).select("d.*")
    return saved(found, "possible-documents"), common


def common_shingles(common: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles (48 bits of their hashes, sorted) and their counts, at most MAX_COMMON."""
    level = F.floor(F.log2("seen"))
    total, least = 0, 0
    for r in common.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += r["count"]
        if total > MAX_COMMON:
            least = r.level + 1
            break
    found = common.where(level >= least).toPandas().groupby("shingle")["seen"].max().sort_index()
    return found.index.to_numpy().astype(np.uint64), found.to_numpy()


def split_by_rarity(shingles: np.ndarray, common: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles in one order for all documents, as many as ensure that similar sets share one; and the rest.

    Any order gives right results; this one has the counted shingles first, and common ones late.
    """
    short = shingles & _low
    count = np.zeros(len(shingles), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, short), len(common) - 1)
        count = np.where(common[at] == short, seen[at], 0)
    rare = np.zeros(len(shingles), bool)
    rare[np.lexsort((shingles, count, shingles & np.uint64(1)))[: may_lack(len(shingles)) + 1]] = True
    return shingles[rare], shingles[~rare]


def row_filter(rows: DataFrame) -> np.ndarray:
    """A bit for each ``row``, at its lowest FILTER_BITS bits: a filter of fixed size, built by Spark."""
    place = F.pmod("row", F.lit(1 << FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    found = rows.groupBy(F.bitmap_bucket_number(place).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for r in found.toLocalIterator():
        bits[(r.k - 1) * len(r.bits) : r.k * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return bits


def linked_by(posts: DataFrame, centre: str = "true") -> DataFrame:
    """Edges from each ``row`` to the least row that has the same ``key`` and for which ``centre`` holds."""
    least = posts.groupBy("key").agg(F.min(F.when(F.expr(centre), F.col("row"))).alias("b"), F.min("row").alias("x"), F.max("row").alias("y"))
    return posts.join(least.where("b IS NOT NULL AND x <> y").select("key", "b"), "key").where("row <> b").select(F.col("row").alias("a"), "b").distinct()


def connecting_links(rows: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Similar pairs that connect the given sets: each set scans the lists of its shingles."""
    size = np.array([len(s) for s in sets], np.int64)
    _, shingle, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    by_shingle = owner[np.argsort(shingle, kind="stable")]
    first = np.cumsum(df) - df
    ends = np.cumsum(size)
    group, links = np.arange(len(sets)), []
    for k in range(1, len(sets)):
        own = shingle[ends[k] - size[k] : ends[k]]
        own = own[df[own] > 1]
        if not len(own):
            continue
        lengths = df[own]
        at = np.repeat(first[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(by_shingle[at], minlength=len(sets))[:k]
        near = np.flatnonzero((shared > 0) & (shared >= shared_at_least(size[k], size[:k])) & (group[:k] != group[k]))
        for g, j in zip(*np.unique(group[near], return_index=True), strict=True):
            links.append((int(rows[k]), int(rows[near[j]])))
            group[group == g] = group[k]
    return links


def compare_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Edges that connect similar sets of one group, found in pairs of tiles of bounded size."""
    members = saved(sets.select("row", "n").join(groups.withColumnRenamed("node", "row"), "row"), "group-members")
    tiles = members.groupBy("component").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("tiles"))
    members = members.join(tiles, "component").drop("n")
    tile, other = F.pmod(F.xxhash64("row"), F.col("tiles")), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = (sets.select("row", F.concat("rare", "rest").alias("shingles")).join(members, "row").select("component", "row", "shingles", tile.alias("tile"), other.alias("other"))
             .select("component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "row", "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        links = connecting_links(table["row"].to_numpy(), [np.frombuffer(b, np.uint64) for b in table["shingles"].to_pylist()])
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return dealt.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def spare_copies(sets: DataFrame) -> DataFrame:
    """``copy`` of every set but the first of its ``row``: rows equal in id and text need one set.

    Mostly there are few or none, so leaving them out does not move the sets.
    """
    first = sets.groupBy("row").agg(F.min("copy").alias("first"), F.max("copy").alias("last")).where("first < last")
    return saved(sets.select("row", "copy").join(first, "row").where("copy > first").select("copy"), "spare-copies")


def document_components(docs: DataFrame) -> DataFrame:
    """``doc``, ``row``, shingle set size ``n`` and ``component`` (of similar documents) of every row."""
    rows = keyed(docs)
    found, common = possible_documents(rows)
    common_, seen = common_shingles(common)

    shared = docs.sparkSession.sparkContext.broadcast((row_filter(found.where("possible")), common_, seen))

    def read(batch):
        bits, common_, seen = shared.value
        place = batch["row"].to_numpy() & ((1 << FILTER_BITS) - 1)
        there = pa.array((bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool))
        for some in slices(batch.filter(there)):
            sets = [shingle_set(t) for t in byte_texts(some["text"])]
            parts = [split_by_rarity(s, common_, seen) for s in sets]
            yield [some["row"], [len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                   *([p[k].tobytes() for p in parts] for k in (0, 1))]

    sets = saved(map_batches(rows.select("row", "text"), read, "row long, n int, digest binary, rare binary, rest binary")
                 .where("n > 0").withColumn("copy", F.monotonically_increasing_id()), "shingle-sets")
    sets = sets.join(spare_copies(sets), "copy", "left_anti").drop("copy")
    equal = saved(linked_by(sets.select("row", F.col("digest").alias("key"))), "equal-sets")
    one_of_each = lambda part: part.join(equal.select(F.col("a").alias("row")), "row", "left_anti")
    small = subset_boundary()

    def subsets(batch):
        own = [subset_keys(np.sort(np.frombuffer(b, np.uint64))) for b in batch["shingles"].to_pylist()]
        yield [np.repeat(batch["row"].to_numpy(), [len(k) for k in own]), [x for k in own for x in k], [x for k in own for x in k.values()]]

    def rarest(batch):
        own = [np.frombuffer(b, np.int64) for b in batch["rare"].to_pylist()]
        yield [np.repeat(batch["row"].to_numpy(), [len(k) for k in own]), np.concatenate([np.zeros(0, np.int64), *own])]

    tiny = one_of_each(sets.where(F.col("n") <= small).select("row", F.concat("rare", "rest").alias("shingles")))
    by_subset = linked_by(map_batches(tiny, subsets, "row long, key binary, smaller boolean"), "smaller")
    large = sets.where(F.col("n") > SIMILARITY * small // 100)
    posts = map_batches(one_of_each(large.select("row", "rare")), rarest, "row long, key long")
    groups = components(linked_by(posts))
    links = equal.unionByName(by_subset).unionByName(compare_groups(large, groups))
    linked = components(links).withColumnRenamed("node", "row")
    return (rows.select("doc", "row").join(linked, "row", "left").join(found.select("row", "n"), "row", "left")
            .select("doc", "row", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("component", "row").alias("component")))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Every row with the size of its shingle set and its component of near duplicates.

    ``component_id`` is the smallest document id that similar documents lead to, itself included; ids that
    are NULL do not count.  A text that is NULL or has no words has an empty set and resembles nothing.
    """
    found = saved(document_components(docs).select(doc_id(), "n", "component"), "document-components")
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` less near duplicates: of each component the row with the smallest id stays.

    A missing id comes before all others; of equal rows one stays.  Texts without words resemble nothing
    and stay, but equal rows of them, too, are one.  Only texts that belong to several rows' component are
    exchanged, as told by a filter of fixed size; the others stay where they are read.
    """
    found = saved(document_components(docs).select("doc", "row", "component"), "document-components")
    groups = found.groupBy("component").agg(F.min(F.struct("doc", "row")).alias("first"), F.count("*").alias("rows"))
    members = found.join(groups.where("rows > 1").select("component"), "component", "left_semi")
    shared = docs.sparkSession.sparkContext.broadcast(row_filter(members))

    @F.pandas_udf("boolean")
    def grouped(row: pd.Series) -> pd.Series:
        place = row.to_numpy() & ((1 << FILTER_BITS) - 1)
        return pd.Series((shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool))

    names = [F.col(c).alias(f"_{c}") for c in docs.columns]
    rows = docs.select(*names, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    several = rows.where(grouped("row")).join(groups.select("first.*"), ["doc", "row"], "left_semi").dropDuplicates(["doc", "row"])
    kept = rows.where(~grouped("row")).unionByName(several)
    return kept.select(*(F.col(f"_{c}").alias(c) for c in docs.columns))
