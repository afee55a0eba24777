"""Substring de-duplication with fixed-block anchors.

Every document is cut into blocks of ANCHOR words; these anchors, at fixed places, are the index.  All
windows of ANCHOR words, at every place, probe it.  A passage of WINDOW words that stands
somewhere else too must contain one of the other place's anchors, so passages without a hit are
unique and go no further.  Where anchors hit, the full windows of WINDOW words are compared by hash,
and each window that is not the first with its words is removed; neighbouring ones add up to the
longest exact repeat.

The index is a set of bit filters of fixed size.  False hits only cost time.  With more anchors than
the filters are made for, more windows are compared, up to all of them; results stay the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import byte_texts, doc_id, keyed, map_batches, window_hashes, word_hashes

WINDOW = 20
ANCHOR = 10
# Bits of each of the two filters; sections are built by separate tasks.
FILTER_BITS = 28
SECTION_BITS = 8


def filter_places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """Three bit positions for each hash, all in the section that its top bits name."""
    within = np.uint64(bits - SECTION_BITS)
    section = hashes >> np.uint64(64 - SECTION_BITS) << within
    mask = np.uint64((1 << int(within)) - 1)
    mixed = hashes * np.uint64(0xD6E8FEB86659FD93)
    return tuple(section | x & mask for x in (hashes, hashes >> np.uint64(20), mixed >> np.uint64(30)))


def in_filter(table: np.ndarray, places: tuple[np.ndarray, ...]) -> np.ndarray:
    found = np.ones(len(places[0]), bool)
    for p in places:
        found &= (table[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)
    return found


def anchor_filters(rows: DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit filters of all anchors, and of those whose words stand at two anchors or more.

    Each section is built from a stream of hashes, so no task holds more than the filters' bits.
    """
    sections, size = 1 << SECTION_BITS, 1 << (bits - SECTION_BITS)

    def anchors(batch):
        own = [window_hashes(word_hashes(t.split()), ANCHOR)[::ANCHOR] for t in byte_texts(batch["text"])]
        hashes = np.sort(np.concatenate([np.zeros(0, np.uint64), *own]))
        cuts = np.searchsorted(hashes >> np.uint64(64 - SECTION_BITS), np.arange(sections + 1, dtype=np.uint64))
        yield [list(range(sections)), [hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]]

    def build(batches):
        tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for section, blob in zip(batch["section"].to_pylist(), batch["hashes"].to_pylist(), strict=True):
                once, twice = tables.setdefault(section, (np.zeros(size, bool), np.zeros(size, bool)))
                new = np.frombuffer(blob, np.uint64)
                places = [(p & np.uint64(size - 1)).astype(np.int64) for p in filter_places(new, bits)]
                # Repeats: equal neighbours in this piece, and hashes whose bits earlier pieces have set.
                again = np.logical_and.reduce([once[p] for p in places])
                again[1:] |= new[1:] == new[:-1]
                for p in places:
                    once[p] = True
                    twice[p[again]] = True
        for section, (once, twice) in tables.items():
            yield pa.RecordBatch.from_pydict({
                "section": pa.array([section], pa.int32()),
                "once": [np.packbits(once, bitorder="little").tobytes()],
                "twice": [np.packbits(twice, bitorder="little").tobytes()]})

    parts = map_batches(rows.select("text"), anchors, "section int, hashes binary").repartition("section")
    built = {r.section: r for r in parts.mapInArrow(build, "section int, once binary, twice binary").collect()}
    join = lambda name: np.frombuffer(b"".join(built[k][name] if k in built else bytes(size // 8) for k in range(sections)), np.uint8)
    return join("once"), join("twice")


def candidate_windows(hashes: np.ndarray, once: np.ndarray, twice: np.ndarray, bits: int) -> np.ndarray:
    """First words of the windows with an anchor of another place: at the document's own anchors only
    those that the index holds twice count."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64)
    places = filter_places(window_hashes(hashes, ANCHOR), bits)
    hit = in_filter(once, places)
    hit[::ANCHOR] = in_filter(twice, tuple(p[::ANCHOR] for p in places))
    total = np.concatenate([[0], np.cumsum(hit)])
    n = len(hashes) - WINDOW + 1
    return np.flatnonzero(total[WINDOW - ANCHOR + 1 :][:n] > total[:n])


def later_windows(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Windows whose words start earlier too: ``keyed`` names of the document and the first word.

    Earlier is a smaller id, or an earlier start in the same document; documents with equal ids are
    ordered by a hash.
    """
    rows = keyed(docs)
    shared = docs.sparkSession.sparkContext.broadcast(anchor_filters(rows, bits))

    def windows(batch):
        once, twice = shared.value
        docs, keys = (batch[c].to_numpy() for c in ("doc", "row"))
        found = []
        for k, text in enumerate(byte_texts(batch["text"])):
            hashes = word_hashes(text.split())
            at = candidate_windows(hashes, once, twice, bits)
            if len(at):
                found.append((window_hashes(hashes, WINDOW)[at], np.full(len(at), k), at))
        if not found:
            return
        h, k, at = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((at, keys[k], docs[k], h))
        h, k, at = h[order], k[order], at[order]
        # Of equal windows in one batch only the first is compared with other batches; so a window
        # that a third of all documents hold is a few rows, not one for each document.
        first = np.maximum.accumulate(np.where(np.concatenate([[True], h[1:] != h[:-1]]), np.arange(len(h)), 0))
        later = (docs[k] != docs[k][first]) | (keys[k] != keys[k][first]) | (at != at[first])
        spread = h ^ (np.uint64(0x9E3779B97F4A7C15) * (np.arange(len(h), dtype=np.uint64) + np.uint64(1)))
        back = np.lexsort((at, k))  # document order again: its columns then compress well
        yield [np.where(later, spread, h).view(np.int64)[back], docs[k][back], keys[k][back], at.astype(np.int32)[back], later[back]]

    found = map_batches(rows, windows, "h long, doc long, row long, at int, later boolean")
    rank = F.rank().over(Window.partitionBy("later", "h").orderBy("doc", "row", "at"))
    return found.withColumn("rank", rank).where("later OR rank > 1").select("doc", "row", "at")


def drop_repeated_passages(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Every row with its words less those in a window of 20 words that starts earlier too.

    The words left are joined by one space.  A NULL text has no words.  Rows equal in id and text are
    one document: none of them is earlier than the other.
    """
    gone = later_windows(docs, bits).groupBy("doc", "row").agg(F.collect_set("at").alias("starts"))

    def keep(batch):
        texts, totals, removed = [], [], []
        for text, starts in zip(byte_texts(batch["text"]), batch["starts"], strict=True):
            words = text.split()
            totals.append(len(words))
            if starts.is_valid:
                edge = np.zeros(len(words) + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(edge, at, 1)
                np.add.at(edge, at + WINDOW, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield [batch["doc_id"], texts, totals, removed]

    return map_batches(keyed(docs).join(gone, ["doc", "row"], "left").select(doc_id(), "text", "starts"), keep,
                       "doc_id long, text string, n_words long, n_removed long")
