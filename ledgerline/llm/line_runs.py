"""Line de-duplication with levelled sorted runs of line hashes.

Documents come in batches.  What is known about lines so far lies in sorted runs (one row per line
hash: how many documents hold it, and which document keeps it).  A batch is merge-joined against
the runs; lines that a run has already settled are left out, and the rest become a new run.  When a
level holds ``fanout`` runs they are merged into one run of the next level, so a batch meets only a
few runs however many came before.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import CONTINUATION_BYTES, byte_texts, doc_id, keyed, map_batches
from ledgerline.workspace import saved

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3


def line_hash(line: bytes) -> bytes | None:
    """128-bit hash of the stripped line with A-Z lower-cased; None if it is under MIN_CHARACTERS."""
    line = line.strip().lower()
    if len(line) < MIN_CHARACTERS or len(line.translate(None, CONTINUATION_BYTES)) < MIN_CHARACTERS:
        return None
    return xxhash.xxh3_128_digest(line)


def document_lines(rows: DataFrame) -> DataFrame:
    """The distinct line hashes of each document of ``keyed`` rows."""
    def lines(batch):
        docs, keys, hashes = [], [], []
        for doc, key, text in zip(batch["doc"].to_pylist(), batch["row"].to_pylist(), byte_texts(batch["text"]), strict=True):
            found = {line_hash(line) for line in text.split(b"\n")} - {None}
            docs += [doc] * len(found)
            keys += [key] * len(found)
            hashes += found
        yield [docs, keys, hashes]

    return map_batches(rows.select("doc", "row", "text"), lines, "doc long, row long, line binary")


class LineRuns:
    """The runs of all batches added so far.  Batches come in order of precedence.

    The first batch that holds a line names the document that keeps it: the one with the largest
    id there.
    """

    def __init__(self, fanout: int = 2, min_documents: int = MIN_DOCUMENTS):
        self.fanout, self.min_documents = fanout, min_documents
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add the (doc, line) rows of one batch of documents, none of which was in an earlier one."""
        new = (lines.groupBy("line", "doc").agg(F.lit(1).alias("one")).groupBy("line")
               .agg(F.count("*").alias("docs"), F.max("doc").alias("keeper")))
        for run in (r for level in self.levels for r in level):
            new = new.join(run.where(F.col("docs") >= self.min_documents).hint("merge"), "line", "left_anti")
        self._store(new, 0)

    def _store(self, rows: DataFrame, level: int) -> None:
        run = saved(rows.sortWithinPartitions("line"), f"line-run-{level}")
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = self._merged([(level, r) for r in self.levels[level]])
            self.levels[level] = []
            self._store(merged, level + 1)

    @staticmethod
    def _merged(runs: list[tuple[int, DataFrame]]) -> DataFrame:
        """One row per line; the keeper comes from the oldest run that has the line."""
        rows = None
        for age, (_, run) in enumerate(runs):
            run = run.withColumn("age", F.lit(age))
            rows = run if rows is None else rows.unionByName(run)
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.min_by("keeper", "age").alias("keeper"))

    def repeated(self) -> DataFrame:
        """Lines of at least ``min_documents`` documents and the document that keeps each."""
        runs = [(k, r) for k in range(len(self.levels) - 1, -1, -1) for r in self.levels[k]]
        return self._merged(runs).where(F.col("docs") >= self.min_documents).select("line", "keeper")


def drop_repeated_lines(docs: DataFrame, batches: int = 4) -> DataFrame:
    """Every row with its text less the lines that at least 3 documents hold.

    The document with the largest id keeps such a line.  Rows that share an id are one document;
    a missing id comes before all others.  A NULL or empty text is one empty line.
    """
    rows = keyed(docs)
    low, high = rows.where(F.col("doc") != F.lit(-(2**63))).agg(F.min("doc"), F.max("doc")).first()
    lines, runs = saved(document_lines(rows), "document-lines"), LineRuns()
    step = -(-((high or 0) - (low or 0) + 1) // batches)
    bounds = [None, *((high or 0) + 1 - k * step for k in range(1, batches)), None]
    for above, low_end in zip(bounds, bounds[1:], strict=False):
        part = lines if above is None else lines.where(F.col("doc") < above)
        runs.add(part if low_end is None else part.where(F.col("doc") >= low_end))
    dropped = (lines.join(runs.repeated(), "line").where(F.col("doc") != F.col("keeper"))
               .groupBy("doc", "row").agg(F.collect_set("line").alias("lines")))

    def keep(batch):
        texts, totals, gone = [], [], []
        for text, drop in zip(byte_texts(batch["text"]), batch["lines"].to_pylist(), strict=True):
            lines, drop = text.split(b"\n"), set(drop or ())
            kept = [x for x in lines if line_hash(x) not in drop] if drop else lines
            texts.append(b"\n".join(kept).decode())
            totals.append(len(lines))
            gone.append(len(lines) - len(kept))
        yield [batch["doc_id"], texts, totals, gone]

    return map_batches(rows.join(dropped, ["doc", "row"], "left").select(doc_id(), "text", "lines"), keep,
                       "doc_id long, text string, n_lines long, n_dropped long")
