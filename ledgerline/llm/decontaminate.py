"""Benchmark decontamination: test items that stand in documents, with a few edits at most.

An item with an error budget of k edits is cut into k + 1 pieces.  Wherever the item stands with up
to k edits, at least one piece stands unchanged, so one scan for all pieces finds every
candidate place; Myers' bit-parallel algorithm then computes the edit distance there.
Case and the kind of white space do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import keep_rows, map_batches

# Edits allowed per character of an item.
ERROR_RATE = 0.05
# Shorter items have no budget and must not stand within a word: no letter or digit is next to them.
SHORT_ITEM = 20
ITEMS_A_SCAN = 20_000


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    at: dict[str, int] = {}
    for k, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best = score, 0
    for end, c in enumerate(text, 1):
        eq = at.get(c, 0)
        diagonal = (((eq & plus) + plus) ^ plus) | eq | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | minus | up) & full, up & (diagonal | minus)
        if score < best[0]:
            best = score, end
    return best


@lru_cache(maxsize=2)
def piece_scanner(items: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds every piece of every item; a piece's value is its (item, offset, length) uses."""
    uses: dict[str, list[tuple[int, int]]] = {}
    for k, item in enumerate(items):
        pieces = budget(item) + 1
        cuts = [len(item) * j // pieces for j in range(pieces + 1)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            uses.setdefault(item[a:b], []).append((k, a))
    scanner = ahocorasick.Automaton()
    for piece, where in uses.items():
        scanner.add_word(piece, (len(piece), where))
    scanner.make_automaton()
    return scanner


def budget(item: str) -> int:
    return int(ERROR_RATE * len(item)) if len(item) >= SHORT_ITEM else 0


def find_items(text: str, items: tuple[str, ...], scanner: ahocorasick.Automaton) -> dict[int, tuple[int, int]]:
    """Items that stand in a normalised text: least distance, and the end of that place."""
    found: dict[int, tuple[int, int]] = {}
    tried: set[tuple[int, int]] = set()
    for last, (size, uses) in scanner.iter(text):
        for k, offset in uses:
            start = last + 1 - size - offset
            if (k, start) in tried or found.get(k, (1,))[0] == 0:
                continue
            tried.add((k, start))
            item, edits = items[k], budget(items[k])
            if start >= 0 and text.startswith(item, start):
                end = start + len(item)
                if len(item) >= SHORT_ITEM or not any(map(str.isalnum, text[max(start - 1, 0) : start] + text[end : end + 1])):
                    found[k] = 0, end
            elif edits:
                low = max(0, start - edits)
                distance, end = best_match(item, text[low : start + len(item) + edits])
                if distance <= edits and distance < found.get(k, (edits + 1,))[0]:
                    found[k] = distance, low + end
    return found


def item_blocks(benchmark: DataFrame) -> Iterator[dict[str, set[int | None]]]:
    """The ids of each distinct normalised item, in blocks of about ITEMS_A_SCAN items."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // ITEMS_A_SCAN))
    for block in range(blocks):
        ids: dict[str, set[int | None]] = {}
        for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect():
            if text := normal(r.text):
                ids.setdefault(text, set()).add(r.item_id)
        yield ids


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item that stands in it, with the edit distance.

    ``end_char`` is where the item ends in the text with every white space run as one space.  A
    NULL or empty text or item matches nothing; equal benchmark rows count once.  A large benchmark is
    searched for in blocks, each with one scan of all documents.
    """
    found = []
    for ids in item_blocks(benchmark):
        def search(batch, items=tuple(sorted(ids)), ids=ids):
            scanner = piece_scanner(items) if items else None
            rows = [(doc, item, *place) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                    if text and items for k, place in find_items(normal(text), items, scanner).items() for item in ids[items[k]]]
            yield [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * 4

        found.append(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), search,
                                 "doc_id long, item_id long, distance int, end_char int"))
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item stands."""
    for ids in item_blocks(benchmark):
        if items := tuple(sorted(ids)):
            def clean(texts, items=items):
                scanner = piece_scanner(items)
                return [not find_items(normal(t.decode()), items, scanner) for t in texts]

            docs = keep_rows(docs, clean)
    return docs
