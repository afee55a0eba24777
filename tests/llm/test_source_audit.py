"""Source divergence against a direct computation with whole numbers.  All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import source_audit as A
from tests.llm.support import LOWER, SCHEMA, frame, odd_rows

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def direct(rows, min_documents, top):
    documents, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        words = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    for lang, held in documents.items():
        kept = [w for w, n in held.items() if n >= min_documents]
        own = {s: c for (x, s), c in counts.items() if x == lang}

        def probabilities(c):
            size = sum(c[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (c[w] + 5) // size for w in kept}

        p, q = {s: probabilities(c) for s, c in own.items()}, probabilities(sum(own.values(), Counter()))
        for s in own:
            pairs = sorted((-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode()) for o in own if o != s)
            terms = sorted((q[w] - p[s][w], w.encode()) for w in kept if own[s][w] and p[s][w] > q[w])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("min_documents,top", [(1, 7), (3, 50), (99, 50)])
def test_divergence_equals_the_direct_computation(spark, min_documents, top):
    rows = odd_rows() + [(100 + k, f"shared Word{k % 5} ünï" * (k % 4), "en", f"s{k}", 1) for k in range(12)]
    found = A.source_divergence(frame(spark, rows), min_documents, top).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == direct(rows, min_documents, top)


def test_sources_in_several_blocks_and_terms_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(A, "SOURCE_BLOCK", 3)
    monkeypatch.setattr(A, "GROUP_TERMS", 2)
    monkeypatch.setattr(A, "HELD_TERMS", 5)
    rows = [(k, " ".join(f"w{chr(97 + j)}" for j in range(20) if (k * j) % 7 < 3) * (k % 3 + 1), "en", f"s{k % 10}", 1) for k in range(60)]
    assert {tuple(r) for r in A.source_divergence(frame(spark, rows), 2, 5).collect()} == direct(rows, 2, 5)


def test_no_documents(spark):
    assert A.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
