"""De-duplication of lines, documents and passages against brute force."""

from __future__ import annotations

import time
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import jaccard_join, line_runs, repeated_passages
from ledgerline.llm.components import components
from tests.llm.support import LOWER, SCHEMA, WORD, by_id, corpus, frame, odd_rows, prose


def test_repeated_lines_stay_in_the_last_document_only(spark):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text, *_ in corpus():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    want = {}
    for doc, text, *_ in corpus():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := key(x)) < 20 or len(holders[k]) < 3 or max(holders[k]) == doc]
        want[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert by_id(line_runs.drop_repeated_lines(frame(spark, corpus()))) == want
    assert sum(gone for _, _, gone in want.values()) > 20


def test_runs_are_merged_and_settled_lines_left_out(spark):
    runs = line_runs.LineRuns(fanout=2)
    for docs in ([9, 8, 7], [6], [5], [4, 3]):
        runs.add(spark.createDataFrame([(b"x" * 16, d) for d in docs] + [(bytes([d] * 16), d) for d in docs], "line binary, doc long"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert [tuple(r) for r in runs.repeated().collect()] == [(b"x" * 16, 9)]


def brute_components(rows):
    sets, parent = {}, {}
    for doc, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[doc] = doc
    find = lambda d: d if parent[d] == d else find(parent[d])
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


def test_near_duplicate_components_equal_brute_force(spark):
    small = [(100 + k, " ".join("abcdefghijklmnopqrstuvwxyz"[k % 5 : k % 5 + n]), None, None, None) for n in (3, 5, 6, 9, 12, 15, 19) for k in range(n, n + 5)]
    small = [(1000 + k, *r[1:]) for k, r in enumerate(small)]
    rows = corpus() + small
    assert by_id(jaccard_join.near_duplicate_components(frame(spark, rows))) == brute_components(rows)


def test_groups_are_compared_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 200)
    words = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join([*words[:k], f"edit{k}", *words[k + 1 :]]), None, None, None) for k in range(40)]
    assert by_id(jaccard_join.near_duplicate_components(frame(spark, rows))) == brute_components(rows)


def test_repeated_rows_are_compared_once(spark, monkeypatch):
    text, compared, compare = prose(8, 80), [], jaccard_join.compare_groups
    monkeypatch.setattr(jaccard_join, "compare_groups", lambda sets, groups: compared.append(sets.count()) or compare(sets, groups))
    rows = [(None, text, None, None, None)] * 30 + [(5, text, None, None, None)] * 20 + [(7, text + " and more", None, None, None)]
    found = Counter(map(tuple, jaccard_join.near_duplicate_components(frame(spark, rows)).collect()))
    n = brute_components([(0, text), (1, text + " and more")])
    assert found == {(None, n[0][0], 5): 30, (5, n[0][0], 5): 20, (7, n[1][0], 5): 1}
    assert compared == [3]


def test_one_document_of_each_group_stays(spark):
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(odd_rows(), SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    texts = [r.text for r in kept.collect()]
    assert sum(t is not None and t.startswith(corpus()[0][1][:200]) for t in texts) == 1


def test_texts_that_resemble_no_other_are_not_exchanged(spark):
    lone = [(k, prose(100 + k, 60), None, None, None) for k in range(12)]
    copies = [(k, prose(200, 60), None, None, None) for k in (20, 21)]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(lone + copies, SCHEMA).coalesce(1))
    assert [r.doc_id for r in kept.collect()] == [*range(12), 20]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (100, 100)], "a long, b long")
    assert by_id(components(edges)) == {k: (0,) for k in range(41)} | {90: (90,), 100: (90,)}


def test_repeated_passages_equal_brute_force(spark):
    seen, want = set(), {}
    for doc, text, *_ in sorted(corpus()):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[doc] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    assert by_id(repeated_passages.drop_repeated_passages(frame(spark, corpus()))) == want
    # A filter that is far too small only costs time.
    assert by_id(repeated_passages.drop_repeated_passages(frame(spark, corpus()), bits=11)) == want


@pytest.mark.parametrize("operator", [line_runs.drop_repeated_lines, jaccard_join.near_duplicate_components,
                                      repeated_passages.drop_repeated_passages, jaccard_join.keep_one_of_each])
def test_odd_and_empty_tables(spark, operator):
    assert operator(frame(spark, [])).count() == 0
    rows = operator(frame(spark, odd_rows())).count()
    assert rows == len(odd_rows()) or operator is jaccard_join.keep_one_of_each
