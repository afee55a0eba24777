"""Operators that judge, label, encode, deal out or mix single documents."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (
    decontaminate,
    hash_shards,
    language_id,
    line_quality,
    personal_data,
    queries,
    source_mix,
    token_files,
)
from ledgerline.llm.queries import default_tokenizer
from ledgerline.llm.text import SLICE_BYTES, keep_rows, slices
from tests.llm.support import SCHEMA, WORD, corpus, frame, odd_rows, prose


def test_tokens_survive_a_round_trip(spark, scratch):
    path = os.path.join(scratch, "tokens")
    end = "<|endoftext|>"
    rows = [*corpus(), (40, f"one {end} two\n{end}three, a{end}. {end}", None, None, None), (41, f"{end}  {end} \n", None, None, None)]
    token_files.write_token_files(frame(spark, rows), path, default_tokenizer(), files=4)
    plain, start = Tokenizer.from_file(default_tokenizer()), 0
    read = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    checks = {r.doc_id: r.ids_crc32 for r in token_files.token_checksums(token_files.read_tokens(spark, path)).collect()}
    assert read[40].tokens.count(plain.token_to_id(end)) == 4
    for doc, text, *_ in sorted(rows):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (read[doc].start, read[doc].n_tokens, read[doc].tokens) == (start, len(ids), ids)
        assert checks[doc] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert [r.doc_id for r in token_files.read_tokens(spark, path, 3, 4).select("doc_id").sort("doc_id").collect()] == [3, 4]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_of_odd_and_empty_tables(spark, scratch, encoding):
    for name, rows in (("odd", odd_rows()), ("none", [])):
        path = os.path.join(scratch, name)
        token_files.write_token_files(frame(spark, rows), path, default_tokenizer(), encoding=encoding, files=3)
        found = sorted((r.start, r.n_tokens) for r in token_files.read_tokens(spark, path).collect())
        assert len(found) == len(rows)
        assert all(a + n == b for (a, n), (b, _) in zip(found, found[1:], strict=False))


def test_mix_meets_targets_and_permutes_blocks(spark):
    rows = [(k, prose(k, 50 + 37 * k % 400), None, None if k % 7 == 0 else f"s{k % 7 % 4}", None) for k in range(200)]
    documents, mix = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA), block_words=16, shard_blocks=100)
    found = source_mix.words_taken(documents, mix).collect()
    assert sorted(r.doc_id for r in found) == list(range(200))
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
        assert own[0].target <= 3 * own[0].source_size
    assert all(r.taken <= 3 * r.size and r.size == len(WORD.findall(rows[r.doc_id][1])) for r in found)
    again = source_mix.words_taken(*source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), block_words=16, shard_blocks=100))
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    texts = source_mix.mixed_documents(spark.createDataFrame(rows, SCHEMA), mix).collect()
    assert sum(len(WORD.findall(r.text)) for r in texts) == sum(r.taken for r in found)
    for n in (1, 2, 7, 1000):
        assert sorted(source_mix.permuted(np.arange(n), n, 5)) == list(range(n))


def test_targets_are_capped_and_reshared():
    target = source_mix.target_sizes({"a": 100, "b": 10, None: 1000, "c": 0})
    assert target["b"] == 30 and target["c"] == 0 and sum(target.values()) == pytest.approx(1110)
    assert all(target[s] <= 3 * n for s, n in {"a": 100, None: 1000}.items())


@pytest.mark.parametrize("words,block", [(120, 256), (300, 256), (1000, 7), (512, 256)])
def test_small_sources_meet_their_targets_to_the_word(spark, words, block):
    rows = [(10 * s + k, prose(10 * s + k, words // 4), "en", f"s{s}", 1) for s in range(6) for k in range(4)]
    documents, mix = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA), block_words=block, shard_blocks=5)
    taken, target = Counter(), {}
    for r in source_mix.words_taken(documents, mix).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert taken == {s: round(t) for s, t in target.items()} and len(taken) == 6


def test_repeated_rows_and_a_text_under_two_sources_count_each_time(spark):
    text = prose(1, 300)
    rows = [(1, text, "en", "a", 1)] * 5 + [(2, text, "en", s, 1) for s in ("b", "c", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    documents, mix = source_mix.mix_sources(docs, block_words=16)
    found = source_mix.words_taken(documents, mix).collect()
    assert len(found) == 8 and {r.source_size for r in found if r.source == "a"} == {1500}
    written = Counter()
    for r in source_mix.mixed_documents(docs, mix).collect():
        written[r.source] += len(r.text.split())
    taken = Counter()
    for r in found:
        taken[r.source] += r.taken
    assert written == taken


def test_mix_of_odd_and_empty_tables(spark):
    documents, mix = source_mix.mix_sources(frame(spark, odd_rows()), block_words=8)
    assert source_mix.words_taken(documents, mix).count() == len(odd_rows())
    documents, mix = source_mix.mix_sources(frame(spark, []))
    assert source_mix.words_taken(documents, mix).count() == mix.count() == 0


def test_shards_fit_their_limit(spark):
    docs = frame(spark, odd_rows())
    directory = hash_shards.build_directory(docs, max_bytes=3000)
    rows = hash_shards.assign_shards(docs, directory).groupBy("shard").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size"), F.countDistinct("doc_id", "text").alias("n")).collect()
    assert {r.shard: r.size for r in rows} == {k: directory.size[k] for k in {r.shard for r in rows}}
    assert len(rows) > 5 and all(r.size <= 3000 or r.n <= 1 for r in rows)
    assert hash_shards.assign_shards(frame(spark, []), hash_shards.build_directory(frame(spark, []))).count() == 0


def test_documents_come_back_from_shard_files(spark, scratch):
    for name, rows in (("odd", odd_rows()), ("none", [])):
        source = os.path.join(scratch, name)
        docs = frame(spark, rows)
        docs.write.parquet(f"{source}/documents.parquet")
        directory = hash_shards.build_directory(docs, max_bytes=3000)
        hash_shards.write_shards(docs, directory, f"{source}/shards")
        read = hash_shards.read_shards(spark, f"{source}/shards", docs.schema)
        assert Counter(read.collect()) == Counter(hash_shards.assign_shards(docs, directory).collect())
        found = queries.sharding(spark, source)
        assert Counter(r.doc_id for r in found.collect()) == Counter(r[0] for r in rows)
        assert all("/shard=" in f for f in found.inputFiles())
        assert bool(found.inputFiles()) == bool(rows)


def test_personal_data_plain_and_disguised(spark):
    text = ("Write to a.b@mail.example.org, c.d [at] mail (dot) example (dot) org or е.f@example.org; "
            "call +1 (555) 010-0199 or +one five five five zero one zero zero one nine nine. "
            "From 10.0.0.255, not 10.0.0.256. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. We met at noon.")
    rows = [(1, text), (2, None), (3, ""), (4, "1" * 50_000 + "@" * 50_000), (None, "plain words at home")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    place = lambda s: tuple(int(x) for x in s.split(":")[1:])
    spans = [(s.split(":")[0], text[slice(*place(s))]) for s in found[1].spans.split(",")]
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (2, 1, 1, 1)
    assert ("email", "c.d [at] mail (dot) example (dot) org") in spans and ("ip", "10.0.0.255") in spans
    assert ("phone", "+one five five five zero one zero zero one nine nine") in spans
    assert set(found[1].base_spans.split(",")) <= set(found[1].spans.split(","))
    assert {found[k].spans for k in (2, 3, 4, None)} == {""}


@pytest.mark.parametrize(("kind", "disguised"), [  # made up for the test
    ("phone", "+1 555 five 1 0 zero 1 9 9"), ("phone", "+1 (five) 55-010-019 nine"), ("phone", "+1 555 \u043ene 10 0199"),
    ("phone", "+\uff11 555 \u043ene zero 10 0199"), ("email", "a.b [\u0430t] mail (d\u043et) example.org"), ("email", "a.b \uff08at\uff09 mail.ex\u0430mple.org")])
def test_disguises_are_found_together(kind, disguised):
    text = f"We met at one, \u017fix 5 \u017fix. Write: {disguised}, or not."
    found = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in found] == [(kind, disguised)]


@pytest.mark.parametrize(("kind", "disguised"), [  # made up for the test
    ("email", "john[@]mail[.]com"), ("ip", "10[.]0[.]0[.]255"), ("email", "\U0001d423\U0001d428\U0001d421\U0001d427@mail.com"),
    ("email", "jo\u200bhn@ma\u200bil.com"), ("email", "\u0391\u0392\u0395@mail.com"), ("phone", "+1 4O5 555 O1O3"),
    ("phone", "+\u0664\u0664 20 7946 0958"), ("ip", "1O.0.0.\uff11")])
def test_signs_styles_and_invisible_characters(kind, disguised):
    for text in (f"Write: {disguised} or not.", f"\u200b{disguised}\u200b"):
        found = personal_data.disguised_spans(text, personal_data.plain_spans(text))
        assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in found] == [(kind, disguised)]


def test_partly_disguised_address_is_reported_beside_its_plain_part():
    text = "to j\u043ehn@mail.com"  # made up for the test
    plain = personal_data.plain_spans(text)
    assert [text[a:b] for _, a, b in plain] == ["hn@mail.com"]
    assert [text[a:b] for _, a, b in personal_data.disguised_spans(text, plain)] == ["j\u043ehn@mail.com"]
    for clean in ("a\u200b b@mail.com\u200b", "\u00e9t\u00e9 b@mail.com", "10\u00b2 and 3O b@mail.com"):
        assert personal_data.disguised_spans(clean, personal_data.plain_spans(clean)) == []


def test_plain_spans_equal_the_patterns():
    """Random texts of the characters that matter, against the plain patterns applied one by one."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and personal_data.passes_luhn(digits(t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15))
    r, seen = random.Random(5), Counter()
    for _ in range(20_000):
        text = "".join(r.choice(r.choice(("0123456789", "0123456789", " .-+()", "ab@."))) for _ in range(r.randint(0, 40)))
        expected = [(k, *m.span()) for k, (pattern, holds) in enumerate(rules) for m in re.finditer(pattern, text) if holds(m[0])]
        assert personal_data.plain_spans(text) == expected
        seen.update(k for k, *_ in expected)
    assert len(seen) == 4


def test_viterbi_finds_the_best_labelling():
    r = np.random.default_rng(1)
    for _ in range(200):
        masks, sizes = r.integers(1, 1 << line_quality.FEATURES, 7).tolist(), r.integers(1, 99, 7).tolist()
        weights, moves = r.normal(size=(line_quality.FEATURES, 2)), r.normal(size=(2, 2))
        line = [[sum(weights[k, y] for k in range(line_quality.FEATURES) if m >> k & 1) for y in (0, 1)] for m in masks]
        score = lambda ys, line=line, moves=moves: sum(e[y] for e, y in zip(line, ys, strict=True)) + sum(moves[a, b] for a, b in itertools.pairwise(ys))
        best = max(itertools.product((0, 1), repeat=len(masks)), key=score)
        assert line_quality.content_words(masks, sizes, {}, weights, moves.tolist()) == sum(n * y for n, y in zip(sizes, best, strict=True))


def test_menu_above_an_article_is_its_boilerplate(spark):
    menu = lambda k: "\n".join(" | ".join(prose(k * 10 + j, 12).split()) for j in range(8))
    article = lambda k: "\n".join(line + "." for line in prose(k, 120).split("\n"))
    texts = [article(k) if k % 3 else menu(k) + "\n" + article(k).split("\n")[0] for k in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, menu(60) + "\n" + article(61))], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(60)], "doc_id long, quality int")
    page = line_quality.judge_quality(docs, labels).where("doc_id = 60").first()
    words = len(article(61).split())
    assert page.content_share == words / page.n_words and 0 < page.content_share < 1


def test_lines_like_those_of_the_other_kind_change_sides():
    assert line_quality.line_labels([(1, [1, 1, 1, 3]), (0, [3, 3, 3, 1])]) == [[1, 1, 1, 1], [0, 0, 0, 0]]
    assert line_quality.line_labels([(1, [1] * 9), (0, [3] * 9 + [1])]) == [[1] * 9, [0] * 9 + [1]]


def test_quality_learns_boilerplate(spark):
    menu = lambda k: "\n".join(" | ".join(prose(k * 10 + j, 12).split()) for j in range(8))
    rows = [(k, prose(k, 120) if k % 2 else menu(k), None, None, None) for k in range(60)] + [(99, None, None, None, None), (None, "short", None, None, None)]
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(30)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in line_quality.judge_quality(docs, labels).collect()}
    assert all(found[k].kept == bool(k % 2) for k in range(30, 60))
    assert found[99].base_failed and found[None].base_failed and found[99].n_words == 0
    assert line_quality.keep_quality(docs, labels).columns == docs.columns
    assert line_quality.judge_quality(docs, labels.limit(0)).where("kept").count() == sum(not r.base_failed for r in found.values())
    assert line_quality.repeated_words(b"a b c x a b c a b".split()) == 6


def edit_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for k, c in enumerate(item, 1):
        new = [k]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_items_with_edits_are_found(spark):
    r = random.Random(3)
    for _ in range(200):
        item, text = ("".join(r.choice("ab ") for _ in range(n)) for n in (r.randint(1, 12), r.randint(0, 30)))
        assert decontaminate.best_match(item, text)[0] == edit_distance(item, text)
    item = prose(50, 40).replace("\n", " ")
    edited = item[:30] + "#" + item[31:90] + item[92:]
    rows = [(1, prose(51, 60) + " " + item.upper()), (2, "x" + edited + "y"), (3, prose(52, 90)), (4, None), (5, item[:100]), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, ""), (10, "short one")], "item_id long, text string")
    found = sorted(((r.doc_id or 0, r.item_id, r.distance) for r in decontaminate.find_contamination(docs, items).collect()))
    assert found == [(0, 7, 0), (1, 7, 0), (2, 7, 3)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [3, 4, 5]
    assert decontaminate.find_contamination(docs, items.limit(0)).count() == 0


def test_copies_do_not_fill_the_training_sample(spark):
    rows = [(f"text {k} " + "abcdefghij"[k % 10] * (k // 10 + 1), "l0") for k in range(500)] + [("the same again", lang) for lang in ("l0", "l1") for _ in range(900)]
    languages, x, y = language_id.training_sample(spark.createDataFrame(rows, "text string, lang string"))
    assert languages == ["l0", "l1"] and len(x) == len(y)
    assert np.bincount(y).tolist() == [language_id.SAMPLE_PER_LANGUAGE, 1]


def test_short_items_stand_between_any_signs():
    items = ("short one",)
    found = lambda text: decontaminate.find_items(text, items, decontaminate.piece_scanner(items))
    for text in ("short one", "a short one.", 'the "short one", it said', "(short one)", "short ones, then a short one!"):
        assert found(text) == {0: (0, text.rindex("short one") + 9)}
    assert not any(map(found, ("short ones", "ashort one", "2short one", "short one2", "short, one")))


@pytest.mark.parametrize("languages", [1, 3, 9])
def test_languages_of_held_out_texts(spark, languages):
    rows = [(k, prose(1000 * (k % languages) + 1, 5 + k % 60)[k % 5 :], f"l{k % languages}") for k in range(40 * languages)]
    rows += [(k, text, None) for k, text in ((-1, None), (-2, ""), (-3, "12 !"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") % 4 != 2).collect()}
    held = [r for r in rows if r[0] >= 0 and r[0] % 4 == 2]
    assert sum(found[d].lang_pred == lang for d, _, lang in held) >= 0.9 * len(held)
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (-1, -2, -3))
    assert {r.lang_pred for r in language_id.identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_texts_are_judged_in_parts_of_bounded_size(spark):
    docs = spark.range(0, 100, 1, 1).selectExpr("id AS doc_id", "CASE WHEN id <> 7 THEN repeat('word ', 20000) END AS text")
    kept = keep_rows(docs, lambda texts: [sum(map(len, texts)) <= SLICE_BYTES + 100_000] * len(texts))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(100))


def test_slices_cover_a_batch_in_order():
    texts = ["a" * 5, None, "b" * 30, "", "c", "d" * 9, None]
    batch = pa.record_batch({"text": pa.array(texts)})
    parts = [p["text"].to_pylist() for p in slices(batch, 10)]
    assert sum(parts, []) == texts and len(parts) > 2
    assert [len(p) for p in slices(batch.slice(0, 0))] == [0]
