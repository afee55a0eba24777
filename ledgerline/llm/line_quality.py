"""Quality rules: a linear-chain conditional random field labels each line content or boilerplate.

The field is fitted on lines of documents with a quality label.  A line starts with the label of
its document, but counts as the other kind where lines like it are clearly more common in documents
of that kind (see :func:`line_labels`).  So labels change within a document, and the transition weights learn how
often they do.  Viterbi decoding then labels the lines of every document, and the share of words in
content lines decides whether the document stays.  Plain counts reject the clearest cases first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import CONTINUATION_BYTES, SPACES, byte_texts, keep_rows, map_batches

SYMBOLS = b"#*$%&|<>"
SAMPLE_DOCUMENTS = 3000
# Lines of one training sequence; longer documents are cut into several.
SEQUENCE_LINES = 64
CONTENT_SHARE = 0.5
# A line leaves its document's label if lines like it are this many times as common in the other kind.
CLEARLY = 2.0
FEATURES = 16

_every = bytes(range(256))
_not_in = {name: bytes(b for b in _every if b not in kept) for name, kept in {
    "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digit": b"0123456789",
    "symbol": SYMBOLS + b"!=_~^@{}[]\\"}.items()}


def line_features(line: bytes, words: list[bytes], repeated: bool) -> int:
    """The features of a line with words, as the bits of an integer (bit 0 is always set)."""
    count = lambda kind: len(line.translate(None, _not_in[kind]))
    n, size = len(words), len(line)
    symbols, upper, lower = count("symbol"), count("upper"), count("lower")
    tests = (
        True, n <= 3, 3 < n <= 10, n > 40,
        symbols > 0.05 * n, symbols > 0.3 * n, symbols > n,
        upper > 0.3 * (upper + lower) > 0, upper > 0.7 * (upper + lower) > 0,
        count("digit") > 0.2 * size, b" | " in line, b"http" in line or b"www." in line,
        line.rstrip()[-1:] in b".?!\"'", repeated, n >= 8 and len(set(words)) < 0.4 * n, size > 25 * n)
    return sum(1 << k for k, holds in enumerate(tests) if holds)


def _feature_rows(masks: np.ndarray) -> np.ndarray:
    return (masks[:, None] >> np.arange(FEATURES) & 1).astype(float)


def text_lines(text: bytes) -> tuple[list[int], list[int], int]:
    """Feature masks and word counts of the lines with words; how many equal an earlier line."""
    seen: set[bytes] = set()
    masks, sizes, repeats = [], [], 0
    for line in text.split(b"\n"):
        if words := line.split():
            repeats += (again := line in seen)
            seen.add(line)
            masks.append(line_features(line, words, again))
            sizes.append(len(words))
    return masks, sizes, repeats


def line_labels(sample: list[tuple[int, list[int]]]) -> list[list[int]]:
    """1 for content or 0 for boilerplate, for every line of labelled documents.

    ``sample`` holds (document label, feature masks of the lines).
    """
    seen = [Counter(m for y, masks in sample if y == label for m in masks) for label in (0, 1)]
    size = [max(sum(c.values()), 1) for c in seen]
    like = {m: [(seen[y][m] + 1) / size[y] for y in (0, 1)] for m in seen[0] | seen[1]}
    return [[1 - y if like[m][1 - y] > CLEARLY * like[m][y] else y for m in masks] for y, masks in sample]


def fit_line_field(sequences: list[tuple[list[int], list[int]]], steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the field by maximum likelihood: (features x 2 labels, 2 x 2 transitions).

    ``sequences`` holds (labels, feature masks) with one of each a line; 1 is content, 0 boilerplate.
    """
    cut = [(y[k : k + SEQUENCE_LINES], m[k : k + SEQUENCE_LINES]) for y, m in sequences for k in range(0, len(m), SEQUENCE_LINES)]
    length = np.array([len(m) for _, m in cut])
    n, t = len(cut), int(length.max())
    masks, label = np.zeros((n, t), np.int64), np.zeros((n, t), np.int64)
    for i, (y, m) in enumerate(cut):
        label[i, : len(m)], masks[i, : len(m)] = y, m
    valid = np.arange(t) < length[:, None]
    kinds, which = np.unique(masks, return_inverse=True)
    which, rows = which.reshape(n, t), _feature_rows(kinds)
    total = valid.sum()

    def by_kind(weight: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(which.ravel(), weight[..., y].ravel(), len(kinds)) for y in (0, 1)], 1)

    observed = np.eye(2)[label] * valid[..., None]
    pairs = np.einsum("ntj,ntk->jk", observed[:, :-1], observed[:, 1:])
    goal = rows.T @ by_kind(observed)
    w, v = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (w, v)]
    for step in range(1, steps + 1):
        score = rows @ w
        emit, move = np.exp(score - score.max(1, keepdims=True))[which], np.exp(v)
        forward, backward = np.zeros((n, t, 2)), np.ones((n, t, 2))
        for k in range(t):
            forward[:, k] = (forward[:, k - 1] @ move if k else 1) * emit[:, k]
            forward[:, k] /= forward[:, k].sum(1, keepdims=True)
        for k in range(t - 2, -1, -1):
            ahead = (backward[:, k + 1] * emit[:, k + 1]) @ move.T
            backward[:, k] = np.where(valid[:, k + 1, None], ahead / ahead.sum(1, keepdims=True), 1)
        expected = forward * backward
        expected *= valid[..., None] / expected.sum(2, keepdims=True)
        joint = forward[:, :-1, :, None] * move * (emit * backward)[:, 1:, None, :]
        joint *= valid[:, 1:, None, None] / joint.sum((2, 3), keepdims=True)
        for x, grad, (m1, m2) in zip((w, v), ((goal - rows.T @ by_kind(expected)) / total - 1e-3 * w,
                                             (pairs - joint.sum((0, 1))) / total - 1e-3 * v), moments, strict=True):
            m1 += 0.1 * (grad - m1)
            m2 += 0.01 * (grad**2 - m2)
            x += 0.1 * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.99**step)) + 1e-8)
    return w, v


def content_words(masks: list[int], sizes: list[int], emit: dict[int, tuple[float, float]],
                  weights: np.ndarray, moves: list[list[float]]) -> int:
    """Words in the lines that Viterbi decoding labels as content."""
    if not masks:
        return 0
    (m00, m01), (m10, m11) = moves
    a = b = 0.0
    back = []
    for k, mask in enumerate(masks):
        if (s := emit.get(mask)) is None:
            s = emit[mask] = tuple((_feature_rows(np.array([mask])) @ weights)[0].tolist())
        if k:
            from0, from1 = a + m00 < b + m10, a + m01 < b + m11
            back.append((from0, from1))
            a, b = (b + m10 if from0 else a + m00), (b + m11 if from1 else a + m01)
        a, b = a + s[0], b + s[1]
    label, total = int(b >= a), 0
    for k in range(len(masks) - 1, -1, -1):
        total += sizes[k] * label
        label = int(back[k - 1][label]) if k else 0
    return total


def repeated_words(words: list[bytes]) -> int:
    """Words in 3-word windows that the text holds twice or more."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    _, which, count = np.unique(window, return_inverse=True, return_counts=True)
    again = count[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def labelled_lines(docs: DataFrame, labels: DataFrame) -> list[tuple[int, list[int]]]:
    """Line features of at most SAMPLE_DOCUMENTS labelled documents, picked by a hash of the id.

    A document labelled twice counts as poor if either label says so.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    found = map_batches(rows, lambda b: [[b["quality"], [text_lines(t)[0] for t in byte_texts(b["text"])]]],
                        "quality int, masks array<int>").collect()
    return sorted((int(r.quality > 0), r.masks) for r in found if r.masks)


def text_judge(docs: DataFrame, labels: DataFrame) -> Callable[[bytes], tuple]:
    """A function from a text to its counts, content share, plain failure and verdict.

    If the labels do not hold both kinds of documents, there is nothing to learn and the plain
    rules decide alone.
    """
    sample = labelled_lines(docs, labels)
    learned = len({y for y, _ in sample}) == 2
    weights, moves = (fit_line_field([(y, s[1]) for y, s in zip(line_labels(sample), sample, strict=True)]) if learned
                      else (np.zeros((FEATURES, 2)), np.zeros((2, 2))))
    moves = moves.tolist()
    emit: dict[int, tuple[float, float]] = {}

    def judge(text: bytes) -> tuple:
        words = text.split()
        masks, sizes, repeated_lines = text_lines(text)
        n, again = len(words), repeated_words(words)
        failed = n < 50 or 100 * again > 50 * n
        content = content_words(masks, sizes, emit, weights, moves) if learned else n
        return (n, len(text.translate(None, CONTINUATION_BYTES + SPACES)), sum(text.count(bytes([s])) for s in SYMBOLS),
                repeated_lines, again, content / max(n, 1), failed, not failed and content >= CONTENT_SHARE * n)

    return judge


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row: word and line counts, whether the plain rules reject it, and the verdict ``kept``.

    A NULL or empty text has no words and fails.  Rows that are equal get equal results.
    """
    judge = text_judge(docs, labels)

    def run(batch):
        out = [judge(text) for text in byte_texts(batch["text"])]
        yield [batch["doc_id"], *(list(c) for c in zip(*out, strict=True))] if out else [[]] * 9

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                       "n_repeat_words long, content_share double, base_failed boolean, kept boolean")


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps."""
    judge = text_judge(docs, labels)
    return keep_rows(docs, lambda texts: [judge(t)[-1] for t in texts])
