"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One linear classifier per bit, over counts of byte
n-grams, predicts that bit for a text; the language whose codeword costs the least logistic loss,
each bit weighted by how well its classifier did in training, is the answer.  When the two best
codewords are almost equally good, the prediction is marked as ambiguous.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import byte_texts, map_batches

SAMPLE_PER_LANGUAGE = 400
BUCKETS = 4096
AMBIGUOUS = 0.6
UNKNOWN = "und"

# Letters keep their (lower) case value; every other ASCII byte becomes a space.
_letters = bytes((b | 32 if chr(b).isalpha() else 32) if b < 128 else b for b in range(256))
_step = 1 << 20


def ngram_shares(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte 1-, 2- and 3-grams, letters only, repeated spaces as one."""
    a = np.frombuffer(b" " + b" ".join(text.translate(_letters).split()) + b" ", np.uint8)
    counts = np.zeros(BUCKETS)
    for lo in range(0, len(a), _step):
        x = a[lo : lo + _step + 2].astype(np.uint32)
        two = x[:-1] * np.uint32(257) + x[1:] * np.uint32(7919) + np.uint32(31)
        for h in (x * np.uint32(2654435761), two * np.uint32(2654435761),
                  (two[:-1] * np.uint32(31337) + x[2:] * np.uint32(104729)) * np.uint32(2246822519)):
            counts += np.bincount(h >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1))


def codewords(languages: int) -> np.ndarray:
    """One row of -1/+1 bits per language: all distinct splits up to 6 languages, else random ones."""
    if languages <= 6:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1)][1:]
        return np.array(splits or [(1,)], float).T
    bits = max(24, 8 * int(np.ceil(np.log2(languages))))
    rng, best = np.random.default_rng(11), None
    for _ in range(50):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        apart = (code @ code.T - 2 * bits * np.eye(languages)).max()
        if best is None or apart < best[0]:
            best = apart, code
    return best[1]


def fit_codes(x: np.ndarray, y: np.ndarray, code: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Classifier weights (BUCKETS + 1 x bits) by logistic regression, and the weight of each bit."""
    x = np.hstack([x, np.ones((len(x), 1))])
    goal, share = code[y], 1 / np.bincount(y, minlength=len(code))[y][:, None]
    share = share / share.sum()
    w, speed = np.zeros((x.shape[1], code.shape[1])), 0.0
    for _ in range(steps):
        margin = goal * (x @ w)
        grad = x.T @ (share * goal / (1 + np.exp(np.clip(margin, -30, 30)))) - 1e-5 * w
        speed = 0.9 * speed + 20 * grad
        w += speed
    right = (share * (goal * (x @ w) > 0)).sum(0)
    return w, np.maximum(right - 0.5, 1e-3) / np.maximum(right - 0.5, 1e-3).sum()


def training_sample(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, and features and language numbers of at most SAMPLE_PER_LANGUAGE texts of each.

    Those are the first distinct texts in the order of a hash, so copies of a text weigh no more than one.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("place"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("place"))  # Spark cuts each task's rows to the limit first
    first = rows.select("lang", "place").distinct().withColumn("k", place).where(F.col("k") <= SAMPLE_PER_LANGUAGE).drop("k")
    picked = rows.join(F.broadcast(first), ["lang", "place"]).dropDuplicates(["lang", "place"])
    found = map_batches(picked, lambda b: [[b["lang"], [ngram_shares(t).astype("<f4").tobytes() for t in byte_texts(b["text"])]]],
                        "lang string, shares binary").collect()
    languages = sorted({r.lang for r in found})
    found.sort(key=lambda r: (r.lang, bytes(r.shares)))
    return (languages, np.array([np.frombuffer(r.shares, "<f4") for r in found], float).reshape(-1, BUCKETS),
            np.array([languages.index(r.lang) for r in found], int))


def identify_languages(docs: DataFrame, learn: Column) -> DataFrame:
    """Predict the language of every row from its text, learning from the rows where ``learn`` holds.

    ``score`` is the share of the best codeword among all, from 0 to 1; ``ambiguous`` marks scores
    below AMBIGUOUS.  A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if there is nothing to learn from.
    """
    languages, x, y = training_sample(docs.where(learn))
    code = codewords(len(languages)) if languages else np.ones((1, 1))
    weights, trust = fit_codes(x, y, code) if languages else (np.zeros((BUCKETS + 1, 1)), np.ones(1))

    def predict(batch):
        langs, scores = [], []
        for raw, text in zip(byte_texts(batch["text"]), batch["text"].to_pylist(), strict=True):
            if not languages or not any(map(str.isalpha, text or "")):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            bits = ngram_shares(raw) @ weights[:-1] + weights[-1]
            loss = np.logaddexp(0, -code * bits) @ trust
            odds = np.exp((loss.min() - loss) * code.shape[1])
            langs.append(languages[int(loss.argmin())])
            scores.append(float(1 / odds.sum()))
        yield [batch["doc_id"], langs, scores, [s < AMBIGUOUS for s in scores]]

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), predict,
                       "doc_id long, lang_pred string, score double, ambiguous boolean")
