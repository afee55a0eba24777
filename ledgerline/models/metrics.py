"""Regression metrics on the money scale, per split."""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Poisson count with mean 1 that each 16-bit random number stands for.
_poisson = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(20)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)
_rows_a_block = 500


def regression_metrics(scored: DataFrame, label: str = "amount", prediction: str = "prediction",
                       by: str = "split") -> DataFrame:
    """Per ``by`` group: rows, mean squared error and R² (NULL when every label is equal).

    One aggregate: R² = 1 - SSE / SST with SST = n * population variance of the labels.
    """
    err = F.col(label) - F.col(prediction)
    agg = scored.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                                 F.avg(err * err).alias("mse"),
                                 F.sum(err * err).alias("_sse"),
                                 (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"))
    return agg.select(by, "rows", "mse",
                      F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def r2_intervals(scored: DataFrame, label: str = "amount", prediction: str = "prediction", by: str = "split",
                 resamples: int = 200, confidence: float = 0.95, seed: int = 42) -> DataFrame:
    """Per ``by`` group: R², and the interval that holds ``confidence`` of its values over resampled rows.

    In each resample a row counts as often as a Poisson draw with mean 1 says.  So every task can resample its own
    rows, and only the sums of each resample are exchanged.  A few rows that decide the score show as a wide interval.
    """
    y, error = F.col(label).cast("double"), F.pow(F.col(label) - F.col(prediction), 2)
    rows = scored.select(F.col(by).alias("group"), F.coalesce(error, F.lit(0.0)).alias("sse"), F.coalesce(y, F.lit(0.0)).alias("s"),
                         F.coalesce(y * y, F.lit(0.0)).alias("ss"), F.lit(1.0).alias("n"), error.isNotNull().cast("double").alias("known"))
    measures = rows.columns[1:]

    def resample(batches):
        random, totals, kind = np.random.default_rng([seed, TaskContext.get().partitionId()]), {}, None
        for batch in batches:
            groups, kind = batch["group"].dictionary_encode("encode"), batch["group"].type
            values = np.column_stack([batch[m].to_numpy() for m in measures])
            for code, group in enumerate(groups.dictionary.to_pylist()):
                some = values[groups.indices.to_numpy() == code]
                sums = totals.setdefault(group, np.zeros((resamples + 1, len(measures))))
                sums[0] += some.sum(axis=0)
                for lo in range(0, len(some), _rows_a_block):
                    block = some[lo : lo + _rows_a_block]
                    draws = np.frombuffer(random.bytes(2 * resamples * len(block)), np.uint16)
                    sums[1:] += _poisson[draws].reshape(resamples, -1) @ block
        for group, sums in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([group] * len(sums), kind), pa.array(range(len(sums)), pa.int32()), *map(pa.array, sums.T.copy())],
                                             ["group", "draw", *measures])

    schema = T.StructType([T.StructField("group", scored.schema[by].dataType), T.StructField("draw", T.IntegerType()),
                           *(T.StructField(m, T.DoubleType()) for m in measures)])
    sums = rows.mapInArrow(resample, schema).groupBy("group", "draw").agg(*(F.sum(m).alias(m) for m in measures))
    spread = F.col("ss") - F.col("s") * F.col("s") / F.col("n")
    r2 = sums.where("n > 0").select("group", "draw", F.when((spread > 0) & (F.col("known") > 0), 1 - F.col("sse") / spread).alias("r2"))
    drawn, tail = F.when(F.col("draw") > 0, F.col("r2")), (1 - confidence) / 2
    return r2.groupBy(F.col("group").alias(by)).agg(F.max(F.when(F.col("draw") == 0, F.col("r2"))).alias("r2"),
                                                    F.percentile(drawn, tail).alias("r2_low"), F.percentile(drawn, 1 - tail).alias("r2_high"))


def metrics_row(metrics: DataFrame) -> dict:
    """The per-split metrics as one dict of train_/test_ values (two rows collected)."""
    out = {}
    for r in metrics.collect():
        out[f"{r['split']}_mse"] = r["mse"]
        out[f"{r['split']}_r2"] = r["r2"]
    return out
