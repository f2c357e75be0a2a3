"""Model bundles: weights, vocabulary and serving settings kept together.

A bundle directory holds three datasets written through Spark, so it lives on the
same shared storage as any other table:

  ``{dir}/tensors``     (tensor, row, values array<float>) one matrix row per record
  ``{dir}/vocabulary``  (token, token_id, freq)
  ``{dir}/settings``    one JSON record: architecture, padding rule, thresholds

The weights of a network are bounded by its architecture, not by any data table, so
they are gathered once on the driver and broadcast for scoring.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.labels import HIGH_THRESHOLD, LOW_THRESHOLD

WORD_COUNT_PADDING = "word-count"
# Largest weights table gathered to the driver (rows of at most a few thousand floats).
MAX_TENSOR_ROWS = 2_000_000


def left_padding(n: int) -> str:
    return f"left-{n}"


@dataclass
class ModelBundle:
    tensors: DataFrame
    vocabulary: DataFrame
    padding: str = WORD_COUNT_PADDING
    low: float = LOW_THRESHOLD
    high: float = HIGH_THRESHOLD
    architecture: str = "main"

    def settings(self) -> dict:
        return {"architecture": self.architecture, "padding": self.padding,
                "low": float(self.low), "high": float(self.high)}

    def weight_arrays(self) -> dict[str, np.ndarray]:
        """Gather the weights as 2-D float32 arrays (size checked against a fixed bound)."""
        n = self.tensors.count()
        if n > MAX_TENSOR_ROWS:
            raise ValueError(f"weights table has {n} rows; more than a model can hold")
        rows = self.tensors.select("tensor", "row", "values").collect()
        grouped: dict[str, dict[int, list]] = {}
        for r in rows:
            grouped.setdefault(r["tensor"], {})[int(r["row"])] = r["values"]
        out = {}
        for name, by_row in grouped.items():
            out[name] = np.asarray([by_row[i] for i in sorted(by_row)], dtype=np.float32)
        return out

    def vocabulary_dict(self, max_size: int) -> dict[str, int]:
        """token -> id for the dictionary encoder; bounded by the embedding's row count."""
        n = self.vocabulary.count()
        if n > max_size:
            raise ValueError(f"vocabulary has {n} tokens but the embedding only {max_size} rows")
        return {r["token"]: int(r["token_id"]) for r in self.vocabulary.select("token", "token_id").collect()}

    def save(self, path: str, mode: str = "errorifexists") -> None:
        spark = self.tensors.sparkSession
        self.tensors.select("tensor", "row", "values").write.mode(mode).parquet(f"{path}/tensors")
        self.vocabulary.select("token", "token_id", "freq").write.mode(mode).parquet(f"{path}/vocabulary")
        spark.createDataFrame([(json.dumps(self.settings()),)], "value string") \
             .coalesce(1).write.mode(mode).text(f"{path}/settings")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        raw = spark.read.text(f"{path}/settings").first()["value"]
        s = json.loads(raw)
        return ModelBundle(tensors=spark.read.parquet(f"{path}/tensors"),
                           vocabulary=spark.read.parquet(f"{path}/vocabulary"),
                           padding=s["padding"], low=s["low"], high=s["high"],
                           architecture=s.get("architecture", "main"))


def bundle_from_tables(tensors: DataFrame, vocabulary: DataFrame, padding: str = WORD_COUNT_PADDING,
                       low: float = LOW_THRESHOLD, high: float = HIGH_THRESHOLD) -> ModelBundle:
    """A bundle over landed weights and vocabulary tables (duplicate rows are copies)."""
    return ModelBundle(tensors=tensors.dropDuplicates(["tensor", "row"]),
                       vocabulary=vocabulary.select("token", F.col("token_id").cast("int"),
                                                    F.col("freq").cast("bigint")),
                       padding=padding, low=low, high=high)


def tensors_table(spark: SparkSession, arrays: dict[str, np.ndarray]) -> DataFrame:
    """Weights as a (tensor, row, n_values, values) DataFrame."""
    records = []
    for name, arr in arrays.items():
        a = np.asarray(arr, dtype=np.float32)
        if a.ndim == 1:
            a = a.reshape(1, -1)
        for i in range(a.shape[0]):
            records.append((name, i, int(a.shape[1]), a[i].tolist()))
    pdf = pd.DataFrame(records, columns=["tensor", "row", "n_values", "values"])
    return spark.createDataFrame(pdf, "tensor string, row int, n_values int, values array<float>")
