"""Helpers shared by the training-data jobs."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnlens.session import run_folder

# Characters of scripts without spaces between words, each counted as a word:
# Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

# Bits in a bitmap of keys: 4 MB.
BITS = 1 << 25


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor repeats no earlier step and repeated reads see the same rows.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bitmap_place(key: Column) -> Column:
    """The bit that stands for a hash in a ``bitmap``."""
    return key.bitwiseAND(F.lit(BITS - 1))


def bitmap(hashes: Column, keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for every hash of ``keys``, to pass over most others.

    It lets every key through, and of others the more the more keys it holds,
    so what it lets through still has to be matched exactly.
    """
    places = keys.select(bitmap_place(hashes).alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
    found, bits = words.toPandas(), np.zeros(BITS // 64, dtype=np.int64)
    bits[found["word"].to_numpy(dtype=np.int64)] = found["bits"]
    return bits


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among the bitmap's keys."""
    places = hashes & (BITS - 1)
    return (bits[places >> 6] >> (places & 63)) & 1 == 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def equal_run(left: Column, right: Column) -> Column:
    """How many leading elements two arrays have in common."""
    same = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(same, False)
    return F.when(first_difference == 0, F.size(same)).otherwise(first_difference - 1).cast("int")


@F.pandas_udf(StringType())
def without_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
    """Each text without the lines whose numbers (from 0) are listed."""

    def cut(value: str | None, numbers) -> str | None:
        if value is None or numbers is None or len(numbers) == 0:
            return value
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)

    return pd.Series([cut(t, n) for t, n in zip(text, lines)], dtype=object)
