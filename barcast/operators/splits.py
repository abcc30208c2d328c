"""Train/test splits and backtest folds as columns, never separate frames.

Every split is a predicate on a row's position ``i`` (or sample number) and
the series' row count ``n``; a fold table has one row per (symbol, fold) and
is joined back by an equi-join on symbol with a range condition on position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.windows import chrono_cut


def _with_count(samples: DataFrame, pos: str = "sample") -> DataFrame:
    return samples.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol")))


def split_chrono(samples: DataFrame, test_size: float = 0.2, pos: str = "sample") -> DataFrame:
    """'train' for samples before the rounded cut, 'test' after; needs n >= 2."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie in (0, 1)")
    df = _with_count(samples, pos).where(F.col("_n") >= 2)
    cut = chrono_cut(F.col("_n"), test_size)
    return df.withColumn("split", F.when(F.col(pos) < cut, "train").otherwise("test")).drop("_n")


def split_ratio(clean: DataFrame, test_size: float = 0.2) -> DataFrame:
    """'train' for i < floor(n * (1 - test_size)) in double precision; no clamp."""
    train_size = 1.0 - test_size
    cut = F.floor(F.col("n").cast("double") * F.lit(train_size).cast("double"))
    return clean.withColumn("split", F.when(F.col("i") < cut, "train").otherwise("test"))


def split_cutoff(clean: DataFrame, cutoff: str = "2023-08-01") -> DataFrame:
    """'train' on or before the cutoff day (midnight), 'test' after."""
    edge = F.lit(cutoff).cast("date").cast("timestamp_ntz")
    return clean.withColumn("split", F.when(F.col("date") <= edge, "train").otherwise("test"))


def split_random(samples: DataFrame, test_size: float = 0.2, seed: int = 42,
                 pos: str = "sample") -> DataFrame:
    """Exactly ceil(n * test_size) test samples per symbol, chosen by a seeded hash.

    The choice depends only on (seed, symbol, sample), never on partitioning
    or row order.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie in (0, 1)")
    order = F.xxhash64(F.lit(seed), F.col("symbol"), F.col(pos))
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(order, F.col(pos)))
    df = _with_count(samples, pos).where(F.col("_n") >= 2)
    n_test = F.ceil(F.col("_n").cast("double") * F.lit(float(test_size)))
    return df.withColumn("split", F.when(rank <= n_test, "test").otherwise("train")).drop("_n")


def split_validation(split_samples: DataFrame, val_ratio: float = 0.1,
                     pos: str = "sample") -> DataFrame:
    """The last max(1, floor(n_train * val_ratio)) train samples become 'val'."""
    whole = Window.partitionBy("symbol")
    n_train = F.count_if(F.col("split") == "train").over(whole)
    last_train = F.max(F.when(F.col("split") == "train", F.col(pos))).over(whole)
    n_val = F.greatest(F.lit(1), F.floor(n_train.cast("double") * F.lit(float(val_ratio))))
    is_val = (F.col("split") == "train") & (F.col(pos) > last_train - n_val)
    return split_samples.withColumn("split", F.when(is_val, "val").otherwise(F.col("split")))


def sample_counts(samples: DataFrame) -> DataFrame:
    """Samples per symbol: the ``n`` every fold definition starts from."""
    return samples.groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def expanding_folds(counts: DataFrame, n_splits: int = 3, test_ratio: float = 0.2,
                    test_size: int | None = None, gap: int = 0) -> DataFrame:
    """Expanding-window folds over ``n`` samples per symbol.

    ``m = test_size`` or max(1, round(n * ratio)) half to even;
    ``step = max(1, (n - m) // (n_splits + 1))``; fold k trains on
    [0, k * step) and tests [k * step, min(k * step + m, n)). Folds with an
    empty test range are dropped. ``gap`` samples before the test range are left
    out of training, so that no train label lies in it.
    """
    n = F.col("n")
    m = (F.lit(test_size) if test_size is not None else
         F.greatest(F.lit(1), F.bround(n.cast("double") * F.lit(float(test_ratio)), 0)))
    df = counts.where(n >= 1).withColumn("_m", m.cast("bigint"))
    df = df.withColumn("_step", F.greatest(F.lit(1), F.floor((n - F.col("_m")) / (n_splits + 1)))
                       .cast("bigint"))
    df = df.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    test_start = (F.col("fold") * F.col("_step")).cast("bigint")
    out = df.select(
        "symbol", F.col("fold").cast("int").alias("fold"), F.lit(0).cast("bigint").alias("train_start"),
        F.greatest(test_start - gap, F.lit(0)).cast("bigint").alias("train_end"), test_start.alias("test_start"),
        F.least(test_start + F.col("_m"), n).cast("bigint").alias("test_end"), n.alias("n"))
    return out.where(F.col("test_end") > F.col("test_start"))


def walk_forward_folds(counts: DataFrame, n_splits: int = 3, test_ratio: float = 0.2, gap: int = 0) -> DataFrame:
    """Walk-forward folds: train ends evenly spaced between a and b.

    a = floor(n (1 - r) / (n_splits + 1)), b = floor(n (1 - r)), ends
    e_k = floor(a + (k - 1)(b - a) / (n_splits - 1)); test length floor(n r).
    From the first fold with an empty test range on, folds are dropped. The last
    ``gap`` samples before the test range are left out of training.
    """
    n = F.col("n")
    keep = 1.0 - test_ratio
    a = F.floor(n.cast("double") * F.lit(keep) / F.lit(float(n_splits + 1)))
    b = F.floor(n.cast("double") * F.lit(keep))
    df = counts.withColumn("_a", a).withColumn("_b", b).withColumn(
        "_m", F.floor(n.cast("double") * F.lit(float(test_ratio))))
    df = df.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_splits))))
    if n_splits > 1:
        end = F.floor(F.col("_a") + (F.col("fold") - 1).cast("double")
                      * (F.col("_b") - F.col("_a")) / F.lit(float(n_splits - 1)))
    else:
        end = F.col("_a")
    df = df.withColumn("train_end", end.cast("bigint"))
    df = df.withColumn("test_end", F.least(F.col("train_end") + F.col("_m"), n).cast("bigint"))
    empty = F.col("test_end") <= F.col("train_end")
    first_empty = F.min(F.when(empty, F.col("fold"))).over(Window.partitionBy("symbol"))
    df = df.withColumn("_first_empty", first_empty)
    df = df.where(F.col("_first_empty").isNull() | (F.col("fold") < F.col("_first_empty")))
    return df.select("symbol", F.col("fold").cast("int").alias("fold"),
                     F.greatest(F.col("train_end") - gap, F.lit(0)).cast("bigint").alias("train_end"),
                     F.col("train_end").alias("test_start"), "test_end", n.alias("n"))


def assign_folds(samples: DataFrame, folds: DataFrame, pos: str = "sample") -> DataFrame:
    """One row per (fold, sample) inside the fold's train or test range.

    An equi-join on symbol with a range condition: the fold table is tiny
    (n_splits rows per symbol), so the join does not multiply beyond the
    output itself.
    """
    f = folds.select("symbol", "fold", F.col("train_end").alias("_te"),
                     F.col("test_start").alias("_ts"), F.col("test_end").alias("_tx"))
    joined = samples.join(f, "symbol")
    in_train = F.col(pos) < F.col("_te")
    in_test = (F.col(pos) >= F.col("_ts")) & (F.col(pos) < F.col("_tx"))
    out = joined.where(in_train | in_test).withColumn(
        "role", F.when(in_test, "test").otherwise("train"))
    return out.drop("_te", "_ts", "_tx")


def last_fold(folds: DataFrame) -> DataFrame:
    """The highest-numbered fold of each symbol."""
    return folds.groupBy("symbol").agg(F.max_by(F.struct(*[c for c in folds.columns if c != "symbol"]),
                                                "fold").alias("f")).select("symbol", "f.*")
