"""Deterministic holdout and k-fold splits with exact sizes, independent of row order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, concat_ws, expr, row_number

from tabwright.functions.draws import SEED, uniform
from tabwright.operators.ordering import (
    bucket_offsets,
    rank_by_sort_key,
    with_random_row_number,
    with_random_sort_key,
)
from tabwright.operators.skew import constant_join_key
from tabwright.runtime import (
    collect_bounded,
    create_local_df,
    repartition_and_checkpoint,
)

MAX_CLASSES = 10_000

QuotaRule = Callable[[dict, Fraction], dict]


def count_rows_by_class(df: DataFrame, label: str) -> dict:
    """Return the row count of each non-null class, sorted by class."""
    counts = df.filter(col(label).isNotNull()).groupBy(label).count()
    return dict(sorted(collect_bounded(counts, MAX_CLASSES, f"classes in {label}")))


def count_classes_by_split(train: DataFrame) -> tuple[list, dict[int, list[int]]]:
    """Return the sorted distinct ``label`` values and, for each ``split``, their row counts in that order."""
    counts = collect_bounded(
        train.groupBy("split", "label").count(), MAX_CLASSES, "pairs of split and class"
    )
    classes = sorted({row.label for row in counts})
    sizes = {}
    for split, label, size in sorted(counts):
        sizes.setdefault(split, [0] * len(classes))[classes.index(label)] = size
    return classes, sizes


def proportional_quotas(sizes: dict, share: Fraction) -> dict:
    """Round the total quota up and allocate it by the largest remainder method. Ties go to the smallest label."""
    n_rows = sum(sizes.values())
    total_quota = math.ceil(n_rows * share)
    quotas = {name: total_quota * size // n_rows for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(total_quota * sizes[name] % n_rows), name)
    )
    for name in by_remainder[: total_quota - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def ceiling_quotas(sizes: dict, share: Fraction) -> dict:
    """Round each class's quota up independently so that every class appears in the test set."""
    return {name: math.ceil(size * share) for name, size in sizes.items()}


def stratified_sample(train: DataFrame, max_rows: int, seed: int = SEED) -> DataFrame:
    """Sample up to ``max_rows`` rows per ``split``, keyed on ``id`` and stratified by ``label``.

    A class whose quota rounds to zero still gets one row. Rows are pre-filtered on their random
    value before the shuffle, so the cost after the scan does not grow with the table size.
    """
    (classes, sizes), quota_rows = count_classes_by_split(train), []
    for split, counts in sizes.items():
        class_sizes = {name: size for name, size in zip(classes, counts) if size}
        for name, quota in proportional_quotas(
            class_sizes, min(Fraction(max_rows, sum(counts)), 1)
        ).items():
            quota_rows.append(
                (
                    split,
                    name,
                    max(quota, 1),
                    (quota + 8 * math.sqrt(quota) + 50) / class_sizes[name],
                )
            )
    schema = train.selectExpr(
        "split", "label", "0L AS _quota", "0D AS _chance"
    ).schema.toNullable()
    randomized = train.withColumn("_draw", uniform("id", purpose="training", seed=seed))
    joined = randomized.join(
        broadcast(create_local_df(train.sparkSession, quota_rows, schema)),
        ["split", "label"],
    )
    rank = row_number().over(
        Window.partitionBy("split", "label").orderBy("_draw", "id")
    )
    return (
        joined.filter("_draw < _chance")
        .withColumn("_place", rank)
        .filter("_place <= _quota")
        .select(*train.columns)
    )


def stratified_holdout(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = 0.2,
    quota_rule: QuotaRule = proportional_quotas,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled rows, with ``is_test`` true for exactly ``class_test_rows`` rows per class.

    Avoids sorting or shuffling the full table: bucket counts locate each class's cutoff (the random
    sort key of its last test row), and each row's sort key is then compared with that cutoff.
    """
    quotas = quota_rule(count_rows_by_class(df, label), Fraction(str(test_fraction)))
    schema = df.select(label).schema.toNullable().add("class_test_rows", "long")
    keyed = with_random_sort_key(df, key, "split", seed)
    boundaries = (
        bucket_offsets(keyed, [label])
        .join(
            broadcast(create_local_df(df.sparkSession, quotas.items(), schema)), label
        )
        .filter("class_test_rows > _before AND class_test_rows <= _before + _rows")
    )
    # Safe to broadcast and collect: each class has at most one boundary bucket and one cutoff key.
    cutoff_df = rank_by_sort_key(keyed, broadcast(boundaries), [label]).filter(
        "place = class_test_rows"
    )
    cutoff_keys = dict(cutoff_df.select(label, "_ticket").collect())
    cutoffs = [
        (name, quota, cutoff_keys.get(name, "")) for name, quota in quotas.items()
    ]
    return (
        keyed.join(
            broadcast(
                create_local_df(df.sparkSession, cutoffs, schema.add("_last", "string"))
            ),
            label,
        )
        .withColumn("is_test", expr("_ticket <= _last"))
        .select(*df.columns, "is_test", "class_test_rows")
    )


def random_holdout(
    df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Return all rows, with ``is_test`` true for ``test_fraction`` of them, rounded up."""
    holdout = stratified_holdout(
        df.withColumn("_all", constant_join_key()),
        key,
        "_all",
        test_fraction,
        seed=seed,
    )
    return holdout.drop("_all", "class_test_rows")


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into train and test sets on its ``is_test`` column."""
    return df.filter("NOT is_test").drop("is_test"), df.filter("is_test").drop(
        "is_test"
    )


def assign_stratified_folds(
    df: DataFrame,
    key: str,
    label: str,
    folds: int,
    purpose: str = "fold",
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled rows with a 0-based ``fold``, assigned round-robin in random order per group and class."""
    numbered = with_random_row_number(
        df.filter(col(label).isNotNull()), key, [*by, label], purpose, seed
    )
    return numbered.withColumn("fold", expr(f"int((place - 1) % {folds})")).drop(
        "place"
    )


def assign_repeated_folds(
    df: DataFrame, key: str, label: str, folds: int, repeats: int, seed: int = SEED
) -> DataFrame:
    """Apply ``assign_stratified_folds`` once per ``repeat_no``, each time with an independent random order."""
    replicated = df.withColumn(
        "repeat_no", expr(f"explode(sequence(0, {repeats - 1}))")
    )
    keyed = replicated.withColumn("_draw", concat_ws(":", "repeat_no", key))
    return assign_stratified_folds(
        keyed, "_draw", label, folds, "repeat", ["repeat_no"], seed
    ).drop("_draw")


def build_kfold_splits(
    df: DataFrame,
    key: str,
    label: str,
    folds: int,
    purpose: str = "fold",
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Run ``assign_stratified_folds``, checkpoint the result and expand it with ``expand_folds``."""
    folds_df = assign_stratified_folds(df, key, label, folds, purpose, by, seed)
    return expand_folds(
        repartition_and_checkpoint(folds_df, key, df.count() * folds), folds
    )


def build_repeated_kfold_splits(
    df: DataFrame, key: str, label: str, folds: int, repeats: int, seed: int = SEED
) -> DataFrame:
    """Union ``repeats`` independently randomized runs of ``build_kfold_splits``, numbering splits consecutively."""
    purposes = ["fold", *[f"fold {repeat}" for repeat in range(1, repeats)]]
    runs = [
        build_kfold_splits(df, key, label, folds, purpose, seed=seed)
        for purpose in purposes
    ]
    renumbered = [
        run.withColumn("split", col("split") + repeat * folds)
        for repeat, run in enumerate(runs)
    ]
    return reduce(DataFrame.union, renumbered)


def expand_folds(df: DataFrame, folds: int) -> DataFrame:
    """Replicate the rows once per fold, numbering each copy by ``split`` and flagging that fold as ``is_test``.

    Grouping by ``split`` lets a single query plan fit and score all folds.
    """
    replicated = df.withColumn("split", expr(f"explode(sequence(0, {folds - 1}))"))
    return replicated.withColumn("is_test", expr("fold = split")).drop("fold")
