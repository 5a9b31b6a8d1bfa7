"""Extract fixed-width feature vectors from logged JSON states, using a caller-supplied mapping per game."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tabwright.functions.scalar import finite_or_null

StateFeature = Callable[[Column], Column]


def json_number(key: str) -> StateFeature:
    """Return an extractor for the finite JSON number at a top-level key. Numeric strings yield null."""

    def extract(state: Column) -> Column:
        value_type = schema_of_variant(try_variant_get(state, f'$["{key}"]', "variant"))
        is_number = substring_index(value_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
        return when(
            is_number, finite_or_null(try_variant_get(state, f'$["{key}"]', "double"))
        )

    return extract


def json_list_length(key: str) -> StateFeature:
    """Return an extractor for the length of the JSON array at a top-level key."""
    return lambda state: array_size(
        try_variant_get(state, f'$["{key}"]', "array<variant>")
    )


def with_state_features(
    df: DataFrame,
    mappings: Mapping[str, Sequence[StateFeature]],
    game_col: str = "game",
    json_col: str = "state_json",
) -> DataFrame:
    """Add ``has_state`` and double columns ``f1``, ``f2``, ..., up to the length of the longest mapping.

    A feature is any function of the state as a ``variant`` column. ``has_state`` is true if ``json_col``
    holds exactly one JSON object. Features are null if it does not, or if the game has no mapping.
    Duplicate keys resolve to the last value. Spark supports this only through a session config, so
    this function enables ``spark.sql.variant.allowDuplicateKeys`` as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content. Detect it by wrapping the JSON in an array that ends with a sentinel.
    sentinel = xxhash64(json_col)
    wrapped = try_parse_json(
        concat(lit("["), json_col, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_object = col(json_col).rlike(r"\A\s*\{") & (
        try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    )
    parsed = df.withColumn("_sealed", wrapped).withColumn(
        "_state", when(is_single_object, try_variant_get("_sealed", "$[0]", "variant"))
    )
    state, features = col("_state"), {}
    for i in range(max(map(len, mappings.values()))):
        cases = [
            when(col(game_col) == game, funcs[i](state))
            for game, funcs in mappings.items()
            if i < len(funcs)
        ]
        features[f"f{i + 1}"] = when(state.isNotNull(), coalesce(*cases).cast("double"))
    return parsed.withColumns({"has_state": state.isNotNull(), **features}).drop(
        "_sealed", "_state"
    )
