"""Per-group principal component analysis (PCA), using covariance matrices accumulated block by block.

Values are mean-centred in Spark. A Gram matrix is then computed for each block of a group's observations, and a final
step sums the matrices as they stream in and runs an eigendecomposition. That step holds one feature-by-feature
matrix for the group, regardless of the number of observations.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from hubspread.operators.tasks import estimate_num_partitions

_SCORE_BLOCKS = 8
_PRODUCTS_SCHEMA = "observations long, features array<long>, products array<double>"
_FACTORS_SCHEMA = "factor int, feature long, observations long, variance double, explained_share double, loading double"


def principal_factors(
    df: DataFrame,
    keys: Sequence[str],
    observation_col: str,
    feature_col: str,
    value_col: str,
    block: Column,
    num_factors: int,
    min_variance: float,
) -> DataFrame:
    """Return each group's top `num_factors` principal components, one row per factor and feature.

    `df` has one value per group, observation and integer feature; rows with a null in any of them are ignored.
    Missing values are imputed with the feature mean. `block` partitions the observations into task-sized sets.

    The columns are `keys`, `factor` (from 1), `feature_col`, the group's `observations`, the factor's `variance` and
    `explained_share` of the total, and the `loading`. A factor's loadings have unit norm, and the largest in magnitude
    is positive. Factors below `min_variance` are dropped, as are groups with fewer than two observations.
    """
    if num_factors < 1 or min_variance <= 0:
        raise ValueError("factors and min_variance must be positive")
    cells = _select_complete_cells(
        df, keys, observation_col, feature_col, value_col, block
    )
    centred = _centre_cells(
        cells, keys, feature_col, value_col, estimate_num_partitions(cells)
    ).select(
        *keys,
        "_block",
        col(observation_col).alias("_observation"),
        col(feature_col).cast("long").alias("_feature"),
        "_value",
    )

    def build_keyed_batch(key: tuple[pa.Scalar, ...], columns: dict) -> pa.RecordBatch:
        num_rows = len(next(iter(columns.values())))
        return pa.record_batch(
            {name: pa.repeat(key_value, num_rows) for name, key_value in zip(keys, key)}
            | columns
        )

    def compute_block_gram(
        key: tuple[pa.Scalar, ...], block_cells: pa.Table
    ) -> pa.Table:
        return pa.table(build_keyed_batch(key, _compute_gram_matrix(block_cells)))

    def decompose_covariance(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        num_observations, features, gram = _sum_gram_matrices(batches)
        if num_observations > 1:
            yield build_keyed_batch(
                key,
                _extract_top_factors(
                    gram / (num_observations - 1),
                    features,
                    num_observations,
                    num_factors,
                    min_variance,
                ),
            )

    def build_keyed_schema(ddl: str) -> StructType:
        return StructType(
            [*df.select(*keys).schema.toNullable(), *StructType.fromDDL(ddl)]
        )

    partial_sums = centred.groupBy(*keys, "_block").applyInArrow(
        compute_block_gram, build_keyed_schema(_PRODUCTS_SCHEMA)
    )
    factors = partial_sums.groupBy(*keys).applyInArrow(
        decompose_covariance, build_keyed_schema(_FACTORS_SCHEMA)
    )
    factors = factors.withColumn(
        "feature", col("feature").cast(df.schema[feature_col].dataType)
    )
    return factors.withColumnRenamed("feature", feature_col)


def factor_scores(
    df: DataFrame,
    factors: DataFrame,
    keys: Sequence[str],
    observation_col: str,
    feature_col: str,
    value_col: str,
) -> DataFrame:
    """Project each observation onto the `factors` that `principal_factors` computed from `df`.

    The columns are `keys`, `observation_col`, `factor`, the `score` in the input's units, the `z_score` in the factor's
    standard deviations, and the `explained_share` of the observation's squared distance from the mean, null if that
    distance is 0. Groups without factors produce no rows.
    """
    cells = _select_complete_cells(
        df,
        keys,
        observation_col,
        feature_col,
        value_col,
        pmod(xxhash64(observation_col), lit(_SCORE_BLOCKS)),
    )
    num_partitions = estimate_num_partitions(cells)
    loadings_agg = collect_list(struct("factor", "variance", "loading")).alias(
        "_loadings"
    )
    loadings = _build_block_maps(
        factors.groupBy(*keys, feature_col).agg(loadings_agg),
        "_loadings",
        cells,
        keys,
        feature_col,
        num_partitions,
    )
    score = F.sum(col("_value") * col("loading"))
    return (
        _centre_cells(cells, keys, feature_col, value_col, num_partitions)
        .join(loadings, [*keys, "_block"])
        .select(
            *keys,
            "_block",
            observation_col,
            "_value",
            inline(try_element_at("_loadings", feature_col)),
        )
        .groupBy(*keys, "_block", observation_col, "factor")
        .agg(
            score.alias("score"),
            (score / sqrt(F.max("variance"))).alias("z_score"),
            try_divide(score * score, F.sum(F.pow("_value", 2))).alias(
                "explained_share"
            ),
        )
        .drop("_block")
    )


def _select_complete_cells(
    df: DataFrame,
    keys: Sequence[str],
    observation_col: str,
    feature_col: str,
    value_col: str,
    block: Column,
) -> DataFrame:
    """Drop incomplete rows and add `_block`, hashed so that a null block also works as a join key."""
    columns = [*keys, observation_col, feature_col, value_col]
    return df.dropna(subset=columns).select(*columns, xxhash64(block).alias("_block"))


def _centre_cells(
    cells: DataFrame,
    keys: Sequence[str],
    feature_col: str,
    value_col: str,
    num_partitions: int,
) -> DataFrame:
    """Repartition the cells by group and block, and add the deviation from the feature mean as `_value`."""
    partition_cols = [*keys, "_block"]
    means = cells.groupBy(*keys, feature_col).agg(avg(value_col).alias("_means"))
    joined = cells.repartition(num_partitions, *partition_cols).join(
        _build_block_maps(means, "_means", cells, keys, feature_col, num_partitions),
        partition_cols,
    )
    return joined.withColumn(
        "_value",
        (col(value_col) - try_element_at("_means", feature_col)).cast("double"),
    )


def _build_block_maps(
    feature_stats: DataFrame,
    stat_col: str,
    cells: DataFrame,
    keys: Sequence[str],
    feature_col: str,
    num_partitions: int,
) -> DataFrame:
    """Build a map from feature to `stat_col` for each block, which joins to the cells without reshuffling them."""
    block_stats = (
        cells.select(*keys, "_block", feature_col)
        .distinct()
        .join(feature_stats, [*keys, feature_col])
    )
    grouped = block_stats.repartition(num_partitions, *keys, "_block").groupBy(
        *keys, "_block"
    )
    return grouped.agg(
        map_from_entries(collect_list(struct(feature_col, stat_col))).alias(stat_col)
    )


def _compute_gram_matrix(cells: pa.Table) -> dict:
    """Return one row with a block's observation count, features and flattened Gram matrix."""
    row_indices = (
        cells["_observation"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    features, col_indices = np.unique(cells["_feature"].to_numpy(), return_inverse=True)
    values = np.zeros((row_indices.max() + 1, len(features)))
    values[row_indices, col_indices] = cells["_value"].to_numpy()
    return {
        "observations": [len(values)],
        "features": [features],
        "products": [(values.T @ values).ravel()],
    }


def _sum_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, np.ndarray, np.ndarray]:
    """Sum the per-block Gram matrices, expanding the result whenever a block introduces new features."""
    num_observations = 0
    features = np.empty(0, np.int64)
    gram = np.empty((0, 0))
    for batch in batches:
        for count, feature_list, block_gram in zip(
            batch["observations"], batch["features"], batch["products"]
        ):
            block_features = feature_list.values.to_numpy()
            merged_features = np.union1d(features, block_features)
            merged_gram = np.zeros((len(merged_features), len(merged_features)))
            for feature_ids, matrix in (
                (features, gram),
                (
                    block_features,
                    block_gram.values.to_numpy().reshape(len(block_features), -1),
                ),
            ):
                indices = np.searchsorted(merged_features, feature_ids)
                merged_gram[np.ix_(indices, indices)] += matrix
            num_observations = num_observations + count.as_py()
            features = merged_features
            gram = merged_gram
    return num_observations, features, gram


def _extract_top_factors(
    covariance: np.ndarray,
    features: np.ndarray,
    num_observations: int,
    num_factors: int,
    min_variance: float,
) -> dict:
    """Return the factor rows for the largest eigenvalues, or no rows if the matrix has non-finite values."""
    variances, vectors = np.linalg.eigh(
        covariance if np.isfinite(covariance).all() else np.zeros_like(covariance)
    )
    top_indices = np.flatnonzero(variances >= min_variance)[::-1][:num_factors]
    variances = variances[top_indices]
    vectors = vectors[:, top_indices].T
    vectors *= np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return {
        "factor": np.repeat(
            np.arange(1, len(top_indices) + 1, dtype=np.int32), len(features)
        ),
        "feature": np.tile(features, len(top_indices)),
        "observations": np.full(vectors.size, num_observations),
        "variance": np.repeat(variances, len(features)),
        "explained_share": np.repeat(variances / covariance.trace(), len(features)),
        "loading": vectors.ravel(),
    }
