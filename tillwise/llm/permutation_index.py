"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Each vector is encoded as a permutation, the ordered list of its nearest pivots; similar vectors have similar
permutations. The vector and its permutation are stored in the inverted file of its nearest pivot. The files are
concatenated and split into equal-sized shards, so small files share a shard and large ones span several. A query is
routed only to the shards that hold the files of its own nearest pivots. Each shard ranks the postings in those files by
Spearman's footrule distance and reranks the top candidates by exact cosine similarity.

The number of files to probe and candidates to rerank is tuned against an exhaustive search on a sample. The pivot count
grows with the square root of the vector count, so clustered data costs about ``n^1.5`` operations in total. Unclustered
data allows little pruning: tuning then makes each query probe most files, and the cost is quadratic.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.errors import DataError, SettingsError
from tillwise.llm.ordering import sample_by_hash
from tillwise.llm.permutations import (
    MAX_LENGTH,
    MAX_PIVOTS,
    Described,
    IndexShard,
    nearest_pivots,
    normalise_rows,
)
from tillwise.llm.tasks import Batches, map_batches, lengths_to_offsets, run_start_mask
from tillwise.operators.bounded import (
    collect_at_most,
    hint_sort_merge_join,
    create_small_dataframe,
)
from tillwise.sources.tables import staged

# Limits on data sent to every task: at most 32 MB of pivots, and block counts for at most this many shards.
MAX_PIVOT_VALUES = 1 << 23
MAX_BROADCAST_SHARDS = 1_000_000
FILES_PER_ROUTING_BATCH = 1 << 16

_ENCODED_VECTOR_FIELDS = {
    "vec_id": pa.int64(),
    "permutation": pa.binary(),
    "vector": pa.binary(),
}
_POSTINGS_SCHEMA = pa.schema({"pivot": pa.int32(), **_ENCODED_VECTOR_FIELDS})
_PROBES_SCHEMA = pa.schema(
    {"shard": pa.int64(), "files": pa.list_(pa.int32()), **_ENCODED_VECTOR_FIELDS}
)
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SEARCH_REQUIREMENTS_SCHEMA = pa.schema(
    [*_MATCHES_SCHEMA, ("pivot", pa.int32()), ("n_reranked", pa.int64())]
)


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for building and tuning a permutation index.

    An index of ``n`` vectors has ``pivots_per_root * sqrt(n)`` pivots, capped at 65,536 pivots and at 32 MB. Each
    permutation lists ``permutation_length`` of them. Search parameters are tuned to reach the target ``recall`` on
    ``tuning_rows`` vectors. The index is fitted only on those vectors and the pivots, both sampled using ``seed``.
    Each task holds a shard of about ``shard_rows`` vectors and a block of about ``block_rows`` queries.
    """

    pivots_per_root: float = 4.0
    permutation_length: int = 128
    recall: float = 0.98
    tuning_rows: int = 200
    shard_rows: int = 8192
    block_rows: int = 8192
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.pivots_per_root, self.tuning_rows, self.shard_rows, self.block_rows
            )
            <= 0
        ):
            raise SettingsError("numbers of pivots and rows must be positive")
        if not (1 <= self.permutation_length <= MAX_LENGTH and 0 < self.recall <= 1):
            raise SettingsError(
                f"needs 1 <= permutation_length <= {MAX_LENGTH} and 0 < recall <= 1"
            )


DEFAULT_INDEX_CONFIG = IndexConfig()


class SearchParams(NamedTuple):
    """The number of inverted files each query probes, and the number of candidates it reranks per shard."""

    n_files: int
    n_reranked: int


EXHAUSTIVE_SEARCH = SearchParams(MAX_PIVOTS, 2**31)


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """A ``k``-nearest-neighbour index of normalised ``pivots``, inverted file offsets and materialised ``postings``.

    Input rows need a ``vec_id`` and an ``embedding``; other columns are ignored. A row is excluded from both candidates
    and queries if its id is null, or if its embedding is null, empty, all zeros, or has a null or non-finite component.
    Duplicate ids are resolved by keeping the smallest vector. Identical vectors keep only their ``k + 1`` lowest ids,
    which does not affect results because ties are broken by lowest id. An index supports a single dimension; use
    ``find_nearest_neighbours`` for mixed dimensions.
    """

    pivots: np.ndarray
    file_bounds: np.ndarray
    postings: DataFrame
    k: int
    settings: IndexConfig
    effort: SearchParams = EXHAUSTIVE_SEARCH

    @classmethod
    def build(
        cls, embeddings: DataFrame, k: int, settings: IndexConfig = DEFAULT_INDEX_CONFIG
    ) -> "PermutationIndex":
        """Index all valid vectors, raising ``DataError`` on mixed dimensions. An empty index returns no matches."""
        vectors = _candidates(embeddings, k)
        (dimension, n_vectors), *others = _count_by_dimension(vectors)
        if others:
            raise DataError(
                f"one index cannot hold vectors of lengths {dimension} and {others[0][0]}"
            )
        return cls.of_candidates(vectors, dimension, n_vectors, k, settings)

    @classmethod
    def of_candidates(
        cls,
        vectors: DataFrame,
        dimension: int,
        n_vectors: int,
        k: int,
        settings: IndexConfig,
    ) -> "PermutationIndex":
        """Index materialised rows with a unique ``vec_id`` and a valid ``vector``, given their dimension and count."""
        target_pivots = settings.pivots_per_root * math.sqrt(n_vectors)
        n_pivots = math.ceil(
            min(target_pivots, MAX_PIVOTS, MAX_PIVOT_VALUES / dimension)
        )
        sample = sample_by_hash(
            vectors, "vec_id", n_pivots + settings.tuning_rows, n_vectors, settings.seed
        ).toArrow()
        pivots = _order_pivots_by_locality(
            _to_scaled_matrix(sample[:n_pivots], dimension)
            if n_vectors
            else np.ones((1, dimension))
        )

        def build_postings(batches: Batches) -> Batches:
            for batch in batches:
                encoded = _encode_vectors(batch, pivots, settings)
                yield pa.record_batch(
                    [encoded.permutations[:, 0], *_serialise_vectors(encoded)],
                    schema=_POSTINGS_SCHEMA,
                )

        postings = staged(
            map_batches(vectors, build_postings, _POSTINGS_SCHEMA), "postings"
        )
        file_sizes = np.zeros(len(pivots), np.int64)
        for pivot, size in collect_at_most(
            postings.groupBy("pivot").count(), len(pivots)
        ):
            file_sizes[pivot] = size
        index = cls(
            pivots,
            lengths_to_offsets(file_sizes),
            _assign_shards(postings, file_sizes, settings.shard_rows),
            k,
            settings,
        )
        return replace(
            index,
            effort=index._least_effort(
                _encode_vectors(sample[-settings.tuning_rows :], pivots, settings)
            ),
        )

    def search(
        self, queries: DataFrame, search_params: SearchParams | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

        The vector with the query's own id is excluded, and ties are broken by lowest id. If there are fewer than ``k``
        candidates, all are returned. ``search_params`` overrides the tuned parameters; pass ``EXHAUSTIVE_SEARCH`` for
        exact results.
        """
        (n_files, n_reranked), n_pivots, k = (
            search_params or self.effort,
            len(self.pivots),
            self.k,
        )

        def search_shard(postings: pa.Table, probes: pa.Table) -> pa.Table:
            if not (len(postings) and len(probes)):
                return _MATCHES_SCHEMA.empty_table()
            shard = IndexShard(
                _deserialise_vectors(postings.sort_by("vec_id")), n_pivots
            )
            files = probes["files"].combine_chunks()
            return pa.table(
                shard.search(_deserialise_vectors(probes), files, n_reranked, k),
                schema=_MATCHES_SCHEMA,
            )

        probes = staged(self.visits(queries, n_files), "visits")
        # Replicate hot shards once per query block to handle skew. Shards that no query probes are skipped.
        block_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / self.settings.block_rows).alias("n_blocks")
        )
        can_broadcast = (
            self.file_bounds[-1] <= MAX_BROADCAST_SHARDS * self.settings.shard_rows
        )
        block_counts = (
            F.broadcast(block_counts)
            if can_broadcast
            else hint_sort_merge_join(block_counts)
        )
        index_side = self.postings.join(block_counts, "shard").withColumn(
            "block", F.expr("explode(sequence(0, n_blocks - 1))")
        )
        query_side = probes.join(block_counts, "shard").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), "n_blocks")
        )
        index_side, query_side = (
            side.drop("n_blocks").groupBy("shard", "block")
            for side in (index_side, query_side)
        )
        matches = index_side.cogroup(query_side).applyInArrow(
            search_shard, from_arrow_schema(_MATCHES_SCHEMA)
        )
        return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")

    def visits(self, queries: DataFrame, n_files: int) -> DataFrame:
        """Route queries to their nearest non-empty inverted ``files``, returning one row per query and ``shard``."""
        pivots = self.pivots
        file_bounds = self.file_bounds
        settings = self.settings
        batch_size = math.ceil(FILES_PER_ROUTING_BATCH / min(n_files, len(pivots)))

        def route_batches(batches: Batches) -> Batches:
            slices = (
                batch.slice(start, batch_size)
                for batch in batches
                for start in range(0, len(batch), batch_size)
            )
            return (
                _route_queries(batch, pivots, file_bounds, n_files, settings)
                for batch in slices
            )

        return map_batches(
            _get_valid_vectors(queries).where(F.size("vector") == pivots.shape[1]),
            route_batches,
            _PROBES_SCHEMA,
        )

    def recall(self, queries: DataFrame) -> float:
        """Return the recall@k of ``search`` against an exhaustive search, or 1 if there are no true neighbours."""
        retrieved = self.search(queries).select(
            "query_id", "vec_id", F.lit(True).alias("found")
        )
        ground_truth = self.search(queries, EXHAUSTIVE_SEARCH).join(
            hint_sort_merge_join(retrieved), ["query_id", "vec_id"], "left"
        )
        n_found, n_expected = ground_truth.agg(F.count("found"), F.count("*")).first()
        return n_found / n_expected if n_expected else 1.0

    def _least_effort(self, sample: Described) -> SearchParams:
        """Return the smallest search parameters that reach the target recall on the sample.

        The allowed recall loss is split equally between file selection and footrule ranking.
        """
        n_pivots = len(self.pivots)
        k = self.k
        stage_recall = (1 + self.settings.recall) / 2

        def search_exhaustively(postings: pa.Table) -> pa.Table:
            return pa.table(
                IndexShard(
                    _deserialise_vectors(postings.sort_by("vec_id")), n_pivots
                ).needs(sample, k),
                schema=_SEARCH_REQUIREMENTS_SCHEMA,
            )

        def get_rank_cutoff(ranks: list[int]) -> int:
            return int(
                max([k + 1, *sorted(ranks)[: math.ceil(stage_recall * len(ranks))]])
            )

        matches = self.postings.groupBy("shard").applyInArrow(
            search_exhaustively, from_arrow_schema(_SEARCH_REQUIREMENTS_SCHEMA)
        )
        ground_truth = collect_at_most(_top_k_matches(matches, k), k * len(sample.ids))
        cosines = dict(
            zip(
                sample.ids.tolist(),
                normalise_rows(sample.vectors) @ self.pivots.T,
                strict=True,
            )
        )
        has_postings = np.diff(self.file_bounds) > 0
        file_ranks = [
            np.sum(
                cosines[row.query_id][has_postings] >= cosines[row.query_id][row.pivot]
            )
            for row in ground_truth
        ]
        return SearchParams(
            get_rank_cutoff(file_ranks),
            get_rank_cutoff([row.n_reranked for row in ground_truth]),
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexConfig = DEFAULT_INDEX_CONFIG,
) -> DataFrame:
    """Run ``PermutationIndex.search`` over all embeddings.

    One index is built per dimension, since cosine similarity is only defined for vectors of the same dimension.
    """
    vectors = _candidates(embeddings, k)
    indexes = (
        PermutationIndex.of_candidates(
            vectors.where(F.size("vector") == dimension),
            dimension,
            n_vectors,
            k,
            settings,
        )
        for dimension, n_vectors in _count_by_dimension(vectors)
    )
    return reduce(DataFrame.union, (index.search(queries) for index in indexes))


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above all other values, and array_contains returns null if an array has nulls and no match.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_valid = (
        (max_abs > 0)
        & (max_abs < math.inf)
        & F.array_contains("vector", math.inf).isNotNull()
    )
    return (
        vectors.where(F.col("vec_id").isNotNull() & is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _candidates(embeddings: DataFrame, k: int) -> DataFrame:
    """Return the valid vectors that can appear in a top ``k``. Excess duplicates are pruned before the shuffle."""
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    )
    return staged(
        _get_valid_vectors(embeddings)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy"),
        "vectors",
    )


def _count_by_dimension(vectors: DataFrame) -> list[tuple[int, int]]:
    """Return sorted (dimension, count) pairs. Safe to collect, as the largest dimension bounds the row count."""
    return sorted(vectors.groupBy(F.size("vector")).count().collect()) or [(1, 0)]


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _order_pivots_by_locality(pivots: np.ndarray) -> np.ndarray:
    """Normalise the pivots and order them by cluster, so that a query's files tend to fall in the same shards."""
    normalised = normalise_rows(pivots)
    return normalised[
        np.argsort(
            nearest_pivots(normalised, normalised[: math.isqrt(len(normalised))], 1)[
                :, 0
            ],
            kind="stable",
        )
    ]


def _assign_shards(
    postings: DataFrame, file_sizes: np.ndarray, shard_rows: int
) -> DataFrame:
    """Assign each posting a ``shard`` by hashing its id to an offset within its inverted file."""
    rows = zip(
        range(len(file_sizes)),
        lengths_to_offsets(file_sizes).tolist(),
        file_sizes.tolist(),
    )
    file_ranges = create_small_dataframe(
        postings.sparkSession, rows, "pivot int, start bigint, size bigint"
    )
    shard = F.expr(f"(start + pmod(xxhash64(vec_id), size)) DIV {shard_rows}")
    return postings.join(F.broadcast(file_ranges), "pivot").select(
        shard.alias("shard"), *_ENCODED_VECTOR_FIELDS
    )


def _route_queries(
    batch: pa.RecordBatch,
    pivots: np.ndarray,
    file_bounds: np.ndarray,
    n_files: int,
    settings: IndexConfig,
) -> pa.RecordBatch:
    queries = _encode_vectors(batch, pivots, settings)
    non_empty_files = np.flatnonzero(np.diff(file_bounds))
    files = np.sort(
        non_empty_files[
            nearest_pivots(queries.vectors, pivots[non_empty_files], n_files)
        ]
    )
    first_shard = file_bounds[files].ravel() // settings.shard_rows
    n_shards = (
        (file_bounds[files + 1].ravel() - 1) // settings.shard_rows - first_shard + 1
    )
    query_idx, file_idx = np.divmod(
        np.repeat(np.arange(files.size), n_shards), max(files.shape[1], 1)
    )
    shard_ids = np.arange(len(query_idx)) + np.repeat(
        first_shard - lengths_to_offsets(n_shards)[:-1], n_shards
    )

    run_starts = np.flatnonzero(run_start_mask(query_idx, shard_ids))
    file_lists = pa.ListArray.from_arrays(
        np.append(run_starts, len(query_idx)),
        files[query_idx, file_idx].astype(np.int32),
    )
    return pa.record_batch(
        [
            shard_ids[run_starts],
            file_lists,
            *_serialise_vectors(queries.take(query_idx[run_starts])),
        ],
        schema=_PROBES_SCHEMA,
    )


def _encode_vectors(
    batch: pa.RecordBatch | pa.Table, pivots: np.ndarray, settings: IndexConfig
) -> Described:
    matrix = _to_scaled_matrix(batch, pivots.shape[1])
    return Described(
        batch["vec_id"].to_numpy(),
        nearest_pivots(matrix, pivots, settings.permutation_length),
        matrix,
    )


def _to_scaled_matrix(batch: pa.RecordBatch | pa.Table, dimension: int) -> np.ndarray:
    """Return the vectors as a matrix, each scaled by a power of two to keep squares finite without changing cosines."""
    matrix = (
        pa.table(batch)["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimension)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _serialise_vectors(encoded: Described) -> list:
    """Serialise to the ``_ENCODED_VECTOR_FIELDS`` columns. Spark transfers binary much faster than numeric arrays."""
    return [encoded.ids, *([row.tobytes() for row in matrix] for matrix in encoded[1:])]


def _deserialise_vectors(table: pa.Table) -> Described:
    def decode_matrix(column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[column].to_pylist()), dtype).reshape(
            len(table), -1
        )

    return Described(
        table["vec_id"].to_numpy(),
        decode_matrix("permutation", np.uint16),
        decode_matrix("vector", np.float64),
    )
