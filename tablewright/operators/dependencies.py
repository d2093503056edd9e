"""Validate and discover functional dependencies, and check that decompositions are lossless.

All comparisons are null-safe and strings are compared exactly, so duplicate rows never violate a dependency.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, grouping_id, xxhash64

from tablewright.operators.constraints import find_duplicate_keys
from tablewright.operators.skew import (
    Lookup,
    broadcast_or_salt,
    find_hot_keys,
    is_hot_key,
    lookup_join,
    repartition_by_keys,
    estimate_task_count,
)
from tablewright.session import register_pickle_by_value
from tablewright.sources.scratch import checkpoint, store

register_pickle_by_value(__name__)

_BATCHES_COMPARED = 20
_SETS_PER_PASS = 64
# Each core (see DependencySearch) takes one bit of a bigint. Pruning by a core costs about as much as grouping by two
# column sets, so it must cover more than two to pay off.
_MAX_CORES = 63
_MIN_SETS_PER_CORE = 3
# Columns are added to a core until the product of their cardinalities reaches this multiple of the row count.
_COMBINATIONS_PER_ROW = 4


def find_dependency_violations(
    df: DataFrame, determinant: Sequence[str], dependents: Sequence[str]
) -> DataFrame:
    """Find non-null determinant values that map to multiple values of a dependent column.

    Returns the determinant columns, ``dependent``, its distinct count ``dependent_values``, and ``row_count``.
    """
    candidates_df = df.dropna(subset=list(determinant))
    if len(dependents) > 1:
        # Only duplicate determinant values can violate a dependency, so avoid shuffling other rows once per dependent.
        # Filtering by hash allows a few false positives but no false negatives.
        key_hash = xxhash64(*determinant).alias("_digest")
        duplicate_keys = Lookup(
            find_duplicate_keys(df, determinant).select(key_hash),
            "_digest",
            "left_semi",
        )
        candidates_df = broadcast_or_salt(
            candidates_df.select("*", key_hash), duplicate_keys
        )
    string_columns = [
        col(dependent).cast("string").alias(dependent) for dependent in dependents
    ]
    return (
        candidates_df.unpivot(list(determinant), string_columns, "dependent", "_value")
        .groupBy(*determinant, "dependent", "_value")
        .agg(count("*").alias("_rows"))
        .groupBy(*determinant, "dependent")
        .agg(count("*").alias("dependent_values"), F.sum("_rows").alias("row_count"))
        .filter("dependent_values > 1")
    )


def check_split(df: DataFrame, left: Sequence[str], right: Sequence[str]) -> DataFrame:
    """Check whether two projections rejoin without spurious rows. Returns ``original_rows, rejoined_rows, lossless``.

    The join is never executed. Its row count per join key is the product of the two projections' distinct row counts,
    so counting is enough even when the join would be quadratic.
    """
    columns = list(dict.fromkeys([*left, *right]))
    grouping_sets = [
        columns,
        [c for c in columns if c in left],
        [c for c in columns if c in right],
    ]
    ids = [
        sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in group
        )
        for group in grouping_sets
    ]
    distinct_rows = df.groupingSets(
        list(dict(zip(ids, grouping_sets, strict=True)).values()), *columns
    ).agg(grouping_id().alias("_set"))
    counts_by_join_key = distinct_rows.groupBy(
        *(column for column in left if column in right)
    ).agg(
        expr(f"count_if(_set = {ids[0]}) AS _original"),
        expr(f"count_if(_set = {ids[1]}) * count_if(_set = {ids[2]}) AS _rejoined"),
    )
    return counts_by_join_key.selectExpr(
        "coalesce(sum(_original), 0) AS original_rows",
        "coalesce(sum(_rejoined), 0) AS rejoined_rows",
    ).withColumn("lossless", expr("original_rows = rejoined_rows"))


class DependencySearch:
    """Discovers a table's exact minimal functional dependencies and keys without grouping by every column set.

    An *agree set* is the exact set of columns on which some rows are equal. It invalidates every dependency from
    columns inside the set to a column outside it. Comparing adjacent rows within each partition finds most agree sets
    without a shuffle. Spark then groups the full table by only the smallest remaining candidates, which either
    validates them or yields more agree sets, until all are validated. Column sets are bitmasks over the table's
    columns and are passed through Spark as binary strings, so the number of columns is unlimited.

    A large table has hundreds of candidates that are unique by coincidence, but they share a few *cores*: their
    highest-cardinality columns. A row that causes no violation within its core group cannot cause one for any superset
    of that core. The table is therefore grouped once by the cores to prune such rows, and only the remaining rows are
    grouped by the candidates.
    """

    def __init__(self, df: DataFrame):
        self._columns = df.columns
        self._places = range(len(df.columns))
        self._all = (1 << len(df.columns)) - 1
        renamed_df = df.toDF(*(f"c{p}" for p in self._places))
        self._rows = renamed_df.selectExpr(
            "*", *(f"xxhash64(c{p}) AS h{p}" for p in self._places), "0L AS settled"
        )
        # Pruning rows only pays off if a pass is too large for a single task.
        self._large = (
            estimate_task_count(df.sparkSession, df.count() * _SETS_PER_PASS)
            is not None
        )
        self._sieved = False
        self._cores: dict[int, int] = {}
        self._grouped = {self._all}
        self._agree_sets: set[int] = set()
        self._learn(renamed_df.mapInArrow(_sample_agree_sets, "agree_set string"))

    def dependencies(self) -> list[tuple[list[str], str]]:
        """Return all minimal ``(determinant, dependent)`` pairs. A constant column has an empty determinant."""

        def get_candidates() -> list[tuple[int, int]]:
            return [
                (determinant, dependent)
                for dependent in _split_bits(self._all)
                for determinant in _find_minimal_hitting_sets(
                    self._all & ~agree_set & ~dependent
                    for agree_set in self._agree_sets
                    if not agree_set & dependent
                )
            ]

        self._prove(lambda: (determinant for determinant, _ in get_candidates()))
        return [
            (self._names(determinant), self._names(dependent)[0])
            for determinant, dependent in get_candidates()
        ]

    def keys(self) -> list[list[str]]:
        """Return all candidate keys: the minimal non-empty column sets that uniquely identify each distinct row."""

        def get_candidates() -> list[int]:
            return _find_minimal_hitting_sets(
                self._all & ~agree_set for agree_set in self._agree_sets | {0}
            )

        self._prove(get_candidates)
        return [self._names(key) for key in get_candidates()]

    def _prove(self, get_candidates: Callable[[], Iterable[int]]) -> None:
        def get_unvalidated() -> list[int]:
            return sorted(set(get_candidates()) - self._grouped, key=int.bit_count)

        while column_sets := get_unvalidated():
            if self._large and len(column_sets) > _SETS_PER_PASS and not self._sieved:
                self._sieve(get_unvalidated)
            else:
                self._learn_from_groups(column_sets[:_SETS_PER_PASS])

    def _sieve(self, get_unvalidated: Callable[[], list[int]]) -> None:
        """Select cores for row pruning and map each to the columns its candidates may determine.

        Cardinality estimates only affect which cores are selected, not the search result.
        """
        self._sieved = True
        estimate_exprs = (
            f"hll_sketch_estimate(hll_sketch_agg(h{p}))" for p in self._places
        )
        row_count, *cardinalities = self._rows.selectExpr(
            "count(*)", *estimate_exprs
        ).first()
        # Validate one candidate per highest-cardinality column first. This reveals the columns in which near-duplicate
        # rows differ, so those differences do not prevent the rows from being pruned.
        self._learn_from_groups(
            list(
                {
                    _select_high_cardinality_subset(mask, cardinalities, 2): mask
                    for mask in get_unvalidated()
                }.values()
            )[:_SETS_PER_PASS]
        )

        closures_by_core = defaultdict(list)
        for mask in get_unvalidated():
            closures_by_core[
                _select_high_cardinality_subset(
                    mask, cardinalities, _COMBINATIONS_PER_ROW * row_count
                )
            ].append(self._closure(mask))
        top_cores = sorted(closures_by_core.items(), key=lambda item: -len(item[1]))[
            :_MAX_CORES
        ]
        self._cores = {
            core: reduce(or_, closures)
            for core, closures in top_cores
            if len(closures) >= _MIN_SETS_PER_CORE
        }
        if self._cores:
            self._rows = store(
                self._with_settled(
                    estimate_task_count(
                        self._rows.sparkSession, row_count * len(self._cores)
                    )
                )
            )

    def _with_settled(self, tasks: int | None) -> DataFrame:
        """Flag prunable rows in the ``settled`` bitmask, which has one bit per core.

        A bit is set if the row's core group agrees on every column that the core's candidates may determine. Hot keys,
        whose groups are too large for one task, are not flagged and are handled when grouping by the candidates.
        """
        row_hash = xxhash64(*(f"h{p}" for p in self._places))
        per_core_df = self._per_set(self._cores, sieved=False).select(
            row_hash.alias("whole"), "set_no", "digest", "state"
        )
        non_skewed_df = per_core_df.filter(
            ~is_hot_key("digest", find_hot_keys(per_core_df, "digest")["digest"])
        )
        window = Window.partitionBy("digest")
        is_consistent = F.min("state").over(window) == F.max("state").over(window)
        consistent_df = (
            repartition_by_keys(non_skewed_df, ["digest"], tasks)
            .withColumn("agrees", is_consistent)
            .filter("agrees")
        )
        grouped_by_row = repartition_by_keys(
            consistent_df.select("whole", "set_no"), ["whole"], tasks
        ).groupBy("whole")
        mask_lookup = Lookup(
            store(grouped_by_row.agg(expr("bit_or(shiftleft(1L, set_no)) AS settled"))),
            "whole",
            "left",
        )
        hashed_df = self._rows.drop("settled").withColumn("whole", row_hash)
        return (
            lookup_join(hashed_df, mask_lookup, tasks=tasks)
            .drop("whole")
            .fillna({"settled": 0})
        )

    def _closure(self, column_set: int) -> int:
        """Return the attribute closure of a column set, based on the agree sets found so far."""
        return reduce(
            and_,
            (
                agree_set
                for agree_set in self._agree_sets
                if not column_set & ~agree_set
            ),
            self._all,
        )

    def _per_set(
        self, dependents_by_set: Mapping[int, int], sieved: bool = True
    ) -> DataFrame:
        """Explode each row into one row per column set. If ``sieved``, skip the sets for which a core has pruned it.

        Adds ``set_no``, the set's column flags (``used``), its hash (``digest``) and its dependents' hash (``state``).
        """

        def build_flags_sql(column_set: int) -> str:
            return f"array({', '.join(str(bool(column_set >> p & 1)) for p in self._places)})"

        def build_struct_sql(set_no: int, column_set: int, dependents: int) -> str:
            core_matches = (
                not (core & ~column_set or dependents & ~covered)
                for core, covered in self._cores.items()
            )
            core_mask = sum(
                1 << bit
                for bit, is_match in enumerate(core_matches)
                if is_match and sieved
            )
            return f"struct({set_no} AS set_no, {core_mask}L AS cores, {build_flags_sql(column_set)} AS used, {build_flags_sql(dependents)} AS seen)"

        def build_hashes_sql(flags_column: str) -> str:
            return ", ".join(
                f"IF({flags_column}[{p}], h{p}, NULL)" for p in self._places
            )

        structs_sql = ", ".join(
            build_struct_sql(i, *item)
            for i, item in enumerate(dependents_by_set.items())
        )
        return (
            self._rows.selectExpr("*", f"inline(array({structs_sql}))")
            .filter("(settled & cores) = 0")
            .selectExpr(
                "*",
                f"xxhash64(set_no, {build_hashes_sql('used')}) AS digest",
                f"xxhash64({build_hashes_sql('seen')}) AS state",
            )
        )

    def _learn_from_groups(self, column_sets: list[int]) -> None:
        """Group by each column set and record the agree set of every group that violates a candidate.

        Most sets are nearly unique, so the first shuffle carries only two hashes per row and set. Values are shuffled
        only for rows that share a hash but differ in a column that the set may still determine. Equality is tested on
        64-bit hashes to keep the aggregation state fixed in size. A violation is missed only if every pair of rows
        that exhibits it has a hash collision.
        """
        self._grouped.update(column_sets)
        exploded_df = self._per_set(
            {
                mask: self._closure(mask) if self._large else self._all
                for mask in column_sets
            }
        )
        groups_df = exploded_df.groupBy("digest").agg(
            expr("min(state) != max(state) AS shared")
        )
        conflicts_df = checkpoint(groups_df.filter("shared").select("digest"))
        if conflicts_df.isEmpty():
            return
        required_mask = reduce(or_, column_sets)
        value_exprs = {
            f"v{p}": expr(f"IF(used[{p}], c{p}, NULL)")
            for p in self._places
            if required_mask >> p & 1
        }
        matched_df = broadcast_or_salt(
            exploded_df.withColumns(value_exprs),
            Lookup(conflicts_df, "digest", "left_semi"),
        )
        agree_bits = (
            expr(f"IF(min(h{p}) = max(h{p}), '1', '0')") for p in reversed(self._places)
        )
        self._learn(
            matched_df.groupBy("set_no", *value_exprs).agg(
                concat(*agree_bits).alias("agree_set")
            )
        )

    def _learn(self, agree_sets_df: DataFrame) -> None:
        self._agree_sets |= {
            int(row.agree_set, 2)
            for row in agree_sets_df.select("agree_set").distinct().collect()
        } - {self._all}

    def _names(self, column_set: int) -> list[str]:
        return [
            column for pos, column in enumerate(self._columns) if column_set >> pos & 1
        ]


def _split_bits(mask: int) -> list[int]:
    return [1 << pos for pos in range(mask.bit_length()) if mask >> pos & 1]


def _select_high_cardinality_subset(
    column_set: int, cardinalities: Sequence[int], min_combinations: int
) -> int:
    """Return the smallest subset whose cardinality product reaches ``min_combinations``, or else the full set."""
    core, combinations = 0, 1
    for pos in sorted(range(len(cardinalities)), key=lambda pos: -cardinalities[pos]):
        if column_set >> pos & 1 and combinations < min_combinations:
            core = core | 1 << pos
            combinations = combinations * cardinalities[pos]
    return core


def _find_minimal_hitting_sets(masks: Iterable[int]) -> list[int]:
    """Return the minimal bitmasks that intersect every input mask."""
    hitting_sets = [0]
    for mask in sorted(set(masks), key=int.bit_count):
        valid = [candidate for candidate in hitting_sets if candidate & mask]
        extended = [
            candidate | bit
            for candidate in hitting_sets
            if not candidate & mask
            for bit in _split_bits(mask)
        ]
        hitting_sets = valid + [
            candidate
            for candidate in extended
            if not any(other & candidate == other for other in valid)
        ]
    return hitting_sets


def _sample_agree_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seed the search with agree sets by sorting a partition's first batches and comparing similar, adjacent rows."""
    sample_batches = list(islice(filter(len, batches), _BATCHES_COMPARED))
    if not sample_batches:
        return
    columns = pa.Table.from_batches(sample_batches).columns
    codes = np.stack(
        [
            column.combine_chunks().dictionary_encode("encode").indices
            for column in columns
        ]
    )
    by_cardinality_desc = list(np.argsort(-codes.max(axis=1)))
    for pos in by_cardinality_desc:
        other_positions = [other for other in by_cardinality_desc if other != pos]
        for sort_keys in ([pos, *other_positions], [*reversed(other_positions), pos]):
            sorted_codes = codes[:, np.lexsort(codes[sort_keys])]
            digits = (sorted_codes[::-1, 1:] == sorted_codes[::-1, :-1]).T.astype(
                np.uint8, order="C"
            ) + ord("0")
            yield pa.record_batch(
                {
                    "agree_set": pa.array(digits.view(f"S{len(codes)}").ravel())
                    .unique()
                    .cast(pa.string())
                }
            )
