"""Normalize list-valued columns into dimension and bridge tables, and denormalize them back into lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    exists,
    explode,
    isnotnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tablewright.functions.logic import is_true
from tablewright.functions.text import concat_sorted, list_items
from tablewright.operators.serial import assign_serial, next_serial
from tablewright.operators.skew import Lookup, broadcast_or_salt, lookup_join
from tablewright.schema import Field, ForeignKey, TableSpec
from tablewright.session import run_concurrently, labelled_union
from tablewright.sources.namespace import Namespace, CommitSpec
from tablewright.sources.scratch import checkpoint


@dataclass(frozen=True)
class ListColumn:
    """A list-valued column of a flat table, and the dimension and bridge tables that replace it.

    ``dimension`` has the columns (id, name) and ``bridge`` the columns (entity key, id).
    """

    column: str
    dimension: TableSpec
    bridge: TableSpec
    separator: str = ","

    @classmethod
    def of(
        cls, column: str, entity: str, key: str, key_type: str = "bigint"
    ) -> ListColumn:
        """Define the dimension ``<column>``, with unique names of any length, and the bridge ``<entity>_<column>``."""
        fields = (
            Field(f"{column}_id", "bigint", serial=True),
            Field(f"{column}_name", required=True, unique=True),
        )
        return cls.into(
            TableSpec(column, fields, (fields[0].name,)), entity, key, key_type
        )

    @classmethod
    def into(
        cls, dimension: TableSpec, entity: str, key: str, key_type: str = "bigint"
    ) -> ListColumn:
        """Define the bridge table for the column named after ``dimension``. Deletes cascade to the bridge."""
        id_col = dimension.columns[0]
        fields = (
            Field(key, key_type, parent=ForeignKey(entity, key, cascade=True)),
            Field(
                id_col,
                "bigint",
                parent=ForeignKey(dimension.name, id_col, cascade=True),
            ),
        )
        return cls(
            dimension.name,
            dimension,
            TableSpec(f"{entity}_{dimension.name}", fields, (key, id_col)),
        )

    @property
    def key(self) -> str:
        return self.bridge.columns[0]

    @property
    def id(self) -> str:
        return self.dimension.columns[0]

    @property
    def name(self) -> str:
        return self.dimension.columns[1]

    @property
    def max_length(self) -> int | None:
        return self.dimension.fields[1].max_length

    def has_overlong_item(self) -> Column:
        if self.max_length is None:
            return lit(False)
        items = list_items(self.column, self.separator)
        overlong = exists(items, lambda item: length(item) > self.max_length)
        return is_true((length(self.column) > self.max_length) & overlong)


def to_first_normal_form(
    df: DataFrame, columns: Sequence[str], separator: str = ","
) -> DataFrame:
    """Explode each row into one row per combination of its distinct list items. Rows with an empty list are dropped."""
    for column in columns:
        df = df.withColumn(
            column, explode(array_distinct(list_items(column, separator)))
        )
    return df


def explode_list_items(
    flat_df: DataFrame, spec: ListColumn, skip_overlong: bool = True
) -> DataFrame:
    """Return one ``key, position, name`` row per list item, keeping duplicates and skipping rows with a null key."""
    items = flat_df.filter(isnotnull(spec.key)).select(
        spec.key,
        posexplode(list_items(spec.column, spec.separator)).alias(
            "position", spec.name
        ),
    )
    return (
        items.filter(length(spec.name) <= spec.max_length)
        if skip_overlong and spec.max_length
        else items
    )


def resolve_link_names(
    bridge: DataFrame, dimension: DataFrame, spec: ListColumn
) -> DataFrame:
    """Join the bridge to its dimension as ``key, id, name``, dropping orphaned links and salting hot keys."""
    return lookup_join(bridge, Lookup(dimension, spec.id)).select(
        spec.key, spec.id, spec.name
    )


def next_dimension_id(dimension: DataFrame, bridge: DataFrame, spec: ListColumn) -> int:
    """Return the next id above all dimension and bridge ids, so an orphaned link never resolves to a new name."""
    return next_serial(dimension.select(spec.id).union(bridge.select(spec.id)), spec.id)


def build_new_dimension_rows(
    items: DataFrame,
    dimension: DataFrame,
    spec: ListColumn,
    first_id: int | None = None,
) -> DataFrame:
    """Build dimension rows for new names. Ids follow first appearance and by default start after the highest id."""
    first_seen = items.groupBy(spec.name).agg(
        F.min(struct(spec.key, "position")).alias("_first")
    )
    new_names = first_seen.join(
        dimension.select(spec.name).distinct(), spec.name, "left_anti"
    ).select(spec.name, "_first.*")
    start = next_serial(dimension, spec.id) if first_id is None else first_id
    return assign_serial(
        new_names, spec.id, [spec.key, "position", spec.name], start
    ).select(spec.id, spec.name)


def build_new_bridge_rows(
    items: DataFrame, bridge: DataFrame, dimension: DataFrame, spec: ListColumn
) -> DataFrame:
    """Build bridge rows for the (entity, name) pairs that are not yet linked under any of the name's ids."""
    ids = dimension.groupBy(spec.name).agg(F.min(spec.id).alias(spec.id))
    candidates = (
        lookup_join(items, Lookup(ids, spec.name))
        .groupBy(spec.key, spec.name)
        .agg(F.min(spec.id).alias(spec.id))
    )
    return candidates.join(
        resolve_link_names(bridge, dimension, spec), [spec.key, spec.name], "left_anti"
    ).select(spec.key, spec.id)


def load_list_columns(
    namespace: Namespace,
    flat_df: DataFrame,
    specs: Sequence[ListColumn],
    skip_overlong: bool = True,
) -> CommitSpec:
    """Append new names and links to the stored dimension and bridge tables. Existing rows and ids never change."""

    def build_update(spec: ListColumn) -> CommitSpec:
        dimension = namespace.read_or_empty(spec.dimension)
        bridge = namespace.read_or_empty(spec.bridge)
        items = explode_list_items(flat_df, spec, skip_overlong)
        first_id = next_dimension_id(dimension, bridge, spec)
        return _build_append_update(
            namespace,
            items,
            dimension,
            _get_entity_links(flat_df, bridge, spec),
            spec,
            first_id,
        )

    return CommitSpec.combining(run_concurrently(namespace.spark, build_update, specs))


def load_small_list_batch(
    namespace: Namespace, flat_df: DataFrame, spec: ListColumn, first_id: int
) -> CommitSpec:
    """Like ``load_list_columns``, for a batch much smaller than the stored tables, which are only scanned once each."""
    items = explode_list_items(flat_df, spec)

    def read_matching_rows(table: TableSpec, column: str) -> DataFrame:
        lookup = Lookup(items.select(column).distinct(), column, "left_semi")
        return checkpoint(broadcast_or_salt(namespace[table.name], lookup))

    return _build_append_update(
        namespace,
        items,
        read_matching_rows(spec.dimension, spec.name),
        read_matching_rows(spec.bridge, spec.key),
        spec,
        first_id,
    )


def _build_append_update(
    namespace: Namespace,
    items: DataFrame,
    dimension: DataFrame,
    links: DataFrame,
    spec: ListColumn,
    first_id: int,
) -> CommitSpec:
    new_names = namespace.write(
        spec.dimension.name, build_new_dimension_rows(items, dimension, spec, first_id)
    )
    new_links = build_new_bridge_rows(
        items, links, dimension.unionByName(new_names.read(namespace.spark)), spec
    )
    return CommitSpec(
        append={spec.dimension.name: new_names, spec.bridge.name: new_links},
        declare=(spec.dimension, spec.bridge),
    )


def sync_list(
    namespace: Namespace, flat_df: DataFrame, spec: ListColumn
) -> tuple[CommitSpec, DataFrame]:
    """Sync the links of the entities in ``flat_df`` with their lists. Other entities and orphaned links are unchanged.

    Also returns the differences as ``dimension, key, item_name, action``; the action is ``add`` or ``remove``.
    """
    dimension = namespace[spec.dimension.name]
    bridge = namespace[spec.bridge.name]
    items = explode_list_items(flat_df, spec)
    entity_links = _get_entity_links(flat_df, bridge, spec)
    resolved_links = resolve_link_names(entity_links, dimension, spec)
    stale_links = checkpoint(
        resolved_links.join(
            items.select(spec.key, spec.name).distinct(),
            [spec.key, spec.name],
            "left_anti",
        )
    )
    new_names = namespace.write(
        spec.dimension.name,
        build_new_dimension_rows(
            items, dimension, spec, next_dimension_id(dimension, bridge, spec)
        ),
    )
    updated_dimension = dimension.unionByName(new_names.read(namespace.spark))
    new_links = checkpoint(
        build_new_bridge_rows(items, entity_links, updated_dimension, spec)
    )

    updated_bridge = bridge.join(
        stale_links, [spec.key, spec.id], "left_anti"
    ).unionByName(new_links)
    actions = {
        "add": resolve_link_names(new_links, updated_dimension, spec).drop(spec.id),
        "remove": stale_links.drop(spec.id).distinct(),
    }
    differences = labelled_union("action", actions).select(
        lit(spec.column).alias("dimension"),
        spec.key,
        col(spec.name).alias("item_name"),
        "action",
    )
    return (
        CommitSpec(
            replace={spec.bridge.name: updated_bridge},
            append={spec.dimension.name: new_names},
        ),
        differences,
    )


def union_links(
    tables: Mapping[str, DataFrame], specs: Sequence[ListColumn]
) -> DataFrame:
    """Union the links of several list columns as ``dimension, key, item_name, item_id``."""

    def get_links(spec: ListColumn) -> DataFrame:
        resolved_links = resolve_link_names(
            tables[spec.bridge.name], tables[spec.dimension.name], spec
        )
        return resolved_links.select(spec.key, spec.name, spec.id).toDF(
            spec.key, "item_name", "item_id"
        )

    return labelled_union("dimension", {spec.column: get_links(spec) for spec in specs})


def collect_lists(
    tables: Mapping[str, DataFrame], specs: Sequence[ListColumn]
) -> DataFrame:
    """Collect each list column into an array per linked entity, in binary sort order. All lists share one shuffle."""
    arrays = [
        sort_array(collect_list(_item_name_for_dimension(spec))).alias(spec.column)
        for spec in specs
    ]
    return union_links(tables, specs).groupBy(specs[0].key).agg(*arrays)


def collect_lists_as_text(
    tables: Mapping[str, DataFrame], specs: Sequence[ListColumn]
) -> DataFrame:
    """Like ``collect_lists``, but return a delimited string in each dimension's name column, or null if empty."""
    concat_exprs = [
        concat_sorted(_item_name_for_dimension(spec)).alias(spec.name) for spec in specs
    ]
    return union_links(tables, specs).groupBy(specs[0].key).agg(*concat_exprs)


def _get_entity_links(
    flat_df: DataFrame, bridge: DataFrame, spec: ListColumn
) -> DataFrame:
    """Return the bridge rows of the entities in ``flat_df``. For a small batch, the other rows are only scanned."""
    return bridge.join(flat_df.select(spec.key).distinct(), spec.key, "left_semi")


def _item_name_for_dimension(spec: ListColumn) -> Column:
    return when(col("dimension") == spec.column, col("item_name"))
