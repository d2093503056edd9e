"""Write size-balanced shards, and reshard to a new shard count or capacities with minimal data movement.

A shard is a list of Parquet files. A *shard folder* lists each shard's files in the ``_shards.json`` manifest, which
is written last so that a failed job exposes no partial output. Without a manifest, each file is treated as one shard.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter, deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    isnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewright.llm.flow import Arc, min_cost_flow
from tablewright.operators.skew import Lookup, broadcast_or_salt
from tablewright.session import create_local_df
from tablewright.sources.files import FileSystem, literal
from tablewright.sources.scratch import checkpoint, short_lived_scratch, store

ROW_OVERHEAD = 16
TARGET_FILE_BYTES = 512 << 20

_MANIFEST_FILE = "_shards.json"
# Block size thresholds as fractions of a shard. Heavy blocks are sorted away from likely shard boundaries;
# divisible blocks may be split across shards.
_HEAVY_SHARE, _DIVISIBLE_SHARE = 1 / 256, 1 / 16
_SPLITS_PER_BLOCK = 4_096


@dataclass(frozen=True)
class TransferPlan:
    """``pieces`` maps each file to its bytes per target shard; ``moved_bytes`` is the total that changes shards."""

    pieces: dict[str, dict[int, int]]
    moved_bytes: int


def row_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus ``ROW_OVERHEAD``."""
    return coalesce(octet_length(text), lit(0)).cast("long") + ROW_OVERHEAD


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    files_per_shard: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write a new shard folder, hash-partitioned by text. Shard sizes are only approximately balanced.

    Each shard has ``files_per_shard`` files, or more if needed to stay near ``TARGET_FILE_BYTES``. Identical texts
    go to the same file, unless they would overflow a shard, in which case they are distributed by ``key``. All rows
    are written, including nulls and duplicates. Input columns named ``shard`` or ``slot`` are dropped.
    """
    row = col("row")
    rows = docs.drop("shard", "slot").select(struct("*").alias("row"))
    hashed = rows.withColumn("digest", xxhash64(row[text]))
    text_sizes = checkpoint(
        hashed.groupBy("digest").agg(F.sum(row_size(row[text])).alias("weight"))
    )
    shard_bytes = (text_sizes.agg(F.sum("weight")).first()[0] or 0) / num_shards
    # Safe to broadcast: there are fewer oversized texts than shards.
    oversized = broadcast(text_sizes.filter(col("weight") > shard_bytes))
    files_per_shard = max(files_per_shard, math.ceil(shard_bytes / TARGET_FILE_BYTES))
    row_hash = when(isnull("weight"), col("digest")).otherwise(xxhash64(row[key]))
    assigned = hashed.join(oversized, "digest", "left").withColumn(
        "file", pmod(row_hash, num_shards * files_per_shard)
    )
    partitioned = assigned.repartitionById(
        num_shards * files_per_shard, col("file").cast("int")
    )
    files = _write_files(
        partitioned.withColumn("shard", col("file") % num_shards), folder
    )
    _publish(docs.sparkSession, folder, hashed.schema["row"].dataType, files)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows without shuffling them, adding ``shard`` and ``slot`` (a contiguous 0-based index per shard)."""
    schema, shard_by_file = _load_shard_manifest(spark, folder)
    rows = _read_files(spark, schema, list(shard_by_file))
    row_counts = Counter(dict(rows.groupBy("file").count().collect()))
    next_slot, file_offsets = Counter(), []
    for file, shard in shard_by_file.items():
        file_offsets.append((file, shard, next_slot[shard]))
        next_slot[shard] += row_counts[file]
    joined = _join_file_metadata(
        rows,
        create_local_df(spark, file_offsets, "file string, shard int, first_slot long"),
    )
    columns = [
        col("row")[name].alias(name)
        for name in schema.names
        if name.lower() not in ("shard", "slot")
    ]
    return joined.select(
        *columns, "shard", (col("first_slot") + col("row_index")).alias("slot")
    )


def reshard(
    spark: SparkSession,
    source: str,
    target: str,
    capacities: Sequence[float],
    key: str = "doc_id",
    text: str = "text",
) -> TransferPlan:
    """Create the shard folder ``target``, distributing the total ``row_size`` in proportion to ``capacities``.

    Only files that must be split across shards are rewritten. The rest are referenced in place, so ``source`` must
    be retained; it is not modified. Files are split between *blocks* (rows with identical text), so a shard deviates
    from its quota by less than the size of the blocks at its boundaries. A block is itself split, by ``key``, only
    if it spans a boundary and exceeds both 1/16 of a shard and twice the largest row. Nulls and duplicate rows are
    handled like any other row, and an empty source produces an empty target.
    """
    schema, shard_by_file = _load_shard_manifest(spark, source)

    def read_with_sizes(files: Sequence[str]) -> DataFrame:
        row = col("row")
        derived_columns = {
            "digest": xxhash64(row[text]),
            "salt": xxhash64(row[key]),
            "size": row_size(row[text]),
        }
        return _read_files(spark, schema, files).withColumns(derived_columns)

    with short_lived_scratch(spark):
        sizes = store(read_with_sizes(list(shard_by_file)).drop("row", "row_index"))
        file_bytes = dict(sizes.groupBy("file").sum("size").collect())
        plan = plan_transfers(
            {file: (shard_by_file[file], size) for file, size in file_bytes.items()},
            capacities,
        )
        files = {
            file: next(iter(allocation))
            for file, allocation in plan.pieces.items()
            if len(allocation) == 1
        }
        if to_split := {
            file: allocation
            for file, allocation in plan.pieces.items()
            if len(allocation) > 1
        }:
            shard_bytes = sum(file_bytes.values()) / len(capacities)
            files |= _write_files(
                _assign_shards(
                    read_with_sizes(list(to_split)), sizes, to_split, shard_bytes
                ),
                target,
            )
    _publish(spark, target, schema, files)
    return plan


def plan_transfers(
    files: Mapping[str, tuple[int, int]], capacities: Sequence[float]
) -> TransferPlan:
    """Plan the minimum-cost transfers that fill the new shards, given each file's current shard and byte size."""
    if not any(capacities) or min(capacities) < 0:
        raise ValueError("capacities must not be negative, and one must be positive")
    shard_sizes = Counter()
    for shard, size in files.values():
        shard_sizes[shard] += size
    bounds = list(accumulate(map(Fraction, capacities), initial=0))
    quotas = [
        high - low
        for low, high in pairwise(
            shard_sizes.total() * bound // bounds[-1] for bound in bounds
        )
    ]
    retained, incoming = _solve_transfer_flow(shard_sizes, quotas)

    allocations = {}
    receivers = deque(shard for shard, size in incoming.items() if size)
    moved_bytes = incoming.total()
    for file, (source_shard, size) in sorted(
        files.items(), key=lambda item: (item[1][0], -item[1][1], item[0])
    ):
        retained_bytes = min(size, retained[source_shard])
        retained[source_shard] -= retained_bytes
        allocations[file] = {source_shard: retained_bytes} if retained_bytes else {}
        while remaining := size - sum(allocations[file].values()):
            receiver = receivers[0]
            allocations[file][receiver] = min(remaining, incoming[receiver])
            incoming[receiver] -= allocations[file][receiver]
            if not incoming[receiver]:
                receivers.popleft()
    return TransferPlan(allocations, moved_bytes)


def _solve_transfer_flow(
    shard_sizes: Mapping[int, int], quotas: Sequence[int]
) -> tuple[Counter, Counter]:
    """Return the retained and incoming bytes for each shard by solving a min-cost flow.

    Retaining a byte costs 0 and moving it costs 1. All moves go through one hub node, which keeps the network size
    linear in the number of shards.
    """
    retain_arcs = [
        Arc(("old", shard), ("new", shard), quota) for shard, quota in enumerate(quotas)
    ]
    in_arcs = [
        Arc("moving", ("new", shard), quota) for shard, quota in enumerate(quotas)
    ]
    out_arcs = [
        Arc(("old", shard), "moving", size, cost=1)
        for shard, size in shard_sizes.items()
    ]
    supply_arcs = [
        Arc("source", ("old", shard), size) for shard, size in shard_sizes.items()
    ]
    demand_arcs = [
        Arc(("new", shard), "sink", quota) for shard, quota in enumerate(quotas)
    ]
    flows = iter(
        min_cost_flow(
            [*retain_arcs, *in_arcs, *out_arcs, *supply_arcs, *demand_arcs],
            "source",
            "sink",
        )
    )
    retained = Counter({shard: next(flows) for shard in range(len(quotas))})
    return retained, Counter({shard: next(flows) for shard in range(len(quotas))})


def _assign_shards(
    rows: DataFrame,
    sizes: DataFrame,
    allocations: Mapping[str, Mapping[int, int]],
    shard_bytes: float,
) -> DataFrame:
    """Assign a ``shard`` to each row of the files being split.

    Boundaries are computed from ``sizes`` to avoid shuffling text. Within a file, heavy blocks and the largest
    allocations are sorted first, so boundaries fall among small blocks, where they can be placed precisely.
    """
    split_threshold = max(
        _DIVISIBLE_SHARE * shard_bytes, 2 * sizes.agg(F.max("size")).first()[0]
    )
    byte_ranges = []
    for file, allocation in allocations.items():
        shards = sorted(allocation, key=allocation.get, reverse=True)
        byte_ranges.append(
            (file, shards, list(accumulate(allocation[shard] for shard in shards)))
        )
    sizes = _join_file_metadata(
        sizes,
        create_local_df(
            rows.sparkSession,
            byte_ranges,
            "file string, shards array<int>, ends array<long>",
        ),
    )
    block_sizes = sizes.groupBy("file", "digest").agg(F.sum("size").alias("weight"))
    heavy_blocks = block_sizes.filter(col("weight") >= _HEAVY_SHARE * shard_bytes)
    heavy_blocks = store(
        heavy_blocks.select(struct("file", "digest").alias("block"), "weight")
    )

    def add_sort_key(df: DataFrame) -> DataFrame:
        with_weights = broadcast_or_salt(
            df.withColumn("block", struct("file", "digest")),
            Lookup(heavy_blocks, "block", "left"),
        )
        split = when(
            col("weight") > split_threshold, pmod("salt", lit(_SPLITS_PER_BLOCK))
        )
        negated_weight = -coalesce("weight", lit(0))
        return with_weights.withColumn(
            "place",
            struct(
                negated_weight.alias("lightness"),
                "digest",
                split.otherwise(0).alias("split"),
            ),
        )

    blocks = (
        add_sort_key(sizes)
        .groupBy("file", "shards", "ends", "place")
        .agg(F.sum("size").alias("size"))
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("file").orderBy("place"))
        - col("size") / 2
    )
    index = F.size(F.filter("ends", lambda end: end < col("middle")))
    grouped = (
        blocks.withColumn("middle", midpoint)
        .withColumn("shard", col("shards")[index])
        .groupBy("file", "shard")
    )
    bounds = grouped.agg(F.min("place").alias("place")).groupBy("file")
    bounds = bounds.agg(
        sort_array(collect_list(struct("place", "shard"))).alias("cuts")
    )
    preceding = F.filter("cuts", lambda bound: bound.place <= col("place"))
    return _join_file_metadata(add_sort_key(rows), bounds).select(
        "row", element_at(preceding, -1).shard.alias("shard")
    )


def _join_file_metadata(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    return broadcast_or_salt(
        rows, Lookup(metadata, "file"), row_bytes=octet_length(to_json(struct("*")))
    )


def _read_files(
    spark: SparkSession, schema: StructType, uris: Sequence[str]
) -> DataFrame:
    """Read files as ``file, row_index, row``, nesting the data columns in ``row`` to avoid name collisions."""
    scan = spark.read.schema(schema).parquet(
        *(literal(unquote(uri)) for uri in uris), recursiveFileLookup=True
    )
    metadata = scan.metadataColumn("_metadata")
    row = struct(*(scan[position] for position in range(len(schema))))
    return scan.select(
        metadata.file_path.alias("file"),
        metadata.row_index.alias("row_index"),
        row.alias("row"),
    )


def _write_files(rows: DataFrame, folder: str) -> dict[str, int]:
    """Write the ``row`` struct to a new subfolder, partitioned by ``shard``, and return each file's shard."""
    output_path = f"{folder}/files-{uuid.uuid4().hex}"
    flattened = rows.select(
        col("row").dropFields("shard").alias("row"), "shard"
    ).select("row.*", "shard")
    flattened.write.partitionBy("shard").parquet(output_path, compression="zstd")
    fs = FileSystem(rows.sparkSession, folder)
    files = (
        file
        for partition_dir in fs.folders(output_path)
        for file in fs.files(partition_dir)
        if not file.hidden
    )
    return {file.uri: int(file.folder.rpartition("=")[2]) for file in files}


def _publish(
    spark: SparkSession, folder: str, schema: StructType, files: Mapping[str, int]
) -> None:
    manifest = json.dumps({"schema": schema.jsonValue(), "files": files}, indent=1)
    if not FileSystem(spark, folder).create_once(
        f"{folder}/{_MANIFEST_FILE}", manifest
    ):
        raise FileExistsError(f"{folder} already holds shards")


def _load_shard_manifest(
    spark: SparkSession, folder: str
) -> tuple[StructType, dict[str, int]]:
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/{_MANIFEST_FILE}"):
        manifest = json.loads(fs.read_text(f"{folder}/{_MANIFEST_FILE}"))
        return StructType.fromJson(manifest["schema"]), manifest["files"]
    files = fs.files_at(folder, lambda file: not file.hidden)
    return spark.read.parquet(literal(folder)).schema, {
        file.uri: shard for shard, file in enumerate(files)
    }
