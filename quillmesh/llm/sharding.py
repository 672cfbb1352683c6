"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A document's address is a hash of its id, and each shard holds the addresses that share a bit prefix.
A bucket is split on its next bit only when it exceeds the byte limit. An id's shard can therefore
be looked up in a small directory, and only overflowing buckets are split as the corpus grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmesh.operators.joins import LookupTable
from quillmesh.operators.ordering import number_rows
from quillmesh.scratch import materialize, materialize_with_metrics, store
from quillmesh.sources.filesystem import require_path_absent

SHARD_BYTES = 32 << 20
_ADDRESS_BITS = 63
_BITS_PER_PASS = 9


def hash_address(*key_cols: Column | str) -> Column:
    """Return a non-negative 63-bit hash of the key columns."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 1)


def _shorter(prefix: Column | str, num_bits: Column | int) -> Column:
    column = F.col(prefix) if isinstance(prefix, str) else prefix
    return F.call_function("shiftright", column, F.lit(num_bits))


def _split_oversized_buckets(sizes: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Split oversized buckets on their next bits, flagging those that need another pass as ``open``."""
    max_depth = depth + _BITS_PER_PASS
    agg_exprs = [F.sum("n_docs"), F.sum("n_bytes"), F.min("lowest"), F.max("highest")]
    columns = ["prefix", "n_docs", "n_bytes", "lowest", "highest"]
    leaf_buckets = (
        sizes.withColumns({"lowest": F.col("address"), "highest": F.col("address")})
        .groupBy(_shorter("address", _ADDRESS_BITS - max_depth))
        .agg(*agg_exprs)
        .toDF(*columns)
    )
    depths = F.explode(F.sequence(F.lit(depth + 1 if depth else 0), F.lit(max_depth)))
    buckets = (
        leaf_buckets.withColumn("depth", depths)
        .groupBy("depth", _shorter("prefix", max_depth - F.col("depth")))
        .agg(*agg_exprs)
        .toDF("depth", *columns)
    )
    sibling_window = Window.partitionBy("depth", _shorter("prefix", 1))
    _, parent_bytes, parent_min, parent_max = (
        expr.over(sibling_window) for expr in agg_exprs
    )
    parent_needs_split = (parent_bytes > max_bytes) & (parent_min < parent_max)
    needs_split = (F.col("n_bytes") > max_bytes) & (F.col("lowest") < F.col("highest"))
    return (
        buckets.withColumns(
            {"reached": parent_needs_split | (F.col("depth") == 0), "open": needs_split}
        )
        .filter(F.col("reached") & (~F.col("open") | (F.col("depth") == max_depth)))
        .select("depth", "prefix", "n_docs", "n_bytes", "open")
    )


def build_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Build the shard directory from a table of ``address``, ``n_docs`` and ``n_bytes``.

    Each non-empty bucket gets a row with its ``shard`` number, ``depth``-bit ``prefix`` and totals.
    Each pass evaluates nine more bits, and only addresses in buckets that are still oversized are
    carried into the next pass.
    """
    final_buckets = []
    for depth in range(0, _ADDRESS_BITS, _BITS_PER_PASS):
        buckets, metrics = materialize_with_metrics(
            _split_oversized_buckets(sizes, depth, max_bytes), open=F.count_if("open")
        )
        final_buckets.append(buckets.filter(~F.col("open")).drop("open"))
        if not metrics["open"]:
            break
        prefix = _shorter("address", _ADDRESS_BITS - depth - _BITS_PER_PASS)
        oversized = LookupTable(buckets.filter("open"), "prefix", "n_docs")
        sizes = materialize(
            oversized.attach(sizes.withColumn("prefix", prefix), "prefix")
        )
    first_address = F.call_function(
        "shiftleft", F.col("prefix"), _ADDRESS_BITS - F.col("depth")
    )
    return number_rows(
        reduce(DataFrame.unionByName, final_buckets), [first_address], "shard", start=0
    )


def look_up(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the ``shard`` for each row's ``address``, or null if its bucket is empty.

    The index has roughly as many slots as the directory has buckets. Shallower buckets span
    several slots and deeper ones share a slot, so a few deep splits do not double its size.
    """
    index_bits = directory.count().bit_length()
    padding_bits = F.greatest(index_bits - F.col("depth"), F.lit(0))
    slot_prefix = _shorter("prefix", F.greatest(F.col("depth") - index_bits, F.lit(0)))
    start_slot, end_slot = (
        F.call_function("shiftleft", p, padding_bits)
        for p in (slot_prefix, slot_prefix + 1)
    )
    slots = (
        directory.withColumn("slot", F.explode(F.sequence(start_slot, end_slot - 1)))
        .groupBy("slot")
        .agg(
            F.collect_list(F.struct("depth", "prefix", "shard")).alias("buckets"),
            F.sum(_shorter("n_docs", padding_bits)).alias("load"),
        )
    )
    matching_buckets = F.filter(
        "buckets",
        lambda b: b["prefix"] == _shorter("address", _ADDRESS_BITS - b["depth"]),
    )
    indexed_df = df.withColumn("slot", _shorter("address", _ADDRESS_BITS - index_bits))
    joined_df = LookupTable(slots, "slot", "load").attach(
        indexed_df, "slot", "buckets", how="left"
    )
    return joined_df.select(
        *df.columns, F.get(matching_buckets, 0)["shard"].alias("shard")
    )


def _aggregate_sizes_by_address(df: DataFrame) -> DataFrame:
    agg_exprs = F.count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes")
    return materialize(df.groupBy("address").agg(*agg_exprs))


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a ``shard`` column, along with the directory from :func:`build_directory`.

    A row's size is the UTF-8 byte length of its text, or 0 for null text. No shard exceeds
    ``max_bytes`` unless it holds a single oversized document. Rows with the same ``doc_id``
    (including null) share a shard unless their combined size exceeds the limit, in which case each
    row's address is salted.
    """
    if max_bytes < 1:
        raise ValueError("a shard holds at least one byte")
    hashed_df = docs.drop("shard").select(
        F.struct("*").alias("row"),
        hash_address(F.col("doc_id").cast("bigint")).alias("address"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
    )
    sizes = _aggregate_sizes_by_address(hashed_df)
    needs_salting = (F.col("n_docs") > 1) & (F.col("n_bytes") > max_bytes)
    skewed_keys = LookupTable(sizes.filter(needs_salting), "address", "n_docs")
    if skewed_keys.totals["rows"]:
        # Generated ids can change on task retry, so store the salted rows before using them.
        salted_address = hash_address("address", F.monotonically_increasing_id())
        address = F.when(F.col("n_docs").isNull(), F.col("address")).otherwise(
            salted_address
        )
        joined_df = skewed_keys.attach(hashed_df, "address", "n_docs", how="left")
        hashed_df = store(
            joined_df.select("row", address.alias("address"), "n_bytes"),
            "salted-documents",
        )
        sizes = _aggregate_sizes_by_address(hashed_df)
    directory = build_directory(sizes, max_bytes)
    return look_up(hashed_df, directory).select("row.*", "shard"), directory


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write the output of :func:`assign_shards` to ``path``, which must not exist, and read it back.

    Each shard is one Parquet file in ``shards/shard=<number>``. ``directory`` is written last.
    """
    spark = docs.sparkSession
    require_path_absent(spark, path)
    sharded_df, directory = assign_shards(docs, max_bytes)
    partitioned_df = sharded_df.repartitionById(
        max(1, directory.count()), F.col("shard").cast("int")
    )
    partitioned_df.write.partitionBy("shard").parquet(
        f"{path}/shards", compression="zstd"
    )
    stored_directory = store(directory, "directory", f"{path}/directory")
    return (
        spark.read.schema(sharded_df.schema).parquet(f"{path}/shards"),
        stored_directory,
    )
