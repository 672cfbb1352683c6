"""Skew-resistant joins using broadcasting and key salting.

Nearly every join in this library adds a per-key value (a degree, a document frequency, a label)
to the many fact rows with that key. :class:`LookupTable` is the dimension side of these joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quillmesh.scratch import materialize_with_metrics
from quillmesh.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_task_slots,
)

SALT_COL = "_slice"
_NUM_SALTS_COL = "_slices"

# A key is hot if it exceeds this fraction of the average load per task and has enough rows to be
# worth salting.
_HOT_KEY_LOAD_FRACTION = 0.25
_MIN_ROWS_PER_SALT = 1_000


def _estimate_size_sql(expr: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size = _estimate_size_sql("item", data_type.elementType)
        return f"8 + coalesce(aggregate({expr}, 0L, (bytes, item) -> bytes + {item_size}), 0)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimate_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, AtomicType):
        return "8"
    raise TypeError(f"cannot measure values of type {data_type.simpleString()}")


class HotKeys:
    """The join keys that would overload a single task, and the number of salts each needs.

    A hot key accounts for at least a fixed fraction of a task's load, so there are at most a few
    per task and the list is always safe to broadcast.
    """

    def __init__(self, salt_counts: DataFrame) -> None:
        self._slices = salt_counts

    def renamed(self, new_key: Column) -> HotKeys:
        """Return the hot keys remapped by ``new_key``, a one-to-one expression over ``key``."""
        return HotKeys(self._slices.withColumn("key", new_key))

    def scatter(self, facts: DataFrame, on: str) -> DataFrame:
        """Assign each row of a hot key one of that key's salts, and all other rows salt 0.

        The partition ID is hashed too, to spread out identical rows. The salt does not depend on
        row order, so a retried task assigns the same salts as the failed attempt.
        """
        row_hash = F.xxhash64(F.spark_partition_id(), *facts.columns)
        salt = F.when(F.col(_NUM_SALTS_COL).isNull(), 0).otherwise(
            F.pmod(row_hash, _NUM_SALTS_COL).cast("int")
        )
        return (
            self._with_slices(facts, on).withColumn(SALT_COL, salt).drop(_NUM_SALTS_COL)
        )

    def replicate(self, table: DataFrame, on: str) -> DataFrame:
        """Replicate each row of a hot key once per salt, and assign all other rows salt 0."""
        all_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(_NUM_SALTS_COL, F.lit(1)) - 1)
        )
        return (
            self._with_slices(table, on)
            .withColumn(SALT_COL, all_salts)
            .drop(_NUM_SALTS_COL)
        )

    def _with_slices(self, df: DataFrame, on: str) -> DataFrame:
        return df.join(
            F.broadcast(self._slices.withColumnRenamed("key", on)), on, "left"
        )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: str,
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys to spread their ``facts`` across tasks."""
    if hot_keys is None:
        return facts.join(table.hint("merge"), on, how)
    salted_facts = hot_keys.scatter(facts, on)
    replicated = hot_keys.replicate(table, on)
    return salted_facts.join(replicated.hint("merge"), [on, SALT_COL], how).drop(
        SALT_COL
    )


class LookupTable:
    """A materialised table of per-key values, with statistics for choosing a safe join strategy.

    If its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and
    the facts are not shuffled. Otherwise it uses a shuffle join with the hot keys salted.

    The ``load`` column estimates how many fact rows each row will match. Keys must be unique
    unless ``repeated_keys`` is set. Additional ``aggregates`` are computed in the same pass and
    stored in ``totals``, along with the number of ``rows`` and the total ``load``.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        load: str,
        *,
        repeated_keys: bool = False,
        **aggregates: Column,
    ) -> None:
        row_bytes = F.expr(
            " + ".join(
                _estimate_size_sql(f"`{f.name}`", f.dataType) for f in table.schema
            )
        )
        self._key = key
        self._load = load
        self._repeated_keys = repeated_keys
        self.table, self.totals = materialize_with_metrics(
            table,
            bytes=F.sum(row_bytes),
            load=F.sum(load),
            top_load=F.max(load),
            **aggregates,
        )
        self.is_small = (self.totals["bytes"] or 0) <= get_broadcast_threshold(
            table.sparkSession
        )

    @cached_property
    def hot_keys(self) -> HotKeys | None:
        """The keys that need salting in a shuffle join, or None if there are none."""
        avg_task_load = (self.totals["load"] or 0) / get_task_slots(
            self.table.sparkSession
        )
        rows_per_salt = max(_MIN_ROWS_PER_SALT, avg_task_load * _HOT_KEY_LOAD_FRACTION)
        key_loads = self.table.select(
            F.col(self._key).alias("key"), F.col(self._load).alias("load")
        )
        if self._repeated_keys:
            key_loads = key_loads.groupBy("key").agg(F.sum("load").alias("load"))
        elif (self.totals["top_load"] or 0) <= rows_per_salt:
            return None
        num_salts = (
            F.ceil(F.col("load") / rows_per_salt).cast("int").alias(_NUM_SALTS_COL)
        )
        salt_counts, metrics = materialize_with_metrics(
            key_loads.filter(F.col("load") > rows_per_salt).select("key", num_salts)
        )
        return HotKeys(salt_counts) if metrics["rows"] else None

    def attach(
        self, facts: DataFrame, on: str, *columns: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Join ``columns`` of this table onto ``facts``, using ``on`` as the join key."""
        lookup_df = self.table.select(F.col(self._key).alias(on), *columns)
        if self.is_small:
            return facts.join(F.broadcast(lookup_df), on, how)
        return salted_join(facts, lookup_df, on, self.hot_keys, how)

    @contextmanager
    def repeatedly(
        self, facts: DataFrame, on: str
    ) -> Iterator[Callable[..., DataFrame]]:
        """Yield a function that joins columns of any lookup table with these keys onto ``facts``.

        Intended for iterative algorithms. If this table is too large to broadcast, the facts are
        repartitioned once and cached, so each iteration avoids reshuffling them.
        """
        if self.is_small:
            yield lambda lookup, *columns: lookup.attach(facts, on, *columns)
            return
        hot_keys = self.hot_keys
        num_partitions = get_shuffle_partitions(facts.sparkSession)
        join_keys, salted_facts = (
            ([on, SALT_COL], hot_keys.scatter(facts, on)) if hot_keys else ([on], facts)
        )
        partitioned_facts = salted_facts.repartition(
            num_partitions, *join_keys
        ).sortWithinPartitions(*join_keys)

        def join_lookup(lookup: LookupTable, *columns: Column | str) -> DataFrame:
            lookup_df = lookup.table.select(F.col(self._key).alias(on), *columns)
            lookup_df = hot_keys.replicate(lookup_df, on) if hot_keys else lookup_df
            return partitioned_facts.join(lookup_df.hint("merge"), join_keys).drop(
                SALT_COL
            )

        try:
            partitioned_facts.persist().count()
            yield join_lookup
        finally:
            partitioned_facts.unpersist()
