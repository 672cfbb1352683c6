"""Order-preserving dictionary lookups for token arrays."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quillmesh.operators.joins import LookupTable
from quillmesh.scratch import materialize

MAX_BROADCAST_TERMS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


class TermDictionary:
    """A mapping from each unique ``term`` to its ``value``, for lookups on token arrays.

    Spark map lookups are linear scans, and a join has to shuffle every token to rebuild the
    arrays. A dictionary of up to ``max_broadcast_terms`` terms and 64 MB is therefore broadcast
    and applied with a hash lookup in each task, which avoids a shuffle. Larger dictionaries fall
    back to a join, which streaming queries can only run per micro-batch (see ``StreamJob.mapped``).
    """

    def __init__(
        self, entries: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS
    ) -> None:
        self._entries = entries.select("term", "value")
        self._values_type = ArrayType(self._entries.schema["value"].dataType)
        entry_bytes = F.octet_length(
            F.concat_ws(" ", "term", F.col("value").cast("string"))
        )
        num_terms, total_bytes = self._entries.agg(
            F.count("*"), F.sum(entry_bytes)
        ).first()
        self.is_broadcast = (
            num_terms <= max_broadcast_terms
            and (total_bytes or 0) <= MAX_BROADCAST_BYTES
        )
        if self.is_broadcast:
            columns = [column.combine_chunks() for column in self._entries.toArrow()]
            self._broadcast = entries.sparkSession.sparkContext.broadcast(columns)

    def look_up(self, df: DataFrame, tokens: str, output: str) -> DataFrame:
        """Add an ``output`` array with the value of each of the ``tokens`` (null if not found)."""
        if self.is_broadcast:
            return self._look_up_in_tasks(df, tokens, output)
        return self._look_up_by_join(df, tokens, output)

    def _look_up_in_tasks(self, df: DataFrame, tokens: str, output: str) -> DataFrame:
        broadcast = self._broadcast

        @F.arrow_udf(self._values_type)
        def look_up_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            terms, values = broadcast.value
            term_index = pd.Index(terms.to_numpy(zero_copy_only=False), dtype=object)
            for batch in batches:
                encoded = batch.values.dictionary_encode()
                indices = term_index.get_indexer(
                    encoded.dictionary.to_numpy(zero_copy_only=False)
                )
                token_values = values.take(pa.array(indices, mask=indices < 0)).take(
                    encoded.indices
                )
                yield pa.ListArray.from_arrays(
                    batch.offsets, token_values, mask=batch.is_null()
                )

        return df.withColumn(output, look_up_tokens(tokens))

    def _look_up_by_join(self, df: DataFrame, tokens: str, output: str) -> DataFrame:
        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        occurrences = indexed_df.select(
            "_row", F.posexplode(tokens).alias("place", "term")
        )
        term_lookup = (
            occurrences.groupBy("term").count().join(self._entries, "term", "left")
        )
        token_values = LookupTable(term_lookup, "term", "count").attach(
            occurrences, "term", "value", how="left"
        )
        sorted_values = F.sort_array(F.collect_list(F.struct("place", "value")))
        row_values = token_values.groupBy("_row").agg(
            sorted_values["value"].alias("_values")
        )
        empty_or_null = F.when(
            F.col(tokens).isNotNull(), F.array().cast(self._values_type)
        )
        joined = indexed_df.join(row_values, "_row", "left")
        return joined.withColumn(output, F.coalesce("_values", empty_or_null)).drop(
            "_row", "_values"
        )
