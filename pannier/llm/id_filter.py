"""Prefilter a corpus with a single-hash Bloom filter before a join that matches few of its documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, call_function, expr, lit, pmod, xxhash64

BITS_PER_ID = 64

# 64 MB. Beyond roughly a hundred million ids, false positives grow and the join has to do more of the filtering.
MAX_BITS = 1 << 29


def might_contain_id(doc_id: Column | str, ids: DataFrame) -> Column:
    """Return a predicate matching every ``doc_id`` in the materialized table ``ids``, with few false positives."""
    num_bits = min(BITS_PER_ID * (ids.count() + 1), MAX_BITS)

    def hash_to_bit(column: Column | str) -> Column:
        return pmod(xxhash64(call_function("bigint", column)), lit(num_bits))

    bits = ids.select(hash_to_bit("doc_id").alias("bit"))
    words = (
        bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    broadcast_bitmap = ids.sparkSession.sparkContext.broadcast(bitmap)

    def is_set(bit_indices: pa.Array) -> pa.Array:
        word, bit = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array(broadcast_bitmap.value[word] >> bit & 1 == 1)

    return arrow_udf(is_set, "BOOLEAN")(hash_to_bit(doc_id))
