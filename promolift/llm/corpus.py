"""Helpers for processing document text in blocks and joining the results back to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.arrays import split_by_weight

# Composite key used to identify and sort documents within an operator.
DOC_KEY_COLUMNS = ("doc", "variant")
# Approximate amount of text a task processes at a time. Larger documents are not split.
BLOCK_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]


class Corpus:
    """A DataFrame of documents with an id column, a text column and any additional columns.

    Ids may be null or duplicated, so documents use a composite key. ``doc`` is the id, falling back to a large
    number hashed from the text. ``variant`` is a hash of the text and is odd if the id is null. The key depends
    only on the row's contents, so it is stable across task retries.
    """

    def __init__(self, rows: DataFrame, id_col: str, text_col: str) -> None:
        limit_arrow_batch_size(rows.sparkSession)
        self.rows = rows
        self.id = named(id_col).cast("long")
        self.text = named(text_col).cast("string")
        self.body = to_utf8_bytes(self.text)
        doc = F.coalesce(
            self.id, F.shiftrightunsigned(F.xxhash64(self.text), 2) + (1 << 62)
        )
        variant = F.shiftleft(F.hash(self.text), 1) + self.id.isNull().cast("int")
        self._key = dict(zip(DOC_KEY_COLUMNS, (doc, variant)))

    def select(self, **columns: Column) -> DataFrame:
        """Select the document key and the given named expressions."""
        return self.rows.select(
            *(expr.alias(name) for name, expr in (self._key | columns).items())
        )

    def bodies(self) -> DataFrame:
        """Select the document key and ``body``, the text as UTF-8 bytes. Null text becomes an empty body."""
        return self.select(body=self.body)

    def with_findings(
        self, results_df: DataFrame, build_columns: ColumnsBuilder
    ) -> DataFrame:
        """Left join ``results_df`` by key and add columns built from the matched row's struct (null if unmatched)."""
        result_col = temp_column_name()
        # Never broadcast the results. They grow with the corpus, and their array columns compress so well that
        # Spark's estimate, which is based on file size, says little about their size in memory.
        joined_df = self._join(
            results_df.select(*DOC_KEY_COLUMNS, F.struct("*").alias(result_col)).hint(
                "merge"
            ),
            "left",
        )
        return joined_df.withColumns(dict(build_columns(F.col(result_col)))).drop(
            result_col
        )

    def among(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df`` (left semi join)."""
        return self._join(keys_df.select(*DOC_KEY_COLUMNS), "left_semi")

    def without(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in ``keys_df`` (left anti join)."""
        return self._join(keys_df.select(*DOC_KEY_COLUMNS), "left_anti")

    def _join(self, right_df: DataFrame, how: str) -> DataFrame:
        key_aliases = {name: temp_column_name() for name in DOC_KEY_COLUMNS}
        left_df = self.rows.withColumns(
            {key_aliases[name]: expr for name, expr in self._key.items()}
        )
        return left_df.join(
            right_df.withColumnsRenamed(key_aliases), list(key_aliases.values()), how
        ).drop(*key_aliases.values())


def doc_id_from_key(key: Column) -> Column:
    """Extract the original document id from a key struct, or null if the document had no id."""
    return F.when(key["variant"].bitwiseAND(1) == 0, key["doc"])


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as nested fields."""
    return F.col(f"`{name.replace('`', '``')}`")


def to_utf8_bytes(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid4().hex}"


def with_derived_columns(
    rows: DataFrame, expr: Column, build_columns: ColumnsBuilder
) -> DataFrame:
    """Add columns derived from one expensive expression, which is stored in a temporary column."""
    temp_col = temp_column_name()
    return (
        rows.withColumn(temp_col, expr)
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about two blocks, unless the session already sets a limit.

    By default a batch holds 10,000 documents and is buffered several times in off-heap executor memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(2 * BLOCK_BYTES))


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about ``block_bytes`` bytes in the ``body`` column."""
    _release_unused_memory()
    for batch in batches:
        for start, stop in _block_bounds(batch["body"], block_bytes):
            yield batch[start:stop]
    _release_unused_memory()


def apply_blockwise(
    func: Callable[..., pa.Array], return_type: str, body: Column, *extra_cols: Column
) -> Column:
    """Compute a column with an Arrow UDF that calls ``func(list of bodies, *extra Arrow arrays)`` on each block."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        bounds = _block_bounds(columns[0], BLOCK_BYTES) or [(0, 0)]
        block_slices = (
            [column[start:stop] for column in columns] for start, stop in bounds
        )
        return pa.concat_arrays(
            [
                func(bodies.to_pylist(), *extra_arrays)
                for bodies, *extra_arrays in block_slices
            ]
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        body, *extra_cols
    )


def _release_unused_memory() -> None:
    """Release unused memory. Workers are reused, so the Arrow and NumPy allocators would each retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _block_bounds(bodies: pa.Array, block_bytes: int) -> list[tuple[int, int]]:
    return split_by_weight(
        pc.binary_length(bodies).fill_null(0).to_numpy(), block_bytes
    )
