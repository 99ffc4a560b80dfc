"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from meterline.llm.arrays import slice_texts


def map_texts(
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    return_type: str,
    text_column: str = "text",
) -> Column:
    """Apply `func` to chunks of whole texts for one value per text. Nulls are treated as empty."""

    @arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts[chunk])) for chunk in slice_texts(texts)]
        )

    return map_batch(sanitize_text(text_column))


def sanitize_text(text_column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text_column), lit(""))


def split_batches(
    batches: Iterable[pa.RecordBatch], **limit: int
) -> Iterable[pa.RecordBatch]:
    """Split batches into smaller ones based on the byte size of their `text` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts(batch["text"], **limit)
    )
