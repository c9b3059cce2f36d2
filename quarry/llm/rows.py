"""Keep or drop whole rows by what their text holds, without moving them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.wordhash import slices


def keep_rows(docs: DataFrame, text_column: str, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text ``wanted`` marks.

    ``wanted`` takes a string array of bounded size and returns a boolean for
    each value.
    """
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [wanted(texts) for texts in slices(batch.column(place))]
            if masks:
                yield batch.filter(pa.array(np.concatenate(masks)))

    return docs.mapInArrow(keep, docs.schema)
