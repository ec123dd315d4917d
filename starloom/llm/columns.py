"""Adding columns computed from a text column, batch by batch in Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.text import slices


def with_text_columns(df: DataFrame, text: str, added: str,
                      start: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``df`` plus the columns that ``added`` declares (as in ``"n long, lang string"``).

    ``start`` runs once per task and returns the function from a slice of the
    text column to the new columns' values.  Columns of ``df`` that have one of
    the new names are replaced.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = df.select([df[f"`{name}`"] for name in df.columns if name.lower() not in taken])
    schema = StructType([*kept.schema.fields, *new.fields])
    types = [field.type for field in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for part in slices(batches, text):
            values = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(compute(part.column(text)), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns, *values], names=[*part.schema.names, *new.names])

    return kept.mapInArrow(run, schema)
