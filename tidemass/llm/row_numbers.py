"""Numbers that tell the rows of a table apart, whatever their columns hold."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.session import stage

#: Bits for a row's place in its file; the bits above have the file's number.
PLACE_BITS = 40


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` is called so."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """All columns of ``docs`` and a number of each row's own, called ``name``.

    The number says in which file a row stands, and where. It is the same whenever the table
    is read again, also by a retried task, and no row is copied for it. ``docs`` has to be a
    table as it was read; rows that don't come from Parquet files are written to some first.
    """
    place = ["_metadata.file_path", "_metadata.row_index"]
    try:
        docs.select(*place)
    except AnalysisException:
        docs = stage(docs, "rows")
    columns = [F.col(f"`{column}`") for column in docs.columns]
    files = sorted(row.file_path for row in docs.select(place[0]).distinct().collect())
    file, path, at = (unused(docs, new) for new in ("_file", "_path", "_place"))
    known = docs.sparkSession.createDataFrame(list(enumerate(files)), f"`{file}` long, `{path}` string")
    placed = docs.select(*columns, F.col(place[0]).alias(path), F.col(place[1]).alias(at))
    number = F.shiftleft(file, PLACE_BITS) + F.col(at)
    return placed.join(F.broadcast(known), path).select(*columns, number.alias(name))
