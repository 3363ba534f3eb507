"""Delay-cause CSV files as text lines.

The monthly delay-cause files are ISO-8859-1 CSV with a header, commas, and
double-quoted fields (airport and carrier names contain commas and quotes).
A file arrives whole, in a binary column of a landed table or as a file to read.
Every cell stays text, so conforming the measures is a separate, exact step (see
``skyledger.plans.bts.conform_bts``); columns are picked by header name.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.bts import MEASURES, TEXT_COLUMNS

# Ship this module's code with the task, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV_COLUMNS = ("year", "month", *TEXT_COLUMNS, *MEASURES)
CSV_OPTIONS = {"header": "true", "encoding": "ISO-8859-1", "quote": '"', "escape": '"'}
#: Bytes of a file that are parsed at once.
BLOCK_BYTES = 4 << 20


def csv_rows(content: bytes, columns: Sequence[str], block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The data lines of one ISO-8859-1 file, block by block, with ``columns`` picked by header name as text.

    Quoted fields may hold commas, doubled quotes and line ends.  Blank lines are
    skipped.  Columns missing from the header are null, further ones are ignored.
    A line with too few or too many fields is an error.
    """
    if not content.strip():
        return
    reader = csv.open_csv(
        io.BytesIO(content),
        read_options=csv.ReadOptions(encoding="iso-8859-1", block_size=max(block_bytes, content.find(b"\n") + 1), use_threads=False),
        parse_options=csv.ParseOptions(newlines_in_values=True),
        convert_options=csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()), include_columns=list(columns), include_missing_columns=True, strings_can_be_null=False
        ),
    )
    yield from reader


def split_csv_files(files: DataFrame, columns: Sequence[str] = CSV_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per data line of every file: ``source_file, line_no``, the named columns as text, and the file's ``keep`` columns.

    ``files`` has ``file_name`` and the binary ``content``.  ``line_no`` counts from
    2, after the header; blank lines don't count.  Null and empty files, and files
    with a header alone, have no lines.
    """
    names = ["source_file", "line_no", *columns, *keep]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, *kept in zip(*(batch.column(c) for c in ("file_name", "content", *keep))):
                line = 2
                try:
                    for rows in csv_rows(content.as_py() or b"", columns):
                        n = rows.num_rows
                        numbers = pa.array(range(line, line + n), pa.int64())
                        cells = [rows.column(c).cast(pa.string()) for c in columns]
                        yield pa.RecordBatch.from_arrays([pa.repeat(name, n), numbers, *cells, *(pa.repeat(x, n) for x in kept)], names)
                        line += n
                except pa.ArrowInvalid as error:
                    raise ValueError(f"{name}: {error}") from error

    types = [f"`{c}` string" for c in columns] + [f"`{c}` {files.schema[c].dataType.simpleString()}" for c in keep]
    return files.select("file_name", "content", *keep).mapInArrow(split, f"source_file string, line_no long, {', '.join(types)}")


def delay_lines(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The lines of delay-cause files, shaped like the landed ``bts_monthly`` table."""
    lines = split_csv_files(files, keep=keep)
    return lines.withColumns({c: F.col(c).try_cast("int") for c in ("year", "month")})


def read_delay_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read delay-cause CSV files into text lines shaped like the landed ``bts_monthly`` table.  A file holds at most 2 GB."""
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return delay_lines(files.select(F.col("_metadata.file_name").alias("file_name"), "content"))


def write_delay_csv(lines: DataFrame, path: str) -> None:
    """Write text lines as ISO-8859-1 CSV with a header, one folder of part files."""
    out = lines.select(*[F.col(c).cast("string") for c in CSV_COLUMNS])
    out.write.options(**CSV_OPTIONS, quoteAll="true").csv(path)
