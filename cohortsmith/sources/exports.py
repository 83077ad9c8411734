"""Exports for other tools, written so that every value round-trips unchanged."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortsmith.storage import Folder

# Standard CSV: quotes are doubled, null is an empty field and an empty string is a pair of quotes.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable across tasks, so cap the size of each file.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write the rows as CSV with headers, replacing any previous export, and read them back."""
    folder.set_aside()
    rows.write.options(maxRecordsPerFile=CSV_ROWS_PER_FILE, **_CSV_DIALECT).csv(
        folder.path
    )
    return read_csv(folder, rows.schema)


def read_csv(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on malformed records."""
    # Spark reads empty strings as null unless nullValue is set to a different string.
    null_sentinel = uuid.uuid4().hex
    reader = folder.spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        folder.path, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
    )


def markdown_table(headers: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Render a Markdown table with the first column left-aligned and the rest centered."""
    alignment = [":---"] + [":---:"] * (len(headers) - 1)
    escaped_rows = [
        [cell.replace("|", r"\|") for cell in row]
        for row in (headers, alignment, *rows)
    ]
    return "".join(f"| {' | '.join(cells)} |\n" for cells in escaped_rows)
