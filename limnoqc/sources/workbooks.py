"""Read the crews' calibration workbooks (.xlsx) into the `cal_log_rows` table.

Each workbook is a small zip archive of XML covering one crew and year. Spark distributes the files
across tasks, which parse each row into a list of strings. All further processing uses the table.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from limnoqc.sources.schemas import SCHEMAS

_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Excel stores dates and times as days since an epoch; only the number format identifies them.
_BUILT_IN_DATE_FORMATS = {*range(14, 23), 45, 46, 47}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|\\.')
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sheets of the workbooks under `folder`, with the file path in `workbook`.

    The package must be importable on the executors.
    """
    schema = SCHEMAS["cal_log_rows"]

    def parse_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = [(path, *row) for row in _Workbook(content).rows()]
                except (zipfile.BadZipFile, KeyError, ElementTree.ParseError) as error:
                    raise ValueError(f"{path} is not a readable workbook") from error
                yield pd.DataFrame(rows, columns=schema.names)

    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="[!~]*.xlsx"
    )
    return files_df.select("path", "content").mapInPandas(parse_workbooks, schema)


class _Workbook:
    """Parses a workbook's cells as strings, with dates and times in the calibration log format."""

    def __init__(self, content: bytes) -> None:
        self._files = zipfile.ZipFile(io.BytesIO(content))
        self._book = ElementTree.fromstring(self._files.read("xl/workbook.xml"))
        self._strings = [
            _extract_text(item) for item in self._elements("sharedStrings.xml", "{*}si")
        ]
        date_formats = _BUILT_IN_DATE_FORMATS | {
            int(num_fmt.get("numFmtId"))
            for num_fmt in self._elements("styles.xml", "{*}numFmts/{*}numFmt")
            if re.search(
                "[dyhs]", _FORMAT_LITERALS.sub("", num_fmt.get("formatCode")).lower()
            )
        }
        styles = self._elements("styles.xml", "{*}cellXfs/{*}xf")
        self._date_styles = {
            str(index)
            for index, style in enumerate(styles)
            if int(style.get("numFmtId", 0)) in date_formats
        }
        properties = self._book.findall("{*}workbookPr")
        is_1904 = any(prop.get("date1904") in ("1", "true") for prop in properties)
        self._epoch = _EPOCH_1904 if is_1904 else _EPOCH_1900

    def rows(self) -> Iterator[tuple[str, int, list[str | None]]]:
        relations = self._elements("_rels/workbook.xml.rels", "{*}Relationship")
        parts = {relation.get("Id"): relation.get("Target") for relation in relations}
        for sheet in self._book.iterfind("{*}sheets/{*}sheet"):
            row_number = 0
            for row in self._elements(
                parts[sheet.get(_RELATION_ID)], "{*}sheetData/{*}row"
            ):
                row_number = int(row.get("r", row_number + 1))
                cells: list[str | None] = []
                for cell in row.iterfind("{*}c"):
                    num_skipped = (
                        _parse_column_number(cell.get("r", "")) - 1 - len(cells)
                    )
                    cells += [None] * num_skipped + [self._value(cell)]
                yield sheet.get("name"), row_number, cells

    def _elements(self, part: str, xpath: str) -> list[ElementTree.Element]:
        name = posixpath.join("/xl", part).lstrip("/")
        if name not in self._files.namelist():
            return []
        return ElementTree.fromstring(self._files.read(name)).findall(xpath)

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.iterfind("{*}is")))
        if not raw_value or cell_type not in ("s", "n"):
            return raw_value or None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        number = float(raw_value)
        if (
            cell.get("s") in self._date_styles
            and 0 <= number < (datetime.max - self._epoch).days
        ):
            timestamp = self._epoch + timedelta(seconds=round(number * 86_400))
            return (
                f"{timestamp:%H:%M}" if number < 1 else f"{timestamp:%Y-%m-%d %H:%M:%S}"
            )
        return np.format_float_positional(
            number, precision=15, fractional=False, trim="-"
        )


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a string item, whether plain or made up of rich text runs."""
    return "".join(
        part.text or "" for part in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference like 'AB12', or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
