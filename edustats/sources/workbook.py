"""Questionnaire workbooks: a Spark data source that writes one .xlsx file a year.

Tasks write complete workbooks under temporary names; only when all of them
have succeeded are the files given their final names, so a failed or stopped
write leaves earlier workbooks as they were and no partial one. Writing a year
again replaces its workbook whole.
"""

from __future__ import annotations

import re
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import groupby
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from edustats.sources import schemas

SHEETS = ("A2", "A3", "A5", "A6", "A7", "A8", "A10", "A12")
FIRST_COUNT_ROW = 17  # headings stand above it
FORMAT = "census_workbook"
FILE = "return-{year}.xlsx"

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'


def column_letters(col: int) -> str:
    """The letters of a column counted from 1: A to Z, AA, AB and so on."""
    letters = ""
    while col:
        col, rest = divmod(col - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


def column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number


def _sheet_xml(cells: dict[tuple[int, int], int | str]) -> str:
    rows = []
    for row, members in groupby(sorted(cells), lambda place: place[0]):
        out = []
        for place in members:
            name, value = f"{column_letters(place[1])}{row}", cells[place]
            out.append(f'<c r="{name}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
                       if isinstance(value, str) else f'<c r="{name}"><v>{value}</v></c>')
        rows.append(f'<row r="{row}">{"".join(out)}</row>')
    return f'{_HEAD}<worksheet xmlns="{_MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>'


def workbook_bytes(sheets: dict[str, dict[tuple[int, int], int | str]]) -> bytes:
    """An .xlsx file with the given sheets, in order; cells are numbers or texts
    by (row, column), both counted from 1. Equal sheets give equal bytes."""
    numbered = list(enumerate(sheets, 1))
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPES}.sheet.main+xml"/>'
        + "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_TYPES}.worksheet+xml"/>' for i, _ in numbered)
        + "</Types>",
        "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>'
        + "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, name in numbered) + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}/relationships">'
        + "".join(f'<Relationship Id="rId{i}" Type="{_LINKS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i, _ in numbered)
        + "</Relationships>",
    }
    out = BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), _HEAD + text, zipfile.ZIP_DEFLATED)
        for i, name in numbered:
            archive.writestr(zipfile.ZipInfo(f"xl/worksheets/sheet{i}.xml"), _sheet_xml(sheets[name]), zipfile.ZIP_DEFLATED)
    return out.getvalue()


def workbook_numbers(content: bytes) -> Iterator[tuple[str, int, int, int]]:
    """Sheet name, row, column and value of every number in an .xlsx file."""
    with zipfile.ZipFile(BytesIO(content)) as archive:
        targets = {link.get("Id"): link.get("Target") for link in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))}
        for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iter(f"{{{_MAIN}}}sheet"):
            page = ElementTree.fromstring(archive.read("xl/" + targets[sheet.get(f"{{{_LINKS}}}id")]))
            for cell in page.iter(f"{{{_MAIN}}}c"):
                value = cell.find(f"{{{_MAIN}}}v")
                if value is not None and cell.get("t", "n") == "n":
                    letters, row = re.fullmatch("([A-Z]+)([0-9]+)", cell.get("r")).groups()
                    yield sheet.get("name"), int(row), column_number(letters), int(value.text)


@dataclass
class _Written(WriterCommitMessage):
    files: dict[int, str]  # temporary path of each year's workbook


class WorkbookWriter(DataSourceWriter):
    """Writes the workbooks of all years in a partition; see :func:`write_workbooks`."""

    def __init__(self, path: str):
        # A plain path, or the address of a store that Arrow can open.
        self.path = re.sub("^file:/+", "/", path)

    def _store(self) -> tuple[fs.FileSystem, str]:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        return store, folder

    def write(self, iterator) -> _Written:
        years = defaultdict(lambda: {sheet: {} for sheet in SHEETS})
        for r in iterator:
            years[r.year].setdefault(r.sheet, {})[r.row, r.col] = r.label if r.value is None else r.value
        store, folder = self._store()
        files = {}
        try:
            for year, sheets in years.items():
                files[year] = f"{folder}/_unfinished-{year}-{uuid.uuid4().hex}"
                with store.open_output_stream(files[year]) as out:
                    out.write(workbook_bytes(sheets))
        except BaseException:
            self.abort([_Written(files)])
            raise
        return _Written(files)

    def commit(self, messages) -> None:
        store, folder = self._store()
        for message in filter(None, messages):
            for year, file in message.files.items():
                store.move(file, f"{folder}/{FILE.format(year=year)}")

    def abort(self, messages) -> None:
        """Remove the temporary files that this write has made."""
        store, _ = self._store()
        for message in filter(None, messages):
            for found in store.get_file_info(list(message.files.values())):
                if found.type == fs.FileType.File:
                    store.delete_file(found.path)


class WorkbookSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> WorkbookWriter:
        return WorkbookWriter(self.options["path"])


def write_workbooks(cells: DataFrame, layout: DataFrame, path: str, years: list[int]) -> None:
    """Write the return cells of each year as ``<path>/return-<year>.xlsx``.

    Every workbook has all eight sheets, also empty ones, and every label of
    ``layout`` as a heading in its column; labels that share one stand below each
    other. A year without cells gets a workbook with headings only.
    """
    cells.sparkSession.dataSource.register(WorkbookSource)
    none = F.lit(None)
    above = F.expr("row_number() over (partition by sheet, col order by label desc)")
    placed = layout.select("sheet", "label", "col").distinct().withColumn("row", F.lit(FIRST_COUNT_ROW) - above)
    headings = placed.select(F.explode(F.array(*map(F.lit, sorted(years)))).alias("year"), "sheet", "row", "col",
                             none.cast("long").alias("value"), "label")
    rows = cells.select("year", "sheet", "row", "col", "value", none.cast("string").alias("label")).unionByName(headings)
    # A workbook is as small as the questionnaire, so a year fits one task.
    rows.repartition("year").write.format(FORMAT).mode("append").save(path)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Every number in the workbooks under ``path``, as return cells."""
    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            rows = [(year, *cell) for year, content in zip(files.year, files.content) for cell in workbook_numbers(content)]
            yield pd.DataFrame(rows, columns=schemas.CELLS.fieldNames())
    files = spark.read.format("binaryFile").option("pathGlobFilter", FILE.format(year="*")).load(path)
    year = F.regexp_extract("path", FILE.format(year="([0-9]+)") + "$", 1).cast("int")
    return files.select(year.alias("year"), "content").mapInPandas(cells, schemas.CELLS)
