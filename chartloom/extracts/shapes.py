"""Serializers that convert a resource's rows to JSON documents.

Calling a serializer returns one ``payload`` per ``recordid`` and ``page``. Page numbers start at 1; a record spans
multiple pages if the list at ``list_path`` exceeds the page size. ``lines`` returns the JSON Lines output: the
documents, wrapped with the patient ID and page or ordinal when they do not already include that information.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, project
from chartloom.functions.json_values import json_object, to_json_document
from chartloom.functions.text import as_text
from chartloom.operators.nesting import ENTRIES_PER_PAGE, json_array, build_json_pages


def labeled_json_line(key_fields: str, payload: ColumnOrName) -> Column:
    """Build a JSON object from the space-separated ``key_fields`` columns and the serialized JSON ``payload``."""
    prefix = F.btrim(to_json_document(json_object(key_fields)), F.lit("}"))
    return F.concat(prefix, F.lit(',"payload":'), payload, F.lit("}"))


@dataclass(frozen=True)
class Document:
    """Serialize each row as one document. ``record`` names the record ID column."""

    record: str
    body: Callable[[], Column]
    list_path: str = "$"

    def __call__(self, df: DataFrame, page_size: int = ENTRIES_PER_PAGE) -> DataFrame:
        return project(
            df,
            recordid=self.record,
            page=F.lit(1),
            payload=to_json_document(self.body()),
        )

    def lines(self, df: DataFrame) -> DataFrame:
        """Return a single column of JSON lines."""
        return df.select(to_json_document(self.body()))


class PagedDocument(Document):
    """Serialize each row as one document, for input where a patient's list is already paginated by ``page``."""

    def __call__(self, df: DataFrame, page_size: int = ENTRIES_PER_PAGE) -> DataFrame:
        return project(
            df, recordid=self.record, page="page", payload=to_json_document(self.body())
        )

    def lines(self, df: DataFrame) -> DataFrame:
        """Return a single column of JSON lines, each with the patient ID and page number."""
        return df.select(
            labeled_json_line("patientId page", to_json_document(self.body()))
        )


class ListEntry(Document):
    """Serialize each row as an entry in a record's ordered list: an array in the API, one line per entry in files."""

    def __call__(self, df: DataFrame, page_size: int = ENTRIES_PER_PAGE) -> DataFrame:
        pages_df = build_json_pages(df, self.record, self.body(), page_size)
        return project(
            pages_df, recordid=self.record, page="page", payload=json_array("entries")
        )

    def lines(self, df: DataFrame) -> DataFrame:
        """Return a single column of JSON lines, each with the patient ID and the entry's ordinal."""
        return df.select(
            labeled_json_line("patientId ordinal", to_json_document(self.body()))
        )


@dataclass(frozen=True)
class Envelope:
    """Wrap a patient's ordered list in ``template``, replacing ENTRIES with the entries and PATIENT with the ID."""

    template: str
    entry: Callable[[], Column]
    record = "patientid"

    def __call__(self, df: DataFrame, page_size: int = ENTRIES_PER_PAGE) -> DataFrame:
        return project(
            self.pages(df, page_size),
            recordid=self.record,
            page="page",
            payload=self.filled(),
        )

    def lines(self, df: DataFrame, page_size: int = ENTRIES_PER_PAGE) -> DataFrame:
        """Return a single column of JSON lines, each with the patient ID and page number."""
        return self.pages(df, page_size).select(
            labeled_json_line("patientId page", self.filled())
        )

    def pages(self, df: DataFrame, page_size: int) -> DataFrame:
        """Return the serialized ``entries`` for each patient and page."""
        return build_json_pages(df, self.record, self.entry(), page_size)

    def filled(self) -> Column:
        """Render the template with a row's patient ID and ``entries``."""
        prefix, suffix = self.template.split("ENTRIES")
        return F.concat(
            F.replace(F.lit(prefix), F.lit("PATIENT"), as_text(self.record)),
            "entries",
            F.lit(suffix),
        )

    @property
    def list_path(self) -> str:
        """The JSON path of the entries, which must come last at every nesting level of the template."""
        path = "$"
        node = json.loads(self.template.replace("ENTRIES", ""))
        while node:
            key, node = node.popitem() if isinstance(node, dict) else (None, node[0])
            path += f".{key}" if key else "[0]"
        return path
