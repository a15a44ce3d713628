"""Readers for the landed feeds, side files and text-file folders."""

from rillet.sources.queue import records_once, text_records_once
from rillet.sources.tables import SCHEMAS, read_table, stream_table

__all__ = ["SCHEMAS", "read_table", "records_once", "stream_table", "text_records_once"]
