"""Column expressions for addresses, links, prompts, notes and JSON bodies.

All of these stay in the JVM (whole-stage code generation) except
``json_string_col``, whose exact ASCII escaping has no built-in equivalent.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDRESS_PREFIX = "whatsapp:"
DOCS_BASE_URL = "https://docs.example.org/"
SOURCE_PREFIX_LEN = 9  # leading "../../../" of stored document paths
NOTE_OPEN, NOTE_CLOSE = " (SYSTEM NOTE: ", ")"
# Python's notion of white space: Unicode White_Space plus U+001C..U+001F.
_BLANK = r"(?U)^[\s\x{1C}-\x{1F}]*$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bare_sender(from_addr) -> Column:
    """The part after the last ``whatsapp:`` (case-sensitive); whole value if absent."""
    return F.substring_index(_c(from_addr), ADDRESS_PREFIX, -1)


def reply_address(sender) -> Column:
    """``whatsapp:`` + sender; null stays null."""
    return F.concat(F.lit(ADDRESS_PREFIX), _c(sender))


def is_blank(col) -> Column:
    """True for null, empty or white-space-only text."""
    c = _c(col)
    return c.isNull() | c.rlike(_BLANK)


def source_url(source, base: str = DOCS_BASE_URL, prefix_len: int = SOURCE_PREFIX_LEN) -> Column:
    """Public link of a stored document path: drop the prefix and every ``.md``."""
    rest = F.substring(_c(source), prefix_len + 1, 1 << 30)
    return F.concat(F.lit(base), F.replace(rest, F.lit(".md"), F.lit("")))


_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders from columns in one pass.

    Inserted values are never scanned again, so a value holding ``{name}``
    stays as it is.  Placeholders without a value stay literal.  A null value
    makes the result null.
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.group(1) not in values:
            continue
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(_c(values[m.group(1)]))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit(template)


def annotate(body, note) -> Column:
    """``body (SYSTEM NOTE: note)`` when the note is set, else the body."""
    b, n = _c(body), _c(note)
    return F.when(n.isNull(), b).otherwise(F.concat(b, F.lit(NOTE_OPEN), n, F.lit(NOTE_CLOSE)))


def _session_zone() -> Column:
    return F.expr("current_timezone()")


def wall_time(ts, zone: str = "UTC") -> Column:
    """A ``timestamp`` instant as zone-less wall time in ``zone``."""
    return F.convert_timezone(_session_zone(), F.lit(zone), _c(ts).cast("timestamp_ntz"))


def utc_wall_time(ts) -> Column:
    """A ``timestamp`` instant as zone-less UTC wall time (``timestamp_ntz``)."""
    return wall_time(ts, "UTC")


def local_time(ts, zone: str = "UTC") -> Column:
    """24-hour ``HH:mm`` of a ``timestamp`` instant in ``zone``."""
    return F.date_format(wall_time(ts, zone), "HH:mm")


def utc_date(ts) -> Column:
    """Calendar day in UTC of a ``timestamp`` instant, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def json_string(text: str | None) -> str:
    """JSON string literal; characters below U+0020 and above U+007F are escaped (``\\uXXXX``, lower case)."""
    if text is None:
        return "null"
    # The encoder would escape U+007F too, so it only sees the text around it.
    return '"' + "\x7f".join(json.dumps(part)[1:-1] for part in text.split("\x7f")) + '"'


def json_string_col(col) -> Column:
    """JSON string literal of a text column, ASCII-escaped (null gives ``null``)."""
    @F.pandas_udf(T.StringType())
    def _json(values: pd.Series) -> pd.Series:
        return values.map(lambda v: json_string(v if isinstance(v, str) else None))
    return _json(_c(col))


def json_body(key: str, col) -> Column:
    """A one-key JSON request body, e.g. ``{"url": ...}`` for a fetch service.

    Built by ``to_json`` in the JVM; a null value is written as JSON null.
    """
    return F.to_json(F.struct(_c(col).alias(key)), {"ignoreNullFields": "false"})
