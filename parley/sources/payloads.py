"""Decode form-encoded webhook payloads (``Name=value&...``).

Pairs are split and picked by name rather than turned into a map, because a
repeated field name in an untrusted payload would make ``str_to_map`` fail
the whole job.  Values are percent-decoded as UTF-8 with ``+`` as space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def form_field(payload, name: str) -> Column:
    """The decoded value of the first ``name`` field, null when absent."""
    p = F.col(payload) if isinstance(payload, str) else payload
    pairs = F.split(p, "&")
    wanted = F.filter(pairs, lambda kv: F.substring_index(kv, "=", 1) == F.lit(name))
    first = F.get(wanted, 0)
    eq = F.instr(first, "=")
    raw = F.when(eq > 0, F.substring(first, eq + F.lit(1), F.lit(1 << 30))).otherwise(F.lit(""))
    raw = F.when(first.isNotNull(), raw)
    return F.try_url_decode(raw)


def parse_inbound(payloads: DataFrame, payload_col: str = "payload",
                  key: str = "delivery_id") -> DataFrame:
    """``(key, from_addr, body)`` read from each payload."""
    return payloads.select(key, form_field(payload_col, "From").alias("from_addr"),
                           form_field(payload_col, "Body").alias("body"))
