"""Typed lookups in the event parameter bag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameter key -> value slot read by the session models.
SESSION_PARAMS = {
    "ga_session_id": "int_value",
    "ga_session_number": "int_value",
    "source": "string_value",
    "medium": "string_value",
    "campaign": "string_value",
    "page_location": "string_value",
    "engagement_time_msec": "int_value",
}


def param_entry(key: str, params: str = "event_params") -> Column:
    """The first parameter entry with this key, NULL when the key is absent.

    The position comes from ``array_position`` over the array of keys, so the lookup is a native
    expression (no lambda) and stays inside whole-stage code generation.
    """
    bag = F.col(params)
    return F.get(bag, F.array_position(bag["key"], F.lit(key)) - 1)


def param(key: str, slot: str, params: str = "event_params") -> Column:
    """Value of ``key`` in ``slot`` (string_value, int_value, float_value or double_value)."""
    return param_entry(key, params)["value"][slot]


def engaged_flag(params: str = "event_params") -> Column:
    """``session_engaged`` as text: the string slot, else the integer slot written as text."""
    value = param_entry("session_engaged", params)["value"]
    return F.coalesce(value["string_value"], value["int_value"].cast("string"))


def session_param_columns(params: str = "event_params") -> list[Column]:
    """All parameters the session models read, one typed column each."""
    cols = [param(key, slot, params).alias(key) for key, slot in SESSION_PARAMS.items()]
    return cols + [engaged_flag(params).alias("session_engaged")]
