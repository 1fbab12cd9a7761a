"""Sources and sinks: raw tables with declared schemas, stored tables, CSV in and out."""

from mrrkit.sources.raw import RawSources, read_source
from mrrkit.sources.schemas import (
    APP_USERS_SCHEMA, CHECKOUTS_SCHEMA, COUNTRY_ALIASES_SCHEMA, SUBSCRIPTIONS_SCHEMA, USERS_TEXT_SCHEMA,
)
from mrrkit.sources.tables import publish_view, read_table, write_table

__all__ = [
    "APP_USERS_SCHEMA", "CHECKOUTS_SCHEMA", "COUNTRY_ALIASES_SCHEMA", "SUBSCRIPTIONS_SCHEMA", "USERS_TEXT_SCHEMA",
    "RawSources", "publish_view", "read_source", "read_table", "write_table",
]
