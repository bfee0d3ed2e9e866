"""Loading the crash extracts and writing results.

``tables``      bind raw extracts by column name and give them their declared types
``csv``         RFC 4180 CSV scan and headed CSV sink
``owned``       writers replace only folders this library wrote
"""

from collision_analytics.sources.tables import (
    load_charges,
    load_damages,
    load_endorsements,
    load_persons,
    load_restrictions,
    load_table_paths,
    load_tables,
    load_units,
    read_extract,
    read_raw_tables,
    typed_load,
)

__all__ = [
    "load_charges",
    "load_damages",
    "load_endorsements",
    "load_persons",
    "load_restrictions",
    "load_table_paths",
    "load_tables",
    "load_units",
    "read_extract",
    "read_raw_tables",
    "typed_load",
]
