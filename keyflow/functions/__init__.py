"""Column expressions used by the operators: splitting, strict parsing, rendering."""

from keyflow.functions.fields import field_at, split_fields
from keyflow.functions.parse import (
    parse_bigint,
    parse_boolean,
    parse_double,
    parse_float,
    parse_int,
    parse_smallint,
)
from keyflow.functions.render import epoch_millis, render

__all__ = [
    "field_at",
    "split_fields",
    "parse_bigint",
    "parse_boolean",
    "parse_double",
    "parse_float",
    "parse_int",
    "parse_smallint",
    "render",
    "epoch_millis",
]
