"""Column expressions shared by the builders and queries (JVM-side, no UDFs)."""

from starmart.functions.codes import double_to_bigint, double_to_int, int_code
from starmart.functions.dates import mmddyyyy_date, sas_date
from starmart.functions.text import city_key, port_city, port_state_text, strip_blanks

__all__ = [
    "city_key",
    "double_to_bigint",
    "double_to_int",
    "int_code",
    "mmddyyyy_date",
    "port_city",
    "port_state_text",
    "sas_date",
    "strip_blanks",
]
