"""Caption formatting for dashboard KPI tiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.lookups import look_up

# Maps each KPI type to (prefix, number format, suffix).
KPI_FORMATS = {
    "sales": ("$", "#,##0.00", ""),
    "spent": ("Total Spent $", "0.00", ""),
    "bought": ("", "0", " bought"),
    "purchases": ("", "0", " purchases"),
    "used": ("", "0", " times used"),
    "events": ("", "0", " events"),
}


def format_kpi(value: Column, kpi_type: Column | str) -> Column:
    """Format a KPI value, such as ``$1,234.50`` or ``12 bought``; see :data:`KPI_FORMATS`."""
    format_spec = look_up(F.lit(kpi_type), KPI_FORMATS, "array<string>")
    return F.concat(
        format_spec[0],
        F.call_function("format_number", value, format_spec[1]),
        format_spec[2],
    )
