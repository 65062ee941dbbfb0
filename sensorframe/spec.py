"""Names and constants that describe the logger tables.

A :class:`SeriesSpec` tells the operators which column is the series key,
which columns order the lines, which are measures, which measure is the
calibration label and which are its features. The defaults describe the
gas-sensor fleet: 13 measures per line, keyed by logger serial.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 13 measure columns, in file order.
MEASURES: tuple[str, ...] = (
    "co_gt",
    "pt08_s1_co",
    "nmhc_gt",
    "c6h6_gt",
    "pt08_s2_nmhc",
    "nox_gt",
    "pt08_s3_nox",
    "no2_gt",
    "pt08_s4_no2",
    "pt08_s5_o3",
    "t",
    "rh",
    "ah",
)

# NMHC is present for about a tenth of lines and is never filled.
NOT_IMPUTED: tuple[str, ...] = ("nmhc_gt",)

# Calibration: ground-truth CO from the five sensor responses and the weather.
LABEL = "co_gt"
FEATURES: tuple[str, ...] = (
    "pt08_s1_co",
    "pt08_s2_nmhc",
    "pt08_s3_nox",
    "pt08_s4_no2",
    "pt08_s5_o3",
    "t",
    "rh",
    "ah",
)

# Loggers write -200 (or -200,0) for a reading they could not take.
SENTINEL = -200.0

# Month abbreviations used on report axes, January to December.
MONTH_LABELS: tuple[str, ...] = (
    "Ene", "Feb", "Mar", "Abr", "May", "Jun",
    "Jul", "Ago", "Sep", "Oct", "Nov", "Dic",
)

# Raw text columns of a logger line besides the measures.
RAW_META = ("station", "device", "source_file", "line_no", "received_at")
RAW_CONTENT = ("reading_date", "reading_time")
RAW_UNNAMED = ("unnamed_15", "unnamed_16")


@dataclass(frozen=True)
class SeriesSpec:
    """Column roles of a table of logger lines."""

    key: str = "device"
    ts: str = "ts"
    line_key: tuple[str, ...] = ("source_file", "line_no")
    measures: tuple[str, ...] = MEASURES
    not_imputed: tuple[str, ...] = NOT_IMPUTED
    label: str = LABEL
    features: tuple[str, ...] = FEATURES
    sentinel: float = SENTINEL
    month_labels: tuple[str, ...] = field(default=MONTH_LABELS)

    @property
    def imputed(self) -> tuple[str, ...]:
        return tuple(m for m in self.measures if m not in self.not_imputed)

    @property
    def order(self) -> tuple[str, ...]:
        """Total order of a logger's lines: time, then file and line."""
        return (self.ts, *self.line_key)


DEFAULT_SPEC = SeriesSpec()
