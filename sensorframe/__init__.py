"""sensorframe: cleaning, gap filling, profiling and calibration of gas-sensor
logger time series, written as Spark DataFrame jobs.

Every public operator takes and returns DataFrames; nothing collects the
readings to the driver. See README.md for the module map.
"""

from sensorframe.spec import DEFAULT_SPEC, SeriesSpec

__all__ = ["DEFAULT_SPEC", "SeriesSpec"]
