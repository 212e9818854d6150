"""Sensor telemetry and text jobs on Spark DataFrames, Spark SQL and Structured Streaming.

The package decodes topic records holding JSON readings, computes exact per-device
and overall means over tumbling windows, raises threshold alerts, counts node
events by arrival time, keeps batch and running word counts, and audits the
topics themselves (positions, gaps, repeats).  Every operator is a function from
DataFrame to DataFrame, so the same code serves a bounded table and a stream.
"""

__all__ = ["schemas", "session"]
