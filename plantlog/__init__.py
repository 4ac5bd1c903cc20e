"""plantlog: a sensor historian built on Spark DataFrames.

The library turns landed device telemetry (browse results, namespace tables,
raw value samples, alarm events, registry requests and catalogue edits) into
the historian's stored tables and answers the questions a plant operator asks
of them: current values, active alarms, monitoring figures, purge and archive.

Every operator is a function from DataFrames to DataFrames built from Spark's
own column expressions, so Catalyst prunes, pushes down and plans the work.
Only :mod:`plantlog.sources` and :mod:`plantlog.streaming` do I/O.
"""

from plantlog.schemas import AS_OF

__all__ = ["AS_OF"]
