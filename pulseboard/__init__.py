"""pulseboard: customer health, credit risk and data quality as Spark jobs.

Subpackages: ``sources`` (reading, loading, publishing, exporting),
``functions`` (column expressions), ``operators`` (staging, pillars, marts,
checks, monitors, validation, reports, rules, sketches), ``plans`` (runnable
jobs and pipelines) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
