"""SparkSession setup for the CLI and local development."""

from pyspark.sql import SparkSession


def open_session(master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a SparkSession, leaving any unspecified configuration to ``spark-submit``.

    The library works with any session and does not require a specific time zone or SQL mode.
    """
    builder = SparkSession.builder.appName("groundswell").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording a Python call site per column expression slows every micro-batch.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Cache generated code across micro-batches and streams to avoid recompilation.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            **conf,
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
