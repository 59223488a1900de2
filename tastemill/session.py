"""SparkSession setup for the CLI. Library functions use the caller's session."""

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tastemill", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session.

    Master, memory, shuffle partitions and the checkpoint directory come from ``spark-submit`` or ``conf``.
    """
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Capturing the Python call site costs several JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (conf or {}))
        .getOrCreate()
    )
