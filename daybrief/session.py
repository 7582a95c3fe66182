"""Build the CLI's Spark session and distribute this package to any session's executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from daybrief.sources import files
from daybrief.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "daybrief-code.zip"
_ship_package_lock = Lock()

# These settings never affect results. They reduce the overhead of jobs with many small stages.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column costs more than planning a whole report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across job iterations and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "daybrief", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the deployment sets the master, memory and checkpoint directory."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    with _ship_package_lock:
        # A package imported from an archive was already distributed through --py-files.
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        fs, path = files.resolve_path(
            spark, f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        )
        stream = fs.create(path)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(fs.makeQualified(path).toString())
