"""Distribute this library to the executors, for operators whose tasks import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from salelens.sources.folders import Folder
from salelens.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_SHIPPING_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it with `addPyFile`, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            file.endswith(f"/{_ARCHIVE_NAME}") for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.write(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.uri(_ARCHIVE_NAME))
