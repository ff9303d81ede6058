"""Fixed grid and tiling-scheme parameters shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A north-up raster grid.

    Cell ``(row, col)`` has its centre at
    ``x = x0 + (col + 0.5) * cell_size`` and ``y = y0 - (row + 0.5) * cell_size``,
    so rows grow southward from the top-left origin.
    """

    x0: float = -180.0
    y0: float = 90.0
    cell_size: float = 0.00017166
    srid: int = 4610


@dataclass(frozen=True)
class TileScheme:
    """A quadtree tiling scheme with square tiles of span ``span0 / 2^z``.

    Zoom ``z`` shows the map at scale ``scale0 / 2^z``; the deepest zoom is the
    one whose scale reaches ``min_scale``.  ``extent`` is the integer size of a
    tile's local coordinate space in the encoded vector tiles.
    """

    x0: float = -180.0
    y0: float = 90.0
    span0: float = 360.0
    scale0: float = 295828763.795777
    min_scale: float = 564.248588
    max_zoom: int = 19
    extent: int = 4096
    srid: int = 4610


# Land-class raster grid: cell size 0.00017166 degrees (about 19 m) in the
# geographic coordinate system 4610, with the origin at (-180, 90).
GRID = Grid()
# Vector-tile scheme between scales 295828763.795777 and 564.248588 (zooms 0-19).
SCHEME = TileScheme()
# Reduced-resolution levels built for mosaics and rasters.
MAX_LEVEL = 3
# Width in columns of the row blocks that spread raster work across tasks.
BLOCK_COLS = 256


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder named in ``spark.checkpoint.dir`` (or set on the context) is the
    one every executor can reach.  Only a local-mode session without one (a
    test or a single-machine run) gets a fresh folder of its own; on a cluster
    a missing setting is an error, since a machine-local folder would lose
    checkpoints with the executor that wrote them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="parcelgrid-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current


def task_count(spark: SparkSession) -> int:
    """Tasks for rows that grow in a task, as spans grow into cells and geometry into tiles.

    The session's shuffle partitions.  Asked for by number, they are not put
    together again because the rows are still small when they are shuffled.
    """
    partitions = str(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(int(partitions) if partitions.isdigit() else 200, spark.sparkContext.defaultParallelism)


# Bytes of stored input for one task that grows rows into raster cells: up to a cell a byte.
TASK_BYTES = 4 << 20


def input_tasks(rows: DataFrame) -> int:
    """Tasks for rows that grow into raster cells, in proportion to the files they come from.

    At least ``task_count``, which also holds for rows that no files are known of.
    """
    spark = rows.sparkSession
    files = [unquote(path) for path in rows.inputFiles()]
    size = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if files else 0
    return max(task_count(spark), -(-(size or 0) // TASK_BYTES))


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, inside the shared folder."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Python-backed steps (``mapInArrow``, ``applyInPandas``, Python data
    sources) run the package's code on executors.  When the package is not
    installed there, it is zipped once per session into the shared folder,
    through Spark's Hadoop file system so any scheme the cluster uses works,
    and added with ``addPyFile``.
    """
    import importlib.util
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    spec = importlib.util.find_spec("parcelgrid")
    root = os.path.dirname(spec.origin)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("parcelgrid", os.path.relpath(full, root)))
    base = shared_dir(spark).rstrip("/")
    target = f"{base}/parcelgrid-{uuid.uuid4().hex[:8]}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
