"""Decoding gridded files into rows of the value table.

Each file holds one variable as an array over time and two grid axes, plus
its time axis. The scan lists the files with Spark's ``binaryFile`` source
and decodes them on the executors with ``mapInPandas``, file by file,
emitted in slabs of ``slab_steps`` time steps so that a long file never
becomes one huge batch. Length-1 axes other than time (a height level) are
squeezed away; anything but three axes after that is an error naming the
file.

The decoder reads NumPy ``.npz`` archives (arrays ``time`` and the
variable, and optionally ``units``). Other formats plug in as a function
``bytes -> (time, values, attributes)``.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The decoder travels to the Python workers by value, so the workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRID_VALUE_SCHEMA = "path string, time_value double, iy int, ix int, value float, units string"

Decoder = Callable[[bytes, str], tuple[np.ndarray, np.ndarray, dict]]


def decode_npz(content: bytes, variable: str) -> tuple[np.ndarray, np.ndarray, dict]:
    """Time axis, values (time, y, x) and attributes of one ``.npz`` file."""
    with np.load(io.BytesIO(content), allow_pickle=False) as z:
        time = np.asarray(z["time"], dtype="float64")
        values = np.asarray(z[variable])
        attrs = {"units": str(z["units"])} if "units" in z.files else {}
    return time, values, attrs


def _squeeze_to_grid(values: np.ndarray, n_time: int, path: str) -> np.ndarray:
    """Drop length-1 axes other than time and require (time, y, x)."""
    if values.ndim < 1 or values.shape[0] != n_time:
        raise ValueError(f"{path}: first axis does not match the time axis")
    keep = [0] + [i for i in range(1, values.ndim) if values.shape[i] != 1]
    squeezed = values.reshape([values.shape[i] for i in keep])
    if squeezed.ndim != 3:
        raise ValueError(f"{path}: expected time and two grid axes, found shape {values.shape}")
    return squeezed


def scan_grids(spark: SparkSession, root: str, variable: str, name_glob: str = "*.npz",
               decoder: Decoder = decode_npz, slab_steps: int = 256) -> DataFrame:
    """One row per file, time step and grid position (``iy``, ``ix``) of the
    files under ``root`` (any depth) matching ``name_glob``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", name_glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.regexp_replace("path", "^file:", "").alias("path"), "content")
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                time, values, attrs = decoder(bytes(content), variable)
                grid = _squeeze_to_grid(values, len(time), path)
                _, ny, nx = grid.shape
                iy, ix = np.meshgrid(np.arange(ny, dtype="int32"), np.arange(nx, dtype="int32"), indexing="ij")
                for start in range(0, len(time), slab_steps):
                    slab = grid[start:start + slab_steps]
                    steps = slab.shape[0]
                    yield pd.DataFrame({
                        "path": path,
                        "time_value": np.repeat(time[start:start + steps], ny * nx),
                        "iy": np.tile(iy.ravel(), steps),
                        "ix": np.tile(ix.ravel(), steps),
                        "value": slab.reshape(-1).astype("float32"),
                        "units": attrs.get("units"),
                    })

    return files.mapInPandas(decode, GRID_VALUE_SCHEMA)


def to_value_rows(scanned: DataFrame, files: DataFrame, cells: DataFrame, grid_name: str) -> DataFrame:
    """Scanned rows as value-table rows: ``file_id`` from the listing by
    path, ``cell_id`` from the grid by position."""
    grid = cells.filter(F.col("grid_name") == grid_name).select("cell_id", "iy", "ix")
    return (
        scanned.join(files.select("file_id", "path"), "path")
        .join(grid, ["iy", "ix"])
        .select("file_id", "cell_id", "time_value", "value")
    )
