"""Decoding gridded files into value rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from sparkclim.sources.grids import scan_grids, to_value_rows


def _write(folder, name, time, values, units="K"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        np.savez(f, time=np.asarray(time, dtype="float64"), tas=np.asarray(values, dtype="float32"),
                 units=np.asarray(units))
    return path


def test_scan_squeezes_and_slabs(spark, scratch):
    # Made-up grids: a (time, height=1, y, x) file and a plain (time, y, x) file.
    a = np.arange(5 * 1 * 2 * 3, dtype="float32").reshape(5, 1, 2, 3)
    b = np.full((3, 2, 3), 280.5, dtype="float32")
    _write(scratch, "tas/a.npz", [0, 1, 2, 3, 4], a)
    _write(scratch, "tas/sub/b.npz", [10.5, 11.5, 12.5], b)
    rows = scan_grids(spark, scratch, "tas", slab_steps=2)
    assert rows.count() == 5 * 6 + 3 * 6
    got = {(os.path.basename(r["path"]), r["time_value"], r["iy"], r["ix"]): r["value"] for r in rows.collect()}
    assert got[("a.npz", 4.0, 1, 2)] == a[4, 0, 1, 2]
    assert got[("b.npz", 12.5, 0, 0)] == pytest.approx(280.5)

    files = spark.createDataFrame([(1, os.path.join(scratch, "tas/a.npz"))], "file_id long, path string")
    cells = spark.createDataFrame([(100 + 3 * y + x, "g", y, x) for y in range(2) for x in range(3)],
                                  "cell_id long, grid_name string, iy int, ix int")
    values = to_value_rows(rows, files, cells, "g")
    assert values.count() == 30
    assert values.filter("cell_id = 105 AND time_value = 4").first()["value"] == a[4, 0, 1, 2]


def test_scan_rejects_other_shapes(spark, scratch):
    _write(scratch, "bad.npz", [0, 1], np.zeros((2, 2, 2, 2), dtype="float32"))
    with pytest.raises(Exception, match="bad.npz"):
        scan_grids(spark, scratch, "tas").count()
