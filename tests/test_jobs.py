"""The file-writing jobs agree with the same steps computed without files."""

import os

import pytest
from pyspark.sql import functions as F

from parcelgrid import queries as q
from parcelgrid.operators import mosaic as M
from parcelgrid.plans.raster_job import land_class_raster_job, publish_land_mosaic
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_raster_job_equals_the_flattened_shard_rasters(spark, small_dir):
    job = rows_of_spark(q.land_class_raster_job(spark, small_dir))
    direct = rows_of_spark(M.attribute_table(M.flatten(q.rasterize_shards(spark, small_dir))))
    assert job == direct and sum(n for _, n in job) > 0


def test_published_workspace_holds_only_the_last_run(spark, small_dir, tmp_path):
    layer = q.layer(spark, small_dir)
    (tmp_path / "workspace").mkdir()
    (tmp_path / "workspace" / "notes.txt").write_text("kept")
    publish = lambda lay, stage: {r.dataset: r.n_rows for r in publish_land_mosaic(lay, str(tmp_path / "workspace"), str(tmp_path / stage)).collect()}
    first = publish(layer, "first")
    sheets = [r[0] for r in layer.select("sheet_id").distinct().orderBy("sheet_id").collect()]
    second = publish(layer.where(F.col("sheet_id") != sheets[0]), "second")
    table = lambda name: spark.read.parquet(str(tmp_path / "workspace" / f"{name}.parquet"))
    assert {name: table(name).count() for name in second} == second and len(second) == 12
    assert second["catalog"] == first["catalog"] - 1 and table("shards").where(F.col("sheet_id") == sheets[0]).count() == 0
    assert (tmp_path / "workspace" / "notes.txt").read_text() == "kept"
    assert rows_of_spark(table("attributes")) == rows_of_spark(M.attribute_table(M.flatten(table("rasters"))))


@pytest.mark.parametrize("sample_rows", [300, 2000])
def test_estimated_statistics_stay_within_their_error(spark, tables_dir, sample_rows):
    exact = q.flat_cells(spark, tables_dir).agg(F.count("*"), F.min("value"), F.max("value"), F.avg("value"), F.stddev_pop("value")).first()
    found = M.estimate_statistics(q.usable(spark, tables_dir, ("sheet_id",)), sample_rows=sample_rows).first()
    assert found.n_cells == exact[0] and exact[1] <= found.min_value <= found.max_value <= exact[2]
    assert found.mean_value == pytest.approx(exact[3], rel=0.02) and found.std_value == pytest.approx(exact[4], rel=0.02)


@pytest.mark.parametrize("name", [
    "current_parcels", "mosaic_catalog", "mosaic_boundary",
    "build_pyramids", "build_overviews", "raster_attribute_table"])
def test_reports_are_stored_once(spark, small_dir, tmp_path, name):
    for _ in range(2):
        found = rows_of_spark(getattr(q, name)(spark, small_dir, out_dir=str(tmp_path)))
    assert rows_of_spark(spark.read.parquet(str(tmp_path / name))) == found != []
