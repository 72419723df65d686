"""Test GeoJSON export and import of areas."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from rainshed.jobs import areas
from rainshed.sources.geojson import read_areas
from tests.rows import listed

POINT = {"type": "Point", "coordinates": [1.25, -2]}


def content(row):
    """Return an area as a dict with geometry and properties parsed; each is None if it is not a JSON object."""

    def parse_json_object(text):
        try:
            value = json.loads(text or "")
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    return row.asDict() | {
        "geometry": parse_json_object(row.geometry),
        "properties": parse_json_object(row.properties),
    }


def test_areas_round_trip_through_geojson(spark, dataset, store):
    areas.export_areas(dataset.inputs, store)
    actual_df = read_areas(spark, store.folders(areas.AREA_FEATURES), one_per_line=True)
    expected_df = dataset.inputs.read("areas")
    assert actual_df.dtypes == expected_df.dtypes
    assert list(map(content, actual_df.sort("aoi_id").collect())) == list(
        map(content, expected_df.sort("aoi_id").collect())
    )


def test_reads_ids_and_labels_from_feature_properties(spark, tmp_path):
    features = [
        {
            "id": None,
            "geometry": POINT,
            "properties": {"aoi_id": 7, "labels": ["basin"]},
        },
        {"id": 8},
    ]
    (tmp_path / "page.json").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    )
    assert listed(read_areas(spark, str(tmp_path)), "aoi_id", "labels") == [
        (7, ["basin"]),
        (8, None),
    ]


@pytest.mark.parametrize("text", ['{"id": 1.5}', '{"id": "north"}', "made-up junk"])
def test_feature_without_integer_id_is_rejected(spark, tmp_path, text):
    (tmp_path / "page.json").write_text(text)
    with pytest.raises(SparkRuntimeException, match="page.json"):
        read_areas(spark, str(tmp_path)).collect()
