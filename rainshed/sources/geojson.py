"""Read and serialize areas as GeoJSON features, the interchange format for maps and the area service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions import documents as doc


def read_areas(
    spark: SparkSession, path: str | list[str], one_per_line: bool = False
) -> DataFrame:
    """Read GeoJSON Feature or FeatureCollection files as rows of the areas table.

    The id, labels and drains_to fields may be set on the feature or in its properties, where the id is
    named aoi_id. A feature without an integer id fails the read. Each document is parsed by a single task,
    so split large datasets across many files or use ``one_per_line``.
    """
    text, feature = F.col("value"), F.col("feature")
    documents = spark.read.text(path, wholetext=not one_per_line).where(
        text.rlike(r"\S")
    )

    def extract_features(col_name: str) -> Column:
        return F.coalesce(
            doc.as_array(doc.member(F.col(col_name), "features")), F.array(col_name)
        )

    def get_field(name: str, property_name: str) -> Column:
        value = doc.member(feature, name)
        return F.when(
            doc.is_missing_or_null(value),
            doc.member(feature, "properties", property_name),
        ).otherwise(value)

    def get_raw_json(name: str) -> Column:
        return F.nullif(
            doc.verbatim_text(doc.member(F.col("as_written"), name)), F.lit("null")
        ).alias(name)

    id_error = F.raise_error(
        F.format_string(
            "%s is no GeoJSON or has a feature without an integer id.", "file"
        )
    )
    return (
        documents.select(
            doc.parse_strict(text), doc.parse_verbatim(text), "_metadata.file_name"
        )
        .toDF("document", "verbatim", "file")
        .select(
            "file",
            F.inline(
                F.arrays_zip(extract_features("document"), extract_features("verbatim"))
            ),
        )
        .toDF("file", "feature", "as_written")
        .select(
            F.coalesce(
                get_field("id", "aoi_id").try_cast("string").try_cast("bigint"),
                id_error,
            ).alias("aoi_id"),
            get_field("labels", "labels").try_cast("array<string>").alias("labels"),
            get_raw_json("geometry"),
            get_raw_json("properties"),
            doc.as_integer(get_field("drains_to", "drains_to")).alias("drains_to"),
        )
    )


def area_features(areas: DataFrame) -> DataFrame:
    """Serialize each area as a GeoJSON feature in a ``value`` column.

    Geometry or properties text that is not a JSON object is written as null.
    """

    def to_single_line(col_name: str) -> Column:
        text = F.col(col_name)
        should_keep = doc.is_object(doc.parse_strict(text)) | doc.exceeds_limits(text)
        return F.when(should_keep, F.translate(text, "\r\n", "  ")).otherwise("null")

    template = '{"type":"Feature","id":"%s","labels":%s,"drains_to":%s,"geometry":%s,"properties":%s}'
    fields = (
        "aoi_id",
        F.to_json("labels"),
        "drains_to",
        to_single_line("geometry"),
        to_single_line("properties"),
    )
    return areas.select(F.format_string(template, *fields).alias("value"))
