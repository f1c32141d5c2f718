"""Sinks: result tables and line-delimited GeoJSON features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_sink(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
               max_records_per_file: int = 5_000_000) -> None:
    """Write a result table to a new folder; an existing folder is an error, never replaced or deleted.

    CSV files are compressed with gzip.
    """
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Null is an empty field and empty text a quoted one; blanks at either end stay.
        writer.option("header", True).option("escape", '"').option("nullValue", "").option("emptyValue", '""').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("compression", "gzip").csv(path)
    else:
        writer.format(fmt).save(path)


def geojson_geometry(geom: Column) -> Column:
    """A polygon struct as a GeoJSON geometry struct (Polygon or MultiPolygon coordinates)."""
    coords = F.transform(
        geom["parts"],
        lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))),
    )
    is_multi = geom["kind"] == "MultiPolygon"
    return F.struct(
        F.when(is_multi, F.lit("MultiPolygon")).otherwise(F.lit("Polygon")).alias("type"),
        F.when(is_multi, F.to_json(coords)).otherwise(F.to_json(F.element_at(coords, 1))).alias("coordinates"),
    )


def feature_text(properties: Sequence[str], geom: Column) -> Column:
    """One GeoJSON Feature as text, with the named columns as properties; a null geometry is null."""
    g = geojson_geometry(geom)
    props = F.to_json(F.struct(*[F.col(c) for c in properties]))
    shape = F.concat(F.lit('{"type":"'), g["type"], F.lit('","coordinates":'), g["coordinates"], F.lit("}"))
    return F.concat(F.lit('{"type":"Feature","properties":'), props, F.lit(',"geometry":'),
                    F.coalesce(F.when(geom.isNotNull(), shape), F.lit("null")), F.lit("}"))


def geojson_sink(df: DataFrame, path: str, column: str = "feature") -> None:
    """Write one feature per line (line-delimited GeoJSON) to a new folder."""
    df.select(column).write.mode("errorifexists").text(path)


def feature_collection_sink(df: DataFrame, path: str, column: str = "feature") -> None:
    """Write features to a new folder, as one FeatureCollection document per file."""

    def document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = False
        for batch in batches:
            lines = batch.column(0).to_pylist()
            if lines and not opened:
                lines[0], opened = '{"type":"FeatureCollection","features":[\n' + lines[0], True
                lines[1:] = ["," + line for line in lines[1:]]
            else:
                lines = ["," + line for line in lines]
            yield pa.RecordBatch.from_pydict({"line": pa.array(lines, pa.string())})
        if opened:
            yield pa.RecordBatch.from_pydict({"line": ["]}"]})

    df.select(column).mapInArrow(document, "line string").write.mode("errorifexists").text(path)
