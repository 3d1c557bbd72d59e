"""Readers and writers: Parquet tables, GeoJSON, shapefiles, workbooks, CSV and map tiles."""
