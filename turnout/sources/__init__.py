"""Readers for the input tables and for landed JSON, CSV, GeoJSON and workbook files."""
