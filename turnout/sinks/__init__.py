"""Writers for Parquet tables, CSV, GeoJSON and workbooks. Readers never see partially written output."""
