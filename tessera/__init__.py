"""tessera: turn regional open-data files into analysis-ready Spark tables.

Facility CSV records, GeoPackage feature layers and zipped GTFS transit feeds
are read in parallel, cleaned, filtered to a region, enriched with WGS84
coordinates and WKT geometry, and saved as managed tables with a row-count
report per load.  Analytical jobs over the loaded data (transit schedules,
facility quality, geometry checks) are plain DataFrame jobs as well.
"""

__all__ = ["tables"]
