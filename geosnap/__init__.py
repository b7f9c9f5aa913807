"""geosnap: geospatial analytics over snapshot feeds of free-taxi positions and places.

The package turns raw GeoJSON landing rows into typed silver tables, answers proximity
questions (taxis within a radius of each place, nearest facility, availability over time)
and checks data quality, all as Spark DataFrame plans.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
