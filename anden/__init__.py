"""anden: public-transit feed processing on Apache Spark.

Builds GTFS static feeds (timetables, route shapes) and GTFS Realtime feeds
(vehicle positions, trip updates) as DataFrame jobs over many feeds at once.

Subpackages:

- ``functions``: column expressions (service times, instants, distances).
- ``sources``: readers for landed CSV, OSM XML and fleet JSON files.
- ``operators``: DataFrame -> DataFrame steps of the timetable, shape and
  realtime builds.
- ``sinks``: CSV lines, per-feed zip archives, protocol-buffer payloads.
- ``plans``: whole jobs over a folder of input tables.
- ``streaming``: Structured Streaming versions of the realtime feed jobs.
"""

__version__ = "0.1.0"
