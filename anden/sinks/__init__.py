"""Writers: CSV lines, per-feed zip archives and GTFS Realtime payloads."""
