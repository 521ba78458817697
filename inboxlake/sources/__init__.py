"""Sources and sinks: sync tables, JSON/Parquet/CSV files, stage listings, named files, API calls."""
