"""End-to-end runs that publish tables: ETL runs, exports, restartable loads and merges."""
