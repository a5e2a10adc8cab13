"""End-to-end jobs over the event tables. Each public function takes
``(spark, tables_dir)`` (plus keyword options) and returns a DataFrame."""
