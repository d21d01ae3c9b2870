"""Jobs, snapshot publishing and report entry points taking ``(spark, source_dir)``."""
