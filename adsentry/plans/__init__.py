"""End-to-end jobs. Each public function takes (spark, data_dir) and returns the job's DataFrame."""
