"""Jobs: each public function takes (spark, folder) and returns the job's result DataFrame."""
