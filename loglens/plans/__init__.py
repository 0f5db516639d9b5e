"""Jobs: each public function takes a SparkSession and the root folder of
the tables (plus optional parameters) and returns a lazy DataFrame."""
