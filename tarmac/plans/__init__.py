"""Whole jobs and reports.  Each public function takes a SparkSession and the
folder holding the input tables (plus optional parameters) and returns a lazy
DataFrame; jobs that write output also take or create the output folder."""
