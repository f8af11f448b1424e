"""Query plans: each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the input tables. The functions are the jobs a
data team runs: preparation and text reports, learners and their evaluation, feed
ingestion, metrics-log reports and model-store maintenance.
"""
