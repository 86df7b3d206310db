"""Named queries over a data folder, grouped by topic.

Every public function in a topic takes `(spark, data_dir)` and returns a DataFrame. The data folder holds the tables
defined in `aeroclime.sources.tables`. Where possible, an equivalent plain SQL statement is stored alongside each query.
"""
