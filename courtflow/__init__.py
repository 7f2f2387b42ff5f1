"""Spark-native reporting for residential-community operations data.

The package reads raw community event tables (access cards, parking stays,
device permissions, door passages), payment relations, a community list and
an organisation tree; cleans and labels them with native Spark column
expressions; and publishes daily reports, dimensions and stream outputs.

Layout:

* ``functions`` - Column builders: text helpers and the label rules.
* ``operators`` - DataFrame to DataFrame steps: cleaning, aggregation,
  joins, tree walks, key merges.
* ``sources`` - table schemas and readers, JDBC extraction, report sinks
  and the shared work folder.
* ``plans`` - the reports, daily jobs and analyses, each callable as
  ``fn(spark, data_dir)``.
* ``streaming`` - the car-gate message stream jobs.
"""

__version__ = "0.1.0"
