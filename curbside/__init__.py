"""curbside: parking-enforcement message analytics on Apache Spark.

Drones publish JSON messages to a topic, historical tickets are conformed
from CSV exports into the same 17-field message schema, alerts are routed to
a second topic and turned into notifications, and every message is archived
as Parquet. This package expresses each of those steps as DataFrame or
Structured Streaming jobs:

* ``curbside.schema`` - the message, topic-record and ticket layouts.
* ``curbside.functions`` - column expressions (JSON codecs, time and number text).
* ``curbside.operators`` - DataFrame -> DataFrame transformations and reports.
* ``curbside.sources`` - topics (Kafka or a Parquet folder), ticket CSV, archive.
* ``curbside.streaming`` - archive, alert router, notifier and live reports.
* ``curbside.plans`` - ready-made jobs that take a data folder and return results.
"""

__version__ = "0.1.0"
