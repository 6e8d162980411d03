"""eventlens: user-behaviour analytics for shop clickstreams on Apache Spark.

Every operator is a plain function from DataFrames to a lazy DataFrame, so
analyses compose with ``df.transform`` and Catalyst plans the whole chain.

Layout:

* ``eventlens.sources``   -- table readers, CSV export loading, result sinks
* ``eventlens.functions`` -- shared column expressions and distributed ranking
* ``eventlens.operators`` -- cleaning, sessions, funnels, cohorts, RFM,
  clustering, sampling, validation and anomaly detection
* ``eventlens.plans``     -- named queries and end-to-end batch jobs
* ``eventlens.streaming`` -- incremental and Structured Streaming jobs
"""

import logging

# Jobs report row counts at this level; the caller's handlers decide where to.
logging.getLogger("eventlens").setLevel(logging.INFO)

__version__ = "0.1.0"
