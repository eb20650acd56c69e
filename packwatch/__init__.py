"""packwatch: battery-fleet cell-consistency analytics on Apache Spark.

Every public operator is a plain ``DataFrame -> DataFrame`` function built
from native Spark expressions, so Catalyst can push filters into the scans,
prune columns and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
