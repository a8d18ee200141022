"""obsmart: Spark-native pipelines and marts for keyed, timestamped observations.

The library lands raw weather payloads, flattens and deduplicates them, applies
declarative quality rules with quarantine routing and circuit breakers, builds a
star schema and answers serving queries over it.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans and optimises the whole job.
"""

__version__ = "0.1.0"
