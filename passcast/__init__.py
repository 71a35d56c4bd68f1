"""passcast: a Spark-native learning-analytics engine.

It loads course, enrolment, assessment and clickstream tables, cleans them,
builds one modelling row per student and course run, checks and audits the
tables, ranks features, and trains, evaluates and applies pass/fail
classifiers -- all as Spark DataFrame, MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"
