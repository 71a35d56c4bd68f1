"""The student-success jobs: staging, features, checks, report, training, scoring."""
